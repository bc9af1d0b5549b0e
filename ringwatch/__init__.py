"""Seller risk scoring and fraud ring detection for marketplaces, built on Spark DataFrames."""

__version__ = "0.1.0"
