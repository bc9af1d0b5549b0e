"""Batch jobs. Each reads ``Marketplace`` or stored results, writes to a ``Store``, and is safe to rerun."""
