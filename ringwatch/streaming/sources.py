"""Read append-only tables as streams of inserted rows, starting with the existing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringwatch.runtime import files
from ringwatch.runtime.limits import MAX_BATCH_BYTES
from ringwatch.sources.schemas import ALERT_LOG, ORDERS, SCHEMAS, SELLERS
from ringwatch.sources.tables import get_table_path


def read_stream(
    spark: SparkSession, folder: str, name: str, bounded: bool = True
) -> DataFrame:
    """Stream a table's directory using its fixed schema. If ``bounded``, split a backlog into several micro-batches."""
    path = get_table_path(folder, name)
    files.ensure_directory(spark, path)
    # By default Spark ignores files over a week older than the newest one, which could drop late-arriving data.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES.of(spark))
        if bounded
        else reader
    ).parquet(path)


def sellers_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream of seller registrations and reloads."""
    return read_stream(spark, folder, SELLERS)


def orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream of newly inserted orders."""
    return read_stream(spark, folder, ORDERS)


def alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream of new alert log entries."""
    return read_stream(spark, folder, ALERT_LOG)
