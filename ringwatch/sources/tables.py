"""Append-only tables stored as plain Parquet at ``<folder>/<name>.parquet`` and always read with a fixed schema."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.functions.clock import instant
from ringwatch.runtime import files
from ringwatch.runtime.scratch import write_observed
from ringwatch.sources import schemas
from ringwatch.sources.schemas import SCHEMAS, SchemaMismatchError, validate_schema


def get_table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


def check_files(spark: SparkSession, folder: str, name: str) -> None:
    """Raise ``SchemaMismatchError`` unless the merged schema of a table's Parquet footers matches its fixed schema.

    Without this check, reading with the fixed schema would silently return nulls for a misspelled column.
    """
    try:
        actual_schema = (
            spark.read.option("mergeSchema", True)
            .parquet(get_table_path(folder, name))
            .schema
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatchError(
            f"The files of table {name} disagree about the type of a column."
        ) from error
    validate_schema(actual_schema, name)


def is_streaming_sink(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table is a streaming file sink, whose readers see only the files in its metadata log."""
    return files.exists(
        spark, files.join(get_table_path(folder, name), "_spark_metadata")
    )


def append_table(
    df: DataFrame, folder: str, name: str, delivery_id: str | None = None
) -> int:
    """Append rows without deduplicating them and return the row count.

    With a ``delivery_id``, the append is idempotent and safe to retry after a failure at any step. Rows are written
    to a staging directory, a commit marker records that directory, and only then are its files moved into the
    table. A retry that finds the marker just moves the remaining files.
    """
    spark = df.sparkSession
    table_path = get_table_path(folder, name)
    validate_schema(df.schema, name)
    if is_streaming_sink(spark, folder, name):
        raise ValueError(
            f"A stream writes {table_path}; deliver the rows to its input instead."
        )
    df = df.select(SCHEMAS[name].names)
    if delivery_id is None:
        return write_observed(df, table_path, "append")["row_count"]

    deliveries_dir = files.join(folder, "deliveries", name)
    marker_name = f"delivery-{quote(delivery_id, safe='')}.json"
    if not files.exists(spark, files.join(deliveries_dir, marker_name)):
        staging_dir = files.ManagedDirectory(spark, deliveries_dir, "rows")
        metrics = write_observed(df, staging_dir.path)
        files.create_text(
            spark,
            deliveries_dir,
            marker_name,
            json.dumps({"folder": staging_dir.name, **metrics}),
        )
    marker = json.loads(files.read_text(spark, files.join(deliveries_dir, marker_name)))
    files.ensure_directory(spark, table_path)
    for part_file in files.list_names(
        spark, files.join(deliveries_dir, marker["folder"]), "part-*"
    ):
        files.move(
            spark,
            files.join(deliveries_dir, marker["folder"], part_file),
            files.join(table_path, part_file),
        )
    return marker["row_count"]


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, row_count)`` for each table, including empty tables."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def filter_by_period(
    df: DataFrame,
    since: datetime | None,
    before: datetime | None,
    time_col: str = "loaded_at",
) -> DataFrame:
    """Filter rows to the half-open interval ``[since, before)``. ``None`` leaves that side unbounded."""
    if since is not None:
        df = df.filter(F.col(time_col) >= instant(since))
    if before is not None:
        df = df.filter(F.col(time_col) < instant(before))
    return df


class Marketplace:
    """The input tables in one directory, optionally filtered by load time.

    Each table's files are listed once, on first access, so all steps of a job see the same snapshot even while
    other jobs append to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        since: datetime | None = None,
        before: datetime | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._period = (since, before)
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a table by name. The period filter applies only to the four base tables."""
        if name not in self._opened:
            df = read_table(self.spark, self.folder, name)
            self._opened.setdefault(
                name,
                (
                    filter_by_period(df, *self._period)
                    if name in schemas.BASE_TABLES
                    else df
                ),
            )
        return self._opened[name]

    def with_table(self, name: str, df: DataFrame) -> Marketplace:
        """Return a copy with one table overridden by ``df``, such as a catalog table or a what-if scenario."""
        validate_schema(df.schema, name)
        updated = Marketplace(self.spark, self.folder, *self._period)
        updated._opened = {**self._opened, name: df}
        return updated

    def on_channel(self, name: str) -> Marketplace:
        """Return a copy that reads another sales channel's orders from the table ``name`` in the same directory."""
        orders = self.spark.read.schema(SCHEMAS[schemas.ORDERS]).parquet(
            get_table_path(self.folder, name)
        )
        return self.with_table(schemas.ORDERS, filter_by_period(orders, *self._period))

    def fingerprint(self, name: str) -> str:
        """Hash the period and the path, size and modification time of each table file, without reading any rows."""
        files_df = self.spark.read.format("binaryFile").load(
            get_table_path(self.folder, name)
        )
        digest = F.bit_xor(
            F.xxhash64(F.lit(str(self._period)), "path", "length", "modificationTime")
        )
        return files_df.agg(F.hex(F.coalesce(digest, F.lit(0)))).first()[0]

    @property
    def sellers(self) -> DataFrame:
        """Seller records, including historical versions."""
        return self.table(schemas.SELLERS)

    @property
    def warehouses(self) -> DataFrame:
        """Warehouse records, including historical versions."""
        return self.table(schemas.WAREHOUSES)

    @property
    def orders(self) -> DataFrame:
        return self.table(schemas.ORDERS)

    @property
    def logistics(self) -> DataFrame:
        return self.table(schemas.LOGISTICS)

    @property
    def alert_log(self) -> DataFrame:
        return self.table(schemas.ALERT_LOG)

    @property
    def cases(self) -> DataFrame:
        return self.table(schemas.CASE_OUTCOMES)
