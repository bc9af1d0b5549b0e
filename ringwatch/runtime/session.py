"""Build a Spark session with settings tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance, never results.
SQL_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default timestamp encoding has no usable statistics, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets every iteration of a graph algorithm reuse the same compiled class from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs build thousands of expressions and repeatedly plan the same stages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "ringwatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. SQL settings passed to ``spark-submit`` or in ``settings`` override the defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in filter_unset_settings(
        spark, {**SQL_SETTINGS, **get_local_settings(spark)}
    ).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings: one shuffle partition per core instead of Spark's 200. Empty on a cluster."""
    return (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the subset of ``settings`` not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
