"""Size limits, configurable as Spark settings, that affect how work is distributed but never the results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast lookup table. Applies to tables with a known row count and a fixed row width.
MAX_BROADCAST_BYTES = IntSetting("spark.ringwatch.broadcastBytes", 32 * 1024 * 1024)

# Keys with more rows than this are treated as hot keys and split across several tasks to reduce skew.
HOT_KEY_ROW_THRESHOLD = IntSetting("spark.ringwatch.hotKeyRows", 250_000)

# Approximate number of rows from each side of a tile in pairwise comparisons of rows that share a key.
TILE_ROWS = IntSetting("spark.ringwatch.tileRows", 1_000)

# Maximum input size of a streaming micro-batch.
MAX_BATCH_BYTES = IntSetting("spark.ringwatch.batchBytes", 16 * 1024**3)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
