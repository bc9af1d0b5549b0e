"""Latest-record, upsert and point-in-time operations on tables that keep every loaded version of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.operators.ordering import with_previous_value


def get_latest_records(
    df: DataFrame, keys: Sequence[str] = ("node_id",), time_col: str = "loaded_at"
) -> DataFrame:
    """Return the latest record per key, preserving nulls. Rows with the same key and timestamp must be identical.

    Each column is aggregated separately, so versions are partially aggregated before the shuffle and columns that
    the caller drops are pruned from the scan.
    """
    latest_aggs = [
        F.max_by(name, time_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_aggs).select(df.columns)


def get_records_to_upsert(
    batch_df: DataFrame,
    target_df: DataFrame,
    key: str = "node_id",
    time_col: str = "loaded_at",
) -> DataFrame:
    """Return the batch's latest record for each key that is missing from ``target_df`` or has an older version there.

    The existing record is added as the struct column ``replaced``, which is null for new keys.
    """
    # An outer join would shuffle the whole target table. A semi join first lets Spark broadcast a small batch.
    matched_df = target_df.join(batch_df.select(key).distinct(), key, "left_semi")
    existing_df = matched_df.select(
        key,
        F.struct(*[name for name in target_df.columns if name != key]).alias(
            "replaced"
        ),
    )
    joined_df = get_latest_records(batch_df, [key], time_col).join(
        existing_df, key, "left"
    )
    return joined_df.filter(
        F.coalesce(F.col(time_col) > F.col("replaced")[time_col], F.lit(True))
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time_col: str,
    version_time_col: str = "loaded_at",
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    All events are kept; the version columns are null if no version matches or the event's key or time is null.
    Versions and events are unioned into one timeline, so the cost per key is the sum of their row counts rather
    than the product.
    """
    value_cols = [
        name for name in versions.columns if name not in (key, version_time_col)
    ]
    changes = versions.dropna(subset=[key, version_time_col]).select(
        key,
        F.col(version_time_col).alias(event_time_col),
        F.struct(*value_cols).alias("_version"),
    )
    timeline = events.unionByName(changes, allowMissingColumns=True)
    versions_first = [F.asc_nulls_first(event_time_col), F.col("_version").isNull()]
    return (
        with_previous_value(timeline, [key], versions_first, "_version", "_valid")
        .filter(F.col("_version").isNull())
        .select(*events.columns, "_valid.*")
    )
