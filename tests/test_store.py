"""Tests for append-only tables and versioned result tables."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ringwatch.runtime.literals import create_local_df
from ringwatch.sources import store as store_module
from ringwatch.sources.schemas import SchemaMismatchError
from ringwatch.sources.store import Store
from tests.builders import make_input_df, collect_sorted_rows, seller


def create_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key long, value long").coalesce(1)


def create_failing_df(spark):
    return spark.range(1).select(
        F.col("id").alias("key"),
        F.raise_error("made-up failure").cast("long").alias("value"),
    )


def test_append_keeps_duplicates_and_returns_row_count(spark, store):
    assert store.read("sellers").isEmpty()
    df = make_input_df(spark, "sellers", [seller(1), seller(1)])
    assert store.append_table("sellers", df) == 2
    assert store.append_table("sellers", df.select(df.columns[::-1])) == 2
    assert collect_sorted_rows(store.read("sellers")) == collect_sorted_rows(df) * 2


def test_append_reports_all_schema_mismatches(spark, store):
    df = (
        make_input_df(spark, "sellers", [seller(1)])
        .withColumnRenamed("city", "town")
        .withColumn("node_id", F.lit("1"))
    )
    with pytest.raises(
        SchemaMismatchError,
        match="city is missing; town is not a column; node_id is string, not bigint",
    ):
        store.append_table("sellers", df)


def test_reading_missing_result_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("scores")


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, store):
    snapshot_df = store.replace_table("scores", create_key_value_df(spark, (1, 10)))
    store.replace_table("scores", create_key_value_df(spark, (2, 20)))
    assert collect_sorted_rows(snapshot_df) == [(1, 10)]
    assert collect_sorted_rows(Store(spark, store.root).read("scores")) == [(2, 20)]


def test_failed_write_preserves_previous_version(spark, store):
    store.replace_table("scores", create_key_value_df(spark, (1, 10)))
    with pytest.raises(Exception, match="made-up failure"):
        store.table("scores").upsert(create_failing_df(spark), ["key"])
    assert collect_sorted_rows(store.read("scores")) == [(1, 10)]


def test_table_set_is_published_atomically(spark, store):
    table_set = store.table_set("scores")
    table_set.publish(
        {"a": create_key_value_df(spark, (1, 1)), "b": create_key_value_df(spark)}
    )
    with pytest.raises(Exception, match="made-up failure"):
        table_set.publish(
            {"a": create_key_value_df(spark, (2, 2)), "b": create_failing_df(spark)}
        )
    assert (table_set.version(), table_set.row_counts()) == (1, {"a": 1, "b": 0})
    assert collect_sorted_rows(table_set.read()["a"]) == [(1, 1)]


def test_batch_replay_is_idempotent_and_checkpoint_reset_is_rejected(spark, store):
    table = store.table("log")
    for batch_id in (0, 0, 1, 1):
        table.add(create_key_value_df(spark, (batch_id, 0)), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0)]
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.add(create_key_value_df(spark, (9, 9)), 0)


@pytest.mark.parametrize("initial_rows", [0, 400])
def test_writes_match_in_memory_model_across_both_compaction_modes(
    spark, store, monkeypatch, initial_rows
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    rng = random.Random(1)
    expected_current = dict.fromkeys(range(initial_rows), 1)
    expected_totals = Counter(expected_current)
    expected_appended = list(expected_current.items())
    for name in ("current", "totals", "appended"):
        store.replace_table(name, create_key_value_df(spark, *expected_appended))
    for _ in range(6):
        changes = [
            (key, rng.randrange(1, 9), rng.random() < 0.7)
            for key in rng.sample([None, *range(6)], 4)
        ]
        changes_df = create_local_df(
            spark, changes, "key long, value long, wanted boolean"
        ).coalesce(1)
        store.table("current").upsert(changes_df, ["key"], keep="wanted")
        store.table("totals").accumulate(changes_df.drop("wanted"), {"value": "sum"})
        store.table("appended").add(changes_df.drop("wanted"))
        for key, value, should_keep in changes:
            expected_current[key] = value if should_keep else None
            expected_totals[key] += value
            expected_appended.append((key, value))
    assert Counter(collect_sorted_rows(store.read("current"))) == Counter(
        item for item in expected_current.items() if item[1]
    )
    assert Counter(collect_sorted_rows(store.read("totals"))) == Counter(
        expected_totals.items()
    )
    assert Counter(collect_sorted_rows(store.read("appended"))) == Counter(
        expected_appended
    )


def test_writer_expires_only_its_own_versions(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "KEPT_VERSIONS", 2)
    previous_run_df = Store(spark, store.root).replace_table(
        "scores", create_key_value_df(spark, (0, 0))
    )
    for value in range(4):
        store.replace_table("scores", create_key_value_df(spark, (1, value)))
    assert len(list(Path(store.root, "scores").glob("data-*"))) == 3
    assert collect_sorted_rows(previous_run_df) == [(0, 0)]


def test_superseded_folders_exclude_base_still_in_use(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "KEPT_VERSIONS", 2)
    assert store.table("scores").superseded_folders() == []
    for value in range(2):
        Store(spark, store.root).replace_table(
            "scores", create_key_value_df(spark, (0, value))
        )
    for key in range(3):
        Store(spark, store.root).table("scores").add(
            create_key_value_df(spark, (key, 0))
        )
    (superseded_path,) = store.table("scores").superseded_folders()
    assert Path(superseded_path).name in store.table("scores").manifest(1).base
