"""Tests that salted joins, tiled joins and sliced windows match native Spark results and distribute hot keys."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ringwatch.operators.history import (
    as_of_join,
    get_latest_records,
    get_records_to_upsert,
)
from ringwatch.operators.ordering import (
    get_top_k_rows,
    with_previous_value,
    with_row_number,
)
from ringwatch.operators.skew import (
    build_cooccurrence_pairs,
    find_hot_keys,
    can_broadcast,
    lookup_join,
    tiled_join,
    with_group_sum,
    with_group_totals,
)
from ringwatch.runtime.literals import create_local_df
from tests.builders import collect_sorted_rows


def create_skewed_df(spark):
    """Return a DataFrame where about 1/3 of the rows have key 7, 1/6 a null key and 1/4 a non-null value."""
    return spark.range(0, 600, 1, 8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 101 END AS key",
        "id",
        "if(id % 97 < 24, id, NULL) AS value",
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            df.select(F.spark_partition_id().alias("at")).groupBy("at").count()
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_includes_null_key(cramped):
    assert collect_sorted_rows(
        find_hot_keys(create_skewed_df(cramped), ["key"]).table, "key"
    ) == [(7,), (None,)]
    assert find_hot_keys(cramped.range(100), ["id"]) is None


def test_broadcast_requires_small_known_row_count_and_fixed_width_schema(spark):
    assert can_broadcast(spark.range(1), 1000)
    assert not can_broadcast(spark.range(1), None)
    assert not can_broadcast(spark.range(1), 10**9)
    assert not can_broadcast(spark.range(1).selectExpr("string(id)"), 1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(cramped, how):
    df = create_skewed_df(cramped)
    lookup_df = cramped.range(5, 60).selectExpr("id AS key", "-id AS detail")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_distributes_identical_rows_across_partitions(cramped):
    duplicates_df = cramped.range(0, 800, 1, 32).selectExpr("id DIV 1000 AS key")
    lookup_df = cramped.range(3).toDF("key")
    assert get_max_partition_fraction(duplicates_df.join(lookup_df, "key")) == 1
    assert (
        get_max_partition_fraction(lookup_join(duplicates_df, lookup_df, "key")) < 0.5
    )


def test_group_totals_match_window_sum(cramped):
    df = create_skewed_df(cramped).filter("key IS NOT NULL")
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert collect_sorted_rows(
        with_group_totals(df, "key", F.sum("id"))
    ) == collect_sorted_rows(expected_df)


def test_sharded_group_sums_match_window_sum(either):
    df = create_skewed_df(either).filter("key IS NOT NULL")
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert collect_sorted_rows(
        with_group_sum(df, "key", "id", "total", F.col("id"), 600)
    ) == collect_sorted_rows(expected_df)


def test_nodes_sharing_multiple_keys_form_one_weighted_pair(cramped):
    memberships = [
        *[("A", node) for node in range(12)],
        ("B", 1),
        ("B", 2),
        ("B", 20),
        ("C", 1),
        ("C", 2),
        ("D", 3),
    ]
    expected = Counter(
        (a, b)
        for key_a, a in memberships
        for key_b, b in memberships
        if key_a == key_b and a < b
    )
    actual_df = build_cooccurrence_pairs(
        create_local_df(cramped, memberships, "key string, node long"), "key", "node"
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*pair, weight) for pair, weight in expected.items()
    )


def test_tiled_join_emits_each_pair_once_and_balances_partitions(cramped):
    df = create_skewed_df(cramped)
    left_df = df.selectExpr("key", "id AS a")
    right_df = df.filter("id < 90").selectExpr("key", "id AS b")
    pairs_df = tiled_join(left_df, right_df, "key", F.col("a") < F.col("b"))
    assert collect_sorted_rows(pairs_df) == collect_sorted_rows(
        left_df.join(right_df, "key").filter("a < b")
    )
    assert get_max_partition_fraction(pairs_df) < 0.5


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_match_window_row_number(cramped, keys):
    df = create_skewed_df(cramped)
    order_by = [F.desc_nulls_last("value"), F.col("id")]
    expected_df = df.withColumn(
        "number", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert collect_sorted_rows(
        with_row_number(df, order_by, "number", keys)
    ) == collect_sorted_rows(expected_df)


def test_previous_value_is_forward_filled_across_all_null_slices(cramped):
    df = create_skewed_df(cramped).withColumn(
        "value", F.expr("if(id BETWEEN 20 AND 560, NULL, value)")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn(
        "previous", F.last("value", ignorenulls=True).over(preceding_window)
    )
    assert collect_sorted_rows(
        with_previous_value(df, ["key"], ["id"], "value", "previous")
    ) == collect_sorted_rows(expected_df)


def test_top_k_ranks_all_rows_when_fewer_than_k(spark):
    assert collect_sorted_rows(
        get_top_k_rows(spark.range(2), [F.desc("id")], 5, "place")
    ) == [(0, 2), (1, 1)]


def test_latest_record_preserves_null_fields(spark):
    rows = [(1, 2, None), (1, 1, "old"), (1, 2, None)]
    versions_df = create_local_df(
        spark, rows, "node_id long, loaded_at long, text string"
    )
    assert collect_sorted_rows(get_latest_records(versions_df)) == [(1, 2, None)]


def test_only_new_keys_and_newer_records_are_upserted(spark):
    existing_df = create_local_df(
        spark, [(1, 5), (2, 5), (3, 5)], "node_id long, loaded_at long"
    )
    incoming_df = create_local_df(
        spark, [(1, 4), (2, 5), (3, 6), (3, 7), (4, 0)], existing_df.schema
    )
    upserts_df = get_records_to_upsert(incoming_df, existing_df)
    assert collect_sorted_rows(
        upserts_df, "node_id", "loaded_at", "replaced.loaded_at"
    ) == [(3, 7, 5), (4, 0, None)]


def test_as_of_join_matches_latest_version_at_or_before_event_time(either):
    history = [(1, 10, "a"), (1, 20, None), (1, 30, "c"), (None, 0, "x")]
    versions_df = create_local_df(either, history, "key long, at long, text string")
    expected = [
        (1, 9, None),
        (1, 10, "a"),
        *[(1, 19, "a")] * 30,
        (1, 25, None),
        (1, 99, "c"),
        (1, None, None),
    ]
    expected += [(2, 50, None), (None, 50, None)]
    events_df = create_local_df(
        either, [row[:2] for row in expected], "key long, time long"
    )
    assert (
        collect_sorted_rows(as_of_join(events_df, versions_df, "key", "time", "at"))
        == expected
    )
