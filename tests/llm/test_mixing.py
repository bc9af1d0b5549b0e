"""Tests for source mixing against an earliest-deadline-first scheduler, including the error bound on every prefix."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ringwatch.llm.mixing import mix_sources, compute_temperature_weights
from ringwatch.runtime.literals import create_local_df
from tests.llm.corpora import (
    has_python_nodes,
    collect_sorted_tuples,
    with_extra_columns,
)

SCHEMA = "doc_id long, source string"


def sources(spark, **doc_counts):
    return create_local_df(
        spark,
        enumerate(source for source, count in doc_counts.items() for _ in range(count)),
        SCHEMA,
    )


def earliest_deadline_first(shares, num_slots):
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    block_counts = Counter()
    for slot in range(num_slots):
        eligible_sources = [
            source
            for source in weights
            if math.floor(block_counts[source] / weights[source]) <= slot
        ]
        next_source = min(
            eligible_sources,
            key=lambda source: ((block_counts[source] + 1) / weights[source], source),
        )
        block_counts[next_source] += 1
        yield next_source


def test_every_prefix_is_within_one_block_of_target_weights(spark):
    # If ordered by deadline alone, the highest-weight source would exceed its share by several blocks.
    shares = {"a": 21, **dict.fromkeys("bcdefgh", 1), "i": 3}
    docs_df = sources(spark, a=400, i=30, **dict.fromkeys("bcdefgh", 15))
    mixture_df = mix_sources(docs_df, shares, block_size=3)
    rows = mixture_df.orderBy("position").collect()
    assert not has_python_nodes(mixture_df)
    assert [row.position for row in rows] == list(range(len(rows)))
    assert sorted(row.doc_id for row in rows if row.epoch == 0) == list(range(535))
    assert [row.source for row in rows[::3]] == list(
        earliest_deadline_first(shares, len(rows) // 3)
    )
    block_counts = Counter()
    for row in rows[::3]:
        block_counts[row.source] += 1
        assert row.release <= row.slot < row.deadline
        assert all(
            abs(block_counts[source] - (row.slot + 1) * share / 31) < 1
            for source, share in shares.items()
        )


@pytest.mark.parametrize("block_size", [1, 8])
def test_tiny_source_maintains_target_weight_throughout_mixture(spark, block_size):
    docs_df = sources(spark, large=6000, small=300, tiny=5)
    weights = compute_temperature_weights(docs_df)
    rows = mix_sources(docs_df, weights, block_size).orderBy("position").collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    assert sorted(row.doc_id for row in rows if row.epoch == 0) == list(range(6305))
    block_counts = Counter()
    total_weight = sum(weights.values())
    for row in rows[::block_size]:
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - (row.slot + 1) * share / total_weight) < 1
            for source, share in weights.items()
        )


def test_order_depends_on_seed_not_partitioning(spark, cramped):
    def collect_order(session, num_partitions, seed):
        docs_df = sources(session, a=60, b=25).repartition(num_partitions)
        return collect_sorted_tuples(
            mix_sources(docs_df, {"a": 0.6, "b": 0.4}, seed=seed), "position", "doc_id"
        )

    many_partitions_session = cramped.newSession()
    many_partitions_session.conf.set("spark.sql.shuffle.partitions", "19")
    assert (
        collect_order(spark, 1, seed=0)
        == collect_order(many_partitions_session, 5, seed=0)
        != collect_order(spark, 1, seed=1)
    )


def test_exhausted_source_leaves_slots_empty_and_unweighted_source_gets_no_slots(spark):
    docs_df = sources(spark, large=20, tiny=1, other=2)
    rows = mix_sources(
        docs_df, {"large": 1, "tiny": 1, "absent": 0}, block_size=1, max_epochs=3
    ).collect()
    slots_by_source = {
        source: [row.slot for row in rows if row.source == source]
        for source in ("large", "tiny", "other")
    }
    assert (sorted(slots_by_source["large"]), sorted(slots_by_source["tiny"])) == (
        list(range(0, 40, 2)),
        [1, 3, 5],
    )
    assert slots_by_source["other"] == [None, None]


def test_supports_weighting_by_character_count(spark):
    docs_df = sources(spark, long=40, short=400).withColumn(
        "chars", F.when(F.col("source") == "long", 100).otherwise(10)
    )
    weights = compute_temperature_weights(docs_df, size=F.col("chars"))
    blocks_df = (
        mix_sources(docs_df, weights, block_size=200, size=F.col("chars"))
        .groupBy("slot", "source")
        .sum("chars")
    )
    assert weights == {"long": 500, "short": 500}
    assert collect_sorted_tuples(blocks_df) == [
        (slot, ("long", "short")[slot % 2], 200) for slot in range(40)
    ]


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    rows = [
        (1, "a", ""),
        (1, "a", ""),
        (None, "a", None),
        (None, None, "x" * 1_000_000),
        (2, None, "y"),
    ]
    docs_df = with_extra_columns(
        create_local_df(spark, rows, f"{SCHEMA}, text string"),
        "slot",
        "row",
        "units",
        "share",
        "a.b",
    )
    mixture_df = mix_sources(
        docs_df, compute_temperature_weights(docs_df, exponent=1), block_size=1
    )
    assert collect_sorted_tuples(mixture_df, "slot", "source") == list(
        enumerate(["a", None, "a", None, "a"])
    )
    assert collect_sorted_tuples(
        mixture_df, "doc_id", "source", "text", "row", "units", "share", "`a.b`"
    ) == collect_sorted_tuples(docs_df.drop("slot"))


def test_handles_empty_input(spark):
    docs_df = sources(spark)
    assert (
        mix_sources(docs_df, compute_temperature_weights(docs_df)).count()
        == mix_sources(docs_df, {"a": 1}).count()
        == 0
    )


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": math.pi, "b": math.e}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="eights"):
        mix_sources(sources(spark, a=1), weights)
