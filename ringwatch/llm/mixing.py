"""Interleave sources at target weights by proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is shuffled and split into equal-sized blocks, and the mixture is a sequence of slots of one block each.
Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before ``ceil((j + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline. This meets every deadline, so after any number
of slots each source is within one block of its target share.

With integer weights the schedule is periodic, and the period is the sum of the weights. One period is precomputed,
and each block's slot is derived from it arithmetically. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringwatch.runtime.limits import get_shuffle_partitions
from ringwatch.runtime.scratch import materialize

MAX_PERIOD = 10_000
MAX_SOURCES = 1_000

_SLICES_PER_PARTITION = 4
_SLOT_EXPR = "block div share * period + turns[int(block % share)]"

# Computes one period of the earliest-deadline-first schedule: the index of the source assigned to each slot.
_EARLIEST_DEADLINE_FIRST_EXPR = """
    aggregate(
        sequence(0, period - 1),
        named_struct('served', transform(shares, share -> 0), 'winners', array_repeat(0, 0))
            :: struct<served: array<int>, winners: array<int>>,
        (state, slot) -> transform(
            array(array_min(transform(state.served, (block, i) -> named_struct(
                'unreleased', block * period div shares[i] > slot,
                'deadline', (block + 1) * period / shares[i],
                'source', i
            ))).source),
            winner -> named_struct(
                'served', transform(state.served, (block, i) -> block + int(i = winner)),
                'winners', array_append(state.winners, winner)
            )
        )[0],
        state -> state.winners
    )
"""


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.7, size: Column | None = None
) -> dict[str | None, int]:
    """Return integer weights that sum to about 1,000, proportional to each source's size raised to ``exponent``.

    An exponent of 1 keeps the original proportions and 0 makes them uniform. Every source, including null, gets a
    weight of at least 1.
    """
    source_totals = (
        docs.groupBy("source")
        .agg(F.sum(_size_in_units(size)))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(
            f"A mixture has at most {MAX_SOURCES} sources; group the smaller ones first."
        )
    total_weight = math.fsum(total**exponent for _, total in source_totals)
    return {
        source: max(1, round(1000 * total**exponent / total_weight))
        for source, total in source_totals
    }


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    block_size: int = 8,
    size: Column | None = None,
    max_epochs: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each document its position in the mixture. Sorting by ``position`` gives the training order.

    Weights and ``block_size`` are measured in documents, or in units of ``size`` such as tokens. A document belongs to
    the block in which it starts. The mixture ends once every document has been scheduled; until then, smaller sources
    repeat for as many epochs as their weights require. If ``max_epochs`` is set, a source stops after that many epochs:
    its remaining slots stay empty, it falls below its target weight, and the other sources keep their ratios.

    Adds or replaces the columns ``weight``, ``epoch``, ``block``, ``release``, ``deadline``, ``slot`` and ``position``.
    Null is treated as a regular source. A source without a positive weight is not mixed: its rows are returned once,
    with a null slot. A null or zero size counts as 1. Duplicate rows each get a position, and ids may be null. Deadline
    ties are broken by source sort order. Empty input gives an empty result.
    """
    if block_size < 1 or (max_epochs is not None and max_epochs < 1):
        raise ValueError("block_size and max_epochs must be positive.")
    spark = docs.sparkSession
    slice_bits = (_SLICES_PER_PARTITION * get_shuffle_partitions(spark)).bit_length()
    # Wrap the source in an array to make the join key null-safe.
    hashed_df = docs.select(
        F.struct("*").alias("row"),
        F.array(F.col("source").cast("string")).alias("stream"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        _size_in_units(size).alias("units"),
    ).withColumn("slice", F.shiftright("draw", 64 - slice_bits))

    # Range-partition each source into slices by hash, so that no single task has to sort a whole source.
    slices_df = materialize(
        hashed_df.groupBy("stream", "slice")
        .agg(F.sum("units").alias("units"))
        .withColumn("before", _cumulative_units_before(["stream"], ["slice"]))
        .withColumn("total", F.sum("units").over(Window.partitionBy("stream")))
        .drop("units")
    ).rows
    schedule_df = F.broadcast(
        materialize(_build_schedule(spark, _to_integer_shares(weights))).rows
    )
    last_blocks_df = slices_df.join(schedule_df, "stream").withColumn(
        "block", F.expr(f"(total - 1) div {block_size}")
    )
    last_slot = last_blocks_df.agg(F.max(F.expr(_SLOT_EXPR))).first()[0]

    # Repeat a document for every epoch in which its block is released by the last slot.
    released_blocks_expr = f"({(last_slot or 0) + 1}L * share + period - 1) div period"
    last_epoch = F.expr(
        f"greatest((({released_blocks_expr}) * {block_size} - 1 - offset) div total, 0)"
    )
    if max_epochs is not None:
        last_epoch = F.least(last_epoch, F.lit(max_epochs - 1))

    scheduled_df = (
        hashed_df.join(slices_df, ["stream", "slice"])
        .withColumn(
            "offset",
            F.col("before")
            + _cumulative_units_before(["stream", "slice"], ["draw", "units"]),
        )
        .join(schedule_df, "stream", "left")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int"))))
        .withColumn("offset", F.expr("offset + epoch * total"))
        .withColumn("block", F.expr(f"offset div {block_size}"))
        .withColumn("slot", F.expr(_SLOT_EXPR))
        .filter((F.col("epoch") == 0) | (F.col("slot") <= F.lit(last_slot)))
    )
    output_exprs = {
        "weight": "share / period",
        "epoch": "epoch",
        "block": "block",
        "release": "block * period div share",
        "deadline": "((block + 1) * period + share - 1) div share",
        "slot": "slot",
        "position": f"slot * {block_size} + offset % {block_size}",
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in output_exprs
    ]
    return scheduled_df.select(
        *passthrough_cols,
        *[F.expr(expr).alias(name) for name, expr in output_exprs.items()],
    )


def _size_in_units(size: Column | None) -> Column:
    return (F.lit(1) if size is None else F.greatest(size, F.lit(1))).cast("long")


def _cumulative_units_before(
    partition_cols: list[str], order_cols: list[str]
) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("units").over(cumulative_window) - F.col("units")


def _to_integer_shares(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Convert the positive weights to the smallest integers with the same ratios, ordered by source."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    sorted_sources = sorted(weights, key=lambda source: (source is not None, source))
    rational_weights = {
        source: Fraction(weights[source]).limit_denominator()
        for source in sorted_sources
        if weights[source]
    }
    total_weight = sum(rational_weights.values())
    period = math.lcm(
        *[(weight / total_weight).denominator for weight in rational_weights.values()]
    )
    if period > MAX_PERIOD:
        raise ValueError(
            f"Round the weights to whole numbers that add up to at most {MAX_PERIOD}."
        )
    return {
        source: int(period * weight / total_weight)
        for source, weight in rational_weights.items()
    }


def _build_schedule(spark: SparkSession, shares: Mapping[str | None, int]) -> DataFrame:
    """Return each source's ``share`` of the ``period`` and its slots (``turns``), at most ``MAX_PERIOD`` in total."""
    params_df = spark.range(0, 1 if shares else 0, numPartitions=1).select(
        F.lit(list(shares)).cast("array<string>").alias("sources"),
        F.lit(list(shares.values())).cast("array<int>").alias("shares"),
        F.lit(max(1, sum(shares.values()))).alias("period"),
    )
    return (
        params_df.withColumn("winners", F.expr(_EARLIEST_DEADLINE_FIRST_EXPR))
        .selectExpr("*", "posexplode(shares) AS (i, share)")
        .selectExpr(
            "array(sources[i]) AS stream",
            "share",
            "period",
            "filter(sequence(0, period - 1), slot -> winners[slot] = i) AS turns",
        )
    )
