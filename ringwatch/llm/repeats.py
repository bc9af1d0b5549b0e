"""Exact substring deduplication using a partitioned suffix array, keeping the first occurrence of each substring.

Only the first ``min_bytes`` of each suffix are compared. Suffixes with the same prefix of that length share an anchor
(their minimizer q-gram), and adjacent suffixes usually do too. The corpus is therefore split into runs of consecutive
suffixes, which are bucketed by anchor.

1. Count anchors without shuffling any text. A run with a unique anchor has no duplicates and is never shuffled.
2. Shuffle the remaining runs and their bytes by bucket. Oversized buckets are first split on the bytes around the
   anchor, and their identical runs are deduplicated.
3. Sort the suffixes within each task using bucket-pointer refinement. In each final bucket, every suffix except the
   earliest is a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.llm.arrays import (
    pack_bytes,
    concat_ranges,
    mark_run_starts,
    rebatch_by_group,
)
from ringwatch.llm.documents import deduplicate_by_id, materialize_lookup
from ringwatch.llm.suffix_buckets import (
    INITIAL_DEPTH,
    get_anchor_length,
    group_suffixes_by_anchor,
    compute_bucket_pointers,
    extract_run_bytes,
)
from ringwatch.operators.skew import lookup_join, repartition_by_keys
from ringwatch.runtime.scratch import MaterializedTable, materialize

_SORT_BATCH_BYTES = 512 * 1024
_RANGE_COLUMNS = ("doc_id", "start", "end")
_RUN_SCHEMA = (
    "doc_id long, start long, end long, bucket long, lead long, content binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, max_bucket_rows: int = 2000
) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_bytes, spans, kept)`` for every document.

    A byte of the UTF-8 text is removed if it lies in a substring of length ``min_bytes`` that also occurs earlier,
    either in a document with a smaller id or at a lower offset in the same document. Matches are evaluated against the
    original input and may overlap, but never cross document boundaries. ``spans`` lists the maximal removed
    ``(start, end)`` ranges, with ``end`` exclusive. ``kept`` holds the remaining bytes and may contain partial
    characters at span boundaries. ``max_bucket_rows`` is the threshold for splitting skewed buckets and does not
    affect the result.

    Null text is treated as empty, and long texts are never truncated. Rows are deduplicated by id, keeping the
    greatest text, and rows with a null id are dropped. Other columns are ignored. Empty input gives an empty result.
    """
    if min_bytes < INITIAL_DEPTH:
        raise ValueError(f"min_bytes must be at least {INITIAL_DEPTH}.")
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    texts = texts.withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
    singleton_bitmaps = _find_singleton_runs(texts, min_bytes)
    texts_with_bitmaps = texts.join(singleton_bitmaps.rows, "doc_id", "left")
    tables = [
        singleton_bitmaps,
        materialize(
            texts_with_bitmaps.mapInArrow(
                partial(_extract_shared_runs, min_bytes), _RUN_SCHEMA
            )
        ),
    ]
    runs, known_duplicates = _split_oversized_buckets(
        tables, min_bytes, max_bucket_rows
    )
    buckets = repartition_by_keys(runs.drop("lead"), "bucket").sortWithinPartitions(
        "bucket"
    )
    duplicate_ranges = buckets.mapInArrow(
        partial(_find_duplicate_ranges, min_bytes), "doc_id long, start long, end long"
    )
    spans = materialize_lookup(
        _merge_ranges(duplicate_ranges.union(known_duplicates)), 32 * F.size("spans")
    )
    for table in tables:
        table.release()
    kept_segments_sql = """zip_with(
        concat(array(0L), spans.end), concat(spans.start, array(n_bytes)),
        (start, end) -> string(substring(text, int(start + 1), int(end - start)))
    )"""
    return (
        texts.join(spans.rows, "doc_id", "left")
        .withColumns(
            {
                "n_bytes": F.length("text").cast("long"),
                "spans": F.coalesce("spans", F.array()),
            }
        )
        .selectExpr(
            "doc_id",
            "n_bytes",
            "spans",
            f"binary(array_join({kept_segments_sql}, '')) AS kept",
        )
    )


def _find_singleton_runs(texts: DataFrame, depth: int) -> MaterializedTable:
    """Build a sparse ``(word, bits)`` bitmap per document, marking the runs whose anchor is unique in the corpus."""
    anchors = texts.mapInArrow(
        partial(_anchors, depth), "anchor long, doc_id long, number long"
    )
    buckets = anchors.groupBy("anchor").agg(
        *map(F.expr, ["count(*) runs", "min(doc_id) doc_id", "min(number) number"])
    )
    bitmap_words = buckets.filter("runs = 1").groupBy(
        "doc_id", F.expr("number div 64 AS word")
    )
    bitmap_words = bitmap_words.agg(
        F.expr("bit_or(shiftleft(1L, int(number % 64))) AS bits")
    )
    bitmaps = bitmap_words.groupBy("doc_id").agg(
        F.expr("collect_list(struct(word, bits)) AS lone")
    )
    return materialize_lookup(bitmaps, 32 * F.size("lone"))


def _split_oversized_buckets(
    tables: list[MaterializedTable], depth: int, max_bucket_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the runs of ``tables[-1]`` in buckets of bounded size, and the ranges already known to be duplicates.

    Each iteration leaves fewer suffixes per run, so they share more bytes to bucket on. In the limit, a bucket holds
    a single distinct string, deduplicated to one row. Intermediate tables are appended to ``tables`` for the caller
    to release.
    """
    runs = tables[-1].rows.filter("content IS NOT NULL")
    run_count = tables[-1].count
    bounded_dfs = []
    duplicate_dfs = [tables[-1].rows.filter("content IS NULL").select(*_RANGE_COLUMNS)]
    band_width = depth - get_anchor_length(depth) + 1
    while band_width > 1:
        tables.append(
            oversized := materialize(
                runs.groupBy("bucket").count().filter(F.col("count") > max_bucket_rows)
            )
        )
        if not oversized.count:
            break
        band_width = (band_width + 4) // 5
        join_sizes = {"lookup_count": oversized.count, "row_count": run_count}
        bounded_dfs.append(
            lookup_join(runs, oversized.rows, "bucket", "left_anti", **join_sizes)
        )
        split_runs = _split_runs_into_bands(
            lookup_join(runs, oversized.rows, "bucket", "left_semi", **join_sizes),
            depth,
            band_width,
        )
        deduplicated = split_runs.groupBy("bucket", "lead", "content").agg(
            F.min(F.struct(*_RANGE_COLUMNS)).alias("first")
        )
        tables.append(
            first_occurrences := materialize(
                deduplicated.select("first.*", "bucket", "lead", "content")
            )
        )
        duplicate_dfs.append(
            split_runs.select(*_RANGE_COLUMNS).join(
                first_occurrences.rows, ["doc_id", "start"], "left_anti"
            )
        )
        runs = first_occurrences.rows
        run_count = first_occurrences.count
    return reduce(DataFrame.unionByName, [runs, *bounded_dfs]), reduce(
        DataFrame.unionByName, duplicate_dfs
    )


def _split_runs_into_bands(runs: DataFrame, depth: int, band_width: int) -> DataFrame:
    """Split runs into bands of ``band_width`` anchor offsets, and rebucket each on the bytes common to its band."""
    min_lead_sql = f"lead - (end - start - {depth})"
    max_lead = depth - get_anchor_length(depth)
    bands = runs.selectExpr(
        "*",
        f"explode(sequence(({min_lead_sql}) div {band_width}, lead div {band_width})) AS band",
    )
    bands = bands.selectExpr(
        "*",
        f"band * {band_width} AS near",
        f"least(near + {band_width - 1}, {max_lead}) AS far",
    )
    bands = bands.selectExpr(
        "*",
        "greatest(lead - far, 0) AS skipped",
        f"least(lead, far) - greatest({min_lead_sql}, near) + {depth} AS size",
    )
    return bands.selectExpr(
        "doc_id",
        "start + skipped AS start",
        "start + skipped + size AS end",
        f"xxhash64(near, far, substring(content, int(lead - near + 1), int({depth} - far + near))) AS bucket",
        "lead - skipped AS lead",
        "substring(content, int(skipped + 1), int(size)) AS content",
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ranges into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "opens", (F.col("start") > F.coalesce(previous_max_end, F.lit(-1))).cast("int")
    )
    with_span_ids = flagged.withColumn(
        "span",
        F.sum("opens").over(doc_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    spans = with_span_ids.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS spans")
    )


def _anchors(depth: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for runs in group_suffixes_by_anchor(batch["text"], depth):
            yield pa.record_batch(
                [runs.anchor, doc_ids[runs.row], runs.number],
                ["anchor", "doc_id", "number"],
            )


def _extract_shared_runs(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs with a non-unique anchor. Duplicates of an earlier run in the same block get null ``content``."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        bitmaps = batch["lone"]
        word_keys = np.append(
            bitmaps.value_parent_indices().to_numpy() << 32
            | bitmaps.flatten().field("word").to_numpy(),
            -1,
        )
        order = np.argsort(word_keys)
        word_keys = word_keys[order]
        bits = np.append(bitmaps.flatten().field("bits").to_numpy(), 0)[order]
        for runs in group_suffixes_by_anchor(batch["text"], depth):
            lookup_keys = runs.row << 32 | runs.number // 64
            word_indices = np.searchsorted(word_keys, lookup_keys, "right") - 1
            shared_indices = np.flatnonzero(
                (word_keys[word_indices] != lookup_keys)
                | (bits[word_indices] >> runs.number % 64 & 1 == 0)
            )
            doc_id = doc_ids[runs.row[shared_indices]]
            start = runs.start[shared_indices]
            content = extract_run_bytes(runs, shared_indices, depth)
            is_duplicate = _has_earlier_occurrence(
                content.dictionary_encode().indices.to_numpy(), doc_id, start
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_id,
                    "start": start,
                    "end": start + runs.count[shared_indices] + depth - 1,
                    "bucket": runs.anchor[shared_indices],
                    "lead": runs.lead[shared_indices],
                    "content": content.take(
                        pa.array(np.arange(len(shared_indices)), mask=is_duplicate)
                    ).cast(pa.binary()),
                }
            )


def _find_duplicate_ranges(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate byte ranges. Duplicate runs are emitted whole, so only distinct runs need suffix sorting."""
    for runs in rebatch_by_group(batches, ["bucket"], "content", _SORT_BATCH_BYTES):
        content_ids = (
            runs["content"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        is_duplicate_run = _has_earlier_occurrence(
            content_ids, runs["doc_id"].to_numpy(), runs["start"].to_numpy()
        )
        yield from runs.select(_RANGE_COLUMNS).filter(is_duplicate_run).to_batches()

        bucket_ids = np.cumsum(mark_run_starts(runs["bucket"].to_numpy()))
        candidates = runs.filter(
            ~is_duplicate_run
            & (np.bincount(bucket_ids, ~is_duplicate_run)[bucket_ids] > 1)
        )
        content, offsets = pack_bytes(candidates["content"].combine_chunks())
        suffix_counts = np.diff(offsets) - depth + 1
        doc_id = np.repeat(candidates["doc_id"].to_numpy(), suffix_counts)
        start = concat_ranges(candidates["start"].to_numpy(), suffix_counts)
        is_duplicate_suffix = _has_earlier_occurrence(
            compute_bucket_pointers(content, offsets, depth)[
                concat_ranges(offsets[:-1], suffix_counts)
            ],
            doc_id,
            start,
        )
        doc_id = doc_id[is_duplicate_suffix]
        start = start[is_duplicate_suffix]
        is_range_start = mark_run_starts(doc_id, start - np.arange(len(start)))
        yield pa.record_batch(
            [
                doc_id[is_range_start],
                start[is_range_start],
                start[np.roll(is_range_start, -1)] + depth,
            ],
            list(_RANGE_COLUMNS),
        )


def _has_earlier_occurrence(
    string_ids: np.ndarray, doc_id: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return a mask of all but the first occurrence of each string id, ordered by ``(doc_id, start)``."""
    is_first = np.ones(len(string_ids), bool)
    for key in (doc_id, start):
        min_keys = np.full(string_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_keys, string_ids[is_first], key[is_first])
        is_first &= key == min_keys[string_ids]
    return ~is_first
