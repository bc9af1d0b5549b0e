"""Near-duplicate detection: a self-join on the Jaccard similarity of word shingles, using a MinHash LSH forest.

1. Sketch every text in one pass. Texts with the same shingles are exact duplicates, represented by their smallest id.
2. Split the forest into subtrees at the shortest prefix any search needs. Dropping single-text subtrees filters out
   most of the corpus. Subtrees with the same smallest id (``leader``) form a group, so a text is shuffled once per
   group of near duplicates rather than once per tree.
3. Split large groups into blocks, and process each pair of blocks as a separate tile. Within a tile, build the sorted
   tries, shorten each text's prefixes until the target recall is reached, and verify the candidates exactly. Each pair
   is assigned to the first tree in which it collides, so it is verified only once.

Group size is not capped. For clustering, each tile returns link counts and a spanning forest, so the full edge list
is never materialized.

Deduplication needs no link counts, and an edge between already connected texts does not change the clusters. In that
case a large group is first compared with a small sample of pivot texts, which connects most of a cluster. Only the
outliers, the texts outside the group's largest cluster, are then compared with all the rest. This yields the same
clusters at a cost that is linear rather than quadratic in cluster size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.graph.components import compute_component_labels
from ringwatch.llm.arrays import (
    batch_by_bytes,
    splitmix64,
    mark_run_starts,
    rebatch_by_group,
)
from ringwatch.llm.documents import deduplicate_by_id, materialize_lookup
from ringwatch.llm.lsh_forest import (
    LSHForestConfig,
    LSHForestIndex,
    compute_prefix_hashes,
    hash_shingles,
    compute_minhash_signatures,
)
from ringwatch.operators.skew import lookup_join, repartition_by_keys, with_group_totals
from ringwatch.runtime.limits import TILE_ROWS, get_shuffle_partitions
from ringwatch.runtime.scratch import MaterializedTable, materialize

_BATCH_BYTES = 1024 * 1024
# When sizing a tile's blocks, a text with more shingles than this counts as multiple rows.
_SHINGLES_PER_ROW = 300
_MIN_BLOCK_ROWS = 200
_TILE_KEYS = ("leader", "low_block", "high_block")
_PAIR_SCHEMA = "left_id long, right_id long, similarity double"
_SUMMARY_SCHEMA = "src long, dst long, links long"


def cluster_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, class_id, n_links)`` for every document.

    Two documents are linked if their similarity is at least the threshold. ``n_links`` is the number of documents
    linked to this one, including exact duplicates. A cluster is a connected component; ``class_id`` is its smallest id.

    Words are lower-cased runs of letters and digits. A text shorter than a shingle forms a single shingle, and a text
    without words only matches identical texts. Null and empty texts have no links. Texts are never truncated.
    Rows are deduplicated by id, keeping the text that sorts last, and rows with a null id are excluded.
    Other columns are ignored, and empty input gives an empty result.
    """
    corpus = _SketchedCorpus.of(docs, forest)
    clusters = _cluster_representatives(corpus, forest)
    members_df = lookup_join(
        corpus.members(),
        clusters.rows,
        "representative",
        "left",
        lookup_count=clusters.count,
        row_count=corpus.size,
    )
    empty_text_df = corpus.texts.filter("text IS NULL OR text = ''").selectExpr(
        "doc_id", "doc_id", "0L"
    )
    return members_df.selectExpr(
        "doc_id",
        "coalesce(class_id, representative) AS class_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    ).union(empty_text_df)


def find_similar_pairs(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return the links of ``cluster_near_duplicates`` as ``(left_id, right_id, similarity)``, smaller id first.

    Exact duplicates are not expanded: each is paired only with its representative, and representatives with each other.
    """
    corpus = _SketchedCorpus.of(docs, forest)
    pairs_df = corpus.tiles(corpus.seats()).mapInArrow(
        partial(_find_tile_pairs, forest), _PAIR_SCHEMA
    )
    return pairs_df.union(
        corpus.members()
        .filter("doc_id <> representative")
        .selectExpr("representative", "doc_id", "1D")
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return the row with the smallest id in each cluster, unchanged, plus all rows with a null id."""
    corpus = _SketchedCorpus.of(docs, forest)
    exact_duplicates_df = (
        corpus.members().filter("doc_id <> representative").select("doc_id")
    )
    near_duplicates_df = (
        _with_cluster_ids(_label_with_pivots(corpus, forest))
        .filter("id <> class_id")
        .select("id")
    )
    duplicate_ids_df = materialize_lookup(
        exact_duplicates_df.union(near_duplicates_df)
    ).rows
    unique_docs_df = deduplicate_by_id(docs)
    deduplicated_df = unique_docs_df.join(
        duplicate_ids_df,
        unique_docs_df["doc_id"] == duplicate_ids_df["doc_id"],
        "left_anti",
    )
    return deduplicated_df.union(docs.filter(docs["doc_id"].isNull()))


@dataclass(frozen=True)
class _SketchedCorpus:
    """Texts deduplicated by id, a sketch of each non-empty text, and one sketch per set of exact duplicates."""

    texts: DataFrame
    sketches: MaterializedTable
    distinct: MaterializedTable

    @staticmethod
    def of(docs: DataFrame, forest: LSHForestConfig) -> _SketchedCorpus:
        texts_df = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))

        @F.arrow_udf("digest long, check long, size long, nodes array<long>")
        def sketch(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _compute_sketches(forest, chunk)
                    for chunk in batch_by_bytes(batch, _BATCH_BYTES)
                ]
            )

        sketched_df = texts_df.filter("text <> ''").withColumn("sketch", sketch("text"))
        sketches = materialize(sketched_df.select("doc_id", "sketch.*"))
        distinct_df = sketches.rows.groupBy("digest", "check", "size", "nodes").agg(
            F.min("doc_id").alias("representative"), F.count("*").alias("copies")
        )
        return _SketchedCorpus(texts_df, sketches, materialize(distinct_df))

    @property
    def size(self) -> int:
        return self.sketches.count

    def members(self) -> DataFrame:
        """Return ``(doc_id, representative, copies)`` for every non-empty text."""
        duplicated_df = self.distinct.rows.filter("copies > 1").select(
            "digest", "check", "representative", "copies"
        )
        size_hints = {
            "lookup_count": self.size - self.distinct.count,
            "row_count": self.size,
        }
        members_df = lookup_join(
            self.sketches.rows.drop("size", "nodes"),
            duplicated_df,
            ["digest", "check"],
            "left",
            **size_hints,
        )
        return members_df.selectExpr(
            "doc_id",
            "coalesce(representative, doc_id) AS representative",
            "coalesce(copies, 1) AS copies",
        )

    def seats(self) -> MaterializedTable:
        """Assign the texts that share a subtree to groups keyed by ``leader``.

        ``trees`` is a bitmask of the trees in which the text's subtree belongs to that group.
        """
        leaves_df = self.distinct.rows.selectExpr(
            "representative", "copies", "size", "posexplode(nodes) AS (tree, node)"
        )
        subtrees_df = leaves_df.groupBy("node").agg(
            F.min("representative").alias("leader"), F.count("*").alias("texts")
        )
        shared_subtrees = materialize(subtrees_df.filter("texts > 1").drop("texts"))
        assignments = materialize(
            lookup_join(
                leaves_df,
                shared_subtrees.rows,
                "node",
                lookup_count=shared_subtrees.count,
            )
            .groupBy(
                "leader", F.col("representative").alias("doc_id"), "copies", "size"
            )
            .agg(F.expr("bit_or(shiftleft(1L, tree)) AS trees"))
        )
        shared_subtrees.release()
        return assignments

    def tiles(
        self, assignments: MaterializedTable, probe_condition: str = "true"
    ) -> DataFrame:
        """Return the assigned texts, replicated to their tiles and partitioned and sorted by tile.

        A text matching ``probe_condition`` is compared with its whole group. Two non-probe texts are never compared.
        """
        block_counts = [
            _num_blocks(assignments, probe_condition).alias("searching"),
            _num_blocks(assignments, f"NOT {probe_condition}").alias("waiting"),
        ]
        block_plan = materialize_lookup(
            with_group_totals(
                assignments.rows, "leader", *block_counts, row_count=assignments.count
            )
            .filter("searching > 0")
            .selectExpr(
                *("leader", "doc_id", "copies", "trees"),
                f"if({probe_condition}, 0, searching) + pmod(xxhash64(doc_id), if({probe_condition}, searching, waiting)) AS block",
                f"searching + if({probe_condition}, waiting, 0) AS partners",
            )
        )
        tiles_df = (
            self.texts.join(block_plan.rows, "doc_id")
            .withColumn("other", F.expr("explode(sequence(0, partners - 1))"))
            .withColumns(
                {
                    "low_block": F.least("block", "other"),
                    "high_block": F.greatest("block", "other"),
                }
            )
            .drop("partners", "other")
        )
        return repartition_by_keys(tiles_df, *_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, "doc_id"
        )


def _num_blocks(assignments: MaterializedTable, condition: str = "true") -> Column:
    """Return an aggregate for the number of blocks a group needs for the texts that match ``condition``.

    Blocks are sized to at most ``TILE_ROWS``, and smaller if a tile would far exceed an average partition and become a
    straggler.
    """
    spark = assignments.rows.sparkSession
    block_rows = min(
        TILE_ROWS.of(spark),
        max(_MIN_BLOCK_ROWS, 2 * assignments.count // get_shuffle_partitions(spark)),
    )
    return F.expr(
        f"ceil(sum(if({condition}, greatest(size, {_SHINGLES_PER_ROW}), 0)) / {block_rows * _SHINGLES_PER_ROW})"
    )


def _cluster_representatives(
    corpus: _SketchedCorpus, forest: LSHForestConfig
) -> MaterializedTable:
    """Return ``(representative, class_id, links)`` for each representative that is linked to another."""
    tiles_df = corpus.tiles(assignments := corpus.seats())
    assignments.release()
    summaries = materialize(
        tiles_df.mapInArrow(
            partial(_summarize_tiles, forest, every_link=True), _SUMMARY_SCHEMA
        )
    )
    labels = compute_component_labels(
        summaries.rows.filter("src <> dst"), summaries.count
    )
    degrees_df = summaries.rows.groupBy(F.col("src").alias("id")).agg(
        F.sum("links").alias("links")
    )
    clustered_df = _with_cluster_ids(labels).join(degrees_df, "id")
    clusters = materialize(
        clustered_df.selectExpr("id AS representative", "class_id", "links")
    )
    summaries.release()
    labels.release()
    return clusters


def _label_with_pivots(
    corpus: _SketchedCorpus, forest: LSHForestConfig
) -> MaterializedTable:
    """Return ``(id, label)`` for the linked representatives, comparing pivots first and outliers second.

    The two passes cover every pair in a group: either one text is a pivot (``is_scout``), one is an outlier
    (``is_stray``), or both are already in the group's largest cluster.
    """
    assignments = corpus.seats()
    block_counts_df = with_group_totals(
        assignments.rows,
        "leader",
        _num_blocks(assignments).alias("blocks"),
        row_count=assignments.count,
    )
    # If a group fits in one block, every text is a pivot. Larger groups sample about half a block of pivots.
    is_pivot = F.expr(
        "doc_id = leader OR pmod(xxhash64(leader, doc_id), 2 * blocks - 1) = 0"
    )
    flagged_assignments = materialize(
        block_counts_df.withColumn("is_scout", is_pivot).drop("blocks"),
        others=F.count_if(~F.col("is_scout")),
    )
    assignments.release()
    labels = _find_connected_components(
        forest, corpus.tiles(flagged_assignments, "is_scout")
    )
    if flagged_assignments.metrics["others"]:
        non_pivots = materialize(
            _with_outlier_flag(flagged_assignments, labels),
            strays=F.count_if("is_stray"),
        )
        if non_pivots.metrics["strays"]:
            previous_labels = labels
            labels = _find_connected_components(
                forest, corpus.tiles(non_pivots, "is_stray"), labels
            )
            previous_labels.release()
        non_pivots.release()
    flagged_assignments.release()
    return labels


def _with_outlier_flag(
    flagged_assignments: MaterializedTable, labels: MaterializedTable
) -> DataFrame:
    """Return the non-pivot assignments, with ``is_stray`` marking texts outside their group's largest cluster."""
    size_hints = {"lookup_count": labels.count, "row_count": flagged_assignments.count}
    non_pivots_df = flagged_assignments.rows.filter("NOT is_scout").drop("is_scout")
    labelled_df = lookup_join(
        non_pivots_df,
        labels.rows.toDF("doc_id", "label"),
        "doc_id",
        "left",
        **size_hints,
    )
    labelled_df = labelled_df.withColumn("label", F.coalesce("label", "doc_id"))
    cluster_sizes_df = labelled_df.groupBy("leader", "label").count()
    largest_clusters_df = cluster_sizes_df.groupBy("leader").agg(
        F.max_by("label", F.struct("count", "label")).alias("largest")
    )
    joined_df = lookup_join(
        labelled_df,
        largest_clusters_df,
        "leader",
        lookup_count=flagged_assignments.metrics["others"],
        sample=non_pivots_df,
    )
    return joined_df.selectExpr(*non_pivots_df.columns, "label <> largest AS is_stray")


def _find_connected_components(
    forest: LSHForestConfig,
    tiles_df: DataFrame,
    previous_labels: MaterializedTable | None = None,
) -> MaterializedTable:
    """Return ``(id, label)`` for the texts linked within these tiles or by ``previous_labels``."""
    tile_edges_df = tiles_df.mapInArrow(
        partial(_summarize_tiles, forest, every_link=False), _SUMMARY_SCHEMA
    ).drop("links")
    edges = materialize(
        (
            tile_edges_df.union(previous_labels.rows)
            if previous_labels
            else tile_edges_df
        ).filter("src <> dst")
    )
    labels = compute_component_labels(edges.rows, edges.count)
    edges.release()
    return labels


def _with_cluster_ids(labels: MaterializedTable) -> DataFrame:
    return with_group_totals(
        labels.rows, "label", F.min("id").alias("class_id"), row_count=labels.count
    )


def _compute_sketches(forest: LSHForestConfig, texts: pa.Array) -> pa.Array:
    """Return each text's 128-bit shingle digest, its shingle count, and its subtree hash in every tree."""
    hashes, offsets = hash_shingles(texts, forest.shingle_words)
    digests = [
        np.add.reduceat(values, offsets[:-1]).view(np.int64)
        for values in (hashes, splitmix64(hashes))
    ]
    nodes = compute_prefix_hashes(
        compute_minhash_signatures(
            hashes, offsets, forest.trees, forest.shortest_prefix
        )
    )
    nodes = pa.ListArray.from_arrays(
        forest.trees * np.arange(len(texts) + 1, dtype=np.int32), nodes.ravel()
    )
    return pa.StructArray.from_arrays(
        [*digests, np.diff(offsets), nodes], ["digest", "check", "size", "nodes"]
    )


def _links(
    forest: LSHForestConfig, tiles: pa.Table, roots: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each row with its matching later rows and their similarities, for the pairs assigned to these tiles.

    Rows with the same value in ``roots`` are not compared. The caller may update ``roots`` during iteration.
    """
    leader, low_block, high_block, block, tree_masks = (
        tiles[name].to_numpy() for name in (*_TILE_KEYS, "block", "trees")
    )
    tile_ids = np.cumsum(mark_run_starts(leader, low_block, high_block))
    index = LSHForestIndex(forest, tiles["text"].combine_chunks(), tile_ids)
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    paired_block = low_block + high_block - block
    for row in np.flatnonzero(tile_ids[1:] == tile_ids[:-1]):
        later_rows = slice(row + 1, tile_ends[row])
        should_compare = block[later_rows] == paired_block[row]
        if roots is not None:
            should_compare &= roots[later_rows] != roots[row]
        candidates, first_tree = index.candidates(
            row, row + 1 + np.flatnonzero(should_compare)
        )
        if len(candidates := candidates[tree_masks[row] >> first_tree & 1 == 1]):
            yield row, *index.verify(row, candidates)


def _find_tile_pairs(
    forest: LSHForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, _TILE_KEYS, "text", _BATCH_BYTES):
        ids = tiles["doc_id"].to_numpy()
        pairs = [
            (np.full(len(matches), ids[row]), ids[matches], similarities)
            for row, matches, similarities in _links(forest, tiles)
        ]
        if pairs:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*pairs))),
                ["left_id", "right_id", "similarity"],
            )


def _summarize_tiles(
    forest: LSHForestConfig, batches: Iterator[pa.RecordBatch], every_link: bool
) -> Iterator[pa.RecordBatch]:
    """For each tile, yield every linked text with the root of its connected component and the number of links found."""
    for tiles in rebatch_by_group(batches, _TILE_KEYS, "text", _BATCH_BYTES):
        ids = tiles["doc_id"].to_numpy()
        copy_counts = tiles["copies"].to_numpy()
        roots = np.arange(len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        for row, matches, _ in _links(forest, tiles, None if every_link else roots):
            link_counts[row] += copy_counts[matches].sum()
            link_counts[matches] += copy_counts[row]
            if (roots[matches] != roots[row]).any():
                roots_to_merge = np.append(roots[matches], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        yield pa.record_batch(
            [ids, ids[roots], link_counts], ["src", "dst", "links"]
        ).filter(link_counts > 0)
