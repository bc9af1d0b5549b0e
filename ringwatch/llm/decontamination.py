"""Detect benchmark contamination with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

1. Index each item by the 64-bit SimHash of every window close to its own length, and of its anchors. Anchors are its
   highest-weight shingles, chosen so that the rest sum to less than the threshold (Chaudhuri et al., 2006).
2. Slide windows of the same lengths over every document and find all fingerprints within the Hamming ``radius`` in
   one search across all lengths. An edit can move a window outside any radius, but every match contains an unedited
   anchor, so the result equals a brute-force comparison of every item with every window of its length.
3. Extract the passage around each hit in the same pass, then score each of its item-length windows against the item
   by weighted shingle containment. Only these candidate passages are shuffled, never the corpus.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.llm.documents import (
    ROW_KEY,
    split_for_broadcast,
    join_on_row_key,
    row_key,
    salted_join,
    materialize_lookup,
)
from ringwatch.operators.skew import can_broadcast
from ringwatch.runtime.scratch import materialize

# Maximum stride for each window length in words. Lengths are odd so that SimHash bit votes never tie.
STRIDES = {
    1: 1,
    3: 2,
    5: 2,
    9: 4,
    13: 4,
    17: 4,
    21: 8,
    29: 8,
    37: 8,
    45: 8,
    53: 8,
    61: 8,
}

_BLOCKS, _BLOCK_BITS = 4, 16
_LANES = range(8)
_WORDS_PER_METHOD = 9
_EACH_BYTE = 0x0101010101010101
_WORD = r"[\p{L}\p{M}\p{N}]+"
_SHORT_WORD_BYTES = 3
_DECIMALS = 9


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    radius: int = 7,
) -> DataFrame:
    """Return ``(doc_id, item_id, similarity, first_word)`` for each ``benchmark(item_id, text)`` item in a document.

    Words are lowercase runs of letters and digits. Similarity is the weighted fraction of the item's distinct
    shingles contained in a window. A shingle found in ``n`` different items has weight ``1 / n``, which downweights
    shared boilerplate. The best window is reported, with ties going to the earliest. ``first_word`` is zero-based.

    Items shorter than one shingle or two words are ignored, and null or empty texts never match. Long texts are not
    truncated. IDs may be null or duplicated: each distinct row is reported once. Other columns are ignored,
    and either table may be empty. A pair that shares no shingle is never reported. A passage is compared with an item
    if any pair of their fingerprints is within Hamming distance ``radius``.
    """
    return _find_contaminated_rows(
        docs, benchmark, threshold, shingle_size, radius
    ).drop(*ROW_KEY)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    radius: int = 7,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``. Other rows are returned unchanged, including duplicates."""
    contaminated_keys = materialize_lookup(
        _find_contaminated_rows(docs, benchmark, threshold, shingle_size, radius)
        .select(*ROW_KEY)
        .distinct()
    )
    return join_on_row_key(docs, contaminated_keys.rows, "left_anti")


def compute_window_fingerprints(
    texts: DataFrame, lengths: Sequence[int], stride: int, by_place: bool = False
) -> DataFrame:
    """Replace the hashed ``words`` with ``word_count`` and the ``start``, ``length`` and ``simhash`` of each window."""
    rows = _with_simhashes(
        _with_window_starts(texts, min(lengths), stride), "words", lengths, by_place
    )
    return _explode_windows(
        rows,
        [name for name in texts.columns if name != "words"],
        _simhash_array(lengths),
        lengths,
    )


def _with_window_starts(texts: DataFrame, min_length: int, stride: int) -> DataFrame:
    starts_expr = f"explode(sequence(0, greatest(size(words) - {min_length}, 0), {stride})) AS start"
    return texts.selectExpr("*", "size(words) AS word_count", starts_expr)


def _with_simhashes(
    rows: DataFrame, hashes_col: str, lengths: Sequence[int], by_place: bool = False
) -> DataFrame:
    """Add a ``simhash<length>`` column per length, computed over the word hashes in ``hashes_col`` from ``start``.

    The 64 bit counters are packed into the bytes of eight longs and updated eight at a time. Each length continues
    from the previous length's counts. ``by_place`` hashes each word with its position in the window. Short windows
    need this, or a repeated word would dominate the vote and give all windows that repeat it similar fingerprints.
    """

    def word_hash_expr(offset: int) -> str:
        word = f"get({hashes_col}, start + {offset})"
        return f"xxhash64({word}, {offset})" if by_place else f"coalesce({word}, 0L)"

    output_cols, prev_length = rows.columns, 0
    rows = rows.selectExpr("*", *(f"0L AS votes{lane}" for lane in _LANES))
    for length in (
        n
        for n in STRIDES
        if n in lengths or _WORDS_PER_METHOD <= n < max(lengths, default=0)
    ):
        new_offsets = range(prev_length, length)
        rows = rows.selectExpr(
            "*",
            *(f"{word_hash_expr(offset)} AS word{offset}" for offset in new_offsets),
        )
        increments = {
            lane: " + ".join(
                f"(word{offset} >> {lane} & {_EACH_BYTE})" for offset in new_offsets
            )
            for lane in _LANES
        }
        rows = rows.selectExpr(
            *output_cols,
            *(f"votes{lane} + {increments[lane]} AS votes{lane}" for lane in _LANES),
        )
        # With the bias added, a byte counter reaches 64 if and only if the majority of its input bits are 1.
        bias = (63 - length // 2) * _EACH_BYTE
        simhash = " | ".join(
            f"((votes{lane} + {bias} >> 6 & {_EACH_BYTE}) << {lane})" for lane in _LANES
        )
        # The explode forces a method split in codegen. A single method for all lengths would be too large to compile.
        rows = rows.select(
            "*", F.explode(F.array(F.expr(simhash))).alias(f"simhash{length}")
        )
        output_cols = (
            [*output_cols, f"simhash{length}"] if length in lengths else output_cols
        )
        prev_length = length
    return rows.select(output_cols)


def _simhash_array(lengths: Sequence[int]) -> Column:
    return F.array(*[f"simhash{length}" for length in lengths])


def _explode_windows(
    rows: DataFrame,
    passthrough_cols: Sequence[str],
    simhashes: Column,
    lengths: Sequence[int],
) -> DataFrame:
    windows = rows.select(
        *passthrough_cols,
        "word_count",
        "start",
        F.posexplode(simhashes).alias("rung", "simhash"),
    )
    windows = windows.withColumn("length", _array_literal(lengths)[F.col("rung")])
    return windows.filter("start + length <= word_count").drop("rung")


def hamming_join(
    probes: DataFrame, targets: DataFrame, radius: int, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return all pairs of equal ``length`` whose ``simhash`` and ``target`` are within Hamming distance ``radius``.

    Each fingerprint is split into four blocks. A pair within the radius differs by at most ``radius // 4`` bits in
    one of the first ``radius + 1`` blocks, so joining on all such bit-flip variants of the blocks finds every pair.

    A pair is returned once per matching block. ``targets`` must have only numeric columns and is deduplicated.
    The probes are many times larger than the corpus text, so the index is broadcast and they are never shuffled.
    A small index is expanded with its block variants. For a larger index the probes are expanded instead, and
    are recomputed for each additional chunk that the index is split into. ``columns`` are the expressions to
    select for each pair, so that wide probe rows are pruned before anything is materialized.
    """
    flip_masks = [
        mask for mask in range(2**_BLOCK_BITS) if mask.bit_count() <= radius // _BLOCKS
    ]

    def expand_key_variants(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("flip", F.explode(_array_literal(flip_masks)))
            .withColumn("key", F.expr("key ^ flip"))
            .drop("flip")
        )

    def join_within_radius(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
        pairs = probe_df.join(index_df, "key").filter(
            f"bit_count(simhash ^ target) <= {radius}"
        )
        return pairs.drop("key").selectExpr(*columns)

    probes = probes.withColumn("key", _explode_block_keys("simhash", radius))
    index = materialize(
        targets.distinct()
        .withColumn("key", _explode_block_keys("target", radius))
        .drop("length")
    )
    if can_broadcast(index.rows, index.count * len(flip_masks)):
        return join_within_radius(probes, F.broadcast(expand_key_variants(index.rows)))
    # Materialize each pass so that the broadcast chunks are not held in memory at the same time.
    chunk_matches = [
        materialize(join_within_radius(expand_key_variants(probes), chunk)).rows
        for chunk in split_for_broadcast(index)
    ]
    index.release()
    return reduce(DataFrame.union, chunk_matches)


def _array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")


def _explode_block_keys(fingerprint_col: str, radius: int) -> Column:
    """Generate a join key for each block the radius requires, packing the window length, block index and block bits."""
    blocks = range(min(radius + 1, _BLOCKS))
    block_bits = [
        f"({fingerprint_col} >> {block * _BLOCK_BITS} & {2**_BLOCK_BITS - 1})"
        for block in blocks
    ]
    keys = [
        F.expr(f"(length * {_BLOCKS} + {block} << {_BLOCK_BITS}) | {block_bits[block]}")
        for block in blocks
    ]
    return F.explode(F.array(*keys))


def _tokenize_words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD), 0
    ).alias("words")


def _unigram_hashes() -> Column:
    """Hash each of the ``words`` independently, so that a fingerprint does not depend on text outside its window."""
    return F.expr("transform(words, word -> xxhash64(word))")


def _short_word_bigram_hashes() -> Column:
    """Hash each short word with the next word, so that stop words do not make all long windows look similar."""
    next_word_expr = (
        f"if(octet_length(word) <= {_SHORT_WORD_BYTES}, get(words, at + 1), NULL)"
    )
    return F.expr(f"transform(words, (word, at) -> xxhash64(word, {next_word_expr}))")


def _word_shingles(words: str, width: int) -> Column:
    starts_expr = f"slice({words}, 1, greatest(size({words}) - {width - 1}, 0))"
    return F.expr(
        f"transform({starts_expr}, (word, at) -> slice({words}, at + 1, {width}))"
    )


def _find_contaminated_rows(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    shingle_size: int,
    radius: int,
) -> DataFrame:
    tokenized = benchmark.select("item_id", _tokenize_words()).filter(
        F.size("words") >= max(shingle_size, 2)
    )
    eligible_lengths = [
        F.when(F.size("words") >= length + stride, length)
        for length, stride in STRIDES.items()
    ]
    tokenized = tokenized.withColumns(
        {"item": F.xxhash64("words"), "own_length": F.greatest(*eligible_lengths)}
    )
    materialized = materialize(tokenized, lengths=F.collect_set("own_length"))
    tokenized = materialized.rows
    items = materialized.rows.drop("item_id").distinct()
    shingles = materialize(_compute_weighted_shingles(items, shingle_size)).rows

    anchors = _anchors(shingles, threshold)
    hits = materialize(
        _find_candidate_passages(
            docs, items, materialized.metrics["lengths"], anchors, shingle_size, radius
        )
    ).rows
    matches = _best_windows(hits, shingles, shingle_size).filter(
        F.col("similarity") >= threshold
    )
    item_id_lookup = materialize_lookup(
        tokenized.select("item", "item_id").distinct(),
        F.octet_length(F.expr("string(item_id)")),
    )
    matches_with_ids = salted_join(matches, item_id_lookup, "item", F.col("id_hash"))
    return matches_with_ids.select(
        "doc_id", "item_id", "similarity", "first_word", *ROW_KEY
    )


def _compute_weighted_shingles(items: DataFrame, width: int) -> DataFrame:
    """Return each item's distinct shingles, with their ``words``, their ``weight`` and the item's ``total_weight``."""
    distinct_shingles = F.explode(
        F.array_distinct(_word_shingles("words", width))
    ).alias("words")
    item_shingles = items.select(
        "item", F.size("words").alias("item_words"), distinct_shingles
    )
    item_shingles = item_shingles.withColumn("shingle", F.xxhash64("words"))
    weights = materialize_lookup(
        item_shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    )
    weighted_shingles = salted_join(item_shingles, weights, "shingle", F.col("item"))
    return weighted_shingles.withColumn(
        "total_weight", F.sum("weight").over(Window.partitionBy("item"))
    )


def _anchors(shingles: DataFrame, threshold: float) -> DataFrame:
    """Select anchor shingles: a window must contain at least one to reach the threshold, even after rounding.

    Weight ties go to longer shingles, because fewer documents contain them by chance.
    """
    weight_window = Window.partitionBy("item").orderBy(
        "weight", F.length(F.concat_ws("", "words")), "shingle"
    )
    cumulative_weights = shingles.withColumn(
        "reached", F.sum("weight").over(weight_window) / F.col("total_weight")
    )
    return cumulative_weights.filter(
        F.col("reached") >= threshold - 10**-_DECIMALS
    ).select("item", "item_words", "words")


def _find_candidate_passages(
    docs: DataFrame,
    items: DataFrame,
    item_window_lengths: Sequence[int],
    anchors: DataFrame,
    width: int,
    radius: int,
) -> DataFrame:
    """Return the distinct passages around fingerprint hits. Each spans three item lengths, the hit in the second."""
    short = max(n for n in STRIDES if n <= width)
    lengths = sorted(n for n in item_window_lengths if n > short)
    index_exprs = ["item", "item_words", "length", "simhash AS target"]
    items = items.withColumn("item_words", F.size("words"))
    short_items = items.filter(F.col("own_length") <= short).select(anchors.columns)
    short_sequences = anchors.union(short_items).withColumn("words", _unigram_hashes())
    targets = compute_window_fingerprints(
        short_sequences, [short], stride=1, by_place=True
    ).selectExpr(*index_exprs)
    if lengths:
        hashed_items = items.withColumn("words", _short_word_bigram_hashes())
        windows = compute_window_fingerprints(hashed_items, lengths, stride=1).filter(
            "length = own_length"
        )
        targets = targets.union(windows.selectExpr(*index_exprs))
    probes = _build_probe_fingerprints(
        docs, lengths, short, min(STRIDES[short], width - short + 1)
    )
    start_expr = "int(greatest(start div item_words - 1, 0) * item_words)"
    passage_exprs = [
        f"{start_expr} AS passage_start",
        f"slice(spelled, {start_expr} + 1, 3 * item_words) AS passage",
    ]
    return hamming_join(
        probes,
        targets,
        radius,
        ["doc_id", *ROW_KEY, "item", "item_words", *passage_exprs],
    ).distinct()


def _build_probe_fingerprints(
    docs: DataFrame, lengths: Sequence[int], short: int, short_stride: int
) -> DataFrame:
    """Fingerprint windows of all ``lengths`` at their strides, plus ``short`` windows in every shingle, in one pass."""
    texts = docs.select("doc_id", *row_key(docs), _tokenize_words())
    texts = texts.withColumns(
        {
            "spelled": F.col("words"),
            "paired": _short_word_bigram_hashes(),
            "words": _unigram_hashes(),
        }
    )
    base_stride = STRIDES[min(lengths)] if lengths else short_stride
    rows = _with_simhashes(
        _with_window_starts(texts, short, base_stride), "paired", lengths
    ).withColumnRenamed("start", "step")
    rows = rows.withColumn(
        "ahead", F.explode(_array_literal(range(0, base_stride, short_stride)))
    )
    rows = _with_simhashes(
        rows.withColumn("start", F.expr("step + ahead")),
        "words",
        [short],
        by_place=True,
    )
    # Strides grow with length and each divides the next, so the lengths emitted at a position always form a prefix.
    simhashes = _simhash_array([short])
    for stride in sorted({STRIDES[length] for length in lengths}):
        aligned_simhashes = _simhash_array(
            [short, *(length for length in lengths if STRIDES[length] <= stride)]
        )
        simhashes = F.when(F.col("start") % stride == 0, aligned_simhashes).otherwise(
            simhashes
        )
    return _explode_windows(
        rows, ["doc_id", *ROW_KEY, "spelled"], simhashes, [short, *lengths]
    ).drop("word_count")


def _best_windows(hits: DataFrame, shingles: DataFrame, width: int) -> DataFrame:
    """Return the ``similarity`` and ``first_word`` of the best window for each document-item pair in ``hits``.

    Uses a sweep line. A shingle occurrence counts in the windows that contain it but no earlier occurrence. Its weight
    is added at the first such window and subtracted after the last, so one running sum scores all windows, even where
    passages overlap.
    """
    pair_keys = ["doc_id", *ROW_KEY, "item"]
    item_shingle_key = F.xxhash64("item", "words").alias("entry")
    passage_shingles = hits.select(
        "*", F.posexplode(_word_shingles("passage", width)).alias("offset", "words")
    )
    passage_shingles = passage_shingles.select(
        *pair_keys,
        "item_words",
        item_shingle_key,
        F.expr("passage_start + offset AS place"),
    )
    weights = materialize_lookup(
        shingles.select(item_shingle_key, "weight", "total_weight")
    )

    occurrence_window = Window.partitionBy(*pair_keys).orderBy("entry", "place")
    prev_position = F.when(
        F.lag("entry").over(occurrence_window) == F.col("entry"),
        F.lag("place").over(occurrence_window),
    )
    start_event = f"struct(greatest(place + {width} - item_words, earlier + 1, 0) AS first_word, weight AS change)"
    end_event = "struct(place + 1 AS first_word, -weight AS change)"
    running_weight = F.sum("change").over(
        Window.partitionBy(*pair_keys).orderBy("first_word")
    )
    return (
        salted_join(passage_shingles, weights, "entry", F.col("id_hash"))
        .withColumn("earlier", prev_position)
        .selectExpr(
            *pair_keys, "total_weight", f"inline(array({start_event}, {end_event}))"
        )
        .withColumn(
            "similarity", F.round(running_weight / F.col("total_weight"), _DECIMALS)
        )
        .groupBy(*pair_keys)
        .agg(
            F.expr("max(similarity) similarity"),
            F.expr("min_by(first_word, (-similarity, first_word)) first_word"),
        )
    )
