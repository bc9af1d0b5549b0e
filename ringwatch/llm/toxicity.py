"""Compression-based toxicity scoring: a text window is toxic if a toxic zstandard dictionary compresses it better.

Toxic text consists mostly of non-toxic words, so independently trained dictionaries differ far more by noise than by
toxicity. They are therefore trained contrastively. The toxic dictionary holds words that cover the toxic sample and
are rare in the non-toxic one. The non-toxic (``ordinary``) dictionary holds hard negatives, i.e. non-toxic words that
resemble those, and is appended to the toxic one so that a similar but harmless word saves no bytes.

Logistic regression maps the bytes saved in a text's top windows to a probability. It is calibrated out of fold on all
labelled texts: each is measured with dictionaries trained without its near-duplicate group (the ``family`` column).
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.arrays import batch_by_bytes, pack_words, unpack_bytes
from ringwatch.llm.documents import sample_excerpt, materialize_lookup
from ringwatch.llm.lsh_forest import hash_shingles

_BATCH_BYTES = 1024 * 1024
_WINDOW_BYTES, _STEP_BYTES = 48, 32
_NUM_TOP_WINDOWS = 3
_MIN_MATCH_LENGTH = 6
# zstandard stores a block raw unless compression saves space. Appending these zeros to each window ensures it does.
_DICTIONARY_PREFIX = bytes(32)
_PADDING_BYTE = b"\1"

_NUM_FOLDS = 3
_GROUP_SHINGLE_WORDS = 5
_MIN_TEXTS, _MIN_LIFT, _MIN_COVER = 3, 20, 0.25
_MAX_WORD_BYTES = 64
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of two raw zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries and log-odds coefficients: an intercept and one weight per ``CompressionSavings.of`` feature."""

    dictionaries: CompressionDictionaries
    calibration: Sequence[float]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2000,
    sample_chars: int = 16_384,
    dictionary_bytes: int = 16_384,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels(doc_id, toxic)``.

    The dictionaries are trained on a bounded sample: ``sample_rows`` documents per class, selected by hash, with at
    most ``sample_chars`` of each. Calibration reads every labelled text in full and counts duplicates once. Null labels
    and ids are skipped, and a document is toxic if any of its labels is 1. If all labels are toxic, every text scores
    about 1; if none is, about 0.
    """
    docs = docs.select("doc_id", "text")
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    doc_labels = materialize_lookup(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = _sample_training_data(docs, doc_labels.rows, sample_rows, sample_chars)
    vocabularies = _extract_vocabularies(
        _normalize_texts(sample["text"].combine_chunks())
    )
    is_toxic = sample["toxic"].to_numpy() == 1
    folds = sample["family"].to_numpy() % _NUM_FOLDS

    def train_excluding_fold(fold: int) -> CompressionDictionaries:
        train_idx = np.flatnonzero(folds != fold)
        return train_dictionaries(
            [vocabularies[row] for row in train_idx],
            is_toxic[train_idx],
            dictionary_bytes,
        )

    savings_counts = _count_out_of_fold_savings(
        docs.join(doc_labels.rows, "doc_id"),
        [train_excluding_fold(fold) for fold in range(_NUM_FOLDS)],
    )
    doc_labels.release()
    return ToxicityModel(
        train_dictionaries(vocabularies, is_toxic, dictionary_bytes),
        _fit_calibration(savings_counts),
    )


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, using all its windows. Null is treated as empty (no bytes saved)."""
    intercept, *weights = model.calibration

    @F.arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = CompressionSavings(model.dictionaries)
        for batch in batches:
            savings = np.array(
                [scorer.of(normalized) for normalized in _normalize_texts(batch)]
            ).reshape(-1, len(weights))
            yield pa.array(_sigmoid(intercept + savings @ weights))

    return predict_probability(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column. The score depends only on ``text`` and requires no shuffle."""
    return docs.withColumn("toxicity", toxicity(docs["text"], model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and including duplicates."""
    return docs.filter(toxicity(docs["text"], model) < threshold)


class CompressionSavings:
    """Measures how many bytes the toxic dictionary saves over the non-toxic one."""

    def __init__(self, dictionaries: CompressionDictionaries) -> None:
        self._toxic = _build_compressor(dictionaries.toxic)
        self._ordinary = _build_compressor(dictionaries.ordinary)

    def of(self, text: bytes) -> tuple[float, float]:
        """Return the bytes saved in the best window of a normalised text, and the mean over its top windows."""
        compress_toxic = self._toxic.compress
        compress_ordinary = self._ordinary.compress
        windows = (
            text[start : start + _WINDOW_BYTES] + _DICTIONARY_PREFIX
            for start in range(0, len(text), _STEP_BYTES)
        )
        top_savings = heapq.nlargest(
            _NUM_TOP_WINDOWS,
            (
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ),
        )
        return max(top_savings, default=0), sum(top_savings) / _NUM_TOP_WINDOWS


def train_dictionaries(
    vocabularies: Sequence[Sequence[bytes]], is_toxic: np.ndarray, max_bytes: int
) -> CompressionDictionaries:
    """Train on the distinct words of each labelled text; each class contributes at most ``max_bytes`` bytes."""
    toxic_postings: dict[bytes, list[int]] = defaultdict(list)
    ordinary_counts: Counter[bytes] = Counter()
    for row, words in enumerate(vocabularies):
        if is_toxic[row]:
            for word in words:
                toxic_postings[word].append(row)
        else:
            ordinary_counts.update(words)
    prior_odds = is_toxic.sum() / max((~is_toxic).sum(), 1)
    discriminative_words = {
        word: rows
        for word, rows in toxic_postings.items()
        if len(rows)
        >= max(_MIN_TEXTS, _MIN_LIFT * prior_odds * (ordinary_counts[word] + 0.5))
        and len(word) <= _MAX_WORD_BYTES
    }
    toxic = _select_covering_words(discriminative_words, len(vocabularies), max_bytes)
    ordinary = _select_hard_negative_words(
        toxic,
        {
            word: n
            for word, n in ordinary_counts.items()
            if word not in discriminative_words
        },
        max_bytes,
    )
    # Keep the shared content at the same offsets in both dictionaries, so matches against it cost the same.
    padding = _PADDING_BYTE * 8
    return CompressionDictionaries(
        padding + toxic + ordinary + padding,
        padding + _PADDING_BYTE * len(toxic) + ordinary + padding,
    )


def _to_dictionary_entry(word: bytes) -> bytes:
    return b" " + word + b" "


def _select_covering_words(
    postings: dict[bytes, list[int]], text_count: int, max_bytes: int
) -> bytes:
    """Select words by greedy weighted set cover, halving a text's weight for each selected word it contains."""
    text_weights, content = np.ones(text_count), b""
    heap = sorted((-float(len(rows)), word) for word, rows in postings.items())
    while heap and len(content) < max_bytes:
        _, word = heapq.heappop(heap)
        gain = text_weights[postings[word]].sum()
        if gain < _MIN_COVER:
            continue
        if heap and gain < -heap[0][0]:
            heapq.heappush(heap, (-gain, word))
        else:
            text_weights[postings[word]] /= 2
            content += _to_dictionary_entry(word) + _PADDING_BYTE
    return content[:max_bytes]


def _select_hard_negative_words(
    toxic_content: bytes, word_counts: dict[bytes, int], max_bytes: int
) -> bytes:
    """Select the most frequent non-toxic words that cover all non-toxic substring matches in ``toxic_content``."""

    def iter_ngrams(text: bytes, length: int) -> Iterator[bytes]:
        return (text[start : start + length] for start in range(len(text) - length + 1))

    toxic_ngrams, content = set(iter_ngrams(toxic_content, _MIN_MATCH_LENGTH)), b""
    words = [word for word in word_counts if len(word) <= _MAX_WORD_BYTES]
    candidates = [
        word
        for word in words
        if not toxic_ngrams.isdisjoint(
            iter_ngrams(_to_dictionary_entry(word), _MIN_MATCH_LENGTH)
        )
    ]
    for entry in map(
        _to_dictionary_entry,
        sorted(candidates, key=lambda word: (-word_counts[word], word)),
    ):
        ngrams = (
            ngram
            for length in range(_MIN_MATCH_LENGTH, len(entry) + 1)
            for ngram in iter_ngrams(entry, length)
        )
        if len(content) < max_bytes and any(
            ngram in toxic_content and ngram not in content for ngram in ngrams
        ):
            content += entry + _PADDING_BYTE
    return content[:max_bytes]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    window_log = max(14, len(content).bit_length())
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_MIN_MATCH_LENGTH,
        window_log=window_log,
        chain_log=window_log,
        hash_log=window_log + 2,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    for batch in batch_by_bytes(texts, _BATCH_BYTES):
        yield from unpack_bytes(*pack_words(batch)).to_pylist()


def _compute_duplicate_group_keys(texts: pa.Array) -> np.ndarray:
    """Return each text's minimum shingle hash (MinHash), shared by its exact duplicates and most near-duplicates."""
    # Append a space so that even an empty text has a shingle.
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    hashed_batches = (
        hash_shingles(batch, _GROUP_SHINGLE_WORDS)
        for batch in batch_by_bytes(padded, _BATCH_BYTES)
    )
    return np.concatenate(
        [
            np.minimum.reduceat(hashes, offsets[:-1])
            for hashes, offsets in hashed_batches
        ]
    ).view(np.int64)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, rows_per_class: int, max_chars: int
) -> pa.Table:
    """Return a ``(toxic, family, text)`` sample with one text per class and near-duplicate group.

    Without deduplication, every word of a heavily duplicated text would look discriminative.
    """
    ordinary_df, toxic_df = (
        labels.filter(f"toxic = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_class)
        for label in (0, 1)
    )
    group_key_udf = F.arrow_udf(
        lambda texts: pa.array(_compute_duplicate_group_keys(texts)), "long"
    )
    sampled_df = docs.join(
        F.broadcast(ordinary_df.union(toxic_df)), "doc_id"
    ).withColumn("family", group_key_udf("text"))
    deduplicated_df = sampled_df.groupBy("toxic", "family").agg(
        F.max(sample_excerpt(F.col("text"), max_chars)).alias("text")
    )
    return deduplicated_df.toArrow().sort_by(
        [("toxic", "ascending"), ("family", "ascending")]
    )


def _count_out_of_fold_savings(
    labeled_df: DataFrame, fold_dictionaries: Sequence[CompressionDictionaries]
) -> pa.Table:
    """Count near-duplicate groups per class and pair of savings, as ``(toxic, best, mean, count)``.

    A saving is an integer byte count within one window, so the result stays small regardless of the number of labels.
    """

    @F.arrow_udf("family long, best double, mean double")
    def measure_savings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorers = [
            CompressionSavings(dictionaries) for dictionaries in fold_dictionaries
        ]
        for batch in batches:
            group_keys = _compute_duplicate_group_keys(batch)
            savings = [
                scorers[fold].of(normalized)
                for fold, normalized in zip(
                    group_keys % _NUM_FOLDS, _normalize_texts(batch)
                )
            ]
            yield pa.StructArray.from_arrays(
                [group_keys, *np.array(savings, float).T], ["family", "best", "mean"]
            )

    savings_df = (
        labeled_df.select("toxic", measure_savings("text").alias("found"))
        .select("toxic", "found.*")
        .distinct()
    )
    return savings_df.groupBy("toxic", "best", "mean").count().toArrow()


def _extract_vocabularies(texts: Iterable[bytes]) -> list[list[bytes]]:
    """Return the distinct words of each text, interned so that each word is held in memory only once."""
    interned: dict[bytes, bytes] = {}
    return [
        [interned.setdefault(word, word) for word in set(text.split())]
        for text in texts
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _fit_calibration(savings_counts: pa.Table) -> list[float]:
    """Fit a count-weighted logistic regression on the savings by Newton's method, sorting for deterministic sums."""
    savings_counts = savings_counts.sort_by(
        [(name, "ascending") for name in savings_counts.column_names]
    )
    is_toxic, max_savings, mean_savings, weights = (
        savings_counts[name].to_numpy() for name in ("toxic", "best", "mean", "count")
    )
    base_rate = np.clip(weights @ is_toxic / max(weights.sum(), 1), 1e-6, 1 - 1e-6)
    coefficients = np.array([np.log(base_rate / (1 - base_rate)), 0.0, 0.0])
    if is_toxic.any() and not is_toxic.all():
        features = np.column_stack(
            [np.ones(len(savings_counts)), max_savings, mean_savings]
        )
        ridge = np.diag([1e-6, _L2_PENALTY, _L2_PENALTY])
        for _ in range(200):
            predictions = _sigmoid(features @ coefficients)
            gradient = (
                features.T @ (weights * (is_toxic - predictions)) - ridge @ coefficients
            )
            step = np.linalg.solve(
                (features.T * weights * predictions * (1 - predictions)) @ features
                + ridge,
                gradient,
            )
            coefficients += step / max(1.0, 4 * np.abs(step).max())
    return coefficients.tolist()
