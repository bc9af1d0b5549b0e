"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's reference text, using the suffix
automaton of that reference. A phrase costs the number of bits needed to locate it in the reference, which normalises
for references of different lengths. The language with the lowest total cost is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.llm.arrays import (
    lengths_to_offsets,
    batch_by_bytes,
    pack_words,
    unpack_bytes,
)
from ringwatch.llm.documents import sample_excerpt
from ringwatch.runtime.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_BATCH_BYTES = 2 * 1024 * 1024
_PASSAGE_BYTES = 128
# Parsing is vectorized over lanes of this length, so a phrase also ends at a lane boundary.
_LANE_BYTES = 512
_LENGTH_BITS = 8
_PADDING, _UNSEEN = 0, 1


@dataclass(frozen=True)
class LanguageModel:
    """The normalised reference text for each language."""

    specimens: Mapping[str, bytes]


def fit_language_model(
    labelled_df: DataFrame, sample_rows: int = 512, specimen_bytes: int = 32_768
) -> LanguageModel:
    """Fit a model on ``(doc_id, text, lang)``, skipping rows with a null language or no letters.

    Each language's reference text holds up to ``specimen_bytes`` of distinct passages, taken round-robin from at most
    ``sample_rows`` documents sampled by hash. The result does not depend on row order.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    candidates_df = valid_df.select(
        "lang", (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw"), "text"
    )
    # ``draw`` is uniform, so a language's row count gives a cutoff for its sample. Text above it is never shuffled.
    cutoff = F.greatest(F.min("draw"), (2 * sample_rows + 20) / F.count("*")).alias(
        "cutoff"
    )
    cutoffs = materialize(candidates_df.groupBy("lang").agg(cutoff))
    if cutoffs.count > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels.")
    candidates_df = candidates_df.join(F.broadcast(cutoffs.rows), "lang").filter(
        "draw <= cutoff"
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "text")
    )
    sample_df = candidates_df.withColumn("place", sample_rank).filter(
        F.col("place") <= sample_rows
    )
    sample_df = sample_df.select(
        "lang", "place", sample_excerpt(F.col("text"), specimen_bytes).alias("text")
    )
    by_language = sample_df.groupBy("lang")
    references_df = by_language.applyInArrow(
        lambda table: _build_reference_text(table, specimen_bytes),
        "lang string, text binary",
    )
    return LanguageModel(
        {language: bytes(text) for language, text in sorted(references_df.collect())}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``lang_score`` columns. Keeps every row and requires no shuffle.

    The prediction uses only ``text``, without truncation. The score is the relative cost margin over the second-best
    language: 0 for a tie, which is broken by language sort order, and 1 if the model has only one language. Texts that
    are null or have no letters, and all texts if the model is empty, get ``und`` with score 0.
    """
    languages = [*sorted(model.specimens), UNDETERMINED]

    @F.arrow_udf("language string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parsers = [
            PhraseParser(model.specimens[language]) for language in languages[:-1]
        ]
        for texts in chain.from_iterable(
            batch_by_bytes(batch, _BATCH_BYTES) for batch in batches
        ):
            language_indices, scores = _predict_languages(parsers, texts)
            yield pa.StructArray.from_arrays(
                [pa.array(languages).take(language_indices), scores],
                ["language", "score"],
            )

    prediction = identify("text")
    return docs.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )


class PhraseParser:
    """The suffix automaton of a reference text, as a flat table in which a missing transition starts a new phrase.

    States are stored as offsets into the table. The first rows, one per symbol, are the states entered when that
    symbol starts a new phrase, so the phrase count is the number of visits to those rows.
    """

    def __init__(self, reference_text: bytes) -> None:
        alphabet = {
            byte: symbol
            for symbol, byte in enumerate(sorted(set(reference_text)), _UNSEEN + 1)
        }
        self._symbols = bytes(
            [_PADDING, *(alphabet.get(byte, _UNSEEN) for byte in range(1, 256))]
        )
        self._width = root = len(alphabet) + 2
        transitions = build_suffix_automaton(reference_text.translate(self._symbols))
        table = np.tile(
            np.arange(self._width, dtype=np.int32), (root + len(transitions), 1)
        )
        for state, state_transitions in enumerate(transitions, root):
            for symbol, target in state_transitions.items():
                table[state, symbol] = root + target
        for symbol, target in transitions[0].items():
            table[symbol] = table[root + target]
        table[:, _PADDING] = root
        self._table = table.ravel() * self._width
        self.bits_per_phrase = np.log2(len(reference_text) + 1) + _LENGTH_BITS

    def count(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a zero-padded byte matrix."""
        symbols = np.frombuffer(
            lanes.tobytes().translate(self._symbols), np.uint8
        ).reshape(lanes.shape)
        states = np.full(lanes.shape[1], _UNSEEN * self._width, np.int32)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        for symbol_row in symbols:
            states = self._table.take(states + symbol_row)
            phrase_counts += states < self._width**2
        return phrase_counts


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return the transitions of the suffix automaton, which matches exactly the substrings of ``text`` from state 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, length, last = [-1], [0], 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][symbol]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            length.append(length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions


def _build_reference_text(sample: pa.Table, max_bytes: int) -> pa.Table:
    texts = sample.sort_by("place")["text"].combine_chunks()
    passages = [
        [
            text[start : start + _PASSAGE_BYTES]
            for start in range(0, len(text), _PASSAGE_BYTES)
        ]
        for batch in batch_by_bytes(texts, _BATCH_BYTES)
        for text in unpack_bytes(*pack_words(batch)).to_pylist()
    ]
    interleaved_passages = dict.fromkeys(
        chain.from_iterable(zip_longest(*passages, fillvalue=b""))
    )
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "text": [b"".join(interleaved_passages)[:max_bytes]],
        }
    )


def _predict_languages(
    parsers: list[PhraseParser], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index (``len(parsers)`` if undetermined) and its margin over the second best."""
    if not parsers:
        return np.zeros(len(texts), int), np.zeros(len(texts))
    normalised_texts = unpack_bytes(*pack_words(texts)).to_pylist()
    padded_texts = [text + bytes(-len(text) % _LANE_BYTES) for text in normalised_texts]
    lane_offsets = lengths_to_offsets(
        np.array([len(text) // _LANE_BYTES for text in padded_texts])
    )[:-1]
    lanes = (
        np.frombuffer(b"".join(padded_texts), np.uint8)
        .reshape(-1, _LANE_BYTES)
        .T.copy()
    )
    costs = [
        np.add.reduceat(parser.count(lanes), lane_offsets) * parser.bits_per_phrase
        for parser in parsers
    ]
    best_cost, second_cost = np.sort([*costs, np.full(len(texts), np.inf)], axis=0)[:2]
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    return np.where(has_letter, np.argmin(costs, axis=0), len(parsers)), np.where(
        has_letter, 1 - best_cost / second_cost, 0.0
    )
