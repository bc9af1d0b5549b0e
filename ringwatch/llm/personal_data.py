"""Detect and redact PII using bootstrapped pattern extraction (Brin, 1998; Agichtein and Gravano, 2000).

Validated email addresses, IP addresses, card numbers and phone numbers serve as seeds. The words around a mention
form its context patterns, such as ``reach me _``. Patterns and the distinct values they extract form a bipartite
graph over the whole corpus. A pattern is accepted when most of its values are trusted. Its remaining values then
become trusted and contribute to the scores of other patterns. This detects identifier formats that no rule covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ringwatch.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    materialize_lookup,
)
from ringwatch.llm.seed_entities import SEED_KINDS, Span, find_seed_spans
from ringwatch.operators.skew import lookup_join
from ringwatch.runtime.literals import create_empty_df
from ringwatch.runtime.scratch import MaterializedTable, materialize

DISCOVERED_KIND = "identifier"
PII_KINDS = (*SEED_KINDS, DISCOVERED_KIND)

# Matches a token containing a digit or an at sign. Digit groups may be separated by a single space.
_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w./@+-])[A-Za-z_./+-]*+[0-9@][\w./@+-]*+(?:(?<=[0-9]) [0-9][\w./@+-]*+)*+",
    re.ASCII,
)
_STRIP_CHARS = "_./@+-"
_MIN_CANDIDATE_CHARS = 6
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 48
_MASK_CHAR = "\0"
_MENTIONS_PER_BATCH = 10_000
_MENTION_SCHEMA = pa.schema(
    {
        **dict.fromkeys(ROW_KEY, pa.int64()),
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class PersonalDataResult:
    """PII detection result: the detected ``spans`` per row, and the accepted ``patterns`` for inspection."""

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.8, generations: int = 3
) -> PersonalDataResult:
    """Detect PII in the full text of every document, learning context patterns from the whole corpus.

    A pattern's confidence is ``sum(trust) / (count + 1)`` over its distinct values, so acceptance requires several
    values and duplicate documents have no effect. Seeds have trust 1. Other values take the highest confidence among
    their accepted patterns. A trusted value is reported in any context. ``generations`` caps the number of
    bootstrapping iterations to limit semantic drift. Null and empty texts produce no spans. Null or duplicate ids
    and empty input are supported.
    """
    texts = docs.where(docs["text"].rlike("[0-9@]")).select(*row_key(docs), "text")
    raw_mentions = texts.mapInArrow(
        _extract_mention_batches, from_arrow_schema(_MENTION_SCHEMA)
    )
    mentions = materialize(
        raw_mentions.withColumn("instance", F.xxhash64(F.lower("value"))).drop("value")
    )
    trusted, patterns = _bootstrap_patterns(mentions, min_confidence, generations)
    join_sizes = {"lookup_count": trusted.count, "row_count": mentions.count}
    pii_mentions = lookup_join(
        mentions.rows, trusted.rows, "instance", "left_semi", **join_sizes
    )
    spans = pii_mentions.groupBy(*ROW_KEY).agg(
        F.expr("sort_array(collect_set(struct(start, end, kind))) AS spans")
    )
    spans = materialize_lookup(spans, 56 * F.size("spans"))
    mentions.release()
    trusted.release()
    return PersonalDataResult(spans.rows, patterns)


def with_spans(docs: DataFrame, pii_result: PersonalDataResult) -> DataFrame:
    """Add a ``spans`` column, replacing any existing column of that name.

    The column is an array of ``(start, end, kind)`` sorted by start. Offsets are in code points and ``end`` is
    exclusive. Spans of different kinds may overlap.
    """
    joined = join_on_row_key(docs.drop("spans"), pii_result.spans, "left")
    return joined.withColumn("spans", F.coalesce(pii_result.spans["spans"], F.array()))


def redact(docs: DataFrame, pii_result: PersonalDataResult) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Overlapping spans use the first span's kind."""

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                None if text is None else _replace_spans(text, row_spans)
                for text, row_spans in rows
            ],
            pa.string(),
        )

    spans = pii_result.spans["spans"]
    text = docs["text"]
    redacted_text = F.coalesce(redact_udf(F.when(spans.isNotNull(), text), spans), text)
    return (
        join_on_row_key(docs, pii_result.spans, "left")
        .withColumn("text", redacted_text)
        .drop(spans)
    )


def _bootstrap_patterns(
    mentions: MaterializedTable, min_confidence: float, generations: int
) -> tuple[MaterializedTable, DataFrame]:
    """Return trusted ``(instance, trust)`` and accepted ``(pattern, confidence, instances, generation)`` rows."""
    edges = materialize(
        mentions.rows.select(
            "instance", F.explode("patterns").alias("pattern")
        ).distinct()
    )
    graph = edges.rows.withColumn("pattern_id", F.xxhash64("pattern"))
    seeds = mentions.rows.where(F.col("kind") != DISCOVERED_KIND)
    trusted = materialize(
        seeds.select("instance", F.lit(1.0).alias("trust")).distinct()
    )
    accepted = create_empty_df(
        graph.sparkSession,
        "pattern string, confidence double, instances long, generation int",
    )
    for generation in range(1, generations + 1):
        edge_trust = lookup_join(
            graph,
            trusted.rows,
            "instance",
            "left",
            lookup_count=trusted.count,
            row_count=edges.count,
        )
        scored = edge_trust.groupBy("pattern").agg(
            F.expr("round(sum(trust) / (count(*) + 1), 9) AS confidence"),
            F.expr("count(*) AS instances"),
            F.lit(generation).alias("generation"),
        )
        new_patterns = materialize(
            scored.where(F.col("confidence") >= min_confidence).join(
                accepted, "pattern", "left_anti"
            )
        )
        if not new_patterns.count:
            break
        accepted = accepted.union(new_patterns.rows)
        pattern_trust = new_patterns.rows.select(
            F.xxhash64("pattern").alias("pattern_id"),
            F.col("confidence").alias("trust"),
        )
        propagated_trust = lookup_join(
            graph,
            pattern_trust,
            "pattern_id",
            lookup_count=new_patterns.count,
            row_count=edges.count,
        )
        combined_trust = trusted.rows.union(
            propagated_trust.select("instance", "trust")
        )
        previous_trusted = trusted
        trusted = materialize(
            combined_trust.groupBy("instance").agg(F.max("trust").alias("trust"))
        )
        previous_trusted.release()
    edges.release()
    return trusted, accepted


def _extract_mention_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    mentions = (
        (id_hash.as_py(), text_hash.as_py(), *mention)
        for batch in batches
        for id_hash, text_hash, text in zip(*batch.columns)
        for mention in _extract_mentions(text.as_py())
    )
    while rows := list(islice(mentions, _MENTIONS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=_MENTION_SCHEMA)


def _extract_mentions(text: str) -> Iterator[tuple[str, int, int, str, list[str]]]:
    """Yield ``(kind, start, end, value, patterns)`` for each seed and each candidate outside the seed spans."""
    seeds = sorted(find_seed_spans(text), key=lambda span: span.start)
    parts, cursor = [], 0
    for _, start, end in seeds:
        parts += [text[cursor:start], _MASK_CHAR * (end - max(start, cursor))]
        cursor = max(cursor, end)
    masked_text = "".join([*parts, text[cursor:]])
    for kind, start, end in [*seeds, *_candidates(masked_text)]:
        yield kind, start, end, text[start:end], _extract_context_patterns(
            masked_text, start, end
        )


def _candidates(masked_text: str) -> Iterator[Span]:
    for match in _CANDIDATE_PATTERN.finditer(masked_text):
        start = match.end() - len(match[0].lstrip(_STRIP_CHARS))
        end = match.start() + len(match[0].rstrip(_STRIP_CHARS))
        if end - start >= _MIN_CANDIDATE_CHARS:
            yield Span(DISCOVERED_KIND, start, end)


def _extract_context_patterns(masked_text: str, start: int, end: int) -> list[str]:
    """Return patterns for the preceding unigram, preceding bigram and following bigram, never crossing a seed."""
    words_before = _WORD_PATTERN.findall(
        masked_text[max(0, start - _CONTEXT_CHARS) : start]
        .rpartition(_MASK_CHAR)[2]
        .lower()
    )
    words_after = _WORD_PATTERN.findall(
        masked_text[end : end + _CONTEXT_CHARS].partition(_MASK_CHAR)[0].lower()
    )
    patterns = [
        " ".join([*words_before[-count:], "_"])
        for count in (1, 2)
        if len(words_before) >= count
    ]
    return (
        [*patterns, " ".join(["_", *words_after[:2]])]
        if len(words_after) >= 2
        else patterns
    )


def _replace_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
