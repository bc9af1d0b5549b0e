"""Corpus jobs with production settings. Each takes a SparkSession and a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.llm.decontamination import find_contamination
from ringwatch.llm.languages import fit_language_model, identify_languages
from ringwatch.llm.mixing import mix_sources, compute_temperature_weights
from ringwatch.llm.near_duplicates import cluster_near_duplicates
from ringwatch.llm.personal_data import PII_KINDS, find_personal_data, with_spans
from ringwatch.llm.repeats import remove_duplicate_substrings
from ringwatch.llm.seed_entities import SEED_KINDS
from ringwatch.llm.tokens import count_tokens
from ringwatch.llm.top_k import build_index, search_top_k
from ringwatch.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from ringwatch.llm.urls import (
    ALLOW,
    BLOCK,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from ringwatch.sources.tables import get_table_path

SITE_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
# Gambling, adult, pharmacy and advertising sites, and pages without prose content.
BLOCKED_PATTERNS = (
    "^casino^",
    "^bets^",
    "||adult^",
    "^pills^",
    "||spam^",
    "||ads^",
    "/login^",
    "/cart/*?",
    ".exe|",
)

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(folder, name))


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the 25% holdout set."""
    labels = read_corpus_table(spark, folder, "labels").filter(~_is_in_fold(2, of=4))
    return fit_toxicity_model(read_corpus_table(spark, folder, "documents"), labels)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training order of all documents, downweighting large sources and upsampling small ones."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_temperature_weights(docs))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding self-matches."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return search_top_k(build_index(embeddings), embeddings.filter("vec_id % 100 = 0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every (document, benchmark item) pair in which the document contains the item."""
    return find_contamination(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict with the matching site ``rule``, or the matching ``pattern`` as a fallback."""
    sites = _create_literal_df(spark, SITE_RULES, "verdict", "host", "path")
    patterns = _create_literal_df(
        spark, [(BLOCK, pattern) for pattern in BLOCKED_PATTERNS], "verdict", "pattern"
    )
    classified = classify_urls(
        read_corpus_table(spark, folder, "pages"),
        compile_site_rules(sites).union(compile_pattern_rules(patterns)),
    )
    return classified.selectExpr(
        "page_id",
        "host",
        "path",
        "if(is_site, rule, NULL) AS rule",
        "verdict",
        "if(is_site, NULL, rule) AS pattern",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% of documents that are not ``held_out``."""
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", _is_in_fold(0, of=5)
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return per-document statistics and a hash of the remaining text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's seed counts by kind, a hash of its seed spans, and all spans as ``kind:start:end``."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def concat_spans(kinds: tuple[str, ...]) -> Column:
        return F.concat_ws(",", *map(format_spans, kinds))

    return with_spans(docs, find_personal_data(docs)).select(
        "doc_id",
        *[
            F.size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ],
        F.sha2(concat_spans(SEED_KINDS), 256).alias("base_sha256"),
        concat_spans(PII_KINDS).alias("spans"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(
        read_corpus_table(spark, folder, "documents"), tokenizer_path
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it reaches the filtering threshold."""
    scored = score_toxicity(
        read_corpus_table(spark, folder, "documents"),
        train_toxicity_model(spark, folder),
    )
    return scored.select(
        "doc_id",
        _is_in_fold(2, of=4).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[str]], *names: str
) -> DataFrame:
    records = [
        F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row)])
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*records)))
