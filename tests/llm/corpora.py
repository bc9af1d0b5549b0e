"""Builders for small test corpora. All text is generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.runtime.literals import create_local_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zü é".split()
PYTHON_PLAN_NODE_PATTERN = regex.compile("Python|Pandas|InArrow|ExistingRDD")


def words(count: int, seed: object, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    word_count: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(word_count, seed, syllables))


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def build_shingles(
    tokens: Sequence[str], shingle_size: int = 5
) -> set[tuple[str, ...]]:
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(len(tokens) - shingle_size + 1)
    }


def make_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame, with ``extra_columns`` all set to ``"mine"``."""
    return with_extra_columns(
        create_local_df(spark, rows, "doc_id long, text string"), *extra_columns
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.coalesce(3).select("*", *[F.lit("mine").alias(name) for name in names])


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_python_nodes(df: DataFrame) -> bool:
    return bool(PYTHON_PLAN_NODE_PATTERN.search(get_executed_plan(df)))
