"""Tests for bit-sliced top-k search against brute-force integer inner products."""

import math
import random

import pytest
from pyspark.errors import PythonException

from ringwatch.llm.top_k import build_index, search_top_k
from ringwatch.runtime.literals import create_local_df
from tests.llm.corpora import collect_sorted_tuples, with_extra_columns


def create_vectors_df(spark, rows):
    return with_extra_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>"),
        "block",
        "vector",
        "score",
    )


def brute_force_top_k(rows, k):
    quantized_vectors = {}
    for vec_id, vector in rows:
        if (
            vec_id is not None
            and vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        ):
            quantized_vectors[vec_id] = max(
                quantized_vectors.get(vec_id, []),
                [math.floor(1024 * x) for x in vector],
            )
    for query_id, query in sorted(quantized_vectors.items()):
        negated_scores = [
            (-sum(map(int.__mul__, query, candidate)), i)
            for i, candidate in quantized_vectors.items()
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -negated_score)
            for rank, (negated_score, i) in enumerate(sorted(negated_scores)[:k], 1)
        )


def search(spark, rows, k=10, block_rows=70):
    vectors_df = create_vectors_df(spark, rows)
    return collect_sorted_tuples(
        search_top_k(
            build_index(vectors_df, block_rows=block_rows),
            vectors_df,
            k,
            block_rows=2 * block_rows,
        )
    )


@pytest.mark.parametrize("spread", [0.002, 0.3, 5000])
def test_scores_and_ties_match_brute_force_across_blocks(spark, spread):
    rng = random.Random(spread)
    rows = [(i - 50, [rng.gauss(0, spread) for _ in range(7)]) for i in range(160)]
    rows += [(1000 + i, rows[0][1]) for i in range(80)]
    assert search(spark, rows) == list(brute_force_top_k(rows, 10))


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, [1.0, -2.0]), (1, [1.0, -2.0]), (2, [0.5, 0.5]), (2, [0.25, 9.0])],
        *[
            (3, None),
            (4, [None, 1.0]),
            (5, [math.nan, 1.0]),
            (6, [-math.inf, 1.0]),
            (None, [1.0, 1.0]),
        ],
        *[(7, []), (8, [0.0, 0.0]), (9, [-1e-9]), (10, [1.0, 1.0, 4.0])],
    ]
    assert (
        search(spark, rows, block_rows=3)
        == search(spark, rows)
        == list(brute_force_top_k(rows, 10))
    )


def test_empty_or_single_row_input_returns_no_neighbors(spark):
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    for indexed_df, queries_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        neighbors_df = search_top_k(build_index(indexed_df), queries_df)
        assert neighbors_df.count() == 0
    assert neighbors_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]


def test_raises_on_score_overflow(spark):
    with pytest.raises(PythonException, match="smaller scale"):
        search(spark, [(1, [1e9]), (2, [1e9])])
