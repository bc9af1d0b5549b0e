"""Tests for suffix bucket ordering and substring deduplication against brute-force references."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringwatch.llm.repeats import remove_duplicate_substrings
from ringwatch.llm.suffix_buckets import compute_bucket_pointers
from tests.llm.brute_force import find_repeated_spans
from tests.llm.corpora import make_corpus_df, replace_random_words, generate_text


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    }


@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"abababab", b"\0" * 9]), max_size=12)
    ),
    st.integers(8, 40),
)
@settings(deadline=None)
def test_bucket_pointers_sort_suffixes_to_given_depth(fragment_lists, depth):
    strings = [b"".join(fragments) for fragments in fragment_lists]
    content = b"".join(strings)
    offsets = [0, *accumulate(map(len, strings))]
    pointers = compute_bucket_pointers(
        np.frombuffer(content, np.uint8), np.array(offsets), depth
    )
    suffix_starts = [
        start
        for begin, end in zip(offsets, offsets[1:])
        for start in range(begin, end - depth + 1)
    ]
    buckets = sorted(
        {(pointers[start], content[start : start + depth]) for start in suffix_starts}
    )
    assert [prefix for _, prefix in buckets] == sorted(
        {prefix for _, prefix in buckets}
    )
    assert len(dict(buckets)) == len(buckets)


@pytest.mark.parametrize(
    "session, min_bytes, bucket_rows",
    [("spark", 100, 2000), ("cramped", 100, 2), ("spark", 13, 5)],
)
def test_substring_deduplication_matches_brute_force(
    request, session, min_bytes, bucket_rows
):
    rng = random.Random(min_bytes)
    passage = generate_text(80, "passage")
    texts = [
        generate_text(20, i)
        + passage[rng.randrange(60) : rng.randrange(90, 400)]
        + generate_text(9, -i)
        for i in range(60)
    ]
    texts += [
        replace_random_words(generate_text(300, "original"), i % 5, i)
        for i in range(12)
    ]
    texts += [
        "a" * 700,
        "ab" * 50,
        "ab" * 51,
        "xyz é " * 90,
        "".join(rng.choices("01", k=3000)),
    ]
    rows = list(zip(rng.sample(range(-40, 400), len(texts)), texts))
    deduplicated_df = remove_duplicate_substrings(
        make_corpus_df(request.getfixturevalue(session), rows), min_bytes, bucket_rows
    )
    assert collect_by_doc_id(deduplicated_df) == find_repeated_spans(rows, min_bytes)


def test_handles_edge_case_rows(spark):
    first_text = "é" + "x1" * 24 + "y" * 49
    second_text = generate_text(40, 2)
    long_text = generate_text(60_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, first_text),
        (4, first_text),
        (5, second_text[:70]),
        (6, second_text[70:]),
        (7, second_text),
    ]
    rows += [
        (8, f"{long_text} {long_text[5000:200_000]}"),
        (9, long_text[-150:]),
        (10, f"{first_text}é"),
        (11, f"{first_text}è"),
    ]
    docs_df = make_corpus_df(
        spark,
        [*rows, rows[7], (7, "a smaller text"), (None, long_text[:500])],
        "spans",
        "start",
        "lone",
        "kept",
    )
    assert collect_by_doc_id(
        remove_duplicate_substrings(docs_df)
    ) == find_repeated_spans(rows, 100)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_corpus_df(spark, [])).collect() == []
