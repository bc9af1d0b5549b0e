"""Tests that token counts of split texts match each tokenizer library's count for the full text."""

import random

import numpy as np
import pytest

from ringwatch.llm.tokens import count_tokens, find_punctuation_boundaries
from tests.llm.brute_force import get_tokenizer_path, make_reference_token_counter
from tests.llm.corpora import (
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

TEXT_FRAGMENTS = [
    *" \n\t\r'sé7!語😀",
    "  ",
    "\n\n",
    "the",
    "'ll",
    "<|endoftext|>",
    *"\u00a0\u0085\u2003\u3000\x1c",
]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_full_text_tokenization(spark, name):
    rng = random.Random(name)
    reference_count = make_reference_token_counter(get_tokenizer_path(name))
    rows = [(i, "".join(rng.choices(TEXT_FRAGMENTS, k=i % 25))) for i in range(4000)]
    counts_df = count_tokens(make_corpus_df(spark, rows), get_tokenizer_path(name))
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == [
        (doc_id, reference_count(text)) for doc_id, text in rows
    ]


def test_splits_texts_without_spaces_at_punctuation_and_preserves_counts(spark):
    content = np.frombuffer('{"a1":[2,b]}語。。é,語ア'.encode(), np.uint8)
    assert find_punctuation_boundaries(content, '",:。').tolist() == [4, 8, 15]
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    rng = random.Random(0)
    fragments = [
        *TEXT_FRAGMENTS,
        *'。、，ア中国_-.,/+="{}<|>',
        "'s",
        "'re",
        "42",
        "endoftext",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i % 40))) for i in range(20_000)]
    reference_count = make_reference_token_counter(tokenizer_path)
    counts_df = count_tokens(make_corpus_df(spark, rows), tokenizer_path)
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == [
        (doc_id, reference_count(text)) for doc_id, text in rows
    ]


def test_handles_edge_case_rows(spark):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [
        (None, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, generate_text(900, 1) * 1000),
        (4, "語" * 20_000),
        (5, " a"),
    ]
    counts_df = count_tokens(make_corpus_df(spark, rows, "n_tokens"), tokenizer_path)
    reference_count = make_reference_token_counter(tokenizer_path)
    assert collect_sorted_tuples(counts_df.drop("text")) == sort_rows(
        (doc_id, reference_count(text)) for doc_id, text in rows
    )
    assert count_tokens(make_corpus_df(spark, []), tokenizer_path).collect() == []
