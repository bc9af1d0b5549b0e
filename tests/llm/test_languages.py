"""Tests for cross-parsing against a substring-search reference, and for language prediction on held-out texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringwatch.llm.languages import (
    LanguageModel,
    PhraseParser,
    fit_language_model,
    identify_languages,
)
from ringwatch.runtime.literals import create_local_df
from tests.llm.corpora import (
    make_corpus_df,
    generate_text,
    collect_sorted_tuples,
    with_extra_columns,
)

# Synthetic languages; the first two share an alphabet.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka ri to mu se".split(),
    "bb": "ki ra tu me so".split(),
    "cc": "да не то ли мы".split(),
}
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 300, "bb": 10, "cc": 3}
    rows = [
        (i, generate_text(60, i, SYLLABLES_BY_LANGUAGE[language]), language)
        for language, count in doc_counts.items()
        for i in range(count)
    ]
    rows += [
        (None, None, "aa"),
        (None, "123", "digits"),
        (7, "unlabelled", None),
        rows[0],
    ]
    return fit_language_model(
        with_extra_columns(create_local_df(spark, rows, SCHEMA), "place", "draw"),
        100,
        specimen_bytes=8000,
    )


@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
@settings(deadline=None)
def test_phrase_count_matches_greedy_longest_match(reference_text, text):
    phrase_count, start = 0, 0
    while start < len(text):
        match_end = max(
            end
            for end in range(start, len(text) + 1)
            if text[start:end] in reference_text
        )
        phrase_count, start = phrase_count + 1, max(match_end, start + 1)
    padded_bytes = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert PhraseParser(reference_text.encode()).count(padded_bytes).tolist() == [
        phrase_count
    ]


def test_classifies_unseen_texts_from_bounded_training_sample(spark, model):
    languages = list(SYLLABLES_BY_LANGUAGE) * 30
    docs_df = make_corpus_df(
        spark,
        [
            (i, generate_text(8, -i - 1, SYLLABLES_BY_LANGUAGE[language]).title())
            for i, language in enumerate(languages)
        ],
    )
    predictions = collect_sorted_tuples(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "lang_score"
    )
    assert [language for _, language, _ in predictions] == languages
    assert all(0 < score < 1 for *_, score in predictions)
    assert (
        list(model.specimens) == list(SYLLABLES_BY_LANGUAGE)
        and len(model.specimens["aa"]) == 8000
    )


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    mixed_language_text = generate_text(
        20_000, 1, SYLLABLES_BY_LANGUAGE["aa"]
    ) + generate_text(400_000, 2, SYLLABLES_BY_LANGUAGE["bb"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … !"),
        (4, mixed_language_text),
        (None, "дане"),
        (None, "дане"),
    ]
    predictions_df = identify_languages(
        make_corpus_df(spark, rows, "lang_pred", "score"), model
    )
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "lang_pred",
        "score",
        "lang_score",
    ]
    predictions = [
        (language, score > 0)
        for _, language, score in collect_sorted_tuples(
            predictions_df, "doc_id", "lang_pred", "lang_score"
        )
    ]
    assert predictions == [("cc", True)] * 2 + [("und", False)] * 3 + [("bb", True)]


@pytest.mark.parametrize(
    "specimens, verdict",
    [
        ({"b": b"x", "a": b"x"}, ("a", 0.0)),
        ({"a": b"x"}, ("a", 1.0)),
        ({}, ("und", 0.0)),
    ],
)
def test_handles_ties_and_fewer_than_two_languages(spark, specimens, verdict):
    predictions_df = identify_languages(
        make_corpus_df(spark, [(1, "text")]), LanguageModel(specimens)
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred", "lang_score") == [verdict]


def test_handles_empty_input(spark, model):
    assert fit_language_model(create_local_df(spark, [], SCHEMA)) == LanguageModel({})
    assert identify_languages(make_corpus_df(spark, []), model).collect() == []
