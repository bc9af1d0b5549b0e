"""Tests for PII seed detection against reference regexes, and for context pattern discovery. All PII here is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringwatch.llm.personal_data import find_personal_data, redact, with_spans
from ringwatch.llm.seed_entities import find_seed_spans
from tests.llm.brute_force import find_pii_seed_spans
from tests.llm.corpora import (
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"a@.-+_ (1",
    "b.c",
    "@d.e",
    "1.2.",
    "255",
    "256",
    "007",
    "+1 (20",
    "5550100",
    CARD_NUMBER,
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1500, deadline=None)
def test_seed_spans_match_reference_regexes(text):
    assert list(find_seed_spans(text)) == find_pii_seed_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "@a.b", "+1 ", "1 ", "+1(((("])
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    list(find_seed_spans(unit * 200_000))
    assert time.process_time() - start_time < 5


def test_bootstraps_new_pii_formats_from_seeds_via_context_patterns(either):
    texts = [f"reach me at user{i}@example.com" for i in range(200)]
    texts += [
        f"{context} HX-{i:05d}"
        for i in range(20)
        for context in ("reach me at", "my badge:")
    ]
    texts += [f"built in 2019-{i:04d}" for i in range(30)] + [
        f"hosted in 10.0.0.{i}" for i in range(10)
    ]
    texts += ["forwarded by spam@example.com"] * 100
    expected_redactions = {
        "Reach me at 020 7946 0958.": "Reach me at [IDENTIFIER].",
        "My badge: ZZ/77/1234, thanks": "My badge: [IDENTIFIER], thanks",
        "ask hx-00003 for it": "ask [IDENTIFIER] for it",
        "reach me at home": "reach me at home",
        "built in 2020-0001": "built in 2020-0001",
        "forwarded by relay-0042": "forwarded by relay-0042",
    }
    docs_df = make_corpus_df(either, enumerate([*expected_redactions, *texts]))
    detections = find_personal_data(docs_df)
    assert collect_sorted_tuples(redact(docs_df, detections))[
        : len(expected_redactions)
    ] == list(enumerate(expected_redactions.values()))
    expected_generations = {
        "at _": 1,
        "me at _": 1,
        "hosted in _": 1,
        "badge _": 2,
        "my badge _": 2,
    }
    assert (
        dict(collect_sorted_tuples(detections.patterns, "pattern", "generation"))
        == expected_generations
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, "long")
    cases = [
        (None, None, None, []),
        (None, "😀 a@example.com", "😀 [EMAIL]", [(2, 15, "email")]),
        (1, "", "", []),
        (1, f"pay {CARD_NUMBER}", "pay [CARD]", [(4, 23, "card")]),
        (1, f"pay {CARD_NUMBER}", "pay [CARD]", [(4, 23, "card")]),
        (2, "+1 192.0.2.10 55!", "[PHONE]!", [(0, 16, "phone"), (3, 13, "ip")]),
        (
            3,
            f"{long_text} 192.0.2.1",
            f"{long_text} [IP]",
            [(len(long_text) + 1, len(long_text) + 10, "ip")],
        ),
        (4, "1.2.3.256 or 4111 1111 1111 1112", "1.2.3.256 or 4111 1111 1111 1112", []),
    ]
    docs_df = make_corpus_df(
        spark, [case[:2] for case in cases], "spans", "id_hash", "kind"
    )
    detections = find_personal_data(docs_df)
    assert collect_sorted_tuples(
        with_spans(docs_df, detections), "doc_id", "spans"
    ) == sort_rows((case[0], case[3]) for case in cases)
    assert collect_sorted_tuples(redact(docs_df, detections)) == sort_rows(
        (case[0], case[2], "mine", "mine", "mine") for case in cases
    )


def test_handles_empty_input(spark):
    docs_df = make_corpus_df(spark, [])
    assert with_spans(docs_df, find_personal_data(docs_df)).collect() == []
