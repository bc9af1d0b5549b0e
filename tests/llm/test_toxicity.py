"""Tests for the toxicity classifier on held-out texts. The insults are synthetic."""

import random

import pytest

from ringwatch.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from ringwatch.runtime.literals import create_local_df
from tests.llm.corpora import (
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_extra_columns,
    words,
)

INSULTS = ["grumbleworth", "snark", "blatherkin", "dimwick", "flopdoodle"]
BENIGN_LOOKALIKES = ["grumble", "snarkly", "doodle"]


def make_labelled_text(i):
    """Generate a deterministic text that is toxic when ``i`` is a multiple of five."""
    rng, tokens = random.Random(i), words(120, i)
    for word in [
        rng.choice(BENIGN_LOOKALIKES),
        *rng.sample(INSULTS, rng.randint(1, 3) if i % 5 == 0 else 0),
    ]:
        tokens.insert(rng.randrange(120), word)
    return " ".join(tokens)


def labels(spark, rows):
    return with_extra_columns(
        create_local_df(spark, rows, "doc_id long, toxic int"), "text"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((i, make_labelled_text(i)) for i in range(900)),
        *((i, make_labelled_text(0)) for i in range(900, 1000, 5)),
    ]
    label_rows = [
        *((i, int(i % 5 == 0)) for i, _ in rows),
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 0),
        (-2, 1),
    ]
    docs = make_corpus_df(spark, [*rows, rows[3], (-1, None), (None, "no id")], "toxic")
    return fit_toxicity_model(docs, labels(spark, label_rows), sample_rows=300)


def test_classifies_held_out_texts_accurately(spark, model):
    docs = make_corpus_df(
        spark, [(i, make_labelled_text(i)) for i in range(2000, 2500)]
    )
    scores = collect_sorted_tuples(score_toxicity(docs, model), "doc_id", "toxicity")
    assert sum((score >= 0.3) == (i % 5 == 0) for i, score in scores) >= 490
    assert sum(score for _, score in scores) / 500 == pytest.approx(0.2, abs=0.03)


def test_calibration_uses_unsampled_labels_and_counts_duplicates_once(spark):
    """Every toxic text contains an insult, but so do an equal number of texts in the much larger non-toxic class."""
    insult_rows = [
        (i, f"{generate_text(30, i)} blatherkin {generate_text(30, -i)}")
        for i in range(1, 241)
    ]
    clean_rows = [(i, generate_text(30, i)) for i in range(241, 12_000)]
    duplicate_rows = [(i, insult_rows[0][1]) for i in range(-200, 0)]
    rows = [*insult_rows, *clean_rows, *duplicate_rows]
    model = fit_toxicity_model(
        make_corpus_df(spark, rows),
        labels(spark, [(i, int(i <= 120)) for i, _ in rows]),
        sample_rows=400,
    )
    scores = [
        score
        for (score,) in collect_sorted_tuples(
            score_toxicity(make_corpus_df(spark, insult_rows), model), "toxicity"
        )
    ]
    assert sum(scores) / len(scores) == pytest.approx(0.5, abs=0.05)


def test_handles_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long_text = generate_text(100_000, "long")
    clean_rows = [(None, None), (1, ""), (2, "twice"), (2, "twice"), (3, long_text)]
    docs = make_corpus_df(
        spark,
        [*clean_rows, (4, f"{long_text} Blatherkin!"), (None, "GRUMBLEWORTH")],
        "toxicity",
    )
    assert collect_sorted_tuples(drop_toxic(docs, model)) == sort_rows(
        (*row, "mine") for row in clean_rows
    )
    assert [
        0 <= score <= 1
        for (score,) in collect_sorted_tuples(score_toxicity(docs, model), "toxicity")
    ] == [True] * 7


@pytest.mark.parametrize("known, expected", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, known, expected):
    docs = make_corpus_df(spark, [(1, "some text")])
    scored_df = score_toxicity(docs, fit_toxicity_model(docs, labels(spark, known)))
    assert scored_df.first().toxicity == pytest.approx(expected, abs=1e-4)


def test_empty_input_returns_empty_result(spark):
    docs = make_corpus_df(spark, [])
    assert (
        score_toxicity(
            docs, fit_toxicity_model(docs, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )
