"""Tests for the risk formula, text normalization and UTC time helpers."""

from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ringwatch.functions.clock import as_utc, utc_date, utc_hour
from ringwatch.functions.risk import RiskPolicy
from ringwatch.functions.text import normalize_identifier, normalize_label
from ringwatch.operators.scoring import with_directed_risk, with_risk
from ringwatch.runtime.literals import create_local_df
from tests.builders import make_timestamp, collect_sorted_rows

INPUT_SCHEMA = "return_rate double, pagerank_score double, fraud_flag long"


def compute_risk_scores(spark, *rows, **options):
    return [
        row[-2:]
        for row in with_risk(
            create_local_df(spark, rows, INPUT_SCHEMA), **options
        ).collect()
    ]


def test_risk_levels_use_unrounded_score_and_exclusive_thresholds(spark):
    assert compute_risk_scores(
        spark, (0.2334, 0.15, 1), (0.2, 0.2, 1), (0.9, 0.15, 0), (0.9001, 0.15, 0)
    ) == [
        (60.0, "HIGH"),
        (60.0, "MEDIUM"),
        (30.0, "LOW"),
        (30.0, "MEDIUM"),
    ]


def test_null_input_returns_null_score_and_low_level(spark):
    assert (
        compute_risk_scores(spark, (None, 0.15, 1), (0.99, None, 1), (0.99, 0.15, None))
        == [(None, "LOW")] * 3
    )


def test_score_is_not_capped_and_does_not_overflow(spark):
    actual = compute_risk_scores(
        spark, (14.5, 0.15, 0), (-1.0005, 0.15, 0), (1e300, 0.15, 2**62)
    )
    assert actual == [(438.0, "HIGH"), (-27.02, "LOW"), (30 * 1e300, "HIGH")]


def test_weights_and_thresholds_are_configurable(spark):
    policy = RiskPolicy(10, 1, 5, high_above=9, medium_above=2)
    assert compute_risk_scores(spark, (0.5, 1.0, 1), (0.2, 1.0, 0), policy=policy) == [
        (11.0, "HIGH"),
        (3.0, "MEDIUM"),
    ]


def test_scores_match_exact_arithmetic_for_all_four_decimal_rates(spark):
    rates_df = spark.range(10_001).selectExpr(
        "id", "id / 10000 AS return_rate", "explode(array(0, 1)) AS fraud_flag"
    )
    for row in with_directed_risk(rates_df).collect():
        exact_score = 30 * Decimal(row.id) / 10_000 + 3 + 50 * row.fraud_flag
        assert row.risk_score == float(
            exact_score.quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        assert row.risk_level == (
            "HIGH" if exact_score > 60 else "MEDIUM" if exact_score > 30 else "LOW"
        )


def test_normalization_changes_case_of_ascii_only(spark):
    # Deliberately malformed synthetic text.
    texts_df = create_local_df(
        spark,
        [(" ab-1 2 ",), ("--",), ("  ",), (None,), ("ÉCHOß",), ("\tX",)],
        "text string",
    )
    assert [
        tuple(row)
        for row in texts_df.select(
            normalize_identifier("text"), normalize_label("text")
        ).collect()
    ] == [
        ("AB12", "ab-1 2"),
        (None, "--"),
        (None, None),
        (None, None),
        ("CHO", "Échoß"),
        ("X", "\tx"),
    ]


def test_utc_date_and_hour_ignore_session_timezone_and_floor_before_epoch(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)
    timestamps_df = create_local_df(
        spark,
        [(before_epoch,), (make_timestamp(1, microseconds=-1),), (make_timestamp(1),)],
        "time timestamp",
    )
    assert collect_sorted_rows(
        timestamps_df.select(utc_date("time"), utc_hour(F.col("time")))
    ) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=timezone.utc)),
        (date(2025, 1, 1), make_timestamp(hours=23)),
        (date(2025, 1, 2), make_timestamp(1)),
    ]


def test_naive_datetime_is_treated_as_utc():
    assert as_utc(datetime(2025, 1, 2)) == make_timestamp(1)
