"""Fit weights for the three risk score features from investigation outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringwatch.models.fraud import get_labeled_cases
from ringwatch.models.logistic import INTERCEPT, fit_logistic
from ringwatch.operators.skew import lookup_join
from ringwatch.runtime.literals import create_local_df

FEATURE_COLUMNS = ("return_rate", "pagerank", "fraud_flag")


def fit_risk_weights(
    current_sellers: DataFrame, pagerank: DataFrame, cases: DataFrame
) -> DataFrame:
    """Fit a logistic regression and return its coefficients as ``(term, weight, example_count)``.

    Features are left unscaled so that the weights are comparable to those of the risk score. The training examples
    are the labeled cases whose seller has a non-null fraud flag and a return rate between 0 and 1. The objective is
    the summed log loss plus an L2 penalty of half the squared feature weights. The weights are null unless both
    classes are present.
    """
    features_df = current_sellers.filter(
        "fraud_flag IS NOT NULL AND return_rate BETWEEN 0 AND 1"
    ).join(pagerank, "node_id")
    training_df = lookup_join(
        get_labeled_cases(cases),
        features_df.select("node_id", *FEATURE_COLUMNS),
        "node_id",
    )
    model = fit_logistic(
        training_df, FEATURE_COLUMNS, "confirmed_fraud", penalty=1.0, standardise=False
    )
    weights = dict(model.weights)
    if weights:
        weights[INTERCEPT] = model.intercept - sum(
            model.weights[name] * model.means[name] for name in FEATURE_COLUMNS
        )
    weight_rows = [
        (term, weights.get(term), model.example_count)
        for term in (INTERCEPT, *FEATURE_COLUMNS)
    ]
    return create_local_df(
        current_sellers.sparkSession,
        weight_rows,
        "term string, weight double, example_count long",
    )
