"""Train the models, evaluate them on an out-of-time test set, and store them for later scoring."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from ringwatch.models.features import build_seller_features
from ringwatch.models.fraud import (
    get_labeled_cases,
    fit_fraud_model,
    build_fraud_features,
    predict_fraud_probabilities,
)
from ringwatch.models.logistic import LogisticModel, evaluate_predictions
from ringwatch.models.returns import ReturnHistory
from ringwatch.operators.skew import lookup_join
from ringwatch.runtime.scratch import materialize
from ringwatch.sources.store import Store
from ringwatch.sources.tables import Marketplace, filter_by_period

log = logging.getLogger(__name__)

FRAUD_MODEL = "seller_fraud_model"
RETURN_MODEL = "return_claim_model"
WEIGHTS, EVALUATION = "weights", "evaluation"


def _publish_model(
    store: Store, name: str, model: LogisticModel, evaluation: DataFrame
) -> None:
    published_tables = store.table_set(name).publish(
        {WEIGHTS: model.as_table(store.spark), EVALUATION: evaluation}
    )
    log.info(
        "%s on the later period: %s",
        name,
        published_tables[EVALUATION].first().asDict(),
    )


def load_model(store: Store, name: str) -> LogisticModel:
    """Load the latest stored version of a model."""
    return LogisticModel.from_table(store.table_set(name).read()[WEIGHTS])


def train_fraud_model(tables: Marketplace, store: Store, cutoff: datetime) -> DataFrame:
    """Train on cases closed before ``cutoff``, report ROC AUC on later cases, and score every seller."""
    features = materialize(build_fraud_features(build_seller_features(tables))).rows
    cases = get_labeled_cases(tables.cases)
    train_cases = filter_by_period(cases, None, cutoff, "closed_at")
    model = fit_fraud_model(features, train_cases)
    predictions = predict_fraud_probabilities(features, model, train_cases)
    test_predictions = lookup_join(
        filter_by_period(cases, cutoff, None, "closed_at"), predictions, "node_id"
    )
    _publish_model(
        store,
        FRAUD_MODEL,
        model,
        evaluate_predictions(test_predictions, "fraud_probability", "confirmed_fraud"),
    )
    return predictions


def score_with_fraud_model(tables: Marketplace, store: Store) -> DataFrame:
    """Return ``(node_id, fraud_probability)`` for the current sellers using the stored model, without retraining."""
    probability = load_model(store, FRAUD_MODEL).probability()
    return build_fraud_features(build_seller_features(tables)).select(
        "node_id", probability.alias("fraud_probability")
    )


def train_return_model(
    tables: Marketplace, store: Store, cutoff: datetime
) -> DataFrame:
    """Train on labelled orders placed before ``cutoff``, score the rest, and report ROC AUC on the later orders."""
    history = ReturnHistory(tables.sellers, tables.orders, cutoff)
    model = history.fit()
    predictions = history.score(model)
    test_predictions = filter_by_period(predictions, cutoff, None, "ordered_at")
    _publish_model(
        store,
        RETURN_MODEL,
        model,
        evaluate_predictions(test_predictions, "return_probability", "return_claimed"),
    )
    return predictions


def score_with_return_model(
    tables: Marketplace, store: Store, cutoff: datetime
) -> DataFrame:
    """Score orders placed at or after ``cutoff`` with the stored model, using seller history before the cutoff."""
    return ReturnHistory(tables.sellers, tables.orders, cutoff).score(
        load_model(store, RETURN_MODEL)
    )
