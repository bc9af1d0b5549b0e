"""Tests for the models: held-out accuracy, convergence to the optimum and handling of degenerate input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringwatch.functions.clock import instant
from ringwatch.models.anomalies import score_seller_anomalies
from ringwatch.models.features import build_seller_features
from ringwatch.models.logistic import evaluate_predictions, fit_logistic
from ringwatch.models.segments import segment_sellers
from ringwatch.models.weights import fit_risk_weights
from ringwatch.plans import training
from ringwatch.queries import models as queries
from ringwatch.runtime.literals import create_local_df
from ringwatch.sources.tables import Marketplace
from tests.builders import (
    generate_edge_case_tables,
    make_timestamp,
    make_input_df,
    make_order,
    collect_sorted_rows,
    seller,
    warehouse,
    write_tables,
)

CUTOFF = make_timestamp(59)


@pytest.fixture
def tables(spark, sample_data):
    return Marketplace(spark, str(sample_data / "sf0.01"))


def evaluation(store, name):
    return store.table_set(name).read()[training.EVALUATION].first()


def values(df, column):
    return [value for (value,) in collect_sorted_rows(df, column)]


def test_auc_counts_ties_as_half_and_skips_unlabelled_rows(spark):
    scored_df = create_local_df(
        spark,
        [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.99, None)],
        "p double, label long",
    )
    assert collect_sorted_rows(evaluate_predictions(scored_df, "p", "label")) == [
        (2, 2, 0.5, 0.875)
    ]
    assert (
        evaluate_predictions(scored_df.where("label = 1"), "p", "label").first().roc_auc
        is None
    )


def test_single_class_labels_produce_constant_probability(spark):
    train_df = create_local_df(
        spark, [(1.0, 0), (None, 0), (3.0, 0)], "x double, label long"
    )
    assert (
        collect_sorted_rows(
            train_df.select(fit_logistic(train_df, ["x"], "label").probability())
        )
        == [(0.125,)] * 3
    )


def test_fraud_model_ranks_held_out_cases_well_without_label_leakage(tables, store):
    scored_df = training.train_fraud_model(tables, store, CUTOFF)
    assert evaluation(store, training.FRAUD_MODEL).roc_auc > 0.85
    expected = pytest.approx(
        dict(collect_sorted_rows(scored_df, "node_id", "fraud_probability")), abs=1e-8
    )
    assert (
        dict(collect_sorted_rows(training.score_with_fraud_model(tables, store)))
        == expected
    )
    label = F.col("confirmed_fraud")
    flipped_label = F.when(F.col("closed_at") >= instant(CUTOFF), 1 - label).otherwise(
        label
    )
    modified_tables = tables.with_table(
        "case_outcomes",
        tables.cases.withColumn("confirmed_fraud", flipped_label).repartition(3),
    )
    assert (
        dict(
            collect_sorted_rows(
                training.train_fraud_model(modified_tables, store, CUTOFF),
                "node_id",
                "fraud_probability",
            )
        )
        == expected
    )


def test_return_model_is_accurate_and_calibrated_without_label_leakage(tables, store):
    probabilities = values(
        training.train_return_model(tables, store, CUTOFF), "return_probability"
    )
    metrics = evaluation(store, training.RETURN_MODEL)
    assert metrics.roc_auc > 0.67
    assert metrics.mean_probability == pytest.approx(
        metrics.positives / (metrics.positives + metrics.negatives), abs=0.02
    )
    assert (
        values(
            training.score_with_return_model(tables, store, CUTOFF),
            "return_probability",
        )
        == probabilities
    )
    masked_label = F.when(
        F.col("ordered_at") < instant(CUTOFF), F.col("return_claimed")
    )
    modified_tables = tables.with_table(
        "seller_orders", tables.orders.withColumn("return_claimed", masked_label)
    )
    rescored_df = training.train_return_model(modified_tables, store, CUTOFF)
    assert values(rescored_df, "return_probability") == pytest.approx(
        probabilities, abs=1e-8
    )


@pytest.mark.parametrize(
    "rows", [generate_edge_case_tables(), {}], ids=["awkward", "empty"]
)
def test_every_row_is_scored_despite_missing_data(cramped, tmp_path, rows):
    input_dir = write_tables(tmp_path, **rows)
    seller_count = len({row["node_id"] for row in rows.get("sellers", [])})
    unlabelled_or_held_out_count = sum(
        row["return_claimed"] is None
        or row["ordered_at"] is None
        or row["ordered_at"] >= CUTOFF
        for row in rows.get("seller_orders", [])
    )
    for query, column, expected_count, max_score in [
        (queries.seller_fraud_model, "fraud_probability", seller_count, 1),
        (
            queries.return_claim_model,
            "return_probability",
            unlabelled_or_held_out_count,
            1,
        ),
        (queries.seller_anomaly_scores, "anomaly_score", seller_count, 100),
    ]:
        scores = values(query(cramped, input_dir), column)
        assert len(scores) == expected_count and all(
            0 <= score <= max_score for score in scores
        )


def fit_weights(spark, features, labels):
    sellers = [
        (node, rate, rank, int(flag))
        for node, (rate, rank, flag) in enumerate(features.tolist())
    ]
    sellers += [(-1, 14.5, 1.0, 1), (-2, 0.5, 1.0, None)]
    sellers_df = create_local_df(
        spark,
        sellers,
        "node_id long, return_rate double, pagerank double, fraud_flag long",
    )
    outcomes = [*enumerate(labels.tolist()), (-1, 1), (-2, 0), (-3, 1), (0, None)]
    case_rows = [
        {"seller_node_id": node, "confirmed_fraud": label} for node, label in outcomes
    ]
    cases_df = make_input_df(spark, "case_outcomes", case_rows)
    weight_rows = fit_risk_weights(
        sellers_df.drop("pagerank"), sellers_df.select("node_id", "pagerank"), cases_df
    ).collect()
    assert [row.term for row in weight_rows] == [
        "intercept",
        "return_rate",
        "pagerank",
        "fraud_flag",
    ]
    assert {row.example_count for row in weight_rows} == {len(labels)}
    return [row.weight for row in weight_rows]


def test_learned_weights_minimize_loss_despite_pagerank_outlier(spark):
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.random(300), [900, *rng.lognormal(size=299)], rng.random(300) < 0.2]
    )
    labels = (rng.random(300) < 1 / (1 + np.exp(2 - features @ [2, 0.05, 2]))).astype(
        int
    )
    design = np.column_stack([np.ones(300), features])
    ridge = np.diag([0.0, 1, 1, 1])
    optimum = np.zeros(4)
    for _ in range(50):
        p = 0.5 + np.tanh(design @ optimum / 2) / 2
        optimum -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + ridge,
            design.T @ (p - labels) + ridge @ optimum,
        )

    def loss(weights):
        return (
            np.sum(np.logaddexp(0, design @ weights) - labels * (design @ weights))
            + weights @ ridge @ weights / 2
        )

    assert loss(np.array(fit_weights(spark, features, labels))) <= 1.0001 * loss(
        optimum
    )
    assert fit_weights(spark, features, labels * 0) == [None] * 4


def test_segment_inertia_is_near_best_of_ten_k_means_runs(tables):
    segments_pdf = segment_sellers(tables.sellers, tables.orders).toPandas()
    points = np.column_stack(
        [
            np.log1p(segments_pdf.order_count),
            np.log1p(segments_pdf.warehouse_count),
            segments_pdf.return_share,
            segments_pdf.deviation_share,
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels):
        return sum(
            points[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in set(labels)
        )

    def run_k_means(seed):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 6, replace=False
        )
        for _ in range(100):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        return compute_inertia(labels)

    assert set(segments_pdf.segment) == set(range(6))
    assert compute_inertia(segments_pdf.segment.to_numpy()) <= 1.08 * min(
        map(run_k_means, range(10))
    )


@pytest.mark.parametrize("kinds", [0, 1, 6, 7])
def test_segments_are_non_empty_and_identical_sellers_share_a_segment(spark, kinds):
    sellers_df = make_input_df(spark, "sellers", [seller(node) for node in range(30)])
    order_rows = [
        make_order(node, 100) for node in range(2 * kinds) for _ in range(node // 2 + 1)
    ]
    orders_df = make_input_df(spark, "seller_orders", order_rows)
    assignments = set(
        collect_sorted_rows(
            segment_sellers(sellers_df, orders_df), "order_count", "segment"
        )
    )
    assert len(assignments) == kinds and {segment for _, segment in assignments} == set(
        range(min(kinds, 6))
    )


def test_injected_anomalies_rank_first_with_expected_main_signal(spark, tmp_path):
    rng = np.random.default_rng(0)
    orders = [
        make_order(
            node,
            int(rng.integers(100, 110)),
            float(rng.lognormal(12 if node == 2 else 5)),
            return_claimed=int(rng.random() < (0.9 if node == 0 else 0.1)),
            route_deviation=int(rng.random() < (0.9 if node == 1 else 0.1)),
        )
        for node in range(150)
        for _ in range(rng.integers(20, 40))
    ]
    single_returned_order = make_order(150, 100, 150.0, return_claimed=1)
    input_dir = write_tables(
        tmp_path,
        sellers=[seller(node) for node in range(152)],
        warehouses=[warehouse(node) for node in range(100, 110)],
        seller_orders=[*orders, single_returned_order],
    )
    scores_df = score_seller_anomalies(
        build_seller_features(Marketplace(spark, input_dir))
    )
    top_anomalies = dict(
        collect_sorted_rows(
            scores_df.where("anomaly_rank <= 3"), "node_id", "main_signal"
        )
    )
    assert top_anomalies.pop(0) in ("returns", "undeclared_returns")
    assert top_anomalies == {1: "route_deviations", 2: "order_size"}
    assert collect_sorted_rows(
        scores_df.where("node_id = 151"), "anomaly_score", "main_signal"
    ) == [(0.0, None)]


def test_anomaly_score_predicts_confirmed_fraud(tables):
    scores_df = score_seller_anomalies(build_seller_features(tables))
    scores_df = scores_df.selectExpr(
        "node_id AS seller_node_id", "anomaly_score / 100 AS p"
    )
    assert (
        evaluate_predictions(
            tables.cases.join(scores_df, "seller_node_id"), "p", "confirmed_fraud"
        )
        .first()
        .roc_auc
        > 0.75
    )
