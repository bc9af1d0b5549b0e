"""Logistic regression models that are fitted with MLlib, stored as a weights table and scored as a column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringwatch.functions.aggregates import sum_or_zero
from ringwatch.models.scaling import center_column, get_mean, moment_aggregates
from ringwatch.runtime.literals import create_local_df
from ringwatch.runtime.scratch import materialize

INTERCEPT = "intercept"

_AUC_DECIMALS = 4


@dataclass(frozen=True)
class LogisticModel:
    """A model with log-odds ``intercept + sum(weight * (feature - mean))``. Nulls are imputed with the training mean."""

    intercept: float
    weights: dict[str, float]
    means: dict[str, float]
    example_count: int

    def probability(self) -> Column:
        """Return the predicted probability, never null. Rounding to nine decimals hides summation-order noise."""
        terms = [
            weight
            * F.coalesce(F.col(name).cast("double") - self.means[name], F.lit(0.0))
            for name, weight in sorted(self.weights.items())
        ]
        return F.round(1 / (1 + F.exp(-sum(terms, F.lit(self.intercept)))), 9)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per term."""
        terms = {INTERCEPT: self.intercept, **self.weights}
        rows = [
            (term, weight, self.means.get(term), self.example_count)
            for term, weight in terms.items()
        ]
        return create_local_df(
            spark, rows, "term string, weight double, mean double, example_count long"
        ).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> LogisticModel:
        """Load a model from the output of ``as_table``."""
        terms = {row.term: row for row in table.collect()}
        intercept = terms.pop(INTERCEPT)
        weights = {name: row.weight for name, row in terms.items()}
        return cls(
            intercept.weight,
            weights,
            {name: row.mean for name, row in terms.items()},
            intercept.example_count,
        )


def fit_logistic(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float = 3.0,
    standardise: bool = True,
) -> LogisticModel:
    """Fit a logistic regression, minimising the summed log loss plus ``penalty / 2`` times the squared feature weights.

    With ``standardise``, the penalty applies to the weights of the standardised features. Unless both classes are
    present, the model is intercept-only and predicts the smoothed positive rate.
    """
    training_table = materialize(
        examples.select(
            *[F.col(name).cast("double") for name in (*feature_cols, label_col)]
        ),
        positives=sum_or_zero(label_col),
        **moment_aggregates(feature_cols),
    )
    try:
        count = training_table.count
        positives = training_table.metrics["positives"]
        if not 0 < positives < count:
            return LogisticModel(
                math.log((positives + 0.5) / (count - positives + 0.5)), {}, {}, count
            )
        means = {name: get_mean(training_table, name) for name in feature_cols}
        features = array_to_vector(
            F.array(*[center_column(training_table, name) for name in feature_cols])
        )
        # MLlib averages the loss over the examples, so divide the penalty by the example count as well.
        estimator = LogisticRegression(
            labelCol=label_col, regParam=penalty / count, standardization=standardise
        )
        model = estimator.fit(
            training_table.rows.select(label_col, features.alias("features"))
        )
        return LogisticModel(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
            means,
            count,
        )
    finally:
        training_table.release()


def evaluate_predictions(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row of ``positives``, ``negatives``, ``mean_probability`` and ``roc_auc`` over rows labelled 0 or 1.

    Probabilities are aggregated into 10,001 bins, so the cumulative sum runs over bins rather than individual rows.
    """
    bins_df = (
        predictions.filter(F.col(label_col).isin(0, 1))
        .groupBy(F.round(probability_col, _AUC_DECIMALS).alias("bin"))
        .agg(
            F.count_if(F.col(label_col) == 1).alias("ones"),
            F.count_if(F.col(label_col) == 0).alias("zeros"),
            F.sum(probability_col).alias("mass"),
        )
        .withColumn(
            "zeros_beaten",
            F.sum("zeros").over(Window.orderBy("bin")) - F.col("zeros") / 2,
        )
    )
    return bins_df.agg(
        sum_or_zero("ones").alias("positives"),
        sum_or_zero("zeros").alias("negatives"),
        F.expr("sum(mass) / sum(ones + zeros)").alias("mean_probability"),
        F.expr(
            "try_divide(sum(ones * zeros_beaten), double(sum(ones)) * sum(zeros))"
        ).alias("roc_auc"),
    )
