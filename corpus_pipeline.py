"""Build a training mixture from raw documents: filter toxicity, deduplicate, decontaminate, redact PII and mix sources.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. Its output is
written as Parquet to the cluster's shared checkpoint directory and read back by the next stage, so losing an executor
only recomputes tasks of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwatch.llm.decontamination import drop_contaminated
from ringwatch.llm.mixing import mix_sources, compute_temperature_weights
from ringwatch.llm.near_duplicates import drop_near_duplicates
from ringwatch.llm.personal_data import find_personal_data, redact
from ringwatch.llm.queries import (
    TOXICITY_THRESHOLD,
    read_corpus_table,
    train_toxicity_model,
)
from ringwatch.llm.toxicity import drop_toxic
from ringwatch.runtime.scratch import create_scratch_dir, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``. Null or empty texts and duplicate rows are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest id. Rows with blank text or a null id are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, regardless of their id. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept; those with null text are unchanged."""
    redacted_df = redact(docs, find_personal_data(docs))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row its positions in the training order, using the ``mix_sources`` schema. Null counts as a source."""
    return mix_sources(docs, compute_temperature_weights(docs))


# Every stage returns empty output for empty input, processes long texts untruncated, and passes extra columns through.
STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. A stage's intermediate data is released once the next output is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result_df.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs
