"""Tests that iterative jobs return the same results under repeated executor loss."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ringwatch.functions.risk import RiskPolicy
from ringwatch.graph.projection import UNDIRECTED
from ringwatch.plans.scores import build_risk_master
from ringwatch.sources.tables import Marketplace
from tests.comparison import assert_tables_equal


@contextmanager
def losing_executors(spark: SparkSession, first_pause: float) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    stop_event = threading.Event()

    def inject_failures() -> None:
        # Back off exponentially so the job can finish even on a slow machine.
        delay = first_pause
        while not stop_event.wait(delay):
            delay *= 1.15
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in java_context.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
        assert injector_thread.is_alive()
    finally:
        stop_event.set()
        injector_thread.join()


def test_batch_job_recovers_from_lost_shuffle_output_and_cached_blocks(
    spark, sample_data, store
):
    tables = Marketplace(spark, str(sample_data / "sf0.001"))
    expected_df = build_risk_master(tables, store, RiskPolicy(orientation=UNDIRECTED))
    with losing_executors(spark, first_pause=0.5):
        actual_df = build_risk_master(tables, store, RiskPolicy(orientation=UNDIRECTED))
    assert_tables_equal(actual_df, expected_df)
