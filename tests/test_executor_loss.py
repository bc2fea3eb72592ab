"""Tests that job results are unchanged when simulated executor loss repeatedly drops all shuffle output and cached data."""

import threading
from contextlib import contextmanager

import pytest

from tests.definitions import check_queries_concurrently

JOBS = [
    "batch_publish_metrics",
    "late_data_restatement",
    "sensor_assignment_history",
    "sensor_outages",
    "stream_confirmed_congestion",
    "stream_dedupe_readings",
    "stream_ingest",
    "zone_traffic_timeline",
]


@contextmanager
def losing_executor_data(spark, every_seconds):
    """Periodically drop shuffle output and cached RDDs, yielding a list with one entry per simulated loss."""
    java_context = spark.sparkContext._jsc
    stop_event = threading.Event()
    losses = []
    spark_env = java_context.sc().env()

    def drop_executor_data_periodically():
        while not stop_event.wait(every_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            losses.append(
                [
                    spark_env.blockManager().removeRdd(rdd_id)
                    for rdd_id in java_context.getPersistentRDDs()
                ]
            )

    thread = threading.Thread(target=drop_executor_data_periodically)
    thread.start()
    try:
        yield losses
    finally:
        stop_event.set()
        thread.join()


@pytest.fixture(scope="module")
def outcomes(spark, awkward_dir):
    with losing_executor_data(spark, every_seconds=0.7) as losses:
        futures = check_queries_concurrently(spark, awkward_dir, JOBS)
    assert losses
    return futures


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_executor_loss(outcomes, name):
    outcomes[name].result()
