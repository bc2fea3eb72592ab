"""Incrementally merge unprocessed inputs into serving tables, and publish from the stored totals.

Each table has a ledger that records its inputs and the ID of the load that processed each one. A run lists the
current inputs, records those missing from the ledger as the next load, and merges only those. No time watermark is
used, so late-arriving files, copied-in archives and backfilled runs are all picked up. If a run is interrupted
between the ledger write and the merge, the load is retried with the same inputs.
"""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from roadflow.deployment import Deployment
from roadflow.functions.instants import from_micros
from roadflow.plans.publish import publish_totals
from roadflow.plans.serving_tables import AllTimeStats, CurrentRoadMetrics, ServingTable
from roadflow.scaling.joins import join_null_safe
from roadflow.session import materialize
from roadflow.sources import files
from roadflow.sources.history import HistoryStore
from roadflow.sources.lake import LAKE_FILE_SCHEMA, list_lake_files, scan_lake_files
from roadflow.sources.loads import MicroBatch, append_load


def merge_new_lake_files(spark: SparkSession, table: ServingTable, lake: str) -> None:
    """Merge the lake files that the table has not processed yet. Already processed files aren't opened."""
    for load_id, new_files in _iter_pending_loads(
        table, list_lake_files(spark, lake), list(LAKE_FILE_SCHEMA)
    ):
        table.merge(load_id, scan_lake_files(spark, files.collect_paths(new_files)))


def merge_new_history_runs(
    spark: SparkSession, table: CurrentRoadMetrics, history: HistoryStore
) -> None:
    """Merge the time range covering all runs that are new or have gained rows, however old their timestamps."""
    runs = history.run_sizes(spark, "road_metrics")
    run_micros = unix_micros("processing_time")
    for load_id, new_runs in _iter_pending_loads(table, runs, runs.columns):
        start, end = (
            from_micros(bound or 0)
            for bound in new_runs.agg(F.min(run_micros), F.max(run_micros)).first()
        )
        table.merge(load_id, history.read(spark, "road_metrics", (start, end)))


def publish_incrementally(
    spark: SparkSession, deployment: Deployment, processing_time: datetime
) -> None:
    """Publish the same output as a full run, using the stored totals plus newly ingested files."""
    stats = AllTimeStats(
        spark, f"{deployment.analytics}/all-time-stats", deployment.threshold
    )
    merge_new_lake_files(spark, stats, deployment.lake)
    totals = stats.totals()
    if not totals.isEmpty():
        publish_totals(totals, deployment, processing_time)


def _iter_pending_loads(
    table: ServingTable, inputs: DataFrame, key_columns: list[str]
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the ID and inputs of each pending load: the interrupted load, if any, then one for the remaining inputs."""
    spark = inputs.sparkSession
    ledger_path = f"{table.path}/ledger"
    load_id = table.last_load() or 0
    if load_id and not files.exists(spark, ledger_path):
        raise ValueError(
            f"{table.path} has no ledger of what it has taken in. Build it afresh in a new folder."
        )
    schema = dict(inputs.select(*key_columns).dtypes) | {"number": "int"}

    def read_ledger_keys(load_ids: range) -> DataFrame:
        ledger = files.read_table(spark, ledger_path, schema)
        return ledger.filter(
            col("number").between(load_ids.start, load_ids.stop - 1)
        ).select(*key_columns)

    inputs = materialize(
        join_null_safe(
            inputs, read_ledger_keys(range(load_id + 1)), key_columns, "anti"
        )
    )
    while not inputs.isEmpty():
        load_id += 1
        entries = inputs.select(*key_columns, lit(load_id).alias("number"))
        append_load(
            entries.hint("rebalance"), ledger_path, MicroBatch("inputs", load_id)
        )
        load_keys = read_ledger_keys(range(load_id, load_id + 1))
        yield load_id, join_null_safe(inputs, load_keys, key_columns, "semi")
        inputs = join_null_safe(inputs, load_keys, key_columns, "anti")
