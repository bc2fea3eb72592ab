"""Spark session setup, the shared working directory and helpers for running jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadflow.schemas import Schema

T = TypeVar("T")

# These settings only affect performance and cleanup; results are identical without them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce the partitions of a cached aggregate to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_ACTIONS = 16
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def session_builder(app_name: str = "roadflow") -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving the master and resources to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_spark_session(app_name: str = "roadflow") -> SparkSession:
    """Get or create a session with the recommended settings.

    Unless configured otherwise, it uses the RocksDB state store and, in local mode, one shuffle partition per core.
    """
    spark = session_builder(app_name).getOrCreate()
    defaults = {_STATE_STORE_SETTING: _ROCKSDB_PROVIDER}
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams first started in this context, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="roadflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs all tasks in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that should use every core regardless of input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique workspace path under the shared directory."""
    return f"{get_shared_dir(spark)}/roadflow-{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within this context. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and wait for all results."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(dtype).alias(name) for name, dtype in schema.items()))
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
