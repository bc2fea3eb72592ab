"""Helpers for running Arrow functions on executors and checkpointing an operator's intermediate results."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from roadflow.session import new_workspace
from roadflow.sources.files import resolve_hadoop_path, write_bytes

# Spark's default batch size suits short rows. Processing a batch of documents takes many times its size in memory.
ARROW_BATCH_BYTES = 4 * 2**20

_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Stop malloc from returning NumPy's large temporary arrays to the OS and page-faulting them back in at every step.
_WORKER_ENVIRONMENT = {
    "MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
    "MALLOC_TRIM_THRESHOLD_": str(64 * 2**20),
}
_contexts_with_package: WeakSet = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit the Arrow batch size, unless the session already sets one."""
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)
    if spark.sparkContext in _contexts_with_package:
        return
    for name, value in _WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(files("roadflow"), "roadflow"):
            zip_file.writestr(name, source)
    path = f"{new_workspace(spark, 'code')}/roadflow-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable:
    """Create a UDF that applies ``func`` to Arrow batches of its arguments. ``func`` must have type hints."""
    prepare_workers(spark)
    return arrow_udf(func, return_type)


def map_batches(
    rows: DataFrame, func: Callable[[Iterable], Iterator], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must bound the group size.

    The partition count is fixed, because Spark would size partitions by bytes and give each task too much work.
    """
    prepare_workers(rows.sparkSession)
    return (
        rows.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda group: func(group), schema)
    )


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``rows`` as compressed Parquet in shared storage, so that the data survives executor loss.

    Upstream shuffle files are released as soon as the write finishes, so an operator needs disk for one step at a time.
    """
    return _checkpoint_to_parquet(rows, new_workspace(rows.sparkSession, label))


@contextmanager
def stored_meanwhile(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Checkpoint ``rows`` like ``stored``, but delete the newly created directory on exit."""
    path = new_workspace(rows.sparkSession, label)
    try:
        yield _checkpoint_to_parquet(rows, path)
    finally:
        file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
        file_system.delete(hadoop_path, True)


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a string or binary array into consecutive slices, each at most ``max_bytes`` excluding its last value."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return (
        slice(start, end)
        for start, end in iter_run_bounds((np.cumsum(lengths) - lengths) // max_bytes)
    )


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values)).tolist()
    return zip(starts, [*starts[1:], len(values)], strict=False)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def _checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF_KEY, "true"):
        rows.write.option("compression", "zstd").option(
            "parquet.block.size", 16 * 2**20
        ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
