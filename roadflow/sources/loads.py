"""Exactly-once file appends that need no directory or log entry per micro-batch.

A load is written to a hidden staging directory, a commit marker records that directory, and the files are then moved
into place. A failure before the marker is written is invisible to readers; after that, a retry only moves the
remaining files. A stream keeps a single marker for its latest batch, because Spark never replays an earlier one.
"""

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadflow.sources import files

log = logging.getLogger(__name__)

# Distinguishes files committed by a load from those that other writers put in the same directories.
COMMITTED_FILE_PREFIX = "part-roadflow-"


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a load in a sequential series, where each load starts only after the previous one completes."""

    series: str
    number: int

    def __str__(self) -> str:
        return f"{self.series}-{self.number:010d}"


# Either the name of a one-off load, such as a backfill, or a micro-batch in a series.
LoadId = str | MicroBatch


def commit_load(
    spark: SparkSession, write_fn: Callable[[str], None], target_dir: str, load: LoadId
) -> list[str]:
    """Call ``write_fn`` with a staging path, commit its output to ``target_dir`` and return the moved files' paths."""
    if (token := _read_staging_token(spark, target_dir, load)) is not None:
        log.info(
            "Load %s was written before, so only its remaining files are moved to %s.",
            load,
            target_dir,
        )
        return _move_files(spark, f"{target_dir}/_staging-{token}", target_dir)
    token = uuid.uuid4().hex
    staging_dir = f"{target_dir}/_staging-{token}"
    write_fn(staging_dir)
    files.write_note(
        spark, _commit_marker_path(target_dir, load), f"{token} {_batch_id(load)}"
    )
    moved_paths = _move_files(spark, staging_dir, target_dir)
    file_system, staging_path = files.resolve_hadoop_path(spark, staging_dir)
    file_system.delete(staging_path, True)
    log.info("Landed load %s in %s as %d files.", load, target_dir, len(moved_paths))
    return moved_paths


def append_load(rows: DataFrame, path: str, load: LoadId) -> None:
    """Idempotently append rows to a Parquet table that has one partition per named load or series."""
    spark = rows.sparkSession
    if (
        isinstance(load, MicroBatch)
        and _read_staging_token(spark, path, load) is not None
    ):
        # A stream commits its state only once a batch is fully consumed, so a replayed batch must be consumed too.
        rows.write.format("noop").mode("overwrite").save()
    commit_load(
        spark,
        rows.withColumn("load", lit(_series_name(load)))
        .write.partitionBy("load")
        .parquet,
        path,
        load,
    )


def _series_name(load: LoadId) -> str:
    return load.series if isinstance(load, MicroBatch) else load


def _batch_id(load: LoadId) -> str:
    return str(load.number) if isinstance(load, MicroBatch) else ""


def _commit_marker_path(target_dir: str, load: LoadId) -> str:
    return f"{target_dir}/_loads/load={quote(_series_name(load), safe='')}"


def _read_staging_token(
    spark: SparkSession, target_dir: str, load: LoadId
) -> str | None:
    """Return the staging directory's token if an earlier attempt fully staged this load, otherwise ``None``."""
    marker = files.read_marker(spark, _commit_marker_path(target_dir, load))
    token, _, batch_id = (marker or "").partition(" ")
    return token if marker is not None and batch_id == _batch_id(load) else None


def _move_files(spark: SparkSession, source_dir: str, target_dir: str) -> list[str]:
    """Move data files to ``target_dir``, preserving the partition layout. File names are already unique."""
    if not files.exists(spark, source_dir):
        return []
    file_system = files.resolve_hadoop_path(spark, source_dir)[0]
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    moved_paths = []

    def move_subdir_files(subdir: str) -> list[str]:
        statuses = file_system.listStatus(hadoop_path(source_dir + subdir))
        entries = {
            status.getPath().getName(): status.isDirectory() for status in statuses
        }
        file_names = [
            name
            for name, is_dir in entries.items()
            if not is_dir and name.startswith("part-")
        ]
        if file_names:
            file_system.mkdirs(hadoop_path(target_dir + subdir))
        for name in file_names:
            target_path = f"{target_dir}{subdir}/{COMMITTED_FILE_PREFIX}{name.removeprefix('part-')}"
            if not file_system.rename(
                hadoop_path(f"{source_dir}{subdir}/{name}"), hadoop_path(target_path)
            ):
                raise OSError(f"Could not move a staged file to {target_path}.")
            moved_paths.append(target_path)
        return [
            f"{subdir}/{name}"
            for name, is_dir in entries.items()
            if is_dir and "=" in name
        ]

    with ThreadPoolExecutor(files.MAX_PARALLEL_CALLS) as pool:
        subdirs = [""]
        while subdirs:
            subdirs = list(chain.from_iterable(pool.map(move_subdir_files, subdirs)))
    return moved_paths
