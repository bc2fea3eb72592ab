"""A Parquet table that applies named loads exactly once, rewriting only the affected partitions.

Parquet has no ``MERGE``, and a job can't overwrite the files it is reading. A merge therefore writes its output to
``staged/`` and records the load in a ``pending`` marker, then copies the rows to ``current/`` and commits the load in
``loads/``. A failure before the marker is written changes nothing; after that, the next merge completes the copy.
Spark only replays a stream's latest batch, so each stream keeps one marker in ``series/`` instead of one per batch.
``current/`` is an ordinary Parquet table. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.schemas import Schema
from roadflow.session import cached, empty_dataframe, union_by_name
from roadflow.sources import files
from roadflow.sources.loads import LoadId, MicroBatch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeTable:
    """A mergeable table at ``path``. ``partition_by`` must name a non-null column of dates or simple strings."""

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: str | None = None

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty before the first load."""
        return (
            empty_dataframe(self.spark, self.schema)
            if self.is_new()
            else self._read("current")
        )

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions without listing any others."""
        partition_dirs = (
            []
            if self.is_new()
            else [f"{self.partition_by}={partition}" for partition in partitions]
        )
        return files.read_folders(
            self.spark, f"{self.path}/current", self.schema, partition_dirs
        )

    def is_new(self) -> bool:
        """Return ``True`` if no load has been applied yet."""
        return self.last_load() is None

    def last_load(self) -> str | None:
        """Return the latest load ID, if any. Assumes loads are numbered in ascending order."""
        if pending := self._pending():
            return pending["load"]
        # Fall back to the commit markers: the first load isn't staged, and a crash can truncate the pending marker.
        loads = [
            unquote(name.removeprefix("load="))
            for name in files.list_names(self.spark, f"{self.path}/loads")
        ]
        loads += [
            self._latest_of(unquote(name))
            for name in files.list_names(self.spark, f"{self.path}/series")
        ]
        return max(
            filter(None, loads), key=lambda load: (len(load), load), default=None
        )

    def recover(self) -> None:
        """Finish publishing the staged rows if the last merge was interrupted."""
        if (pending := self._pending()) and not self._is_applied(
            pending["load"], pending.get("series")
        ):
            self._publish_staged(**pending)

    def needs(self, load: LoadId) -> bool:
        """Recover any interrupted merge, then return whether the load still needs to be applied."""
        self.recover()
        return not self._is_applied(str(load), _micro_batch_series(load))

    def merge(
        self,
        load: LoadId,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Sequence[str] = (),
    ) -> None:
        """Replace the existing rows with the output of ``transform``, unless the load was already applied.

        For a partitioned table, ``transform`` receives only ``partitions`` and may return rows for those or new ones.
        """
        if not self.needs(load):
            log.info("Skipped load %s, which %s has already taken in.", load, self.path)
            return
        existing_df = (
            self.read_partitions(partitions) if self.partition_by else self.read()
        )
        merged_df = transform(existing_df).select(
            *(col(name).cast(data_type) for name, data_type in self.schema.items())
        )
        if self.is_new():
            files.replace_table(merged_df, f"{self.path}/current", self._folders())
            self._record(str(load))
        else:
            files.replace_table(merged_df, f"{self.path}/staged", self._folders())
            pending = {
                "load": str(load),
                "partitions": list(partitions),
                "series": _micro_batch_series(load),
            }
            files.write_note(self.spark, f"{self.path}/pending", json.dumps(pending))
            self._publish_staged(**pending)

    def upsert(
        self,
        load: LoadId,
        updates_df: DataFrame,
        keys: Sequence[str],
        agg_exprs: Sequence[Column],
    ) -> None:
        """Upsert by ``keys``, using ``agg_exprs`` to aggregate each key's existing and incoming rows into one."""

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            return (
                union_by_name([existing_df, updates_df]).groupBy(*keys).agg(*agg_exprs)
            )

        if not self.partition_by or self.is_new():
            self.merge(load, apply_updates)
        elif self.needs(load):
            with cached(updates_df):
                self.merge(
                    load,
                    apply_updates,
                    files.collect_partition_values(updates_df, col(self.partition_by)),
                )

    def _pending(self) -> dict | None:
        marker = files.read_marker(self.spark, f"{self.path}/pending")
        return json.loads(marker) if marker else None

    def _publish_staged(
        self, load: str, partitions: Sequence[str], series: str | None = None
    ) -> None:
        staged_df = self._read("staged")
        current_path = f"{self.path}/current"
        files.with_dynamic_overwrite(
            staged_df.write.partitionBy(*self._folders())
        ).parquet(current_path)
        partition_dirs = {
            f"{self.partition_by}={partition}" for partition in partitions
        }
        dirs_to_truncate = partition_dirs.difference(
            files.find_existing_names(self.spark, f"{self.path}/staged", partition_dirs)
        )
        for partition_dir in files.find_existing_names(
            self.spark, current_path, dirs_to_truncate
        ):
            staged_df.drop(self.partition_by).limit(0).write.mode("overwrite").parquet(
                f"{current_path}/{partition_dir}"
            )
        self._record(load, series)

    def _read(self, subdir: str) -> DataFrame:
        return files.read_table(self.spark, f"{self.path}/{subdir}", self.schema)

    def _folders(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _is_applied(self, load: str, series: str | None) -> bool:
        return files.exists(self.spark, self._marker(load)) or (
            series is not None and self._latest_of(series) == load
        )

    def _latest_of(self, series: str) -> str | None:
        return files.read_marker(self.spark, self._series_note(series))

    def _record(self, load: str, series: str | None = None) -> None:
        files.write_note(
            self.spark,
            self._marker(load) if series is None else self._series_note(series),
            load,
        )
        log.info("Merged load %s into %s.", load, self.path)

    def _marker(self, load: str) -> str:
        return f"{self.path}/loads/load={quote(load, safe='')}"

    def _series_note(self, series: str) -> str:
        return f"{self.path}/series/{quote(series, safe='')}"


def _micro_batch_series(load: LoadId) -> str | None:
    return load.series if isinstance(load, MicroBatch) else None
