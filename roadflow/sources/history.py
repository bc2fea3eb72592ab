"""JDBC and Parquet storage for the three append-only history tables."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, count, lit, unix_micros

from roadflow.functions.instants import from_micros, utc_day
from roadflow.functions.measures import finite_or_null
from roadflow.operators.panels import filter_time_range
from roadflow.scaling.joins import join_null_safe
from roadflow.schemas import HISTORY_KEYS, HISTORY_SCHEMAS
from roadflow.session import empty_dataframe, is_local_mode, materialize, new_workspace
from roadflow.sources import files

log = logging.getLogger(__name__)

Period = tuple[datetime, datetime]

SCRATCH_URL_SETTING = "spark.roadflow.scratchJdbcUrl"

# SQLSTATE codes for a missing table in PostgreSQL, MySQL and Derby, respectively.
_MISSING_TABLE_STATES = ("42P01", "42S02", "42X05")


class HistoryStore(ABC):
    """Storage backend for the ``zone_metrics``, ``road_metrics`` and ``congestion_alerts`` tables."""

    @abstractmethod
    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists. Tables are created on the first append."""

    @abstractmethod
    def append(self, df: DataFrame, table: str) -> None:
        """Append rows that include ``processing_time``, creating the table if needed."""

    @abstractmethod
    def _scan(
        self, spark: SparkSession, table: str, period: Period | None
    ) -> DataFrame:
        """Read all rows with a ``processing_time`` in ``period``. May also return rows outside it."""

    def read(
        self, spark: SparkSession, table: str, period: Period | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to ``period``, or return an empty DataFrame if it does not exist."""
        schema = HISTORY_SCHEMAS[table]
        if not self.has_table(spark, table):
            return empty_dataframe(spark, schema)
        df = self._scan(spark, table, period).select(*schema)
        return filter_time_range(df, *period) if period else df

    def run_sizes(self, spark: SparkSession, table: str) -> DataFrame:
        """Return the row count (``n_rows``) for each ``processing_time`` in the table."""
        return (
            self.read(spark, table)
            .groupBy("processing_time")
            .agg(count("*").alias("n_rows"))
        )

    def append_missing(
        self, df: DataFrame, table: str, period: Period | None = None
    ) -> None:
        """Append only rows with a new (key, ``processing_time``), so retrying a full or partial run is idempotent.

        If all processing times are known to fall within ``period``, pass it to read only that range of the table.
        """
        if self.has_table(df.sparkSession, table):
            join_keys = [*HISTORY_KEYS[table], "processing_time"]
            existing_keys_df = self.read(df.sparkSession, table, period).select(
                *join_keys
            )
            df = materialize(
                join_null_safe(df, existing_keys_df, join_keys, "left_anti")
            )
        self.append(df, table)


@dataclass(frozen=True)
class ParquetHistoryStore(HistoryStore):
    """History store backed by Parquet tables under ``root``, partitioned by UTC run date."""

    root: str

    def has_table(self, spark: SparkSession, table: str) -> bool:
        return files.exists(spark, f"{self.root}/{table}")

    def append(self, df: DataFrame, table: str) -> None:
        output_df = df.select(
            *HISTORY_SCHEMAS[table], utc_day("processing_time").alias("run_day")
        )
        files.with_isolated_append(
            files.partitioned_writer(output_df, ["run_day"])
        ).parquet(f"{self.root}/{table}")

    def _scan(
        self, spark: SparkSession, table: str, period: Period | None
    ) -> DataFrame:
        df = files.read_table(
            spark, f"{self.root}/{table}", {**HISTORY_SCHEMAS[table], "run_day": "date"}
        )
        return (
            df.filter(
                col("run_day").between(*(utc_day(lit(bound)) for bound in period))
            )
            if period
            else df
        )


@dataclass(frozen=True)
class JdbcHistory(HistoryStore):
    """History store backed by a database such as PostgreSQL. The JDBC driver must be on the cluster's classpath.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``. ``connections`` limits the concurrent
    connections per read or write; reads are partitioned by ``processing_time``.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    table_prefix: str = ""

    def has_table(self, spark: SparkSession, table: str) -> bool:
        try:
            self._reader(spark, table).load()
        except Py4JJavaError as error:
            if _get_sql_state(spark, error) in _MISSING_TABLE_STATES:
                return False
            raise
        return True

    def append(self, df: DataFrame, table: str) -> None:
        schema = HISTORY_SCHEMAS[table]
        # Some databases cannot store NaN or infinity, and these values are treated as null when averaging anyway.
        columns = [
            finite_or_null(name).alias(name) if dtype == "double" else name
            for name, dtype in schema.items()
        ]
        df.select(*columns).write.format("jdbc").options(**self._options(table)).mode(
            "append"
        ).save()

    def run_sizes(self, spark: SparkSession, table: str) -> DataFrame:
        if not self.has_table(spark, table):
            return super().run_sizes(spark, table)
        counts_df = self._query(
            spark, table, "SELECT {stamp}, COUNT(*) AS n FROM {table} GROUP BY {stamp}"
        )
        return counts_df.toDF("at", "n").selectExpr(
            "timestamp(at) AS processing_time", "bigint(n) AS n_rows"
        )

    def _scan(
        self, spark: SparkSession, table: str, period: Period | None
    ) -> DataFrame:
        reader = self._reader(spark, table)
        start, end = period or self._extent(spark, table)
        if start < end:
            bounds = {"lowerBound": start.isoformat(), "upperBound": end.isoformat()}
            reader = reader.options(partitionColumn="processing_time", **bounds)
        return reader.load()

    def _extent(self, spark: SparkSession, table: str) -> Period:
        bounds_df = self._query(
            spark, table, "SELECT MIN({stamp}) AS lo, MAX({stamp}) AS hi FROM {table}"
        )
        start, end = bounds_df.select(
            *(unix_micros(col(name).cast("timestamp")) for name in bounds_df.columns)
        ).first()
        return from_micros(start or 0), from_micros(end or 0)

    def _query(self, spark: SparkSession, table: str, template: str) -> DataFrame:
        """Push a query down to the database, substituting ``{table}`` and ``{stamp}`` (``processing_time``)."""
        time_col = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier("processing_time")
        query = template.format(stamp=time_col, table=self.table_prefix + table)
        return self._reader(spark, table).option("dbtable", f"({query}) summary").load()

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(**self._options(table))

    def _options(self, table: str) -> dict[str, str]:
        defaults = {
            "fetchsize": "10000",
            "batchsize": "10000",
            "numPartitions": str(self.connections),
        }
        return {
            **defaults,
            **self.options,
            "url": self.url,
            "dbtable": self.table_prefix + table,
        }


def create_scratch_jdbc_history(spark: SparkSession) -> JdbcHistory | None:
    """Create a uniquely prefixed store for a trial run, or return None without ``spark.roadflow.scratchJdbcUrl``."""
    url = spark.conf.get(SCRATCH_URL_SETTING, None)
    return (
        JdbcHistory(url, table_prefix=f"trial_{uuid.uuid4().hex[:12]}_")
        if url
        else None
    )


def create_scratch_history(spark: SparkSession) -> HistoryStore:
    """Create an empty history store in the scratch database, falling back to Spark's bundled in-memory Derby.

    In-memory Derby is visible only to its own process, so a cluster without a scratch database uses Parquet instead.
    """
    if jdbc_store := create_scratch_jdbc_history(spark):
        return jdbc_store
    if not is_local_mode(spark):
        log.warning(
            "%s names no database, so this run keeps its history as Parquet, not by JDBC.",
            SCRATCH_URL_SETTING,
        )
        return ParquetHistoryStore(new_workspace(spark, "history"))
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return JdbcHistory(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def _get_sql_state(spark: SparkSession, error: Py4JJavaError) -> str | None:
    cause = error.java_exception
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, "java.sql.SQLException"):
            return cause.getSQLState()
        cause = cause.getCause()
    return None
