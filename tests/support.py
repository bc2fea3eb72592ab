"""Helpers for building small test tables and comparing results, ignoring row order and floating-point error."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadflow.schemas import READING_SCHEMA, Schema, to_ddl
from roadflow.sources.exports import EXPORT_SCHEMAS, export_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def at(text: str) -> datetime:
    """Parse an ISO string as a UTC datetime. Time-only strings default to 2024-01-01."""
    return datetime.fromisoformat(
        text if "-" in text else f"2024-01-01T{text}"
    ).replace(tzinfo=UTC)


def make_reading(time: str | datetime | None = "07:00", **overrides) -> dict:
    """Build a reading from default values and the given field overrides."""
    event_ts = at(time) if isinstance(time, str) else time
    defaults = [
        "s1",
        "r1",
        "Street",
        "Quay",
        10,
        50.0,
        10.0,
        event_ts and event_ts.isoformat(),
    ]
    return dict(zip(READING_SCHEMA, defaults, strict=True)) | overrides


def make_message(
    message_id: int, arrival_time: str, time: str | None = None, **overrides
) -> dict:
    """Build a message containing one reading. The event time, ``time``, defaults to ``arrival_time``."""
    payload = json.dumps(make_reading(time or arrival_time, **overrides))
    return {"message_id": message_id, "broker_time": at(arrival_time), "value": payload}


def parse_strict_json_object(text: str) -> dict | None:
    """Parse ``text`` as a single well-formed JSON object, returning None if it is not one."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def create_arrow_table(rows: Iterable[Mapping | Sequence], schema: Schema) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_df(
    spark: SparkSession,
    rows: Iterable[Mapping | Sequence],
    schema: Schema = READING_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), to_ddl(schema))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the session time zone."""
    columns = [
        (
            column.cast(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows and duplicate counts match in any order, comparing doubles with a 1e-9 tolerance."""
    actual_rows, expected_rows = (
        _normalize_and_sort_rows(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows
        )
        for rows in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :])[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_data_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each data file under ``directory`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for table in EXPORT_SCHEMAS:
        path = Path(export_path(data_dir, table))
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{pattern}'")
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows_equal(df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _normalize_and_sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def set_utc_timezone(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    def sort_key(row: tuple) -> tuple:
        non_float_key = tuple(
            repr(value) for value in row if not isinstance(value, float)
        )
        return non_float_key, tuple(
            f"{round(value, 5) + 0.0:.5f}" if isinstance(value, float) else ""
            for value in row
        )

    return sorted((tuple(map(set_utc_timezone, row)) for row in rows), key=sort_key)


def _values_equal(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
