"""I/O for Parquet tables and small marker files on any file system configured for the cluster."""

import re
import secrets
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import compress

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from roadflow.schemas import Schema, to_ddl
from roadflow.session import empty_dataframe

# Per-file calls to remote storage have high latency, so they run in parallel.
MAX_PARALLEL_CALLS = 16


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find_existing_names(
    spark: SparkSession, folder: str, names: Collection[str]
) -> list[str]:
    """Return the ``names`` that exist in ``folder``, without listing the directory."""
    fs = resolve_hadoop_path(spark, folder)[0]
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    with ThreadPoolExecutor(MAX_PARALLEL_CALLS) as pool:
        return list(
            compress(
                names,
                pool.map(lambda name: fs.exists(path_cls(f"{folder}/{name}")), names),
            )
        )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a small directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def is_ascii_only(spark: SparkSession, path: str) -> bool:
    """Return whether file names at ``path`` are limited to ASCII, as on local disks when the JVM uses the C locale."""
    is_local = resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"
    return is_local and spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"


def require_unicode_names(spark: SparkSession, folder: str) -> None:
    """Raise if the JVM cannot encode non-ASCII names in ``folder``, because Spark would silently skip such files."""
    if is_ascii_only(spark, folder):
        raise OSError(
            f"Spark can't name all zones in {folder} in this locale. Use a UTF-8 one, such as LANG=C.UTF-8."
        )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``_metadata`` of data files in an existing directory without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path")
    )


def collect_paths(files_df: DataFrame) -> list[str]:
    """Collect file paths to the driver. The result is no larger than Spark's own file index for those files."""
    return [row.path for row in files_df.select("path").collect()]


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob characters so that readers treat each path literally."""
    return [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a marker file written by ``write_note``, returning None if it is missing or partially written."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else None


def write_note(spark: SparkSession, path: str, line: str = "") -> None:
    """Write a marker file containing one newline-terminated line."""
    write_bytes(spark, path, f"{line}\n".encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the ``schema`` columns of a Parquet table, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def read_folders(
    spark: SparkSession, path: str, schema: Schema, folders: Sequence[str]
) -> DataFrame:
    """Read the given partition directories, skipping missing ones, without listing the whole Parquet table."""
    existing_paths = [
        f"{path}/{folder}" for folder in find_existing_names(spark, path, folders)
    ]
    if not existing_paths:
        return empty_dataframe(spark, schema)
    return (
        spark.read.schema(to_ddl(schema))
        .option("basePath", path)
        .parquet(*existing_paths)
        .select(*schema)
    )


def collect_partition_values(rows: DataFrame, partition: Column) -> list[str]:
    """Collect the distinct partition values of ``rows``. The result is bounded by the table's partition count.

    Values are returned as strings because out-of-range dates from an unset clock do not round-trip through Python.
    """
    return [
        row[0] for row in rows.select(partition.cast("string")).distinct().collect()
    ]


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    writer = partitioned_writer(rows, partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").parquet(path)
    return read_table(rows.sparkSession, path, dict(rows.dtypes))


def write_if_absent(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` unless a complete Parquet table already exists, and return the stored table."""
    if exists(rows.sparkSession, f"{path}/_COMPLETE"):
        return read_table(rows.sparkSession, path, dict(rows.dtypes))
    stored_df = replace_table(rows, path)
    write_note(rows.sparkSession, f"{path}/_COMPLETE")
    return stored_df


def partitioned_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a partitioned writer, rebalanced so small partitions get one file and large ones span multiple tasks."""
    if not partition_by:
        return rows.write
    return rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def with_dynamic_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure the writer to overwrite only the partitions present in its data."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure the writer to append using its own staging directory.

    With the shared default staging directory, it would also commit files left behind by a killed job.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
