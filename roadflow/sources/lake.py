"""Raw data lake of JSON Lines files, partitioned as ``date=<date>/zone=<zone>/``.

Each micro-batch or backfill is a load whose files are committed to these partitions exactly once and are immutable
afterwards. Readers therefore need no transaction log: streams, backfills and legacy consumers share the same layout,
with one directory per date and zone regardless of the number of writes.

Payloads are written as text, because a partitioned JSON write would strip ``zone`` and unknown fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    try_url_decode,
    when,
)

from roadflow.operators.events import decode_events, parse_lake_readings
from roadflow.schemas import (
    LAKE_PARTITION_COLUMNS,
    LAKE_LINE_SCHEMA,
    READING_SCHEMA,
    Schema,
)
from roadflow.session import empty_dataframe
from roadflow.sources import files
from roadflow.sources.loads import COMMITTED_FILE_PREFIX, LoadId, commit_load

# Identifies a lake file. ``stored_zone`` is the partition value produced by ``encode_zone_partition``.
LAKE_FILE_SCHEMA: Schema = {
    "folder_date": "date",
    "stored_zone": "string",
    "file_name": "string",
}

_MAX_PARTITION_VALUE_BYTES = 240
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DIGEST_PREFIX = "sha256-"


def sink_raw_lake(keyed: DataFrame, path: str, load: LoadId) -> list[str]:
    """Append the output of ``partition_keys`` to the lake as one load and return the paths committed by this call.

    Rebalancing writes one file per small partition and splits large ones across tasks. Existing files are unchanged.
    """
    files.require_unicode_names(keyed.sparkSession, path)
    lines_df = keyed.select(
        "date", encode_zone_partition(col("zone")).alias("zone"), "value"
    )
    return commit_load(
        keyed.sparkSession,
        files.partitioned_writer(lines_df, ["date", "zone"]).text,
        path,
        load,
    )


def encode_zone_partition(zone: Column) -> Column:
    """Return the zone, or its hash if it is not a valid partition directory name. Readers restore the original."""
    is_short = octet_length(zone) * 3 <= _MAX_PARTITION_VALUE_BYTES
    worst_case_escaped = regexp_replace(zone, r"[\p{Punct}\p{Cntrl}]", "%00")
    is_within_limit = is_short | (
        octet_length(worst_case_escaped) <= _MAX_PARTITION_VALUE_BYTES
    )
    is_allowed = ~zone.contains("\0") & (zone != _HIVE_DEFAULT_PARTITION)
    return when(is_within_limit & is_allowed, zone).otherwise(_hash_zone(zone))


def scan_raw_lake(spark: SparkSession, path: str) -> DataFrame:
    """Load all readings recursively, ignoring partition values. The result is empty if the lake is missing."""
    return (
        parse_lake_readings(_read_raw_lines(spark, [path]))
        if _lake_exists(spark, path)
        else empty_dataframe(spark, READING_SCHEMA)
    )


def scan_lake_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Load readings from the given files only."""
    return (
        parse_lake_readings(_read_raw_lines(spark, paths))
        if paths
        else empty_dataframe(spark, READING_SCHEMA)
    )


def list_lake_files(spark: SparkSession, path: str) -> DataFrame:
    """List the lake's files without opening them, returning the ``LAKE_FILE_SCHEMA`` columns and ``path``."""
    if not _lake_exists(spark, path):
        return empty_dataframe(spark, LAKE_FILE_SCHEMA | {"path": "string"})
    return (
        files.list_files(spark, path)
        .select(*_file_metadata_columns(), "path")
        .select(*LAKE_FILE_SCHEMA, "path")
    )


def read_lake_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line in the lake or a subdirectory, with its file name, line number, partition and landing time.

    Line numbers require a second scan to count the lines per file split. Spark prunes it if ``line_no`` is unused.
    """
    if not _lake_exists(spark, path):
        return empty_dataframe(spark, LAKE_LINE_SCHEMA)
    split_keys = ["file_path", "file_block_start"]
    lines_df = (
        _read_raw_lines(spark, [path])
        .select(
            *_file_metadata_columns(),
            *(f"_metadata.{name}" for name in split_keys),
            "line",
        )
        .withColumns(
            {
                "folder_zone": _decode_zone_partition(col("stored_zone")),
                "index": monotonically_increasing_id(),
            }
        )
    )
    preceding_line_count = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - col("size")
    splits_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("size"), F.min("index").alias("first_index")
    )
    offsets_df = splits_df.withColumn(
        "shift", preceding_line_count + 1 - col("first_index")
    )
    line_no = (col("index") + col("shift")).cast("int")
    return (
        lines_df.join(offsets_df, split_keys, "left")
        .withColumn("line_no", line_no)
        .select(*LAKE_LINE_SCHEMA)
    )


def read_readings_with_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Decode every line and include its partition values as ``lake_date`` and ``lake_zone``."""
    decoded_df = decode_events(read_lake_lines(spark, path), "line").select(
        *LAKE_PARTITION_COLUMNS, *READING_SCHEMA, "line"
    )
    return decoded_df.withColumnsRenamed(
        {"folder_date": "lake_date", "folder_zone": "lake_zone"}
    )


def _lake_exists(spark: SparkSession, path: str) -> bool:
    files.require_unicode_names(spark, path)
    return files.exists(spark, path)


def _read_raw_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read raw files as lines. All jobs share this reader so that they split lines consistently."""
    text_df = spark.read.text(
        files.escape_glob_paths(paths), lineSep="\n", recursiveFileLookup=True
    )
    return text_df.select(col("value").alias("line"))


def _hash_zone(zone: Column) -> Column:
    return concat(lit(_DIGEST_PREFIX), sha2(zone, 256))


def _decode_zone_partition(stored_zone: Column) -> Column:
    payload_zone = from_json("line", "zone string").zone
    is_digest = stored_zone.startswith(_DIGEST_PREFIX) & (
        stored_zone == _hash_zone(payload_zone)
    )
    return when(is_digest, payload_zone).otherwise(stored_zone)


def _file_metadata_columns() -> list[Column]:
    """Derive the file name, partition values and landing time from a file's path and modification time.

    The legacy layout used one subdirectory per load, which is treated as part of the file name.
    """

    def percent_decode(encoded: Column) -> Column:
        return try_url_decode(replace(encoded, lit("+"), lit("%2B")))

    path_from_date = substring_index("_metadata.file_path", "/date=", -1)
    path_from_zone = substring_index("_metadata.file_path", "/zone=", -1)
    in_load_subdir = path_from_zone.contains("/load=")
    base_name = col("_metadata.file_name")
    file_name = when(
        in_load_subdir, substring_index(path_from_zone, "/", -2)
    ).otherwise(base_name)
    # The path is URI-encoded. Spark also escapes the zone when writing a load; legacy consumers wrote it unescaped.
    is_load_file = base_name.startswith(COMMITTED_FILE_PREFIX) | in_load_subdir
    escaped_zone = substring_index(path_from_zone, "/", 1)
    legacy_zone = regexp_replace(path_from_zone, "/[^/]*$", "")
    return [
        percent_decode(file_name).alias("file_name"),
        path_from_date.substr(1, 10).try_cast("date").alias("folder_date"),
        percent_decode(
            when(is_load_file, percent_decode(escaped_zone)).otherwise(legacy_zone)
        ).alias("stored_zone"),
        col("_metadata.file_modification_time").alias("landed_at"),
    ]
