"""Compact the raw lake's small JSON files into a few typed Parquet files, and read both formats as one table.

As its last step, a compaction writes a manifest for each date, listing the raw files it read and the Parquet files it
wrote. Readers use a date's Parquet files instead of those raw files only if all of them are present, so an
interrupted compaction can't change what readers see.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    floor,
    from_json,
    greatest,
    is_variant_null,
    json_object_keys,
    least,
    lit,
    map_filter,
    nullif,
    octet_length,
    pmod,
    size,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from roadflow.functions.json_text import is_blank, with_json_fields
from roadflow.operators.events import decode_events
from roadflow.scaling.joins import Lookup, join_null_safe
from roadflow.schemas import LAKE_PARTITION_COLUMNS, READING_SCHEMA, to_ddl
from roadflow.session import run_concurrently, materialize, union_by_name, task_count
from roadflow.sources import files
from roadflow.sources.lake import (
    LAKE_FILE_SCHEMA,
    encode_zone_partition,
    list_lake_files,
    scan_lake_files,
    scan_raw_lake,
)

# Parquet is about a tenth the size of JSON, so this much input yields a reasonably sized output file.
JSON_BYTES_PER_FILE = 2**30
# A partition larger than one core's share of the input is split further, down to this minimum bucket size.
_MIN_BUCKET_BYTES = 2**25
# Each row is either a raw file with its malformed line count, or a Parquet file with its path relative to the target.
_MANIFEST_SCHEMA = LAKE_FILE_SCHEMA | {
    "n_unreadable": "bigint",
    "parquet_file": "string",
}


class CompactionError(RuntimeError):
    """Raised when the written and quarantined row counts don't add up to the input, or the input is incomplete."""


def compact_lake(
    lines: DataFrame,
    target: str,
    quarantine_path: str,
    json_bytes_per_file: int = JSON_BYTES_PER_FILE,
) -> DataFrame:
    """Compact ``lines``, which must cover whole lake dates, and return a report with one row per partition.

    Fields that don't fit the typed columns are preserved as JSON in ``extra_fields``. Blank lines are dropped; other
    lines that aren't JSON objects are quarantined with their file name and line number. Each partition overwrites its
    previous output, so reruns are idempotent. The raw files are left in place. Raises ``CompactionError`` if the
    written counts don't match the input, or if a previously compacted file is missing and its readings would be lost.
    """
    spark = lines.sparkSession
    stored_zone = encode_zone_partition(col("folder_zone"))
    files.require_unicode_names(spark, target)
    size_aggs = [
        count_if(~is_blank(col("line"))).alias("n_rows"),
        F.sum(octet_length("line")).alias("n_bytes"),
    ]
    raw_files = materialize(
        lines.groupBy(*LAKE_PARTITION_COLUMNS, "file_name")
        .agg(*size_aggs)
        .withColumn("stored_zone", stored_zone)
    )
    partition_stats = raw_files.groupBy(*LAKE_PARTITION_COLUMNS, "stored_zone").agg(
        count("*").alias("n_files"),
        *(F.sum(name).alias(name) for name in ("n_rows", "n_bytes")),
    )
    dates = files.collect_partition_values(raw_files, col("folder_date"))
    previous_manifest = files.read_folders(
        spark,
        _manifest_path(target),
        _MANIFEST_SCHEMA,
        [f"folder_date={date}" for date in dates],
    )
    if (
        missing_file := previous_manifest.dropna(subset="file_name")
        .join(raw_files, list(LAKE_FILE_SCHEMA), "anti")
        .first()
    ):
        raise CompactionError(
            f"{missing_file.file_name} of {missing_file.folder_date} was compacted before but is not in the input."
        )

    def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
        writer = df.withColumn("folder_zone", stored_zone).write.partitionBy(
            *LAKE_PARTITION_COLUMNS
        )
        files.with_dynamic_overwrite(writer).parquet(path)
        written = (
            spark.read.schema(df.schema)
            .parquet(path)
            .filter(col("folder_date").cast("string").isin(dates))
        )
        # Spark reads an empty-string partition value back as null.
        return written.withColumn("stored_zone", coalesce("folder_zone", lit("")))

    non_blank_lines = lines.filter(~is_blank(col("line")))
    readings = _decode_and_bucket_readings(
        non_blank_lines, _compute_bucket_counts(partition_stats, json_bytes_per_file)
    )
    writes = [
        partial(write_and_read_back, readings, target),
        partial(
            write_and_read_back,
            _select_malformed_lines(non_blank_lines),
            quarantine_path,
        ),
    ]
    written, quarantined = run_concurrently(spark, writes)
    manifest = materialize(_manifest(raw_files, written, quarantined))
    report = _build_validated_report(partition_stats, manifest)
    files.with_dynamic_overwrite(
        files.partitioned_writer(manifest.select(*_MANIFEST_SCHEMA), ["folder_date"])
    ).parquet(_manifest_path(target))
    return report


def scan_lake(spark: SparkSession, lake: str, compacted: str) -> DataFrame:
    """Return the same readings as ``scan_raw_lake``, using Parquet for compacted files and JSON for the rest.

    Compacted raw files are not opened, and their readings are still returned after the raw files are deleted.
    """
    if not files.exists(spark, _manifest_path(compacted)):
        return scan_raw_lake(spark, lake)
    existing_files = files.list_files(spark, compacted).select(
        "path", _parquet_file_column()
    )
    manifest = files.read_table(spark, _manifest_path(compacted), _MANIFEST_SCHEMA)
    parquet_files = manifest.dropna(subset="parquet_file").join(
        existing_files, "parquet_file", "left"
    )
    manifest = materialize(
        union_by_name([manifest.dropna(subset="file_name"), parquet_files])
    )
    incomplete_dates = manifest.filter(
        col("parquet_file").isNotNull() & col("path").isNull()
    ).select("folder_date")
    valid_manifest = join_null_safe(
        manifest, incomplete_dates.distinct(), ["folder_date"], "anti"
    )
    uncompacted_files = join_null_safe(
        list_lake_files(spark, lake),
        valid_manifest.select(*LAKE_FILE_SCHEMA),
        list(LAKE_FILE_SCHEMA),
        "anti",
    )
    # A line that isn't a JSON object is read as an all-null row.
    null_rows = spark.range(
        valid_manifest.agg(F.sum("n_unreadable")).first()[0] or 0
    ).select()
    dfs = [scan_lake_files(spark, files.collect_paths(uncompacted_files)), null_rows]
    if paths := files.collect_paths(valid_manifest.dropna(subset="path")):
        dfs.append(
            spark.read.schema(to_ddl(READING_SCHEMA)).parquet(
                *files.escape_glob_paths(paths)
            )
        )
    return union_by_name(dfs)


def _manifest_path(target: str) -> str:
    return f"{target}/_manifest/dates"


def _parquet_file_column() -> Column:
    return substring_index("_metadata.file_path", "/", -3).alias("parquet_file")


def _compute_bucket_counts(
    partition_stats: DataFrame, json_bytes_per_file: int
) -> Lookup:
    """Compute each partition's number of buckets (output files, and thus tasks), capped at its input file count."""
    bytes_per_core = (
        partition_stats.agg(F.sum("n_bytes")).scalar()
        / partition_stats.sparkSession.sparkContext.defaultParallelism
    )
    bucket_bytes = least(
        lit(json_bytes_per_file), greatest(bytes_per_core, lit(_MIN_BUCKET_BYTES))
    )
    n_buckets = least("n_files", floor(col("n_bytes") / bucket_bytes) + 1)
    return Lookup(
        partition_stats.select(*LAKE_PARTITION_COLUMNS, n_buckets.alias("n_shares")),
        LAKE_PARTITION_COLUMNS,
        is_stored=True,
    )


def _decode_and_bucket_readings(lines: DataFrame, bucket_counts: Lookup) -> DataFrame:
    return (
        decode_events(bucket_counts.attach_to(lines), "line")
        .filter("is_object")
        .withColumn("extra_fields", _extract_extra_fields(col("line")))
        .withColumn("share", pmod(xxhash64("file_name", "line"), col("n_shares")))
        .repartition(task_count(lines.sparkSession), *LAKE_PARTITION_COLUMNS, "share")
        .select(*READING_SCHEMA, "extra_fields", *LAKE_PARTITION_COLUMNS)
    )


def _extract_extra_fields(line: Column) -> Column:
    """Return the line's unknown and mistyped fields as a JSON object, or null if there are none."""
    parsed_fields = array_compact(
        array(*(when(col(name).isNotNull(), name) for name in READING_SCHEMA))
    )

    def is_extra(name: Column, value: Column) -> Column:
        return ~array_contains(parsed_fields, name) & ~(
            name.isin(*READING_SCHEMA) & is_variant_null(value)
        )

    extra_fields = to_json(
        map_filter(from_json(line, "map<string, variant>"), is_extra)
    )
    # A variant can't hold a nested object with duplicate keys, so fall back to the whole line in that case.
    return when(
        size(json_object_keys(line)) > size(parsed_fields),
        nullif(coalesce(extra_fields, line), lit("{}")),
    )


def _select_malformed_lines(lines: DataFrame) -> DataFrame:
    malformed = with_json_fields(lines, "line", {}).filter(~col("is_object"))
    return malformed.select(
        "file_name", "line_no", "line", *LAKE_PARTITION_COLUMNS
    ).hint("rebalance", *LAKE_PARTITION_COLUMNS)


def _manifest(
    raw_files: DataFrame, written: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Build the manifest of raw and Parquet files, with counts computed from the written output."""
    malformed_counts = quarantined.groupBy(*LAKE_FILE_SCHEMA).agg(
        count("*").alias("n_unreadable")
    )
    parquet_files = written.groupBy(
        "folder_date", "stored_zone", _parquet_file_column()
    ).agg(
        count("*").alias("n_readings"), F.sum("vehicle_count").alias("total_vehicles")
    )
    return union_by_name(
        [
            join_null_safe(
                raw_files.select(*LAKE_FILE_SCHEMA),
                malformed_counts,
                list(LAKE_FILE_SCHEMA),
                "left",
            ),
            parquet_files,
        ]
    )


def _build_validated_report(
    partition_stats: DataFrame, manifest: DataFrame
) -> DataFrame:
    partition_keys = ["folder_date", "stored_zone"]
    counts = manifest.groupBy(*partition_keys).agg(
        count("file_name").alias("files_before"),
        count("parquet_file").alias("files_after"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_readings", "n_unreadable")
        ),
        F.sum("total_vehicles").alias("total_vehicles"),
    )
    report = join_null_safe(partition_stats, counts, partition_keys, "left")
    if mismatch := report.filter(
        col("n_readings") + col("n_unreadable") != col("n_rows")
    ).first():
        raise CompactionError(
            f"Stored and quarantined lines don't add up to n_rows in {mismatch}."
        )
    return report.select(*LAKE_PARTITION_COLUMNS, *counts.drop(*partition_keys).columns)
