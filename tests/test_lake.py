"""Tests for writing, reading and compacting the raw lake. The malformed lines here are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from roadflow.operators.ingest_audit import lake_inventory
from roadflow.plans import compaction
from roadflow.plans.compaction import CompactionError, compact_lake, scan_lake
from roadflow.plans.lake_upkeep import backfill_lake, repair_lake
from roadflow.queries.lake import lake_compaction
from roadflow.schemas import LAKE_PARTITION_COLUMNS, LAKE_LINE_SCHEMA, MESSAGE_SCHEMA
from roadflow.sources import loads
from roadflow.sources.exports import read_export
from roadflow.sources.lake import (
    read_readings_with_partitions,
    read_lake_lines,
    scan_raw_lake,
    sink_raw_lake,
)
from tests.support import (
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    create_df,
    make_message,
    make_reading,
    collect_rows,
    settings,
    parse_strict_json_object,
)

DAY = date(2024, 1, 1)


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def stop(*_):
    raise InterruptedError


def create_lake_lines_df(spark, lines_by_file, zone="Quay"):
    rows = [
        (file_name, line_no, DAY, zone, at("07:00"), line)
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_df(spark, rows, LAKE_LINE_SCHEMA)


def test_round_trip_preserves_special_zone_names(spark, tmp_path):
    zones = [
        "A/B",
        "Quay ",
        "quay",
        "Süd",
        "007",
        "a=b%2F+c",
        "..",
        "*?[{",
        "x\ny",
        "_hidden",
        "None",
        "it's: #1",
    ]
    readings = [make_reading(zone=zone) for zone in [*zones, "", None]]
    lake_path = f"{tmp_path}/lake"
    backfill_lake(
        create_df(spark, readings), lake_path, f"{tmp_path}/quarantine", "first"
    )
    assert_rows_equal(
        scan_raw_lake(spark, lake_path), [row.values() for row in readings]
    )
    assert_rows_equal(
        read_lake_lines(spark, lake_path).select(*LAKE_PARTITION_COLUMNS),
        [(DAY, zone) for zone in zones + ["unknown"] * 2],
    )


def test_load_handles_zones_that_are_invalid_partition_names(spark, tmp_path):
    zones = ["z" * 1000, "/" * 90, "nul\0", "__HIVE_DEFAULT_PARTITION__"]
    lake_path = f"{tmp_path}/lake"
    backfill_lake(
        create_df(spark, [make_reading(zone=zone) for zone in zones]),
        lake_path,
        f"{tmp_path}/quarantine",
        "first",
    )
    assert_rows_equal(
        read_readings_with_partitions(spark, lake_path).select("lake_zone", "zone"),
        zip(zones, zones, strict=True),
    )
    lines_df = read_lake_lines(spark, lake_path)
    for report in (
        lake_inventory(lines_df),
        compact_lake(lines_df, f"{tmp_path}/typed", f"{tmp_path}/unreadable"),
    ):
        assert_rows_equal(report.select("folder_zone"), [(zone,) for zone in zones])
    assert_rows_equal(
        scan_lake(spark, lake_path, f"{tmp_path}/typed"),
        scan_raw_lake(spark, lake_path),
    )


def test_backfills_append_and_are_idempotent_per_load(spark, tmp_path):
    lake_path = f"{tmp_path}/lake"
    quarantine_path = f"{tmp_path}/quarantine"
    readings_df = create_df(
        spark, [make_reading(), make_reading(None), make_reading(event_time="2024")]
    )
    write_file(
        tmp_path / "lake/date=2024-01-01/zone=Quay/part-old.json",
        json.dumps(make_reading()),
    )
    backfill_lake(readings_df, lake_path, quarantine_path, "first")
    mtimes_before = get_data_file_mtimes(tmp_path / "lake")
    for load_id in ("second", "first"):
        backfill_lake(readings_df, lake_path, quarantine_path, load_id)
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()
    assert scan_raw_lake(spark, lake_path).count() == 3
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("reason"),
        [("no_event_time",), ("bad_event_time",)] * 2,
    )


@pytest.mark.parametrize("step", ["files.write_note", "loads._move_files"])
def test_interrupted_load_completes_on_retry_without_duplicates(
    spark, tmp_path, monkeypatch, step
):
    backfill_args = (
        create_df(spark, [make_reading()]),
        f"{tmp_path}/lake",
        f"{tmp_path}/quarantine",
        "first",
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(f"roadflow.sources.{step}", stop)
        backfill_lake(*backfill_args)
    assert scan_raw_lake(spark, f"{tmp_path}/lake").isEmpty()
    backfill_lake(*backfill_args)
    assert scan_raw_lake(spark, f"{tmp_path}/lake").count() == 1


def test_micro_batches_append_files_without_extra_directories_or_commit_markers(
    spark, tmp_path
):
    batch_df = create_df(
        spark,
        [(DAY, zone, "{}") for zone in "ab"],
        {"date": "date", "zone": "string", "value": "string"},
    )
    for batch_id in (0, 1, 1, 2, 2):
        sink_raw_lake(batch_df, str(tmp_path), loads.MicroBatch("stream", batch_id))
    directories = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.rglob("*") if path.is_dir()
    )
    assert directories == [
        "_loads",
        "date=2024-01-01",
        "date=2024-01-01/zone=a",
        "date=2024-01-01/zone=b",
    ]
    assert len(list(tmp_path.glob("_loads/load=*"))) == 1
    assert scan_raw_lake(spark, str(tmp_path)).count() == 6


def test_rejects_jvm_without_unicode_path_support(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roadflow.sources.files.is_ascii_only", lambda *_: True)
    with pytest.raises(OSError, match="UTF-8"):
        backfill_lake(
            create_df(spark, [make_reading(zone="Süd")]),
            f"{tmp_path}/lake",
            f"{tmp_path}/quarantine",
            "first",
        )
    with pytest.raises(OSError, match="UTF-8"):
        scan_raw_lake(spark, f"{tmp_path}/lake")


def test_repair_returns_inserted_rows_and_is_idempotent(spark, tmp_path):
    write_file(
        tmp_path / "date=2024-01-01/zone=Quay/old.json",
        json.dumps(make_reading("07:00")),
    )
    messages = [
        make_message(1, "07:00"),
        make_message(2, "07:01", zone="*?[{"),
        make_message(3, "07:02", "07:01"),
    ]
    messages_df = create_df(spark, messages, MESSAGE_SCHEMA)
    assert_rows_equal(
        repair_lake(messages_df, str(tmp_path)),
        [(2, *make_reading("07:01", zone="*?[{").values())],
    )
    assert repair_lake(messages_df, str(tmp_path)).isEmpty()
    assert scan_raw_lake(spark, str(tmp_path)).count() == 2


def test_missing_lake_reads_as_empty(spark, tmp_path):
    assert scan_raw_lake(spark, f"{tmp_path}/none").isEmpty()
    assert read_lake_lines(spark, f"{tmp_path}/none").isEmpty()


@pytest.mark.parametrize("split_bytes", [3, 5, 10**6])
def test_legacy_consumer_files_keep_partition_values_and_line_numbers(
    spark, tmp_path, split_bytes
):
    write_file(
        tmp_path / "date=2024-01-01/zone=Mill/East 5%/a b.json", "\ufeffone\n\nthree\n"
    )
    write_file(tmp_path / "date=2024-01-01/zone=/b.json", "only")
    write_file(tmp_path / "date=2024-01-01/zone=/empty.json", "")
    lines_df = read_lake_lines(spark, str(tmp_path))
    expected = [
        ("a b.json", line_no, DAY, "Mill/East 5%", line)
        for line_no, line in enumerate(["one", "", "three"], 1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows_equal(
            lines_df.drop("landed_at"), [*expected, ("b.json", 1, DAY, "", "only")]
        )


def test_compaction_is_lossless_and_idempotent(spark, tmp_path):
    lines_by_file = {
        "a.json": [
            json.dumps(make_reading(zone="Own", road_id=None)),
            " ",
            '{"zone": "Qu',
        ],
        "b.json": [
            json.dumps(
                make_reading(
                    zone=None, vehicle_count="7", power={"level": 40}, spare=None
                )
            )
        ],
    }
    target_path = f"{tmp_path}/typed"
    quarantine_path = f"{tmp_path}/quarantine"
    for _ in range(2):
        assert_rows_equal(
            compact_lake(
                create_lake_lines_df(spark, lines_by_file, zone=""),
                target_path,
                quarantine_path,
            ),
            [(DAY, "", 2, 1, 2, 1, 10)],
        )
    extra_fields_by_zone = dict(
        collect_rows(spark.read.parquet(target_path).select("zone", "extra_fields"))
    )
    assert extra_fields_by_zone["Own"] is None
    assert json.loads(extra_fields_by_zone[None]) == {
        "vehicle_count": "7",
        "power": {"level": 40},
        "spare": None,
    }
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("file_name", "line_no", "line"),
        [("a.json", 3, '{"zone": "Qu')],
    )


def test_scan_of_compacted_and_raw_files_matches_raw_scan(spark, tmp_path, monkeypatch):
    lake_path = tmp_path / "lake"
    target_path = f"{tmp_path}/typed"

    def write_raw_file(day, file_name, vehicle_count):
        lines = [
            json.dumps(make_reading(vehicle_count=vehicle_count)),
            "",
            '{"zone": "Qu',
        ]
        write_file(
            lake_path / f"date=2024-01-0{day}/zone=Mill/East/{file_name}",
            "\ufeff" + "\n".join(lines),
        )

    def compact():
        compact_lake(
            read_lake_lines(spark, f"{lake_path}/date=2024-01-01"),
            target_path,
            f"{tmp_path}/quarantine",
        )

    write_raw_file(1, "a.json", 1)
    compact()
    write_raw_file(1, "late[1].json", 2)
    write_raw_file(2, "a.json", 3)
    expected = collect_rows(scan_raw_lake(spark, str(lake_path)))
    combined_df = scan_lake(spark, str(lake_path), target_path)
    assert_rows_equal(combined_df, expected)
    assert sorted(path.rpartition(".")[2] for path in combined_df.inputFiles()) == [
        "json",
        "json",
        "parquet",
    ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(compaction, "_manifest", stop)
        compact()
    assert_rows_equal(scan_lake(spark, str(lake_path), target_path), expected)

    compact()
    (lake_path / "date=2024-01-01/zone=Mill/East/a.json").unlink()
    with pytest.raises(CompactionError, match="compacted before"):
        compact()
    assert_rows_equal(scan_lake(spark, str(lake_path), target_path), expected)


def test_compaction_splits_large_partition_without_increasing_file_count(
    spark, tmp_path
):
    lines_df = create_lake_lines_df(
        spark,
        {f"{index}.json": [json.dumps(make_reading())] * 30 for index in range(3)},
    )
    report = compact_lake(
        lines_df, f"{tmp_path}/typed", f"{tmp_path}/quarantine", json_bytes_per_file=100
    ).first()
    assert report.n_readings == 90
    assert 1 < report.files_after <= 3


def test_compaction_detects_data_loss(spark, tmp_path, monkeypatch):
    original_decode = compaction.decode_events
    monkeypatch.setattr(
        compaction,
        "decode_events",
        lambda *args: original_decode(*args).filter(col("line_no") > 1),
    )
    with pytest.raises(CompactionError):
        compact_lake(
            create_lake_lines_df(spark, {"a.json": ["{}", "{}"]}),
            f"{tmp_path}/typed",
            f"{tmp_path}/quarantine",
        )


def test_compaction_report_matches_python_reference(spark, awkward_dir):
    rows_by_partition = {}
    for row in read_export(spark, awkward_dir, "lake_lines").collect():
        rows_by_partition.setdefault((row.folder_date, row.folder_zone), []).append(row)

    def compute_expected_stats(rows):
        decoded = [
            parse_strict_json_object(row.line) for row in rows if row.line.strip()
        ]
        valid_records = [fields for fields in decoded if fields is not None]
        vehicle_counts = [
            fields["vehicle_count"]
            for fields in valid_records
            if type(fields.get("vehicle_count")) is int
        ]
        n_files = len({row.file_name for row in rows})
        return (
            n_files,
            min(len(valid_records), 1),
            len(valid_records),
            decoded.count(None),
            sum(vehicle_counts) if vehicle_counts else None,
        )

    assert_rows_equal(
        lake_compaction(spark, awkward_dir),
        [
            (*partition, *compute_expected_stats(rows))
            for partition, rows in rows_by_partition.items()
        ],
    )
