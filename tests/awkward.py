"""Generate a small export full of edge cases: ties, boundary values, nulls, duplicates and malformed text.

All data here, including the corrupted payloads, is synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from roadflow.sources.exports import EXPORT_SCHEMAS, export_path
from tests.support import create_arrow_table, at

ZONES = (
    ["Quay"] * 8
    + ["Mill/East"] * 6
    + ["Süd"] * 4
    + ["quay", "Quay ", "", None, "unknown", "007", "a=b%2F+c", "😀"]
)
ROADS = ["r1"] * 6 + ["r2", "r2", "r3", "r4", "R1", "", None]
ROAD_TYPES = ["Street"] * 6 + ["Highway", "", None]
SENSORS = ["hot"] * 6 + ["s1", "s1", "s2", "s" * 300, "", None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024",
    "07:00:00",
    "1705312800",
    " 2024-01-01",
    "2023-02-29",
    "0000-01-01",
    "2024-01-01T24:00:00",
    "2024-01-01T07:00:60",
    "2024-01-01T07:00:00+18:01",
    "2024-01-01T07:00:00.1234567",
]
INVALID_PAYLOADS = [
    "",
    " ",
    "null",
    "42",
    '"ping"',
    "[{}]",
    '{"zone": "Qu',
    "{} {}",
    "{'zone': 'Quay'}",
    '{"a": 1}]',
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of all seven tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "sensor_readings": _generate_archive_rows(rng),
        "traffic_messages": _generate_messages(rng),
        "lake_lines": _generate_lake_lines(rng),
        "snapshot_lines": _generate_snapshot_lines(rng),
        **{
            table: _generate_history_rows(rng)
            for table in ("zone_metrics", "road_metrics", "congestion_alerts")
        },
    }


def write_export(export_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write an export directory; tables missing from ``rows_by_table`` are written empty."""
    for table, schema in EXPORT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(table, []), schema),
            export_path(str(export_dir), table),
        )
    return str(export_dir)


def _random_timestamp(rng: random.Random, days: list[str], hours: int = 24) -> datetime:
    """Return a timestamp within a microsecond of a five-minute boundary, so that gaps often equal a limit exactly."""
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
    return (
        at(rng.choice(days)) + timedelta(minutes=5 * rng.randrange(12 * hours)) + jitter
    )


def _random_timestamp_string(rng: random.Random, timestamp: datetime) -> str | None:
    naive = timestamp.replace(tzinfo=None)
    localized = timestamp.astimezone(
        timezone(timedelta(minutes=rng.choice([-300, -30, 345, 1080])))
    )
    format_variants = [timestamp.isoformat(timespec="microseconds")] * 8 + [
        naive.isoformat() + "Z",
        naive.isoformat(sep=" "),
        naive.isoformat(timespec="minutes"),
        localized.isoformat(),
        localized.isoformat(timespec="minutes"),
        rng.choice([naive.date().isoformat(), *INVALID_TIMESTAMPS]),
    ]
    return rng.choice(format_variants)


def _random_reading(
    rng: random.Random, event_ts: datetime, non_finite: tuple[float, ...] = ()
) -> dict:
    edge_case_speeds = [None, -1.0, 0.0, 10.0, 200.0, 255.0, *non_finite]
    edge_case_occupancies = [None, -1.0, 20.0, 20.0, 100.0, 127.5, *non_finite]
    return {
        "sensor_id": rng.choice(SENSORS),
        "road_id": rng.choice(ROADS),
        "road_type": rng.choice(ROAD_TYPES),
        "zone": rng.choice(ZONES),
        "vehicle_count": (
            rng.choice([None, -1, 0, 100, 255])
            if rng.random() < 0.1
            else rng.randrange(8)
        ),
        "average_speed": (
            rng.choice(edge_case_speeds)
            if rng.random() < 0.1
            else rng.randrange(160, 240) / 4
        ),
        "occupancy_rate": (
            rng.choice(edge_case_occupancies)
            if rng.random() < 0.1
            else rng.randrange(30, 60) / 2
        ),
        "event_time": _random_timestamp_string(rng, event_ts),
    }


def _generate_archive_rows(rng: random.Random) -> list[dict]:
    days = ["2024-01-07", "2024-01-13", "2024-01-14", "2024-01-15"] * 30 + [
        "1969-12-31",
        "2031-03-09",
    ]
    rows = [
        _random_reading(
            rng, _random_timestamp(rng, days), (math.nan, math.inf, -math.inf)
        )
        for _ in range(4000)
    ]
    stuck_values = {
        "sensor_id": "frozen",
        "vehicle_count": 3,
        "average_speed": 30.0,
        "occupancy_rate": 30.0,
    }
    for step in range(60):
        overrides = {"vehicle_count": 4} if step in (5, 12, 30, 31) else {}
        rows.append(
            _random_reading(rng, at("2024-01-14") + timedelta(minutes=13 * step))
            | stuck_values
            | overrides
        )
    rows += [
        {},
        {},
        _random_reading(rng, at("2024-01-02"))
        | {"sensor_id": "once", "road_id": "once", "zone": "once"},
    ]
    return rows + rng.choices(rows, k=300)


def _random_payload(
    rng: random.Random, event_ts: datetime, indents: list[int | None]
) -> str:
    if rng.random() < 0.04:
        return rng.choice(INVALID_PAYLOADS)
    fields = {
        name: value
        for name, value in _random_reading(rng, event_ts).items()
        if rng.random() > 0.02
    }
    schema_drift = [
        {"vehicle_count": "3"},
        {"vehicle_count": 3.0},
        {"average_speed": "n/a"},
        {"occupancy_rate": 21},
    ]
    schema_drift += [
        {"zone": 7},
        {"Zone": "x"},
        {"power": {"level": [1, 2]}},
        {'say "}"': 'a\\"b'},
        {"ok": True},
    ]
    fields |= rng.choice(schema_drift) if rng.random() < 0.15 else {}
    return json.dumps(
        fields, indent=rng.choice(indents), ensure_ascii=rng.random() < 0.5
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    delays = [0] * 12 + [5, 5, 10, 10, 15, 70, 1440, 1445, -5, -3_000_000]
    rows = []
    for message_id in rng.sample(range(5000), 1200):
        broker_time = _random_timestamp(
            rng, ["2024-01-25T20:00", "2024-01-26T20:00"], hours=8
        )
        value = _random_payload(
            rng, broker_time - timedelta(minutes=rng.choice(delays)), [None] * 9 + [2]
        )
        rows.append(
            {
                "message_id": message_id,
                "broker_time": broker_time,
                "value": value if message_id % 97 else None,
            }
        )
    return rows


def _generate_lake_lines(rng: random.Random) -> list[dict]:
    rows = []
    for file_index in range(40):
        landed_at = at("2024-01-23") + timedelta(hours=24 * rng.randrange(6))
        file_metadata = {
            "file_name": f"f{file_index % 25}.json",
            "folder_date": landed_at.date(),
            "landed_at": landed_at,
        }
        file_metadata["folder_zone"] = rng.choice(["Quay", "Mill/East", "", "None"])
        for line_no in range(1, rng.randrange(2, 30)):
            line = _random_payload(
                rng,
                _random_timestamp(
                    rng, ["2024-01-26T20:00", landed_at.isoformat()], hours=8
                ),
                [None],
            )
            rows.append(
                file_metadata | {"line_no": 100 * file_index + line_no, "line": line}
            )
    retried_rows = [
        row | {"file_name": "retried.json"}
        for row in rows
        if row["line_no"] // 100 == 3
    ]
    return (
        rows
        + retried_rows
        + [row | {"file_name": "cut-short.json"} for row in retried_rows[:-1]]
    )


def _generate_history_rows(rng: random.Random) -> list[dict]:
    def random_mean() -> float | None:
        return (
            rng.choice([None, math.nan, math.inf])
            if rng.random() < 0.1
            else rng.randrange(180, 220) / 4
        )

    rows = [
        {
            "zone": rng.choice(ZONES),
            "road_id": rng.choice(ROADS),
            "road_type": rng.choice(ROAD_TYPES),
            "avg_vehicle_count": random_mean(),
            "avg_occupancy_rate": random_mean(),
            "avg_speed": random_mean(),
            "congestion_events": rng.randrange(20),
            "processing_time": _random_timestamp(
                rng,
                ["2024-01-07T22:00", "2024-01-13T22:00", "2024-01-14T22:00"],
                hours=4,
            ),
        }
        for _ in range(500)
    ]
    return rows + rng.choices(rows, k=50)


def _generate_snapshot_lines(rng: random.Random) -> list[dict]:
    rows = [
        {
            "capture_id": 99,
            "folder": "zone_stats",
            "file_name": "backup.json",
            "line": "{}",
        }
    ]
    for row in _generate_history_rows(rng):
        record = {
            name: value
            for name, value in row.items()
            if value == value and value != math.inf
        }
        record["processing_time"] = _random_timestamp_string(
            rng, row["processing_time"]
        )
        record |= rng.choice(
            [{}] * 9
            + [
                {"congestion_events": 2.0},
                {"avg_speed": "1"},
                {"avg_vehicle_count": -900},
            ]
        )
        rows.append(
            {
                "capture_id": rng.randrange(40),
                "folder": rng.choice(
                    ["zone_stats", "road_stats", "congestion_stats"] * 3 + ["other"]
                ),
                "file_name": rng.choice(
                    ["part-0.json"] * 9
                    + ["part-0.json.tmp", ".part-0.json", "PART-0.json"]
                ),
                "line": (
                    rng.choice(INVALID_PAYLOADS)
                    if rng.random() < 0.05
                    else json.dumps(record)
                ),
            }
        )
    return rows
