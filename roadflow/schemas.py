"""Explicit schemas, as ordered mappings from column name to Spark SQL type. Schemas are never inferred from data."""

from collections.abc import Mapping

Schema = Mapping[str, str]

READING_SCHEMA: Schema = {
    "sensor_id": "string",
    "road_id": "string",
    "road_type": "string",
    "zone": "string",
    "vehicle_count": "int",
    "average_speed": "double",
    "occupancy_rate": "double",
    "event_time": "string",
}
MESSAGE_SCHEMA: Schema = {
    "message_id": "bigint",
    "broker_time": "timestamp",
    "value": "string",
}
LAKE_LINE_SCHEMA: Schema = {
    "file_name": "string",
    "line_no": "int",
    "folder_date": "date",
    "folder_zone": "string",
    "landed_at": "timestamp",
    "line": "string",
}
SNAPSHOT_LINE_SCHEMA: Schema = {
    "capture_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "line": "string",
}

ZONE_METRICS_SCHEMA: Schema = {
    "zone": "string",
    "avg_vehicle_count": "double",
    "avg_occupancy_rate": "double",
    "processing_time": "timestamp",
}
ROAD_METRICS_SCHEMA: Schema = {
    "road_id": "string",
    "road_type": "string",
    "avg_speed": "double",
    "processing_time": "timestamp",
}
CONGESTION_ALERTS_SCHEMA: Schema = {
    "zone": "string",
    "congestion_events": "bigint",
    "processing_time": "timestamp",
}

# The same road ID can be reported with multiple road types, so road statistics use a composite key.
ROAD_KEYS = ["road_id", "road_type"]
LOCATION_KEYS = ["road_id", "road_type", "zone"]
MEASURE_COLUMNS = ["vehicle_count", "average_speed", "occupancy_rate"]
LAKE_PARTITION_COLUMNS = ["folder_date", "folder_zone"]

HISTORY_TABLE_BY_SNAPSHOT = {
    "zone_stats": "zone_metrics",
    "road_stats": "road_metrics",
    "congestion_stats": "congestion_alerts",
}
HISTORY_SCHEMAS = {
    "zone_metrics": ZONE_METRICS_SCHEMA,
    "road_metrics": ROAD_METRICS_SCHEMA,
    "congestion_alerts": CONGESTION_ALERTS_SCHEMA,
}
HISTORY_KEYS = {
    "zone_metrics": ["zone"],
    "road_metrics": ROAD_KEYS,
    "congestion_alerts": ["zone"],
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by Spark readers and ``from_json``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
