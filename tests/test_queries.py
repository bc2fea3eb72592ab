"""Test every catalog query against its SQL definition on sample, edge-case and empty tables."""

import pytest

from roadflow.scaling.limits import BROADCAST_BYTES, ROWS_PER_GROUP, SALT_BUCKETS
from tests.definitions import DEFINITIONS, QUERIES, check_queries_concurrently
from tests.support import settings

# Queries that switch execution strategy when a group is too large for one task or a lookup is too large to broadcast.
ADAPTIVE_QUERIES = [
    "clipped_speed_baseline",
    "congestion_episodes",
    "congestion_increments",
    "fill_missing_places",
    "ingest_lag_report",
    "occupancy_anomalies",
    "road_speed_reliability",
    "sensor_assignment_history",
    "sensor_outages",
    "sensor_speed_bias",
    "sink_raw_lake",
    "speed_vs_published_asof",
    "stream_confirmed_congestion",
    "stream_slowdown_vs_baseline",
    "stuck_sensors",
    "sudden_speed_drops",
    "zone_traffic_timeline",
]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark):
    if request.param == "sample":
        data_dir = str(request.getfixturevalue("data_root") / "sf0.001")
    else:
        data_dir = request.getfixturevalue(f"{request.param}_dir")
    return check_queries_concurrently(spark, data_dir, QUERIES)


@pytest.fixture(scope="module")
def outcomes_with_tiny_limits(spark, awkward_dir):
    with settings(
        spark,
        {
            ROWS_PER_GROUP.setting: 20,
            BROADCAST_BYTES.setting: 0,
            SALT_BUCKETS.setting: 3,
        },
    ):
        return check_queries_concurrently(spark, awkward_dir, ADAPTIVE_QUERIES)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_sql_definition(outcomes, name):
    outcomes[name].result()


@pytest.mark.parametrize("name", ADAPTIVE_QUERIES)
def test_result_is_independent_of_scaling_limits(outcomes_with_tiny_limits, name):
    outcomes_with_tiny_limits[name].result()


def test_every_sql_definition_has_a_query():
    assert DEFINITIONS.keys() <= QUERIES.keys()
