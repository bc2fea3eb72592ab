"""Test the skew-handling utilities against pure Python reference implementations across partitioning schemes."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from roadflow.scaling import sequences
from roadflow.scaling.joins import Lookup
from roadflow.scaling.limits import BROADCAST_BYTES, ROWS_PER_GROUP
from roadflow.scaling.ranks import (
    build_histogram,
    with_row_number,
    percentile_to_rank,
    values_at_ranks,
    values_at_ranks_from_histogram,
)
from roadflow.scaling.salting import MAX_HOT_KEYS, needs_salt, with_salt
from roadflow.scaling.spans import merge_spans, to_spans
from roadflow.scaling.timeline import Timeline
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
)

POINT_SCHEMA = {"key": "string", "time": "timestamp", "value": "int"}
SPAN = timedelta(minutes=10)


@pytest.fixture(scope="module")
def series():
    """Return time-ordered points per key. Timestamps straddle the epoch and often fall exactly on slice boundaries."""
    rng = random.Random(5)
    start = at("1969-12-31T22:00")

    def generate_points(count):
        offsets = {
            (rng.randrange(240), rng.choice([0, 0, 0, 1, -1])) for _ in range(count)
        }
        times = sorted(
            start + timedelta(minutes=minutes, microseconds=jitter)
            for minutes, jitter in offsets
        )
        return [(time, rng.choice([1, 1, 1, 1, 2, 3])) for time in times]

    return {
        "hot": generate_points(600),
        "sparse": generate_points(25),
        None: generate_points(60),
        "single": generate_points(1),
    }


@pytest.fixture(scope="module")
def points(spark, series):
    return create_df(
        spark,
        [(key, *point) for key, key_points in series.items() for point in key_points],
        POINT_SCHEMA,
    )


@pytest.fixture(scope="module", params=[30, 300, 86400, "fitted"])
def timeline(request, spark, points):
    if request.param != "fitted":
        return Timeline(["key"], "time", request.param)
    with settings(spark, {ROWS_PER_GROUP.setting: 6}):
        fitted = Timeline.fit(points, ["key"], "time")
    assert len(set(fitted.own_widths.values())) > 2
    return fitted


def split_into_runs(key_points, starts_new_run):
    runs = [[key_points[0]]]
    for previous, point in zip(key_points, key_points[1:], strict=False):
        (
            runs.append([point])
            if starts_new_run(previous, point)
            else runs[-1].append(point)
        )
    return runs


def test_with_previous(points, series, timeline):
    expected = [
        (key, *point, key_points[index - 1][1] if index else None)
        for key, key_points in series.items()
        for index, point in enumerate(key_points)
    ]
    assert_rows_equal(sequences.with_previous(points, timeline, "value"), expected)


def test_join_as_of(points, series, timeline):
    def get_latest_change(key_points, as_of):
        return max(
            (time for time, value in key_points if value == 3 and time <= as_of),
            default=None,
        )

    changes = points.filter("value = 3").select(
        "key", "time", col("time").alias("changed")
    )
    joined = sequences.join_as_of(points, changes, timeline, "changed")
    assert_rows_equal(
        joined,
        [
            (key, *point, get_latest_change(key_points, point[0]))
            for key, key_points in series.items()
            for point in key_points
        ],
    )


def test_find_runs(points, series, timeline):
    runs = sequences.find_runs(
        points, timeline, ["value"], max_gap=SPAN, keep=col("n_points") > 1
    )
    expected = [
        (key, run[0][1], run[0][0], run[-1][0], len(run))
        for key, key_points in series.items()
        for run in split_into_runs(
            key_points,
            lambda previous, point: previous[1] != point[1]
            or point[0] - previous[0] > SPAN,
        )
        if len(run) > 1
    ]
    assert_rows_equal(runs, expected)


def test_with_trailing_mean(points, series, timeline):
    def get_trailing_stats(key_points, window_end):
        values = [
            value
            for time, value in key_points
            if window_end - SPAN <= time < window_end
        ]
        return len(values), fmean(values) if values else None

    result = sequences.with_trailing_mean(points, timeline, "value", SPAN)
    assert_rows_equal(
        result,
        [
            (key, *point, *get_trailing_stats(key_points, point[0]))
            for key, key_points in series.items()
            for point in key_points
        ],
    )


def test_with_earliest_other_source_time(spark, series, timeline):
    rows = [(key, *point) for key, key_points in series.items() for point in key_points]
    rows += [(key, time, 0) for key, time, _ in rows[::17]]

    def find_earliest_other_source_time(row_key, row_time, row_source):
        candidate_times = (
            time
            for key, time, source in rows
            if key == row_key and source != row_source and abs(time - row_time) <= SPAN
        )
        return min(candidate_times, default=None)

    result = sequences.with_earliest_other_source_time(
        create_df(spark, rows, POINT_SCHEMA), timeline, "value", SPAN
    )
    assert_rows_equal(
        result, [(*row, find_earliest_other_source_time(*row)) for row in rows]
    )


def test_merge_spans(points, series):
    spans = to_spans(points, "key", "time", SPAN, F.count("*").alias("n"))
    expected = [
        (key, run[0][0], run[-1][0], len(run))
        for key, key_points in series.items()
        for run in split_into_runs(
            key_points, lambda previous, point: point[0] - previous[0] > SPAN
        )
    ]
    assert_rows_equal(merge_spans(spans, "key", SPAN, F.sum("n")), expected)


@pytest.mark.parametrize("hot_keys", [1, MAX_HOT_KEYS + 5])
def test_slices_stay_within_row_limit(spark, hot_keys):
    burst_df = spark.range(600 * hot_keys).selectExpr(
        "id div 600 AS key", "timestamp_seconds(id % 600) AS time"
    )
    with settings(spark, {ROWS_PER_GROUP.setting: 50}):
        fitted = Timeline.fit(burst_df, ["key"], "time")
    assert collect_rows(
        burst_df.groupBy("key", fitted.slice_of("time"))
        .count()
        .select("count")
        .distinct()
    ) == [(30,)]
    assert fitted.width == (86400 if hot_keys == 1 else 30)


def test_only_hot_keys_are_salted(spark):
    df = spark.range(1000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 50)) AS folder"
    )
    with settings(spark, {ROWS_PER_GROUP.setting: 100}):
        salted = with_salt(df, needs_salt(df, ["folder"]))
    assert_rows_equal(
        salted.filter("_salt > 0").distinct(), [("hot", salt) for salt in (1, 2, 3)]
    )


@pytest.mark.parametrize("keys", [[], ["key"]], ids=["one series", "per key"])
def test_with_row_number_across_partitions(spark, keys):
    rows = [("hot", None, 1)] * 300 + [
        (key, None, value) for key in ("a", "hot", None) for value in range(40)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered = with_row_number(
            create_df(spark, rows, POINT_SCHEMA).repartition(6),
            keys,
            [desc("value")],
            "number",
        )
    expected = [
        (*(key,) * len(keys), row[2], row_number)
        for key, group in groupby(
            sorted(rows, key=str), lambda row: row[0] if keys else None
        )
        for row_number, row in enumerate(
            sorted(group, key=lambda row: -row[2]), start=1
        )
    ]
    assert_rows_equal(numbered.select(*keys, "value", "number"), expected)


@pytest.mark.parametrize("limit", [5, 100_000])
def test_values_at_ranks_handles_tightly_clustered_values(spark, limit):
    rng = random.Random(2)
    groups = {
        "crowded": [10**15 + rng.randrange(400) for _ in range(1000)]
        + [-(10**17), 10**17],
        None: [rng.randrange(-20, 20) for _ in range(200)],
        "single": [7],
    }
    value_counts = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    counts_df = create_df(
        spark, value_counts, {"key": "string", "value": "bigint", "count": "bigint"}
    )
    percentiles = (1, 50, 95, 100)
    ranks = {f"p{p}": percentile_to_rank(p) for p in percentiles}
    values_df = counts_df.selectExpr(
        "key", "explode(array_repeat(value, int(count))) AS value"
    )
    with settings(spark, {ROWS_PER_GROUP.setting: limit}):
        result = values_at_ranks(counts_df, ["key"], "value", ranks)
        histogram_result = values_at_ranks_from_histogram(
            values_df,
            build_histogram(values_df, ["key"], "value"),
            ["key"],
            "value",
            ranks,
        )
    assert_rows_equal(histogram_result, result.drop("n_values"))
    expected = [
        (
            key,
            len(values),
            *(sorted(values)[-(-len(values) * p // 100) - 1] for p in percentiles),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    ("label_length", "join"), [(1, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, points, series, label_length, join
):
    labels = {"hot": "h" * label_length, None: "none"}
    lookup_df = create_df(spark, labels.items(), {"key": "string", "label": "string"})
    with settings(spark, {BROADCAST_BYTES.setting: 500, ROWS_PER_GROUP.setting: 50}):
        joined = Lookup(lookup_df, ["key"]).attach_to(points.repartition(5), "left")
    assert join in get_physical_plan(joined)
    assert Counter(collect_rows(joined.select("key", "label"))) == {
        (key, labels.get(key)): len(key_points) for key, key_points in series.items()
    }
