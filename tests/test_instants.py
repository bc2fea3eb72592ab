"""Tests for event timestamp validation, parsing and serialization."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from roadflow.functions.instants import (
    is_rush_hour,
    parse_timestamp,
    time_bucket_index,
    utc_day,
    utc_hour,
    normalize_timestamp_string,
    extract_local_date,
)
from tests.awkward import INVALID_TIMESTAMPS
from tests.support import at, create_df, collect_rows


def evaluate_columns(spark, texts, *columns):
    return collect_rows(
        create_df(spark, [(text,) for text in texts], {"text": "string"}).select(
            *columns
        )
    )


def test_parses_all_supported_timestamp_formats(spark):
    expected = {
        "2024-01-01": "00:00",
        "2024-01-01T07:05": "07:05",
        "2024-01-01T07:05Z": "07:05",
        "2024-01-01 07:05+01:00": "06:05",
        "2024-01-01T07:05:09": "07:05:09",
        "2024-01-01T07:05:09.5Z": "07:05:09.500000",
        "2024-01-01T07:05:09.000001-00:30": "07:35:09.000001",
        "2024-01-01T18:00:00+18:00": "00:00",
        "2024-02-29": "2024-02-29",
        "2024-03-10T02:30:00": "2024-03-10T02:30",
        "0001-01-01": "0001-01-01",
        "1969-12-31T23:59:59.999999Z": "1969-12-31T23:59:59.999999",
    }
    assert evaluate_columns(spark, expected, parse_timestamp(col("text"))) == [
        (at(timestamp),) for timestamp in expected.values()
    ]


def test_invalid_timestamps_parse_to_null(spark):
    near_misses = [
        "2024-1-1",
        "2024-01-01Z",
        "2024-01-01T07",
        "2024-01-01T7:00",
        "2024-01-01\n",
        "2024-01-01t07:00",
    ]
    near_misses += [
        "2024-01-01T07:00:00.",
        "2024-01-01T07:00+0100",
        "2024-01-01T07:00+01:60",
        "２０２４-01-01",
    ]
    parsed = evaluate_columns(
        spark,
        INVALID_TIMESTAMPS + near_misses,
        col("text"),
        parse_timestamp(col("text")),
    )
    assert [text for text, timestamp in parsed if timestamp] == []


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.datetimes(
            datetime(2, 1, 1),
            datetime(9998, 1, 1),
            timezones=st.integers(-1080, 1080).map(
                lambda minutes: timezone(timedelta(minutes=minutes))
            ),
        ),
        min_size=20,
    )
)
def test_timestamp_functions_match_stdlib_for_any_utc_offset(spark, timestamps):
    parsed_ts = parse_timestamp(col("text"))
    columns = [
        parsed_ts,
        utc_day(parsed_ts),
        utc_hour(parsed_ts),
        normalize_timestamp_string(col("text")),
        extract_local_date(col("text")),
    ]
    expected = [
        (
            utc := local.astimezone(UTC),
            utc.date(),
            utc.hour,
            utc.isoformat(timespec="microseconds"),
            local.date(),
        )
        for local in timestamps
    ]
    assert (
        evaluate_columns(spark, [local.isoformat() for local in timestamps], *columns)
        == expected
    )


def test_normalization_leaves_invalid_timestamps_unchanged(spark):
    assert evaluate_columns(
        spark, INVALID_TIMESTAMPS, normalize_timestamp_string(col("text"))
    ) == [(text,) for text in INVALID_TIMESTAMPS]


def test_extract_local_date_preserves_device_date(spark):
    late_evening = ["2024-01-01T23:30:00-05:00"]
    assert evaluate_columns(
        spark,
        late_evening,
        extract_local_date(col("text")),
        utc_day(parse_timestamp(col("text"))),
    ) == [(date(2024, 1, 1), date(2024, 1, 2))]


def test_rush_hour_boundaries(spark):
    expected = {
        "06:59:59.999999": False,
        "07:00": True,
        "09:59:59.9": True,
        "10:00": False,
        "19:59": True,
    }
    flags = evaluate_columns(
        spark,
        [f"2024-01-01T{time}" for time in expected],
        is_rush_hour(parse_timestamp(col("text"))),
    )
    assert flags == [(flag,) for flag in expected.values()]


@pytest.mark.parametrize("width", [timedelta(0), timedelta(milliseconds=1500)])
def test_time_bucket_rejects_zero_or_fractional_second_width(spark, width):
    with pytest.raises(ValueError, match="whole number of seconds"):
        time_bucket_index("event_ts", width)
