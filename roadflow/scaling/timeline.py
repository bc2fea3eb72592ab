"""Partitioning of each key's time series into slices small enough to sort in one task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from roadflow.functions.instants import time_bucket_index, to_whole_seconds
from roadflow.scaling.limits import ROWS_PER_GROUP
from roadflow.scaling.salting import MAX_HOT_KEYS, key_hash, build_hot_key_filter

# Widths range from one day down to one second, which holds at most a million distinct timestamps.
_SLICE_WIDTHS_SECONDS = (86400, 21600, 3600, 600, 300, 60, 30, 10, 5, 1)
_EVENT_RATE_PERIOD = timedelta(minutes=10)


@dataclass(frozen=True)
class Timeline:
    """The key columns, time column and default slice ``width`` (in seconds) of a time series.

    ``own_widths`` maps the hashes of hot keys to narrower widths. Using narrow slices for all keys would give a
    low-volume sensor one row per slice, and as many boundaries to resolve as it has rows.
    """

    keys: Sequence[str]
    time: str
    width: int = _SLICE_WIDTHS_SECONDS[0]
    own_widths: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str], time_col: str) -> "Timeline":
        """Choose slice widths so that a slice fits in one task at each key's peak event rate.

        A cheap count of the key columns runs first, so timestamps are read only for keys that could fill a slice.
        If ``MAX_HOT_KEYS`` is reached, all remaining keys use the width of the lowest-rate key collected.
        """
        is_hot = build_hot_key_filter(df, keys)
        if is_hot is None:
            return cls(keys, time_col)
        peak_rates = (
            df.filter(is_hot)
            .groupBy(
                key_hash(keys).alias("key"),
                time_bucket_index(time_col, _EVENT_RATE_PERIOD),
            )
            .agg(count(time_col).alias("count"))
            .groupBy("key")
            .agg(
                (F.max("count") / to_whole_seconds(_EVENT_RATE_PERIOD)).alias(
                    "rows_per_second"
                )
            )
            .orderBy(desc("rows_per_second"))
            .take(MAX_HOT_KEYS)
        )
        max_rows = ROWS_PER_GROUP.of(df)
        widths = {
            hashed_key: next(
                (width for width in _SLICE_WIDTHS_SECONDS if rate * width <= max_rows),
                _SLICE_WIDTHS_SECONDS[-1],
            )
            for hashed_key, rate in peak_rates
        }
        default_width = (
            max(widths.values())
            if len(widths) == MAX_HOT_KEYS
            else _SLICE_WIDTHS_SECONDS[0]
        )
        return cls(
            keys,
            time_col,
            default_width,
            {
                hashed_key: width
                for hashed_key, width in widths.items()
                if width < default_width
            },
        )

    @property
    def narrowest(self) -> int:
        """The minimum slice width across all keys, in seconds."""
        return min([self.width, *self.own_widths.values()])

    def dividing(self, seconds: int) -> "Timeline":
        """Return a copy with slice widths reduced where needed to divide ``seconds`` evenly."""
        hot_key_widths = {
            hashed_key: math.gcd(width, seconds)
            for hashed_key, width in self.own_widths.items()
        }
        return replace(
            self, width=math.gcd(self.width, seconds), own_widths=hot_key_widths
        )

    def width_of_row(self) -> Column:
        """Return the slice width for each row's key, in seconds."""
        width_expr = lit(self.width)
        for width in sorted(set(self.own_widths.values())):
            hashed_keys = [
                hashed_key
                for hashed_key, key_width in self.own_widths.items()
                if key_width == width
            ]
            width_expr = when(key_hash(self.keys).isin(hashed_keys), width).otherwise(
                width_expr
            )
        return width_expr.cast("bigint")

    def slice_of(self, timestamp: Column | str) -> Column:
        """Return the index of the slice containing ``timestamp`` for each row's key."""
        return floor(unix_seconds(timestamp) / self.width_of_row())

    def start_of(self, slice_index: Column) -> Column:
        """Return the start timestamp of the given slice for each row's key."""
        return timestamp_seconds(slice_index * self.width_of_row())
