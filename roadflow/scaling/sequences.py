"""Skew-resistant time series operations that avoid processing a whole key in a single task.

A window partitioned only by sensor sorts the hottest sensor's entire history in one task. These functions process
each ``Timeline`` slice separately, then resolve dependencies across slice boundaries from at most a few rows per
slice. A task therefore holds either one slice of one key or one key's boundary rows, whose number is bounded by
the time range. Results do not depend on the slicing.

Callers must deduplicate rows with an aggregation first, so that duplicates cannot overload a slice.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from roadflow.functions.instants import (
    to_micros,
    micros_between,
    shift_timestamp,
    to_whole_seconds,
)
from roadflow.scaling.timeline import Timeline
from roadflow.session import union_by_name

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def with_previous(df: DataFrame, timeline: Timeline, value_col: str) -> DataFrame:
    """Add ``previous``: the ``value_col`` of the key's preceding row, or null for its first row.

    ``df`` must have one row per key and timestamp, and ``value_col`` must not be null.
    """
    seeded_df = _with_carry_forward_rows(
        df.withColumn("_value", col(value_col)), timeline, "_value"
    )
    seeded_df, slice_window = _prepare_hashed_window(
        seeded_df, *timeline.keys, "_slice"
    )
    return (
        seeded_df.withColumn(
            "previous", lag("_value").over(slice_window.orderBy(timeline.time))
        )
        .filter(col(timeline.time).isNotNull())
        .select(*df.columns, "previous")
    )


def join_as_of(
    df: DataFrame, changes_df: DataFrame, timeline: Timeline, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's latest change at or before each row's timestamp, with unbounded lookback.

    ``changes_df`` must have the keys, the time column and a non-null ``value_col``, with one row per key and
    timestamp. Both inputs are unioned and sorted together, so each row matches at most one change.
    """
    return forward_fill(union_by_name([df, changes_df]), timeline, value_col).select(
        *df.columns, value_col
    )


def forward_fill(df: DataFrame, timeline: Timeline, value_col: str) -> DataFrame:
    """Return only rows with a null ``value_col``, filled with the key's last non-null value at or before their time."""
    seeded_df, slice_window = _prepare_hashed_window(
        _with_carry_forward_rows(df, timeline, value_col), *timeline.keys, "_slice"
    )
    running_window = slice_window.orderBy(
        timeline.time, asc_nulls_last(value_col)
    ).rowsBetween(*_CUMULATIVE_FRAME)
    return (
        seeded_df.withColumn(
            "_latest", last(value_col, ignorenulls=True).over(running_window)
        )
        .filter(col(timeline.time).isNotNull() & col(value_col).isNull())
        .withColumn(value_col, col("_latest"))
        .select(*df.columns)
    )


def find_runs(
    df: DataFrame,
    timeline: Timeline,
    same: Sequence[str],
    *,
    max_gap: timedelta | None = None,
    peaks: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal values in the ``same`` columns.

    Input rows must be distinct and are ordered by time, then by the ``same`` columns. A gap longer than ``max_gap``
    also ends a run. The result has the keys, the ``same`` columns, ``started_at``, ``ended_at``, ``n_points`` and
    the maximum of each ``peaks`` column. ``keep`` is a predicate on the result; passing it here also pushes it down
    ahead of the second shuffle.
    """
    keys = timeline.keys
    timestamp = col(timeline.time)
    keep = lit(True) if keep is None else keep

    def merge_adjacent_runs(
        partial_runs_df: DataFrame, partition_col: str, can_merge: Column
    ) -> DataFrame:
        partial_runs_df, partition_window = _prepare_hashed_window(
            partial_runs_df, *keys, partition_col
        )
        window = partition_window.orderBy("started_at", *same)
        values = struct(*same)
        continues_run = can_merge & (lag(values).over(window) == values)
        if max_gap is not None:
            continues_run &= micros_between(
                lag("ended_at").over(window), "started_at"
            ) <= to_micros(max_gap)
        return _merge_partial_runs(partial_runs_df, window, continues_run, peaks)

    single_row_runs_df = df.withColumns(
        {
            "_slice": timeline.slice_of(timestamp),
            "started_at": timestamp,
            "ended_at": timestamp,
            "n_points": lit(1),
        }
    )
    is_first_run = col("_run") == 1
    # Interior runs are complete and stay partitioned by slice. Boundary runs share a null ``_inside`` to be merged.
    partial_runs_df = (
        merge_adjacent_runs(single_row_runs_df, "_slice", lit(True))
        .withColumn("_inside", when(~is_first_run & ~col("_is_last"), col("_slice")))
        .filter(col("_inside").isNull() | keep)
    )
    runs_df = merge_adjacent_runs(partial_runs_df, "_inside", is_first_run).filter(keep)
    return runs_df.select(*keys, *same, "started_at", "ended_at", "n_points", *peaks)


def with_trailing_mean(
    df: DataFrame, timeline: Timeline, value_col: str, lookback: timedelta
) -> DataFrame:
    """Add ``trailing_count`` and ``trailing_mean`` per key over the ``lookback`` window before each row.

    The window includes its start and excludes the row's own timestamp.

    A sliding frame would re-aggregate the whole window for every row. Instead, the window is split into the tail
    of an earlier slice, any full slices in between and the head of the current slice, each of which is a running sum.
    """
    keys = timeline.keys
    time_col = timeline.time
    lookback_seconds = to_whole_seconds(lookback)
    timeline = timeline.dividing(lookback_seconds)
    slice_width = timeline.width_of_row()

    def explode_head_and_tail(
        input_df: DataFrame, bucket_seconds: Column, buckets_ahead: Column
    ) -> DataFrame:
        """Emit each row twice: once in its own time bucket and once as a tail row for a later bucket."""
        return input_df.withColumn(
            "_ahead", explode(array(lit(0), buckets_ahead))
        ).withColumns(
            {
                "_slice": floor(unix_seconds(time_col) / bucket_seconds)
                + col("_ahead"),
                "_offset": pmod(unix_micros(time_col), bucket_seconds * 1_000_000),
            }
        )

    weighted_df = df.withColumns({"_n": lit(1), "_total": col(value_col)})
    exploded_df = explode_head_and_tail(
        weighted_df, slice_width, floor(lookback_seconds / slice_width)
    )
    if timeline.narrowest < lookback_seconds:
        slice_totals_df = (
            weighted_df.filter(slice_width < lookback_seconds)
            .groupBy(
                *keys, timeline.start_of(timeline.slice_of(time_col)).alias(time_col)
            )
            .agg(F.sum("_n").alias("_n"), F.sum("_total").alias("_total"))
        )
        # Sum the full slices in between with another trailing sum, and prepend it to each slice's head as one row.
        full_slices_df = _with_trailing_totals(
            explode_head_and_tail(
                slice_totals_df, lookback_seconds - slice_width, lit(1)
            ),
            keys,
        )
        exploded_df = union_by_name(
            [
                exploded_df,
                full_slices_df.withColumns(
                    {"_slice": timeline.slice_of(time_col), "_offset": lit(-1)}
                ),
            ]
        )
    return (
        _with_trailing_totals(exploded_df, keys)
        .filter(col("_offset") >= 0)
        .withColumns(
            {"trailing_count": col("_n"), "trailing_mean": try_divide("_total", "_n")}
        )
        .select(*df.columns, "trailing_count", "trailing_mean")
    )


def with_earliest_other_source_time(
    df: DataFrame, timeline: Timeline, source_col: str, tolerance: timedelta
) -> DataFrame:
    """Add ``earliest_other``: the key's earliest timestamp at a different source within +/- ``tolerance``.

    ``df`` must have distinct rows of the keys, ``source_col`` and the time column. A self-join would be quadratic
    for a hot key, so each row instead emits a marker at its timestamp and a probe at the start of its tolerance
    window. One reverse scan gives each probe the next marker and the next marker from a source other than that
    marker's; one of the two is the match. The same scan over each slice's first two markers from distinct sources
    finds the candidates beyond the end of a slice.
    """
    keys, time_col = timeline.keys, timeline.time
    marker = col("_mark")
    first_marker = col("_first")
    second_marker = col("_second")

    def to_markers(input_df: DataFrame) -> DataFrame:
        return input_df.select(
            *keys,
            col(time_col).alias("_at"),
            struct(time_col, source_col).alias("_mark"),
        )

    def find_next_markers(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        input_df, window = _prepare_hashed_window(input_df, *partition_cols)
        lookahead_window = window.orderBy(
            desc("_at"), desc_nulls_last("_mark")
        ).rowsBetween(*_PRECEDING_FRAME)
        other_source_marker = when(
            first_marker[source_col] != marker[source_col], first_marker
        )
        return (
            input_df.withColumn(
                "_first", last(marker, ignorenulls=True).over(lookahead_window)
            )
            .withColumn(
                "_second",
                last(other_source_marker, ignorenulls=True).over(lookahead_window),
            )
            .filter(marker.isNull())
        )

    probes_df = df.withColumn("_at", shift_timestamp(time_col, -tolerance)).withColumn(
        "_slice", timeline.slice_of("_at")
    )
    slice_ends_df = (
        probes_df.select(*keys, "_slice")
        .distinct()
        .withColumn("_at", timeline.start_of(col("_slice") + 1))
    )
    leading_rows_df = (
        df.groupBy(*keys, source_col, timeline.slice_of(time_col).alias("_slice"))
        .agg(F.min(time_col).alias(time_col))
        .withColumn(
            "_place",
            row_number().over(
                Window.partitionBy(*keys, "_slice").orderBy(time_col, source_col)
            ),
        )
        .filter(col("_place") <= 2)
    )
    lookahead_markers_df = (
        find_next_markers(
            union_by_name([to_markers(leading_rows_df), slice_ends_df]), *keys
        )
        .select(
            *keys,
            "_slice",
            explode(array_compact(array(first_marker, second_marker))).alias("_mark"),
        )
        .withColumn("_at", marker[time_col])
    )
    slice_markers_df = to_markers(df).withColumn("_slice", timeline.slice_of("_at"))
    earliest_time = when(
        first_marker[source_col] != col(source_col), first_marker
    ).otherwise(second_marker)[time_col]
    return find_next_markers(
        union_by_name([probes_df, slice_markers_df, lookahead_markers_df]),
        *keys,
        "_slice",
    ).select(
        *df.columns,
        when(
            earliest_time <= shift_timestamp(time_col, tolerance), earliest_time
        ).alias("earliest_other"),
    )


def _merge_partial_runs(
    df: DataFrame, window: WindowSpec, continues_run: Column, peaks: Sequence[str]
) -> DataFrame:
    """Return each run's last row with the aggregates for the whole run, its ``_run`` number and an ``_is_last`` flag.

    Uses running windows instead of ``groupBy``, whose hash table could consume the memory that the windows need.
    """
    running_window = window.rowsBetween(*_CUMULATIVE_FRAME)
    is_run_start = col("_starts")
    n_points = col("n_points")

    def get_run_start_value(value: Column) -> Column:
        return last(when(is_run_start, value), ignorenulls=True).over(running_window)

    flagged_df = df.withColumns(
        {
            "_starts": ~continues_run.eqNullSafe(True),
            "_points": F.sum(n_points).over(running_window),
        }
    )
    aggregated_df = flagged_df.withColumns(
        {
            "_run": count_if(is_run_start).over(running_window),
            "_next_starts": lead(is_run_start).over(window),
            "_run_start": get_run_start_value(col("started_at")),
            "n_points": col("_points") - get_run_start_value(col("_points") - n_points),
        }
    )
    # Run numbers never decrease, so the running maximum of (run, value) always belongs to the current run.
    return (
        aggregated_df.withColumns(
            {
                name: F.max(struct("_run", name)).over(running_window)[name]
                for name in peaks
            }
        )
        .withColumns(
            {"started_at": col("_run_start"), "_is_last": col("_next_starts").isNull()}
        )
        .filter(col("_is_last") | col("_next_starts"))
    )


def _with_carry_forward_rows(
    df: DataFrame, timeline: Timeline, value_col: str
) -> DataFrame:
    """Assign slices and seed each with a null-timestamp row holding the key's last value from earlier slices."""
    keys = timeline.keys
    timestamp = col(timeline.time)
    sliced_df = df.withColumn("_slice", timeline.slice_of(timestamp))
    preceding_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
    )
    carry_forward_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(
            max_by(value_col, when(col(value_col).isNotNull(), timestamp)).alias(
                "_closing"
            )
        )
        .select(
            *keys,
            "_slice",
            last("_closing", ignorenulls=True).over(preceding_window).alias(value_col),
        )
    )
    return union_by_name([sliced_df, carry_forward_df])


def _with_trailing_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each slice's head rows, summing ``_n`` and ``_total`` over earlier head rows and the remaining tail."""
    is_head_row = col("_ahead") == 0
    df, slice_window = _prepare_hashed_window(df, *keys, "_slice")
    head_window = slice_window.orderBy("_offset").rangeBetween(*_PRECEDING_FRAME)
    tail_window = slice_window.orderBy(desc("_offset")).rangeBetween(*_CUMULATIVE_FRAME)

    def sum_head_and_tail(name: str) -> Column:
        head_sum = F.sum(when(is_head_row, col(name))).over(head_window)
        tail_sum = F.sum(when(~is_head_row, col(name))).over(tail_window)
        return coalesce(head_sum, lit(0)) + coalesce(tail_sum, lit(0))

    return df.withColumns(
        {name: sum_head_and_tail(name) for name in ("_n", "_total")}
    ).filter(is_head_row)


def _prepare_hashed_window(
    df: DataFrame, *partition_cols: str
) -> tuple[DataFrame, WindowSpec]:
    """Return ``df`` with a hash of ``partition_cols``, and a window partitioned by the hash and those columns.

    The hash comes first because Spark's fast prefix sort uses only the first eight bytes, which IDs often share.
    Storing it as a column lets consecutive windows reuse the same shuffle and sort.
    """
    return df.withColumn("_group", xxhash64(*partition_cols)), Window.partitionBy(
        "_group", *partition_cols
    )
