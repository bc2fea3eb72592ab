"""Row numbers and exact quantiles for groups that are too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    exists,
    floor,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    struct,
    when,
)

from roadflow.functions.evaluation import array_literal
from roadflow.scaling.joins import Lookup
from roadflow.scaling.limits import ROWS_PER_GROUP
from roadflow.scaling.salting import key_hash, build_hot_key_filter
from roadflow.session import materialize

_NUM_BINS = 4096
_COARSE_BINS_PER_LOG_UNIT = 48


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based bigint row number per key, ordered by ``order_by``. With no keys, numbering is global.

    Range partitioning spreads a hot key, and even identical rows, across many tasks. A row's global position is its
    position within its partition plus the row counts of all preceding partitions. The sorted rows are checkpointed
    because both terms must use the same sampled range boundaries.
    """
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_origin")
        .sortWithinPartitions(*keys, *order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_part"),
            monotonically_increasing_id().alias("_id")
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(count("*"), F.min("_id")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = preceding_rows + 1 - first_id
        preceding_rows += row_count
    position = col("_id") + array_literal(offsets, "bigint")[col("_part")]
    if not keys:
        return sorted_df.select(*df.columns, position.alias(output_col))
    group_starts = Lookup(
        sorted_df.groupBy(*keys).agg(F.min(position).alias("_start")), keys
    )
    return group_starts.attach_to(sorted_df).select(
        *df.columns, (position - col("_start") + 1).alias(output_col)
    )


def percentile_to_rank(percentile: int) -> Callable[[Column], Column]:
    """Return a function that maps a value count to the rank of ``percentile``, using the nearest-rank method."""
    return lambda total: ceil(total * percentile / 100)


def values_at_ranks(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics per key, returning ``n_values`` and the value at each requested rank.

    ``value_counts`` has one row per key and finite value, with its ``count``. It is read several times, so it should
    be materialized. ``ranks`` maps each output column name to a function that computes a 1-based rank from the
    key's total value count.

    Most keys have few enough distinct values to sort in one task. Hot keys are first pruned to values near the ranks.
    """
    return _values_at_ranks_by_sorting(
        value_counts, keys, value_col, ranks, build_hot_key_filter(value_counts, keys)
    )


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Materialize the row ``count`` and ``aggregates`` per key and log-scale bin (``band``), each about 2% wide.

    Integers span only a few thousand bins, so the result is small regardless of row count. Nulls get their own bin.
    """
    return materialize(
        df.groupBy(_coarse_bin(value_col), *keys).agg(
            count("*").alias("count"), *aggregates
        )
    )


def values_at_ranks_from_histogram(
    df: DataFrame,
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics for high-cardinality values, where counting by value would not shrink the data.

    The output matches ``values_at_ranks``, without ``n_values``. ``histogram`` comes from ``build_histogram`` and
    locates the bin containing each rank. A second pass over ``df`` sorts only those bins.
    """
    bin_window = Window.partitionBy(*keys).orderBy("band")
    total = F.sum("count").over(
        bin_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranks_in_bin = [
        struct(lit(name), rank_fn(col("_total")) - col("_before"))
        for name, rank_fn in ranks.items()
    ]
    target_bins = materialize(
        histogram.dropna(subset="band")
        .withColumns(
            {"_before": F.sum("count").over(bin_window) - col("count"), "_total": total}
        )
        .select(
            *keys, "band", "count", inline(array(*ranks_in_bin)).alias("_name", "_rank")
        )
        .filter(col("_rank").between(1, col("count")))
        .select(
            *keys,
            "band",
            "_name",
            "_rank",
            (col("count") > ROWS_PER_GROUP.of(df)).alias("_is_hot")
        )
    )
    rank_keys = [*keys, "_name", "_rank", "_is_hot"]
    binned_df = df.select(*keys, value_col, _coarse_bin(value_col))
    candidates = Lookup(target_bins, [*keys, "band"], is_stored=True).attach_to(
        binned_df
    )
    value_counts = candidates.select(*rank_keys, value_col, lit(1).alias("count"))
    is_hot = col("_is_hot") if target_bins.agg(bool_or("_is_hot")).first()[0] else None
    rank_values = _values_at_ranks_by_sorting(
        value_counts, rank_keys, value_col, {"_found": lambda _: col("_rank")}, is_hot
    )
    pivot_cols = (
        F.max(when(col("_name") == name, col("_found"))).alias(name) for name in ranks
    )
    return rank_values.groupBy(*keys).agg(*pivot_cols)


def _coarse_bin(value_col: str) -> Column:
    return (
        (signum(value_col) * floor(log1p(F.abs(value_col)) * _COARSE_BINS_PER_LOG_UNIT))
        .cast("int")
        .alias("band")
    )


def _values_at_ranks_by_sorting(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    is_hot: Column | None,
) -> DataFrame:
    """Find the value at each rank from cumulative counts over the sorted values.

    ``value_counts`` may have several rows per value. For hot keys, these are summed and materialized first.
    """
    target_ranks = {name: rank_fn(col("n_values")) for name, rank_fn in ranks.items()}
    candidates = value_counts.select(
        *keys, value_col, "count", lit(0).alias("_below"), lit(None).alias("n_values")
    )
    if is_hot is not None:
        hot_counts = materialize(
            value_counts.filter(is_hot)
            .groupBy(*keys, value_col)
            .agg(F.sum("count").alias("count"))
        )
        hot_candidates = _values_near_ranks(
            hot_counts, keys, value_col, list(target_ranks.values())
        )
        candidates = candidates.filter(~is_hot).unionByName(
            hot_candidates.select(*candidates.columns)
        )

    value_window = Window.partitionBy(key_hash(keys), *keys, "_below").orderBy(
        value_col
    )
    running_count = F.sum("count").over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("count").over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    max_rank = col("_reached")
    return (
        candidates.repartition(*keys)
        .withColumns(
            {
                "_reached": col("_below") + running_count,
                "n_values": coalesce("n_values", total),
            }
        )
        .groupBy(*keys, "n_values")
        .agg(
            *(
                F.min(when(max_rank >= rank, col(value_col))).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )


def _values_near_ranks(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Sequence[Column],
) -> DataFrame:
    """Filter ``value_counts`` to narrow ranges around the target ranks.

    Each row gets ``n_values`` and ``_below``, the count of values below its range. Ranges with too many distinct
    values are repeatedly split into equal-width bins, keeping only the bins that contain a target rank.
    """
    low = col("_low")
    high = col("_high")
    count_below = col("_below")
    range_count = col("_size")
    range_aggs = [
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
        F.sum("count").alias("_size"),
        (count("*") > ROWS_PER_GROUP.of(value_counts)).alias("_is_crowded"),
    ]
    bin_index = when(
        col("_is_crowded"), floor((col(value_col) - low) / (high - low) * _NUM_BINS)
    )
    preceding_bins = (
        Window.partitionBy(*keys, count_below)
        .orderBy(low)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    ranges = (
        value_counts.groupBy(*keys)
        .agg(*range_aggs)
        .withColumns({"n_values": range_count, "_below": lit(0)})
    )
    while True:
        ranges = materialize(ranges)
        candidates = (
            Lookup(ranges, keys, is_stored=True)
            .attach_to(value_counts)
            .filter(col(value_col).between(low, high))
        )
        if not ranges.agg(bool_or("_is_crowded")).first()[0]:
            return candidates
        ranges = (
            candidates.groupBy(*keys, "n_values", count_below, bin_index.alias("_band"))
            .agg(*range_aggs)
            .withColumn(
                "_below",
                count_below + coalesce(F.sum(range_count).over(preceding_bins), lit(0)),
            )
            .filter(
                exists(
                    array(*ranks),
                    lambda rank: rank.between(
                        count_below + 1, count_below + range_count
                    ),
                )
            )
            .drop("_band")
        )
