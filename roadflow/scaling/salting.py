"""Hot key detection and salting to mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from roadflow.scaling.limits import ROWS_PER_GROUP, SALT_BUCKETS

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to a 64-bit integer, regardless of key length."""
    return xxhash64(*(col(key).cast("string") for key in keys))


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with more than ``ROWS_PER_GROUP`` rows, or None if there are none.

    If the number of hot keys reaches ``MAX_HOT_KEYS``, the predicate matches all rows.
    """
    hot_hashes = _find_hot_keys(df, keys)
    if not hot_hashes:
        return None
    return (
        key_hash(keys).isin(hot_hashes) if len(hot_hashes) < MAX_HOT_KEYS else lit(True)
    )


def needs_salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching the hottest keys in ``df``. Streams can't be counted up front, so all keys match."""
    return (
        lit(True) if df.isStreaming else key_hash(keys).isin(_find_hot_keys(df, keys))
    )


def with_salt(df: DataFrame, is_hot: Column) -> DataFrame:
    """Add a ``_salt`` column that distributes hot keys across buckets and is 0 for all other keys.

    The salt is derived from the input partition ID, so it can separate identical rows and is stable on task retries.
    """
    return df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % SALT_BUCKETS.of(df)).otherwise(0)
    )


def explode_salts(df: DataFrame, is_hot: Column) -> DataFrame:
    """Replicate each row for every ``_salt`` value that ``with_salt`` can assign to its key."""
    max_salt = when(is_hot, SALT_BUCKETS.of(df) - 1).otherwise(0)
    return df.withColumn("_salt", explode(sequence(lit(0), max_salt)))


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    hot_key_counts = (
        df.groupBy(key_hash(keys)).count().filter(col("count") > ROWS_PER_GROUP.of(df))
    )
    return [
        hash_value
        for hash_value, _ in hot_key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]
