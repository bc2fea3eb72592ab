"""Null-safe joins and skew-tolerant lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType

from roadflow.scaling.limits import BROADCAST_BYTES
from roadflow.scaling.salting import needs_salt, explode_salts, with_salt
from roadflow.session import materialize

_BYTES_PER_FIELD = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null join keys match, as they do in ``groupBy``."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


class Lookup:
    """A lookup table with one or a few rows per key, such as road baselines, for joining to large, skewed data.

    These tables grow with the road network, so the join strategy depends on their estimated size. Up to
    ``BROADCAST_BYTES``, the table is broadcast to avoid shuffling the large side. Larger tables use a sort-merge
    join with hot keys salted.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], *, is_stored: bool = False
    ):
        """Set ``is_stored`` to skip materialization when ``table`` is file-backed and cheap to re-read."""
        self._keys = list(keys)
        self._table = table if is_stored else materialize(table)
        size_bytes = _estimate_size_bytes(self._table)
        self._is_small = size_bytes <= BROADCAST_BYTES.of(table)
        self.is_empty = size_bytes == 0

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to a batch or streaming DataFrame using null-safe equality."""
        if self._is_small:
            return join_null_safe(df, broadcast(self._table), self._keys, how)
        is_hot = needs_salt(df, self._keys)
        salted_df = with_salt(df, is_hot)
        replicated_lookup = explode_salts(self._table, is_hot)
        return join_null_safe(
            salted_df, replicated_lookup.hint("merge"), [*self._keys, "_salt"], how
        ).drop("_salt")


def _estimate_size_bytes(table: DataFrame) -> int:
    row_size = lit(_BYTES_PER_FIELD * len(table.columns))
    for field in table.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(
                f"A lookup holds only plain columns, but {field.name} is {field.dataType}."
            )
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += coalesce(octet_length(field.name), lit(0))
    return table.agg(F.sum(row_size)).first()[0] or 0
