"""Helpers that avoid repeated evaluation of expensive expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, inline, lit, struct


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream filters.

    With ``withColumns``, Spark inlines a column's expression into every filter that references it, so JSON or
    timestamps would be parsed once per reference. A single-row generator prevents this while still allowing
    predicate pushdown on the other columns.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(struct_col))
    )


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build a constant array of any length from a single literal, avoiding one expression per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
