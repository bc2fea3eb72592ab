"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

# A word is a run of characters other than ASCII whitespace, matching ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Composite document key. Rows with the same id and text are the same document.
DOC_KEY = ["id", "digest"]
# Sentinel for null ids that sorts after all other ids.
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def key_columns() -> list[Column]:
    """Return non-null expressions for the ``DOC_KEY`` columns."""
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64("text").alias("digest"),
    ]


def wrap_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return docs.select(struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_rows`` and add ``results``, replacing columns with the same name."""
    names = df.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in names
    }
    columns |= {name: col("results")[name] for name in results}
    computed = df.select(
        "row",
        struct(*(column.alias(name) for name, column in results.items())).alias(
            "results"
        ),
    )
    return computed.select(*(column.alias(name) for name, column in columns.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row rather than once per element in array functions."""
    return transform(array(value), lambda x: body(x))[0]


def index_array(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
