"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "id",
        "digest",
        "key",
        "start",
        "end",
        "bytes",
        "counts",
        "chunk",
        "first",
        "remains",
        "unique",
    ),
    *(
        "draw",
        "weight",
        "found",
        "edited",
        "component",
        "count",
        "_salt",
        "_node",
        "a.b c",
    ),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r\n",
    "x",
    "one two",
    "ÉTÉ Été\u00a0été İ ß",
    "😀 漢字。かな",
    "a\0b",
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a corpus DataFrame from tuples of id, text and, optionally, language and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    records = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(records, partitions), DOCUMENT_SCHEMA
    ).checkpoint()


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CONFLICTING_COLUMN_NAMES``, with the column name as its value."""
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate text that mixes random pseudo-words with English stop words."""
    syllables = ["ka", "lo", "mi", "ter", "sun", "vo", "ra", "pel", "di", "now"]
    pseudo_words = ("".join(rng.choices(syllables, k=3)) for _ in range(n_words))
    return " ".join(
        word if i % 3 else rng.choice(["the", "of", "and"])
        for i, word in enumerate(pseudo_words)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
