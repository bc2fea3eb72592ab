"""Mix sources to target weights by upsampling and downsampling their documents.

The steps are ``source_sizes``, a ``weight`` for each source (your own, or ``with_cyclic_weights``), ``source_targets``,
``plan_copies`` and ``mix``. Sizes are counted in words. The sources table stays distributed, so a source can be as
granular as a web host, and the documents are not shuffled unless that table is too large to broadcast.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from roadflow.functions.evaluation import array_literal
from roadflow.llm.corpus import WORD_PATTERN, text_or_empty, unwrap_rows, wrap_rows
from roadflow.scaling.joins import Lookup
from roadflow.session import materialize

_DRAW_BITS = 53


def source_sizes(docs: DataFrame) -> DataFrame:
    """Count words per ``source`` as ``source_size``. Null sources form their own group; null texts count as zero."""
    return docs.groupBy("source").agg(F.sum(_word_count()).alias("source_size"))


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    order = asc_nulls_last("source")
    partitioned = materialize(
        sources.repartitionByRange(order).withColumn("part", spark_partition_id())
    )
    row_counts = dict(partitioned.groupBy("part").count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    partition_window = Window.partitionBy("part").orderBy(order)
    rank = array_literal(offsets, "long")[col("part")] + row_number().over(
        partition_window
    )
    weight = array_literal(list(weights), "double")[
        ((rank - 1) % len(weights)).cast("int")
    ]
    return partitioned.withColumn("weight", weight).drop("part")


def source_targets(
    sources: DataFrame, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add each source's ``target`` word count and sampling ``rate``, given ``source_size`` and ``weight``.

    A total of ``budget`` times the corpus size is allocated by weight. Each source is capped at ``max_rate`` times
    its own size, and the excess is redistributed until no source exceeds its cap. A source without words or without a
    positive weight gets a target and a rate of zero.
    """
    sources = materialize(sources)
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_words = col("source_size") * float(max_rate)
    words_per_weight, n_uncapped = 0.0, None
    while True:
        is_capped = max_words <= weight * words_per_weight
        totals = sources.agg(
            (
                F.sum("source_size") * float(budget)
                - F.sum(when(is_capped, max_words).otherwise(0.0))
            ).alias("words"),
            F.sum(when(~is_capped, weight)).alias("weight"),
            count_if(~is_capped).alias("n_open"),
        ).first()
        if totals.n_open == n_uncapped or not totals.weight:
            break
        words_per_weight = max(words_per_weight, totals.words / totals.weight)
        n_uncapped = totals.n_open
    target = least(max_words, weight * words_per_weight)
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(float(max_rate))
    )
    return sources.withColumns({"target": target, "rate": rate})


def plan_copies(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size``, ``target`` and ``rate``, and its ``copies``.

    ``copies`` is the integer part of the rate, plus one with probability equal to the fractional part. Sampling hashes
    the seed, id and text, so it is deterministic across reruns, task retries and duplicate rows. Null ids and texts
    are sampled normally. Sources missing from ``targets`` get no copies. Null and empty texts have size zero, and long
    texts are not truncated. Empty input gives empty output. Other columns are preserved unless an output column has
    the same name.
    """
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    ) / float(2**_DRAW_BITS)
    rows = wrap_rows(
        docs, col("source"), _word_count().alias("size"), uniform_draw.alias("draw")
    )
    rate_lookup = Lookup(
        targets.select("source", "source_size", "target", "rate"), ["source"]
    )
    rate = coalesce("rate", lit(0.0))
    return unwrap_rows(
        rate_lookup.attach_to(rows, "left"),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        rate=rate,
        copies=floor(rate) + (col("draw") < rate - floor(rate)).cast("long"),
    )


def mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row, unchanged, by the number of copies that ``plan_copies`` assigns to it."""
    plan = plan_copies(
        wrap_rows(docs, col("doc_id"), col("text"), col("source")), targets, seed
    )
    return unwrap_rows(
        plan.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
