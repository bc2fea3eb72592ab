"""Test per-source targets against hand-computed values and check the resulting data mix."""

from collections import Counter

import pytest

from roadflow.llm import mixing
from roadflow.llm.queries import cyclic_targets
from roadflow.scaling.limits import BROADCAST_BYTES, ROWS_PER_GROUP
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    split_words,
)


def compute_source_targets(spark, sources: list[tuple], **options) -> dict:
    sources_df = spark.createDataFrame(
        sources, "source string, source_size long, weight double"
    )
    return dict(
        mixing.source_targets(sources_df, **options)
        .select("source", "target")
        .collect()
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sorted_names = ["", "B", "a", "a10", "a2", "é", "\uffff", "😀", None]
    sources_df = spark.createDataFrame(
        [(name,) for name in reversed(sorted_names)], "source string"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        weights = dict(mixing.with_cyclic_weights(sources_df, (1, 2, 3)).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [weights[name] for name in sorted_names] == [1, 2, 3] * 3


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # With a 1,000-word budget, a's share of 500 is capped at 30. The excess raises b's from 250 to 485, over its cap of 300.
    sources = [
        ("a", 10, 4.0),
        ("b", 100, 2.0),
        ("c", 590, 1.0),
        (None, 300, 1.0),
        ("empty", 0, 5.0),
    ]
    assert compute_source_targets(spark, sources) == pytest.approx(
        {"a": 30, "b": 300, "c": 335, None: 335, "empty": 0}
    )


def test_targets_with_unreachable_budget_and_zero_or_null_weights(spark):
    sources = [("a", 10, 1.0), ("b", 20, 5.0), ("c", 70, 0.0), ("d", 5, None)]
    assert compute_source_targets(spark, sources, budget=2, max_rate=2) == {
        "a": 20,
        "b": 40,
        "c": 0,
        "d": 0,
    }


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_mix_meets_targets_and_is_deterministic(spark, set_limit, broadcast_bytes):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    set_limit(ROWS_PER_GROUP, 1000)
    source_names = ["hot"] * 6000 + ["rare"] * 100 + [None] * 2900
    rows = [
        (n, "word " * (1 + n % 5), None, name) for n, name in enumerate(source_names)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    targets = cyclic_targets(docs)
    copy_plan = mixing.plan_copies(docs, targets).collect()
    for source, target in {"hot": 6525, "rare": 900, None: 19575}.items():
        source_rows = [row for row in copy_plan if row.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, rel=0.05
        )
        assert all(
            row.rate - 1 < row.copies < row.rate + 1 and row.copies <= 3
            for row in source_rows
        )
    mixed = mixing.mix(docs.repartition(5), targets).collect()
    assert Counter(row.doc_id for row in mixed) == Counter(
        {row.doc_id: row.copies for row in copy_plan}
    )
    assert list(mixed[0].asDict()) == docs.columns
    assert_conflicting_columns_preserved(mixed)


def test_plan_copies_handles_edge_case_rows(spark):
    rows = [
        (None, text, None, "a") for text in [*EDGE_CASE_TEXTS, "long " * 100_000]
    ] + [(1, None, None, "b")] * 2
    docs = documents(spark, rows)
    copy_plan = mixing.plan_copies(docs, cyclic_targets(docs)).collect()
    assert [(row.size, row.copies) for row in copy_plan] == [
        (len(split_words(row[1])), int(row[3] == "a")) for row in rows
    ]


def test_empty_corpus(spark):
    docs = documents(spark, [])
    assert mixing.mix(docs, cyclic_targets(docs)).count() == 0
