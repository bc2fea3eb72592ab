"""Test that operators with multiple shuffles return the same results when shuffle output is repeatedly lost."""

from functools import partial

from roadflow.llm import queries
from roadflow.session import run_concurrently
from tests.support import assert_rows_equal, collect_rows
from tests.test_executor_loss import losing_executor_data

QUERIES = [
    queries.repeated_substrings,
    queries.language_model_scores,
    queries.near_duplicate_groups,
]


def test_results_are_unchanged_by_executor_loss(spark, data_root):
    def run_query(query):
        return collect_rows(query(spark, str(data_root / "sf0.001")))

    baseline_results = run_concurrently(
        spark, (partial(run_query, query) for query in QUERIES)
    )
    with losing_executor_data(spark, every_seconds=3) as losses:
        results_with_loss = run_concurrently(
            spark, (partial(run_query, query) for query in QUERIES)
        )
    assert losses
    for actual, expected in zip(results_with_loss, baseline_results, strict=True):
        assert_rows_equal(actual, expected)
