"""Helpers to validate catalog queries against their SQL definitions."""

import re
from concurrent.futures import ThreadPoolExecutor

from roadflow.queries.catalog import all_queries, sql_definitions
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
DEFINITIONS = sql_definitions()


def check_queries_concurrently(spark, data_dir, query_names, **options):
    """Check queries concurrently, since a single query leaves most cores idle. Return completed futures by name."""

    def check_query(name):
        result = QUERIES[name](spark, data_dir, **options)
        assert not re.search(
            "EvalPython|InPandas|CartesianProduct|NestedLoopJoin",
            get_physical_plan(result),
        )
        if name in DEFINITIONS:
            assert_matches_sql(result, data_dir, DEFINITIONS[name])
        else:
            result.toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}
