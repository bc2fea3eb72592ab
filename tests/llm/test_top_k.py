"""Tests for histogram-based top-k selection against a brute-force sort of all scores."""

import math
import random

import duckdb
import pytest
from pyspark.errors import PySparkException

from roadflow.llm import queries
from roadflow.llm.runtime import map_batches
from roadflow.llm.top_k import quantize, top_k
from tests.llm.support import with_conflicting_columns


def create_quantized_vectors(spark, rows):
    embeddings = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), "vec_id long, embedding array<double>"
    )
    return quantize(with_conflicting_columns(embeddings))


def brute_force_top_k(vectors: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in vectors:
        candidates = [
            (-sum(a * b for a, b in zip(query, v, strict=False)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(results)


def assert_matches_brute_force(vectors, k: int, **options) -> None:
    actual = sorted(map(tuple, top_k(vectors, vectors, k, **options).collect()))
    assert actual == brute_force_top_k(list(map(tuple, vectors.collect())), k)


def test_quantize_floors_values_and_drops_invalid_rows(spark):
    invalid_rows = [
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [1.0, -math.inf]),
        (None, [1.0]),
    ]
    vectors = create_quantized_vectors(
        spark, [(0, [-0.001, 0.999, 1.0]), (1, []), *invalid_rows]
    )
    assert sorted(map(tuple, vectors.collect())) == [(0, [-1, 255, 256]), (1, [])]


@pytest.mark.parametrize("magnitude", [0.004, 1.0, 1e6])
def test_handles_ties_duplicates_and_mixed_vector_lengths(spark, magnitude):
    rng = random.Random(3)
    lengths = rng.choices([0, 3, 4, 4], k=50)
    rows = [
        (n, [rng.uniform(-magnitude, magnitude) for _ in range(length)])
        for n, length in enumerate(lengths)
    ]
    tied_rows = [(n, [magnitude] * 4) for n in range(-30, 0)]
    assert_matches_brute_force(
        create_quantized_vectors(spark, [*rows, *tied_rows, rows[7], (8, [0.5])]),
        5,
        block_size=50,
    )


def test_each_task_emits_only_k_tied_candidates_per_query(spark, monkeypatch):
    ids = random.Random(4).sample(range(30_000), 30_000)
    vectors = create_quantized_vectors(
        spark, [(vec_id, [2.0 if vec_id == 29_999 else 1.0]) for vec_id in ids]
    )
    pass_outputs = []
    monkeypatch.setattr(
        "roadflow.llm.top_k.map_batches",
        lambda *args: pass_outputs.append(map_batches(*args)) or pass_outputs[-1],
    )
    actual = (
        top_k(vectors.filter("vec_id % 50 = 0"), vectors)
        .select("query_id", "rank", "vec_id")
        .collect()
    )
    expected_ids = {
        query_id: [29_999, *(vec_id for vec_id in range(5) if vec_id != query_id)][:5]
        for query_id in range(0, 30_000, 50)
    }
    assert sorted(actual) == [
        (query_id, *ranked)
        for query_id, top_ids in expected_ids.items()
        for ranked in enumerate(top_ids, 1)
    ]
    assert pass_outputs[-1].count() == len(expected_ids) * (
        1 + 5 * vectors.rdd.getNumPartitions()
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0])], [(1, [0.0]), (2, [0.0])], [(1, [1.0]), (2, [-1.0]), (3, [0.5])]],
)
def test_fewer_candidates_than_k(spark, rows):
    assert_matches_brute_force(create_quantized_vectors(spark, rows), 5)


def test_score_overflow_raises(spark):
    vectors = create_quantized_vectors(spark, [(1, [1e12]), (2, [1e12])])
    with pytest.raises(PySparkException, match="62 bits"):
        top_k(vectors, vectors)


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS SELECT * FROM '{sample_dir}/embeddings.parquet'"
    )
    expected = connection.execute(queries.NEAREST_VECTORS_SQL).fetchall()
    assert sorted(
        map(tuple, queries.nearest_vectors(spark, sample_dir).collect())
    ) == sorted(expected)
