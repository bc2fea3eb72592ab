"""Test SimHash fingerprints, near-duplicate pairs and groups against a brute-force all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import collect_list

from roadflow.llm import queries, simhash, vantage_points
from roadflow.llm.components import with_connected_components
from roadflow.scaling.limits import BROADCAST_BYTES, ROWS_PER_GROUP
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def expected_rows(rows: list[tuple]) -> list[tuple]:
    """Return (doc ID, unsigned fingerprint, minimum ID in the group, group size) for each row."""
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    distinct_values = {value for _, value in fingerprints}
    edges = [
        (left, right)
        for left, right in combinations(distinct_values, 2)
        if (left ^ right).bit_count() <= 2
    ]
    results = []
    for group in compute_reference_components(distinct_values, edges):
        members = [row for row in fingerprints if row[1] in group]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        results += [(*row, min_id, len(members)) for row in members]
    return results


def collect_components(components_df) -> set[frozenset]:
    return {
        frozenset(row[1])
        for row in components_df.groupBy("component").agg(collect_list("id")).collect()
    }


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(8)
    base_text = generate_prose(rng, 400)
    dup_text = generate_prose(rng, 50)
    null_id_text = generate_prose(rng, 50)
    texts = [
        *(f"{base_text} {generate_prose(rng, 2)}" for _ in range(25)),
        base_text.upper(),
        generate_prose(rng, 40_000),
        *EDGE_CASE_TEXTS,
    ]
    return [
        *enumerate(texts),
        (70, dup_text),
        (70, dup_text),
        (70, f"{dup_text} "),
        (None, dup_text),
        (None, null_id_text),
        (71, "x"),
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_vantage_point_search_matches_brute_force(spark, set_limit, radius):
    set_limit(vantage_points.FINGERPRINTS_PER_SHARD, 1500)
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(2500)]
    for _ in range(1500):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    points = np.unique(np.array([*values, *range(150)], np.uint64).view(np.int64))
    left, right = np.nonzero(
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= radius
    )
    expected = sorted(
        zip(
            points[left[left < right]].tolist(),
            points[right[left < right]].tolist(),
            strict=True,
        )
    )

    fingerprints_df = spark.createDataFrame(
        [(point,) for point in points.tolist()], "fingerprint long"
    ).checkpoint()
    assert (
        sorted(
            map(
                tuple,
                vantage_points.find_pairs_within_radius(
                    fingerprints_df, radius
                ).collect(),
            )
        )
        == expected
    )
    edges = vantage_points.find_spanning_edges(fingerprints_df, radius).collect()
    assert compute_reference_components(
        points.tolist(), edges
    ) == compute_reference_components(points.tolist(), expected)
    if radius <= 2:
        shard_sizes = Counter(
            row.shard
            for row in vantage_points.route_to_shards(fingerprints_df, radius).collect()
        ).values()
        assert len(shard_sizes) > 2 and max(shard_sizes) < 2000


def test_unprunable_cluster_is_still_split_across_shards(spark, set_limit):
    set_limit(vantage_points.FINGERPRINTS_PER_SHARD, 1000)
    points = [1 << left | 1 << right for left, right in combinations(range(63), 2)]
    fingerprints_df = spark.createDataFrame(
        [(point,) for point in points], "fingerprint long"
    ).checkpoint()
    assert (
        max(
            Counter(
                row.shard
                for row in vantage_points.route_to_shards(fingerprints_df, 2).collect()
            ).values()
        )
        < 1200
    )
    # Each fingerprint has two set bits, so a pair is within Hamming distance 2 if it shares one of them.
    assert vantage_points.find_pairs_within_radius(
        fingerprints_df, 2
    ).count() == 63 * math.comb(62, 2)


def test_connected_components_of_long_chain_and_star_graph(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((100, n) for n in range(100, 200)),
        (5, 4),
        (250, 250),
    ]
    components_df = with_connected_components(
        spark.range(260), "id", spark.createDataFrame(edges, "left long, right long")
    )
    assert collect_components(components_df) == compute_reference_components(
        range(260), edges
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_groups_match_reference_on_edge_case_rows(
    spark, set_limit, odd_rows, broadcast_bytes
):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    set_limit(ROWS_PER_GROUP, 3)
    groups = simhash.near_duplicate_groups(
        with_conflicting_columns(documents(spark, odd_rows))
    ).collect()
    actual = Counter((doc_id, value % 2**64, *rest) for doc_id, value, *rest in groups)
    assert actual == Counter(expected_rows(odd_rows))


def test_keeps_exactly_one_row_per_group(spark, odd_rows):
    deduped_rows = simhash.drop_near_duplicates(
        with_conflicting_columns(documents(spark, odd_rows))
    ).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        {min_id for _, _, min_id, _ in expected_rows(odd_rows)}
    )
    assert_conflicting_columns_preserved(deduped_rows)


def test_empty_corpus(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_on_sample_data(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    rows = queries.read_documents(spark, input_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{value:016x}", *rest) for doc_id, value, *rest in expected_rows(rows)
    ]
    assert sorted(
        map(tuple, queries.near_duplicate_groups(spark, input_dir).collect())
    ) == sorted(expected)
