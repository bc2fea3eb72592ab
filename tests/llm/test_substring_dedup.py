"""Test BWT construction and merging against sorted suffixes, and substring deduplication against brute force."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from roadflow.llm import anchors, bwt, queries
from roadflow.llm.corpus import key_columns, text_bytes
from roadflow.llm.substring_dedup import BYTES_PER_MERGE, remove_repeated_substrings
from roadflow.scaling.limits import BROADCAST_BYTES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=14).map(bytes),
    min_size=1,
    max_size=5,
)


def brute_force_dedup(texts: list[str | None], window: int) -> list[tuple]:
    """Return (byte count, removed spans, retained bytes) for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                removal_mask[i : i + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removal_mask.tolist().__getitem__
            )
            if is_removed
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        results.append((len(data), [(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def assert_matches_brute_force(docs, window: int) -> list:
    rows = remove_repeated_substrings(docs, window).collect()
    assert len(rows) == docs.count()
    actual = [
        (row.n_bytes, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    ]
    assert actual == brute_force_dedup([row.text for row in rows], window)
    return rows


@given(st.lists(BYTE_STRING_LISTS, min_size=1, max_size=4), st.integers(1, 16))
@settings(max_examples=300, deadline=None)
def test_merge_sorts_suffixes_and_computes_common_prefix_lengths(shards, depth):
    transforms = [bwt.transform(shard) for shard in shards]
    merged = bwt.merge(transforms, depth)
    strings = [string for shard in shards for string in shard]
    shard_offsets = np.cumsum([0, *map(len, transforms)])
    end_rows = np.concatenate(
        [shard_offsets[i] + np.arange(len(shard)) for i, shard in enumerate(shards)]
    )
    string_ids, offsets = bwt.locate(
        merged.longer, end_rows, np.array([len(string) for string in strings])
    )
    prefixes = [
        strings[string_ids[row]][offsets[row] :][:depth] for row in merged.interleave
    ]
    assert sorted(merged.interleave) == list(range(shard_offsets[-1]))
    assert prefixes == sorted(
        string[i:][:depth] for string in strings for i in range(len(string) + 1)
    )
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *prefixes], prefixes, strict=False)
    ]
    assert merged.common_prefix.tolist() == expected_lcp


@given(st.lists(BYTE_STRING_LISTS, min_size=1, max_size=4))
@settings(deadline=None)
def test_full_merge_equals_bwt_of_all_strings(shards):
    transforms = [bwt.transform(shard) for shard in shards]
    merged = np.concatenate(transforms)[bwt.merge(transforms, 20).interleave]
    assert (
        merged.tolist()
        == bwt.transform([string for shard in shards for string in shard]).tolist()
    )


def test_merge_handles_block_count_exceeding_16_bits():
    string = np.random.default_rng(1).bytes(100_000)
    transforms = [bwt.transform([string])] * 2
    merged = bwt.merge(transforms, 27)
    assert np.array_equal(
        np.concatenate(transforms)[merged.interleave], bwt.transform([string] * 2)
    )
    assert np.count_nonzero(merged.common_prefix == 27) == len(string) - 26


def test_segments_do_not_depend_on_row_order(spark):
    rng = random.Random(2)
    rows = [(doc_id, generate_prose(rng, 3000)) for doc_id in range(12)]

    def collect_segments(ordered_rows: list[tuple]) -> list:
        docs = documents(spark, ordered_rows, partitions=1)
        texts_df = docs.select(
            *key_columns(), lit(0).alias("start"), text_bytes().alias("bytes")
        )
        return sorted(anchors.split_into_segments(texts_df, 200).collect())

    segments = collect_segments(rows)
    assert segments == collect_segments(rows[::-1])
    assert sum(segment.end - segment.start for segment in segments) == sum(
        len(text) - 199 for _, text in rows
    )


def test_matches_brute_force_on_injected_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    passage = generate_prose(rng, 90)
    intra_doc_repeat = generate_prose(rng, 60)
    dup_text = generate_prose(rng, 80)
    texts = [
        f"{generate_prose(rng, 50)} {passage} {generate_prose(rng, 50)}",
        f"{passage[:300]}é{generate_prose(rng, 40)}",
        f"{passage[:300]}è{generate_prose(rng, 40)}",
        f"{intra_doc_repeat}|{generate_prose(rng, 50)}|{intra_doc_repeat}",
        *(f"<{passage[100:299]}>", f"[{passage[100:300]}]"),
        *(passage[:150], passage[150:300], "ab" * 100, "cd" * 101, "e" * 70_000),
        f"{generate_prose(rng, 30_000)} {passage}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (50, dup_text),
        (50, dup_text),
        (50, generate_prose(rng, 70)),
        (None, generate_prose(rng, 70)),
    ]
    assert_conflicting_columns_preserved(
        assert_matches_brute_force(
            with_conflicting_columns(documents(spark, rows)), 200
        )
    )


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(1, 2**20), (12, 2**20), (21, 0)]
)
def test_handles_hot_keys_from_small_alphabet(
    spark, set_limit, window, broadcast_bytes
):
    set_limit(BYTES_PER_MERGE, 300)
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randrange(150))) for _ in range(60)
    ]
    assert_matches_brute_force(documents(spark, list(enumerate([*texts, "z"]))), window)


def test_empty_corpus(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_query_matches_reference_on_sample_data(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    docs = queries.read_documents(spark, input_dir).collect()
    expected = [
        (
            doc.doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (n_bytes, spans, kept_bytes) in zip(
            docs, brute_force_dedup([doc.text for doc in docs], 200), strict=True
        )
    ]
    assert sorted(
        map(tuple, queries.repeated_substrings(spark, input_dir).collect())
    ) == sorted(expected)
