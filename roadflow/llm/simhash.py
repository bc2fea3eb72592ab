"""Near-duplicate detection using SimHash fingerprints and vantage-point tree search."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    nullif,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from roadflow.llm.components import with_connected_components
from roadflow.llm.corpus import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    key_columns,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from roadflow.llm.runtime import make_arrow_udf
from roadflow.llm.vantage_points import find_spanning_edges
from roadflow.scaling.joins import Lookup
from roadflow.session import materialize

HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def compute_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters are lowercased. A text
    with fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` (a row count) for each input row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked. ``component_id`` is the minimum id in the
    row's connected component, or null if all its ids are null. Null, empty and blank texts have fingerprint zero and
    are linked like any other. Texts are hashed without truncation. Fingerprints, including those of duplicate rows, are
    deduplicated before the search, so a group of exact duplicates can be any size. Empty input gives empty output, and
    other columns are dropped.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        nullif("id", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "fingerprint",
        nullif("first_id", lit(NULL_ID_SENTINEL)).alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, unchanged, from each of the ``near_duplicate_groups``: the minimum id, with nulls last.

    Ties on id are broken by a hash of the text, then by a hash of the other columns. All input columns are preserved,
    regardless of their names.
    """
    is_canonical = (col("id") == col("first_id")) & (
        col("digest") == col("first_digest")
    )
    duplicates_df = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        col("group_size") > 1
    )
    keys_df = duplicates_df.groupBy(*DOC_KEY, is_canonical.alias("is_first")).count()
    keys_df = materialize(keys_df.filter(~col("is_first") | (col("count") > 1)))
    wrapped_df = wrap_rows(docs, *key_columns())
    result_df = (
        Lookup(keys_df.select(*DOC_KEY), DOC_KEY, is_stored=True)
        .attach_to(wrapped_df, "anti")
        .select("row")
    )
    tied_keys = Lookup(
        keys_df.filter("is_first").select(*DOC_KEY), DOC_KEY, is_stored=True
    )
    if not tied_keys.is_empty:
        min_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        result_df = result_df.union(
            tied_keys.attach_to(wrapped_df, "semi")
            .groupBy(*DOC_KEY)
            .agg(min_row)
            .select("row")
        )
    return unwrap_rows(result_df)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the key of its group's canonical document and the group size."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint = make_arrow_udf(docs.sparkSession, fingerprint_batch, "long")(
        text_bytes()
    )
    fingerprints_df = materialize(
        docs.select(*key_columns(), fingerprint.alias("fingerprint"))
    )
    aggregations = F.min(struct(*DOC_KEY)).alias("first"), count("*").alias("n")
    distinct_df = materialize(fingerprints_df.groupBy("fingerprint").agg(*aggregations))
    labelled_df = with_connected_components(
        distinct_df, "fingerprint", find_spanning_edges(distinct_df, max_distance)
    )
    groups_df = labelled_df.groupBy("component").agg(
        F.min("first").id.alias("first_id"),
        F.min("first").digest.alias("first_digest"),
        F.sum("n").alias("group_size"),
    )
    members_df = Lookup(
        groups_df.filter(col("group_size") > 1), ["component"]
    ).attach_to(labelled_df)
    group_lookup = Lookup(
        members_df.select("fingerprint", "first_id", "first_digest", "group_size"),
        ["fingerprint"],
    )
    singleton_defaults = {
        "first_id": col("id"),
        "first_digest": col("digest"),
        "group_size": lit(1),
    }
    joined_df = group_lookup.attach_to(fingerprints_df, "left")
    return joined_df.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )
