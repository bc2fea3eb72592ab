"""Exact deduplication of long substrings by merging per-shard Burrows-Wheeler transforms (BWTs).

A window is a substring of ``min_bytes`` bytes. Merging the BWTs of a whole corpus would shuffle the entire corpus
once per byte of window length, so windows are first partitioned into groups by content:

1. Split texts into segments (``pieces``) such that equal windows have equal keys (see ``anchors``). If a key occurs
   once, its windows are unique, which filters out most of a corpus.
2. Deduplicate the remaining segments, keeping a copy count, and hash-partition them into groups by key. A hot key,
   with too many distinct segments for one group, is split using longer anchors.
3. Build a BWT for each shard of a group, then merge the group's BWTs to get the longest common prefix (LCP) of
   adjacent suffixes. An LCP interval that shares ``min_bytes`` is a repeated window.
4. Join the windows outside these intervals back to their documents, and remove the bytes of all other windows.

Joining back unique windows rather than repeated ones avoids fan-out, as each belongs to exactly one document.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadflow.llm import anchors, bwt
from roadflow.llm.corpus import (
    DOC_KEY,
    key_columns,
    let,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from roadflow.llm.runtime import map_groups, stored
from roadflow.scaling.joins import Lookup
from roadflow.scaling.limits import IntSetting
from roadflow.session import union_by_name, task_count

# Target segment bytes per BWT merge. A merge needs about 100 times this much memory.
BYTES_PER_MERGE = IntSetting("spark.roadflow.bytesPerMerge", 2**18)
SHARDS_PER_MERGE = 4
# A key is split as a hot key once its distinct segments exceed the size of this many merges.
_HOT_KEY_MERGES = 4
_MERGES_PER_TASK = 64

_LOCATION_COLUMNS = [*DOC_KEY, "start", "end"]
_LOCATION_SCHEMA = "id long, digest long, start int, end int"
_SHARD_SCHEMA = (
    f"group long, bwt binary, pieces array<struct<{_LOCATION_SCHEMA}, copies long>>"
)


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Adds ``n_bytes``, ``removed_spans`` (the maximal removed ranges, from ``start`` to ``end`` exclusive) and
    ``kept_bytes``, which is binary because a range can end inside a character. All occurrences are removed, within
    or across texts, including overlapping ones. Matches never cross document boundaries. Null texts are treated as
    empty, and texts shorter than ``min_bytes`` are unchanged. Duplicate rows count as repeats regardless of their ids.
    Texts are never truncated, and rows with null ids are included. Empty input returns an empty result, and other
    columns are preserved unless an output column has the same name.
    """
    if not 1 <= min_bytes <= 2**20:
        raise ValueError("min_bytes must be from 1 to 2 ** 20.")
    texts = docs.select(
        *key_columns(), lit(0).alias("start"), text_bytes().alias("bytes")
    )
    key_counts = _collapse_duplicates(
        anchors.compute_segment_keys(texts, min_bytes).withColumn("copies", lit(1)),
        "key",
    )
    known_unique = stored(
        _merge_ranges_by_document(key_counts.filter(col("copies") == 1)),
        "unique-windows",
    )
    pieces = _deduplicate_segments(
        anchors.split_into_segments(
            _find_unresolved_spans(texts, known_unique, min_bytes), min_bytes
        )
    )
    pieces, unique_locations = _split_hot_keys(pieces, min_bytes)
    unique_windows = union_by_name(
        [
            known_unique.select(*DOC_KEY, inline("unique")),
            *unique_locations,
            _find_unique_windows(pieces, min_bytes),
        ]
    )
    return _remove_repeated_spans(
        docs, _merge_ranges_by_document(unique_windows), min_bytes
    )


def _collapse_duplicates(pieces: DataFrame, *columns: str) -> DataFrame:
    """Group segments by ``columns`` and sum their copies. The location is only valid when ``copies`` is 1."""
    return pieces.groupBy(*columns).agg(
        F.sum("copies").alias("copies"),
        *(F.max(name).alias(name) for name in _LOCATION_COLUMNS),
    )


def _deduplicate_segments(pieces: DataFrame) -> DataFrame:
    return stored(_collapse_duplicates(pieces, "key", "anchor", "bytes"), "pieces")


def _merge_ranges_by_document(locations: DataFrame) -> DataFrame:
    """Collect each document's window ranges into a sorted ``unique`` array, merging adjacent ranges."""
    starts = collect_list("start")
    ends = collect_list("end")
    merged_starts = sort_array(array_except(starts, ends))
    merged_ends = sort_array(array_except(ends, starts))
    unique_ranges = zip_with(merged_starts, merged_ends, _range_struct)
    return (
        locations.select(*_LOCATION_COLUMNS)
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(unique_ranges.alias("unique"))
    )


def _find_unresolved_spans(
    texts: DataFrame, known_unique: DataFrame, window_size: int
) -> DataFrame:
    def extract_span(content: Column, gap: Column) -> Column:
        span_bytes = substring(
            content, gap.start + 1, gap.end - gap.start + window_size - 1
        )
        return struct(gap.start.alias("start"), span_bytes.alias("bytes"))

    gaps = _complement_ranges(col("unique"), octet_length("bytes") - window_size + 1)
    spans = let(
        col("bytes"),
        lambda content: transform(gaps, lambda gap: extract_span(content, gap)),
    )
    return texts.join(known_unique.hint("shuffle_hash"), DOC_KEY, "left").select(
        *DOC_KEY, inline(spans)
    )


def _split_hot_keys(
    pieces: DataFrame, window_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return segments whose keys each fit in a merge, and the locations of those proved unique by longer anchors.

    At width 1, each segment is a single window keyed by its own hash, so no hot keys can remain.
    """
    completed = []
    for width in (math.isqrt(anchors.count_anchor_offsets(window_size)), 1):
        key_sizes = pieces.groupBy("key").agg(
            F.sum(_segment_byte_length(window_size)).alias("size")
        )
        hot_keys = Lookup(
            key_sizes.filter(
                col("size") > _HOT_KEY_MERGES * BYTES_PER_MERGE.of(pieces)
            ),
            ["key"],
        )
        if hot_keys.is_empty:
            break
        completed.append(hot_keys.attach_to(pieces, "anti"))
        pieces = _deduplicate_segments(
            anchors.split_with_longer_anchors(
                hot_keys.attach_to(pieces, "semi"), window_size, width
            )
        )
    unsplit_df, *split_dfs = [*completed, pieces]
    if not split_dfs:
        return unsplit_df, []
    flagged_df = union_by_name(split_dfs).withColumn(
        "is_lone", F.sum("copies").over(Window.partitionBy("key")) == 1
    )
    return unsplit_df.unionByName(flagged_df.filter("NOT is_lone").drop("is_lone")), [
        flagged_df.filter("is_lone").select(*_LOCATION_COLUMNS)
    ]


def _find_unique_windows(pieces: DataFrame, window_size: int) -> DataFrame:
    """Return the locations of windows that occur exactly once across all segments, counting their copies."""
    n_groups = (
        pieces.agg(F.sum(_segment_byte_length(window_size))).first()[0] or 0
    ) // BYTES_PER_MERGE.of(pieces) + 1
    n_tasks = max(
        min(task_count(pieces.sparkSession), n_groups), n_groups // _MERGES_PER_TASK
    )
    bucketed = pieces.select(
        pmod(xxhash64("key"), lit(n_groups)).alias("group"),
        pmod(xxhash64("bytes"), lit(SHARDS_PER_MERGE)).alias("shard"),
        "bytes",
        struct(*_LOCATION_COLUMNS, "copies").alias("piece"),
    )
    shards = map_groups(
        bucketed, ["group", "shard"], _build_shard_bwt, _SHARD_SCHEMA, n_tasks
    )
    return map_groups(
        shards,
        ["group"],
        lambda group: _merge_shards(group, window_size),
        _LOCATION_SCHEMA,
        n_tasks,
    )


def _build_shard_bwt(pieces: pa.Table) -> pa.Table:
    symbols = bwt.transform(pieces["bytes"].to_pylist())
    locations = pieces["piece"].combine_chunks()
    locations = pa.StructArray.from_arrays(
        locations.flatten(), [*_LOCATION_COLUMNS, "copies"]
    )
    location_list = pa.ListArray.from_arrays([0, len(locations)], locations)
    return pa.table(
        {
            "group": pieces["group"][:1],
            "bwt": [symbols.tobytes()],
            "pieces": location_list,
        }
    )


def _merge_shards(shards: pa.Table, window_size: int) -> pa.Table:
    transforms = [
        np.frombuffer(symbols, bwt.SYMBOL) for symbols in shards["bwt"].to_pylist()
    ]
    pieces = pa.Table.from_struct_array(pc.list_flatten(shards["pieces"]))
    starts = pieces["start"].to_numpy()
    copies = pieces["copies"].to_numpy()
    n_windows = pieces["end"].to_numpy() - starts
    shard_offsets = np.cumsum([0, *map(len, transforms[:-1])])
    n_segments = pc.list_value_length(shards["pieces"]).to_numpy()
    end_rows = np.concatenate(
        [
            offset + np.arange(n)
            for offset, n in zip(shard_offsets, n_segments, strict=True)
        ]
    )

    merged = bwt.merge(transforms, window_size)
    in_lcp_interval = merged.common_prefix >= window_size
    in_lcp_interval[:-1] |= in_lcp_interval[1:]
    segment_ids, offsets = bwt.locate(
        merged.longer, end_rows, n_windows + window_size - 1
    )
    unique_rows = merged.interleave[~in_lcp_interval]
    segment_ids, offsets = segment_ids[unique_rows], offsets[unique_rows]

    # Flatten all windows into one mask, with a separator after each segment, to find runs of unique windows.
    mask_offsets = np.cumsum([0, *(n_windows + 1)])
    is_unique = np.zeros(mask_offsets[-1], bool)
    is_unique[
        (mask_offsets[segment_ids] + offsets)[
            (offsets < n_windows[segment_ids]) & (copies[segment_ids] == 1)
        ]
    ] = True
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    )
    segment_ids = np.searchsorted(mask_offsets, run_starts, "right") - 1
    shift = starts[segment_ids] - mask_offsets[segment_ids]
    ranges = {
        "start": (run_starts + shift).astype(np.int32),
        "end": (run_ends + shift).astype(np.int32),
    }
    return pa.table({name: pieces[name].take(segment_ids) for name in DOC_KEY} | ranges)


def _remove_repeated_spans(
    docs: DataFrame, unique_ranges: DataFrame, window_size: int
) -> DataFrame:
    text = coalesce("row.text", lit(""))
    n_bytes = octet_length(text)

    def to_kept_span(window_range: Column) -> Column:
        start = when(window_range.start == 0, 0).otherwise(
            window_range.start + window_size - 1
        )
        return _range_struct(
            start,
            when(window_range.end > n_bytes - window_size, n_bytes).otherwise(
                window_range.end
            ),
        )

    def extract_kept_parts(content: Column) -> Column:
        parts = transform(
            "kept",
            lambda span: substring(content, span.start + 1, span.end - span.start),
        )
        return parts.cast("array<string>")

    kept_spans = F.filter(
        transform("unique", to_kept_span), lambda span: span.start < span.end
    )
    rows = (
        wrap_rows(docs, *key_columns())
        .join(unique_ranges.hint("shuffle_hash"), DOC_KEY, "left")
        .withColumn(
            "kept",
            when(
                n_bytes < window_size, array(_range_struct(lit(0), n_bytes))
            ).otherwise(kept_spans),
        )
    )
    return unwrap_rows(
        rows,
        n_bytes=n_bytes.cast("long"),
        removed_spans=_complement_ranges(col("kept"), n_bytes),
        kept_bytes=concat_ws("", let(text.cast("binary"), extract_kept_parts)).cast(
            "binary"
        ),
    )


def _complement_ranges(ranges: Column, end: Column) -> Column:
    """Return the gaps between zero and ``end`` not covered by the sorted ``ranges``, which may be null."""
    starts = concat(array(lit(0)), coalesce(ranges.end, array()))
    ends = concat(coalesce(ranges.start, array()), array(end))
    return F.filter(
        zip_with(starts, ends, _range_struct), lambda gap: gap.start < gap.end
    )


def _range_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _segment_byte_length(window_size: int) -> Column:
    """Compute a segment's byte length without reading the ``bytes`` column."""
    return col("end") - col("start") + window_size - 1
