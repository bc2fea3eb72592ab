"""Minimizer-based text segmentation that assigns identical byte windows to segments with the same key.

A window's anchor (its minimizer) is the short substring with the smallest hash, taking the leftmost on ties. That hash
is the window's key and depends only on its bytes. Adjacent windows usually share an anchor, and those that do form a
segment. Windows are identified by their start offset, and a segment contains the windows in ``[start, end)``.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    substring,
    xxhash64,
)

from roadflow.llm.corpus import DOC_KEY
from roadflow.llm.runtime import run_start_mask, map_batches

_WINDOWS_PER_BATCH = 2**16
_POSITION_MASK = np.uint64(2**24 - 1)
# An odd 64-bit multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SEGMENT_KEY_SCHEMA = "id long, digest long, key long, start int, end int"


def count_anchor_offsets(window_size: int) -> int:
    """Return the number of possible anchor start offsets in a window."""
    return window_size - _anchor_length(window_size) + 1


def compute_segment_keys(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Return the document key, ``key``, ``start`` and ``end`` of each segment of ``bytes``.

    The input ``start`` column is the offset at which ``bytes`` begins in the document.
    """

    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segments in _segment_batch(
                batch, b"".join(batch["bytes"].to_pylist()), window_size
            ):
                yield segments.drop_columns(["anchor", "position"])

    return map_batches(texts_df, extract_keys, _SEGMENT_KEY_SCHEMA)


def split_into_segments(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Return the ``compute_segment_keys`` columns plus ``bytes``, the ``anchor`` offset within them, and ``copies``.

    Nearby identical segments, as in periodic text, are deduplicated into one row that keeps the location of one
    occurrence. ``copies`` is the number of occurrences.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = b"".join(batch["bytes"].to_pylist())
            for segments in _segment_batch(batch, content, window_size):
                starts = segments["position"].to_numpy()
                ends = (
                    starts
                    + segments["end"].to_numpy()
                    - segments["start"].to_numpy()
                    + window_size
                    - 1
                )
                segment_bytes = [
                    content[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
                ]
                counts = Counter(segment_bytes)
                index_by_bytes = {
                    value: index for index, value in enumerate(segment_bytes)
                }
                distinct = segments.drop_columns(["position"]).take(
                    list(index_by_bytes.values())
                )
                distinct = distinct.append_column(
                    "bytes", pa.array(list(counts), pa.binary())
                )
                yield distinct.append_column(
                    "copies", pa.array(counts.values(), pa.int64())
                )

    return map_batches(
        texts_df,
        split_batches,
        f"{_SEGMENT_KEY_SCHEMA}, anchor int, bytes binary, copies long",
    )


def split_with_longer_anchors(
    segments_df: DataFrame, window_size: int, band_width: int
) -> DataFrame:
    """Split segments into subsegments of at most ``band_width`` windows, keyed by a longer anchor.

    Windows whose anchors start within the same band of ``band_width`` offsets share a substring of
    ``window_size - band_width + 1`` bytes. It becomes their new anchor, and still depends only on the window's bytes.
    """
    anchor = col("anchor")
    last_window = col("end") - col("start") - 1
    bands = sequence(
        floor((anchor - last_window) / band_width), floor(anchor / band_width)
    )
    new_anchor = (anchor - col("band") * band_width).cast("int")
    first_offset = greatest(new_anchor - band_width + 1, lit(0))
    last_offset = least(new_anchor, last_window)
    return segments_df.withColumn("band", explode(bands)).select(
        *DOC_KEY,
        xxhash64(
            substring("bytes", new_anchor + 1, window_size - band_width + 1)
        ).alias("key"),
        (col("start") + first_offset).alias("start"),
        (col("start") + last_offset + 1).alias("end"),
        (new_anchor - first_offset).alias("anchor"),
        substring(
            "bytes", first_offset + 1, last_offset - first_offset + window_size
        ).alias("bytes"),
        "copies",
    )


def _segment_batch(
    batch: pa.RecordBatch, content: bytes, window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the batch's segments, each with its ``position`` in ``content``, the batch's concatenated texts.

    Segmentation doesn't depend on a text's position in the batch, so a retried task emits the same segments.
    """
    boundaries = np.cumsum([0, *pc.binary_length(batch["bytes"]).to_numpy()])
    data = np.frombuffer(content, np.uint8)
    text_starts = batch["start"].to_numpy()
    cursor, n_windows = 0, len(data) - window_size + 1
    while cursor < n_windows:
        hashes = _rolling_hashes(
            data[cursor : cursor + _WINDOWS_PER_BATCH + 2 * window_size],
            _anchor_length(window_size),
        )
        anchors = _leftmost_minima(hashes, count_anchor_offsets(window_size))
        is_segment_start = run_start_mask(anchors)
        is_segment_start[
            boundaries[(boundaries >= cursor) & (boundaries < cursor + len(anchors))]
            - cursor
        ] = True
        # The last segment may be incomplete, so defer it to the next iteration unless the content ends here.
        split_points = np.flatnonzero(
            np.append(is_segment_start, cursor + len(anchors) == n_windows)
        )
        local_starts = split_points[:-1]
        positions = cursor + split_points[:-1]
        row_indices = np.searchsorted(boundaries, positions, "right") - 1
        # Exclude windows that extend into the next text.
        ends = np.minimum(
            cursor + split_points[1:], boundaries[row_indices + 1] - window_size + 1
        )
        cursor += split_points[-1]
        offset_deltas = text_starts[row_indices] - boundaries[row_indices]
        columns = {
            **{name: batch[name].take(row_indices) for name in DOC_KEY},
            "key": hashes[anchors[local_starts]].view(np.int64),
            "start": (positions + offset_deltas).astype(np.int32),
            "end": (ends + offset_deltas).astype(np.int32),
            "anchor": (anchors[local_starts] - local_starts).astype(np.int32),
            "position": positions,
        }
        if (has_windows := ends > positions).any():
            yield pa.record_batch(columns).filter(has_windows)


def _anchor_length(window_size: int) -> int:
    """Return a power of two near ``window_size / 6``, balancing anchor selectivity against segment length."""
    return 1 << max((window_size // 4).bit_length() - 1, 0)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = (data + np.uint64(1)) * np.uint64(_HASH_MULTIPLIER)
    current_length = 1
    while current_length < length:
        hashes = (
            hashes[:-current_length]
            * np.uint64(pow(_HASH_MULTIPLIER, current_length, 2**64))
            + hashes[current_length:]
        )
        current_length *= 2
    return hashes


def _leftmost_minima(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``span`` hashes, comparing only the high bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_span = 1
    while current_span < span:
        step = min(current_span, span - current_span)
        minima = np.minimum(minima[:-step], minima[step:])
        current_span += step
    return (minima & _POSITION_MASK).view(np.int64)
