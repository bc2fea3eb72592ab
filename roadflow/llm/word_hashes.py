"""Vectorized 64-bit word hashing for batches of texts, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from roadflow.llm.runtime import run_start_mask

_BLOCK_BYTES = 8
# Longer words are rare, so they are hashed individually.
_MAX_BLOCK_HASHED_BYTES = 4 * _BLOCK_BYTES
# SplitMix64 constants.
_INCREMENT, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and per-text word counts of UTF-8 texts. Only ASCII letters are lowercased."""
    content = b" ".join([b"", *texts.to_pylist(), b" " * _BLOCK_BYTES]).lower()
    byte_values = np.frombuffer(content, np.uint8)
    boundaries = np.flatnonzero(
        run_start_mask(
            (byte_values == ord(" "))
            | ((byte_values >= ord("\t")) & (byte_values <= ord("\r")))
        )
    )
    starts = boundaries[1::2].copy()
    lengths = boundaries[2::2] - boundaries[1::2]
    blocks = np.ndarray(len(content) - _BLOCK_BYTES + 1, "<u8", content, strides=1)

    hashes = _mix_blocks(lengths.view(np.uint64) * _INCREMENT, blocks[starts], lengths)
    pending_idx = np.flatnonzero(lengths > _BLOCK_BYTES)
    for offset in range(_BLOCK_BYTES, _MAX_BLOCK_HASHED_BYTES, _BLOCK_BYTES):
        remaining_bytes = lengths[pending_idx] - offset
        hashes[pending_idx] = _mix_blocks(
            hashes[pending_idx], blocks[starts[pending_idx] + offset], remaining_bytes
        )
        pending_idx = pending_idx[remaining_bytes > _BLOCK_BYTES]
    spans = zip(
        starts[pending_idx].tolist(), lengths[pending_idx].tolist(), strict=True
    )
    hashes[pending_idx] = np.fromiter(
        (xxh3_64_intdigest(content[start : start + size]) for start, size in spans),
        np.uint64,
    )

    text_ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    return hashes.view(np.int64), np.diff(np.searchsorted(starts, text_ends), prepend=0)


def _mix_blocks(
    hashes: np.ndarray, blocks: np.ndarray, remaining_bytes: np.ndarray
) -> np.ndarray:
    """Mix each block into its hash in place, ignoring bytes past the end of the word."""
    blocks <<= (8 * (_BLOCK_BYTES - np.arange(_BLOCK_BYTES + 1, dtype=np.uint64))).take(
        remaining_bytes, mode="clip"
    )
    hashes ^= blocks
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes
