"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). Longest common prefix
(LCP) tracking and the skipping of resolved blocks follow Egidi and Manzini, "Lightweight BWT and LCP merging via the
Gap algorithm" (2017).

A BWT has one row per suffix of every string, in sorted order, and stores the symbol preceding that suffix. A symbol
is a byte value plus one, or ``SENTINEL`` before the start of a string. Each string has a distinct terminator that
sorts before all bytes, so the empty suffixes come first and no common prefix extends past the end of a string.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np

from roadflow.llm.runtime import run_start_mask

SYMBOL = np.dtype("<u2")
SENTINEL = 0

_N_SYMBOLS = 257
_PREFIX_LENGTH = 5


@dataclass(frozen=True)
class MergeState:
    """The merged order of all shards' rows. Rows are numbered consecutively across shards."""

    # Row index at each position in the merged order.
    interleave: np.ndarray
    # LCP length between each position and the previous one, capped at the merge depth.
    common_prefix: np.ndarray
    # Last-to-first (LF) mapping from each row to the row of the suffix that is one symbol longer.
    longer: np.ndarray


def transform(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the BWT of one shard, sorting its suffixes by prefix doubling."""
    ends = np.cumsum([len(string) + 1 for string in strings]) - 1
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(SYMBOL) + 1
    symbols[ends] = SENTINEL
    keys, is_terminated = _encode_prefixes(symbols)
    suffix_array, keys = _stable_sort_with_indices(keys)
    is_block_start = run_start_mask(keys) | is_terminated[suffix_array]
    ranks = np.empty_like(suffix_array)
    tied = np.arange(len(suffix_array))
    suffixes = suffix_array
    depth = _PREFIX_LENGTH
    while True:
        ranks[suffixes] = np.maximum.accumulate(tied * is_block_start)
        still_tied = np.flatnonzero(_non_singleton_mask(is_block_start))
        if not len(still_tied):
            return symbols[suffix_array - 1]
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        order, keys = _stable_sort_with_indices(
            ranks[suffixes] * len(suffix_array) + ranks[suffixes + depth]
        )
        suffix_array[tied] = suffixes = suffixes[order]
        is_block_start = run_start_mask(keys)
        depth = 2 * depth


def merge(shards: Sequence[np.ndarray], depth: int) -> MergeState:
    """Interleave the shards' rows so that their suffixes are sorted by the first ``depth`` symbols.

    The merge reads only the BWTs, preserves row order within each shard, and never compares suffixes directly. If rows
    are sorted to depth h, bucketing them by their s preceding symbols sorts the extended suffixes to depth h + s.
    The published algorithm uses s = 1. Here s grows with h, so a depth of 200 takes 8 passes instead of 200.
    """
    symbols = np.concatenate(shards)
    lf_mapping = _last_to_first_mapping(shards)
    order = np.argsort(symbols, kind="stable")
    shares_symbol = ~run_start_mask(symbols[order]) & (symbols[order] != SENTINEL)
    state = MergeState(
        lf_mapping.take(order),
        shares_symbol.astype(np.min_scalar_type(depth)),
        lf_mapping,
    )
    sorted_depth, lf_powers = 1, [lf_mapping]
    while sorted_depth < depth:
        stride = min(sorted_depth, depth - sorted_depth)
        if stride.bit_length() > len(lf_powers):
            lf_powers.append(lf_powers[-1].take(lf_powers[-1]))
        steps = (step for power, step in enumerate(lf_powers) if stride >> power & 1)
        _refine_merge(state, sorted_depth, stride, reduce(np.take, steps))
        sorted_depth += stride
    return state


def locate(
    lf_mapping: np.ndarray, end_rows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's string index and suffix offset by following the LF mapping from the empty suffixes."""
    string_ids = np.empty(len(lf_mapping), np.int32)
    offsets = np.empty(len(lf_mapping), np.int32)
    rows = end_rows
    active_ids = np.arange(len(lengths))
    active_offsets = lengths
    while len(rows):
        string_ids[rows], offsets[rows] = active_ids, active_offsets
        has_more = active_offsets > 0
        rows = lf_mapping[rows[has_more]]
        active_ids = active_ids[has_more]
        active_offsets = active_offsets[has_more] - 1
    return string_ids, offsets


def _refine_merge(
    state: MergeState, sorted_depth: int, stride: int, strided_lf: np.ndarray
) -> None:
    """Refine ``state`` in place to ``sorted_depth + stride``, given the LF mapping composed ``stride`` times.

    Rows that share their first ``sorted_depth`` symbols form a block. Singleton blocks are resolved and are skipped.
    The LCP of two rows bucketed into the same block is ``stride`` plus the LCP of their source rows.
    """
    is_block_start = state.common_prefix < sorted_depth
    positions = np.flatnonzero(_non_singleton_mask(is_block_start))
    block_ids = np.zeros_like(strided_lf)
    block_ids[state.interleave.take(positions)] = is_block_start.take(positions).cumsum(
        dtype=block_ids.dtype
    )
    target_rows = strided_lf.take(state.interleave)
    bucket_ids = block_ids.take(target_rows)
    sources = np.flatnonzero(bucket_ids > 0)
    sources = sources.take(_radix_argsort(bucket_ids.take(sources)))
    state.interleave[positions] = target_rows.take(sources)
    interior = np.flatnonzero(~is_block_start.take(positions))
    source_lcp = _range_minima(
        state.common_prefix[1:], sources.take(interior - 1), sources.take(interior)
    )
    state.common_prefix[positions.take(interior)] = stride + source_lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over ``[start, end)`` using a sparse table."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level, (prev_minima, minima) in enumerate(pairwise(table)):
        np.minimum(
            prev_minima[: -(2**level)],
            prev_minima[2**level :],
            out=minima[: -(2**level)],
        )
    row_offsets = levels * np.intp(len(values))
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )


def _radix_argsort(bucket_ids: np.ndarray) -> np.ndarray:
    """Stably argsort 32-bit bucket ids 16 bits at a time, because NumPy sorts 16-bit integers in linear time."""
    order = np.argsort(bucket_ids.astype(np.uint16), kind="stable")
    if bucket_ids.max(initial=0) < 2**16:
        return order
    return order.take(
        np.argsort((bucket_ids >> 16).astype(np.uint16).take(order), kind="stable")
    )


def _stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative keys and return the sort indices and the sorted keys.

    ``sort`` is several times faster than ``argsort``, so each index is packed into its key's low bits when it fits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1), packed >> index_bits


def _encode_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode each suffix's first ``_PREFIX_LENGTH`` symbols as an integer, and flag prefixes with a terminator."""
    keys = np.zeros(len(symbols), np.int64)
    is_terminated = np.zeros(len(symbols), bool)
    for offset in range(_PREFIX_LENGTH):
        next_symbols = np.roll(symbols, -offset) * ~is_terminated
        keys = keys * _N_SYMBOLS + next_symbols
        is_terminated = next_symbols == SENTINEL
    return keys, is_terminated


def _last_to_first_mapping(shards: Sequence[np.ndarray]) -> np.ndarray:
    """Compute each shard's LF mapping, with rows numbered consecutively across shards."""
    lf_mapping = np.empty(sum(map(len, shards)), np.int32)
    first_row = 0
    for symbols in shards:
        lf_mapping[first_row + np.argsort(symbols, kind="stable")] = np.arange(
            first_row, first_row + len(symbols)
        )
        first_row += len(symbols)
    return lf_mapping


def _non_singleton_mask(is_block_start: np.ndarray) -> np.ndarray:
    """Flag the rows whose block contains more than one row."""
    is_singleton = is_block_start.copy()
    is_singleton[:-1] &= is_block_start[1:]
    return ~is_singleton
