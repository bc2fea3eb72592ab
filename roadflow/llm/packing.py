"""Serialize columns into compressed binary values (packs), which are much cheaper to shuffle than individual rows."""

import struct
from collections.abc import Iterable, Sequence
from itertools import pairwise
from operator import sub

import numpy as np
import zstandard

# Column types: non-negative and typically small integers, 64-bit hashes, and doubles.
SMALL, HASH, REAL = "u1", "<i8", "<f8"


class PackLayout:
    """The schema of a pack. Its columns may differ in length.

    A ``SMALL`` column uses only as many bytes as its largest value needs, split into byte planes by significance.
    """

    def __init__(self, **dtypes: str):
        self._kinds = list(dtypes.values())
        self._header = f"<{len(dtypes)}B{len(dtypes)}I"

    def pack(self, *columns: np.ndarray) -> bytes:
        """Serialize the columns into a single pack."""
        return self.pack_parts(
            columns, np.array([[0, len(column)] for column in columns])
        )[0]

    def pack_parts(
        self, columns: Sequence[np.ndarray], bounds: np.ndarray
    ) -> list[bytes]:
        """Serialize one pack per slice between adjacent bounds. ``bounds`` has one shared row or one row per column."""
        column_planes = [
            _to_byte_planes(column, dtype)
            for column, dtype in zip(columns, self._kinds, strict=True)
        ]
        widths = [len(planes) for planes in column_planes]
        compress = zstandard.ZstdCompressor(1).compress
        packs = []
        for starts, ends in pairwise(
            np.broadcast_to(bounds, (len(columns), bounds.shape[-1])).T.tolist()
        ):
            buffers = [
                plane[start:end]
                for planes, start, end in zip(column_planes, starts, ends, strict=True)
                for plane in planes
            ]
            packs.append(
                compress(
                    b"".join(
                        [
                            struct.pack(self._header, *widths, *map(sub, ends, starts)),
                            *buffers,
                        ]
                    )
                )
            )
        return packs

    def unpack(self, packs: Iterable[bytes]) -> list[np.ndarray]:
        """Deserialize the packs and concatenate them by column. Integer columns are returned as int64."""
        payloads = [
            memoryview(payload)
            for payload in map(zstandard.ZstdDecompressor().decompress, packs)
        ]
        headers = np.array(
            [struct.unpack_from(self._header, payload) for payload in payloads],
            np.int64,
        )
        offsets = np.full(len(payloads), struct.calcsize(self._header))
        columns = []
        for dtype, (widths, lengths) in zip(
            self._kinds, headers.reshape(-1, 2, len(self._kinds)).T, strict=True
        ):
            sizes = lengths * np.dtype(dtype).itemsize
            planes = []
            for plane_index in range(widths.max(initial=1)):
                segments = zip(
                    payloads,
                    offsets.tolist(),
                    sizes.tolist(),
                    (plane_index < widths).tolist(),
                    strict=True,
                )
                buffers = [
                    payload[offset : offset + size] if has_plane else bytes(size)
                    for payload, offset, size, has_plane in segments
                ]
                planes.append(np.frombuffer(bytearray().join(buffers), dtype))
                offsets += sizes * (plane_index < widths)
            columns.append(_from_byte_planes(planes) if dtype == SMALL else planes[0])
        return columns


def partition_by_hash(
    hashes: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-empty shard ids, the indices that stably sort the hashes by shard, and the shard boundaries."""
    shards = (hashes & 0xFFFFFFFF) * n_shards >> 32
    sizes = np.bincount(shards)
    order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    return np.flatnonzero(sizes), order, np.append(0, sizes[sizes > 0].cumsum())


def _to_byte_planes(column: np.ndarray, dtype: str) -> list[memoryview]:
    if dtype != SMALL:
        return [memoryview(np.ascontiguousarray(column, dtype))]
    planes = (
        np.ascontiguousarray(column, column.dtype.newbyteorder("<"))
        .view(SMALL)
        .reshape(-1, column.itemsize)
        .T
    )
    return [
        memoryview(plane.copy())
        for plane in planes[: (int(column.max(initial=0)).bit_length() + 7) // 8]
    ]


def _from_byte_planes(planes: list[np.ndarray]) -> np.ndarray:
    values = planes[-1].astype(np.min_scalar_type(256 ** len(planes) - 1), copy=False)
    for plane in reversed(planes[:-1]):
        values <<= 8
        values |= plane
    return values.astype(np.int64)
