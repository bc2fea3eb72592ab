"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are stored in the format training jobs read: one binary value of little-endian uint32s per document.
"""

import base64
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from roadflow.functions.evaluation import with_columns_evaluated_once
from roadflow.llm.corpus import text_or_empty, unwrap_rows, wrap_rows
from roadflow.llm.runtime import make_arrow_udf

# Pre-tokenization regex. Tokens never cross a pre-token boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_ID = np.dtype("<u4")
# Approximate chunk size, in characters, for encoding long texts.
PART_SIZE = 2**14

# Unicode whitespace, plus letters (Latin, kana, Han, Hangul) and punctuation whose category is stable across versions.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER_CHARS = r"A-Za-z\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
_PUNCTUATION_CHARS = r"!-/:-@\[-`{-~\u3001\u3002\uff0c"
# Pre-token boundaries that hold in any context: before whitespace, and after a run of letters or digits.
_SAFE_BOUNDARY_PATTERN = re.compile(
    rf"(?<=[^{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]|(?<=[{_LETTER_CHARS}])[0-9{_PUNCTUATION_CHARS}]|(?<=[0-9])[{_LETTER_CHARS}{_PUNCTUATION_CHARS}]"
)
# Matches a whitespace pre-token long enough to risk a stack overflow in tiktoken's regex engine.
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![{_WHITESPACE_CHARS}])([{_WHITESPACE_CHARS}]{{{PART_SIZE},}})(?![^{_WHITESPACE_CHARS}])"
)
# Lookup table of the byte values that can end a UTF-8 whitespace character.
_WHITESPACE_LAST_BYTE_MASK = np.isin(
    np.arange(256),
    [
        space.encode()[-1]
        for space in re.findall(
            f"[{_WHITESPACE_CHARS}]", "".join(map(chr, range(0x3001)))
        )
    ],
)


def split_at_token_boundaries(text: str, min_size: int) -> Iterator[str]:
    """Split text without changing its tokenization. All but the last chunk have at least ``min_size`` characters."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + min_size)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


class Tokenizer:
    """BPE encoder and decoder built from a rank file. Special token strings are treated as ordinary text."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Words are deduplicated so that each is encoded only once."""
        data, offsets = _get_data_and_offsets(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _build_binary_array(data, word_offsets).dictionary_encode()
        return _concat_groups(
            self._encode_words(words.dictionary).take(words.indices),
            np.searchsorted(word_offsets, offsets),
        )

    def encode(self, text: str) -> bytes:
        """Encode a text of any length as packed token ids."""
        chunks = split_at_token_boundaries(text, PART_SIZE)
        return b"".join(
            np.array(self.encode_part(chunk), TOKEN_ID).tobytes() for chunk in chunks
        )

    def encode_part(self, chunk: str) -> list[int]:
        """Return the token ids of a chunk produced by ``split_at_token_boundaries``."""
        if len(chunk) < 2 * PART_SIZE:
            return self._encoding.encode_ordinary(chunk)
        ids = []
        for index, segment in enumerate(_LONG_WHITESPACE_PATTERN.split(chunk)):
            ids += (
                self._unsplit_encoding if index % 2 else self._encoding
            ).encode_ordinary(segment)
        return ids

    def decode_all(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each value's packed ids to bytes. Decoding a slice of a text's ids may produce invalid UTF-8."""
        data, offsets = _get_data_and_offsets(packed_ids)
        if (offsets % TOKEN_ID.itemsize).any():
            raise ValueError(f"Each token id must have {TOKEN_ID.itemsize} bytes.")
        return _concat_groups(
            self._tokens_of(data.view(TOKEN_ID)), offsets // TOKEN_ID.itemsize
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode adjacent words in one call where no token can span them, then split the ids using token lengths."""
        data, offsets = _get_data_and_offsets(words)
        segments = _build_binary_array(data, offsets[~_word_end_mask(data)[offsets]])
        ids = np.frombuffer(
            b"".join(self.encode(segment.decode()) for segment in segments.to_pylist()),
            TOKEN_ID,
        )
        _, token_offsets = _get_data_and_offsets(self._tokens_of(ids))
        return _build_binary_array(
            ids, np.searchsorted(token_offsets, offsets) * TOKEN_ID.itemsize
        )

    def _tokens_of(self, ids: np.ndarray) -> pa.Array:
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise KeyError("A token id has no rank.")
        return tokens

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._with_pattern(SPLIT_PATTERN)

    @cached_property
    def _unsplit_encoding(self) -> tiktoken.Encoding:
        return self._with_pattern(r"[\s\S]+")

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def broadcast_ranks(spark: SparkSession, rank_path: str) -> Broadcast:
    """Broadcast a rank file (one line per vocabulary token) so that executors don't need a local copy."""
    return spark.sparkContext.broadcast(Path(rank_path).read_bytes())


@lru_cache(maxsize=1)
def tokenizer_of(rank_file: bytes) -> Tokenizer:
    """Return the tokenizer for a rank file's contents, cached per worker."""
    return Tokenizer(rank_file)


def token_count(ids_col: str) -> Column:
    """Return the number of tokens in each value of a packed id column."""
    return (octet_length(ids_col) / TOKEN_ID.itemsize).cast("long")


def encode_documents(
    docs: DataFrame, rank_path: str, ids_only: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns without a shuffle.

    Null and empty texts have no tokens. Texts are split only at pre-token boundaries, so chunking doesn't affect
    the ids. Rows are independent, so duplicates get identical results. Empty input gives empty output, and existing
    columns are preserved unless an output column has the same name.

    ``ids_only`` omits ``n_tokens``, which lets a subsequent ``decode_documents`` share the encoder's Python worker.
    Otherwise each task needs two workers.
    """
    ranks = broadcast_ranks(docs.sparkSession, rank_path)

    def encode(texts: pa.Array) -> pa.Array:
        return tokenizer_of(ranks.value).encode_all(texts)

    ids = make_arrow_udf(docs.sparkSession, encode, "binary")(text_or_empty())
    if ids_only:
        return docs.withColumn("token_ids", ids)
    encoded_docs = with_columns_evaluated_once(
        wrap_rows(docs, col("text")), {"ids": ids}
    )
    return unwrap_rows(encoded_docs, token_ids=col("ids"), n_tokens=token_count("ids"))


def decode_documents(encoded_docs: DataFrame, rank_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null gives empty bytes; unknown ids raise an error."""
    ranks = broadcast_ranks(encoded_docs.sparkSession, rank_path)

    def decode(token_ids: pa.Array) -> pa.Array:
        decoded = tokenizer_of(ranks.value).decode_all(token_ids.fill_null(b""))
        return pa.StructArray.from_arrays(
            [token_ids, decoded], ["token_ids", "decoded"]
        )

    # Return the ids too, because Spark only receives the final result of UDFs chained in one worker.
    result = make_arrow_udf(
        encoded_docs.sparkSession, decode, "token_ids binary, decoded binary"
    )("token_ids")
    return encoded_docs.withColumns(
        {name: result[name] for name in ("token_ids", "decoded")}
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 offsets where a space or newline follows a byte that cannot end a whitespace character."""
    separator_indices = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:][separator_indices] = ~_WHITESPACE_LAST_BYTE_MASK[data[separator_indices]]
    return is_end


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow array's contiguous bytes and zero-based value offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )


def _concat_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, offsets = _get_data_and_offsets(values)
    return _build_binary_array(data, offsets[group_offsets]).cast(pa.binary())
