"""Test encoding, decoding and incremental token counting against tiktoken run on the full texts."""

import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from roadflow.llm import bpe, queries, token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)

# Fragments that cover every branch of the split pattern.
FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\x1c\x85'.,!-09aZé漢か。😀",
    "  ",
    "'s",
    "'ll",
    "re",
    "e\u0301",
    "<|endoftext|>",
]
EDIT_LOG_SCHEMA = "doc_id long, sequence int, start int, length int, replacement string"


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    st.integers(1, 5),
)
@settings(max_examples=1000, deadline=None)
def test_splitting_at_token_boundaries_preserves_pre_tokens_and_tokens(
    plain_encoding, text, size
):
    segments = list(bpe.split_at_token_boundaries(text, size))
    pattern = regex.compile(bpe.SPLIT_PATTERN)
    assert [
        match for segment in segments for match in pattern.findall(segment)
    ] == pattern.findall(text)
    encode = plain_encoding.encode_ordinary
    assert [token for segment in segments for token in encode(segment)] == encode(text)


@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, " a", "à"]), max_size=20).map("".join)
        | st.text(),
        max_size=6,
    )
)
@settings(max_examples=1000, deadline=None)
def test_batch_encoding_matches_per_text_encoding(rank_path, plain_encoding, texts):
    tokenizer = bpe.tokenizer_of(Path(rank_path).read_bytes())
    ids = tokenizer.encode_all(pa.array(["left out", *texts])[1:])
    assert ids.to_pylist() == [
        pack_token_ids(plain_encoding.encode_ordinary(text)) for text in texts
    ]
    assert tokenizer.decode_all(ids).to_pylist() == [text.encode() for text in texts]


def test_repeated_word_is_encoded_once(rank_path, monkeypatch):
    calls = []
    original_encode = tiktoken.Encoding.encode_ordinary
    monkeypatch.setattr(
        tiktoken.Encoding,
        "encode_ordinary",
        lambda self, text: calls.append(text) or original_encode(self, text),
    )
    bpe.tokenizer_of(Path(rank_path).read_bytes()).encode_all(
        pa.array([" red fox" * 500] * 20)
    )
    assert calls == [" red fox"]


def test_decode_rejects_unknown_or_truncated_token_ids():
    # Minimal rank file that maps "a" to 0 and "b" to 2.
    tokenizer = bpe.Tokenizer(b"YQ== 0\nYg== 2\n")
    assert tokenizer.decode_all(pa.array([pack_token_ids([2, 0])])).to_pylist() == [
        b"ba"
    ]
    for unknown_id in (1, 3):
        with pytest.raises(KeyError):
            tokenizer.decode_all(pa.array([pack_token_ids([unknown_id])]))
    with pytest.raises(ValueError, match="4 bytes"):
        tokenizer.decode_all(pa.array([bytes(2), bytes(2)]))


def test_round_trip_on_edge_case_and_long_texts(spark, rank_path, plain_encoding):
    long_texts = [
        generate_prose(random.Random(1), 40_000),
        "漢字かな。" * 20_000,
        "z" * 50_000,
        f"a{' ' * 40_000}b" + "\n" * 40_001,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts, "<|endoftext|>"]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "token_ids", lit(1)
    )
    encoded_df = bpe.encode_documents(docs, rank_path)
    decoded_df = bpe.decode_documents(encoded_df, rank_path)
    assert "Exchange" not in get_executed_plan(decoded_df)
    actual = decoded_df.collect()
    assert len(actual) == len(rows)
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        ids = plain_encoding.encode_ordinary(row.text or "")
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            pack_token_ids(ids),
            len(ids),
            (row.text or "").encode(),
        )


def test_round_trip_on_whitespace_run_exceeding_regex_limit(spark, rank_path):
    docs = documents(spark, [(1, " " * 1_500_000 + "end")])
    [row] = bpe.decode_documents(
        bpe.encode_documents(docs, rank_path), rank_path
    ).collect()
    assert row.decoded == row.text.encode()


def test_decode_returns_raw_bytes(spark, rank_path, plain_encoding):
    first_token = plain_encoding.encode_ordinary("😀")[:1]
    ids_df = spark.createDataFrame(
        [(pack_token_ids(first_token),), (None,)], "token_ids binary"
    )
    assert [
        row.decoded for row in bpe.decode_documents(ids_df, rank_path).collect()
    ] == ["😀".encode()[:3], b""]


def test_query_encodes_once_and_returns_expected_digests(
    spark, data_root, plain_encoding
):
    input_dir = str(data_root / "sf0.001")
    expected = []
    for doc in queries.read_documents(spark, input_dir).collect():
        ids = plain_encoding.encode_ordinary(doc.text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (pack_token_ids(ids), doc.text.encode())
        )
        expected.append((doc.doc_id, len(ids), *digests))
    result_df = queries.token_round_trip(spark, input_dir)
    assert get_executed_plan(result_df).count("encode(") == 1
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_incremental_counts_match_reference_across_two_random_edit_logs(
    spark, rank_path, plain_encoding, tmp_path
):
    rng = random.Random(5)

    def generate_text(fragment_limit: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))

    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(120) for _ in range(300))])
    )
    counts_df = token_counts.count_tokens(
        with_conflicting_columns(documents(spark, list(texts.items()))), rank_path, 4
    )
    for log_index in range(2):
        edits = []
        for doc_id in texts:
            for sequence in range(rng.randrange(6)):
                text = texts[doc_id] or ""
                start = rng.randint(0, len(text))
                length = rng.choice([0, 1, 3, 30, 1000])
                replacement = generate_text(rng.choice([1, 3, 40]))
                texts[doc_id] = text[:start] + replacement + text[start + length :]
                edits.append((doc_id, sequence, start, length, replacement))
        rng.shuffle(edits)
        docs_with_edits = token_counts.with_edits(
            counts_df, spark.createDataFrame(edits, EDIT_LOG_SCHEMA)
        )
        token_counts.apply_edits(docs_with_edits, rank_path, 4).write.parquet(
            str(tmp_path / str(log_index))
        )
        counts_df = spark.read.parquet(str(tmp_path / str(log_index)))
        rows = counts_df.collect()
        assert {row.doc_id: row.text for row in rows} == {
            doc_id: text or "" for doc_id, text in texts.items()
        }
        assert [row.n_tokens for row in rows] == [
            len(plain_encoding.encode_ordinary(row.text)) for row in rows
        ]
        assert_conflicting_columns_preserved(rows)


def test_edit_in_long_text_reencodes_only_nearby_segments(
    spark, rank_path, plain_encoding
):
    text = generate_prose(random.Random(2), 50_000)
    counts_df = token_counts.count_tokens(
        documents(spark, [(1, text), (1, text)]), rank_path
    )
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(plain_encoding.encode_ordinary(text))
    ] * 2
    edits_df = spark.createDataFrame([(1, 0, 100_000, 7, "it's new")], EDIT_LOG_SCHEMA)
    for row in token_counts.apply_edits(
        token_counts.with_edits(counts_df, edits_df), rank_path
    ).collect():
        assert row.n_tokens == len(
            plain_encoding.encode_ordinary(f"{text[:100_000]}it's new{text[100_007:]}")
        )
        assert 0 < row.n_reencoded_chars < 3 * token_counts.SEGMENT_CHARS


def test_null_and_out_of_range_edits(spark, rank_path):
    edits = [
        (1, 0, None, None, "!"),
        (2, 0, -2, 3, None),
        (3, 0, 99, 5, "?"),
        (4, 0, 1, -5, "-"),
        (None, 0, 0, 1, "x"),
    ]
    counts_df = token_counts.count_tokens(
        documents(spark, [(n, "abc") for n in (1, 2, 3, 4, 5, None)]), rank_path
    )
    edited_df = token_counts.apply_edits(
        token_counts.with_edits(
            counts_df, spark.createDataFrame(edits, EDIT_LOG_SCHEMA)
        ),
        rank_path,
    )
    texts = dict(edited_df.select("doc_id", "text").collect())
    assert texts == {1: "abc!", 2: "bc", 3: "abc?", 4: "a-bc", 5: "abc", None: "abc"}


def test_empty_corpus(spark, rank_path):
    docs = documents(spark, [])
    assert (
        bpe.decode_documents(bpe.encode_documents(docs, rank_path), rank_path).collect()
        == []
    )
    docs_with_edits = token_counts.with_edits(
        token_counts.count_tokens(docs, rank_path),
        spark.createDataFrame([], EDIT_LOG_SCHEMA),
    )
    assert token_counts.apply_edits(docs_with_edits, rank_path).collect() == []
