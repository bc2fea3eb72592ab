"""Test content-defined chunking and compare chunk deduplication with a sequential reference."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, xxhash64

from roadflow.llm import queries
from roadflow.llm.line_dedup import line_chunks, remove_repeated_chunks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def generate_prose_lines(rng: random.Random, count: int) -> list[str]:
    return [generate_prose(rng, 7) for _ in range(count)]


def count_lines(text: str | None) -> int:
    return sum(bool(split_words(line)) for line in (text or "").split("\n"))


def collect_chunks_by_id(docs) -> dict[int, list[str]]:
    chunks = defaultdict(list)
    for row in line_chunks(docs).orderBy("id", "position").collect():
        assert 2 <= row.lines == count_lines(row.chunk) <= 17
        chunks[row.id].append(row.chunk)
    return chunks


def test_keeps_only_first_occurrence_of_each_chunk(spark):
    rng = random.Random(1)
    line_pool = ["", " ", "a", "a\r", "A", "b", "é 😀", "a "]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(25))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "same\n" * 500,
        "\n".join(generate_prose_lines(rng, 10_000) * 2),
    ]
    docs = documents(spark, list(enumerate(texts)))
    chunks = collect_chunks_by_id(docs)
    seen = set()
    expected = []
    for doc_id, text in enumerate(texts):
        assert "\n".join(chunks[doc_id]) == (text if count_lines(text) >= 2 else "")
        new_chunks = [
            chunk for chunk in dict.fromkeys(chunks[doc_id]) if chunk not in seen
        ]
        seen.update(new_chunks)
        deduped_text = "\n".join(new_chunks) if chunks[doc_id] else text
        expected.append(
            (
                doc_id,
                deduped_text,
                count_lines(text),
                count_lines(text) - count_lines(deduped_text),
            )
        )
    rows = (
        remove_repeated_chunks(with_conflicting_columns(docs))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.doc_id, row.text, row.n_lines, row.n_removed_lines) for row in rows
    ] == expected
    assert rows[-2].n_removed_lines >= 480 and rows[-1].n_removed_lines >= 9980
    assert_conflicting_columns_preserved(rows)


def test_detects_duplicate_block_at_any_offset_and_keeps_other_lines(spark):
    rng = random.Random(2)
    block = generate_prose_lines(rng, 40)
    unique_lines = [generate_prose_lines(rng, offset + 3) for offset in range(12)]
    texts = [
        "\n".join([*lines[3:], *block, *lines[:2], "a common line", lines[2]])
        for lines in unique_lines
    ]
    rows = (
        remove_repeated_chunks(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].text == texts[0]
    for row, lines in zip(rows[1:], unique_lines[1:], strict=True):
        assert row.n_removed_lines >= 30
        assert {*lines, "a common line"} <= set(row.text.split("\n"))


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda value: lit("same") if str(value) == "chunk" else original_hash(value),
    )
    docs = documents(spark, [(1, "a\nb"), (2, "c\nd"), (3, "a\nb")])
    assert dict(remove_repeated_chunks(docs).select("doc_id", "text").collect()) == {
        1: "a\nb",
        2: "c\nd",
        3: "",
    }


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    docs = documents(
        spark, [(None, "a\nb"), (9, "a\nb"), (9, "a\nb"), (9, "c\nd"), (None, "e\nf")]
    )
    actual = Counter(
        map(tuple, remove_repeated_chunks(docs).select("doc_id", "text").collect())
    )
    assert actual == Counter(
        [(None, ""), (9, "a\nb"), (9, "a\nb"), (9, "c\nd"), (None, "e\nf")]
    )


def test_empty_corpus(spark):
    assert remove_repeated_chunks(documents(spark, [])).count() == 0


def test_query_empties_text_of_later_duplicates(spark, sample_dir):
    deduped_texts = dict(
        queries.deduplicated_lines(spark, sample_dir).select("doc_id", "text").collect()
    )
    docs = queries.read_documents(spark, sample_dir).orderBy(desc("doc_id")).collect()
    first_id_by_text = {doc.text: doc.doc_id for doc in docs}
    duplicate_ids = [
        doc.doc_id
        for doc in docs
        if first_id_by_text[doc.text] != doc.doc_id and count_lines(doc.text) > 1
    ]
    assert (
        len(deduped_texts) == len(docs)
        and duplicate_ids
        and not any(deduped_texts[doc_id] for doc_id in duplicate_ids)
    )
