"""Test the pipeline stages on synthetic documents with known outcomes, edge cases and the sample dataset."""

import random
from collections import Counter

from pyspark.sql.functions import count_distinct, every

import corpus_pipeline
from roadflow.llm.queries import read_documents
from roadflow.llm.runtime import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)


def collect_stage_outputs(spark, docs) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = stored(stage(spark, docs, "unused"), name)
        assert docs.dtypes == input_dtypes or stage is corpus_pipeline.tokenize
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark, plain_encoding):
    rng = random.Random(6)
    block = "\n".join(generate_prose(rng, 9) for _ in range(30))
    single_line = generate_prose(rng, 300)
    rows = [
        (1, block, "en", "large"),
        (2, block, "en", "large"),
        (3, f"{generate_prose(rng, 200)}\n{block}", "en", "large"),
        (4, single_line, "en", "large"),
        (5, single_line.title(), "en", "large"),
        (6, generate_prose(rng, 30), None, None),
        (7, "too short", "en", "large"),
        (8, block, "en", "large"),
    ]
    filtered, line_deduped, doc_deduped, mixed, tokenized = collect_stage_outputs(
        spark, with_conflicting_columns(documents(spark, rows))
    )
    assert sorted(row.doc_id for row in filtered) == [1, 2, 3, 4, 5, 6, 8]
    assert sorted(row.doc_id for row in line_deduped if row.text == "") == [2, 8]
    assert sorted(
        row.doc_id for row in line_deduped if row.text == rows[row.doc_id - 1][1]
    ) == [1, 4, 5, 6]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row.doc_id for row in doc_deduped) == [1, 2, 3, 4, 6]
    assert Counter(row.doc_id for row in mixed)[6] == 3
    expected = Counter(
        (row.doc_id, len(plain_encoding.encode_ordinary(row.text)), True)
        for row in mixed
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.round_trips) for row in tokenized)
        == expected
    )
    assert_conflicting_columns_preserved(tokenized)


def test_each_stage_handles_edge_case_rows(spark):
    long_text = generate_prose(random.Random(7), 50_000)
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    )
    counts = [
        stage(spark, docs, "unused").toArrow().num_rows
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [2, 12, 7, 12, 12]


def test_tokenize_uses_one_python_worker_per_task(spark):
    plan = get_executed_plan(
        corpus_pipeline.tokenize(spark, documents(spark, [(1, "one two")]), "unused")
    )
    assert [
        plan.count(substring) for substring in ("ArrowEvalPython", "encode(", "decode(")
    ] == [1, 1, 1]


def test_empty_corpus(spark):
    assert collect_stage_outputs(spark, documents(spark, [])) == [[]] * 5


def test_pipeline_end_to_end_on_sample_data(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.001")
    corpus_pipeline.main([input_dir, f"{tmp_path}/tokens"], spark)
    tokenized_df = spark.read.parquet(f"{tmp_path}/tokens")
    n_documents, all_round_trip = tokenized_df.agg(
        count_distinct("doc_id"), every("round_trips")
    ).first()
    assert (
        all_round_trip
        and 0.3 < n_documents / read_documents(spark, input_dir).count() < 0.9
    )
