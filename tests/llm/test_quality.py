"""Test quality counts against a pure-Python reference, and each rule on a text constructed to violate it."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from roadflow.llm import queries
from roadflow.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def compute_reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_quality_counts(row) -> tuple:
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )


def test_counts_match_reference_on_random_edge_case_and_long_texts(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "a ", "a ", "b#\n", "a\r\n", "\n", "😀\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "ab c " * 4 + "a bc " * 4,
        f"{generate_prose(rng, 60_000)} " * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2])
    ).withColumn("KEPT", lit(0))
    rows = assess_quality(docs).collect()
    assert [get_quality_counts(row) for row in rows] == [
        compute_reference_counts(text) for text in texts
    ] * 2
    assert_conflicting_columns_preserved(rows)


def test_counts_capitals_digits_symbols_and_ellipsis_lines(spark):
    text = "Été, a1.b22 ÉÀ z#\nso... \nso…\nso... on\n. . ."
    [row] = assess_quality(documents(spark, [(1, text)])).collect()
    assert (row.n_capitals, row.n_digits, row.n_symbols, row.n_ellipsis_lines) == (
        3,
        3,
        1,
        2,
    )


def test_each_rule_rejects_text_that_violates_it(spark):
    rng = random.Random(3)
    words = generate_prose(rng, 90).split()
    lines = [generate_prose(rng, 6) for _ in range(10)]
    failing_texts = {
        "n_words": " ".join(words[:19]),
        "mean_word_length": " ".join(
            word if len(word) < 4 else word * 3 for word in words
        ),
        "symbol_ratio": " ".join(words) + " ##########",
        "capital_ratio": " ".join(words).upper(),
        "digit_ratio": " ".join(f"{word} {10**5 + i}" for i, word in enumerate(words)),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 3),
        "repeat_word_ratio": " ".join(words + words[:20]),
        "doubled_word_ratio": " ".join(f"{word} {word}" for word in words),
        "dup_line_ratio": "\n".join(f"{line}\nmenu" for line in lines),
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}..." for line in lines),
    }
    docs = documents(
        spark,
        list(
            enumerate(
                [*failing_texts.values(), " ".join(words[:20]), "\n\n".join(lines)]
            )
        ),
    )
    assert [row.broken_rules for row in assess_quality(docs).collect()] == [
        *([name] for name in failing_texts),
        [],
        [],
    ]
    assert filter_by_quality(docs).collect() == docs.collect()[-2:]


def test_bounds_are_inclusive_and_rules_are_configurable(spark):
    words = [f"w{n}" for n in range(85)]
    docs = documents(
        spark,
        [(1, " ".join(words + words[:15])), (2, " ".join(words[1:] + words[1:16]))],
    )
    assert [
        row.kept
        for row in assess_quality(
            docs, [QualityRule("repeat_word_ratio", most=0.3)]
        ).collect()
    ] == [True, False]
    assert filter_by_quality(docs, []).count() == 2
    with pytest.raises(ValueError, match="none of"):
        QualityRule("beauty")


def test_empty_corpus(spark):
    assert filter_by_quality(documents(spark, [])).count() == 0


def test_filter_splits_text_once_without_python_udf_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        filter_by_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert plan.count("split(") == 1 and not re.search("Python|Arrow|Exchange", plan)


def test_quality_verdicts_match_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = (
        queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [
        row.kept == bool(row.quality) for row in rows if not row.base_failed
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)
