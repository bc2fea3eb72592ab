"""Test language identification: Viterbi vs. brute force, synthetic mixed-language spans, and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from roadflow.llm import queries
from roadflow.llm.language_id import (
    viterbi_spans,
    fit_language_profiles,
    identify_languages,
)
from roadflow.llm.scripts import Words
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)

SENTENCES = {
    "en": "the weather is nice and the children are playing with their friends in the garden",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden draußen auf der Wiese",
    "ru": "погода хорошая и дети играют со своими друзьями в саду",
    "ja": "天気がよくて子供たちは庭で友達と遊んでいます",
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(None, text, language) for language, text in SENTENCES.items()]
    invalid_rows = [(1, None, "fr"), (2, "12345", "it"), (3, "sans étiquette", None)]
    return fit_language_profiles(
        with_conflicting_columns(documents(spark, [*rows, *rows, *invalid_rows]))
    )


def identify_texts(spark, profiles, texts: list) -> list:
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    labelled = identify_languages(docs, profiles)
    assert get_executed_plan(labelled).count(
        "identify("
    ) == 1 and "Exchange" not in get_executed_plan(labelled)
    return labelled.collect()


def test_words_split_on_non_letters_and_script_changes():
    texts = ["", "Ab, cafe\u0301 2x", "\u0301 ?", "okдаか漢"]
    words = Words.of(texts)
    actual = [
        texts[text_id][start:end]
        for text_id, start, end in zip(
            words.texts, words.starts, words.ends, strict=True
        )
    ]
    assert actual == ["Ab", "cafe\u0301", "x", "ok", "да", "か", "漢"]


def test_word_ngrams_are_independent_of_position():
    isolated = Words.of(["Word"])
    in_context = Words.of(["other", "a ... word, b"])
    assert (
        in_context.grams(0, 4)[
            :, in_context.offsets[2] : in_context.offsets[3]
        ].tolist()
        == isolated.grams(0, 1).tolist()
    )
    assert in_context.grams(2, 3).tolist() == isolated.grams(0, 1).tolist()


def test_viterbi_path_score_matches_brute_force():
    rng = np.random.default_rng(1)
    text_ids = np.repeat(np.arange(60), rng.integers(0, 7, 60))
    scores = rng.normal(0, 2, (len(text_ids), 3))
    scores[::5, 0] = -np.inf
    starts, languages = viterbi_spans(scores, text_ids, 1.5)
    labels = np.repeat(languages, np.diff(starts, append=len(text_ids)))

    def score_path(word_scores: np.ndarray, path: tuple) -> float:
        return word_scores[range(len(word_scores)), path].sum() - 1.5 * sum(
            a != b for a, b in pairwise(path)
        )

    for text_id in set(text_ids):
        word_scores = scores[text_ids == text_id]
        best_score = max(
            score_path(word_scores, path)
            for path in product(range(3), repeat=len(word_scores))
        )
        assert score_path(
            word_scores, tuple(labels[text_ids == text_id])
        ) == pytest.approx(best_score)


def test_splits_mixed_language_spans_but_ignores_loanwords(spark, profiles):
    parts = [
        SENTENCES["en"],
        SENTENCES["de"],
        "да",
        f"{SENTENCES['en']}, {SENTENCES['en']}",
    ]
    mixed_row, loanword_row = identify_texts(
        spark,
        profiles,
        [". ".join(parts), SENTENCES["en"].replace("children", "Kinder")],
    )
    spans = [
        (mixed_row.text[span.start : span.end], span.lang)
        for span in mixed_row.lang_spans
    ]
    assert spans == list(zip(parts, ["en", "de", "ru", "en"], strict=True))
    assert mixed_row.lang_pred == "en" and 0.65 < mixed_row.score < 0.8
    assert [span.lang for span in loanword_row.lang_spans] == ["en"]


def test_unseen_letters_are_classified_by_script(spark, profiles):
    cyrillic, kana, greek = identify_texts(spark, profiles, ["щъэ", "ヴヶ", "αβγ"])
    assert [(row.lang_pred, row.score) for row in (cyrillic, kana)] == [
        ("ru", 1.0),
        ("ja", 1.0),
    ]
    assert greek.lang_pred in SENTENCES and greek.score < 0.9


def test_edge_case_rows(spark, profiles):
    assert profiles.languages == sorted(SENTENCES)
    rows = identify_texts(
        spark,
        profiles,
        [None, "", " \n", "123 😀 ?", *[f"{SENTENCES['de']}\n" * 3000] * 2],
    )
    assert [(row.lang_pred, row.score, len(row.lang_spans)) for row in rows] == [
        ("und", 0, 0)
    ] * 4 + [("de", 1, 1)] * 2
    assert_conflicting_columns_preserved(rows)


def test_empty_tables(spark, profiles):
    assert identify_texts(spark, profiles, []) == []
    [row] = identify_texts(
        spark, fit_language_profiles(documents(spark, [])), ["some words"]
    )
    assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])


def test_unlabelled_texts_do_not_count_toward_language_limit(spark, monkeypatch):
    monkeypatch.setattr("roadflow.llm.language_id.MAX_LANGUAGES", 2)
    rows = [(1, "the house", "en"), (2, "das Haus", "de"), (3, "la casa", None)]
    assert fit_language_profiles(documents(spark, rows)).languages == ["de", "en"]
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_language_profiles(documents(spark, [*rows, (4, "la maison", "fr")]))


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = queries.language_labels(spark, sample_dir)
    held_out = labels.filter("held_out").join(
        queries.read_documents(spark, sample_dir), "doc_id"
    )
    assert (
        held_out.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[0]
        > 0.97
    )
