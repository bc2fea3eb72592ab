"""Test the suffix tree model against a dictionary-based reference and check its accuracy on held-out texts."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from roadflow.llm import language_model, queries
from roadflow.llm.language_model import (
    BROADCAST_CONTEXTS,
    BYTES_PER_PASS,
    COUNTS_PER_SHARD,
    STRENGTHS,
    fit_suffix_tree,
    score_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    lower_ascii,
    get_executed_plan,
    with_conflicting_columns,
    split_words,
)


class ReferenceContextTree:
    """Reference model that stores contexts as tuples. The empty string marks both the start and end of a text."""

    def __init__(self, texts: list, min_share: float):
        self.successors = defaultdict(Counter)
        self.strengths = {}
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.successors[context[start:]][token] += 1
        self.root = self.successors[()]
        self.root_total = self.root.total() + len(self.root) + 1
        for context in sorted(filter(None, self.successors), key=len):
            total = self.successors[context].total()
            gain, strength = max(
                (self.gain(context, strength), strength) for strength in STRENGTHS
            )
            if total >= min_share * self.root.total() and gain >= max(0.01 * total, 4):
                self.strengths[context] = strength

    @staticmethod
    def events(text):
        tokens = ["", *split_words(lower_ascii(text)), ""]
        return [
            (tuple(tokens[max(i - 3, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def gain(self, context, strength) -> float:
        counts = self.successors[context]
        lifts = {
            token: (count - 1) / self.probability(context[1:], token, 1)
            for token, count in counts.items()
        }
        n_others = counts.total() - 1
        return sum(
            counts[token] * math.log((lift + strength) / (n_others + strength))
            for token, lift in lifts.items()
        )

    def probability(self, context, token, n_held_out=0) -> float:
        if not context:
            return (self.root[token] + 1 - n_held_out) / (self.root_total - n_held_out)
        prior = self.probability(context[1:], token, n_held_out)
        if context not in self.strengths:
            return prior
        counts = self.successors[context]
        strength = self.strengths[context]
        return (counts[token] - n_held_out + strength * prior) / (
            counts.total() - n_held_out + strength
        )

    def scores(self, text) -> tuple:
        events = self.events(text)
        return (
            len(events),
            sum(token in self.root for _, token in events),
            sum(math.log10(self.probability((), token)) for _, token in events),
            sum(math.log10(self.probability(*event)) for event in events),
        )


def generate_patterned_text(rng: random.Random, n_phrases: int) -> str:
    """Generate text from phrases whose last word is determined by the preceding one, two or three words."""
    phrases = [
        "Red fox",
        "old way home",
        "new way out",
        "go on and on",
        "hold on and wait",
        "the",
        "the",
        "the",
    ]
    return " ".join(
        rng.choice([*phrases, f"w{rng.randrange(150)}"]) for _ in range(n_phrases)
    )


@pytest.mark.parametrize("min_share", [1e-5, 0.02])
def test_scores_match_reference_tree(spark, set_limit, min_share):
    set_limit(COUNTS_PER_SHARD, 150)
    rng = random.Random(4)
    train_texts = [
        *(generate_patterned_text(rng, rng.randrange(40)) for _ in range(120)),
        *EDGE_CASE_TEXTS,
    ]
    model = fit_suffix_tree(
        with_conflicting_columns(documents(spark, list(enumerate(train_texts)))),
        min_share=min_share,
    )
    reference = ReferenceContextTree(train_texts, min_share)
    assert {len(context) for context in reference.strengths} == {1, 2, 3}
    assert (model.train_tokens, model.vocabulary_size) == (
        reference.root.total(),
        len(reference.root),
    )
    assert sum(map(math.isfinite, model.tree.strengths)) == len(reference.strengths)

    extra_rows = [
        (1, "red fox"),
        (1, "red fox"),
        (1, "never seen"),
        (None, "old way out"),
    ]
    extra_rows.append((2, generate_patterned_text(rng, 9000)))
    rows = score_documents(
        with_conflicting_columns(
            documents(spark, [*enumerate(train_texts), *extra_rows])
        ),
        model,
    ).collect()
    assert len(rows) == len(train_texts) + len(extra_rows)
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.scores(row.text)
        )


def test_context_seen_twice_is_retained_in_large_corpus(spark):
    train_texts = ["rare pair", "rare pair", *["filler " * 10_000] * 30]
    model = fit_suffix_tree(documents(spark, list(enumerate(train_texts))))
    reference = ReferenceContextTree(train_texts, 0)
    assert ("rare",) in reference.strengths
    [row] = score_documents(documents(spark, [(1, "rare pair")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
        reference.scores(row.text)
    )


@pytest.mark.parametrize("broadcast_contexts", [1, 40, 600])
def test_scores_do_not_depend_on_which_contexts_are_broadcast(
    spark, set_limit, broadcast_contexts
):
    set_limit(BROADCAST_CONTEXTS, broadcast_contexts)
    set_limit(COUNTS_PER_SHARD, 150)
    set_limit(BYTES_PER_PASS, 20_000)
    rng = random.Random(5)
    train_texts = [
        *(generate_patterned_text(rng, rng.randrange(40)) for _ in range(120)),
        *EDGE_CASE_TEXTS,
    ]
    train_texts += train_texts[-30:]
    model = fit_suffix_tree(documents(spark, list(enumerate(train_texts))))
    reference = ReferenceContextTree(train_texts, 0)
    assert (
        sum(map(math.isfinite, model.tree.strengths))
        < model.count_contexts()
        == len(reference.strengths)
    )

    texts = [*train_texts, "never seen", generate_patterned_text(rng, 900)]
    rows = score_documents(documents(spark, list(enumerate(texts))), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.scores(row.text)
        )


def test_fitting_leaves_only_the_model_on_disk(spark):
    docs = documents(spark, [(1, "red fox"), (2, "red fox")])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("roadflow-*"))
    fit_suffix_tree(docs)
    labels = {
        path.name.split("-")[1]
        for path in set(checkpoint_dir.glob("roadflow-*")) - existing_dirs
    }
    assert labels - {"code"} == {"shards", "branches"}


def test_scoring_large_partition_uses_three_shuffles(spark, monkeypatch):
    rng = random.Random(6)
    texts = [generate_patterned_text(rng, rng.randrange(4)) for _ in range(11_000)]
    model = fit_suffix_tree(documents(spark, list(enumerate(texts[:500]))))
    reference = ReferenceContextTree(texts[:500], 0)
    plans, original_stored = [], language_model.stored
    monkeypatch.setattr(
        language_model,
        "stored",
        lambda df, label: plans.append(get_executed_plan(df))
        or original_stored(df, label),
    )
    rows = score_documents(
        documents(spark, list(enumerate(texts)), partitions=1), model
    ).collect()
    assert [plan.count("Exchange") for plan in plans] == [3]
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.scores(row.text)
        )


def test_every_distribution_sums_to_one():
    reference = ReferenceContextTree(
        [generate_patterned_text(random.Random(1), 500)], 1e-5
    )
    for context in reference.strengths:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.root, "unknown"]
        ) == pytest.approx(1)


def test_empty_corpus(spark):
    model = fit_suffix_tree(documents(spark, []))
    assert score_documents(documents(spark, []), model).count() == 0
    [row] = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    win_rate_expr = avg((col("score") > col("base_score")).cast("int"))
    score, base_score, win_rate = held_out_df.agg(
        F.sum("score"), F.sum("base_score"), win_rate_expr
    ).first()
    assert score > 0.98 * base_score and win_rate > 0.8
