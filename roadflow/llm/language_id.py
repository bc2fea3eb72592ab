"""Span-level language identification for mixed-language texts.

A word's script restricts its candidates to the languages observed with that script in training. Naive Bayes over
hashed character n-grams scores each candidate. The Viterbi algorithm then finds the best language sequence for a
text's words. Each switch incurs a penalty, so a foreign sentence starts a new span but a single loanword does not.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from roadflow.llm.corpus import text_or_empty, unwrap_rows, wrap_rows
from roadflow.llm.runtime import (
    run_start_mask,
    make_arrow_udf,
    map_batches,
    iter_run_bounds,
    slices_by_size,
)
from roadflow.llm.scripts import GRAM_BITS, MAX_GRAM, N_SCRIPTS, Words

UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes half a megabyte per language.
MAX_LANGUAGES = 256
# Cap, in nats, on how much one word can favour a candidate, so that names and loanwords don't dominate.
MAX_WORD_EVIDENCE = 8.0

_N_GRAMS = 2**GRAM_BITS
_BYTES_PER_BATCH = 2**18
_SCORES_PER_BATCH = 2**18
_PATH_BYTES_PER_BATCH = 2**23
# Interpolation weight of the all-language background distribution, which prevents zero n-gram probabilities.
_SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted model parameters, with one column per language."""

    languages: list[str]
    # Log probability of each hashed n-gram.
    gram_scores: np.ndarray
    # Per script, zero for candidate languages and negative infinity for the rest.
    script_scores: np.ndarray


def fit_language_profiles(
    docs: DataFrame, min_script_share: float = 0.02
) -> LanguageProfiles:
    """Fit language profiles on the full ``text`` of every row with a ``lang`` label. Rows are not deduplicated.

    A language is a candidate for each script that covers at least ``min_script_share`` of its words. If a script has
    no candidates, all languages qualify. Labels whose texts contain no letters are skipped. Raises ``ValueError``
    if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled_docs = docs.filter(
        col("lang").isNotNull() & col("text").isNotNull()
    ).select("lang", "text")
    if docs.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
    counts = map_batches(
        labelled_docs, _count_features, "lang string, feature long, n long"
    ).groupBy("lang", "feature")
    by_language = counts.agg(F.sum("n").alias("n")).groupBy("lang")
    table = (
        by_language.agg(collect_list(struct("feature", "n")).alias("cells"))
        .toArrow()
        .sort_by("lang")
    )
    totals = np.zeros((_N_GRAMS + N_SCRIPTS, table.num_rows))
    for language_id, cells in enumerate(table["cells"]):
        totals[cells.values.field("feature").to_numpy(), language_id] = (
            cells.values.field("n").to_numpy()
        )

    gram_probs, script_shares = (
        part / part.sum(axis=0) for part in np.split(totals, [_N_GRAMS])
    )
    background_probs = (
        gram_probs.sum(axis=1, keepdims=True) / max(table.num_rows, 1) + 1 / _N_GRAMS**2
    )
    gram_scores = np.log(
        (1 - _SMOOTHING_WEIGHT) * gram_probs + _SMOOTHING_WEIGHT * background_probs
    )
    is_candidate = script_shares >= min_script_share
    is_candidate[~is_candidate.any(axis=1)] = True
    script_scores = np.where(is_candidate, 0, -np.inf)
    return LanguageProfiles(
        table["lang"].to_pylist(),
        gram_scores.astype(np.float32),
        script_scores.astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_spans``, ``lang_pred`` and ``score`` columns, computed from ``text`` alone and without a shuffle.

    Each span has a ``lang`` and covers the code points ``[start, end)``. ``lang_pred`` is the language with the most
    letters, with ties broken by label in code point order. ``score`` is the fraction of letters in that language's
    spans, weighted by span probability. ``switch_penalty`` is in nats.

    If a text is null or has no letters, or ``profiles`` has no languages, the result is no spans, ``UNDETERMINED``
    and a score of zero. Texts are never truncated, and duplicate rows get identical results. Empty input gives empty
    output, and existing columns are preserved unless an output column has the same name.
    """
    model = docs.sparkSession.sparkContext.broadcast(profiles)
    batch_bytes = _PATH_BYTES_PER_BATCH // max(len(profiles.languages), 4)

    def identify(texts: pa.Array) -> pa.Array:
        chunks = slices_by_size(texts, batch_bytes)
        return pa.concat_arrays(
            [
                _identify_batch(texts[chunk].to_pylist(), model.value, switch_penalty)
                for chunk in chunks
            ]
        )

    result_type = "struct<spans: array<struct<start: long, end: long, lang: string>>, lang: string, score: double>"
    scored = wrap_rows(
        docs,
        make_arrow_udf(docs.sparkSession, identify, result_type)(text_or_empty()).alias(
            "found"
        ),
    )
    return unwrap_rows(
        scored,
        lang_spans=col("found.spans"),
        lang_pred=col("found.lang"),
        score=col("found.score"),
    )


def viterbi_spans(
    scores: np.ndarray, text_ids: np.ndarray, switch_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the language of each span on each text's Viterbi path.

    ``scores`` has one row per word, and ``text_ids`` maps each word to its text. Each step is vectorized across texts.
    """
    text_starts = np.flatnonzero(run_start_mask(text_ids))
    lengths = np.diff(text_starts, append=len(text_ids))
    steps = np.arange(len(text_ids)) - np.repeat(text_starts, lengths)
    # Use a time-major layout with the longest texts first, so that each step works on one contiguous slice.
    widths = np.bincount(steps)
    offsets = np.cumsum(widths) - widths
    packed_indices = offsets[steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    path_scores = np.empty(scores.shape[::-1], scores.dtype)
    path_scores[:, packed_indices] = scores.T
    previous = np.zeros((len(path_scores), len(text_starts)), scores.dtype)
    for offset, width in zip(offsets.tolist(), widths.tolist(), strict=True):
        current = path_scores[:, offset : offset + width]
        current += np.maximum(previous[:, :width], -switch_penalty)
        current -= np.maximum.reduce(current)
        previous = current

    # Backtrack. A path switches into a language where its previous score trails the best by more than the penalty.
    path_scores = path_scores[:, packed_indices]
    is_span_start = (np.roll(path_scores, 1, axis=1) < -switch_penalty) | (steps == 0)
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(text_ids), dtype=np.int32), axis=1
    )
    language_by_start = np.full(len(text_ids), -1)
    last_words = text_starts + lengths - 1
    while len(last_words):
        language_ids = path_scores[:, last_words].argmax(axis=0)
        span_starts = backpointers[language_ids, last_words]
        language_by_start[span_starts] = language_ids
        last_words = span_starts[steps[span_starts] > 0] - 1
    span_starts = np.flatnonzero(language_by_start >= 0)
    return span_starts, language_by_start[span_starts]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams and words per script, by language. Script features are indexed after the n-grams."""
    counts = defaultdict(lambda: np.zeros(_N_GRAMS + N_SCRIPTS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slices_by_size(texts, _BYTES_PER_BATCH):
                words = Words.of(texts[chunk].to_pylist())
                counts[language][_N_GRAMS:] += np.bincount(
                    words.scripts, minlength=N_SCRIPTS
                )
                for start, end in iter_run_bounds(
                    words.offsets[:-1] // _BYTES_PER_BATCH
                ):
                    counts[language][:_N_GRAMS] += np.bincount(
                        words.grams(start, end).ravel(), minlength=_N_GRAMS
                    )
    for language, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(features)),
                "feature": features,
                "n": feature_counts[features],
            }
        )


def _score_words(words: Words, profiles: LanguageProfiles) -> np.ndarray:
    """Score words by language. Log probabilities are averaged over n-gram lengths, as each covers every letter."""
    script_scores = profiles.script_scores.take(words.scripts, axis=0)
    scores = script_scores.copy(order="F")
    for start, end in iter_run_bounds(
        words.offsets[:-1] * len(profiles.languages) // _SCORES_PER_BATCH
    ):
        letter_scores = profiles.gram_scores.take(words.grams(start, end), axis=0).sum(
            axis=0
        )
        scores[start:end] += (
            np.add.reduceat(
                letter_scores, words.offsets[start:end] - words.offsets[start]
            )
            / MAX_GRAM
        )
    scores -= scores.max(axis=1, keepdims=True, initial=-np.inf)
    return np.maximum(scores, -MAX_WORD_EVIDENCE) + script_scores


def _identify_batch(
    texts: list[str], profiles: LanguageProfiles, switch_penalty: float
) -> pa.StructArray:
    words = Words.of(texts if profiles.languages else [])
    scores = _score_words(words, profiles)
    first_words, language_ids = viterbi_spans(scores, words.texts, switch_penalty)
    last_words = np.append(first_words, len(scores))[1:] - 1
    text_ids = words.texts[first_words]
    span_scores = np.add.reduceat(scores, first_words, dtype=np.float64)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True, initial=-np.inf))
    span_probs = odds[np.arange(len(first_words)), language_ids] / odds.sum(axis=1)
    span_letter_counts = np.add.reduceat(words.ends - words.starts, first_words)

    # Column 0 is UNDETERMINED, which argmax selects only for texts with no spans.
    labels = pa.array([UNDETERMINED, *profiles.languages])
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(labels)))
    np.add.at(letter_counts, (text_ids, language_ids + 1), span_letter_counts)
    np.add.at(
        weighted_counts, (text_ids, language_ids + 1), span_letter_counts * span_probs
    )
    predictions = letter_counts.argmax(axis=1)
    confidences = weighted_counts[np.arange(len(texts)), predictions] / np.maximum(
        letter_counts.sum(axis=1), 1
    )
    span_columns = [
        words.starts[first_words],
        words.ends[last_words],
        labels.take(language_ids + 1),
    ]
    spans = pa.StructArray.from_arrays(span_columns, ["start", "end", "lang"])
    spans = pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(len(texts) + 1)).astype(np.int32), spans
    )
    return pa.StructArray.from_arrays(
        [spans, labels.take(predictions), confidences], ["spans", "lang", "score"]
    )
