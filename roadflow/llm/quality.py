"""Document quality rules: a table of thresholds, compiled into a single projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from roadflow.functions.evaluation import with_columns_evaluated_once
from roadflow.llm.corpus import WORD_PATTERN, let, text_or_empty, unwrap_rows, wrap_rows

# The most common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by are this at from have not
    de la le et les en des un du une que est pour par dans avec qui pas sur au il ne
    der die und in den von zu das sich mit des auf für ist im nicht dem ein eine als
    de la que el en y los las se del un por con no una su para es al lo
""".split()
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
# Matches the bulk of a typical text, but no symbols, capitals or digits.
# The letters are enumerated because Java matches them faster than a character range.
_PLAIN_RUN_PATTERN = f"[{ascii_lowercase} ,.]+"
# Number of low bits in a window's hash replaced by its start index, so that both sort as a single integer.
_START_BITS = 31

# Ratios available to rules, each mapped to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "digit_ratio": ("n_digits", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "doubled_word_ratio": ("n_doubled_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = sorted({count for pair in RATIOS.values() for count in pair})


@dataclass(frozen=True)
class QualityRule:
    """Inclusive lower and upper bounds for one metric in ``COUNTS`` or ``RATIOS``."""

    measure: str
    least: float = 0.0
    most: float = float("inf")

    def __post_init__(self):
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"{self.measure} is none of {', '.join([*COUNTS, *RATIOS])}."
            )

    def is_broken_by(self, counts: Column) -> Column:
        """Return whether the counts violate this rule. A ratio with a zero denominator is treated as zero."""
        if self.measure in RATIOS:
            numerator, denominator = RATIOS[self.measure]
            value = coalesce(
                try_divide(counts[numerator], counts[denominator]), lit(0.0)
            )
        else:
            value = counts[self.measure]
        return ~value.between(self.least, self.most)


PROSE_RULES = (
    QualityRule("n_words", least=20),
    QualityRule("mean_word_length", least=3, most=10),
    QualityRule("symbol_ratio", most=0.1),
    QualityRule("capital_ratio", most=0.5),
    QualityRule("digit_ratio", most=0.4),
    QualityRule("stop_word_ratio", least=0.02),
    QualityRule("repeat_word_ratio", most=0.3),
    QualityRule("doubled_word_ratio", most=0.3),
    QualityRule("dup_line_ratio", most=0.4),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add ``COUNTS``, ``broken_rules`` (the out-of-range metrics) and ``kept``, without a shuffle or Python UDF.

    Only lines containing a word are counted. ``n_repeat_words`` counts the words covered by windows of
    ``REPEAT_WINDOW`` words that occur at least twice in the text, and ``n_doubled_words`` counts words equal to the
    previous word. Stop words match in lower, title and upper case. Null text is treated as empty: all counts are zero.

    Each row is evaluated independently and without truncation, so duplicate rows get the same result. The cost is
    O(n log n) in the number of words per text. Empty input gives empty output. Other columns are preserved unless an
    output column has the same name.
    """
    counts = col("counts")
    counts_df = with_columns_evaluated_once(
        wrap_rows(docs, text_or_empty().alias("text")), {"counts": _counts(stop_words)}
    )
    rule_checks = array(
        *(when(rule.is_broken_by(counts), rule.measure) for rule in rules)
    )
    violations = array_compact(rule_checks.cast("array<string>"))
    count_columns = {name: counts[name].cast("long") for name in COUNTS}
    return unwrap_rows(
        counts_df, **count_columns, broken_rules=violations, kept=size(violations) == 0
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged."""
    return unwrap_rows(
        assess_quality(wrap_rows(docs, col("text")), rules, stop_words).filter("kept")
    )


def _counts(stop_words: Sequence[str]) -> Column:
    text = col("text")
    stop_word_forms = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )

    def build_counts(words: Column, lines: Column, non_plain: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(non_plain, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(non_plain, lit(r"\p{Lu}")),
            "n_digits": regexp_count(non_plain, lit("[0-9]")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(*(column.alias(name) for name, column in metrics.items()))

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    non_plain = regexp_replace(text, _PLAIN_RUN_PATTERN, "")
    return let(
        all_words,
        lambda words: let(
            all_lines, lambda lines: let(non_plain, partial(build_counts, words, lines))
        ),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(
        _ELLIPSIS_LINE_PATTERN
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by combining the hashes of single words, then of pairs, and so on."""

    def extend_hashes(step: int, hashes: Column) -> Column:
        right_hashes = F.slice(hashes, step + 1, size(hashes))
        return zip_with(
            hashes,
            right_hashes,
            lambda left, right: shiftleft(left, step).bitwiseXOR(right),
        )

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes, width = let(hashes, partial(extend_hashes, step)), width + step
    return F.slice(hashes, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Most window hashes are unique within a text, so words are compared only for windows with matching hashes.
    """

    def pack_sort_key(window_hash: Column, start: Column) -> Column:
        return window_hash.bitwiseAND(-(2**_START_BITS)).bitwiseOR(start)

    def unpack_window(key: Column) -> Column:
        start = key.bitwiseAND(2**_START_BITS - 1).cast("int")
        text = array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return struct(
            shiftright(key, _START_BITS).alias("hash"),
            text.alias("text"),
            start.alias("start"),
        )

    def find_candidate_windows(keys: Column) -> Column:
        def has_duplicate_hash(key: Column, i: Column) -> Column:
            prev_diff, next_diff = (
                shiftright(key.bitwiseXOR(get(keys, i + step)), _START_BITS)
                for step in (-1, 1)
            )
            return (prev_diff == 0) | (next_diff == 0)

        return sort_array(transform(F.filter(keys, has_duplicate_hash), unpack_window))

    def find_repeat_starts(windows: Column) -> Column:
        def matches_neighbour(window: Column, i: Column) -> Column:
            return (window.text == get(windows, i - 1).text) | (
                window.text == get(windows, i + 1).text
            )

        return sort_array(F.filter(windows, matches_neighbour).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: F.least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        candidates = let(
            sort_array(transform(hashes, pack_sort_key)), find_candidate_windows
        )
        may_repeat = size(array_distinct(hashes)) < size(hashes)
        return when(
            may_repeat, let(let(candidates, find_repeat_starts), count_covered_words)
        ).otherwise(0)

    return let(_window_hashes(words), count_from_hashes)
