"""Line deduplication using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local minimum. Boundaries depend only
on nearby lines, so a repeated block is chunked the same way wherever it appears. Minima are never adjacent, so every
chunk has at least two lines, and a common single line is never removed on its own.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadflow.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    key_columns,
    let,
    index_array,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)

# Matches a line break before a non-blank line. Splitting here keeps blank lines attached to the preceding line.
_LINE_BREAK_PATTERN = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\x20\x09-\x0D])"


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, max_lines: int = 16
) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence by id, then position.

    ``text`` is rewritten, and ``n_lines`` and ``n_removed_lines`` count non-blank lines. A text with no chunks removed
    is unchanged byte for byte, and one with all chunks removed becomes empty. Null and empty texts, and others with
    fewer than two lines, have no chunks and are unchanged. Null ids sort last, and ties on id are broken by text
    hash. Rows with the same id and text are one document, so they get the same result. Texts are never truncated.
    Empty input gives empty output. Other columns are preserved unless an output column has the same name.

    Chunks are grouped by both hash and content, so hash collisions cannot remove text. Map-side aggregation reduces
    each chunk to one row per task, so frequent chunks don't cause skew.
    """
    chunks = line_chunks(docs, window, max_lines)
    first_occurrences = chunks.groupBy(xxhash64("chunk"), "chunk").agg(
        F.min(struct(*DOC_KEY, "position", "lines")).alias("first")
    )
    sorted_chunks = sort_array(collect_list(struct("position", "chunk")))
    deduplicated_texts = (
        first_occurrences.select("first.*", "chunk")
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(
            array_join(sorted_chunks.chunk, "\n").alias("remains"),
            F.sum("lines").alias("lines_left"),
        )
    )
    n_lines = let(
        split(text_or_empty(), _LINE_BREAK_PATTERN),
        lambda lines: size(lines) - _leading_blank_flag(lines),
    )
    has_chunks = col("n_lines") >= 2
    # Clear texts that will be rebuilt from their chunks to avoid shuffling them again in the join.
    pruned_row = col("row").withField(
        "text", when(has_chunks, "").otherwise(col("row.text"))
    )
    rows = wrap_rows(
        docs, *key_columns(), n_lines.cast("long").alias("n_lines")
    ).withColumn("row", pruned_row)
    return unwrap_rows(
        rows.join(deduplicated_texts, DOC_KEY, "left"),
        text=coalesce("remains", "row.text"),
        n_lines=col("n_lines"),
        n_removed_lines=when(
            has_chunks, col("n_lines") - coalesce("lines_left", lit(0))
        ).otherwise(0),
    )


def line_chunks(docs: DataFrame, window: int = 2, max_lines: int = 16) -> DataFrame:
    """Split texts of two or more lines into rows of document key, ``position``, ``chunk`` and line count (``lines``).

    The rolling hash spans ``window`` lines. Where it has no minimum, as in a run of identical lines, a boundary is
    forced after ``max_lines`` lines if at least two remain. Joining a text's chunks with line breaks restores it.
    """
    if not 1 <= window < 64 or max_lines < 3:
        raise ValueError(
            "The window must span 1 to 63 lines, and max_lines must be at least 3."
        )
    chunks = let(
        split(text_or_empty(), _LINE_BREAK_PATTERN),
        lambda lines: _chunk_lines(lines, window, max_lines),
    )
    return docs.select(*key_columns(), "text").select(*DOC_KEY, inline(chunks))


def _chunk_lines(lines: Column, window: int, max_lines: int) -> Column:
    n_lines = size(lines)

    def get_ends(starts: Column) -> Column:
        return array_append(F.slice(starts, 2, n_lines), n_lines)

    def build_chunks(leading_blank: Column) -> Column:
        def find_content_defined_starts(hashes: Column) -> Column:
            def is_chunk_start(i: Column) -> Column:
                is_minimum = (get(hashes, i - 1) < get(hashes, i - 2)) & (
                    get(hashes, i - 1) <= hashes[i]
                )
                return (i == 0) | (
                    i.between(2 + leading_blank, n_lines - 2) & is_minimum
                )

            return F.filter(index_array(n_lines), is_chunk_start)

        def add_forced_starts(starts: Column) -> Column:
            step = lit(max_lines)
            return flatten(
                zip_with(
                    starts,
                    get_ends(starts),
                    lambda start, end: sequence(start, end - 2, step),
                )
            )

        def build_chunk(start: Column, end: Column) -> Column:
            return struct(
                start.alias("position"),
                array_join(F.slice(lines, start + 1, end - start), "\n").alias("chunk"),
                (end - greatest(start, leading_blank)).alias("lines"),
            )

        all_starts = let(
            let(_rolling_hashes(lines, window), find_content_defined_starts),
            add_forced_starts,
        )
        return when(
            n_lines - leading_blank >= 2,
            let(
                all_starts,
                lambda starts: zip_with(starts, get_ends(starts), build_chunk),
            ),
        )

    return let(_leading_blank_flag(lines), build_chunks)


def _rolling_hashes(lines: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash (buzhash): XOR the last ``window`` line hashes, each rotated by its lag."""

    def rotate_left(value: Column, bits: int) -> Column:
        return (
            shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
            if bits
            else value
        )

    def hash_windows(hashes: Column) -> Column:
        def hash_window(end: Column) -> Column:
            terms = (
                rotate_left(coalesce(get(hashes, end - lag), lit(0)), lag)
                for lag in range(window)
            )
            return reduce(lambda left, right: left.bitwiseXOR(right), terms)

        return transform(index_array(size(hashes)), hash_window)

    return let(transform(lines, lambda line: xxhash64(line)), hash_windows)


def _leading_blank_flag(lines: Column) -> Column:
    """Return 1 if the text starts with blank lines, which have no preceding line to attach to, and 0 otherwise."""
    return (~lines[0].rlike(WORD_PATTERN)).cast("int")
