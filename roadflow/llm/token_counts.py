"""Incremental token counts that are updated after edits without re-encoding the whole document.

Each text is split into short segments at pre-token boundaries. A segment tree stores the character and token counts
of each subtree, so the root holds the document totals. The tree is a regular column that can be stored with the
corpus. An edit locates the affected segments, re-encodes only those and updates their ancestors' sums.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from roadflow.functions.evaluation import with_columns_evaluated_once
from roadflow.llm.bpe import (
    Tokenizer,
    broadcast_ranks,
    split_at_token_boundaries,
    tokenizer_of,
)
from roadflow.llm.corpus import text_or_empty, unwrap_rows, wrap_rows
from roadflow.llm.runtime import make_arrow_udf

SEGMENT_CHARS = 256

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_ARROW_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_ARROW_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "tree": _ARROW_TREE_TYPE, "reencoded": pa.int64()}
)


def count_tokens(
    docs: DataFrame, rank_path: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` required by ``apply_edits``, without a shuffle.

    Null and empty texts have zero tokens. Texts are never truncated, and duplicate rows get the same count. Empty
    input returns an empty result, and other columns are preserved unless an output column has the same name.
    """
    ranks = broadcast_ranks(docs.sparkSession, rank_path)

    def build_trees(texts: pa.Array) -> pa.Array:
        tokenizer = tokenizer_of(ranks.value)
        trees = (
            SegmentTree.over(_measure_segments(tokenizer, text, segment_chars))
            for text in texts.to_pylist()
        )
        return pa.array(map(vars, trees), _ARROW_TREE_TYPE)

    tree = make_arrow_udf(docs.sparkSession, build_trees, _TREE_SCHEMA)("text")
    docs_with_trees = with_columns_evaluated_once(
        wrap_rows(docs, text_or_empty().alias("text")), {"tree": tree}
    )
    return unwrap_rows(
        docs_with_trees,
        token_tree=col("tree"),
        n_tokens=col("tree.tokens")[SegmentTree.ROOT].cast("long"),
    )


def with_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add ``edits`` from a log of ``doc_id``, ``sequence``, ``start``, ``length`` and ``replacement``.

    Edits are sorted by sequence number, with ties broken by the other columns. Edits for unknown or null ids are ignored.
    """
    edits = sort_array(
        collect_list(struct("sequence", "start", "length", "replacement"))
    )
    edits_by_doc = edit_log.groupBy("doc_id").agg(edits.alias("edits"))
    return unwrap_rows(
        wrap_rows(docs, col("doc_id")).join(edits_by_doc, "doc_id", "left"),
        edits=col("edits"),
    )


def apply_edits(
    docs: DataFrame, rank_path: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Apply each row's ``edits`` to ``text``, ``token_tree`` and ``n_tokens``, and add ``n_reencoded_chars``.

    An edit replaces ``length`` code points at ``start`` with ``replacement``. Offsets are zero-based and refer to the
    text after all earlier edits. Ranges are clamped to the text. A null start defaults to the end of the text, a null
    length to zero and a null replacement to an empty string. Null edits are no-ops, and null text is treated as empty.
    """
    ranks = broadcast_ranks(docs.sparkSession, rank_path)

    def edit_text(
        tokenizer: Tokenizer, text: str, tree_fields: dict, edits: list[dict] | None
    ) -> dict:
        tree = SegmentTree(**tree_fields)
        total_reencoded = 0
        for edit in filter(None, edits or []):
            start = len(text) if edit["start"] is None else edit["start"]
            start, end = (
                min(max(offset, 0), len(text))
                for offset in (start, start + max(edit["length"] or 0, 0))
            )
            text, n_reencoded = _apply_edit(
                tokenizer,
                tree,
                text,
                start,
                end,
                edit["replacement"] or "",
                segment_chars,
            )
            total_reencoded += n_reencoded
        return {"text": text, "tree": vars(tree), "reencoded": total_reencoded}

    def edit_batch(*columns: pa.Array) -> pa.Array:
        tokenizer = tokenizer_of(ranks.value)
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array(
            (edit_text(tokenizer, *row) for row in rows), _ARROW_EDIT_RESULT_TYPE
        )

    edit_udf = make_arrow_udf(
        docs.sparkSession,
        edit_batch,
        f"struct<text: string, tree: {_TREE_SCHEMA}, reencoded: long>",
    )
    edited = col("edited")
    return unwrap_rows(
        wrap_rows(
            docs, edit_udf(text_or_empty(), "token_tree", "edits").alias("edited")
        ),
        text=edited.text,
        token_tree=edited.tree,
        n_tokens=edited.tree.tokens[SegmentTree.ROOT].cast("long"),
        n_reencoded_chars=edited.reencoded,
    )


class SegmentTree:
    """Array-backed tree of character and token sums. Node i has children 2i and 2i + 1; unused leaves are zero."""

    ROOT = 1

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, segments: list[tuple[int, int]]) -> "SegmentTree":
        """Build a tree whose leaves hold the given (character count, token count) pairs."""
        n_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        tree = cls([0] * 2 * n_leaves, [0] * 2 * n_leaves)
        tree.replace(n_leaves, 2 * n_leaves - 1, segments)
        return tree

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``offset``, which is clamped to the text."""
        offset = max(min(offset, self.chars[self.ROOT] - 1), 0)
        node, start = self.ROOT, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, first: int, last: int, segments: list[tuple[int, int]]) -> None:
        """Replace leaves ``first`` through ``last`` with ``segments``, rebuilding the tree if they don't fit."""
        n_unused = last - first + 1 - len(segments)
        if n_unused < 0:
            nodes = list(zip(self.chars, self.tokens, strict=True))
            leaves = [*nodes[len(nodes) // 2 : first], *segments, *nodes[last + 1 :]]
            rebuilt = self.over([leaf for leaf in leaves if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for leaf, (chars, tokens) in enumerate(segments + [(0, 0)] * n_unused, first):
            self.chars[leaf], self.tokens[leaf] = chars, tokens
        while first > self.ROOT:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def _apply_edit(
    tokenizer: Tokenizer,
    tree: SegmentTree,
    text: str,
    start: int,
    end: int,
    replacement: str,
    segment_chars: int,
) -> tuple[str, int]:
    """Update the tree in place for one edit, and return the new text and the number of re-encoded characters.

    Whether a segment boundary is safe depends on the two adjacent characters. The re-encoded region therefore
    includes the character on each side of the edit, which keeps the region's outer boundaries safe.
    """
    first_leaf, region_start = tree.locate(start - 1)
    last_leaf, last_leaf_start = tree.locate(end)
    region = (
        text[region_start:start]
        + replacement
        + text[end : last_leaf_start + tree.chars[last_leaf]]
    )
    chars_per_leaf = len(region) // (last_leaf - first_leaf + 1) + 1
    target_chars = (
        max(chars_per_leaf, segment_chars)
        if chars_per_leaf <= 2 * segment_chars
        else segment_chars
    )
    tree.replace(
        first_leaf, last_leaf, _measure_segments(tokenizer, region, target_chars)
    )
    return text[:start] + replacement + text[end:], len(region)


def _measure_segments(
    tokenizer: Tokenizer, text: str, segment_chars: int
) -> list[tuple[int, int]]:
    return [
        (len(segment), len(tokenizer.encode_part(segment)))
        for segment in split_at_token_boundaries(text, segment_chars)
    ]
