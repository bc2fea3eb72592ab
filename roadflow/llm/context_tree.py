"""A probabilistic suffix tree and the per-task shards of its next-token counts.

Each node is a context: the last few tokens of a text. Its parent is the context without its oldest token, and the
root is the empty context. Words and contexts are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from roadflow.llm.packing import HASH, SMALL, PackLayout
from roadflow.llm.runtime import run_start_mask
from roadflow.llm.word_hashes import hash_words

ROOT, ROOT_KEY = 0, 1
# End-of-text token, also the context of a text's first word. Hashes the empty string, which is never a word.
END_TOKEN = np.uint64(xxh3_64_intdigest(b"")).view(np.int64)
# An odd multiplier, from Knuth's 64-bit linear congruential generator.
_HASH_MULTIPLIER = 6364136223846793005
# ``sizes`` holds the number of (node, count) entries per token. Each token's root entry comes first.
_COUNT_SHARD_LAYOUT = PackLayout(tokens=HASH, sizes=SMALL, nodes=SMALL, counts=SMALL)


@dataclass(frozen=True)
class Tokens:
    """Concatenated token hashes for a batch of texts, with the token count of each text."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize UTF-8 texts into words, lowercasing ASCII letters and appending ``END_TOKEN`` to each text."""
        hashes, n_words = hash_words(texts)
        return cls(np.insert(hashes, n_words.cumsum(), END_TOKEN), n_words + 1)

    def before(self, positions: np.ndarray, distance: int | np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions - distance``. The first text wraps to the last text's ``END_TOKEN``."""
        return self.hashes.take(positions - distance, mode="wrap")


@dataclass(frozen=True)
class ContextTree:
    """A suffix tree stored as parallel arrays, with nodes ordered by depth.

    A token's probability at a node is (count + strength * parent probability) / (total + strength). An infinite
    smoothing strength marks a pruned node, which backs off entirely to its parent.
    """

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray
    strengths: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, parent_keys: np.ndarray, depths: np.ndarray
    ) -> "ContextTree":
        """Build a tree from the root and the contexts whose suffixes are all present. All nodes start out pruned."""
        while not (has_parent := np.isin(parent_keys, np.append(ROOT_KEY, keys))).all():
            keys = keys[has_parent]
            parent_keys = parent_keys[has_parent]
            depths = depths[has_parent]
        keys = np.append(ROOT_KEY, keys)
        parents = np.append(ROOT, pd.Index(keys).get_indexer(parent_keys))
        return cls(
            keys,
            parents,
            np.append(0, depths),
            np.zeros(len(keys), np.int64),
            np.full(len(keys), np.inf),
        )

    def longest_contexts(self, tokens: Tokens) -> np.ndarray:
        """Return, for each token, the deepest node that matches a suffix of the preceding tokens."""
        nodes = np.full(len(tokens.hashes), ROOT)
        positions = np.arange(len(tokens.hashes))
        keys = self.keys[:1]
        for depth in range(1, self.depths[-1] + 1):
            keys = child_keys(keys, tokens.before(positions, depth))
            child_nodes = self._index.get_indexer(keys)
            matched = np.flatnonzero(child_nodes >= 0)
            positions = positions[matched]
            keys = keys[matched]
            nodes[positions] = child_nodes[matched]
        return nodes

    @cached_property
    def states(self) -> np.ndarray:
        """The state of each node: its longest unpruned suffix, or the root if there is none."""
        states = np.arange(len(self.keys))
        for level in self.levels():
            pruned = level[np.isinf(self.strengths[level])]
            states[pruned] = states[self.parents[pruned]]
        return states

    def states_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up node states by context key."""
        return self.states[self._index.get_indexer(keys)]

    def levels(self) -> list[np.ndarray]:
        """Return the node indices grouped by depth, starting at depth 1."""
        return [
            np.flatnonzero(self.depths == depth)
            for depth in range(1, self.depths[-1] + 1)
        ]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


class CountShard:
    """Next-token counts per node for one partition of the vocabulary."""

    def __init__(self, tree: ContextTree, packed: bytes | None):
        self._tree = tree
        self.tokens, sizes, self._nodes, self._counts = _COUNT_SHARD_LAYOUT.unpack(
            [packed] if packed else []
        )
        self.root_counts = self._counts[sizes.cumsum() - sizes]
        self._vocabulary = pd.Index(self.tokens)
        self._token_numbers = np.repeat(np.arange(len(sizes)), sizes)

    @staticmethod
    def rolled_up(
        tree: ContextTree, tokens: np.ndarray, nodes: np.ndarray, counts: np.ndarray
    ) -> tuple[bytes, int]:
        """Roll up longest-context counts to all ancestors, and return the packed shard and its vocabulary size."""
        token_ids, vocabulary = pd.factorize(tokens, sort=True)
        levels = []
        while len(nodes):
            levels.append((token_ids, nodes, counts))
            non_root = np.flatnonzero(nodes != ROOT)
            token_ids = token_ids[non_root]
            nodes = tree.parents[nodes[non_root]]
            counts = counts[non_root]
        token_ids, nodes, counts = aggregate_cell_counts(
            *map(np.concatenate, zip(*levels, strict=True))
        )
        return _COUNT_SHARD_LAYOUT.pack(
            vocabulary, np.bincount(token_ids), nodes, counts
        ), len(vocabulary)

    def totals(self) -> np.ndarray:
        """Sum this shard's next-token counts per node."""
        return np.bincount(self._nodes, self._counts, len(self._tree.keys)).astype(
            np.int64
        )

    def predict(
        self, tokens: np.ndarray, states: np.ndarray, root_total: int, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return training counts, and token probabilities in ``states`` with ``left_out`` occurrences held out."""
        token_ids = self._vocabulary.get_indexer(tokens)
        counts = np.append(self.root_counts, 0)[token_ids]
        return counts, self._smoothed(
            token_ids,
            states,
            (counts + (1 - left_out)) / (root_total - left_out),
            left_out,
        )

    def lifts(self, depth: int, strengths: np.ndarray, root_total: int) -> np.ndarray:
        """Compute this shard's contribution to ``sum_log_lifts`` for the nodes at ``depth``."""
        tree = self._tree
        cell_indices = np.flatnonzero(
            (self._counts > 1) & (tree.depths == depth)[self._nodes]
        )
        token_ids = self._token_numbers[cell_indices]
        nodes = self._nodes[cell_indices]
        root_probs = self.root_counts[token_ids] / (root_total - 1)
        parent_probs = self._smoothed(
            token_ids, tree.states[tree.parents[nodes]], root_probs, 1
        )
        return sum_log_lifts(
            nodes, self._counts[cell_indices], parent_probs, strengths, len(tree.keys)
        )

    def _smoothed(
        self,
        token_ids: np.ndarray,
        states: np.ndarray,
        probs: np.ndarray,
        left_out: int,
    ) -> np.ndarray:
        """Update ``probs`` in place from root probabilities to the smoothed probabilities in ``states``."""
        tree = self._tree
        non_root = np.flatnonzero(states != ROOT)
        if len(non_root):
            token_ids = token_ids[non_root]
            nodes = states[non_root]
            parent_probs = self._smoothed(
                token_ids, tree.states[tree.parents[nodes]], probs[non_root], left_out
            )
            (cells, counts), strengths = self._cells, tree.strengths[nodes]
            adjusted_counts = (
                counts[cells.get_indexer(token_ids * len(tree.keys) + nodes)] - left_out
            )
            probs[non_root] = (adjusted_counts + strengths * parent_probs) / (
                tree.totals[nodes] - left_out + strengths
            )
        return probs

    @cached_property
    def _cells(self) -> tuple[pd.Index, np.ndarray]:
        """An index of (token, node) pairs and their counts, with a trailing zero count for lookup misses."""
        return pd.Index(
            self._token_numbers * len(self._tree.keys) + self._nodes
        ), np.append(self._counts, 0)


def sum_log_lifts(
    nodes: np.ndarray,
    counts: np.ndarray,
    parent_probs: np.ndarray,
    strengths: np.ndarray,
    n_nodes: int,
) -> np.ndarray:
    """Sum repeated next tokens' contributions to ln(node probability / parent probability), per strength and node.

    Uses leave-one-out estimates, since a rare context would otherwise appear to diverge just because its sample is
    small. A next token observed only once therefore contributes nothing.
    """
    lift = (counts - 1) / parent_probs
    return np.array(
        [
            np.bincount(nodes, counts * np.log1p(lift / strength), n_nodes)
            for strength in strengths
        ],
        float,
    )


def compute_divergences(
    log_lifts: np.ndarray, totals: np.ndarray, strengths: np.ndarray
) -> np.ndarray:
    """Compute the total ln(node probability / parent probability) per strength and node from ``sum_log_lifts``."""
    return log_lifts - totals * np.log1p((totals - 1) / strengths[:, None])


def child_keys(parent_keys: np.ndarray, oldest_tokens: np.ndarray) -> np.ndarray:
    """Return the keys of the contexts formed by prepending one earlier token."""
    return parent_keys * _HASH_MULTIPLIER + oldest_tokens


def aggregate_cell_counts(
    token_ids: np.ndarray, nodes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum counts by (token id, node), and return the distinct pairs in ascending order with their totals."""
    node_bits = int(nodes.max()).bit_length()
    cells, order = sort_with_indices(token_ids << node_bits | nodes)
    group_starts = np.flatnonzero(run_start_mask(cells))
    cells = cells[group_starts]
    return (
        cells >> node_bits,
        cells & 2**node_bits - 1,
        np.add.reduceat(counts[order], group_starts),
    )


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 64-bit integers in ascending order, and return the sorted values and their original indices.

    NumPy's ``sort`` is several times faster than ``argsort``, so the indices are packed into the low bits. If that
    overwrites value bits, a second sort fixes the few elements left out of order.
    """
    index_bits = len(values).bit_length()
    spare_bits = min(
        index_bits,
        63 - max(int(values.max(initial=0)), ~int(values.min(initial=0))).bit_length(),
    )
    packed = values << spare_bits & -(2**index_bits)
    packed |= np.arange(len(values))
    packed.sort()
    order = packed & 2**index_bits - 1
    sorted_values = packed >> index_bits if spare_bits == index_bits else values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        order = order[np.argsort(sorted_values, kind="stable")]
        sorted_values = values[order]
    return sorted_values, order
