"""Sharded counting, pruning and scoring of the probabilistic suffix tree contexts that are too numerous to broadcast.

A branch is a context just outside the broadcast tree, plus all longer contexts that have it as a suffix. Frequent
contexts are broadcast, so a branch has few occurrences and one task can count and evaluate a shard of whole branches.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from roadflow.llm.context_tree import (
    END_TOKEN,
    ROOT_KEY,
    ContextTree,
    Tokens,
    child_keys,
    compute_divergences,
    sort_with_indices,
    sum_log_lifts,
)
from roadflow.llm.packing import HASH, REAL, SMALL, PackLayout, partition_by_hash
from roadflow.llm.runtime import run_start_mask

_WORD_COLUMNS = {"codes": SMALL, "uncoded": HASH}
# ``sizes`` gives the number of counts and successors per context. A successor is an index into the pack's vocabulary.
_CELL_COLUMNS = {"sizes": SMALL, "counts": SMALL, "successors": SMALL, **_WORD_COLUMNS}
_OCCURRENCES_LAYOUT = PackLayout(documents=SMALL, depths=SMALL, **_WORD_COLUMNS)
_CANDIDATES_LAYOUT = PackLayout(keys=HASH, depths=SMALL, parents=SMALL, **_CELL_COLUMNS)
# Shuffled on every scoring pass. Keys are sorted within each depth, so their high bytes compress if stored separately.
_BRANCH_SHARD_LAYOUT = PackLayout(
    keys=SMALL, strengths=REAL, choices=SMALL, **_CELL_COLUMNS
)


@dataclass(frozen=True)
class Codebook:
    """Dictionary encoding of common words to reduce shuffle size. Other words get code 0 and are sent as hashes."""

    words: np.ndarray

    def encode(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code of each word, and the hashes of the words missing from the codebook."""
        codes = self._index.get_indexer(hashes).astype(np.int32) + 1
        return codes, hashes[codes == 0]

    def decode(self, codes: np.ndarray, uncoded: np.ndarray) -> np.ndarray:
        """Restore the original word hashes from the output of ``encode``."""
        hashes = self._by_code.take(codes)
        hashes[np.flatnonzero(codes == 0)] = uncoded
        return hashes

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    @cached_property
    def _by_code(self) -> np.ndarray:
        return np.append(0, self.words)


@dataclass(frozen=True)
class Occurrences:
    """Tokens with their contexts. Row d of ``words`` holds the word d positions before each token."""

    documents: np.ndarray
    broadcast_depths: np.ndarray
    words: np.ndarray

    def contexts(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, for each depth, a mask of the tokens with a rare context, the context keys and the parent keys."""
        keys = np.full(len(self.words[0]), ROOT_KEY)
        has_context = np.ones(len(self.words[0]), bool)
        for depth, context_words in enumerate(self.words[1:], 1):
            parent_keys = keys
            keys = child_keys(keys, context_words)
            yield has_context & (self.broadcast_depths < depth), keys, parent_keys
            has_context &= context_words != END_TOKEN

    def broadcast_keys(self) -> np.ndarray:
        """Return the key of each token's longest context in the broadcast tree."""
        keys = np.full(len(self.words[0]), ROOT_KEY)
        for depth, context_words in enumerate(self.words[1:], 1):
            idx = np.flatnonzero(self.broadcast_depths >= depth)
            keys[idx] = child_keys(keys[idx], context_words[idx])
        return keys


@dataclass(frozen=True)
class BranchRouter:
    """Routes each token and its preceding words to the shard that holds its branch."""

    tree: ContextTree
    codebook: Codebook
    max_depth: int
    n_shards: int

    def send(
        self, tokens: Tokens, doc_indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, list[bytes]]:
        """Partition tokens by branch and return the shard ids with the packed occurrences for each shard.

        If ``doc_indices`` is given, each token is tagged with its document's index, and tokens without a branch are
        distributed across the shards instead of being dropped.
        """
        nodes = self.tree.longest_contexts(tokens)
        idx = np.arange(len(tokens.hashes))
        depths = self.tree.depths.astype(np.min_scalar_type(self.max_depth + 1))[nodes]
        has_branch = (depths < self.max_depth) & (
            (depths == 0) | (tokens.before(idx, depths) != END_TOKEN)
        )
        branch_keys = child_keys(self.tree.keys[nodes], tokens.before(idx, depths + 1))
        if doc_indices is None:
            idx = np.flatnonzero(has_branch)
            shards, order, bounds = partition_by_hash(branch_keys[idx], self.n_shards)
            idx, token_docs, doc_bounds = idx[order], idx[:0], np.zeros_like(bounds)
        else:
            no_branch_idx = np.flatnonzero(~has_branch)
            branch_keys[no_branch_idx] = child_keys(
                no_branch_idx, branch_keys[no_branch_idx]
            )
            shards, idx, bounds = partition_by_hash(branch_keys, self.n_shards)
            token_docs = np.repeat(doc_indices, tokens.lengths)[idx]
            doc_bounds = bounds

        width = self.max_depth + 1
        words = np.append(np.full(self.max_depth, END_TOKEN), tokens.hashes)
        codes, _ = self.codebook.encode(words)
        windows = np.ndarray(
            len(tokens.hashes),
            f"V{width * codes.itemsize}",
            codes,
            strides=codes.itemsize,
        )
        codes = windows[idx].view(codes.dtype)
        uncoded_idx = np.flatnonzero(codes == 0)
        rows = uncoded_idx // width
        columns = (
            token_docs,
            depths[idx],
            codes,
            words[idx[rows] + uncoded_idx - rows * width],
        )
        column_bounds = np.array(
            [doc_bounds, bounds, bounds * width, np.searchsorted(rows, bounds)]
        )
        return shards, _OCCURRENCES_LAYOUT.pack_parts(columns, column_bounds)

    def receive(self, packs: list[bytes]) -> Occurrences:
        """Deserialize the packs and concatenate their occurrences."""
        doc_indices, depths, *coded = _OCCURRENCES_LAYOUT.unpack(packs)
        return Occurrences(
            doc_indices,
            depths,
            self.codebook.decode(*coded).reshape(-1, self.max_depth + 1).T[::-1],
        )


def count_branches(
    router: BranchRouter, packs: list[bytes]
) -> tuple[bytes, np.ndarray]:
    """Count a shard's contexts and return the packed candidates and their prediction requests to the broadcast tree.

    The requests array has three rows: cell index, token and tree state.

    A cell is a (context, next token) pair. Under leave-one-out, a cell that occurs once is unseen in its context, so a
    context without a repeated cell has no gain, and neither do its extensions. All other contexts are candidates.
    Repeated cells are indexed in depth order. Each stores its parent cell's index plus one, or 0 if the parent is in
    the broadcast tree.
    """
    batch = router.receive(packs)
    token_ids, vocabulary = pd.factorize(batch.words[0])
    token_bits = len(vocabulary).bit_length()
    is_active = np.ones(len(token_ids), bool)
    parent_cells = np.zeros(len(token_ids), np.int32)
    levels, requests, n_repeated = [], [], 0
    for depth, (is_rare, keys, parent_keys) in enumerate(batch.contexts(), 1):
        idx = np.flatnonzero(is_rare & is_active)
        sorted_keys, order = sort_with_indices(keys[idx])
        is_new_key = run_start_mask(sorted_keys)
        non_singletons = np.flatnonzero(~(is_new_key & np.roll(is_new_key, -1)))
        idx = idx[order[non_singletons]]
        cells, order = sort_with_indices(
            is_new_key[non_singletons].cumsum() - 1 << token_bits | token_ids[idx]
        )
        run_starts = np.flatnonzero(run_start_mask(cells))
        idx, cells, counts = (
            idx[order],
            cells[run_starts],
            np.diff(run_starts, append=len(idx)),
        )
        nodes = cells >> token_bits
        repeated = np.flatnonzero(counts > 1)
        sizes = np.bincount(nodes)
        example_idx = idx[run_starts[repeated]]
        is_candidate = np.bincount(nodes[repeated], minlength=len(sizes)) > 0
        cell_mask = is_candidate[nodes]
        parents = parent_cells[example_idx]
        candidate_keys = keys[example_idx[run_start_mask(nodes[repeated])]]
        contexts = (
            candidate_keys,
            np.full(len(candidate_keys), depth),
            parents,
            sizes[is_candidate],
        )
        levels.append(
            (*contexts, counts[cell_mask], cells[cell_mask] & 2**token_bits - 1)
        )

        roots = np.flatnonzero(parents == 0)
        root_idx = example_idx[roots]
        requests.append(
            [
                n_repeated + roots,
                batch.words[0][root_idx],
                router.tree.states_of(parent_keys[root_idx]),
            ]
        )
        if depth < router.max_depth:
            is_active &= ~is_rare
            is_active[idx] = np.repeat(cell_mask, counts)
            parent_cells[idx] = np.repeat(
                n_repeated + (counts > 1).cumsum(dtype=np.int32), counts
            )
            n_repeated += len(repeated)
    columns = map(np.concatenate, zip(*levels, strict=True))
    return _CANDIDATES_LAYOUT.pack(
        *columns, *router.codebook.encode(vocabulary)
    ), np.hstack(requests)


def prune_branches(
    candidates: bytes,
    responses: list[np.ndarray],
    strengths: np.ndarray,
    should_keep: Callable,
) -> tuple[bytes, int]:
    """Return the packed candidates whose totals and gains satisfy ``should_keep``, and their count.

    ``responses`` holds the requested cell indices and the broadcast tree's leave-one-out (LOO) predictions for them.
    """
    keys, depths, parents, sizes, all_counts, successors, codes, uncoded = (
        _CANDIDATES_LAYOUT.unpack([candidates])
    )
    all_nodes = np.repeat(np.arange(len(sizes)), sizes)
    repeated = np.flatnonzero(all_counts > 1)
    totals = np.bincount(all_nodes, all_counts)
    best_strengths = np.full(len(sizes), np.inf)
    nodes = all_nodes[repeated]
    counts = all_counts[repeated]
    loo_probs = np.empty(len(nodes))
    loo_probs[responses[0]] = responses[1]
    for depth in np.unique(depths):
        level = np.flatnonzero(depths == depth)
        idx = np.flatnonzero(depths[nodes] == depth)
        child_idx = idx[parents[idx] > 0]
        loo_probs[child_idx] = loo_probs[parents[child_idx] - 1]
        lifts = sum_log_lifts(
            nodes[idx] - level[0], counts[idx], loo_probs[idx], strengths, len(level)
        )
        gains = compute_divergences(lifts, totals[level], strengths)
        best_strengths[level] = np.where(
            should_keep(totals[level], gains.max(axis=0)),
            strengths[gains.argmax(axis=0)],
            np.inf,
        )
        idx = idx[np.isfinite(best_strengths[nodes[idx]])]
        strength = best_strengths[nodes[idx]]
        loo_probs[idx] = (counts[idx] - 1 + strength * loo_probs[idx]) / (
            totals[nodes[idx]] - 1 + strength
        )

    retained = np.isfinite(best_strengths)
    cell_mask = retained[all_nodes]
    is_used = np.bincount(successors[cell_mask], minlength=len(codes)) > 0
    contexts = (
        keys[retained].view(np.uint64),
        *np.unique(best_strengths[retained], return_inverse=True),
        sizes[retained],
    )
    cells = all_counts[cell_mask], is_used.cumsum()[successors[cell_mask]] - 1
    return _BRANCH_SHARD_LAYOUT.pack(
        *contexts, *cells, codes[is_used], uncoded[is_used[codes == 0]]
    ), int(retained.sum())


class BranchShard:
    """The retained contexts of one shard of branches, with their next-token counts."""

    def __init__(self, codebook: Codebook, packed: bytes | None):
        columns = _BRANCH_SHARD_LAYOUT.unpack([packed] if packed else [])
        keys, strengths, strength_idx, sizes, counts, successors, *coded = columns
        self._strengths = strengths[strength_idx]
        self._totals = np.add.reduceat(counts, sizes.cumsum() - sizes)
        self._keys = pd.Index(keys)
        self._vocabulary = pd.Index(codebook.decode(*coded))
        # Cell keys are sorted in ascending order. The last is a sentinel for unseen cells.
        self._cells = np.append(
            self._cells_of(np.repeat(np.arange(len(sizes)), sizes), successors),
            2**63 - 1,
        )
        self._counts = np.append(counts, 0)

    def predict(self, batch: Occurrences) -> tuple[np.ndarray, np.ndarray]:
        """Return this shard's contribution to each token's probability, and the broadcast tree's backoff weight."""
        tokens = batch.words[0]
        probs = np.zeros(len(tokens))
        backoff_weights = np.ones(len(tokens))
        for is_rare, keys, _ in batch.contexts():
            idx = np.flatnonzero(is_rare)
            nodes = self._keys.get_indexer(keys[idx])
            matched = np.flatnonzero(nodes >= 0)
            token_ids = self._vocabulary.get_indexer(tokens[idx[matched]])
            cells, order = sort_with_indices(self._cells_of(nodes[matched], token_ids))
            matched = matched[order]
            cell_idx = np.searchsorted(self._cells, cells)
            idx, nodes = idx[matched], nodes[matched]
            strengths = self._strengths[nodes]
            denom = self._totals[nodes] + strengths
            probs[idx] = (
                self._counts[cell_idx] * (self._cells[cell_idx] == cells)
                + strengths * probs[idx]
            ) / denom
            backoff_weights[idx] *= strengths / denom
        return probs, backoff_weights

    def _cells_of(self, nodes: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Encode each (context, token) pair as an integer key. An unknown token (id -1) matches no stored cell."""
        return nodes * (len(self._vocabulary) + 1) + token_ids
