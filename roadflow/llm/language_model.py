"""Score texts with a word-level probabilistic suffix tree.

The model follows Ron, Singer and Tishby, "The power of amnesia" (1996). A context, however rare, is retained if its
next-token distribution diverges from that of its suffix. Each distribution is smoothed towards the suffix's, down
to add-one counts at the root, and a token is scored in the longest retained suffix of the text before it.

Only the most frequent contexts are broadcast, and their counts are sharded by predicted token. All other contexts are
stored with their counts in branch shards, partitioned by context hash. During scoring, tokens are shuffled to the
branch shards first and then to the count shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit, pmod, xxhash64

from roadflow.llm.context_tree import (
    END_TOKEN,
    ROOT,
    ROOT_KEY,
    ContextTree,
    CountShard,
    Tokens,
    child_keys,
    compute_divergences,
    aggregate_cell_counts,
)
from roadflow.llm.corpus import DOC_KEY, key_columns, text_bytes, unwrap_rows, wrap_rows
from roadflow.llm.packing import HASH, REAL, SMALL, PackLayout, partition_by_hash
from roadflow.llm.rare_contexts import (
    BranchShard,
    Codebook,
    BranchRouter,
    count_branches,
    prune_branches,
)
from roadflow.llm.runtime import (
    run_start_mask,
    map_batches,
    map_groups,
    stored,
    stored_meanwhile,
)
from roadflow.scaling.limits import IntSetting
from roadflow.scaling.salting import MAX_HOT_KEYS
from roadflow.session import union_by_name, task_count

COUNTS_PER_SHARD = IntSetting("spark.roadflow.countsPerShard", 750_000)
# A context that precedes one in this many tokens is broadcast. This affects its storage, not whether it is retained.
BROADCAST_CONTEXTS = IntSetting("spark.roadflow.broadcastContexts", 100_000)
# Larger inputs are scored in several passes, each of which releases its shuffle data before the next starts.
BYTES_PER_PASS = IntSetting("spark.roadflow.bytesPerScoringPass", 128 * 2**20)
# Candidate smoothing strengths: the weight, in tokens, of the parent's prediction. Each node uses the best-scoring one.
STRENGTHS = 4.0 ** np.arange(-1, 14)

_ROUNDING_MARGIN = 1 - 1e-6
# Every pass reshuffles the model, so cap the number of passes and let their size grow instead.
_MAX_PASSES = 5
_CODES_PER_BROADCAST_CONTEXT = 10
_SALT_BITS = 24
_PACKED_BYTES_PER_BATCH = 2**20
_TOKENS_PER_SUM_BATCH = 2**20
# Shifting right by these bit counts turns a cell id into its shard id, and a document index into its batch id.
_CELL_BITS, _DOCUMENT_BITS = 32, 12
# A lane is a salted shard key. A batch's document list needs no shard lookup, so it uses a negative lane.
_MESSAGE_SCHEMA = "lane long, batch long, pack binary"
# Sentinel batch id for the message that holds a lane's counts. It sorts before the lane's requests.
_COUNTS_MARKER = -1
_SUCCESSORS_LAYOUT = PackLayout(nodes=SMALL, tokens=HASH, counts=SMALL)
_REQUESTS_LAYOUT = PackLayout(cells=SMALL, tokens=HASH, states=SMALL)
_RESPONSES_LAYOUT = PackLayout(cells=SMALL, probabilities=REAL)
_DOCUMENTS_LAYOUT = PackLayout(documents=SMALL, ids=HASH, digests=HASH, n_tokens=SMALL)
_PARTIAL_SCORES_LAYOUT = PackLayout(
    documents=SMALL, tokens=HASH, states=SMALL, given=REAL, passed_on=REAL
)
_SCORE_SUMS_LAYOUT = PackLayout(
    documents=SMALL, n_known=SMALL, base_score=REAL, score=REAL
)
_SCORES_SCHEMA = (
    "id long, digest long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class FrequentContexts:
    """The broadcast part of a model. ``shards`` has one row of packed counts per vocabulary partition."""

    tree: ContextTree
    shards: DataFrame
    n_shards: int
    vocabulary_size: int

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return int(self.tree.totals[ROOT])

    @property
    def root_total(self) -> int:
        """The root's total count after add-one smoothing, with all unknown tokens treated as a single token."""
        return self.train_tokens + self.vocabulary_size + 1


@dataclass(frozen=True)
class SuffixTreeModel(FrequentContexts):
    """A fitted model. ``branches`` has a row for each shard of the retained contexts that are not in ``tree``."""

    router: BranchRouter
    branches: DataFrame

    def count_contexts(self) -> int:
        """Return the number of retained contexts, excluding the root."""
        return int(np.isfinite(self.tree.strengths).sum()) + (
            self.branches.agg(F.sum("n_contexts")).first()[0] or 0
        )


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_share: float = 0.0,
    min_divergence: float = 0.01,
    min_gain: float = 4.0,
) -> SuffixTreeModel:
    """Fit a model on the full texts. Null texts count as empty (one ``END_TOKEN``); duplicate rows count each time.

    Contexts have up to ``max_depth`` tokens. One is retained if its leave-one-out Kullback-Leibler divergence from its
    suffix is at least ``min_divergence`` nats per occurrence and ``min_gain`` nats in total. Two occurrences can be
    enough at any corpus size, unless ``min_share`` requires it to precede a minimum fraction of all tokens. A model
    fitted on no documents has an empty vocabulary and assigns probability 1 to everything.
    """
    if max_depth < 0 or not 0 <= min_share <= 1:
        raise ValueError(
            "max_depth must not be negative, and min_share must be from 0 to 1."
        )
    if max(min_divergence, min_gain) <= 0:
        raise ValueError("min_divergence or min_gain must be above 0.")
    texts = docs.select(text_bytes().alias("bytes"))
    model = _count_successors(
        texts,
        *_find_frequent_contexts(texts, max_depth, 1 / BROADCAST_CONTEXTS.of(docs)),
    )
    min_count = min_share * model.train_tokens

    def is_retained(totals: np.ndarray, gains: np.ndarray) -> np.ndarray:
        return (totals >= min_count) & (
            gains >= np.maximum(min_divergence * totals, min_gain)
        )

    for depth, level in enumerate(model.tree.levels(), 1):
        gains, strengths = _select_smoothing(model, depth)
        retained = level[is_retained(model.tree.totals[level], gains[level])]
        updated_strengths = model.tree.strengths.copy()
        updated_strengths[retained] = strengths[retained]
        model = replace(model, tree=replace(model.tree, strengths=updated_strengths))
    n_shards = max(
        math.ceil(model.train_tokens / COUNTS_PER_SHARD.of(docs)), model.n_shards
    )
    router = BranchRouter(model.tree, _build_codebook(model), max_depth, n_shards)
    return SuffixTreeModel(
        **vars(model),
        router=router,
        branches=_fit_branches(texts, model, router, is_retained),
    )


def score_documents(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and the log10 probabilities ``score`` (full model) and ``base_score`` (root only).

    Null and empty texts contain only the end token. Texts are not truncated, and duplicate rows get the same scores.
    Empty input gives empty output. Other columns are preserved unless an output column has the same name.

    Each token is shuffled to its branch shard and then directly to its count shard, which aggregates by document.
    These shuffles identify documents by index only. Partitions are sorted first so task retries get the same indices.
    """
    spark = docs.sparkSession
    n_tasks = task_count(docs.sparkSession)
    router = spark.sparkContext.broadcast(model.router)
    salts = _hot_shard_salt_counts(model)

    def score_texts(texts: DataFrame) -> DataFrame:
        requests = map_batches(
            texts.sortWithinPartitions(*DOC_KEY),
            partial(_build_branch_requests, router),
            _MESSAGE_SCHEMA,
        )
        requests = _run_sharded_lookup(
            requests,
            model.branches,
            {},
            partial(_emit_partial_scores, router, model.n_shards, salts),
        )
        responses = _run_sharded_lookup(
            requests,
            model.shards,
            salts,
            partial(_sum_document_scores, router, model.root_total),
        )
        return stored(
            map_groups(
                responses, ["batch"], _merge_score_responses, _SCORES_SCHEMA, n_tasks
            ),
            "scores",
        )

    texts = docs.select(*key_columns(), text_bytes().alias("bytes"))
    n_bytes = texts.agg(F.sum(length("bytes"))).first()[0] or 1
    n_passes = min(math.ceil(n_bytes / BYTES_PER_PASS.of(docs)), _MAX_PASSES)
    splits = (
        texts.where(pmod(xxhash64(*DOC_KEY), lit(n_passes)) == pass_id)
        for pass_id in range(n_passes)
    )
    scores = union_by_name(map(score_texts, splits)).dropDuplicates(DOC_KEY)
    score_columns = {name: col(name) for name in scores.drop(*DOC_KEY).columns}
    return unwrap_rows(
        wrap_rows(docs, *key_columns()).join(scores, DOC_KEY, "left"), **score_columns
    )


def _find_frequent_contexts(
    texts: DataFrame, max_depth: int, min_share: float
) -> tuple[ContextTree, int]:
    """Return a tree that includes every context with a frequency of at least ``min_share``, and the token count.

    Each batch emits the amount by which a context's count exceeds ``min_share`` / 2 of the batch's tokens. The summed
    surplus reaches ``min_share`` / 2 of all tokens for every context that meets ``min_share``, and never for one below
    half of it. The tree therefore has at most 2 / ``min_share`` contexts per depth.
    """
    half_share = min_share / 2

    def compute_surpluses(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = Tokens.of(batch["bytes"])
            size = len(tokens.hashes)
            yield pa.record_batch(
                {
                    "depth": [0],
                    "key": [ROOT_KEY],
                    "parent": [ROOT_KEY],
                    "surplus": [float(size)],
                }
            )
            positions = np.arange(size)
            parents = np.full(size, ROOT_KEY)
            for depth in range(1, max_depth + 1):
                leading_tokens = tokens.before(positions, depth)
                keys = child_keys(parents, leading_tokens)
                unique_keys, counts = np.unique(keys, return_counts=True)
                frequent = np.flatnonzero(counts > half_share * size)
                indices = pd.Index(unique_keys[frequent]).get_indexer(keys)
                parent = np.empty(len(frequent) + 1, np.int64)
                parent[indices] = parents
                surplus = counts[frequent] - half_share * size
                columns = [
                    np.full(len(frequent), depth),
                    unique_keys[frequent],
                    parent[:-1],
                    surplus,
                ]
                yield pa.record_batch(columns, ["depth", "key", "parent", "surplus"])
                extendable = np.flatnonzero(
                    (indices >= 0) & (leading_tokens != END_TOKEN)
                )
                positions = positions[extendable]
                parents = keys[extendable]

    surpluses = map_batches(
        texts, compute_surpluses, "depth long, key long, parent long, surplus double"
    )
    sums = surpluses.groupBy("depth", "key", "parent").agg(
        F.sum("surplus").alias("surplus")
    )
    with stored_meanwhile(sums, "surpluses") as totals:
        n_tokens = totals.agg(F.max("surplus")).first()[0] or 0.0
        nodes = totals.where(
            (col("depth") > 0)
            & (col("surplus") >= half_share * n_tokens * _ROUNDING_MARGIN)
        ).toArrow()
    nodes = nodes.sort_by([("depth", "ascending"), ("key", "ascending")])
    return ContextTree.of(
        *(nodes[name].to_numpy() for name in ("key", "parent", "depth"))
    ), int(n_tokens)


def _count_successors(
    texts: DataFrame, candidates: ContextTree, n_tokens: int
) -> FrequentContexts:
    """Build a model with exact next-token counts for all candidate contexts, none of which is retained yet.

    Counts are first aggregated in lanes keyed by both token and context, so frequent tokens don't cause skew.
    """
    spark = texts.sparkSession
    n_tasks = task_count(texts.sparkSession)
    counts_per_shard = COUNTS_PER_SHARD.of(texts)
    tree = spark.sparkContext.broadcast(candidates)
    n_cores = spark.sparkContext.defaultParallelism
    n_lanes = max(math.ceil(n_tokens / counts_per_shard), n_cores)
    node_bits = len(candidates.keys).bit_length()

    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = Tokens.of(batch["bytes"])
            token_ids, vocabulary = pd.factorize(tokens.hashes)
            cells, counts = np.unique(
                token_ids << node_bits | tree.value.longest_contexts(tokens),
                return_counts=True,
            )
            nodes = cells & 2**node_bits - 1
            successors = vocabulary[cells >> node_bits]
            lanes, order, bounds = partition_by_hash(
                child_keys(nodes, successors), n_lanes
            )
            yield _build_message_batch(
                lanes,
                0,
                _SUCCESSORS_LAYOUT.pack_parts(
                    [nodes[order], successors[order], counts[order]], bounds
                ),
            )

    def merge_counts(parcels: pa.Table) -> pa.Table:
        nodes, tokens, counts = _SUCCESSORS_LAYOUT.unpack(parcels["pack"].to_pylist())
        token_ids, vocabulary = pd.factorize(tokens)
        token_ids, nodes, counts = aggregate_cell_counts(token_ids, nodes, counts)
        return pa.table(
            {
                "n_cells": [len(nodes)],
                "counts": [
                    _SUCCESSORS_LAYOUT.pack(nodes, vocabulary[token_ids], counts)
                ],
            }
        )

    def partition_by_token(
        n_shards: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for packed in _iter_packed_counts(batches):
            yield _pack_by_token_partition(
                _SUCCESSORS_LAYOUT, _SUCCESSORS_LAYOUT.unpack([packed]), n_shards, {}, 0
            )

    def pack_shard(parcels: pa.Table) -> pa.Table:
        nodes, tokens, counts = _SUCCESSORS_LAYOUT.unpack(parcels["pack"].to_pylist())
        packed, n_distinct = CountShard.rolled_up(tree.value, tokens, nodes, counts)
        shard = parcels["lane"][0].as_py() >> _SALT_BITS
        return pa.table(
            {
                "shard": [shard],
                "n_tokens": [counts.sum()],
                "n_distinct": [n_distinct],
                "counts": [packed],
            }
        )

    def compute_partial_totals(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packed in _iter_packed_counts(batches):
            shard_totals = CountShard(tree.value, packed).totals()
            yield pa.record_batch(
                {
                    "node": np.flatnonzero(shard_totals),
                    "n": shard_totals[shard_totals > 0],
                }
            )

    merged = map_groups(
        map_batches(texts, count_per_batch, _MESSAGE_SCHEMA),
        ["lane"],
        merge_counts,
        "n_cells long, counts binary",
        n_tasks,
    )
    with stored_meanwhile(merged, "successors") as cells:
        n_shards = max(
            math.ceil((cells.agg(F.sum("n_cells")).first()[0] or 0) / counts_per_shard),
            n_cores,
        )
        messages = map_batches(
            cells, partial(partition_by_token, n_shards), _MESSAGE_SCHEMA
        )
        schema = "shard long, n_tokens long, n_distinct long, counts binary"
        shards = stored(
            map_groups(messages, ["lane"], pack_shard, schema, min(n_shards, n_tasks)),
            "shards",
        )

    node_totals = (
        map_batches(shards, compute_partial_totals, "node long, n long")
        .groupBy("node")
        .sum("n")
    )
    nodes, sums = (column.to_numpy() for column in node_totals.toArrow().columns)
    totals = np.zeros(len(candidates.keys), np.int64)
    totals[nodes] = sums
    vocabulary_size = shards.agg(F.sum("n_distinct")).first()[0] or 0
    return FrequentContexts(
        replace(candidates, totals=totals), shards, n_shards, vocabulary_size
    )


def _select_smoothing(
    model: FrequentContexts, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each node at ``depth``, return its maximum total divergence from its parent and the maximizing strength."""
    tree = model.shards.sparkSession.sparkContext.broadcast(model.tree)
    root_total = model.root_total
    lift_names = [f"lift_{i}" for i in range(len(STRENGTHS))]

    def compute_partial_lifts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packed in _iter_packed_counts(batches):
            lifts = CountShard(tree.value, packed).lifts(depth, STRENGTHS, root_total)
            nodes = np.flatnonzero(lifts.any(axis=0))
            yield pa.record_batch([nodes, *lifts[:, nodes]], ["node", *lift_names])

    partial_lifts = map_batches(
        model.shards,
        compute_partial_lifts,
        ", ".join(["node long", *(f"{name} double" for name in lift_names)]),
    )
    nodes, *sums = (
        column.to_numpy()
        for column in partial_lifts.groupBy("node").sum(*lift_names).toArrow().columns
    )
    lifts = np.zeros((len(STRENGTHS), len(model.tree.keys)))
    lifts[:, nodes] = sums
    gains = compute_divergences(lifts, model.tree.totals, STRENGTHS)
    return gains.max(axis=0), STRENGTHS[gains.argmax(axis=0)]


def _build_codebook(model: FrequentContexts) -> Codebook:
    """Build a codebook of bounded size that assigns the shortest codes to the most frequent words."""
    min_count = model.train_tokens / (
        _CODES_PER_BROADCAST_CONTEXT * BROADCAST_CONTEXTS.of(model.shards)
    )
    tree = model.shards.sparkSession.sparkContext.broadcast(model.tree)

    def find_frequent_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packed in _iter_packed_counts(batches):
            shard = CountShard(tree.value, packed)
            yield pa.record_batch(
                {"token": shard.tokens, "n": shard.root_counts}
            ).filter(shard.root_counts >= min_count)

    words = map_batches(
        model.shards, find_frequent_words, "token long, n long"
    ).toArrow()
    return Codebook(
        words.sort_by([("n", "descending"), ("token", "ascending")])["token"].to_numpy()
    )


def _fit_branches(
    texts: DataFrame,
    model: FrequentContexts,
    branch_router: BranchRouter,
    is_retained: Callable,
) -> DataFrame:
    """Count and prune the contexts outside the broadcast tree. Each shard requests tree predictions as one batch."""
    spark = texts.sparkSession
    n_tasks = task_count(texts.sparkSession)
    n_shards = model.n_shards
    router = spark.sparkContext.broadcast(branch_router)
    salts = _hot_shard_salt_counts(model)

    def route_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, packs = router.value.send(Tokens.of(batch["bytes"]))
            yield _build_message_batch(shards, 0, packs)

    def count_candidates(parcels: pa.Table) -> pa.Table:
        shard = parcels["lane"][0].as_py()
        candidates, (cells, *lookup_columns) = count_branches(
            router.value, parcels["pack"].to_pylist()
        )
        requests = _pack_by_token_partition(
            _REQUESTS_LAYOUT,
            [shard << _CELL_BITS | cells, *lookup_columns],
            n_shards,
            salts,
            shard,
        )
        return pa.Table.from_batches(
            [
                _build_message_batch(~shard, shard, [candidates] if len(cells) else []),
                requests,
            ]
        )

    def prune_candidates(parcels: pa.Table) -> pa.Table:
        candidates, *responses = parcels.sort_by("lane")["pack"].to_pylist()
        cells, leave_one_out_probs = _RESPONSES_LAYOUT.unpack(responses)
        packed, n_contexts = prune_branches(
            candidates,
            [cells & 2**_CELL_BITS - 1, leave_one_out_probs],
            STRENGTHS,
            is_retained,
        )
        return pa.table(
            {
                "shard": parcels["batch"][:1],
                "n_contexts": [n_contexts],
                "counts": [packed],
            }
        )

    candidate_messages = map_groups(
        map_batches(texts, route_tokens, _MESSAGE_SCHEMA),
        ["lane"],
        count_candidates,
        _MESSAGE_SCHEMA,
        n_tasks,
    )
    with stored_meanwhile(candidate_messages, "candidates") as messages:
        handler = partial(_leave_one_out_responses, router, model.root_total)
        responses = _run_sharded_lookup(
            messages.where("lane >= 0"), model.shards, salts, handler
        ).union(messages.where("lane < 0"))
        schema = "shard long, n_contexts long, counts binary"
        return stored(
            map_groups(responses, ["batch"], prune_candidates, schema, n_tasks).where(
                "n_contexts > 0"
            ),
            "branches",
        )


def _hot_shard_salt_counts(model: FrequentContexts) -> dict[int, int]:
    """Return the number of salts for each shard skewed by frequent tokens, to spread its scoring across tasks."""
    mean_tokens = max(model.train_tokens / model.n_shards, 1)
    top_shards = (
        model.shards.select("shard", "n_tokens")
        .orderBy(desc("n_tokens"))
        .take(MAX_HOT_KEYS)
    )
    return {
        shard: round(n_tokens / mean_tokens)
        for shard, n_tokens in top_shards
        if n_tokens >= 1.5 * mean_tokens
    }


def _build_branch_requests(
    router: Broadcast, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's document list, followed by its token occurrences partitioned by branch shard."""
    partition_id = TaskContext.get().partitionId()
    row_offset = 0
    for batch in batches:
        tokens = Tokens.of(batch["bytes"])
        doc_indices = (partition_id << 32) + row_offset + np.arange(len(batch))
        doc_columns = [
            doc_indices,
            *(batch[name].to_numpy() for name in DOC_KEY),
            tokens.lengths,
        ]
        yield _pack_by_source_batch(
            _DOCUMENTS_LAYOUT, doc_columns, _DOCUMENT_BITS, ~partition_id
        )
        shards, packs = router.value.send(tokens, doc_indices)
        yield _build_message_batch(shards << _SALT_BITS, doc_indices[0], packs)
        row_offset += len(batch)


def _pack_by_token_partition(
    layout: PackLayout,
    columns: Sequence[np.ndarray],
    n_shards: int,
    salts: dict[int, int],
    sender_id: int,
) -> pa.RecordBatch:
    """Pack columns into one message per shard, keyed by the tokens in ``columns[1]`` and salted by ``sender_id``."""
    shards, order, bounds = partition_by_hash(columns[1], n_shards)
    lanes = [
        shard << _SALT_BITS | sender_id % salts.get(shard, 1)
        for shard in shards.tolist()
    ]
    return _build_message_batch(
        lanes,
        sender_id,
        layout.pack_parts([column[order] for column in columns], bounds),
    )


def _pack_by_source_batch(
    layout: PackLayout, columns: Sequence[np.ndarray], offset_bits: int, lane: int
) -> pa.RecordBatch:
    """Pack columns into one message per source batch. The ids in ``columns[0]`` must be sorted by batch."""
    batch_ids = columns[0] >> offset_bits
    starts = np.flatnonzero(run_start_mask(batch_ids))
    return _build_message_batch(
        lane,
        batch_ids[starts],
        layout.pack_parts(columns, np.append(starts, len(batch_ids))),
    )


def _run_sharded_lookup(
    requests: DataFrame, shards: DataFrame, salts: dict[int, int], answer: Callable
) -> DataFrame:
    """Call ``answer`` per lane with its counts (or None) and its batched requests, and return the output messages."""
    counts = map_batches(
        shards, partial(_replicate_counts_by_salt, salts), _MESSAGE_SCHEMA
    )
    messages = requests.union(counts).repartition(
        task_count(requests.sparkSession), "lane"
    )
    return map_batches(
        messages.sortWithinPartitions("lane", "batch"),
        partial(_answer_requests, answer),
        _MESSAGE_SCHEMA,
    )


def _replicate_counts_by_salt(
    salts: dict[int, int], batches: Iterable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, packed in zip(
            batch["shard"].to_pylist(), batch["counts"].to_pylist(), strict=True
        ):
            for salt in range(salts.get(shard, 1)):
                yield _build_message_batch(
                    shard << _SALT_BITS | salt, _COUNTS_MARKER, [packed]
                )


def _answer_requests(answer: Callable, batches: Iterable) -> Iterator[pa.RecordBatch]:
    """Answer each lane's requests using the counts sorted before them. Document lists pass through unchanged."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for lane, messages in groupby(rows, itemgetter(0)):
        if lane < 0:
            yield _build_message_batch(*zip(*messages, strict=True))
            continue
        (_, batch_id, first), rest = next(messages), map(itemgetter(2), messages)
        counts, requests = (
            (first, rest)
            if batch_id == _COUNTS_MARKER
            else (None, chain([first], rest))
        )
        yield from answer(
            lane, counts, _batch_by_size(requests, len, _PACKED_BYTES_PER_BATCH)
        )


def _emit_partial_scores(
    router: Broadcast,
    n_shards: int,
    salts: dict[int, int],
    lane: int,
    counts: bytes | None,
    requests: Iterable,
) -> Iterator[pa.RecordBatch]:
    """Forward each token to its count shard, along with its tree state and branch prediction."""
    shard = BranchShard(router.value.codebook, counts)
    for occurrences in map(router.value.receive, requests):
        states = router.value.tree.states_of(occurrences.broadcast_keys())
        columns = [
            occurrences.documents,
            occurrences.words[0],
            states,
            *shard.predict(occurrences),
        ]
        yield _pack_by_token_partition(
            _PARTIAL_SCORES_LAYOUT, columns, n_shards, salts, lane >> _SALT_BITS
        )


def _leave_one_out_responses(
    router: Broadcast,
    root_total: int,
    lane: int,
    counts: bytes | None,
    requests: Iterable,
) -> Iterator[pa.RecordBatch]:
    """Yield the leave-one-out probabilities of the requested cells."""
    shard = CountShard(router.value.tree, counts)
    for cells, tokens, states in map(_REQUESTS_LAYOUT.unpack, requests):
        _, leave_one_out_probs = shard.predict(tokens, states, root_total, left_out=1)
        yield _pack_by_source_batch(
            _RESPONSES_LAYOUT, [cells, leave_one_out_probs], _CELL_BITS, lane
        )


def _sum_document_scores(
    router: Broadcast,
    root_total: int,
    lane: int,
    counts: bytes | None,
    requests: Iterable,
) -> Iterator[pa.RecordBatch]:
    """Aggregate this lane's known-token counts and log10 probabilities by document."""
    shard = CountShard(router.value.tree, counts)

    def score_tokens(packs: list[bytes]) -> tuple[np.ndarray, ...]:
        doc_indices, tokens, states, branch_probs, backoff_weights = (
            _PARTIAL_SCORES_LAYOUT.unpack(packs)
        )
        root_counts, tree_probs = shard.predict(tokens, states, root_total)
        return (
            doc_indices,
            root_counts > 0,
            np.log10((root_counts + 1) / root_total),
            np.log10(branch_probs + backoff_weights * tree_probs),
        )

    for score_batch in _batch_by_size(
        map(score_tokens, requests),
        lambda columns: len(columns[0]),
        _TOKENS_PER_SUM_BATCH,
    ):
        columns = map(np.concatenate, zip(*score_batch, strict=True))
        group_ids, doc_indices = pd.factorize(next(columns), sort=True)
        n_known, *scores = (np.bincount(group_ids, column) for column in columns)
        yield _pack_by_source_batch(
            _SCORE_SUMS_LAYOUT,
            [doc_indices, n_known.astype(np.int64), *scores],
            _DOCUMENT_BITS,
            lane,
        )


def _merge_score_responses(parcels: pa.Table) -> pa.Table:
    packs = parcels.sort_by("lane")["pack"].to_pylist()
    n_doc_lists = (parcels["lane"].to_numpy() < 0).sum()
    doc_indices, ids, digests, n_tokens = _DOCUMENTS_LAYOUT.unpack(packs[:n_doc_lists])
    scored_doc_indices, *partial_sums = _SCORE_SUMS_LAYOUT.unpack(packs[n_doc_lists:])
    positions = pd.Index(doc_indices).get_indexer(scored_doc_indices)
    n_known, base_score, score = (
        np.bincount(positions, values) for values in partial_sums
    )
    counts = {"n_tokens": n_tokens, "n_known": n_known.astype(np.int64)}
    return pa.table(
        {
            "id": ids,
            "digest": digests,
            **counts,
            "base_score": base_score,
            "score": score,
        }
    )


def _iter_packed_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    return (packed for batch in batches for packed in batch["counts"].to_pylist())


def _batch_by_size(items: Iterable, get_size: Callable, size: int) -> Iterator[list]:
    """Yield batches of consecutive items, flushing each as soon as its total size reaches or exceeds ``size``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        if (total := total + get_size(item)) >= size:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def _build_message_batch(
    lanes: ArrayLike, batches: ArrayLike, packs: Sequence[bytes]
) -> pa.RecordBatch:
    lanes, batches = (np.full(len(packs), ids, np.int64) for ids in (lanes, batches))
    return pa.record_batch(
        {"lane": lanes, "batch": batches, "pack": pa.array(packs, pa.binary())}
    )
