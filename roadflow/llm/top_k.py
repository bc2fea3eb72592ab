"""Exact top-k inner product search using distributed histogram selection.

Queries are broadcast in bounded blocks, so candidates are never shuffled. Each pass scores every pair and builds a
per-query histogram of the range known to contain the k-th highest score; the bin containing that score becomes the
next pass's range. Once the bin width is 1, a final pass keeps the pairs at or above that score. Shuffles therefore
carry only a few values per query and task, and the full set of scores is never sorted.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    row_number,
    transform,
)

from roadflow.llm.runtime import map_batches
from roadflow.session import materialize, new_workspace
from roadflow.sources.files import read_table

RESULT_SCHEMA = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "bigint",
}

_COMPONENTS_PER_BLOCK = 2**21
_BIN_BITS = 8
_BINS = 2**_BIN_BITS
_SCORES_PER_BATCH = 2**19
_MAX_SCORE = 2**62 - 1
_EXACT_DOUBLE_LIMIT = 2**52


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with floor(scale * x) for each component x of ``embedding``.

    Drops rows with a null id or embedding, or with any null or non-finite component.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_size: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, with the columns in ``RESULT_SCHEMA``.

    Both inputs must come from ``quantize``. Ties are broken by ascending ``vec_id``, and a query with fewer than ``k``
    candidates returns them all. Candidates with the query's own id are excluded. Otherwise, duplicate rows in either
    input count separately. Shorter vectors are zero-padded. Empty input returns an empty result, and a score that
    exceeds 62 bits raises an error. Other columns are ignored. Each broadcast is limited to ``block_size`` queries
    and about 16 MiB.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and block_size must be positive.")
    spark = candidates.sparkSession
    candidates = materialize(candidates.select("vec_id", "vector"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    max_candidate_norm = math.sqrt(
        candidates.agg(F.max(squared_norm)).first()[0] or 0.0
    )
    output_dir = new_workspace(spark, "top-k")
    for block_id, rows in enumerate(
        _iter_query_blocks(
            queries.select("vec_id", "vector").toLocalIterator(), block_size
        )
    ):
        ids, vectors = zip(*rows, strict=True)
        matrix = _to_matrix(pa.array(vectors, pa.list_(pa.int64())))
        bound = math.ceil(
            np.linalg.norm(matrix.astype(float), axis=1).max()
            * max_candidate_norm
            * (1 + 1e-9)
        )
        block = spark.sparkContext.broadcast(_QueryBlock(np.array(ids), matrix, bound))
        _select_top_k_pairs(
            candidates, block, _kth_scores(candidates, block, k), k
        ).write.parquet(f"{output_dir}/block={block_id}")
        block.unpersist()
    return read_table(spark, output_dir, RESULT_SCHEMA)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries with a Cauchy-Schwarz bound on their absolute scores."""

    ids: np.ndarray
    vectors: np.ndarray
    bound: int

    def score(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the sorted ids, query-by-candidate score matrix and eligibility mask for each tile of candidates."""
        tile_size = max(_SCORES_PER_BATCH // len(self.ids), 1)
        for batch in batches:
            for start in range(0, batch.num_rows, tile_size):
                tile = batch.slice(start, tile_size).sort_by("vec_id")
                ids = tile["vec_id"].to_numpy()
                eligible = self.ids[:, None] != ids
                yield ids, self._products(
                    _to_matrix(tile["vector"]), eligible
                ), eligible

    def _products(self, candidates: np.ndarray, eligible: np.ndarray) -> np.ndarray:
        n_dims = min(self.vectors.shape[1], candidates.shape[1])
        left = self.vectors[:, :n_dims]
        right = candidates[:, :n_dims].T
        float_scores = left.astype(float) @ right.astype(float)
        if self.bound < _EXACT_DOUBLE_LIMIT:
            return float_scores.astype(np.int64)
        if np.any(eligible & (np.abs(float_scores) >= _MAX_SCORE)):
            raise OverflowError(
                "An inner product needs more than 62 bits. Quantize with a smaller scale."
            )
        return left @ right


def _iter_query_blocks(queries: Iterable[Row], block_size: int) -> Iterator[list[Row]]:
    block, max_dims = [], 0
    for query in queries:
        if block and (
            len(block) == block_size
            or len(block) * max(max_dims, len(query.vector)) >= _COMPONENTS_PER_BLOCK
        ):
            yield block
            block, max_dims = [], 0
        block.append(query)
        max_dims = max(max_dims, len(query.vector))
    if block:
        yield block


def _kth_scores(candidates: DataFrame, block: Broadcast, k: int) -> np.ndarray:
    """Return each query's k-th highest score, or a lower bound on its scores if it has fewer than k."""
    n_queries = len(block.value.ids)
    bound = min(block.value.bound, _MAX_SCORE)
    lower_bounds = np.full(n_queries, -bound)
    remaining_k = np.full(n_queries, k)
    for shift in reversed(range(0, (2 * bound).bit_length(), _BIN_BITS)):
        counts = _score_histograms(candidates, block, lower_bounds, shift, k)
        counts_at_or_above = _reverse_cumsum(counts)
        kth_bins = np.maximum(
            (counts_at_or_above >= remaining_k[:, None]).sum(axis=1) - 1, 0
        )
        remaining_k = (
            remaining_k - (counts_at_or_above - counts)[np.arange(n_queries), kth_bins]
        )
        lower_bounds = lower_bounds + (kth_bins << shift)
    return lower_bounds


def _score_histograms(
    candidates: DataFrame,
    block: Broadcast,
    lower_bounds: np.ndarray,
    shift: int,
    k: int,
) -> np.ndarray:
    """Count each query's scores in bins of width 2 ** shift, starting at ``lower_bounds``.

    Bins below the one containing the k-th highest score may be undercounted.
    """

    def count_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(lower_bounds), _BINS), np.int64)
        row_offsets = np.arange(len(lower_bounds))[:, None] * _BINS
        for _, scores, eligible in block.value.score(batches):
            bins = (scores - lower_bounds[:, None]) >> shift
            np.add.at(
                counts.ravel(),
                (row_offsets + bins)[eligible & (bins >= 0) & (bins < _BINS)],
                1,
            )
        # Prune bins with at least k higher scores in this task alone, as they can't contain the k-th highest.
        cells = np.flatnonzero((counts > 0) & (_reverse_cumsum(counts) - counts < k))
        yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    cell_counts = (
        map_batches(candidates, count_scores, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    totals = np.zeros(len(lower_bounds) * _BINS, np.int64)
    totals[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    return totals.reshape(-1, _BINS)


def _select_top_k_pairs(
    candidates: DataFrame, block: Broadcast, kth_scores: np.ndarray, k: int
) -> DataFrame:
    def select_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_idx, ids, scores in _iter_candidate_pairs(
            block.value.score(batches), kth_scores, k
        ):
            yield pa.record_batch(
                {
                    "query": query_idx,
                    "query_id": block.value.ids[query_idx],
                    "vec_id": ids,
                    "score": scores,
                }
            )

    pairs = map_batches(
        candidates, select_pairs, "query long, query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return (
        pairs.withColumn("rank", rank).filter(col("rank") <= k).select(*RESULT_SCHEMA)
    )


def _iter_candidate_pairs(
    tiles: Iterable[tuple], kth_scores: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, candidate ids and scores for a task's possible top-k pairs (fewer than 2 * k per query).

    Among ties at a query's k-th score, only the k smallest ids can qualify. These are buffered until after the last tile.
    """
    tied_queries = tied_ids = np.empty(0, np.int64)
    cutoff_ids = np.full(len(kth_scores), np.iinfo(np.int64).max)
    for ids, scores, eligible in tiles:
        query_idx, candidate_idx = np.nonzero(
            eligible & (scores >= kth_scores[:, None] + (ids > cutoff_ids[:, None]))
        )
        ids = ids[candidate_idx]
        scores = scores[query_idx, candidate_idx]
        is_tied = scores == kth_scores[query_idx]
        if not is_tied.all():
            yield query_idx[~is_tied], ids[~is_tied], scores[~is_tied]
        if is_tied.any():
            tied_queries = np.append(tied_queries, query_idx[is_tied])
            tied_ids = np.append(tied_ids, ids[is_tied])
            order = np.lexsort([tied_ids, tied_queries])
            tied_queries = tied_queries[order]
            tied_ids = tied_ids[order]
            rank = np.arange(1, len(order) + 1) - np.searchsorted(
                tied_queries, tied_queries
            )
            cutoff_ids[tied_queries[rank == k]] = tied_ids[rank == k]
            tied_queries = tied_queries[rank <= k]
            tied_ids = tied_ids[rank <= k]
    yield tied_queries, tied_ids, kth_scores[tied_queries]


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return counts[:, ::-1].cumsum(axis=1)[:, ::-1]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
