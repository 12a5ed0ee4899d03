"""Exact top-k inner product search using norm ordering, SVD rotation and Cauchy-Schwarz bounds (Li et al., 2017).

Queries and candidates are both hash-partitioned into blocks of bounded size, and each task searches one pair of
blocks. Nothing is broadcast, so the query set can scale with the table.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphtally.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from graphtally.llm.corpus import deduplicate_by_key

BLOCK_ROWS = 16_384

# Partial inner products use the leading rotated dimensions that hold this fraction of the candidates' spectral energy.
_HEAD_ENERGY = 0.875
_QUERIES_PER_BATCH = 256
_CANDIDATES_PER_BATCH = 1024
_PRODUCTS_PER_BATCH = 1 << 20
_INT64_MAX = 2**63 - 1


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    values, offsets = from_lists(table["vector"].combine_chunks())
    matrix = np.zeros((table.num_rows, width), np.int64)
    matrix[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = values
    return matrix


class NormSortedBlock:
    """Integer candidate vectors sorted by descending norm, rotated so a few dimensions dominate the inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        float_vectors = vectors.astype(np.float64)
        norms = np.linalg.norm(float_vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self._rotation, energy, _ = np.linalg.svd(
            float_vectors.T @ float_vectors, hermitian=True
        )
        self._head = (
            int(np.searchsorted(np.cumsum(energy), _HEAD_ENERGY * energy.sum())) + 1
        )
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._norms = norms[order]
        self._sketches = self._sketch(float_vectors[order])
        self.exact_products = 0

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, candidate id and score of each query's top ``k`` candidates, excluding self-matches."""
        float_vectors = vectors.astype(np.float64)
        sketches = self._sketch(float_vectors)
        norms = np.linalg.norm(float_vectors, axis=1)
        # Much larger than any rounding error, so a bound never prunes a candidate that wins or ties.
        tolerance = 1e-9 * norms * self._norms[0]
        may_overflow = norms.max() * self._norms[0] > _INT64_MAX / 2
        top_k = np.zeros((3, 0), np.int64)
        thresholds = np.full(len(ids), -np.inf)
        start = 0
        while start < len(self._ids) and len(
            active := np.flatnonzero(norms * self._norms[start] >= thresholds)
        ):
            end = start + min(max(start, k + 1), _CANDIDATES_PER_BATCH)
            query, candidate = np.nonzero(
                sketches[active] @ self._sketches[start:end].T
                >= thresholds[active, None]
            )
            query = active[query]
            candidate = candidate + start
            start = end
            matches = np.stack(
                [
                    query,
                    self._ids[candidate],
                    self._scores(vectors, query, candidate, may_overflow),
                ]
            )
            top_k = np.hstack(
                [
                    top_k,
                    matches[
                        :,
                        (matches[1] != ids[query]) & (matches[2] >= thresholds[query]),
                    ],
                ]
            )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            rank = (
                np.arange(top_k.shape[1])
                - lengths_to_offsets(np.bincount(top_k[0], minlength=len(ids)))[
                    top_k[0]
                ]
            )
            full_queries, _, kth_score = top_k[:, rank == k - 1]
            top_k, thresholds[full_queries] = (
                top_k[:, rank < k],
                kth_score - tolerance[full_queries],
            )
        return ids[top_k[0]], top_k[1], top_k[2]

    def _sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading rotated components and the residual norm. Sketch products upper-bound the exact ones."""
        rotated = vectors @ self._rotation
        return np.column_stack(
            [rotated[:, : self._head], np.linalg.norm(rotated[:, self._head :], axis=1)]
        )

    def _scores(
        self,
        vectors: np.ndarray,
        query: np.ndarray,
        candidate: np.ndarray,
        may_overflow: bool,
    ) -> np.ndarray:
        self.exact_products += len(query)
        scores = np.zeros(len(query), np.int64)
        batch_size = max(1, _PRODUCTS_PER_BATCH // vectors.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query), batch_size)
        ):
            factors = vectors[query[batch]].astype(
                object if may_overflow else np.int64, copy=False
            )
            scores[batch] = np.clip(
                (factors * self._vectors[candidate[batch]]).sum(axis=1),
                -_INT64_MAX,
                _INT64_MAX,
            )
        return scores


def _prepare_vectors(df: DataFrame, block_rows: int) -> tuple[DataFrame, int, int]:
    """Return the valid, deduplicated rows, the number of blocks they need, and their maximum dimension."""
    non_null = df.filter(F.forall("vector", lambda component: component.isNotNull()))
    deduplicated = deduplicate_by_key(non_null, "vec_id", F.col("vector"))
    count, width = deduplicated.agg(F.count("*"), F.max(F.size("vector"))).first()
    return deduplicated, max(1, math.ceil(count / block_rows)), width or 1


def top_inner_products(
    candidates: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` candidates with the highest inner product per query.

    Both inputs have a ``vec_id`` and an integer ``vector``. The candidate with the query's own id is excluded, ties are
    broken by the smaller id, and a query returns fewer rows if there are fewer candidates. Shorter vectors, including
    empty ones, are zero-padded. Scores that overflow 64 bits are clamped to that range.

    Rows with a null id, vector or component are dropped, and duplicate ids keep the greatest vector.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    candidates, n_candidate_blocks, candidate_width = _prepare_vectors(
        candidates, block_rows
    )
    queries, n_query_blocks, query_width = _prepare_vectors(queries, block_rows)
    width = max(candidate_width, query_width)

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if candidate_table.num_rows:
            block = NormSortedBlock(
                candidate_table["vec_id"].to_numpy(), _to_matrix(candidate_table, width)
            )
            batches = (
                query_table.slice(i, _QUERIES_PER_BATCH)
                for i in range(0, query_table.num_rows, _QUERIES_PER_BATCH)
            )
            results += [
                np.stack(
                    block.search(
                        batch["vec_id"].to_numpy(), _to_matrix(batch, width), k
                    )
                )
                for batch in batches
            ]
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    def hash_to_block(n_blocks: int) -> str:
        return f"int(pmod(xxhash64(vec_id), {n_blocks}))"

    def replicate_to_blocks(n_blocks: int) -> str:
        return f"explode(sequence(0, {n_blocks - 1}))"

    def group_by_block_pair(
        df: DataFrame, query_block_expr: str, candidate_block_expr: str
    ):
        with_blocks = df.selectExpr(
            "vec_id", "vector", query_block_expr, candidate_block_expr
        )
        return with_blocks.toDF("vec_id", "vector", "row", "column").groupBy(
            "row", "column"
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        group_by_block_pair(
            queries,
            hash_to_block(n_query_blocks),
            replicate_to_blocks(n_candidate_blocks),
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                replicate_to_blocks(n_query_blocks),
                hash_to_block(n_candidate_blocks),
            )
        )
        .applyInArrow(search_block_pair, "query_id BIGINT, vec_id BIGINT, score BIGINT")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
