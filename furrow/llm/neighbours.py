"""Approximate nearest neighbour search using randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

For each vector, the index stores the sign bits of its randomly rotated residual from a centroid, and two correction
scalars: its distance from the centroid, and the cosine between the sign vector and the rotated residual. These give
an unbiased estimate of its inner product with any query, and an error bound for that estimate. A vector is reranked
by exact distance only if the bound shows that it could be in the top k.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, row_number, sequence, size

from furrow.llm.vectors import (
    as_matrix,
    group_by_dimension,
    normalize_rows,
    is_usable,
    deduplicate_by_id,
)
from furrow.workspace import materialize

CODE_BITS = 256
BLOCK_VECTORS = 2048
ERROR_SIGMAS = 3.0
COMPONENTS_PER_TASK = 8_000_000

_QUERIES_PER_BATCH = 512
_COMPONENTS_PER_RERANK = 2_000_000
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class OneBitIndex:
    """A one-bit vector index. `blocks` can be saved and reloaded; each row holds vectors of the same dimension."""

    blocks: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        code_bits: int = CODE_BITS,
        seed: int = 0,
        block_vectors: int = BLOCK_VECTORS,
    ) -> "OneBitIndex":
        """Index each `embedding` by `vec_id`, using at least `code_bits` bits and at least one bit per component.

        Null vectors, zero vectors, vectors with a null or non-finite component, and rows with a null id are skipped.
        Duplicate ids keep the greatest vector. Other columns are ignored.
        """
        vectors = _get_valid_embeddings(embeddings)
        schema = (
            "length int, seed long, centre array<double>, ids array<long>, codes binary, radii array<double>, "
            f"alignments array<double>, vectors {vectors.schema['embedding'].dataType.simpleString()}"
        )
        return cls(
            materialize(
                vectors.mapInArrow(
                    partial(_encode_index_blocks, code_bits, seed, block_vectors),
                    schema,
                ),
                "index",
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        error_sigmas: float = ERROR_SIGMAS,
        components_per_task: int = COMPONENTS_PER_TASK,
    ) -> DataFrame:
        """Return each query's `k` nearest neighbours as `query_id`, `rank` (1-based), `vec_id` and `score`.

        Queries have the same schema as the indexed rows. Candidates are all vectors with the same dimension and a
        different id. If there are fewer than `k`, all are returned; a query with no candidates produces no rows.
        `score` is the exact Euclidean distance in double precision, with ties broken by the smaller id. A true
        neighbour is missed only if an estimate is off by more than `error_sigmas` standard deviations. An infinite
        `error_sigmas` disables pruning and computes every distance.

        The queries and the index are each split into partitions of about `components_per_task` values. Each task
        searches one index partition for one query partition, so neither side has to fit in memory. Query partitions
        are processed and materialized sequentially, which keeps the shuffle proportional to the index size.
        """
        valid_queries = materialize(_get_valid_embeddings(queries), "queries")
        n_query_components = valid_queries.agg(F.sum(size("embedding"))).first()[0] or 1
        n_index_components = (
            self.blocks.agg(F.sum(size("ids") * col("length"))).first()[0] or 1
        )
        n_query_parts = math.ceil(n_query_components / components_per_task)
        cores = queries.sparkSession.sparkContext.defaultParallelism
        n_index_parts = max(math.ceil(n_index_components / components_per_task), cores)
        blocks = self.blocks.withColumn("share", pmod(F.hash("ids"), n_index_parts))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )

        def search_query_partition(query_part: int) -> DataFrame:
            part_queries = valid_queries.filter(
                pmod(F.hash("vec_id"), n_query_parts) == query_part
            )
            replicated = part_queries.withColumn(
                "share", explode(sequence(lit(0), lit(n_index_parts - 1)))
            )
            candidates = (
                replicated.groupBy("share")
                .cogroup(blocks.groupBy("share"))
                .applyInArrow(
                    lambda left, right: _search_partition(left, right, k, error_sigmas),
                    "query_id long, vec_id long, score double",
                )
            )
            ranked = candidates.select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            )
            return materialize(ranked.filter(col("rank") <= k), "nearest")

        return reduce(
            DataFrame.unionByName, map(search_query_partition, range(n_query_parts))
        )

    def recall(
        self, queries: DataFrame, k: int = 10, error_sigmas: float = ERROR_SIGMAS
    ) -> float:
        """Return the recall@k of `search` against brute-force search, or 1 if the queries have no neighbours."""
        ground_truth = self.search(queries, k, math.inf)
        missed = ground_truth.join(
            self.search(queries, k, error_sigmas), ["query_id", "vec_id"], "left_anti"
        )
        return 1 - missed.count() / max(ground_truth.count(), 1)


def _get_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        embeddings.filter(is_usable(col("embedding"))), "embedding"
    )


def _random_rotation(dim: int, n_bits: int, seed: int) -> np.ndarray:
    """Return a random projection into `n_bits` dimensions that preserves norms and angles."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_bits, dim)))
    return (q * np.sign(np.diag(r))).T


def _encode_index_blocks(
    code_bits: int, seed: int, block_vectors: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rotations = {}
    for rows in (rows for batch in batches for rows in group_by_dimension(batch)):
        dim = len(rows["embedding"][0])
        n_bits = 8 * math.ceil(max(code_bits, dim) / 8)
        if dim not in rotations:
            rotations[dim] = _random_rotation(dim, n_bits, seed)
        for start in range(0, len(rows), block_vectors):
            block = rows.slice(start, block_vectors)
            vectors = as_matrix(block["embedding"])
            centre = vectors.mean(axis=0, dtype=float)
            directions, radii = normalize_rows(vectors - centre)
            rotated = directions @ rotations[dim]
            values = {
                "length": np.int32(dim),
                "seed": seed,
                "centre": centre,
                "ids": block["vec_id"].to_numpy(),
                "codes": np.packbits(rotated > 0).tobytes(),
                "radii": radii,
                "alignments": np.where(
                    radii > 0, abs(rotated).sum(axis=1) / math.sqrt(n_bits), 1
                ),
                "vectors": vectors.ravel(),
            }
            yield pa.record_batch({name: [value] for name, value in values.items()})


class _IndexBlock:
    """One row of the index, unpacked for searching."""

    def __init__(
        self, row: pa.StructScalar, rotations: dict[tuple[int, int, int], np.ndarray]
    ):
        names = ("centre", "ids", "radii", "alignments", "vectors")
        self.centre, self.ids, self.radii, self.alignments, flat = (
            row[name].values.to_numpy() for name in names
        )
        self.vectors = flat.reshape(len(self.ids), -1)
        bits = np.unpackbits(np.frombuffer(row["codes"].as_buffer(), np.uint8)).reshape(
            len(self.ids), -1
        )
        self.n_bits = bits.shape[1]
        self.corners = (2 * bits.astype(np.float32) - 1) / np.float32(
            math.sqrt(self.n_bits)
        )
        cache_key = (len(self.centre), self.n_bits, row["seed"].as_py())
        if cache_key not in rotations:
            rotations[cache_key] = _random_rotation(*cache_key)
        self.rotation = rotations[cache_key]

    def squared_distance_bounds(
        self, queries: np.ndarray, sigmas: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds for each query-vector pair, using only the codes and correction scalars."""
        if math.isinf(sigmas):
            return np.zeros((len(queries), len(self.ids))), np.full(
                (len(queries), len(self.ids)), np.inf
            )
        directions, radii = normalize_rows(queries - self.centre)
        cosines = (
            (directions @ self.rotation).astype(np.float32)
            @ self.corners.T
            / self.alignments
        )
        errors = (
            sigmas * np.sqrt(np.maximum(self.alignments**-2 - 1, 0) / (self.n_bits - 1))
            + 1e-5
        )
        squares = np.add.outer(radii**2, self.radii**2)
        products = 2 * np.outer(radii, self.radii)
        return squares * (1 - 1e-12) - products * (
            cosines + errors
        ), squares - products * (cosines - errors)

    def distances(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        n_chunks = 1 + len(query_idx) * queries.shape[1] // _COMPONENTS_PER_RERANK
        pairs = zip(
            np.array_split(query_idx, n_chunks), np.array_split(vector_idx, n_chunks)
        )
        return np.concatenate(
            [np.linalg.norm(queries[qi] - self.vectors[vi], axis=1) for qi, vi in pairs]
        )


class _TopKAccumulator:
    """Tracks the running top-k neighbours for a batch of queries with the same dimension."""

    def __init__(self, rows: pa.RecordBatch, k: int):
        self.query_ids = rows["vec_id"].to_numpy()
        self.queries = as_matrix(rows["embedding"]).astype(float)
        self.k = k
        self.askers = np.empty(0, int)
        self.ids = np.empty(0, int)
        self.scores = np.empty(0)
        self.to_beat = np.full(len(rows), np.inf)

    def visit(self, block: _IndexBlock, sigmas: float) -> None:
        lower, upper = block.squared_distance_bounds(self.queries, sigmas)
        is_not_self = self.query_ids[:, None] != block.ids
        thresholds = self.to_beat**2
        if len(block.ids) > self.k and np.isinf(thresholds).any():
            thresholds = np.minimum(
                thresholds, np.partition(upper, self.k, axis=1)[:, self.k]
            )
        query_idx, vector_idx = np.nonzero(is_not_self & ~(lower > thresholds[:, None]))
        scores = block.distances(self.queries, query_idx, vector_idx)
        qualifies = scores <= self.to_beat[query_idx]
        query_idx = np.append(self.askers, query_idx[qualifies])
        scores = np.append(self.scores, scores[qualifies])
        ids = np.append(self.ids, block.ids[vector_idx[qualifies]])
        order = np.lexsort((ids, scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k_idx = order[ranks < self.k]
        kth_idx = order[ranks == self.k - 1]
        self.askers, self.ids, self.scores = (
            query_idx[top_k_idx],
            ids[top_k_idx],
            scores[top_k_idx],
        )
        self.to_beat[query_idx[kth_idx]] = scores[kth_idx]


def _search_partition(
    queries: pa.Table, blocks: pa.Table, k: int, sigmas: float
) -> pa.Table:
    batches = queries.combine_chunks().to_batches(_QUERIES_PER_BATCH)
    accumulators = [
        _TopKAccumulator(rows, k)
        for batch in batches
        for rows in group_by_dimension(batch)
    ]
    rotations = {}
    for row in (
        row for batch in blocks.to_batches() for row in batch.to_struct_array()
    ):
        block = _IndexBlock(row, rotations)
        for accumulator in accumulators:
            if accumulator.queries.shape[1] == len(block.centre):
                accumulator.visit(block, sigmas)
    results = [
        pa.record_batch(
            [acc.query_ids[acc.askers], acc.ids, acc.scores], _RESULT_SCHEMA
        )
        for acc in accumulators
    ]
    return pa.Table.from_batches(results, _RESULT_SCHEMA)
