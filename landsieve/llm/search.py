"""Exact top-k inner product search over buckets of similar norm (Teflioudi et al., "LEMP", 2015).

An inner product is bounded by the product of the two norms, so a query's current k-th best score
gives a minimum cosine similarity for each bucket. If that exceeds 1, the bucket and all buckets with
smaller norms are skipped. If it is high, a few coordinates prune most of the bucket; otherwise the
bucket's tail is pruned by norm. The remaining candidates are scored with exact integer arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit, sequence, spark_partition_id

from landsieve.kernels.edges import expand_counts
from landsieve.llm.tasks import PerWorker, broadcast_if_small, offsets
from landsieve.runtime import repartition_without_coalescing, materialize

LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Floating-point bounds are relaxed by this tolerance to allow for rounding error.
PRUNING_TOLERANCE = 1e-6
# A bucket ends when norms drop below this fraction of its largest norm, subject to a minimum size.
BUCKET_SPREAD, SMALLEST_BUCKET = 0.9, 32
FOCUS_COORDINATES = 4
QUERIES_PER_STEP, PAIRS_PER_STEP = 1024, 2**13

Pairs = tuple[np.ndarray, np.ndarray]


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bucket_size: int = 1024,
    shard_size: int = 16384,
    block_size: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. Self-matches by id are excluded, and
    ties go to the smaller id. Each task searches one shard of about ``shard_size`` candidates for a block
    of about ``block_size`` queries. A block skips shards whose norms are too small to produce a hit.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Vectors with fewer dimensions are zero-padded, and scores are clamped to int64.
    """
    if k < 1:
        raise ValueError("k must be positive")
    shards_df, n_shards = _assign_ranges(
        _filter_valid_vectors(candidates), "length", shard_size, "shard"
    )
    top_norm_candidates = (
        shards_df.orderBy(desc("length"), "vec_id")
        .limit(max(bucket_size, k + 1))
        .toArrow()
    )
    compute_thresholds = partial(
        _compute_initial_thresholds,
        PerWorker(candidates.sparkSession, _VectorBatch.of, top_norm_candidates),
        k,
        bucket_size,
    )
    thresholds_df = _filter_valid_vectors(queries).mapInArrow(
        compute_thresholds,
        "vec_id bigint, vector array<bigint>, floor bigint, needed double",
    )
    blocks_df, _ = _assign_ranges(thresholds_df, "needed", block_size, "block")

    max_norms_df = shards_df.groupBy("shard").agg(expr("max(length) AS longest"))
    block_shards_df = broadcast_if_small(
        materialize(
            blocks_df.groupBy("block")
            .agg(expr("min(needed) AS needed"))
            .withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1))))
            .join(max_norms_df, "shard")
            .filter("longest >= needed")
            .selectExpr(
                "block", "shard", "longest", f"block * {n_shards}L + shard AS visit"
            )
        )
    )
    routed_queries_df = (
        blocks_df.join(block_shards_df, "block")
        .filter("longest >= needed")
        .select("visit", "vec_id", "vector", "floor")
    )
    routed_candidates_df = shards_df.join(block_shards_df, "shard").selectExpr(
        "visit AS visited", "vec_id", "vector"
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_vectors = _VectorBatch.of(block)
        query_idx, vec_id, score = _search(
            query_vectors,
            block["floor"].to_numpy().copy(),
            _VectorBatch.of(shard),
            k,
            bucket_size,
        )
        return pa.table(
            {"query_id": query_vectors.ids[query_idx], "vec_id": vec_id, "score": score}
        )

    rank_sql = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        repartition_without_coalescing(routed_queries_df, "visit")
        .groupBy("visit")
        .cogroup(
            repartition_without_coalescing(routed_candidates_df, "visited").groupBy(
                "visited"
            )
        )
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score bigint")
        .selectExpr("query_id", rank_sql, "vec_id", "score")
        .filter(f"rank <= {k}")
    )


@dataclass(frozen=True)
class _VectorBatch:
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _VectorBatch:
        vectors = table["vector"].combine_chunks()
        dims = np.diff(offsets(vectors))
        values = np.zeros((len(vectors), dims.max(initial=1)), np.int64)
        values[expand_counts(dims)] = vectors.flatten().to_numpy()
        return cls(table["vec_id"].to_numpy(), values, np.linalg.norm(values, axis=1))

    def __getitem__(self, indices: np.ndarray | slice) -> _VectorBatch:
        return _VectorBatch(
            self.ids[indices], self.values[indices], self.lengths[indices]
        )

    def padded(self, dim: int) -> _VectorBatch:
        return _VectorBatch(
            self.ids,
            np.pad(self.values, ((0, 0), (0, dim - self.values.shape[1]))),
            self.lengths,
        )

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
        )
        .filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn(
            "length",
            expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"),
        )
    )


def _assign_ranges(
    df: DataFrame, sort_col: str, target_rows: int, output_col: str
) -> tuple[DataFrame, int]:
    """Assign range partition ids, with about ``target_rows`` rows each. ``vec_id`` breaks ties to avoid skew."""
    df = materialize(df)
    n_partitions = max(1, math.ceil(df.count() / target_rows))
    partitioned_df = df.repartitionByRange(n_partitions, sort_col, "vec_id")
    return (
        materialize(partitioned_df.withColumn(output_col, spark_partition_id())),
        n_partitions,
    )


def _compute_initial_thresholds(
    longest: PerWorker, k: int, bucket_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search the largest-norm candidates to get each query's score threshold and the minimum norm that can reach it."""
    for batch in batches:
        queries = _VectorBatch.of(pa.table(batch))
        thresholds = np.full(len(batch), LOWEST)
        _search(queries, thresholds, longest.get(), k, bucket_size)
        min_norms = (
            thresholds.clip(0)
            / np.maximum(queries.lengths, 1)
            * (1 - PRUNING_TOLERANCE)
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "floor": thresholds,
                "needed": min_norms,
            }
        )


def _search(
    queries: _VectorBatch,
    thresholds: np.ndarray,
    candidates: _VectorBatch,
    k: int,
    bucket_size: int,
) -> np.ndarray:
    """Return each query's top k hits that meet its threshold, as rows of query indices, candidate ids and scores.

    Tightens ``thresholds`` in place.
    """
    dim = max(queries.values.shape[1], candidates.values.shape[1])
    queries = queries.padded(dim)
    buckets = list(_bucket_by_norm(candidates.padded(dim), bucket_size))
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(thresholds), QUERIES_PER_STEP):
        chunk = slice(start, start + QUERIES_PER_STEP)
        top_hits = results[0]
        for bucket in buckets:
            query_idx, candidate_idx = _prune_candidates(
                queries[chunk], thresholds[chunk], bucket
            )
            hits = np.array(
                [
                    start + query_idx,
                    bucket.ids[candidate_idx],
                    _inner_products(queries[chunk], bucket, query_idx, candidate_idx),
                ]
            )
            hits = hits[
                :, (hits[2] >= thresholds[hits[0]]) & (hits[1] != queries.ids[hits[0]])
            ]
            top_hits = np.concatenate([top_hits, hits], axis=1)
            top_hits = top_hits[:, np.lexsort((top_hits[1], ~top_hits[2], top_hits[0]))]
            rank = np.arange(top_hits.shape[1]) - top_hits[0].searchsorted(top_hits[0])
            thresholds[top_hits[0, rank == k - 1]] = top_hits[2, rank == k - 1]
            top_hits = top_hits[:, rank < k]
        results.append(top_hits)
    return np.concatenate(results, axis=1)


def _bucket_by_norm(vectors: _VectorBatch, bucket_size: int) -> Iterator[_VectorBatch]:
    """Yield buckets of vectors with similar norms, in descending norm order."""
    remaining = vectors[np.argsort(-vectors.lengths, kind="stable")]
    while len(remaining.ids):
        n_similar = np.count_nonzero(
            remaining.lengths[:bucket_size] >= BUCKET_SPREAD * remaining.lengths[0]
        )
        end = min(bucket_size, max(n_similar, SMALLEST_BUCKET))
        yield remaining[:end]
        remaining = remaining[end:]


def _prune_candidates(
    queries: _VectorBatch, thresholds: np.ndarray, bucket: _VectorBatch
) -> Pairs:
    """Return the (query, candidate) index pairs that remain after pruning the bucket."""
    min_cosines = (
        thresholds / np.maximum(queries.lengths * bucket.lengths[0], PRUNING_TOLERANCE)
        - PRUNING_TOLERANCE
    )
    # Above this cosine, a hit must have the same sign as the query in the query's largest coordinate.
    cosine_cutoffs = np.sqrt(np.maximum(0, 1 - (queries.directions() ** 2).max(axis=1)))
    coord_rows = np.flatnonzero((min_cosines > cosine_cutoffs) & (min_cosines <= 1))
    norm_rows = np.flatnonzero(min_cosines <= cosine_cutoffs)
    coord_query_idx, coord_candidate_idx = _prune_by_coordinates(
        queries[coord_rows], min_cosines[coord_rows], bucket
    )
    norm_query_idx, norm_candidate_idx = _prune_by_norm(
        queries[norm_rows], thresholds[norm_rows], bucket
    )
    return np.concatenate(
        [coord_rows[coord_query_idx], norm_rows[norm_query_idx]]
    ), np.concatenate([coord_candidate_idx, norm_candidate_idx])


def _prune_by_coordinates(
    queries: _VectorBatch, min_cosines: np.ndarray, bucket: _VectorBatch
) -> Pairs:
    """Prune candidates using each query's largest coordinates.

    The angle between two vectors bounds the difference between their angles to any axis.
    """
    unit_queries = queries.directions()
    candidate_angles = np.arccos(bucket.directions().clip(-1, 1)).T
    max_angles = np.arccos(min_cosines)[:, None] + PRUNING_TOLERANCE
    feasible = np.ones((len(min_cosines), len(bucket.ids)), bool)
    for axis in np.argsort(-np.abs(unit_queries), axis=1)[:, :FOCUS_COORDINATES].T:
        query_angles = np.arccos(
            np.take_along_axis(unit_queries, axis[:, None], 1).clip(-1, 1)
        )
        feasible &= np.abs(candidate_angles[axis] - query_angles) <= max_angles
    return np.nonzero(feasible)


def _prune_by_norm(
    queries: _VectorBatch, thresholds: np.ndarray, bucket: _VectorBatch
) -> Pairs:
    """Take the bucket prefix with large enough norms and filter it by approximate score in one matrix multiplication."""
    min_norm = np.min(thresholds / np.maximum(queries.lengths, 1), initial=np.inf)
    prefix = bucket.values[
        : np.count_nonzero(bucket.lengths * (1 + PRUNING_TOLERANCE) >= min_norm)
    ]
    error_bounds = PRUNING_TOLERANCE * queries.lengths * bucket.lengths[0]
    min_scores = np.where(thresholds == LOWEST, -np.inf, thresholds - error_bounds)
    return np.nonzero(
        queries.values.astype(float) @ prefix.T.astype(float) >= min_scores[:, None]
    )


def _inner_products(
    queries: _VectorBatch,
    bucket: _VectorBatch,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute each pair's exact inner product. Pairs that might overflow use arbitrary precision and are clamped."""
    scores = np.zeros(len(candidate_idx), np.int64)
    for start in range(0, len(candidate_idx), PAIRS_PER_STEP):
        chunk = slice(start, start + PAIRS_PER_STEP)
        scores[chunk] = np.einsum(
            "ij,ij->i",
            queries.values[query_idx[chunk]],
            bucket.values[candidate_idx[chunk]],
        )
    for pair_idx in np.flatnonzero(
        queries.lengths[query_idx] * bucket.lengths[candidate_idx] > HIGHEST / 2
    ):
        exact_score = queries.values[query_idx[pair_idx]].astype(
            object
        ) @ bucket.values[candidate_idx[pair_idx]].astype(object)
        scores[pair_idx] = min(max(exact_score, LOWEST), HIGHEST)
    return scores
