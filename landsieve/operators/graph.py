"""Connected components and shortest paths over edge lists with bigint node columns ``a`` and ``b``."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landsieve.config import TuningSetting
from landsieve.kernels.edges import connected_components, expand_counts
from landsieve.operators.skew import broadcast_if_few, lookup_join
from landsieve.runtime import materialize


def components(links: DataFrame, seed: int = 0) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its ``component``, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash. Each round shrinks any graph by a constant factor, including
    long paths. Once the link count is within ``TASK_LINKS``, a single task labels the remaining graph.
    """
    links = materialize(links.select("a", "b").filter("a != b"))
    if links.count() <= TuningSetting.TASK_LINKS.of(links.sparkSession):
        return materialize(
            links.coalesce(1).mapInArrow(
                _label_components, "node bigint, component bigint"
            )
        )

    # Links often point to the smallest nearby node, so the first round ranks by node ID instead of hash.
    rank_a, rank_b = (
        f"xxhash64({seed}, {endpoint})" if seed else endpoint for endpoint in "ab"
    )
    node_mapping = materialize(
        _symmetrize_links(links)
        .groupBy("a")
        .agg(expr(f"if(min({rank_b}) < {rank_a}, min_by(b, {rank_b}), a) AS hub"))
        .withColumnRenamed("a", "node")
    )
    hub_labels = node_mapping.groupBy("hub").agg(expr("min(node) AS merged"))
    node_mapping = materialize(
        lookup_join(node_mapping, hub_labels, ["hub"]).select("node", "merged")
    )
    for endpoint in ("a", "b"):
        links = lookup_join(
            links, node_mapping.toDF(endpoint, f"merged_{endpoint}"), [endpoint]
        )
    contracted = links.selectExpr(
        "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
    ).distinct()
    contracted_labels = components(contracted, seed + 1).withColumnRenamed(
        "node", "merged"
    )
    labelled = lookup_join(node_mapping, contracted_labels, ["merged"])
    return materialize(
        labelled.selectExpr("node", "coalesce(component, merged) AS component")
    )


def shortest_paths(
    links: DataFrame,
    sources: DataFrame,
    near: Sequence[str],
    leap: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each reachable ``node`` with its distance in ``hops`` and its nearest source as ``origin``.

    Sources start at 1 hop, and ties go to the smallest origin. Links are range-partitioned by the
    ``near`` columns into blocks of bounded size. Each iteration runs to convergence within a block,
    so the iteration count depends on how often a path crosses blocks, not on its length. Only blocks
    containing a node that improved in the previous iteration are shuffled.

    ``leap`` handles implicit links that are too numerous to enumerate. It takes the frontier (the nodes
    that just improved) and returns their neighbours with the propagated hops and origin.
    """
    links = materialize(links)
    n_blocks = max(
        1, math.ceil(links.count() / TuningSetting.TASK_LINKS.of(links.sparkSession))
    )
    if n_blocks > 1:
        partitioned = links.repartitionByRange(n_blocks, *near, "a", "b")
        links = materialize(
            partitioned.selectExpr("spark_partition_id() AS block", "a", "b")
        )
    else:
        links = links.selectExpr("0 AS block", "a", "b")
    block_nodes = links.selectExpr(
        "block AS reached_block", "explode(array(a, b)) AS node"
    ).distinct()

    best_paths = frontier = materialize(sources).selectExpr(
        "node", "1 AS hops", "node AS origin"
    )
    while True:
        starts = (
            lookup_join(block_nodes, frontier, ["node"], "inner")
            if n_blocks > 1
            else block_nodes.join(frontier, "node")
        )
        active_links = links
        if n_blocks > 1:
            starts = materialize(starts)
            active_blocks = broadcast_if_few(
                starts.selectExpr("reached_block AS block").distinct(), n_blocks
            )
            active_links = links.join(active_blocks, "block", "left_semi")
        candidates = (
            active_links.groupBy("block")
            .cogroup(starts.groupBy("reached_block"))
            .applyInArrow(_follow_chains, "node bigint, hops int, origin bigint")
        )
        candidates = candidates.union(leap(frontier)) if leap else candidates
        merged = (
            best_paths.selectExpr("*", "false AS improved")
            .union(candidates.selectExpr("*", "true AS improved"))
            .groupBy("node")
            .agg(expr("min(struct(hops, origin, improved)) AS best"))
            .select("node", "best.*")
        )
        if n_blocks == 1 and not leap:
            return merged.drop("improved")
        merged = materialize(merged)
        best_paths = merged.drop("improved")
        frontier = merged.filter("improved").drop("improved")
        if frontier.isEmpty():
            return best_paths


def _symmetrize_links(links: DataFrame) -> DataFrame:
    return links.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def _index_nodes(links: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique nodes, and both endpoints of each link as indices into that array."""
    nodes, indices = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    return nodes, *indices.reshape(2, -1)


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    nodes, a, b = _index_nodes(pa.Table.from_batches(batches))
    yield pa.record_batch(
        {"node": nodes, "component": nodes[connected_components(len(nodes), a, b)]}
    )


def _follow_chains(links: pa.Table, starts: pa.Table) -> pa.Table:
    nodes, a, b = _index_nodes(links)
    order = np.argsort(np.concatenate([a, b]))
    neighbours = np.concatenate([b, a])[order]
    degrees = np.bincount(np.concatenate([a, b]))
    offsets = np.cumsum(degrees) - degrees

    # Pack hops into the high bits and the origin's rank into the low bits, so labels sort by (hops, origin).
    origins, origin_ranks = np.unique(starts["origin"].to_numpy(), return_inverse=True)
    one_hop = 1 << 32
    unreached = np.iinfo(np.int64).max
    labels = np.full(len(nodes), unreached)
    frontier = np.searchsorted(nodes, starts["node"].to_numpy())
    labels[frontier] = (
        starts["hops"].to_numpy().astype(np.int64) * one_hop + origin_ranks
    )
    while len(frontier):
        frontier_idx, neighbour_idx = expand_counts(
            degrees[frontier], offsets[frontier]
        )
        targets = neighbours[neighbour_idx]
        candidate_labels = labels[frontier][frontier_idx] + one_hop
        improved = candidate_labels < labels[targets]
        np.minimum.at(labels, targets[improved], candidate_labels[improved])
        frontier = np.unique(targets[improved])
    reached = labels < unreached
    hops, origin_ranks = np.divmod(labels[reached], one_hop)
    return pa.table(
        {
            "node": nodes[reached],
            "hops": hops.astype(np.int32),
            "origin": origins[origin_ranks],
        }
    )
