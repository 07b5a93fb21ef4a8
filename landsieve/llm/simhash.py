"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and exact tiled comparison.

The Hamming distance between two fingerprints is at least the difference between their popcounts.
Distinct fingerprints are therefore grouped by popcount into tiles of bounded size. Tile pairs whose
popcounts differ by more than the radius are skipped, and the rest are compared with XOR and popcount.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    collect_list,
    explode,
    expr,
    lit,
    shiftright,
    xxhash64,
)
from xxhash import xxh64_intdigest

from landsieve.kernels.edges import connected_components
from landsieve.llm.tasks import batch_function, broadcast_if_small, text_or_empty
from landsieve.operators.graph import components
from landsieve.operators.skew import lookup_join
from landsieve.runtime import repartition_without_coalescing, materialize

SHINGLES_PER_STEP = 2**15
COMPARISONS_PER_STEP = 2**16

TILE_KEY = ("shelf", "bits", "tile_no")


@dataclass(frozen=True)
class SimHash:
    """Detect near-duplicate texts, whose word-shingle fingerprints are within Hamming distance ``radius``.

    A tile holds about ``tile_size`` fingerprints. When there are more than a few times ``shelf_size``
    distinct fingerprints, they are also split into buckets (the ``shelf`` column) of about that size.
    Tiles are only compared within a bucket, which keeps the work per fingerprint roughly constant.
    Neither size affects the result.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile_size: int = 8192
    shelf_size: int = 2**17

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < 64:
            raise ValueError("shingle_words must be positive, and radius from 0 to 63")

    def fingerprint(self, text: Column | str) -> Column:
        """Return a bigint with the bits that are set in more than half of the full text's XXH64 shingle hashes.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
        ``shingle_words`` words forms a single shingle. A null text or one with no words returns zero.
        """
        fingerprint_text = partial(
            _fingerprint, shingle_words=self.shingle_words, seed=self.seed
        )

        def simhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.frombuffer(
                    b"".join(fingerprint_text(text.as_py()) for text in texts), "<i8"
                )
            )

        return batch_function(simhash, "bigint")(text_or_empty(text).cast("binary"))

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

        Texts with no words are duplicates of each other. Duplicate rows are preserved. Rows with a null
        id are matched like any other, and ``component_id`` is null only if every id in the group is null.
        """
        return self._grouped(docs).selectExpr(
            "doc_id", "fingerprint", "first.doc_id AS component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group: the one with the smallest ``doc_id``, with ties broken by text hash."""
        duplicates_df = materialize(
            self._grouped(docs)
            .filter("in_group")
            .groupBy(
                "doc_id",
                "digest",
                expr("first.doc_id <=> doc_id AND first.digest = digest AS stays"),
            )
            .count()
            .filter("NOT stays OR count > 1")
        )
        join_condition = docs["doc_id"].eqNullSafe(duplicates_df["doc_id"]) & (
            xxhash64(docs["text"]) == duplicates_df["digest"]
        )
        unique_df = docs.join(
            broadcast_if_small(duplicates_df), join_condition, "left_anti"
        )
        duplicated_canonical_df = duplicates_df.filter("stays")
        if duplicated_canonical_df.isEmpty():
            return unique_df
        canonical_copies_df = docs.join(
            broadcast_if_small(duplicated_canonical_df), join_condition, "left_semi"
        )
        return unique_df.union(canonical_copies_df.dropDuplicates(["doc_id", "text"]))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) between distinct fingerprints.

        The edges form the same connected components as the full set of pairs within the radius.
        """
        bucketed_df = fingerprints.select(
            "fingerprint",
            self._shelves(fingerprints.count()).alias("shelf"),
            bit_count("fingerprint").alias("bits"),
        )
        n_tiles = expr(f"ceil(count(*) / {self.tile_size}) AS n_tiles")
        tile_counts_df = broadcast_if_small(
            materialize(bucketed_df.groupBy("shelf", "bits").agg(n_tiles))
        )
        tiles_df = materialize(
            bucketed_df.join(tile_counts_df, ["shelf", "bits"])
            .withColumn("tile_no", expr("pmod(xxhash64(fingerprint), n_tiles)"))
            .repartition(*TILE_KEY)
            .groupBy(*TILE_KEY)
            .agg(collect_list("fingerprint").alias("tile"))
        )
        # Pair each tile with itself, later tiles of the same popcount, and tiles with a popcount up to ``radius`` higher.
        probe_tiles_df = (
            repartition_without_coalescing(tiles_df, *TILE_KEY)
            .selectExpr(
                "shelf",
                "tile AS visitor",
                "struct(bits, tile_no) AS home",
                f"explode(sequence(bits, bits + {self.radius})) AS bits",
            )
            .join(tile_counts_df, ["shelf", "bits"])
            .withColumn("tile_no", expr("explode(sequence(0, n_tiles - 1))"))
            .filter("struct(bits, tile_no) >= home")
        )
        tile_pairs_df = (
            repartition_without_coalescing(probe_tiles_df, *TILE_KEY)
            .join(tiles_df, list(TILE_KEY))
            .select("visitor", "tile")
        )
        return tile_pairs_df.mapInArrow(
            partial(_compare_tiles, self.radius), "a bigint, b bigint"
        )

    def _shelves(self, n_fingerprints: int) -> Column:
        """Return one bucket key per band of bits, or a single bucket for small inputs.

        Fingerprints within the radius must match on at least one of ``radius + 1`` disjoint bands.
        """
        n_bands = self.radius + 1
        band_width = 64 // n_bands
        key_bits = min(
            band_width, math.ceil(math.log2(max(1, n_fingerprints / self.shelf_size)))
        )
        if 2**key_bits <= n_bands:
            return lit(0)
        band_keys = (
            shiftright("fingerprint", band * band_width).bitwiseAND(2**key_bits - 1)
            for band in range(n_bands)
        )
        return explode(
            array(*(key * n_bands + band for band, key in enumerate(band_keys)))
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Label each row with its group's canonical row (``first``). Fingerprints are deduplicated before comparison."""
        fingerprints_df = materialize(
            docs.select(
                "doc_id",
                xxhash64("text").alias("digest"),
                self.fingerprint("text").alias("fingerprint"),
            )
        )
        sort_key_sql = "struct(doc_id IS NULL AS nameless, doc_id, digest)"
        distinct_df = materialize(
            fingerprints_df.groupBy("fingerprint").agg(
                expr(f"min({sort_key_sql}) AS first"), expr("count(*) AS n")
            )
        )
        components_df = components(
            self.links(distinct_df.select("fingerprint"))
        ).withColumnRenamed("node", "fingerprint")
        members_df = materialize(
            distinct_df.join(components_df, "fingerprint", "left")
            .filter("n > 1 OR component IS NOT NULL")
            .selectExpr(
                "fingerprint", "first", "coalesce(component, fingerprint) AS component"
            )
        )
        canonical_df = members_df.groupBy("component").agg(
            F.min("first").alias("first")
        )
        labels_df = materialize(
            lookup_join(members_df.drop("first"), canonical_df, ["component"]).drop(
                "component"
            )
        )
        return lookup_join(fingerprints_df, labels_df, ["fingerprint"]).selectExpr(
            "doc_id",
            "digest",
            "fingerprint",
            "first IS NOT NULL AS in_group",
            f"coalesce(first, {sort_key_sql}) AS first",
        )


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, SHINGLES_PER_STEP):
        shifted_words = (
            words[start + k : start + k + SHINGLES_PER_STEP]
            for k in range(shingle_size)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(seed)),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per fingerprint for each tile pair, regardless of how many neighbours it has."""
    for batch in batches:
        for probe_tile, tile in zip(*batch.columns):
            left = probe_tile.values.to_numpy()
            right = tile.values.to_numpy()
            fingerprints = np.concatenate([left, right])
            roots = nodes = np.arange(len(fingerprints))
            for left_idx, right_idx in _iter_near_pairs(
                left.view(np.uint64), right.view(np.uint64), radius
            ):
                roots = connected_components(
                    len(fingerprints), roots[left_idx], roots[len(left) + right_idx]
                )[roots]
            non_roots = nodes[fingerprints[roots] != fingerprints]
            yield pa.record_batch(
                {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
            )


def _iter_near_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within Hamming distance ``radius``, in batches of bounded size."""
    chunk_size = max(1, COMPARISONS_PER_STEP // len(right))
    matches = []
    n_matches = 0
    for start in range(0, len(left), chunk_size):
        distances = np.bitwise_count(left[start : start + chunk_size, None] ^ right)
        matches.append(start * len(right) + np.flatnonzero(distances <= radius))
        n_matches += len(matches[-1])
        if n_matches >= COMPARISONS_PER_STEP or start + chunk_size >= len(left):
            yield np.divmod(np.concatenate(matches), len(right))
            matches, n_matches = [], 0
