from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from landsieve.llm import search


def make_varied_norm_vectors(n: int, dim: int) -> dict[int, list[int]]:
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(n, dim)) * rng.lognormal(3, 0.5, (n, 1))).astype(int)
    vectors[::3], vectors[10] = vectors[0], 0
    return dict(enumerate(vectors.tolist()))


def test_bucket_pruning_depends_on_local_cosine_threshold():
    def make_batch(*vectors):
        return search._VectorBatch.of(
            pa.table({"vec_id": range(len(vectors)), "vector": vectors})
        )

    def get_candidates(min_score: int) -> list[int]:
        return sorted(
            search._prune_candidates(make_batch([8, 6]), np.array([min_score]), bucket)[
                1
            ]
        )

    bucket = make_batch([0, 10], [8, 6], [-10, 0], [4, 3], [0, 1])
    assert get_candidates(101) == []
    assert get_candidates(99) == [1, 3]
    assert get_candidates(55) == [0, 1]
