from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landsieve.llm.huffman import HuffmanCode, compute_code_lengths


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=8), st.integers(3, 5))
def test_length_limited_code_is_optimal(counts, max_bits):
    counts = np.array(sorted(counts, reverse=True))
    all_lengths = map(
        np.array,
        itertools.combinations_with_replacement(range(1, max_bits + 1), len(counts)),
    )
    min_cost = min(
        counts @ lengths for lengths in all_lengths if (0.5**lengths).sum() <= 1
    )
    lengths = compute_code_lengths(counts, max_bits)
    assert lengths.max() <= max_bits and (0.5 ** lengths.astype(int)).sum() == 1
    assert counts @ lengths == min_cost


def test_codewords_are_canonical():
    code = HuffmanCode(compute_code_lengths(np.array([1, 0, 8, 1, 2]), 8))
    assert code.lengths.tolist() == [3, 0, 1, 3, 2]
    payload, _, bit_offsets = code.encode(np.array([2, 4, 0, 3]), np.array([0, 4]))
    assert (payload.tolist(), bit_offsets.tolist()) == (
        [0b0_10_110_11, 0b1_0000000],
        [0, 1, 3, 6],
    )


@pytest.mark.parametrize("max_bits", [6, 25])
def test_blocks_decode_independently_from_checkpoints(max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    ids = np.random.default_rng(0).integers(40, size=1000)
    payload, _, bit_offsets = code.encode(ids, np.array([0, 1000]))
    assert code.lengths.max() == max_bits
    decoded = code.decode(payload, bit_offsets[[900, 13, 500]], np.array([100, 7, 50]))
    assert decoded.tolist() == [*ids[900:], *ids[13:20], *ids[500:550]]


def test_rejects_insufficient_max_bits():
    with pytest.raises(ValueError, match="max_bits"):
        compute_code_lengths(np.ones(9, int), 3)
