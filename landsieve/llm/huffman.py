"""Canonical, length-limited Huffman coding of token ids, vectorized across blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from landsieve.llm.tasks import sizes_to_offsets

# A codeword plus its offset of up to 7 bits within its first byte must fit in 32 bits.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the codeword lengths of an optimal prefix code limited to ``max_bits``; unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When counts are tied, the smaller id
    gets the longer codeword. If only one id occurs, it gets one bit.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"max_bits must be enough for {len(used_ids)} ids, and at most {MAX_CODE_BITS}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(1, 2 * len(used_ids) - 2)
    for is_leaf in reversed(levels):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code. Codewords are ordered by length and then by id, so the lengths fully define it."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")].astype(
            np.uint32
        )
        # Number of maximum-length bit patterns that have each codeword as a prefix.
        self._patterns = 1 << (self._bits - lengths[self._ids].astype(np.int64))

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the id runs delimited by ``offsets``, most significant bit first, padding each to a byte boundary.

        Returns the encoded bytes, the byte offsets of the runs, and the bit offset of each id.
        """
        unpadded_offsets = sizes_to_offsets(self.lengths[ids])
        byte_offsets = sizes_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) // 8)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - unpadded_offsets[offsets])[:-1], np.diff(offsets)
        )

        # A codeword spans at most two 32-bit cells: the one it starts in and the next.
        cells = bit_offsets >> 5
        shifted = self._left_aligned[ids] >> (bit_offsets & 31).view(np.uint64)
        cell_starts = np.flatnonzero(np.diff(cells, prepend=-1))
        packed = np.bitwise_or.reduceat(shifted, cell_starts)
        cells = cells[cell_starts]
        output = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        output[cells] = packed >> 32
        output[cells + 1] |= packed & 0xFFFFFFFF
        return (
            output.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            bit_offsets,
        )

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode and concatenate the blocks that start at bit offsets ``checkpoints`` and contain ``sizes`` ids.

        Blocks are independent, so they are decoded in lockstep with one table lookup per step.
        """
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=1).astype(np.int64)
        order = np.argsort(-sizes, kind="stable")
        offsets = sizes_to_offsets(sizes)
        bit_offsets = checkpoints[order].astype(np.int64)
        output_offsets = offsets[order]
        ids = np.empty(offsets[-1], np.uint32)
        for step, n_active in enumerate(
            np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        ):
            cursors = bit_offsets[:n_active]
            decoded = self._table[
                windows[cursors >> 3] >> (32 - self._bits - (cursors & 7))
                & (len(self._table) - 1)
            ]
            ids[output_offsets[:n_active] + step] = decoded
            cursors += self.lengths[decoded]
        return ids

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._ids] = sizes_to_offsets(self._patterns)[:-1].astype(
            np.uint64
        ) << (64 - self._bits)
        return codewords

    @cached_property
    def _table(self) -> np.ndarray:
        return np.repeat(self._ids, self._patterns)
