"""Linear-time byte-level BPE that produces the same token ids as standard pairwise merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that the pair is the encoding of its own concatenated bytes (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The encoder therefore tries the longest matching token, falls
back to shorter ones until one is compatible with the previous token, and backtracks if none is.
"""

from __future__ import annotations

import base64
import math
import weakref
from array import array
from functools import partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from landsieve.kernels.arrow import struct
from landsieve.llm.tasks import (
    PerWorker,
    batch_function,
    offsets,
    pack,
    text_or_empty,
    unpack,
)
from landsieve.llm.words import WordCache

# Pre-tokenization pattern for GPT-2 style vocabularies: contractions, words, numbers, symbols and whitespace.
# The letter and number classes depend on the Unicode version of the installed ``regex`` package.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHED_PAIRS = 500_000


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """Column functions for BPE encoding and decoding with a given vocabulary. No shuffle is required."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        vocabulary = PerWorker(spark, Vocabulary, ranks)

        def encode_bpe(texts: pa.Array) -> pa.Array:
            return vocabulary.get().encode_texts(texts)

        def decode_bpe(ids: pa.Array) -> pa.Array:
            return vocabulary.get().decode_lists(ids)

        def round_trip_bpe(texts: pa.Array) -> pa.Array:
            decoded = decode_bpe(ids := encode_bpe(texts))
            return struct(
                ids=ids,
                decoded=decoded,
                lossless=pc.equal(decoded, texts.cast(pa.binary())),
            )

        self._encode = batch_function(encode_bpe, "array<int>")
        self._decode = batch_function(decode_bpe, "binary")
        self._round_trip = batch_function(
            round_trip_bpe,
            "struct<ids: array<int>, decoded: binary, lossless: boolean>",
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length to token ids, with no special-token handling. Null or empty text yields no ids."""
        return self._encode(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null lists, null ids and out-of-vocabulary ids yield no bytes."""
        return self._decode(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the token ``ids``, their ``decoded`` bytes, and whether these match the text (``lossless``).

        Emits one row per input row, including duplicates and rows with a null id.
        """
        return docs.select(
            "doc_id", self._round_trip(text_or_empty()).alias("trip")
        ).select("doc_id", "trip.*")


class Vocabulary:
    """Worker-side BPE vocabulary. Bytes are stored as Latin-1 characters because the automaton requires strings."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._rank = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        # A sentinel id past the vocabulary maps to the empty string. It precedes every piece and replaces unknown ids.
        self._nothing = max(ranks.values()) + 1
        self._spelling = [""] * (self._nothing + 1)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_text, token in self._rank.items():
            self._spelling[token] = token_text
            self._automaton.add_word(token_text, token)
        self._bytes = pa.array(
            [token_text.encode("latin-1") for token_text in self._spelling],
            pa.large_binary(),
        )
        self._widest = max(map(len, self._spelling))
        self._shorter = [
            self._longest(token_text[:-1]) for token_text in self._spelling
        ]
        self._pairs: dict[int, bool] = {}
        self._split = regex.compile(SPLIT_PATTERN).findall
        # Avoid a reference cycle so that the cache is freed as soon as the worker releases the vocabulary.
        self._memo = WordCache(partial(Vocabulary._encode_words, weakref.proxy(self)))

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        ids, list_offsets = unpack(self._memo.rewrite(texts), np.int32)
        return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), ids)

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        list_offsets = offsets(id_lists)
        ids = (
            id_lists.values[list_offsets[0] : list_offsets[-1]]
            .fill_null(self._nothing)
            .to_numpy()
        )
        data, byte_offsets = unpack(
            self._bytes.take(
                np.where((ids >= 0) & (ids < self._nothing), ids, self._nothing)
            )
        )
        return pack(data, byte_offsets[list_offsets - list_offsets[0]])

    def encode_piece(self, piece: str) -> list[int]:
        """Encode one pre-token to token ids.

        Only one compatible sequence ends at any position, so a position found to be a dead end is
        never revisited. This bounds the work per byte by a constant.
        """
        if piece in self._rank:
            return [self._rank[piece]]
        token_texts = self._spelling
        prefix_tokens = self._shorter
        max_token_len = self._widest
        tokens = [self._nothing]
        dead_ends = set()
        position = 0
        token = self._longest(piece[:max_token_len])
        while position < len(piece):
            if token is None:
                dead_ends.add(position)
                position -= len(token_texts[tokens[-1]])
                token = prefix_tokens[tokens.pop()]
                continue
            end = position + len(token_texts[token])
            if end in dead_ends or not self._compatible(tokens[-1], token):
                token = prefix_tokens[token]
            else:
                tokens.append(token)
                position = end
                token = self._longest(piece[end : end + max_token_len])
        return tokens[1:]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = []
        for word in words:
            ids = array("i")
            for piece in self._split(word):
                ids.extend(self.encode_piece(piece.encode().decode("latin-1")))
            encoded.append(ids.tobytes())
        return encoded

    def _longest(self, text: str) -> int | None:
        """Return the id of the longest token that is a prefix of ``text``, if any."""
        for length in range(self._automaton.longest_prefix(text), 0, -1):
            if (token := self._automaton.get(text[:length], None)) is not None:
                return token
        return None

    def _compatible(self, left: int, right: int) -> bool:
        key = left << 32 | right
        if (is_compatible := self._pairs.get(key)) is None:
            if len(self._pairs) >= MAX_CACHED_PAIRS:
                self._pairs.clear()
            is_compatible = self._pairs[key] = self._stay_apart(
                self._spelling[left], self._spelling[right]
            )
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether merging the bytes of two tokens by rank, leftmost first, yields the same two tokens."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [self._rank.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            if (min_rank := min(ranks)) == math.inf:
                break
            merge_idx = ranks.index(min_rank)
            parts[merge_idx : merge_idx + 2] = [self._spelling[min_rank]]
        return parts == ([left, right] if left else [right])
