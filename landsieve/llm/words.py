"""Split texts into words, so a tokenizer runs once per distinct word instead of once per text."""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landsieve.llm.tasks import pack, unpack

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# ASCII punctuation that ends a word when it follows a letter. Excludes characters used in special tokens.
PUNCTUATION_BYTES = tuple(set(string.punctuation.encode()) - set(b"|<>[]_/"))

MAX_CACHE_BYTES = 96 * 2**20


class Words(NamedTuple):
    """Dictionary-encoded words. Text k consists of ``distinct[sequence[bounds[k]:bounds[k + 1]]]``."""

    distinct: pa.Array
    sequence: pa.Array
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split before each space or newline that follows non-whitespace, and between ``[a-z]`` and punctuation.

    The split is lossless: words keep their leading whitespace. No token spans a split, provided the
    tokenizer separates letters from punctuation and either drops whitespace or attaches it to what follows.
    """
    data, text_offsets = unpack(texts)
    candidates = np.flatnonzero(
        np.isin(np.arange(256), [*b" \n", *PUNCTUATION_BYTES])[data]
    )
    prev_byte = data[candidates - 1]
    second_prev_byte = data[np.maximum(candidates - 2, 0)]
    after_space = (prev_byte <= ord(" ")) | (prev_byte >= 0x80) & np.isin(
        second_prev_byte, WIDE_SPACE_BYTES
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[
        candidates[after_letter | ~after_space & (data[candidates] <= ord(" "))]
    ] = is_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_start)
    words = pack(data, word_offsets).view(pa.string()).dictionary_encode()
    return Words(
        words.dictionary, words.indices, word_offsets.searchsorted(text_offsets)
    )


class WordCache:
    """Size-limited cache of ``translate`` results, used to rewrite texts word by word."""

    def __init__(
        self,
        translate: Callable[[list[str]], list[bytes]],
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._translate = translate
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"word": pa.string(), "translation": pa.large_binary()}
        ).empty_table()

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated word translations for each text."""
        words = split_words(texts)
        data, word_offsets = unpack(self.look_up(words.distinct).take(words.sequence))
        return pack(data, word_offsets[words.bounds])

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return translations for the given distinct words. If the cache overflows, all other entries are evicted."""
        positions = pc.index_in(self._known["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        translations = pa.array(
            self._translate(new_words.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        result = pa.concat_arrays(
            [
                *self._known["translation"].filter(positions.is_valid()).chunks,
                translations,
            ]
        )
        result = result.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
        self._known = pa.concat_tables(
            [
                self._known,
                pa.table([new_words, translations], schema=self._known.schema),
            ]
        )
        if self._known.nbytes > self._max_bytes:
            self._known = pa.table([words, result], schema=self._known.schema)
        return result
