"""Tokenize texts with a ``tokenizers`` file, caching the token ids of each distinct word."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from landsieve.llm.tasks import PerWorker, batch_function, text_or_empty
from landsieve.llm.words import WordCache, split_words

# Sample text covering every kind of word boundary, used to validate a tokenizer.
PROBE_TEXT = "It's  one of the\n\n12 things, \t(in a  'list') .\n"

# Words are batched into one tokenizer call, delimited by this noncharacter registered as a special token.
SEPARATOR, WORDS_PER_CALL = "\uffff", 64


def read_tokenizer(path: str | Path) -> str:
    """Load a tokenizer as JSON with truncation and padding disabled. Raises ValueError if its tokens span words."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = PROBE_TEXT + "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    words = split_words(pa.array([probe]))
    encoded_text, *encoded_words = _encode(
        tokenizer, [probe, *words.distinct.take(words.sequence).to_pylist()]
    )
    if tokenizer.pre_tokenizer is None or encoded_text != b"".join(encoded_words):
        raise ValueError(f"{path} does not tokenize word by word")
    return tokenizer.to_str()


def make_token_encoder(
    spark: SparkSession, tokenizer_path: str | Path
) -> Callable[[Column | str], Column]:
    """Return a column function that encodes text as a binary value of packed little-endian uint32 token ids.

    No special tokens are added. Null or empty texts produce no ids.
    """
    cache = PerWorker(spark, _build_token_id_cache, read_tokenizer(tokenizer_path))

    def tokenize(texts: pa.Array) -> pa.Array:
        return cache.get().rewrite(texts)

    return lambda text: batch_function(tokenize, "binary")(text_or_empty(text))


def _build_token_id_cache(description: str) -> WordCache:
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    base_tokenizer = Tokenizer.from_str(description)
    batch_tokenizer = Tokenizer.from_str(description)
    batch_tokenizer.add_special_tokens([SEPARATOR])

    def encode_batch(words: Sequence[str]) -> list[bytes]:
        joined = SEPARATOR.join(words)
        if joined.count(SEPARATOR) >= len(words):
            return _encode(base_tokenizer, words)
        (encoding,) = batch_tokenizer.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        separator_offsets = (
            4 * np.flatnonzero(ids == batch_tokenizer.token_to_id(SEPARATOR))
        ).tolist()
        packed = ids.tobytes()
        return [
            packed[prev_sep + 4 : next_sep]
            for prev_sep, next_sep in pairwise([-4, *separator_offsets, len(packed)])
        ]

    return WordCache(
        lambda words: [
            ids
            for batch in batched(words, WORDS_PER_CALL)
            for ids in encode_batch(batch)
        ]
    )


def _encode(tokenizer: Tokenizer, words: Sequence[str]) -> list[bytes]:
    return [
        array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        for word in words
    ]
