"""Count tokens per document from pre-token frequencies, without building token id lists."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from tokenizers import Tokenizer

from landsieve.config import TuningSetting
from landsieve.llm.tasks import (
    PerWorker,
    batch_function,
    offsets,
    slice_by_size,
    text_or_empty,
)
from landsieve.llm.tokenizing import read_tokenizer
from landsieve.llm.words import WordCache, split_words
from landsieve.runtime import materialize

# Maximum length of a broadcast pre-token. Together with the row limit, this caps the broadcast table size.
BROADCAST_PRE_TOKEN_BYTES = 48
# Delimits a word's pre-tokens in the cache. This byte never occurs in UTF-8.
SEPARATOR = b"\xff"

PARTIAL_COUNTS_SCHEMA = (
    "row_no bigint, doc_id bigint, pre_token binary, n bigint, n_bytes bigint"
)


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` using a ``tokenizers`` file, without adding special tokens.

    Subword counts are computed once per distinct pre-token in the corpus, then joined to each
    document's pre-token frequencies. A size-limited table of the most frequent pre-tokens is
    broadcast and joined map-side, so common words do not become hot keys. The remaining
    pre-tokens use a shuffle join.

    Null or empty texts have zero bytes and tokens, and a special token in a text counts as one token.
    Each input row produces one output row, including duplicates and rows with a null id.
    """
    spark = docs.sparkSession
    splitter = PerWorker(spark, _TwoStageTokenizer, read_tokenizer(tokenizer_path))
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return splitter.get().count_pieces(pre_tokens)

    def with_piece_counts(pre_tokens: DataFrame) -> DataFrame:
        return pre_tokens.select(
            "pre_token",
            batch_function(count_pieces, "bigint")("pre_token").alias("pieces"),
        )

    candidates = texts.select("text").mapInArrow(
        partial(_find_repeated_pre_tokens, splitter), "pre_token binary, n bigint"
    )
    common = PerWorker(
        spark,
        pa.Table.combine_chunks,
        with_piece_counts(_select_most_frequent(candidates)).toArrow(),
    )
    # The task that assigns a row number also materializes its partial counts, so a retry cannot mix up rows.
    numbered = texts.select(monotonically_increasing_id().alias("row_no"), "*")
    partial_counts = materialize(
        numbered.mapInArrow(
            partial(_compute_partial_counts, splitter, common), PARTIAL_COUNTS_SCHEMA
        ),
        compression="zstd",
    )

    rare = partial_counts.filter("pre_token IS NOT NULL")
    rare_piece_counts = materialize(
        with_piece_counts(rare.select("pre_token").distinct()), compression="zstd"
    )
    return (
        rare.join(rare_piece_counts, "pre_token")
        .selectExpr("row_no", "n * pieces AS n")
        .unionByName(
            partial_counts.filter("pre_token IS NULL").drop("pre_token"),
            allowMissingColumns=True,
        )
        .groupBy("row_no")
        .agg(
            expr("max(doc_id) AS doc_id"),
            expr("max(n_bytes) AS n_bytes"),
            expr("sum(n) AS n_tokens"),
        )
        .drop("row_no")
    )


class _TwoStageTokenizer:
    """Worker-side tokenizer that runs pre-tokenization and subword counting as separate steps."""

    def __init__(self, description: str) -> None:
        tokenizer = Tokenizer.from_str(description)
        self._model = tokenizer.model
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._special = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})").split
        self._memo = WordCache(lambda words: list(map(self._pre_tokens, words)))

    def occurrences(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, plus the text index and pre-token index of each occurrence."""
        words = split_words(texts)
        by_word = pc.split_pattern(
            self._memo.look_up(words.distinct).cast(pa.binary()), SEPARATOR
        )
        encoded = by_word.values.dictionary_encode()
        ordered_indices = pa.ListArray.from_arrays(
            by_word.offsets, encoded.indices
        ).take(words.sequence)
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(offsets(ordered_indices)[words.bounds])
        )
        return encoded.dictionary, text_idx, ordered_indices.values.to_numpy()

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        strings = pre_tokens.cast(pa.string()).to_pylist()
        return pa.array(
            [
                (
                    1
                    if pre_token in self._special
                    else len(self._model.tokenize(pre_token))
                )
                for pre_token in strings
            ],
            "int64",
        )

    def _pre_tokens(self, word: str) -> bytes:
        pre_tokens = []
        for part in self._around_special(word):
            if part in self._special:
                pre_tokens.append(part)
            else:
                pre_tokens += (
                    pre_token
                    for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(
                        self._normalize(part)
                    )
                )
        return SEPARATOR.join(map(str.encode, pre_tokens))


def _find_repeated_pre_tokens(
    splitter: PerWorker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidates for the broadcast table. The selection affects shuffle size but not token counts."""
    for batch in batches:
        for chunk in slice_by_size(batch["text"]):
            pre_tokens, _, pre_token_idx = splitter.get().occurrences(
                batch["text"][chunk]
            )
            counts = np.bincount(pre_token_idx, minlength=len(pre_tokens))
            is_candidate = (counts > 1) & (
                np.diff(offsets(pre_tokens)) <= BROADCAST_PRE_TOKEN_BYTES
            )
            yield pa.record_batch({"pre_token": pre_tokens, "n": counts}).filter(
                is_candidate
            )


def _select_most_frequent(counts: DataFrame) -> DataFrame:
    """Select the most frequent pre-tokens within the broadcast row limit, using a histogram to avoid a sort."""
    bucketed = materialize(
        counts.groupBy("pre_token").agg(expr("floor(8 * log2(sum(n))) AS level"))
    )
    remaining_rows = TuningSetting.BROADCAST_ROWS.of(counts.sparkSession)
    for level, n_pre_tokens in sorted(
        bucketed.groupBy("level").count().collect(), reverse=True
    ):
        remaining_rows -= n_pre_tokens
        if remaining_rows < 0:
            return bucketed.filter(f"level > {level}")
    return bucketed


def _compute_partial_counts(
    splitter: PerWorker, common: PerWorker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each text, yield a token subtotal for its common pre-tokens and a frequency row per rare pre-token."""
    common_pre_tokens, common_piece_counts = common.get().columns
    for batch in batches:
        for chunk in slice_by_size(batch["text"]):
            row_no, doc_ids, texts = batch[chunk].columns
            pre_tokens, text_idx, pre_token_idx = splitter.get().occurrences(texts)
            pairs, frequency = np.unique(
                text_idx << 32 | pre_token_idx, return_counts=True
            )
            text_idx = pairs >> 32
            pre_token_idx = pairs & 0xFFFFFFFF
            piece_counts = (
                common_piece_counts.take(pc.index_in(pre_tokens, common_pre_tokens))
                .fill_null(-1)
                .to_numpy()
            )
            piece_counts = piece_counts[pre_token_idx]
            is_rare = piece_counts < 0
            yield pa.record_batch(
                {
                    "row_no": row_no,
                    "doc_id": doc_ids,
                    "pre_token": pa.nulls(len(doc_ids), pa.binary()),
                    "n": np.bincount(
                        text_idx, frequency * piece_counts.clip(0), len(doc_ids)
                    ).astype(np.int64),
                    "n_bytes": np.diff(offsets(texts)),
                }
            )
            yield pa.record_batch(
                {
                    "row_no": row_no.take(text_idx[is_rare]),
                    "doc_id": pa.nulls(is_rare.sum(), pa.int64()),
                    "pre_token": pre_tokens.take(pre_token_idx[is_rare]),
                    "n": frequency[is_rare],
                    "n_bytes": pa.nulls(is_rare.sum(), pa.int64()),
                }
            )
