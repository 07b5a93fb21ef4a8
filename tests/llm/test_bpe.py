from __future__ import annotations

import random
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from landsieve.llm.bpe import ByteBpe, Vocabulary, read_ranks
from landsieve.llm.inputs import resolve_tokenizer_path
from landsieve.llm.words import WordCache
from tests.llm import brute_force

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0    　​",
    "  ",
    "'s",
    "'",
    "a",
    "é",
    "à",
    "7",
    "=",
    "the",
]
TEXTS = st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join))


@cache
def vocabulary(name: str) -> Vocabulary:
    return Vocabulary(read_ranks(resolve_tokenizer_path(name)))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@settings(deadline=None, database=None, max_examples=200)
@given(texts=st.lists(TEXTS, max_size=8))
def test_backtracking_encoder_matches_tiktoken(name, texts):
    ids = vocabulary(name).encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(
        map(brute_force.merging_encoder(name).encode_ordinary, texts)
    )
    assert vocabulary(name).decode_lists(ids[1:]).to_pylist() == [
        text.encode() for text in texts[1:]
    ]


@pytest.mark.parametrize("seed", range(20))
def test_handles_unreachable_tokens_and_out_of_order_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(40)
    )
    ranks = BYTE_VOCAB | {token: 256 + k for k, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "drawn",
        pat_str=brute_force.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    texts = ["".join(rng.choices("abc", k=length)) for length in range(1, 80)]
    assert Vocabulary(ranks).encode_texts(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_encoding_cost_is_linear_in_pre_token_length(monkeypatch):
    encoder = vocabulary("byte_bpe_50k.tiktoken")
    checked_pairs = []
    original_compatible = encoder._compatible
    monkeypatch.setattr(
        encoder,
        "_compatible",
        lambda *pair: checked_pairs.append(pair) or original_compatible(*pair),
    )
    piece = "".join(random.Random(0).choices("aeiourst", k=30_000))
    assert encoder.encode_piece(piece) == brute_force.merging_encoder(
        "byte_bpe_50k.tiktoken"
    ).encode_ordinary(piece)
    assert len(checked_pairs) < 3 * len(piece)


def test_cache_eviction_does_not_change_results():
    word_cache = WordCache(
        lambda words: [word.upper().encode() for word in words], max_bytes=300
    )
    for text in ("a b c", "c d a", "", "a b e f"):
        assert (
            word_cache.rewrite(pa.array([text, text])).to_pylist()
            == [text.upper().encode()] * 2
        )


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe(spark, {b"a": 0})
