"""Prefilter regex searches with a trigram index and boolean queries that every match must satisfy.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three UTF-8
bytes with ASCII letters lowercased, so one index supports patterns regardless of case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landsieve.llm.tasks import unpack

# A subpattern is expanded into its exact matches as long as there are at most this many.
MAX_EXACT_STRINGS = 16
# Character classes larger than this, such as [0-9], are not expanded.
MAX_CHAR_CLASS_SIZE = 6
BYTES_PER_STEP = 2**18


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of ``terms`` if ``needs_all`` is set, otherwise an OR. Each term is a trigram or a subquery."""

    needs_all: bool
    terms: frozenset[TrigramQuery | bytes]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def all_of(terms: Iterable[TrigramQuery | bytes]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def query_for(pattern: re.Pattern[str]) -> TrigramQuery:
    """Build the prefilter query for a pattern compiled with ``re.ASCII``, falling back to ``MATCH_ALL``."""
    return _analyze_sequence(_parser.parse(pattern.pattern, pattern.flags)).query()


class TrigramIndex:
    """Inverted index from each given trigram to the sorted indices of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]) -> None:
        self._n_texts = len(texts)
        is_indexed = np.zeros(2**24, bool)
        is_indexed[[int.from_bytes(trigram, "little") for trigram in trigrams]] = True
        data, offsets = unpack(pc.ascii_lower(texts))
        windows = np.ndarray(
            len(data), "<u4", np.concatenate([data, np.zeros(4, np.uint8)]), strides=1
        )
        postings = [np.zeros(0, np.int64)]
        for start in range(0, len(data), BYTES_PER_STEP):
            codes = windows[start : start + BYTES_PER_STEP] & np.int64(0xFFFFFF)
            positions = np.flatnonzero(is_indexed.take(codes))
            text_idx = offsets.searchsorted(start + positions, "right") - 1
            postings.append(
                np.unique(
                    (codes[positions] << 32 | text_idx)[
                        start + positions + 3 <= offsets[text_idx + 1]
                    ]
                )
            )
        self._postings = np.unique(np.concatenate(postings))

    def candidates(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy a query, using posting list intersections and unions."""
        if isinstance(query, bytes):
            code = int.from_bytes(query, "little")
            return (
                self._postings[
                    slice(*self._postings.searchsorted([code << 32, code + 1 << 32]))
                ]
                & 0xFFFFFFFF
            )
        if not query.terms:
            return np.arange(self._n_texts if query.needs_all else 0)
        posting_lists = sorted(map(self.candidates, query.terms), key=len)
        return reduce(np.intersect1d if query.needs_all else np.union1d, posting_lists)


@dataclass(frozen=True)
class _PatternInfo:
    """Analysis of a subpattern: its exact matches (``spellings``) if known, otherwise a required query (``needs``)."""

    spellings: frozenset[bytes] | None = None
    needs: TrigramQuery = MATCH_ALL

    def query(self) -> TrigramQuery:
        if self.spellings is None:
            return self.needs
        return any_of(
            all_of(text[k : k + 3] for k in range(len(text) - 2))
            for text in self.spellings
        )


_EMPTY = _PatternInfo(frozenset({b""}))


def _analyze_sequence(nodes: Iterable[tuple]) -> _PatternInfo:
    return _concat_patterns(
        [_analyze_node(opcode.name, argument) for opcode, argument in nodes]
    )


def _concat_patterns(parts: Sequence[_PatternInfo]) -> _PatternInfo:
    """Concatenate adjacent exact-match sets where possible, to capture trigrams that span subpatterns."""
    queries, current = [], _EMPTY
    for part in parts:
        if (
            None in (current.spellings, part.spellings)
            or len(current.spellings) * len(part.spellings) > MAX_EXACT_STRINGS
        ):
            queries.append(current.query())
            current = part
        else:
            current = _PatternInfo(
                frozenset(a + b for a in current.spellings for b in part.spellings)
            )
    return (
        _PatternInfo(needs=all_of([*queries, current.query()])) if queries else current
    )


def _analyze_node(opcode: str, argument: object) -> _PatternInfo:
    match opcode, argument:
        case "LITERAL", code:
            return _analyze_char_class([code])
        case "IN", members if all(
            member.name in ("LITERAL", "RANGE") for member, _ in members
        ):
            ranges = [
                range(v, v + 1) if member.name == "LITERAL" else range(v[0], v[1] + 1)
                for member, v in members
            ]
            return (
                _analyze_char_class(code for span in ranges for code in span)
                if sum(map(len, ranges)) <= MAX_CHAR_CLASS_SIZE
                else _PatternInfo()
            )
        case "SUBPATTERN", (_, added_flags, _, nodes) if not added_flags & re.UNICODE:
            return _analyze_sequence(nodes)
        case "BRANCH", (_, branches):
            alternatives = list(map(_analyze_sequence, branches))
            if any(alt.spellings is None for alt in alternatives):
                return _PatternInfo(needs=any_of(alt.query() for alt in alternatives))
            return _PatternInfo(
                frozenset().union(*(alt.spellings for alt in alternatives))
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            nodes,
        ):
            subpattern = _analyze_sequence(nodes)
            if (min_count, max_count) == (0, 1) and subpattern.spellings is not None:
                return _PatternInfo(subpattern.spellings | {b""})
            return _concat_patterns(
                [subpattern] * min(min_count, 3)
                + ([] if min_count == max_count <= 3 else [_PatternInfo()])
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return _EMPTY
    return _PatternInfo()


def _analyze_char_class(code_points: Iterable[int]) -> _PatternInfo:
    return _PatternInfo(
        frozenset(
            chr(code).encode(errors="surrogatepass").lower() for code in code_points
        )
    )
