"""Find and redact credentials, using a trigram index to prefilter the texts each rule runs on.

The index is partitioned by document, like search engine segments: each task indexes a slice of
texts, intersects its posting lists and verifies the candidates locally. This avoids a shuffle, and
a trigram that appears in every text does not become a hot key.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from landsieve.llm.tasks import batch_function, text_or_empty
from landsieve.llm.trigrams import TrigramIndex, query_for


@dataclass(frozen=True)
class SecretRule:
    """Regex rule that detects one kind of secret.

    The secret is capture ``group`` of each leftmost, non-overlapping match, and must have at least
    ``min_length`` characters. A finding spans the secret, or the entire match (such as the key name too)
    if ``whole_match`` is set. Only the secret is redacted.
    Patterns use Python syntax, with ASCII semantics for case folding, ``\\w``, ``\\d``, ``\\s`` and ``\\b``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of other common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:(?:[^-]|-(?!----))*+-----END [A-Z ]{1,32}-----)?",
    ),
    SecretRule("github", r"\bgh[opsru]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{22,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)authorization:\x20*bearer\x20+([\w.~+/=-]{16,})", group=1
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:([^\s:/@]{3,128})@", group=1),
)

RULES = BASE_RULES + FORMAT_RULES

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scan each row's full text and return ``doc_id`` and ``spans`` (``kind``, ``start``, exclusive ``end``).

    Offsets are zero-based and in code points. Spans are sorted by start, then by rule, and spans from
    different rules may overlap. A null or empty text has no spans. Duplicate rows are preserved.
    """
    scanner = _Scanner(rules)

    def find_secret_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = scanner.scan(texts)
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        return pa.array(
            [spans_by_row.get(row_idx, []) for row_idx in range(len(texts))],
            pa.list_(span_type),
        )

    return docs.select(
        "doc_id",
        batch_function(find_secret_spans, SPANS_SCHEMA)(text_or_empty()).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlapping spans. All other data is unchanged."""
    scanner = _Scanner([replace(rule, whole_match=False) for rule in rules])

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row_idx, spans in scanner.scan(texts).items():
            text = texts[row_idx].as_py()
            segments = []
            cursor = 0
            for _, start, end in spans:
                if start >= cursor:
                    segments.append(text[cursor:start])
                cursor = max(cursor, end)
            redacted_texts[row_idx] = placeholder.join([*segments, text[cursor:]])
        return pa.array(redacted_texts, pa.string())

    return docs.withColumn(
        "text",
        coalesce(batch_function(redact_batch, "string")(text_or_empty()), "text"),
    )


class _Scanner:
    """Compiled rules and their trigram queries. A rule with no required trigrams runs on every text."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._queries = list(map(query_for, self._patterns))
        self._trigrams = {
            trigram for query in self._queries for trigram in query.trigrams()
        }

    def scan(self, texts: pa.Array) -> dict[int, list[tuple[str, int, int]]]:
        """Return sorted spans keyed by row index, omitting texts with no findings."""
        index = TrigramIndex(texts, self._trigrams)
        spans_by_row = defaultdict(list)
        strings = texts.to_pylist()
        for rule, pattern, query in zip(self._rules, self._patterns, self._queries):
            for row_idx in index.candidates(query).tolist():
                for match in pattern.finditer(strings[row_idx]):
                    start, end = match.span(rule.group)
                    if end - start >= rule.min_length:
                        spans_by_row[row_idx].append(
                            (
                                rule.kind,
                                *(match.span() if rule.whole_match else (start, end)),
                            )
                        )
        return {
            row_idx: sorted(spans, key=lambda span: span[1])
            for row_idx, spans in spans_by_row.items()
        }
