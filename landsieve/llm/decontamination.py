"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

A text's *template* is its case-normalized words without punctuation, with a typed placeholder for each
number, name and unit. Sliding windows over document and item templates are joined on their hashes.
Matches with the same offset between document and item form an *alignment*. An alignment is consistent
if it maps each item value to a single replacement, and distinct names to distinct names.

Many items may share a passage, such as an instruction. Such a passage is indexed once, as its own item,
so a document is joined to that passage and otherwise only to the items whose other windows it contains.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    get,
    lit,
    regexp_extract_all,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from landsieve.config import TuningSetting
from landsieve.llm.tasks import broadcast_if_small
from landsieve.operators.skew import join_null_safe, lookup_join
from landsieve.runtime import materialize, stored_bytes

NUMBER, NAME, UNIT = SLOTS = ("<number>", "<name>", "<unit>")

# Kana and Han are written without spaces, so each character is treated as a word.
UNSPACED_SCRIPT_RANGES = r"぀-ヿ㐀-鿿"
WORD = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]++|\p{{N}}++(?:[.,]\p{{N}}++)*+|[{UNSPACED_SCRIPT_RANGES}]"

# English number words, and common units of length, area, mass, volume, time and money.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".upper().split()
UNITS = """mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles mph acre acres hectare hectares
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees""".upper().split()

# Size of the pre-join Bloom filter in 64-bit words, independent of the benchmark's size.
FILTER_WORDS = 2**19

# Position of each word's first occurrence. Identical for consistent variants of a text.
FIRST_OCCURRENCE_EXPR = "transform(words, word -> array_position(words, word))"

DOCUMENT_KEY = ("doc_id", "digest")


@dataclass(frozen=True)
class BenchmarkIndex:
    """Index of the template windows of a benchmark table with ``item_id`` and ``text`` columns.

    A document contains an item if matching windows of ``window`` words cover ``min_words`` of the item's
    words, or all of a shorter item. A window counts if its alignment is consistent, or if it appears
    verbatim in any item. A template window with fewer than ``min_literal`` literal words is too generic,
    so it is matched on its actual values instead.

    ``windows`` is looked up by hash. ``shared`` holds each item's windows in shared passages, if there
    are any, and is looked up by item. ``spellings`` holds a hash of each window's words for verbatim matching.
    """

    windows: DataFrame
    shared: DataFrame | None
    spellings: DataFrame
    window: int
    min_literal: int

    @classmethod
    def of(
        cls,
        items: DataFrame,
        window: int = 8,
        min_words: int = 13,
        min_literal: int = 3,
        max_sharing: int = 64,
    ) -> BenchmarkIndex:
        """Build an index of benchmark items. Items that are null or shorter than a window never match.

        Consistent variants of an item, including exact duplicates, are indexed once under the smallest id.
        Passages whose windows occur in more than ``max_sharing`` items are deduplicated in the same way,
        so a document containing only such a passage matches one item instead of all of them.
        """
        if not 0 <= min_literal <= window or window < 1:
            raise ValueError(
                "window must be positive, and min_literal from 0 to window"
            )
        # Names look like ordinary words in lowercased documents, so index each item with and without name placeholders.
        cased, uncased = (
            _build_templates(items, col("item_id"), with_names=flag)
            for flag in (True, False)
        )
        templates = materialize(cased.union(uncased))
        first_occurrences = expr(FIRST_OCCURRENCE_EXPR)
        form_hash = xxhash64(
            transform(
                _window_starts(window),
                lambda pos: _window_hash(pos, window, min_literal),
            ),
            first_occurrences,
        )
        windows = (
            templates.groupBy(form_hash.alias("form"))
            .agg(
                expr("min(struct(item_id IS NULL, item_id, words, template)) AS first")
            )
            .select("form", "first.*")
            .withColumn("item_at", explode(_window_starts(window)))
            .withColumn("hash", _window_hash(col("item_at"), window, min_literal))
            .selectExpr(
                "hash",
                "item_id",
                "form",
                "item_at",
                f"least({min_words}, size(words)) AS needed",
                f"slice(template, item_at + 1, {window}) AS kinds",
                f"slice(words, item_at + 1, {window}) AS originals",
            )
        )
        verbatim_hashes = transform(
            _window_starts(window),
            lambda pos: xxhash64(F.slice("words", pos + 1, window)),
        )
        verbatim_index = _materialize_uncompressed(
            templates.select(explode(verbatim_hashes).alias("spelling")).distinct()
        )
        return cls(
            *_deduplicate_passages(
                _materialize_uncompressed(windows), window, max_sharing
            ),
            verbatim_index,
            window,
            min_literal,
        )

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return one row per document and matched ``item_id``, with word counts ``n_words`` (matched) and ``n_changed``.

        Documents are keyed by ``doc_id`` and the ``digest`` of their text, which distinguishes rows sharing an id.
        """
        slots_expr = f"filter(covered, word -> word.kind IN {SLOTS})"
        replacements_expr = f"array_distinct(transform({slots_expr}, word -> struct(word.kind, word.original, word.found)))"
        new_names_expr = f"filter(replaced, slot -> slot.kind = '{NAME}').found"
        consistent_expr = f"""size(replaced) = size(array_distinct(replaced.original))
            AND size({new_names_expr}) = size(array_distinct({new_names_expr}))"""
        word_expr = "struct(item_at + k AS place, kinds[k] AS kind, originals[k] AS original, found, verbatim)"
        group_keys = (*DOCUMENT_KEY, "item_id", "form", "needed")
        return (
            self._matches(docs)
            .selectExpr(
                "*", "at - item_at AS offset", "posexplode(words) AS (k, found)"
            )
            .groupBy(*group_keys, "offset")
            .agg(expr(f"collect_set({word_expr}) AS covered"))
            .selectExpr("*", f"{replacements_expr} AS replaced")
            .selectExpr("*", f"{consistent_expr} AS consistent")
            .selectExpr(
                *group_keys, "inline(filter(covered, w -> consistent OR w.verbatim))"
            )
            .groupBy(*group_keys)
            .agg(
                expr("size(collect_set(place)) AS n_words"),
                expr(
                    "size(collect_set(if(found = original, NULL, place))) AS n_changed"
                ),
            )
            .filter("n_words >= needed")
            .groupBy(*DOCUMENT_KEY, "item_id")
            .agg(expr("max(struct(n_words, n_changed)) AS best"))
            .select(*DOCUMENT_KEY, "item_id", "best.*")
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items``, and the match with the most words.

        Ties are broken by the smallest ``item_id``. Null or empty text is never contaminated. Each row is
        evaluated on its own text, including duplicates and rows with a null or non-unique id.
        """
        leak_summary = (
            self.leaks(docs)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                expr("count(*) AS n_items"),
                expr("min(struct(-n_words, item_id, n_words, n_changed)) AS worst"),
            )
        )
        return join_null_safe(
            docs.select(*_document_key()), leak_summary, DOCUMENT_KEY, "left"
        ).selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "worst.item_id",
            "worst.n_words",
            "worst.n_changed",
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop the rows that ``report`` flags as contaminated."""
        contaminated = materialize(self.leaks(docs).select(*DOCUMENT_KEY).distinct())
        join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
            xxhash64(docs["text"]) == contaminated["digest"]
        )
        return docs.join(broadcast_if_small(contaminated), join_condition, "left_anti")

    def _matches(self, docs: DataFrame) -> DataFrame:
        """Join document windows to item windows. A Bloom filter prunes nearly all document windows before the join."""
        cell_expr = f"pmod(hash, {FILTER_WORDS})"
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
        bloom_filter = self.windows.groupBy(expr(f"{cell_expr} AS cell")).agg(
            expr(f"bit_or({bitmask_expr}) AS known")
        )
        candidates = (
            _build_templates(docs, *_document_key())
            .withColumn("at", explode(_window_starts(self.window)))
            .withColumn("hash", _window_hash(col("at"), self.window, self.min_literal))
            .join(
                broadcast(bloom_filter),
                expr(f"{cell_expr} = cell AND (~known & ({bitmask_expr})) = 0"),
            )
            .selectExpr(
                *DOCUMENT_KEY,
                "hash",
                "at",
                f"slice(words, at + 1, {self.window}) AS words",
            )
            .withColumn("spelling", xxhash64("words"))
        )
        can_broadcast = max(
            map(stored_bytes, (self.windows, self.spellings))
        ) <= TuningSetting.BROADCAST_BYTES.of(docs.sparkSession)
        if self.shared is not None or not can_broadcast:
            # The candidates are read again, to look up shared passages or to find skewed keys that need salting.
            candidates = materialize(candidates, compression="zstd")
        candidates = lookup_join(
            candidates, self.spellings.withColumn("verbatim", lit(True)), ["spelling"]
        )
        matches = lookup_join(candidates, self.windows, ["hash"], "inner")
        if self.shared is None:
            return matches
        matched_forms = materialize(matches.select(*DOCUMENT_KEY, "form").distinct())
        shared_windows = lookup_join(matched_forms, self.shared, ["form"], "inner")
        return matches.unionByName(
            join_null_safe(candidates, shared_windows, [*DOCUMENT_KEY, "hash"])
        )


def _deduplicate_passages(
    windows: DataFrame, window: int, max_sharing: int
) -> tuple[DataFrame, DataFrame | None]:
    """Index each shared passage once, under its own ``form``. Return the new windows and any that were replaced."""
    form_counts = windows.groupBy("hash").agg(expr("count(DISTINCT form) AS n_forms"))
    shared_hashes = _materialize_uncompressed(
        form_counts.filter(col("n_forms") > max_sharing).select("hash")
    )
    if shared_hashes.isEmpty():
        return windows, None
    shared_windows = _materialize_uncompressed(
        lookup_join(windows, shared_hashes, ["hash"], "left_semi")
    )
    window_prefix_expr = f"slice(w.originals, 1, least({window}, get(windows, k + 1).item_at - w.item_at))"
    offsets_expr = "transform(windows, w -> w.item_at - windows[0].item_at)"
    passages = (
        shared_windows.groupBy("form", "item_id", "needed")
        .agg(
            expr(
                "sort_array(collect_list(struct(item_at, hash, kinds, originals))) AS windows"
            )
        )
        .selectExpr(
            "item_id",
            "needed",
            "windows",
            f"flatten(transform(windows, (w, k) -> {window_prefix_expr})) AS words",
        )
        .groupBy(
            expr(
                f"xxhash64(needed, {offsets_expr}, windows.hash, windows.kinds, {FIRST_OCCURRENCE_EXPR}) AS form"
            )
        )
        .agg(expr("min(struct(item_id IS NULL, item_id, needed, windows)) AS first"))
        .selectExpr("form", "first.item_id", "first.needed", "inline(first.windows)")
    )
    return (
        _materialize_uncompressed(
            lookup_join(windows, shared_hashes, ["hash"], "left_anti").unionByName(
                passages
            )
        ),
        shared_windows,
    )


def _document_key() -> tuple[Column, Column]:
    return col("doc_id"), xxhash64("text").alias("digest")


def _materialize_uncompressed(df: DataFrame) -> DataFrame:
    """Materialize without compression so that the file size reflects the broadcast size."""
    return materialize(df, compression="none")


def _build_templates(
    df: DataFrame, *keys: Column, with_names: bool = True
) -> DataFrame:
    """Return each text's uppercased ``words`` and ``template``. Names start with a capital, then a lowercase letter."""

    def to_template_token(raw_word: Column, word: Column) -> Column:
        # Most words start with a-z, so this cheap check lets them skip the regexes.
        needs_regex = (raw_word < "a") | (raw_word > "{")
        return (
            when(
                word.isin(NUMBER_WORDS) | needs_regex & raw_word.rlike(r"^\p{N}"),
                NUMBER,
            )
            .when(word.isin(UNITS), UNIT)
            .when(
                lit(with_names) & needs_regex & raw_word.rlike(r"^\p{Lu}\p{M}*\p{Ll}"),
                NAME,
            )
            .otherwise(word)
        )

    return (
        df.select(*keys, regexp_extract_all("text", lit(WORD), 0).alias("written"))
        .withColumn("words", transform("written", lambda word: upper(word)))
        .withColumn("template", zip_with("written", "words", to_template_token))
        .drop("written")
    )


def _window_starts(window: int) -> Column:
    return expr(
        f"if(size(template) >= {window}, sequence(0, size(template) - {window}), array())"
    )


def _window_hash(pos: Column, window: int, min_literal: int) -> Column:
    template_hash, words_hash = (
        xxhash64(F.slice(name, pos + 1, window)) for name in ("template", "words")
    )
    n_slots = sum(
        get("template", pos + k).startswith("<").cast("int") for k in range(window)
    )
    return when(n_slots > window - min_literal, words_hash).otherwise(template_hash)
