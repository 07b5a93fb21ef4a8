"""Render chosen/rejected conversation pairs as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    expr,
    isnull,
    length,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from landsieve.llm.tasks import broadcast_if_small
from landsieve.operators.skew import join_null_safe
from landsieve.runtime import materialize

MASK_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``before + role + between + text + after``. Defaults to ChatML."""

    before: str = "<|im_start|>"
    between: str = "\n"
    after: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "user"

    def render(self, turns: Column) -> Column:
        return array_join(
            transform(turns, lambda turn: concat(self._header(turn), self._body(turn))),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: the rendered spans of each ``trained_role`` text, including its ``after`` suffix."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self._header(turn))
            end = start + length(self._body(turn))
            extended_spans = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return struct(end.alias("length"), spans.alias("spans"))

        initial_state = struct(
            lit(0).alias("length"), array().cast(MASK_SCHEMA).alias("spans")
        )
        return aggregate(
            turns, initial_state, accumulate_spans, lambda acc: acc["spans"]
        )

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.before), turn["role"], lit(self.between))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.after))


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 16 * 2**20,
    part_turns: int = 4096,
) -> DataFrame:
    """Build one preference pair per ``conv_id``.

    The input has columns ``conv_id``, ``chosen`` (false for rejected), ``turn``, ``role`` and ``text``.
    The longest common prefix of the two sides, compared by turn number, role and text, is rendered
    once as ``prompt``, with its turn count in ``n_prompt_turns``. The remaining turns become ``chosen``
    and ``rejected``, each with a ``_mask`` column of zero-based, end-exclusive code point spans. Masks
    are computed from lengths, so template markers inside a text cannot shift them. A pair is
    ``trainable`` if both masks are non-empty; identical or missing sides produce empty completions.

    Duplicate rows are dropped. Distinct turns with the same number are all kept, ordered by hash, and
    turns with a null number sort last. A null text is treated as empty, a null role defaults to
    ``template.missing_role``, rows with a null ``conv_id`` form one conversation, and a turn with a
    null ``chosen`` belongs to both sides.

    To bound the group size a task collects, a pair exceeding ``part_bytes`` or ``part_turns`` (far more
    than a model's context window) is split across rows. Concatenate their prompts and completions in
    ``part`` order to reconstruct the pair. ``part`` is null for unsplit pairs.
    """
    role = coalesce("role", lit(template.missing_role))
    text = coalesce("text", lit(""))
    content = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        xxhash64(role, text).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    parts_df = _assign_parts(
        turns.select("conv_id", "chosen", content.alias("content")),
        part_bytes,
        part_turns,
    )
    sides_df = parts_df.groupBy("conv_id", "part", "past_fork").agg(
        expr(
            "sort_array(collect_set(if(chosen IS NOT FALSE, content, NULL))) AS chosen"
        ),
        expr(
            "sort_array(collect_set(if(chosen IS NOT TRUE, content, NULL))) AS rejected"
        ),
    )
    turn_matches_sql = (
        "array_append(zip_with(chosen, rejected, (a, b) -> a <=> b), false)"
    )
    with_prefix_df = sides_df.selectExpr(
        "*",
        f"if(past_fork, 0, int(array_position({turn_matches_sql}, false)) - 1) AS n_prompt_turns",
    )

    rendered_cols = [
        template.render(expr("slice(chosen, 1, n_prompt_turns)")).alias("prompt")
    ]
    for side in ("chosen", "rejected"):
        completion = expr(f"slice({side}, n_prompt_turns + 1, size({side}))")
        rendered_cols += [
            template.render(completion).alias(side),
            template.mask(completion).alias(f"{side}_mask"),
        ]
    pairs_df = with_prefix_df.select(
        "conv_id", "part", "n_prompt_turns", *rendered_cols
    )
    return pairs_df.withColumn(
        "trainable", expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0")
    )


def _assign_parts(turns: DataFrame, part_bytes: int, part_turns: int) -> DataFrame:
    """Add each turn's ``part`` and a ``past_fork`` flag, which is true if the sides diverge in an earlier part."""
    size_ratio_sql = f"greatest(sum(octet_length(content.text)) / {part_bytes}, count(*) / {part_turns})"
    oversized_df = materialize(
        turns.groupBy("conv_id")
        .agg(
            expr(f"ceil({size_ratio_sql}) AS n_parts"),
            expr("coalesce(double(min(content.turn)), 0) AS first"),
            expr("coalesce(double(max(content.turn)) + 1, 0) AS beyond"),
        )
        .filter("n_parts > 1")
    )
    if oversized_df.isEmpty():
        return turns.selectExpr("*", "bigint(NULL) AS part", "false AS past_fork")

    position_sql = (
        "coalesce(content.turn, beyond) - first + (content.digest / pow(2, 64) + 0.5)"
    )
    parts_df = join_null_safe(
        turns, broadcast_if_small(oversized_df), ["conv_id"], "left"
    ).selectExpr(
        *turns.columns,
        f"floor(({position_sql}) / (beyond + 1 - first) * n_parts) AS part",
    )
    divergence_df = materialize(
        parts_df.filter("part IS NOT NULL")
        .groupBy("conv_id", "part", "content.turn", "content.digest")
        .agg(expr("any(chosen IS NOT FALSE) AND any(chosen IS NOT TRUE) AS shared"))
        .filter("NOT shared")
        .groupBy("conv_id")
        .agg(expr("min(part) AS fork"))
    )
    with_divergence_df = join_null_safe(
        parts_df, broadcast_if_small(divergence_df), ["conv_id"], "left"
    )
    return with_divergence_df.withColumn(
        "past_fork", expr("coalesce(part > fork, false)")
    )
