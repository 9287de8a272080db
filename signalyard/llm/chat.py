"""Format chat logs as training text, dropping conversations that are a prefix of another.

A service that logs the whole conversation after each reply produces many snapshots of it.
Each prefix of turns is identified by a rolling hash: the cumulative sum of the hashes of each
turn's index, role and text. An anti-join removes any conversation whose full hash matches a proper
prefix of another. Deduplication uses only digests, so texts are shuffled just once, for rendering.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    max_by,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from signalyard.llm.documents import bind
from signalyard.llm.groups import with_prefix_sums
from signalyard.scratch import materialize

# Compute prefix sums in buckets of this many turn numbers, to avoid skew from huge conversations.
_TURNS_PER_BUCKET = 4096
_HASH_COLUMNS = ("hash_a", "hash_b")
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


class ChatTemplate(NamedTuple):
    """Template that renders a turn as opening, role, separator, text, closing and separator."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render each maximal conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``: the ``[start, stop)``
    code point ranges of the trained role's messages, including the closing marker. Each
    conversation is split into rows of at most ``part_turns`` turns, with ``part`` numbered from 0.
    Markers inside a role or text are escaped with a space to prevent turn injection.

    Duplicate conversations are reduced to the one with the smallest id. Turns are ordered by
    number, nulls last, with ties broken by content digest; only the relative order matters.
    Duplicate rows count as one turn. Null texts are treated as empty, null roles become
    ``unknown_role``, and turns with a null id form one conversation. Texts are never truncated.
    Empty input returns no rows, and other columns are ignored.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    turns = _normalize_turns(turns, template)
    indexed_turns = _with_turn_index(turns)
    maximal = _find_maximal_conversations(indexed_turns)

    join_keys = ["conversation", "order"]
    later_parts = indexed_turns.filter(col("place") >= part_turns)
    later_parts = materialize(
        later_parts.selectExpr(*join_keys, f"place div {part_turns} AS part")
    )
    parts = maximal.withColumn(
        "part", expr(f"explode(sequence(0, last div {part_turns}))")
    )
    grouped = (
        turns.join(later_parts, join_keys, "left")
        .fillna({"part": 0})
        .join(parts, ["conversation", "part"], "left_semi")
        .groupBy("conversation", "part")
        .agg(sort_array(collect_set(struct("order", "role", "text"))).alias("turns"))
    )
    rendered = grouped.withColumn("rendered", _render_turns(col("turns"), template))
    n_turns = size("turns").cast("long").alias("n_turns")
    return rendered.select("conversation.conv_id", "part", n_turns, "rendered.*")


def _normalize_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role = coalesce("role", lit(template.unknown_role))
    text = coalesce("text", lit(""))
    digest = unhex(sha2(concat(length(role), lit(":"), role, text), 256))
    df = turns.select(
        struct(isnull("conv_id").alias("lacks_id"), "conv_id").alias("conversation"),
        struct(isnull("turn").alias("is_last"), "turn", digest.alias("digest")).alias(
            "order"
        ),
        role.alias("role"),
        text.alias("text"),
    )
    # Match the fully nullable schema of materialized keys, or joins would cast and reshuffle.
    return df.select(
        *(col(field.name).cast(field.dataType) for field in df.schema.toNullable())
    )


def _with_turn_index(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add ``place``, the zero-based index within each conversation."""
    bucket = expr(
        f"struct(order.is_last, order.turn div {_TURNS_PER_BUCKET} AS number)"
    )
    distinct_turns = materialize(turns.select("conversation", "order").distinct())
    return materialize(
        with_prefix_sums(
            distinct_turns.withColumn("bucket", bucket),
            ["conversation"],
            "bucket",
            ["order"],
            place=lit(1),
        )
    )


def _find_maximal_conversations(indexed_turns: DataFrame) -> DataFrame:
    """Drop duplicates and prefixes, returning each ``conversation`` and its ``last`` turn index."""
    turn_hashes = {
        name: xxhash64(lit(name), "place", "order.digest").cast("decimal(20)")
        for name in _HASH_COLUMNS
    }
    exclusive_sums = with_prefix_sums(
        indexed_turns, ["conversation"], "bucket", ["place"], **turn_hashes
    )
    prefix_hash = struct(
        *((col(name) + turn_hashes[name]).alias(name) for name in _HASH_COLUMNS)
    )
    prefixes = materialize(
        exclusive_sums.select(
            "conversation",
            "place",
            struct(*_HASH_COLUMNS).alias("before"),
            prefix_hash.alias("prefix"),
        )
    )
    full_hashes = prefixes.groupBy("conversation").agg(
        F.max("place").alias("last"), max_by("prefix", "place").alias("prefix")
    )
    deduped = full_hashes.groupBy("prefix").agg(
        F.min(struct("conversation", "last")).alias("first")
    )
    proper_prefixes = (
        prefixes.filter("place > 0").selectExpr("before AS prefix").distinct()
    )
    return deduped.join(proper_prefixes, "prefix", "left_anti").select("first.*")


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    markers = [
        marker for marker in (template.opening, template.closing) if len(marker) > 1
    ]
    marker_pattern = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
    )
    opening, closing, separator = map(lit, template[:3])

    def escape_markers(text: Column) -> Column:
        return regexp_replace(text, marker_pattern, "$0 ") if markers else text

    def format_turn(turn: Column) -> Column:
        return struct(
            concat(opening, escape_markers(turn["role"]), separator).alias("head"),
            concat(escape_markers(turn["text"]), closing).alias("body"),
            (turn["role"] == template.trained_role).alias("is_trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        stop = start + length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(turn["is_trained"], appended).otherwise(acc["spans"])
        return struct(
            (stop + len(template.separator)).alias("length"), spans.alias("spans")
        )

    def build_result(formatted: Column) -> Column:
        turn_texts = transform(
            formatted, lambda turn: concat(turn["head"], turn["body"], separator)
        )
        initial = struct(
            lit(0).alias("length"), array().cast(_SPANS_TYPE).alias("spans")
        )
        spans = aggregate(formatted, initial, accumulate_spans)["spans"]
        return struct(
            concat_ws("", turn_texts).alias("text"), spans.alias("loss_spans")
        )

    return bind(transform(turns, format_turn), build_result)
