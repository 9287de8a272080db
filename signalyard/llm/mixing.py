"""Mix sources to target weights in blocks of words, with built-in functions only.

The documents of each source are laid end to end in pseudorandom order and cut into blocks of
one length. The output is a row of slots, cut into shards. Each shard draws how many of its slots
go to each source; a source's n-th slot gets the n-th block of a pseudorandom permutation, which
changes with every pass over the source; and slots are joined to blocks by that index.

All this works on sizes and offsets. Texts are touched again only by ``mixed_documents``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from signalyard.llm.documents import (
    document_key,
    extract_word_spans,
    pack_columns,
    unpack_columns,
    split_words,
)
from signalyard.llm.groups import (
    hint_shuffle_hash,
    repeated,
    with_rank,
    with_prefix_sums,
)
from signalyard.scaling.sizes import prepare_join_side
from signalyard.scratch import materialize, materialize_and_measure

# Offsets are summed in so many buckets per source: a few million documents each at 100 TB.
_NUM_BUCKETS = 4096


class MixPlan(NamedTuple):
    """A planned mix. In each table, ``stream`` is a struct that holds the source."""

    sources: DataFrame  # stream, source_size, target
    documents: DataFrame  # stream, key, copy, size, offset
    pieces: DataFrame  # shard, slot, slot_offset, stream, epoch, key, copy, size, start, stop


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times all words, divided by each ``source``'s ``weight``.

    No source is read more than ``max_epochs`` times; what it cannot supply is shared among the
    others by weight. Each source gives its target to the nearest word, as its last block is cut
    short. The same rows and seed give the same mix, however they are partitioned.

    A null source is a source like any other, and one without a weight gives nothing. Null and
    empty texts have size 0 and are never taken; long ones span many blocks. Every row counts,
    also a repeated one or one with a null id. No documents give an empty mix. Columns other than
    ``doc_id``, ``source`` and ``text`` are ignored.
    """
    if share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "share must not be negative, and epochs and sizes must be positive"
        )
    documents = _compute_document_offsets(docs, seed)
    sources = _with_word_targets(documents, weights, share, max_epochs)
    slots = _assign_slot_sources(sources, block_words, shard_blocks, seed)
    blocks = _assign_slot_blocks(slots, block_words, seed)
    return MixPlan(
        sources, documents, _map_blocks_to_documents(documents, blocks, block_words)
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give the sources, in code point order with null last, these weights over and over."""
    sources = docs.select(isnull("source").alias("is_unnamed"), "source").distinct()
    weight = lit([float(each) for each in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return with_rank(sources, [], ["is_unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def count_sampled_words(mix: MixPlan) -> DataFrame:
    """Report for every document how many of its words are ``taken``, repeats counted."""
    identity = ["stream", "key", "copy"]
    taken = mix.pieces.groupBy(*identity).agg(expr("sum(stop - start) AS taken"))
    return (
        mix.documents.join(hint_shuffle_hash(taken), identity, "left")
        .join(mix.sources, "stream")
        .select("key.doc_id", "size", "source_size", "target", "taken", "stream.source")
        .fillna({"taken": 0})
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Give a document once for each pass that takes words of it, with all its columns.

    One that is taken whole is unchanged; otherwise its text is cut down to the words taken.
    Rows with equal id, source and text get their other columns from one of them.
    """
    spans = sort_array(collect_list(struct("start", "stop")))
    takes = mix.pieces.groupBy("stream", "key", "copy", "epoch").agg(
        spans.alias("spans"), expr("sum(stop - start) = max(size) AS is_whole")
    )
    rows = pack_columns(docs, stream=_source_key(), key=document_key()).dropDuplicates(
        ["key", "stream"]
    )
    text = col("row.text")
    return unpack_columns(
        rows.join(hint_shuffle_hash(takes), ["key", "stream"]),
        text=when(col("is_whole"), text).otherwise(
            extract_word_spans(text, col("spans"))
        ),
    )


def permute_index(index: Column, size: Column, seed: Column, swaps: int = 32) -> Column:
    """Map 0 to ``size`` - 1 onto themselves pseudorandomly, without a table or a sort.

    This is the swap-or-not shuffle: each step pairs all numbers up, and lets a coin per pair
    decide whether its two trade places.
    """

    def swap_or_not(value: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, step), size) - value, size)
        coin = xxhash64(seed, step, greatest(value, partner))
        return when(coin < 0, partner).otherwise(value)

    return aggregate(sequence(lit(1), lit(swaps)), index.cast("long"), swap_or_not)


def _source_key() -> Column:
    return struct(col("source").alias("source"))


def _compute_document_offsets(docs: DataFrame, seed: int) -> DataFrame:
    size = F.size(split_words(col("text"))).cast("long")
    sized = docs.select(
        _source_key().alias("stream"), document_key().alias("key"), size.alias("size")
    )
    rows = repeated(
        sized.groupBy("stream", "key", "size").count(), "count", "copy"
    ).drop("count")
    rows = materialize(rows).withColumn("lot", xxhash64(lit(seed), "key", "copy"))
    rows = rows.withColumn("bucket", pmod("lot", lit(_NUM_BUCKETS)))
    laid = with_prefix_sums(
        rows, ["stream"], "bucket", ["lot", "key", "copy"], offset=col("size")
    )
    return materialize(laid.select("stream", "key", "copy", "size", "offset"))


def _with_word_targets(
    documents: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Raise the words per unit of weight until the sources that still have words meet the total."""
    weight = F.sum(col("weight").cast("double")).alias("weight")
    weighted = (
        documents.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source_key().alias("stream")).agg(weight), "stream", "left"
        )
        .fillna({"weight": 0.0})
    )
    sources, seen = materialize_and_measure(
        weighted,
        words="zeroifnull(sum(source_size))",
        lightest="zeroifnull(min(weight))",
    )
    if seen["lightest"] < 0:
        raise ValueError("weights must not be negative")

    supply = max_epochs * col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_spent = supply <= level * weight
        spent_words, open_weight = sources.agg(
            F.sum(when(is_spent, supply).otherwise(0)), F.sum(when(~is_spent, weight))
        ).first()
        higher = (
            (share * seen["words"] - spent_words) / open_weight
            if open_weight
            else level
        )
        if higher <= level:
            break
        level = higher
    target = least(supply.cast("double"), level * weight).alias("target")
    return prepare_join_side(sources.select("stream", "source_size", target))[0]


def _assign_slot_sources(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Give each slot its source, and its ``draw``: the number of that source's earlier slots.

    A shard's counts per source are multinomial, given that each source's total over all shards
    is its quota; free draws would miss small targets widely. That is the same as giving every
    source one ticket per block of its quota and permuting all tickets over the slots.
    """
    whole_passes = f"(quota div source_size) * ceil(source_size / {block_words})"
    last_pass = f"ceil(quota % source_size / {block_words})"
    quotas = (
        sources.filter("source_size > 0")
        .selectExpr("stream", "source_size", "CAST(rint(target) AS long) AS quota")
        .withColumn("tickets", expr(f"{whole_passes} + {last_pass}"))
        .withColumn("bucket", pmod(xxhash64("stream"), lit(_NUM_BUCKETS)))
    )
    quotas, seen = materialize_and_measure(
        with_prefix_sums(quotas, [], "bucket", ["stream"], first_ticket=col("tickets")),
        slot_count="ifnull(sum(tickets), 0)",
    )
    slot = permute_index(
        expr("first_ticket + ticket"), lit(max(seen["slot_count"], 1)), lit(seed)
    )
    slots = (
        repeated(quotas, "tickets", "ticket")
        .select("stream", "source_size", "quota", slot.alias("slot"))
        .withColumn("shard", expr(f"slot div {shard_blocks}"))
    )
    return with_prefix_sums(
        materialize(slots), ["stream"], "shard", ["slot"], draw=lit(1)
    )


def _assign_slot_blocks(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Give each slot its ``block`` and ``length``. A source's short block ends every pass."""
    block_count = f"ceil(source_size / {block_words})"
    full_blocks = expr(f"source_size div {block_words}")
    turn = col("turn")
    shuffled = permute_index(turn, full_blocks, xxhash64(lit(seed), "stream", "epoch"))
    wanted = f"least(source_size, quota - epoch * source_size) - turn * {block_words}"
    return slots.withColumns(
        {
            "epoch": expr(f"draw div {block_count}"),
            "turn": expr(f"draw % {block_count}"),
        }
    ).select(
        "shard",
        "slot",
        "stream",
        "epoch",
        when(turn < full_blocks, shuffled).otherwise(turn).alias("block"),
        expr(f"least({block_words}, {wanted}) AS length"),
    )


def _map_blocks_to_documents(
    documents: DataFrame, blocks: DataFrame, block_words: int
) -> DataFrame:
    """Give the words, from ``start`` up to ``stop``, that each slot takes of each document."""
    touched = expr(
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    block_start = f"(block * {block_words} - offset)"
    return (
        documents.filter("size > 0")
        .withColumn("block", explode(touched))
        .join(hint_shuffle_hash(blocks), ["stream", "block"])
        .selectExpr(
            "shard",
            "slot",
            f"greatest(-{block_start}, 0) AS slot_offset",
            "stream",
            "epoch",
            "key",
            "copy",
            "size",
            f"CAST(greatest({block_start}, 0) AS int) AS start",
            f"CAST(least({block_start} + length, size) AS int) AS stop",
        )
        .filter("start < stop")
    )
