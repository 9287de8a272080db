"""SimHash fingerprints of weighted terms and search among them, with built-in functions only.

Each distinct term of a text votes for the bits that are set in its hash, and against the others.
Its weight grows with its length, since long words are rare, and with the logarithm of its count.
No weight depends on the corpus, so fingerprints from different runs can be compared.

For search, the 64 bits are cut into blocks. Fingerprints within radius r differ in at most r
blocks, so they share the key of some table, where each table moves a different choice of all but
r blocks to the front and is keyed by them.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    forall,
    get,
    inline_outer,
    lit,
    lower,
    lpad,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from signalyard.llm.documents import bind, split_words
from signalyard.llm.groups import repartition_for_compute, with_group_salt
from signalyard.scratch import materialize

FINGERPRINT_BITS = 64

# Beyond this length, a term is no rarer for being longer.
_LONG_TERM_LENGTH = 10


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Give the ``keys`` and the 64-bit ``fingerprint`` of each whole ``text``.

    Terms are words in lower case. A tied vote gives a 0 bit, so null, empty and blank texts have
    fingerprint 0. Keys may be null. Rows with equal keys and text give one row, different texts
    one each, and no documents none. Other columns are ignored. Votes are summed where a text is
    read, so one row per document is shuffled, however long it is.
    """
    names = [f"key_{number}" for number in range(len(keys))]
    texts = docs.select(*keys, "text", xxhash64("text")).toDF(
        *names, "text", "text_hash"
    )
    terms = texts.select(
        *names, "text_hash", inline_outer(_term_frequencies(col("text")))
    )
    weight = f"least(length(term), {_LONG_TERM_LENGTH}) * (1 + CAST(log2(uses + 0.5D) AS long))"
    voters = terms.selectExpr(
        *names, "text_hash", "xxhash64(term) AS hash", f"ifnull({weight}, 0) AS weight"
    )
    votes = (
        expr(f"sum(((shiftright(hash, {bit}) & 1) * 2 - 1) * weight) AS vote_{bit}")
        for bit in range(FINGERPRINT_BITS)
    )
    bits = " | ".join(
        f"shiftleft(CAST(vote_{bit} > 0 AS long), {bit})"
        for bit in range(FINGERPRINT_BITS)
    )
    tallies = voters.groupBy(*names, "text_hash").agg(*votes)
    return tallies.selectExpr(*names, bits).toDF(*keys, "fingerprint")


def hamming_similarity(one: Column, other: Column) -> Column:
    """Give the share of bits on which two fingerprints agree: about half for unrelated texts."""
    return 1 - bit_count(one.bitwiseXOR(other)) / FINGERPRINT_BITS


def to_hex(fingerprint: Column) -> Column:
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def find_near_fingerprints(
    prints: DataFrame, radius: int = 3, key_blocks: int = 3, tile_size: int = 1024
) -> DataFrame:
    """List as ``neighbours`` all other fingerprints within ``radius`` bits of a ``fingerprint``.

    Copies count once and nulls not at all. A fingerprint has no row if it has no neighbour, and
    else several short lists that together name each neighbour exactly once. More ``key_blocks``
    make more tables with longer keys; the defaults give 20 tables and keys of about 32 bits.
    Fingerprints with one key are compared in tiles, so a frequent key is spread over tasks.
    """
    if radius < 0 or key_blocks < 1 or radius + key_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"radius and key_blocks must add up to between 1 and {FINGERPRINT_BITS} blocks"
        )
    masks = array(
        *(lit(mask).cast("long") for mask in _table_masks(radius, key_blocks))
    )
    distinct = materialize(prints.select("fingerprint").dropna().distinct())
    entries = distinct.select(
        "fingerprint", posexplode(masks).alias("table", "mask")
    ).selectExpr("fingerprint & mask AS prefix", "table", "fingerprint")
    tiles = materialize(
        with_group_salt(entries, ["prefix", "table"], "fingerprint", tile_size)
        .groupBy("prefix", "table", "parts", "part")
        .agg(collect_list("fingerprint").alias("members"))
        .filter("parts > 1 OR size(members) > 1")
    )

    def is_found_here(other: Column) -> Column:
        """Accept a near fingerprint in the first table that pairs the two."""
        difference = other.bitwiseXOR(col("fingerprint"))
        earlier = F.slice(masks, 1, col("table"))
        is_new = forall(earlier, lambda mask: difference.bitwiseAND(mask) != 0)
        return bit_count(difference).between(1, radius) & is_new

    tile = ["prefix", "table", "part"]
    visits = tiles.selectExpr(
        "prefix",
        "table",
        "explode(sequence(0, parts - 1)) AS part",
        "members AS visitors",
    )
    return (
        repartition_for_compute(visits, *tile)
        .join(tiles, tile)
        .select("table", "members", explode("visitors").alias("fingerprint"))
        .select("fingerprint", F.filter("members", is_found_here).alias("neighbours"))
        .filter("size(neighbours) > 0")
    )


def with_neighbour_counts(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``n_near``, the number of other distinct fingerprints within ``radius`` bits."""
    prints = materialize(prints.drop("n_near"))
    counts = find_near_fingerprints(prints, radius).groupBy("fingerprint")
    counts = materialize(counts.agg(F.sum(size("neighbours")).alias("n_near")))
    return prints.join(counts, "fingerprint", "left").fillna({"n_near": 0})


def _term_frequencies(text: Column) -> Column:
    """List each distinct ``term`` with its ``uses``, from the runs among the sorted words."""

    def counted(words: Column) -> Column:
        places = transform(words, lambda _, place: place)
        ends = F.filter(
            places, lambda place: ~words[place].eqNullSafe(get(words, place + 1))
        )

        def terms(every: Column) -> Column:
            def term(end: Column, number: Column) -> Column:
                uses = end - coalesce(get(every, number - 1), lit(-1))
                return struct(words[end].alias("term"), uses.alias("uses"))

            return transform(every, term)

        return bind(ends, terms)

    return bind(sort_array(split_words(lower(text))), counted)


def _table_masks(radius: int, key_blocks: int) -> list[int]:
    """Give the bits that lead in each table's permutation, as signed 64-bit numbers."""
    block_count = radius + key_blocks
    cuts = (
        FINGERPRINT_BITS * number // block_count for number in range(block_count + 1)
    )
    blocks = [(1 << stop) - (1 << low) for low, stop in pairwise(cuts)]
    masks = map(sum, combinations(blocks, key_blocks))
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]
