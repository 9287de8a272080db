"""Remove blocks of lines that a corpus repeats, with built-in functions only.

Each line is hashed, and a rolling hash runs over those hashes. A chunk starts wherever the
rolling hash is lower than at the lines around it. So cuts depend on nearby lines alone, and a
block is cut in the same places however far it is shifted. A run of equal lines has no lowest hash,
so it is cut at its ends and at even steps from its start. Hashes only nominate chunks: what is
removed has the same bytes as a chunk that stays.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    contains,
    explode,
    flatten,
    get,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from signalyard.llm.documents import (
    bind,
    document_key,
    join_slice,
    pack_columns,
    unpack_columns,
)
from signalyard.llm.groups import hint_shuffle_hash
from signalyard.scratch import materialize

# Blank lines stay with the line before them, so that they neither count nor are lost.
_LINE_BREAK_PATTERN = r"\n(?=[^\S\n]*\S)"
_WHITE_SPACE = " \t\n\v\f\r"


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, rolling_lines: int = 2
) -> DataFrame:
    """Cut from ``text`` each chunk of several lines that also occurs earlier in the corpus.

    Chunks have at least ``min_lines`` lines where the text does, and on average one less than
    twice as many. The first occurrence stays: that with the least ``doc_id``, null ids last,
    and then the least position. The edges of a repeated block stay too, where they share a
    chunk with other lines, so a short block may stay whole. A run of equal lines is cut into
    chunks of ``min_lines`` lines, which repeat each other even within one text.

    Every row comes back, with ``n_removed_chunks``, which replaces any column of that name.
    Null, empty and one-line texts of any length are unchanged; a text that loses all its chunks
    becomes empty. Rows with equal id and text are one document and get the same result, and a
    tie between different texts of one id is settled by their hashes.
    """
    rows = _with_deduplicated_text(docs, min_lines, rolling_lines)
    n_removed = coalesce(array_size("places"), lit(0)).cast("long")
    return unpack_columns(rows, text=col("remainder"), n_removed_chunks=n_removed)


def keep_first_chunks(
    docs: DataFrame, min_lines: int = 2, rolling_lines: int = 2
) -> DataFrame:
    """Cut texts as ``remove_repeated_chunks`` does, and drop the rows that lose all their chunks.

    Texts that were null or empty before stay. No column is added, so none can clash.
    """
    rows = _with_deduplicated_text(docs, min_lines, rolling_lines)
    # As a filter, the condition would cut each text a second time.
    left = F.filter(array("remainder"), lambda text: isnull("places") | (text != ""))
    return unpack_columns(
        rows.select("row", explode(left).alias("text")), text=col("text")
    )


def _with_deduplicated_text(
    docs: DataFrame, min_lines: int, rolling_lines: int
) -> DataFrame:
    """Give each ``row`` the ``places`` of any chunks that it loses, and its ``remainder``."""
    if min_lines < 2 or not 1 <= rolling_lines <= 64:
        raise ValueError("min_lines must be at least 2, and rolling_lines from 1 to 64")

    def chunks_of(text: Column) -> Column:
        return split_line_chunks(text, min_lines, rolling_lines)

    # The key comes first, or else every chunk would carry and hash its whole text.
    chunks = (
        docs.select(document_key().alias("key"), "text")
        .select("key", posexplode(chunks_of(col("text"))).alias("place", "chunk"))
        .filter(contains(btrim("chunk", lit(_WHITE_SPACE)), lit("\n")))
    )
    removals = (
        _find_duplicate_chunks(chunks)
        .groupBy("key")
        .agg(collect_set("place").alias("places"))
    )

    def remainder(every: Column) -> Column:
        kept = array_except(sequence(lit(0), F.size(every) - 1), "places")
        return concat_ws("\n", transform(kept, lambda place: every[place]))

    text = col("row.text")
    rows = pack_columns(docs, key=document_key()).join(
        hint_shuffle_hash(removals), "key", "left"
    )
    cut = when(isnull("places"), text).otherwise(bind(chunks_of(text), remainder))
    return rows.withColumn("remainder", cut)


def split_line_chunks(
    text: Column, min_lines: int = 2, rolling_lines: int = 2
) -> Column:
    """Cut a text into chunks of whole lines; joined with line breaks, they give it back."""

    def starts(hashes: Column) -> Column:
        rolling = _rolling_hashes(hashes, rolling_lines)
        minima = bind(rolling, lambda each: _chunk_starts(each, min_lines))
        return bind(
            _run_boundaries(hashes, min_lines),
            lambda cuts: _merge_boundaries(minima, cuts, min_lines),
        )

    def chunks(lines: Column) -> Column:
        hashes = transform(lines, lambda line: xxhash64(line))
        return bind(bind(hashes, starts), lambda each: _join_chunk_lines(lines, each))

    return bind(split(text, _LINE_BREAK_PATTERN), chunks)


def _rolling_hashes(hashes: Column, width: int) -> Column:
    """Give the cyclic polynomial hash of the ``width`` lines that end at each line."""

    def rotated(place: Column, age: int) -> Column:
        value = coalesce(get(hashes, place - age), lit(0))
        return shiftleft(value, age).bitwiseOR(shiftrightunsigned(value, 64 - age))

    def rolling(newest: Column, place: Column) -> Column:
        return reduce(
            lambda total, age: total.bitwiseXOR(rotated(place, age)),
            range(1, width),
            newest,
        )

    return transform(hashes, rolling)


def _chunk_starts(rolling: Column, min_lines: int) -> Column:
    def is_start(place: Column) -> Column:
        is_least = place.between(min_lines, F.size(rolling) - min_lines)
        for distance in range(1, min_lines):
            rivals = least(
                get(rolling, place - distance), get(rolling, place + distance)
            )
            is_least &= rolling[place] < rivals
        return (place == 0) | is_least

    return F.filter(transform(rolling, lambda _, place: place), is_start)


def _run_boundaries(hashes: Column, min_lines: int) -> Column:
    """Cut runs of equal lines at both ends and every ``min_lines``, leaving no shorter chunk."""
    size = F.size(hashes)

    def cuts_of_runs(edges: Column) -> Column:
        def cuts(start: Column, number: Column) -> Column:
            stop = get(edges, number + 1)
            steps = sequence(start, stop - min_lines, lit(min_lines))
            return when(stop - start >= min_lines, concat(steps, array(stop)))

        return array_distinct(flatten(array_compact(transform(edges, cuts))))

    def spaced(cuts: Column) -> Column:
        def has_room(cut: Column, number: Column) -> Column:
            previous = coalesce(get(cuts, number - 1), lit(0))
            return cut.between(previous + min_lines, size - min_lines)

        return F.filter(cuts, has_room)

    def is_edge(place: Column) -> Column:
        return ~get(hashes, place).eqNullSafe(get(hashes, place - 1))

    return bind(bind(F.filter(sequence(lit(0), size), is_edge), cuts_of_runs), spaced)


def _merge_boundaries(starts: Column, cuts: Column, min_lines: int) -> Column:
    """Add ``cuts`` to the ``starts``, in place of those that are under ``min_lines`` away."""
    near = transform(
        cuts, lambda cut: sequence(cut - min_lines + 1, cut + min_lines - 1)
    )
    return sort_array(concat(array_except(starts, flatten(near)), cuts))


def _join_chunk_lines(lines: Column, starts: Column) -> Column:
    def chunk(start: Column, number: Column) -> Column:
        stop = coalesce(get(starts, number + 1), F.size(lines))
        return join_slice(lines, start, stop, "\n")

    return transform(starts, chunk)


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Give the ``key`` and ``place`` of each chunk whose bytes occur earlier.

    First occurrences come from an aggregation and are then taken out by their own place, so
    the copies of a frequent chunk never meet in one task.
    """
    hashed = chunks.withColumn("hash", xxhash64("chunk"))
    frequent = materialize(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    suspects = materialize(
        hashed.join(hint_shuffle_hash(frequent), "hash", "left_semi")
    )
    firsts = suspects.groupBy("hash", "chunk").agg(
        F.min(struct("key", "place")).alias("first")
    )
    return suspects.select("key", "place").join(
        firsts.select("first.*"), ["key", "place"], "anti"
    )
