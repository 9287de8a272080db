"""Remove long passages that also appear in an earlier document, using recompression.

1. Recompression assigns each sliding window of words a symbol shared by identical windows.
   Consecutive windows usually share a symbol and collapse into a segment, reducing the row count.
2. Spark groups segments by symbol. A segment whose symbol is unique to its document cannot be a
   duplicate. One whose hash matches the symbol's earliest segment is a candidate duplicate.
3. Where a symbol's segments differ, such as at the boundaries of a duplicate, a second pass hashes
   their windows individually and matches each to the earliest window with the same hash.
4. Candidates are verified word by word against the earlier document before being removed.

Every step is either an aggregation with map-side partial results or a join of flat tables that
Spark can split, so the occurrences of a frequent passage are never collected in a single task.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from signalyard.llm.arrays import (
    Words,
    to_list_array,
    list_lengths,
    parent_indices,
    concat_ranges,
    find_runs,
    slice_by_bytes,
)
from signalyard.llm.documents import (
    bind,
    extract_word_spans,
    join_slice,
    pack_columns,
    unpack_columns,
    use_small_batches,
    split_words,
)
from signalyard.llm.recompression import window_symbols
from signalyard.scratch import materialize

_WINDOW_RUN_SCHEMA = (
    "key long, doc_id long, start int, windows int, symbol long, name long"
)
_WINDOW_SCHEMA = "key long, doc_id long, start int, name long"
_DEDUP_RESULT_TYPE = (
    "struct<kept: array<struct<start: int, stop: int>>, n_removed: long>"
)

_MAX_SEGMENT_WINDOWS = 64
_SOURCE_BLOCK_WORDS = 1024
_POLYNOMIAL_BASE = 0x9E3779B97F4A7C15


def remove_repeated_substrings(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove from ``text`` every word in a window that also appears under a smaller ``doc_id``.

    A window is ``window_words`` consecutive words, compared exactly except for whitespace.
    Matching uses the original input rather than the deduplicated text. Remaining words keep their
    spacing. Every row is returned with an ``n_removed`` column, overwriting any existing one.

    Null, empty and short texts are unchanged, and long texts are searched in full. Repeats within
    a document are preserved. Rows with the same id are not deduplicated against each other, so
    duplicate rows get the same result. Rows with a null id are unchanged and never used as sources.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    use_small_batches(docs.sparkSession)
    doc_key = xxhash64("doc_id", "text")
    texts = docs.select(
        doc_key.alias("key"), col("doc_id").cast("long"), "text"
    ).dropna()

    segments = materialize(
        texts.mapInArrow(partial(_generate_segments, window_words), _WINDOW_RUN_SCHEMA)
    )
    shared_segments = materialize(_join_earliest_segment(segments))
    is_candidate = expr("name = source_name AND doc_id > source_id")

    unresolved = shared_segments.filter(col("names_differ") & ~is_candidate).groupBy(
        "key"
    )
    unresolved = unresolved.agg(
        collect_set(struct("start", "windows")).alias("stretches")
    )
    unresolved_texts = texts.join(unresolved, "key")
    windows = materialize(
        unresolved_texts.mapInArrow(
            partial(_generate_windows, window_words), _WINDOW_SCHEMA
        )
    )
    windows = windows.withColumns({"windows": lit(1), "symbol": col("name")})

    candidates = shared_segments.unionByName(_join_earliest_segment(windows)).filter(
        is_candidate
    )
    packed_docs = pack_columns(docs, key=doc_key).join(
        _collect_source_passages(candidates, texts, window_words), "key", "left"
    )

    @arrow_udf(_DEDUP_RESULT_TYPE)
    def remove_matches(
        candidate_texts: pa.Array, candidate_lists: pa.Array
    ) -> pa.Array:
        results = [
            _remove_verified_matches(
                window_words, Words(candidate_texts[chunk]), candidate_lists[chunk]
            )
            for chunk in slice_by_bytes(candidate_texts)
        ]
        return pa.concat_arrays(results)

    text = col("row.text")
    packed_docs = packed_docs.select(
        "row", remove_matches(when(isnotnull("claims"), text), "claims").alias("cut")
    )
    n_removed = col("cut.n_removed")
    return unpack_columns(
        packed_docs,
        text=when(n_removed > 0, extract_word_spans(text, col("cut.kept"))).otherwise(
            text
        ),
        n_removed=n_removed,
    )


def _join_earliest_segment(segments: DataFrame) -> DataFrame:
    """Join each segment to its symbol's earliest segment, dropping single-document symbols."""
    earliest = segments.groupBy("symbol").agg(
        F.min("doc_id").alias("source_id"),
        *(
            min_by(col_name, "doc_id").alias(f"source_{col_name}")
            for col_name in ("key", "start", "name")
        ),
        expr("min(name) != max(name) AS names_differ"),
        expr("min(doc_id) != max(doc_id) AS is_shared"),
    )
    return segments.join(
        materialize(earliest.filter("is_shared").drop("is_shared")), "symbol"
    )


def _collect_source_passages(
    candidates: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Collect, for each document, the passages from earlier documents that it may duplicate.

    Candidates with the same offset between their two documents are fetched as one passage. Sources
    are looked up in overlapping blocks, which keeps lookups in long documents cheap.
    """
    stride = _SOURCE_BLOCK_WORDS
    block_length = _SOURCE_BLOCK_WORDS + _MAX_SEGMENT_WINDOWS + width
    block_expr = f"int(source_start div {stride}) AS block"
    shift_expr = "source_start - start AS shift"
    passage_ranges = materialize(
        candidates.groupBy("key", "source_key", expr(block_expr), expr(shift_expr)).agg(
            F.min("start").alias("start"),
            expr(f"max(start + windows) + {width - 1} - min(start) AS length"),
        )
    )

    def extract_blocks(words: Column) -> Column:
        def build_block(block_idx: Column) -> Column:
            text = join_slice(
                words,
                block_idx * stride,
                least(block_idx * stride + block_length, size(words)),
                " ",
            )
            return struct(block_idx.alias("block"), text.alias("words"))

        return transform("blocks", build_block)

    required_blocks = passage_ranges.groupBy("source_key").agg(
        collect_set("block").alias("blocks")
    )
    source_blocks = materialize(
        texts.withColumnRenamed("key", "source_key")
        .join(required_blocks, "source_key")
        .dropDuplicates(["source_key"])
        .select("source_key", inline(bind(split_words(col("text")), extract_blocks)))
    )
    prefix_expr = (
        f"substring_index(words, ' ', start + shift - block * {stride} + length)"
    )
    candidate_struct = expr(
        f"struct(start, substring_index({prefix_expr}, ' ', -length) AS passage)"
    )
    ranges_with_text = passage_ranges.join(source_blocks, ["source_key", "block"])
    return materialize(
        ranges_with_text.groupBy("key").agg(
            collect_list(candidate_struct).alias("claims")
        )
    )


def _generate_segments(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            words = Words(batch["text"][chunk])
            word_hashes = words.hashes()
            window_counts = np.maximum(words.counts - width + 1, 0)
            positions = concat_ranges(words.starts, window_counts)
            rows = parent_indices(window_counts)
            symbols = window_symbols(word_hashes, width)[positions]

            offset_in_run = concat_ranges(0, find_runs(symbols, rows)[1])
            segment_starts = np.flatnonzero(offset_in_run % _MAX_SEGMENT_WINDOWS == 0)
            windows_per_segment = np.diff(segment_starts, append=len(positions))
            yield pa.record_batch(
                {
                    **_build_location_columns(
                        batch[chunk],
                        words,
                        rows[segment_starts],
                        positions[segment_starts],
                    ),
                    "windows": windows_per_segment.astype(np.int32),
                    "symbol": symbols[segment_starts].view(np.int64),
                    "name": _hash_passages(
                        word_hashes,
                        positions[segment_starts],
                        windows_per_segment + width - 1,
                    ),
                }
            )


def _generate_windows(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            words, segment_lists = (
                Words(batch["text"][chunk]),
                batch["stretches"][chunk],
            )
            starts, window_counts = (
                field.to_numpy() for field in segment_lists.flatten().flatten()
            )
            rows = np.repeat(parent_indices(list_lengths(segment_lists)), window_counts)
            positions = words.starts[rows] + concat_ranges(starts, window_counts)
            window_hashes = _hash_passages(words.hashes(), positions, width)
            yield pa.record_batch(
                {
                    **_build_location_columns(batch[chunk], words, rows, positions),
                    "name": window_hashes,
                }
            )


def _build_location_columns(
    batch: pa.RecordBatch, words: Words, rows: np.ndarray, positions: np.ndarray
) -> dict:
    return {
        "key": batch["key"].take(rows),
        "doc_id": batch["doc_id"].take(rows),
        "start": (positions - words.starts[rows]).astype(np.int32),
    }


def _hash_passages(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute each passage's polynomial rolling hash modulo 2**64 from a single prefix sum."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(word_hashes), base, np.uint64))

    prefix_sums = np.cumsum(
        np.pad(word_hashes * compute_powers(_POLYNOMIAL_BASE), (1, 0))
    )
    inverse_powers = compute_powers(pow(_POLYNOMIAL_BASE, -1, 2**64))[starts]
    return (
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers
    ).view(np.int64)


def _remove_verified_matches(
    width: int, words: Words, candidates: pa.Array
) -> pa.StructArray:
    """Remove runs of at least ``width`` consecutive words that match a candidate passage.

    Return the remaining word spans and the number of removed words for each text.
    """
    rows, (starts, passages) = (
        parent_indices(list_lengths(candidates)),
        candidates.flatten().flatten(),
    )
    starts = starts.to_numpy()
    source_words = Words(passages)
    lengths = np.clip(words.counts[rows] - starts, 0, source_words.counts)
    positions = concat_ranges(words.starts[rows] + starts, lengths)
    is_match = pc.equal(
        words.flat.take(positions),
        source_words.flat.take(concat_ranges(source_words.starts, lengths)),
    )
    is_match = is_match.to_numpy(zero_copy_only=False)
    _, run_lengths = find_runs(is_match, parent_indices(lengths))

    keep_mask = np.ones(len(words.flat), bool)
    word_to_row = parent_indices(words.counts)
    keep_mask[positions[is_match & np.repeat(run_lengths >= width, run_lengths)]] = (
        False
    )
    span_starts, span_lengths = find_runs(keep_mask, word_to_row)
    span_starts, span_lengths = (
        span_starts[keep_mask[span_starts]],
        span_lengths[keep_mask[span_starts]],
    )
    relative_starts = span_starts - words.starts[word_to_row[span_starts]]
    spans = pa.StructArray.from_arrays(
        [
            relative_starts.astype(np.int32),
            (relative_starts + span_lengths).astype(np.int32),
        ],
        ["start", "stop"],
    )
    retained_spans = to_list_array(
        spans, np.bincount(word_to_row[span_starts], minlength=len(candidates))
    )
    n_removed = np.bincount(word_to_row[~keep_mask], minlength=len(candidates))
    return pa.StructArray.from_arrays(
        [retained_spans, n_removed], ["kept", "n_removed"]
    )
