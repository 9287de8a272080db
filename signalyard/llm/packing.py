"""Pack documents into training sequences of several lengths and group them into balanced steps.

Each task tokenizes its documents and packs them in bounded pools, so packing needs no shuffle.
A document is assigned to the smallest context window (tier) that fits it; oversized documents
first fill complete windows of the largest tier. Tiers are packed from largest to smallest, with
leftover capacity filled from smaller tiers. Spark then ranks the sequences from all pools by
attention cost, so the workers in a training step finish at about the same time.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from signalyard.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    slice_by_bytes,
)
from signalyard.llm.byte_pairs import BpeEncoder
from signalyard.llm.documents import use_small_batches
from signalyard.llm.fragments import (
    LOOKUP_BYTES,
    FragmentCache,
    split_fragments,
    load_tokenizer,
)
from signalyard.llm.groups import hint_shuffle_hash, with_rank
from signalyard.scratch import materialize

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long, window long"
)

_ID_BYTES = 4


class Piece(NamedTuple):
    """A contiguous span of a pool's tokens within a single document. Pieces sort by length."""

    length: int
    position: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    windows: Sequence[int] = (128, 512, 1024),
    eos_token_id: int = 0,
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence (``PIECE_SCHEMA``).

    Each document is encoded as BPE token ids followed by ``eos_token_id``; ``ids`` stores a piece's
    tokens as little-endian 32-bit integers. Every sequence fills its ``window`` exactly, except the
    last in each pool. Pools are built per partition, so the partitioning of ``docs`` determines
    which documents share a sequence.

    Null and empty texts encode to just the EOS token. Every row is packed, including those with a
    null or duplicate id. Texts of any length are split into windows, and empty input produces no
    pieces. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if not windows or min(windows) < 1:
        raise ValueError("windows must be positive lengths")
    use_small_batches(docs.sparkSession)
    encoder = BpeEncoder(load_tokenizer(tokenizer_path))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_count = 0
        for pool in _pool_batches(
            _tokenize_batches(batches, encoder, eos_token_id), pool_tokens
        ):
            sequences = list(
                pack_tiers(list_lengths(pool["ids"]).tolist(), sorted(set(windows)))
            )
            yield _build_piece_batch(
                pool, sequences, (pool["task"][0].as_py() << 32) + sequence_count
            )
            sequence_count += len(sequences)

    df = docs.select(col("doc_id").cast("long"), "text", spark_partition_id())
    return df.toDF("doc_id", "text", "task").mapInArrow(pack_partition, PIECE_SCHEMA)


def balance_steps(
    pieces: DataFrame, workers: int = 8, worker_tokens: int = 8192
) -> DataFrame:
    """Assign each piece's sequence a training ``step``, numbered per window, and a ``worker``.

    Each step gives every worker ``worker_tokens`` tokens from one tier. A sequence's attention
    cost is the sum of its squared piece lengths. Sequences of similar cost share a step and are
    assigned to workers in snake order. Only a tier's last step can be partial. Steps are sorted by
    ascending cost, so the trainer should shuffle them. Existing ``step`` and ``worker`` columns
    are replaced.
    """
    pieces = materialize(pieces.drop("step", "worker"))
    sequences = pieces.groupBy("sequence_id", "window").agg(
        expr("sum(length * length) AS cost")
    )
    sequences_per_step = f"({workers} * greatest({worker_tokens} div window, 1))"
    snake_index = f"(rank % {sequences_per_step} % {2 * workers})"
    schedule = with_rank(sequences, ["window"], ["cost", "sequence_id"]).selectExpr(
        "sequence_id",
        f"rank div {sequences_per_step} AS step",
        f"least({snake_index}, {2 * workers - 1} - {snake_index}) AS worker",
    )
    return pieces.join(hint_shuffle_hash(schedule), "sequence_id").select(
        pieces["*"], "step", "worker"
    )


def pack_tiers(
    lengths: list[int], windows: list[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Bin-pack documents of the given lengths, yielding each sequence's window and pieces."""
    tiers: list[list[Piece]] = [[] for _ in windows]

    def add_to_tier(piece: Piece) -> None:
        insort(tiers[bisect_left(windows, piece.length)], piece)

    def pop_best_fit(capacity: int) -> Piece:
        """Pop the longest piece that fits, largest tier first; if none fits, split the shortest."""
        for tier in reversed(tiers):
            if num_fitting := bisect_left(tier, (capacity + 1,)):
                return tier.pop(num_fitting - 1)
        length, position = next(tier for tier in tiers if tier).pop(0)
        add_to_tier(Piece(length - capacity, position + capacity))
        return Piece(capacity, position)

    max_window, position = windows[-1], 0
    for length in lengths:
        end = position + length
        remainder = length % max_window
        for start in range(position, end - remainder, max_window):
            yield max_window, [Piece(max_window, start)]
        if remainder:
            add_to_tier(Piece(remainder, end - remainder))
        position = end

    for window, tier in zip(reversed(windows), reversed(tiers)):
        while tier:
            pieces, capacity = [], window
            while capacity and any(tiers):
                pieces.append(pop_best_fit(capacity))
                capacity -= pieces[-1].length
            yield window, pieces


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: BpeEncoder, eos_token_id: int
) -> Iterator[pa.RecordBatch]:
    cached_encode = FragmentCache(encoder.encode)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], LOOKUP_BYTES):
            fragments, fragment_offsets = split_fragments(batch["text"][row_slice])
            fragment_tokens = cached_encode(fragments)
            token_offsets = fragment_tokens.offsets.to_numpy()[fragment_offsets]
            ids = to_list_array(
                np.insert(
                    fragment_tokens.values.to_numpy(), token_offsets[1:], eos_token_id
                ),
                np.diff(token_offsets) + 1,
            )
            yield batch[row_slice].drop_columns("text").append_column("ids", ids)


def _pool_batches(
    batches: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(buffered["ids"].values) for buffered in buffer) >= pool_tokens:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _build_piece_batch(
    pool: pa.RecordBatch,
    sequences: list[tuple[int, list[Piece]]],
    first_sequence_id: int,
) -> pa.RecordBatch:
    records = []
    for sequence_id, (window, pieces) in enumerate(sequences, first_sequence_id):
        offset = 0
        for length, position in pieces:
            records.append((position, length, sequence_id, offset, window))
            offset += length
    positions, lengths, sequence_ids, offsets, windows = np.array(sorted(records)).T

    # Sorted by position, the pieces cover the pool's token buffer exactly, so no copy is needed.
    byte_offsets = pa.py_buffer(lengths_to_offsets(lengths) * _ID_BYTES)
    buffers = [None, byte_offsets, pool["ids"].values.buffers()[1]]
    doc_starts = pool["ids"].offsets.to_numpy().astype(np.int64)
    doc_indices = np.searchsorted(doc_starts, positions, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(doc_indices),
            "start": positions - doc_starts[doc_indices],
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
            "doc_tokens": np.diff(doc_starts)[doc_indices],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "window": windows,
        }
    )
