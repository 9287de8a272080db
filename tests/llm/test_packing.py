import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from signalyard.llm import plans
from signalyard.llm.packing import Piece, balance_steps, pack_documents, pack_tiers
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words


def sequence_lengths(pieces: list) -> dict[int, int]:
    """Return each sequence's length, asserting its pieces are contiguous and fit the window."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
        assert lengths[piece.sequence_id] <= piece.window
    return lengths


def test_fills_gaps_from_shorter_tiers():
    assert list(pack_tiers([21, 10, 3, 3, 2, 2], [4, 16])) == [
        (16, [Piece(16, 0)]),
        (16, [Piece(10, 21), Piece(5, 16), Piece(1, 37)]),
        (4, [Piece(3, 34), Piece(1, 38)]),
        (4, [Piece(3, 31), Piece(1, 39)]),
        (4, [Piece(1, 40)]),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 150), min_size=1, max_size=60))
def test_pieces_cover_documents_exactly_and_fill_all_but_last_window(lengths):
    sequences = list(pack_tiers(lengths, [4, 16, 64]))
    pieces = sorted(
        (piece.position, piece.length)
        for _, sequence in sequences
        for piece in sequence
    )
    ends = np.cumsum([length for _, length in pieces])
    assert [position + length for position, length in pieces] == ends.tolist()
    assert set(np.cumsum(lengths)) <= set(ends) and ends[-1] == sum(lengths)
    assert all(
        sum(piece.length for piece in sequence) == window
        for window, sequence in sequences[:-1]
    )


def test_edge_case_documents_round_trip_through_packing(spark, byte_tokenizer):
    long_text = " ".join(random_words(random.Random(0), 30_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a<|endoftext|> b", long_text]),
        (None, "no id"),
    ]
    duplicates = [(50, "repeated")] * 2
    pieces = pack_documents(
        documents(spark, rows + duplicates), byte_tokenizer, pool_tokens=1
    ).collect()

    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        restored[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    encode = Tokenizer.from_file(str(byte_tokenizer)).encode
    assert sorted(restored.pop(50)) == sorted(2 * [*encode("repeated").ids, 0])
    assert restored == {doc_id: [*encode(text or "").ids, 0] for doc_id, text in rows}
    sequence_lengths(pieces)


def test_empty_input_produces_no_pieces(spark, byte_tokenizer):
    assert balance_steps(pack_documents(documents(spark, []), byte_tokenizer)).isEmpty()


def test_steps_use_single_tier_and_balance_worker_load(spark):
    rows = [(i, 8 if i < 8 else 16, 1 + i % 8) for i in range(11)]
    pieces = spark.createDataFrame(rows, "sequence_id long, window long, length long")
    steps = balance_steps(pieces, workers=2, worker_tokens=16).orderBy("sequence_id")
    short_tier = [(step, worker) for step in (0, 1) for worker in (0, 1, 1, 0)]
    assert steps.select("step", "worker").collect() == [
        *short_tier,
        (0, 0),
        (0, 1),
        (1, 0),
    ]


def test_plan_checksums_every_token_with_minimal_padding(
    spark, medium_data, byte_tokenizer
):
    encode = Tokenizer.from_file(str(byte_tokenizer)).encode
    docs = plans.read_table(spark, medium_data, "documents").collect()
    tokens_by_doc = {
        doc.doc_id: np.array([*encode(doc.text).ids, 0], "<u4") for doc in docs
    }
    pieces = plans.packed_sequences(spark, medium_data).collect()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }

    windows = {piece.sequence_id: piece.window for piece in pieces}
    assert len(set(windows.values())) > 1
    assert sum(sequence_lengths(pieces).values()) == pytest.approx(
        sum(windows.values()), rel=0.002
    )
