"""Recompression of word sequences: identical passages get identical symbols in their interior.

Each level first replaces every run of a repeated symbol with a new symbol. It then partitions the
symbols into left and right sets, and replaces every adjacent left-right pair with a new symbol
(Jeż, "Recompression: a simple and powerful technique for word equations").
A symbol is identified by a hash of its parts, which also determines its set. Hashes are therefore
consistent across tasks without a shared dictionary.

Each symbol also has a context: the span of words inspected to form it. Those words produce the
same symbol wherever they occur, so the longest symbol whose context lies inside a window depends
only on that window's words. Single words are symbols too, so every window has one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from signalyard.llm.arrays import hash_pairs

_WINDOW_BATCH_SIZE = 2**15
_LENGTH_BITS = 8


class Symbols(NamedTuple):
    """Symbols with a hash (``name``), word span ``[start, stop)`` and context ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray


def window_symbols(words: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` word hashes, return the longest symbol it fully determines."""
    offsets = range(0, len(words) - width + 1, _WINDOW_BATCH_SIZE)
    blocks = (
        words[offset : offset + _WINDOW_BATCH_SIZE + width - 1] for offset in offsets
    )
    return np.concatenate(
        [words[:0], *(_longest_stable_symbols(block, width) for block in blocks)]
    )


def _longest_stable_symbols(words: np.ndarray, width: int) -> np.ndarray:
    """Find each window's maximum symbol by (length, hash) among those whose context it contains.

    Each symbol applies a range-max update to a reverse sparse table. The range of windows is split
    into two overlapping spans whose size is a power of two. Row k holds the updates for spans of
    size 2**k, and a final pass propagates them down to both halves.
    """
    # Padding lies outside every window, so symbols truncated at a boundary are never selected.
    padded = np.pad(words, 1)
    table = np.zeros((width.bit_length(), len(padded)), np.uint64)
    for hashes, start, stop, low, high in _iter_new_symbols(padded, width):
        length = np.minimum(stop - start, 2**_LENGTH_BITS - 1).astype(np.uint64)
        packed_symbols = length << np.uint64(64 - _LENGTH_BITS) | hashes >> np.uint64(
            _LENGTH_BITS
        )
        first_window = np.maximum(high - width, 0)
        row = np.frexp(low - first_window + 1)[1] - 1
        for column in (first_window, low + 1 - (1 << row)):
            np.maximum.at(table.ravel(), row * len(padded) + column, packed_symbols)
    for row in range(len(table) - 1, 0, -1):
        half_span = 2 ** (row - 1)
        child_row = table[row - 1]
        np.maximum(child_row, table[row], out=child_row)
        np.maximum(
            child_row[half_span:], table[row, :-half_span], out=child_row[half_span:]
        )
    return table[0, 1 : len(words) - width + 2]


def _iter_new_symbols(words: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield the new symbols from each compression step whose context fits in a window."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    yield symbols
    for level in range(64):
        for find_merges in (_merge_runs, _pairs):
            symbols, is_new = _merged(*find_merges(symbols, words, level))
            fits_window = symbols.high - symbols.low <= width
            if not fits_window.any():
                return
            selected = np.flatnonzero(is_new & fits_window)
            yield Symbols(*(column[selected] for column in symbols))


def _merge_runs(
    symbols: Symbols, words: np.ndarray, _: int
) -> tuple[Symbols, np.ndarray]:
    """Mark equal adjacent symbols for merging and extend their contexts.

    One adjacent word is usually enough context to show that a neighbour differs.
    """
    hashes, start, stop, low, high = symbols
    first_word = words[start]
    last_word = words[stop - 1]
    context_low = np.where(last_word[:-1] == last_word[1:], low[:-1], start[1:] - 1)
    context_high = np.where(first_word[1:] == first_word[:-1], high[1:], stop[:-1] + 1)
    return (
        _extend_context(symbols, context_low, context_high),
        hashes[:-1] == hashes[1:],
    )


def _pairs(symbols: Symbols, _: np.ndarray, level: int) -> tuple[Symbols, np.ndarray]:
    """Mark adjacent left-right pairs for merging and extend their contexts.

    A symbol's context extends only towards the neighbour it could merge with.
    """
    hashes, _, _, low, high = symbols
    is_left = hashes & np.uint64(1 << level) > 0
    context_low = np.where(is_left[1:], low[1:], low[:-1])
    context_high = np.where(is_left[:-1], high[1:], high[:-1])
    return (
        _extend_context(symbols, context_low, context_high),
        is_left[:-1] & ~is_left[1:],
    )


def _extend_context(
    symbols: Symbols, context_low: np.ndarray, context_high: np.ndarray
) -> Symbols:
    low = symbols.low.copy()
    high = symbols.high.copy()
    np.minimum(low[1:], context_low, out=low[1:])
    np.maximum(high[:-1], context_high, out=high[:-1])
    return symbols._replace(low=low, high=high)


def _merged(
    symbols: Symbols, merge_with_next: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Apply the marked merges and return the resulting symbols with a mask of the new ones."""
    hashes, start, stop, low, high = symbols
    bounds = np.flatnonzero(np.concatenate([[True], ~merge_with_next, [True]]))
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    is_new = last_idx > first_idx
    new_idx = np.flatnonzero(is_new)
    merged_hashes = hashes[first_idx]
    merge_counts = (last_idx[new_idx] - first_idx[new_idx]).astype(np.uint64)
    merged_hashes[new_idx] = hash_pairs(
        merged_hashes[new_idx], hashes[last_idx[new_idx]] + merge_counts
    )
    return (
        Symbols(
            merged_hashes,
            start[first_idx],
            stop[last_idx],
            low[first_idx],
            high[last_idx],
        ),
        is_new,
    )
