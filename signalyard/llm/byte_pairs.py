"""Vectorized byte-pair encoding (BPE) of batches of pre-tokens, using rank-synchronous merging.

A batch of pre-tokens is stored as one ragged array of symbols. In each iteration, every pre-token
merges its own lowest-rank pair, and those with no mergeable pair are written to the output.
The merges and the normalization and pre-tokenization rules come from the tokenizer file.
"""

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from signalyard.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

# Byte-level alphabets contain no space, so it can terminate each pre-token and is never merged.
_END_OF_WORD = " "

# Latin, Greek and Cyrillic letters, which never combine with each other under normalization.
_SIMPLE_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]

_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


class BpeEncoder:
    """Batch encoder that stores a byte-level BPE tokenizer's alphabet and merges as arrays."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        _validate_bpe_config(config)
        model = config["model"]
        vocab = model["vocab"]
        merges = model["merges"]
        suffix = model["end_of_word_suffix"] or ""

        # Represent each added token by a unique placeholder character outside the alphabet.
        alphabet = ByteLevel.alphabet()
        added = dict(enumerate(config["added_tokens"], ord(max(alphabet)) + 1))
        self._speller = _ByteLevelPreTokenizer(
            tokenizer, {added[n]["content"]: chr(n) for n in added}
        )

        sentinel_id = tokenizer.get_vocab_size()
        self._inner, self._final = np.full(
            (2, ord(max(alphabet)) + 1 + len(added)), sentinel_id
        )
        for char in alphabet:
            self._inner[ord(char)], self._final[ord(char)] = (
                vocab[char],
                vocab[char + suffix],
            )
        for code_point, token in added.items():
            self._final[code_point] = token["id"]

        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged = np.array([vocab[left + right] for left, right in merges])
        self._no_rank = len(merges)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        pretokenized = list(map(self._speller, texts))
        code_points = np.frombuffer("".join(pretokenized).encode("utf-32-le"), "<u4")
        word_ends = np.flatnonzero(code_points == ord(_END_OF_WORD))
        symbols = self._inner[code_points]
        symbols[word_ends - 1] = self._final[code_points[word_ends - 1]]

        token_ids, counts = self._merge_all(symbols, np.diff(word_ends, prepend=-1))
        bounds = np.searchsorted(
            word_ends, lengths_to_offsets(np.fromiter(map(len, pretokenized), np.int64))
        )
        return to_list_array(token_ids, np.diff(lengths_to_offsets(counts)[bounds]))

    def _merge_all(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the token ids and the token count of each pre-token.

        ``lengths`` holds the length of each pre-token, including its terminator.
        """
        out_offsets = lengths_to_offsets(lengths)[:-1]
        token_ids = np.empty(len(symbols), np.uint32)
        counts = lengths - 1
        active = np.arange(len(lengths))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks < self._no_rank
            keep_mask = np.repeat(can_merge, lengths)
            token_ids[
                concat_ranges(out_offsets[active[~can_merge]], lengths[~can_merge])
            ] = symbols[~keep_mask]

            # When occurrences of a pair overlap, as in "aaaa", merge every other one.
            positions = np.flatnonzero(
                keep_mask & (ranks == np.repeat(min_ranks, lengths))
            )
            _, run_lengths = find_runs(positions - np.arange(len(positions)))
            positions = positions[concat_ranges(0, run_lengths) & 1 == 0]
            symbols[positions] = self._merged[ranks[positions]]
            ranks[positions] = ranks[positions - 1] = -1
            keep_mask[positions + 1] = False

            merge_counts = np.diff(
                np.searchsorted(positions, starts), append=len(positions)
            )
            lengths = (lengths - merge_counts)[can_merge]
            active = active[can_merge]
            counts[active] = lengths - 1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks(
                symbols[stale], symbols.take(stale + 1, mode="wrap")
            )
        return token_ids[concat_ranges(out_offsets, counts)], counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self._no_rank, ranks).astype(np.int32)


class _ByteLevelPreTokenizer:
    """Converts a text to a string of space-terminated pre-tokens in the byte-level alphabet.

    Most inputs are a single word, so words of simple letters take a fast path: a precomputed
    translation table of how the tokenizer encodes each letter inside a word.
    """

    def __init__(self, tokenizer: Tokenizer, added_tokens: dict[str, str]):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = added_tokens
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        self._table = {
            ord(" "): self._by_tokenizer(" a").removesuffix("a" + _END_OF_WORD)
        }
        for letter in _SIMPLE_LETTERS:
            if match := re.fullmatch(
                r"(\S+)a\1 ", self._by_tokenizer(f"{letter}a{letter}")
            ):
                self._table[ord(letter)] = match[1]
        self._word = re.compile(f" ?[{''.join(map(chr, self._table)).strip()}]+")

    def __call__(self, text: str) -> str:
        if self._word.fullmatch(text):
            return text.translate(self._table) + _END_OF_WORD
        return "".join(
            self._added[part] + _END_OF_WORD if index % 2 else self._by_tokenizer(part)
            for index, part in enumerate(self._around_added.split(text))
        )

    def _by_tokenizer(self, text: str) -> str:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return "".join(
            piece + _END_OF_WORD
            for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        )


def _validate_bpe_config(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("only byte-level BPE tokenizers can be counted")
    unsupported = [name for name in _MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _ADDED_TOKEN_OPTIONS
        if any(token[name] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")

    # Merging all occurrences of a pair at once is only correct if it creates no lower-rank pair.
    rank_by_symbol = {
        left + right: rank for rank, (left, right) in enumerate(model["merges"])
    }
    for rank, pair in enumerate(model["merges"]):
        if any(rank_by_symbol.get(symbol, -1) > rank for symbol in pair):
            raise ValueError(
                f"the merge {pair} comes before one that makes its symbols"
            )
