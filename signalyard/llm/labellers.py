"""Heuristic labelling functions for text quality, and a label model that learns their accuracies.

Each labelling function measures one junk signal as a fraction of a text's words, then votes good,
votes junk or abstains. None relies on a language or word list. Because they overlap,
expectation-maximisation can estimate their accuracies from agreement alone (Dawid and Skene, 1979).
"""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalyard.llm.arrays import (
    Words,
    hash_pairs,
    hash_strings,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Overlapping labelling functions have correlated errors, so a GOOD vote at most doubles the odds.
# Otherwise the most common type of junk dominates the class and other types go undetected.
_MAX_GOOD_VOTE_WEIGHT = 2

# Maps a Unicode category, or its first letter, to a word shape character.
# ASCII punctuation maps to itself, and unlisted categories map to _SHAPE_SYMBOL.
_SHAPE_CHARS = {"Lu": "A", "Lt": "A", "Ll": "a", "M": "a", "L": "x", "N": "0", "P": ","}
_SHAPE_SYMBOL = "#"


class TextProfile:
    """Word hashes and shapes for a batch of texts, used by the labelling functions and scorer.

    A word shape, such as ``Aaaa,`` or ``a00``, encodes a word's character classes. A batch has few
    distinct shapes (``outlines``), so patterns are matched against those instead of the texts.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        encoded = words.flat.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        shapes = _word_shapes(encoded.dictionary).dictionary_encode()
        self.word_counts = words.counts
        self.rows = parent_indices(words.counts)
        self.hashes = hash_strings(pc.utf8_lower(encoded.dictionary))[word_ids]
        self.outlines = shapes.dictionary
        self.outline_of_word = shapes.indices.to_numpy()[word_ids]

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by ``mask``."""
        match_counts = np.bincount(self.rows[mask], minlength=len(self.word_counts))
        return match_counts / np.maximum(self.word_counts, 1)

    def share_like(self, pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(self.outlines, pattern).to_numpy(
            zero_copy_only=False
        )
        return self.share(matches[self.outline_of_word])

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word within each text, using 0 for the first word."""
        lagged = np.zeros_like(values)
        lagged[1:] = np.where(self.rows[1:] == self.rows[:-1], values[:-1], 0)
        return lagged

    def stutters(self) -> np.ndarray:
        """Return a mask of the words that repeat the previous word."""
        return self.hashes == self.previous(self.hashes)

    def echo_share(self) -> np.ndarray:
        """Return the fraction of words that end a trigram seen earlier in the same text."""
        bigram_hashes = hash_pairs(self.previous(self.hashes), self.hashes)
        rows, _, counts = self.tally(
            hash_pairs(self.previous(bigram_hashes), self.hashes), 32
        )
        duplicate_counts = np.bincount(rows, counts - 1, len(self.word_counts))
        return duplicate_counts / np.maximum(self.word_counts, 1)

    def top_word_share(self) -> np.ndarray:
        rows, _, counts = self.tally(self.hashes, 32)
        max_counts = np.zeros_like(self.word_counts)
        np.maximum.at(max_counts, rows, counts)
        return max_counts / np.maximum(self.word_counts, 1)

    def tally(
        self, hashes: np.ndarray, bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count hashes per text, truncated to their top ``bits``; return rows, values and counts."""
        keys = np.sort(
            self.rows << bits | (hashes >> np.uint64(64 - bits)).astype(np.int64)
        )
        run_starts, counts = find_runs(keys)
        return keys[run_starts] >> bits, keys[run_starts] & (1 << bits) - 1, counts


class LabellingFunction(NamedTuple):
    """A threshold rule that votes GOOD at or below ``good_up_to``, JUNK at or above ``junk_from``.

    Abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    name: str
    measure: Callable[[TextProfile], np.ndarray]
    good_up_to: float
    junk_from: float
    min_words: int

    def votes(self, profile: TextProfile) -> np.ndarray:
        value = self.measure(profile)
        vote = np.select(
            [value <= self.good_up_to, value >= self.junk_from], [GOOD, JUNK], ABSTAIN
        )
        return np.where(profile.word_counts >= self.min_words, vote, ABSTAIN).astype(
            np.int8
        )


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols",
        lambda profile: profile.share_like(r"""[^Aax0.,;:!?'"()-]"""),
        0.1,
        0.3,
        3,
    ),
    LabellingFunction(
        "no letters", lambda profile: 1 - profile.share_like("[Aax]"), 0.15, 0.35, 3
    ),
    LabellingFunction(
        "capitals", lambda profile: profile.share_like("^[^a]*AA[^a]*$"), 0.2, 0.5, 3
    ),
    LabellingFunction(
        "piled marks", lambda profile: profile.share_like("[^Aax0]{2}"), 0.1, 0.3, 3
    ),
    LabellingFunction(
        "odd words",
        lambda profile: 1 - profile.share_like(r"^A?a*[.,;:!?]?$|x"),
        0.2,
        0.4,
        3,
    ),
    LabellingFunction(
        "stutter", lambda profile: profile.share(profile.stutters()), 0.1, 0.3, 6
    ),
    LabellingFunction("echoes", TextProfile.echo_share, 0.2, 0.5, 10),
    LabellingFunction("one word", TextProfile.top_word_share, 0.15, 0.3, 30),
    LabellingFunction(
        "no short words",
        lambda profile: 1 - profile.share_like("^[Aa]a{0,2}$|x"),
        0.88,
        0.97,
        30,
    ),
    LabellingFunction(
        "no sentences",
        lambda profile: 1 - profile.share_like("[ax][.,;?]|a!$"),
        0.97,
        0.99,
        50,
    ),
)


class LabelModel(NamedTuple):
    """The class prior for good texts, and each labelling function's accuracy per class."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of votes."""
        likelihood_ratio = self.accuracy_on_good / (1 - self.accuracy_on_junk)
        good_weights = np.log(np.minimum(likelihood_ratio, _MAX_GOOD_VOTE_WEIGHT))
        junk_weights = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == JUNK) @ junk_weights
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 500
) -> LabelModel:
    """Fit the label model by EM from distinct vote patterns and their text counts.

    The initial model also acts as a prior with a small pseudocount: most texts are good, and each
    labelling function rarely flags those but detects only its own type of junk. This prevents
    label switching and keeps a small or single-class corpus from being split spuriously.
    """
    pseudocount, num_labellers = 10, votes.shape[1]
    prior = LabelModel(0.8, np.full(num_labellers, 0.99), np.full(num_labellers, 0.4))

    def estimate_accuracy(
        class_counts: np.ndarray, label: int, prior_accuracy: np.ndarray
    ) -> np.ndarray:
        correct_counts = class_counts @ (votes == label) + pseudocount * prior_accuracy
        return correct_counts / (class_counts @ (votes != ABSTAIN) + pseudocount)

    model, posterior = prior, prior.posterior(votes)
    for _ in range(max_iter):
        good_counts = counts * posterior
        model = LabelModel(
            (good_counts.sum() + pseudocount * prior.good_share)
            / (counts.sum() + pseudocount),
            estimate_accuracy(good_counts, GOOD, prior.accuracy_on_good),
            estimate_accuracy(counts - good_counts, JUNK, prior.accuracy_on_junk),
        )
        posterior, previous_posterior = model.posterior(votes), posterior
        if np.allclose(posterior, previous_posterior, rtol=0, atol=1e-9):
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _word_shapes(words: pa.Array) -> pa.Array:
    joined = "".join(words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint8)
    distinct_code_points = np.flatnonzero(counts)
    lookup[distinct_code_points] = [
        ord(_shape_char(chr(code_point))) for code_point in distinct_code_points
    ]
    offsets = pa.py_buffer(
        lengths_to_offsets(pc.utf8_length(words).to_numpy()).astype(np.int32)
    )
    return pa.StringArray.from_buffers(
        len(words), offsets, pa.py_buffer(lookup[code_points])
    )


def _shape_char(character: str) -> str:
    category = unicodedata.category(character)
    if character.isascii() and category[0] in "PS":
        return character
    return _SHAPE_CHARS.get(category) or _SHAPE_CHARS.get(category[0], _SHAPE_SYMBOL)
