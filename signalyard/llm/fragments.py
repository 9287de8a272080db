"""Split texts at guaranteed token boundaries so each distinct fragment is tokenized only once.

Words repeat heavily across a corpus. Splitting and cache lookups are vectorized, and only
fragments missing from the task's cache are passed to the tokenizer.
"""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from signalyard.llm.arrays import lengths_to_offsets

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Each lookup rehashes the cached fragments, so slices must be large enough to amortize that cost.
LOOKUP_BYTES = 4 * 2**20
_REMEMBERED_FRAGMENTS = 400_000

# UTF-8 lead bytes of all whitespace characters and of the control characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

_PROBE_TEXT = "It's 12, so  go.\nOn.\n\n Né, à l'été...  \tend.x, y\u00a0 z "


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return a tokenizer's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ[TOKENIZER_FOLDER_VARIABLE], name)


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a tokenizer without truncation or padding; raise if its tokens span fragments."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = " a ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    fragments, _ = split_fragments(pa.array([probe]))
    if [
        token for fragment in fragments.to_pylist() for token in encode(fragment)
    ] != encode(probe):
        raise ValueError(f"{path} does not tokenize the words of a text independently")
    return tokenizer


def split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words (with their leading space), commas, periods and line breaks.

    Returns a flat array of fragments and the offsets of each text's first fragment, followed by
    a final end offset.
    """
    texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])

    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
    line_starts = (
        np.flatnonzero((data[:-2] == ord(".")) & (data[1:-1] == ord("\n"))) + 2
    )
    is_boundary[line_starts] |= ~_IS_WHITESPACE_LEAD_BYTE[data[line_starts]]
    is_boundary[text_offsets] = True

    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    fragments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), texts.buffers()[2]
    )
    return fragments, np.searchsorted(boundaries, text_offsets)


class FragmentCache:
    """Memoize a function for the first fragments seen, which tend to be the most frequent."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._known = pa.array([], pa.string())
        self._results = compute([])

    def __call__(self, fragments: pa.Array) -> pa.Array:
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        misses = encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False).tolist()
        results = pa.concat_arrays([self._results, self._compute(misses)])
        self._known = encoded.dictionary[:_REMEMBERED_FRAGMENTS]
        self._results = results[:_REMEMBERED_FRAGMENTS]
        return results.take(encoded.indices[num_cached:])
