r"""Pre-tokenize a batch of texts into words. BPE merges never cross word boundaries.

Splitting is equivalent to the standard GPT-2 byte-level regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Word boundaries depend only on neighbouring characters, so they are found with vectorized array
comparisons, without creating a Python object per word.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterworks.llm.batches import to_code_points, lengths_to_offsets

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Python treats these separators as whitespace, but Unicode does not.
_NON_WHITESPACE_CONTROLS = "\x1c\x1d\x1e\x1f"
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def split_words(
    texts: list[str], special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of UTF-8 words and each text's offset into that array.

    A special token is a single word, and the text on each side of it is split independently.
    """
    joined = "".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    special_spans = _find_special_tokens(special_tokens, joined, text_offsets)
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[text_offsets] = is_boundary[special_spans.ravel()] = True

    starts = _find_word_starts(to_code_points(joined), is_boundary)
    for start, end in special_spans:
        starts[start + 1 : end] = False
    starts = np.flatnonzero(starts)

    utf8_bytes = np.frombuffer(joined.encode() + b"\0", np.uint8)
    byte_offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)[starts]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
    return words, np.searchsorted(starts, text_offsets)


def _find_special_tokens(
    tokens: Collection[str], joined: str, offsets: np.ndarray
) -> np.ndarray:
    """Return the spans of special tokens within each text, using leftmost-longest matching."""
    present_tokens = sorted(
        (token for token in tokens if token in joined), key=len, reverse=True
    )
    pattern = re.compile("|".join(map(re.escape, present_tokens)))
    text_spans = zip(offsets, offsets[1:]) if present_tokens else ()
    spans = [
        m.span()
        for start, end in text_spans
        for m in pattern.finditer(joined, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_word_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    categories = _kinds(code_points)
    is_start = is_boundary.copy()
    is_start[1:-1] |= categories[1:] != categories[:-1]

    # The last whitespace character before a word is split off, or prefixes the word if it is a space.
    is_last_whitespace = (
        (categories[:-1] == _WHITE) & (categories[1:] != _WHITE) & ~is_boundary[1:-1]
    )
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _kinds(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    alphabet = np.flatnonzero(counts)
    chars = [chr(code_point) for code_point in alphabet]
    char_array = pa.array(chars, pa.string())
    is_whitespace = [
        char.isspace() and char not in _NON_WHITESPACE_CONTROLS for char in chars
    ]
    conditions = [
        pc.utf8_is_alpha(char_array),
        pc.utf8_is_numeric(char_array),
        is_whitespace,
    ]
    category_lookup = np.zeros(len(counts), np.uint8)
    masks = [np.array(condition, bool) for condition in conditions]
    category_lookup[alphabet] = np.select(masks, [_LETTER, _NUMBER, _WHITE], _OTHER)
    return category_lookup[code_points]
