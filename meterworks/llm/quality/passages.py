"""Split text into passages and extract a fixed-length feature vector for each.

The features are the relative frequencies of bytes, hashed words and word lengths, plus repetition
rates and relative passage length. None is specific to a language or type of low-quality content.
"""

from collections.abc import Iterator
from zlib import crc32

import numpy as np

PASSAGE_WORDS = 64

_BYTE_VALUES = 256
_WORD_BUCKETS = 512
_WORD_LENGTHS = 16
_RATES = 3
NUM_FEATURES = _BYTE_VALUES + _WORD_BUCKETS + _WORD_LENGTHS + _RATES

# Word features are downweighted because they overfit easily. Repetition features are upweighted
# because there are few of them.
_WORD_SCALE, _REPETITION_SCALE = 0.3, 2

# Process long texts in chunks so that only one chunk's feature vectors are in memory at a time.
_CHUNK_WORDS = 1024 * PASSAGE_WORDS


def extract_passage_features(text: bytes) -> Iterator[np.ndarray]:
    """Yield a feature matrix per chunk, with one row per passage. Empty text has one passage."""
    # Keep each newline attached to the preceding word so the features reflect line length.
    words = text.replace(b"\n", b"\n ").split(b" ")
    for start in range(0, len(words), _CHUNK_WORDS):
        yield _extract_features(words[start : start + _CHUNK_WORDS])


def _extract_features(words: list[bytes]) -> np.ndarray:
    num_passages = -(-len(words) // PASSAGE_WORDS)
    passage_ids = np.arange(len(words)) * num_passages // len(words)
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    trigram_hashes = hashes[:-2] << 30 ^ hashes[1:-1] << 15 ^ hashes[2:]

    def compute_sqrt_frequencies(
        row_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_bins + values, minlength=num_passages * num_bins
        )
        counts = counts.astype(np.float32).reshape(num_passages, num_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    passage_sizes = np.bincount(passage_ids)
    histograms = [
        compute_sqrt_frequencies(
            passage_ids.repeat(lengths),
            np.frombuffer(b"".join(words), np.uint8),
            _BYTE_VALUES,
        ),
        _WORD_SCALE
        * compute_sqrt_frequencies(passage_ids, hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        compute_sqrt_frequencies(
            passage_ids, np.minimum(lengths, _WORD_LENGTHS - 1), _WORD_LENGTHS
        ),
    ]
    rates = [
        _REPETITION_SCALE
        * np.bincount(passage_ids, _is_duplicated(passage_ids << 32 | hashes))
        / passage_sizes,
        _REPETITION_SCALE
        * np.bincount(passage_ids[2:], _is_duplicated(trigram_hashes), num_passages)
        / passage_sizes,
        passage_sizes / PASSAGE_WORDS,
    ]
    return np.hstack([*histograms, np.array(rates, np.float32).T])


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = values.argsort()
    equals_previous = values[order[1:]] == values[order[:-1]]
    mask = np.zeros(len(values), bool)
    mask[order[1:][equals_previous]] = mask[order[:-1][equals_previous]] = True
    return mask
