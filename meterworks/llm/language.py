"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is encoded as a random vector of +1 and -1. A trigram is the elementwise product of its
letter vectors, each rotated by its distance from the end of the trigram. A text's profile is the
sum of its trigram vectors, and a language's prototype is the sum of its text profiles. Each text
is assigned the language of the nearest prototype.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.batches import (
    limit_arrow_batch_size,
    to_code_points,
    with_arrow_columns,
)
from meterworks.llm.documents import sanitize_text

UNDETERMINED = "und"
DIMENSIONS = 2048
# Prototypes are shipped to every task, so their number is capped.
MAX_LANGUAGES = 1000

_NGRAM_SIZE = 3
_LETTER_BITS = 21
_WORD_SEPARATOR = ord(" ")
# Maximum number of bit rows that can be summed in uint8 without overflow.
_ROWS_PER_SUM = 255


@dataclass(frozen=True)
class LanguageModel:
    """One prototype vector per language, sorted by language name."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_model(docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Fit one prototype per ``lang`` value from the labelled documents that contain a letter.

    Each task pre-aggregates its documents, so a dominant language does not become a hot key. The
    sums are integers, so the result does not depend on partitioning.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            texts = batch["text"].to_pylist()
            by_language = defaultdict(list)
            encoder = LetterEncoder(texts, dimensions)
            for language, text in zip(batch["lang"].to_pylist(), texts, strict=True):
                by_language[language].append(encoder.trigrams(text))
            for language, weighted_trigrams in by_language.items():
                trigrams, weights = map(
                    np.concatenate, zip(*weighted_trigrams, strict=True)
                )
                unique_trigrams, inverse = np.unique(trigrams, return_inverse=True)
                sums[language] += encoder.bundle(
                    unique_trigrams, np.bincount(inverse, weights).astype(int)
                )
        for language, profile in sums.items():
            if profile.any():
                yield pa.record_batch({"lang": [language], "profile": [profile]})

    limit_arrow_batch_size(docs.sparkSession)
    weights = F.sort_array(F.collect_list(F.struct("pos", "weight")))["weight"]
    prototype_rows = (
        docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .filter(F.col("lang").isNotNull())
        .mapInArrow(compute_partial_sums, "lang string, profile array<long>")
        .select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("weight"))
        .groupBy("lang")
        .agg(weights.alias("prototype"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    prototypes = np.array([row.prototype for row in prototype_rows], float).reshape(
        -1, dimensions
    )
    return LanguageModel([row.lang for row in prototype_rows], prototypes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype, clipped to [0, 1].

    Reads only the ``text`` column. Ties are broken by language name. Text that is null or has no
    letters gets ``und`` with score 0, as does all text if the model has no languages.
    """
    languages = model.languages
    dimensions = model.prototypes.shape[1]
    unit_prototypes = model.prototypes / np.linalg.norm(
        model.prototypes, axis=1, keepdims=True
    )

    def classify(profile: np.ndarray) -> tuple[str, float]:
        if not (languages and profile.any()):
            return UNDETERMINED, 0.0
        similarities = unit_prototypes @ profile / np.linalg.norm(profile)
        return languages[similarities.argmax()], min(max(similarities.max(), 0.0), 1.0)

    def classify_batch(batch: pa.Array) -> Iterator[tuple]:
        texts = batch.to_pylist()
        encoder = LetterEncoder(texts, dimensions)
        return zip(
            *(classify(encoder.bundle(*encoder.trigrams(text))) for text in texts),
            strict=True,
        )

    return with_arrow_columns(
        docs, sanitize_text(), classify_batch, "lang_pred string, score double"
    )


def letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Return a letter's random bit vector, seeded by its code point. A set bit represents -1."""
    random_bytes = np.frombuffer(
        np.random.default_rng(code_point).bytes(dimensions // 8 + 1), np.uint8
    )
    return np.unpackbits(random_bytes, count=dimensions)


class LetterEncoder:
    """Rotated letter vectors for a batch of texts, bit-packed so that multiplication is XOR."""

    def __init__(self, texts: list[str], dimensions: int) -> None:
        code_points = np.flatnonzero(np.bincount(to_code_points(" " + "".join(texts))))
        letters, letter_ids = np.unique(
            [_normalize_char(chr(code)) for code in code_points], return_inverse=True
        )
        # The word separator sorts before all letters, so its ID is 0.
        self._numbers = np.zeros(code_points[-1] + 1, np.int64)
        self._numbers[code_points] = letter_ids
        self._dimensions = dimensions
        vectors = np.stack([letter_vector(code, dimensions) for code in letters])
        self._rotated = [
            np.packbits(np.roll(vectors, shift, 1), axis=1)
            for shift in range(_NGRAM_SIZE)
        ]

    def trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct trigrams and their weights.

        Weights are the rounded square roots of the counts, so frequent words do not dominate.
        """
        letter_ids = self._numbers[
            to_code_points(f" {text} " if any(map(str.isalpha, text)) else " ")
        ]
        letter_ids = letter_ids[
            np.append(True, (letter_ids[1:] | letter_ids[:-1]) != 0)
        ]
        packed = (
            letter_ids[:-2] << _LETTER_BITS | letter_ids[1:-1]
        ) << _LETTER_BITS | letter_ids[2:]
        trigrams, counts = np.unique(packed, return_counts=True)
        return trigrams, np.rint(np.sqrt(counts)).astype(np.int64)

    def bundle(self, trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the trigram vectors, computed one weight bit at a time."""
        negative_weights = np.zeros(self._dimensions, np.int64)
        for bit in range(int(weights.max(initial=0)).bit_length()):
            selected = trigrams[weights >> bit & 1 == 1]
            for start in range(0, len(selected), _ROWS_PER_SUM):
                sign_bits = self._bind(selected[start : start + _ROWS_PER_SUM])
                negative_weights += (
                    sign_bits.sum(axis=0, dtype=np.uint8).astype(np.int64) << bit
                )
        return weights.sum() - 2 * negative_weights

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        last, middle, first = (
            vectors[trigrams >> shift * _LETTER_BITS & (1 << _LETTER_BITS) - 1]
            for shift, vectors in enumerate(self._rotated)
        )
        return np.unpackbits(first ^ middle ^ last, axis=1, count=self._dimensions)


def _normalize_char(character: str) -> int:
    """Return the lowercase code point for a letter or mark, and the word separator otherwise."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_SEPARATOR
    )
