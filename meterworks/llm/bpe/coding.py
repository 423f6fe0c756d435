"""Encode text to token ids and decode it back. Neither operation requires a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.batches import to_list_array, with_arrow_columns
from meterworks.llm.bpe.merging import BpeMerger
from meterworks.llm.bpe.vocabulary import Vocabulary
from meterworks.llm.bpe.words import split_words
from meterworks.llm.documents import sanitize_text

_IDS = "token_ids array<int>"
_DECODED = "decoded string"


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document into a ``token_ids`` column, which is empty for null or empty text.

    No tokens are added or truncated. Special tokens in the text map to their own ids. BPE runs
    once per distinct word in a batch, in near-linear time for any word length.
    """
    codec = _Codec(vocabulary)
    return with_arrow_columns(
        docs, sanitize_text(), lambda texts: [codec.encode(texts)], _IDS
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column.

    A null array decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8,
    such as at the boundary of a truncated sequence, is replaced with U+FFFD.
    """
    codec = _Codec(vocabulary)
    return with_arrow_columns(
        df, F.col("token_ids"), lambda ids: [codec.decode(ids)], _DECODED
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    codec = _Codec(vocabulary)

    def round_trip(texts: pa.Array) -> tuple[pa.Array, list[str]]:
        ids = codec.encode(texts)
        return ids, codec.decode(ids)

    return with_arrow_columns(docs, sanitize_text(), round_trip, f"{_IDS}, {_DECODED}")


class _Codec:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merger = BpeMerger(vocabulary)
        self._special = list(vocabulary.special)
        self._unknown = len(vocabulary.pieces)
        self._pieces = pa.array([*vocabulary.pieces, b""], pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = split_words(texts.to_pylist(), self._special)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        tokens = self._merger.merge(unique_words).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(text_offsets), tokens.values
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        pieces = self._pieces.take(
            np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        )
        texts = pc.binary_join(
            to_list_array(pieces, id_lists.value_lengths().fill_null(0)), b""
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]
