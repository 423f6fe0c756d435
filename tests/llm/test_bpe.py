"""Test BPE pre-tokenization, merges and round trips against tokenizers and tiktoken."""

import os
import sys
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterworks.llm.bpe.coding import decode, encode
from meterworks.llm.bpe.merging import SHORT_WORD_BYTES, BpeMerger
from meterworks.llm.bpe.vocabulary import load_vocabulary
from meterworks.llm.bpe.words import split_words
from meterworks.sources.tables import create_small_dataframe
from tests.llm.corpus import collect_column_by_id, documents, prose

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
VOCABULARY = load_vocabulary(TOKENIZER_DIR / "byte_bpe_50k.json")
MERGER = BpeMerger(VOCABULARY)

FRAGMENTS = [
    *"' stdm\n\t\r\x1c\x85\xa0\0.1²éS中😀",
    "re",
    "ll",
    "ve",
    "  ",
    "<|endoftext|>",
    "<|end",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from([*FRAGMENTS, "oftext|>"])).map("".join)


def tokens(texts: list[str]) -> list[list[int]]:
    words, offsets = split_words(texts, VOCABULARY.special)
    merged = MERGER.merge(words.to_pylist())
    return [
        merged[start:end].flatten().to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]


def encode_with_reference(texts: list[str]) -> list[list[int]]:
    return [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT | st.text(), min_size=1, max_size=5))
def test_batch_encoding_matches_reference(texts):
    assert tokens(texts) == encode_with_reference(texts)


def test_unicode_character_classes_match_reference():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    expected = [
        text[slice(*span)]
        for _, span in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [
        word.decode() for word in split_words([text], ())[0].to_pylist()
    ] == expected


@pytest.mark.parametrize("size", [SHORT_WORD_BYTES, SHORT_WORD_BYTES + 1, 50_001])
def test_short_and_long_word_merges_match_reference(size):
    words = [
        (unit * size)[:size]
        for unit in ("a", "ab", " ", "=", prose(0, 99).replace(" ", ""))
    ]
    assert tokens(words) == encode_with_reference(words)


def test_rank_file_encoding_matches_tiktoken(spark):
    vocabulary = load_vocabulary(TOKENIZER_DIR / "byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding(
        "multi",
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
        mergeable_ranks={piece: rank for rank, piece in enumerate(vocabulary.pieces)},
        special_tokens={},
    )
    texts = [prose(1, 300, lang) for lang in ("en", "de", "ru")]
    round_trip_df = decode(encode(documents(spark, texts), vocabulary), vocabulary)
    assert collect_column_by_id(
        round_trip_df, "token_ids"
    ) == reference.encode_ordinary_batch(texts)
    assert collect_column_by_id(round_trip_df, "decoded") == texts


def test_decoding_malformed_sequences_matches_reference(spark):
    truncated_ids = encode_with_reference(["a😀"])[0][:-1]
    sequences = [truncated_ids, [50256, 64, 99_999], [], [None, -1, 64], None]
    tokens_df = create_small_dataframe(
        spark, "id int, token_ids array<int>", enumerate(sequences)
    )
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
        for ids in sequences[:3]
    ]
    assert collect_column_by_id(decode(tokens_df, VOCABULARY), "decoded") == [
        *expected,
        "a",
        "",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="only byte-level BPE"):
        load_vocabulary(TOKENIZER_DIR / "word_bpe_49k.json")
