"""Load byte-level BPE vocabularies from Hugging Face tokenizers JSON or tiktoken rank files."""

import base64
import json
from dataclasses import dataclass
from pathlib import Path

# JSON vocabularies map printable bytes to themselves and the rest to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
_AS_LATIN_1 = dict(enumerate(_UNPRINTABLE, start=0x100))

# JSON vocabulary options that are unsupported because they would change the encoding.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Vocabulary:
    """A BPE model's tokens and ranked merge rules."""

    pieces: list[bytes]  # token id -> token bytes
    ranks: dict[
        tuple[int, int], int
    ]  # token id pair -> merge rank; the lowest merges first
    merged: list[int]  # merge rank -> resulting token id
    special: dict[str, int]  # special token -> id; always encoded as a single token


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a tokenizers ``.json`` file, or a rank file with one base64 token and rank per line."""
    content = Path(path).read_bytes()
    return (
        _from_json(json.loads(content))
        if Path(path).suffix == ".json"
        else _from_ranks(content)
    )


def _from_json(tokenizer: dict) -> Vocabulary:
    if not _is_plain_byte_level_bpe(tokenizer):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix or suffix is supported"
        )
    ids = tokenizer["model"]["vocab"]
    merges = tokenizer["model"]["merges"]
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    pieces = {
        token_id: token.translate(_AS_LATIN_1)
        for token, token_id in ids.items()
        if token not in special
    }
    pieces = {token_id: piece.encode("latin-1") for token_id, piece in pieces.items()}
    pieces |= {token_id: token.encode() for token, token_id in special.items()}
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    return Vocabulary(
        pieces=[pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
        ranks={
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)
        },
        merged=[ids[left + right] for left, right in pairs],
        special=special,
    )


def _is_plain_byte_level_bpe(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or tokenizer["normalizer"])
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and not any(
            token[name]
            for token in tokenizer["added_tokens"]
            for name in _TOKEN_OPTIONS
        )
    )


def _from_ranks(content: bytes) -> Vocabulary:
    """Parse a rank file, where a token's id is also the merge rank of every pair that forms it."""
    fields = content.split()
    ids = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    pieces = {token_id: piece for piece, token_id in ids.items()}
    ranks = {
        (ids[piece[:split_pos]], ids[piece[split_pos:]]): rank
        for piece, rank in ids.items()
        for split_pos in range(1, len(piece))
        if piece[:split_pos] in ids and piece[split_pos:] in ids
    }
    all_ids = list(range(max(pieces) + 1))
    return Vocabulary(
        [pieces.get(token_id, b"") for token_id in all_ids], ranks, all_ids, {}
    )
