"""Brute-force reference implementations of the operators, favouring clarity over performance."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
from xxhash import xxh64_intdigest

Document = tuple[int | None, str | None]

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def word_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = word_ngrams(words, min(3, len(words))) if words else []
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (
        "1" if 2 * bits.count("1") > len(hashes) else "0" for bits in zip(*hashes)
    )
    return int("".join(majority_bits) or "0", 2)


def find_connected_components(adjacency: dict) -> dict:
    """Map each node to its connected component, which includes the node itself."""
    components = {}
    for node in adjacency:
        component, stack = set(), [node]
        while stack:
            if (member := stack.pop()) not in components:
                component.add(member)
                components[member] = component
                stack.extend(adjacency[member])
    return components


def cluster_fingerprints(
    fingerprints: list[int], max_distance: int
) -> dict[int, set[int]]:
    values = np.array(sorted(set(fingerprints)), np.uint64)
    neighbours = (
        values[np.bitwise_count(values ^ value) <= max_distance].tolist()
        for value in values
    )
    return find_connected_components(dict(zip(values.tolist(), neighbours)))


def expected_simhash_rows(docs: list[Document]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in docs]
    ids_by_fingerprint = defaultdict(list)
    for (doc_id, _), value in zip(docs, fingerprints):
        ids_by_fingerprint[value] += [] if doc_id is None else [doc_id]
    cluster_ids = {
        value: min(
            (doc_id for member in cluster for doc_id in ids_by_fingerprint[member]),
            default=None,
        )
        for value, cluster in cluster_fingerprints(fingerprints, 3).items()
    }
    return [
        (doc_id, f"{value:016x}", cluster_ids[value])
        for (doc_id, _), value in zip(docs, fingerprints)
    ]


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn_products = (
                int(digit) * (1 + i % 2) for i, digit in enumerate(digits[::-1])
            )
            return (
                16 <= len(digits) <= 19
                and sum(map(int, "".join(map(str, luhn_products)))) % 10 == 0
            )
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def find_duplicate_word_positions(docs: list[Document], size: int) -> list[set[int]]:
    """Return each document's word positions covered by an n-gram shared with a smaller doc_id."""
    doc_ngrams = [
        (doc_id, word_ngrams(split_on_whitespace(text), size)) for doc_id, text in docs
    ]
    min_id_by_ngram = {}
    for doc_id, ngrams in doc_ngrams:
        for ngram in ngrams if doc_id is not None else ():
            min_id_by_ngram[ngram] = min(min_id_by_ngram.get(ngram, doc_id), doc_id)
    return [
        {
            position
            for start, ngram in enumerate(ngrams)
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
            for position in range(start, start + size)
        }
        for doc_id, ngrams in doc_ngrams
    ]


def expected_repeat_rows(docs: list[Document], size: int = 50) -> list[tuple]:
    rows = []
    for (doc_id, text), duplicate_positions in zip(
        docs, find_duplicate_word_positions(docs, size)
    ):
        words = split_on_whitespace(text)
        retained_words = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        rows.append(
            (
                doc_id,
                len(words),
                len(duplicate_positions),
                digest(" ".join(retained_words)),
            )
        )
    return rows


def expected_contamination_rows(
    docs: list[Document], items: list[Document], size: int = 10
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(terms(text), max(min(size, len(terms(text))), 1)):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    rows = []
    for doc_id, text in docs:
        words = terms(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(word_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(item_id) for item_id in item_ids_by_ngram[ngram] - {None}
                    )
        ids_digest = digest(",".join(sorted(matched_ids)))
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                ids_digest,
                bool(matched_positions),
            )
        )
    return rows


def exact_nearest_neighbours(vectors: np.ndarray, query_row: int, k: int) -> list[int]:
    """Return the top-k row indices by inner product, excluding the query. Lower indices win ties."""
    scores = vectors.astype(float) @ vectors[query_row].astype(float)
    return [
        row
        for row in np.argsort(-scores, kind="stable")[: k + 1].tolist()
        if row != query_row
    ][:k]
