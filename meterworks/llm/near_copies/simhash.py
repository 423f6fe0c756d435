"""SimHash document fingerprinting (Charikar, 2002) and near-duplicate grouping.

Text is read once and never shuffled for comparison. Fingerprints are deduplicated before the
similarity join, so a group of exact duplicates costs no more than a single document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterworks.llm.batches import to_utf8_bytes, with_arrow_columns
from meterworks.llm.documents import ROW_KEY, deduplicate_rows, row_key, sanitize_text
from meterworks.llm.near_copies.anchors import link_fingerprints
from meterworks.llm.near_copies.components import connected_components
from meterworks.llm.steps import stored
from meterworks.operators.joins import join_lookup
from meterworks.sources.scratch import materialize
from meterworks.sources.sizes import broadcast_if_small

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
# Maximum number of shingles whose per-bit counts fit in uint16.
_SHINGLE_BATCH_SIZE = 65_535


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, with each bit set if it is set in over half of the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than ``shingle_words``
    words forms a single shingle. Text that is null or has no words gets fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _compute_simhash(text.lower().split(), shingle_words)
                for text in to_utf8_bytes(texts)
            ]
        ]

    return with_arrow_columns(
        docs, sanitize_text(), compute_fingerprints, "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest ``doc_id`` in the connected component. Rows with no words or a null ID are
    grouped like any others. If all IDs in a group are null, its ``component_id`` is null.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ID, nulls last.

    Ties are broken by text hash. Among rows with the same ID and text, an arbitrary one is kept.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    duplicate_keys = materialize(
        groups.filter(~F.col("stays")).select(ROW_KEY).distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("_row"), *row_key())
    canonical_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys), ROW_KEY, "left_anti"
    )
    return deduplicate_rows(canonical_docs, groups.filter("stays")).select("_row.*")


@stored
def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    keyed_docs = docs.select("doc_id", "text", *row_key())
    fingerprints = materialize(
        with_fingerprints(keyed_docs, shingle_words).drop("text")
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
    canonical_key = F.min(sort_key).alias("eldest")
    row_count = F.count("*").alias("rows")
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(canonical_key, row_count)
    )

    star_edges = connected_components(
        link_fingerprints(unique_fingerprints, max_distance)
    )
    components = star_edges.union(star_edges.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicate_groups = materialize(
        unique_fingerprints.join(components, "fingerprint", "left")
        .filter((F.col("rows") > 1) | F.col("root").isNotNull())
        .select(
            "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "eldest"
        )
    )
    canonical_by_root = materialize(
        duplicate_groups.groupBy("root").agg(F.min("eldest").alias("eldest"))
    )
    canonical_by_fingerprint = materialize(
        join_lookup(duplicate_groups.drop("eldest"), canonical_by_root, ["root"]).drop(
            "root"
        )
    )

    canonical_key = F.coalesce("eldest", sort_key)
    return join_lookup(
        fingerprints, canonical_by_fingerprint, ["fingerprint"], "left"
    ).select(
        *fingerprints.columns,
        canonical_key.doc_id.alias("component_id"),
        (canonical_key == sort_key).alias("stays"),
    )


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
