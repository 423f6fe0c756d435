"""Hamming-distance similarity join on fingerprints using anchor points (Afrati et al., 2012).

Anchors are the codewords of a Hamming code, which has covering radius 1. Each fingerprint is
replicated to every anchor within that radius plus the distance threshold. Two fingerprints within
the threshold are then co-located at the anchor that covers either one, and compared only there.

For all 64 bits at threshold 3, the replication factor would be about 10,000. Instead, fingerprints
are split into enough parts that at least one part differs by at most one bit, and the code is
applied to each part. Threshold 3 gives two halves, 2^26 anchors per half and a replication factor
of 32, with no loss of recall.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.batches import lengths_to_offsets
from meterworks.llm.near_copies.components import EDGE_SCHEMA, contract_edges
from meterworks.operators.joins import join_lookup
from meterworks.sources.scratch import materialize

MAX_BUCKET_SIZE = 1000

_FINGERPRINT_BITS = 64
_COMPARISON_BATCH_SIZE = 512


def link_fingerprints(
    unique_fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges with the same connectivity as all ``fingerprint`` pairs within ``max_distance``.

    An anchor with more than ``max_bucket_size`` fingerprints is salted into buckets of about that
    size, and each pair of buckets is compared in its own cell. Tasks emit spanning stars instead
    of all matching pairs.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie between 0 and {_FINGERPRINT_BITS - 1}")
    replicas = replicate_to_anchors(unique_fingerprints, max_distance)
    num_buckets = F.ceil(F.count("*") / max_bucket_size).alias("shares")
    skewed_anchors = materialize(
        replicas.groupBy("anchor").agg(num_buckets).filter(F.col("shares") > 1)
    )

    num_buckets = F.coalesce("shares", F.lit(1))
    bucket = F.pmod(F.xxhash64("fingerprint"), num_buckets)
    other_bucket = F.col("other")
    cell = F.xxhash64(
        "anchor", F.least(bucket, other_bucket), F.greatest(bucket, other_bucket)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = _rebatch_by_cell(batches)
        return contract_edges(
            pairs for rows in cells for pairs in _find_close_pairs(*rows, max_distance)
        )

    return (
        join_lookup(replicas, skewed_anchors, ["anchor"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .select(cell.alias("cell"), "fingerprint", "resident")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def replicate_to_anchors(
    unique_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Replicate each fingerprint to every ``anchor`` within two bits of one of its parts.

    ``resident`` marks the anchor that covers the part. A word's syndrome is the XOR of the 1-based
    positions of its set bits, and is 0 for an anchor. The anchors in range are therefore found by
    flipping two positions whose XOR equals the syndrome, where position 0 means no flip.
    """
    num_parts = max_distance // 2 + 1
    part_width = _FINGERPRINT_BITS // num_parts
    num_parity_bits = (part_width + 1).bit_length() - 1
    positions = range(1, 2**num_parity_bits)
    masks = [
        sum(1 << pos - 1 for pos in positions if pos >> bit & 1)
        for bit in range(num_parity_bits)
    ]

    word = F.col("word")
    position = F.col("place")
    part = F.col("part")
    shifted = F.call_function(
        "shiftrightunsigned", F.col("fingerprint"), part * part_width
    )
    parities = (
        F.bit_count(word.bitwiseAND(mask)) % 2 * 2**bit
        for bit, mask in enumerate(masks)
    )
    other_position = position.bitwiseXOR(F.col("syndrome"))
    anchor = (
        word.bitwiseXOR(_bit_mask(position)).bitwiseXOR(_bit_mask(other_position))
        * num_parts
        + part
    )
    return (
        unique_fingerprints.select(
            "fingerprint", F.explode(F.lit(list(range(num_parts)))).alias("part")
        )
        .withColumn("word", shifted.bitwiseAND(2 ** len(positions) - 1))
        .withColumn("syndrome", sum(parities))
        .withColumn("place", F.explode(F.lit([0, *positions])))
        .filter((position == 0) | (position < other_position))
        .select(
            "fingerprint", anchor.alias("anchor"), (position == 0).alias("resident")
        )
    )


def _bit_mask(position: Column) -> Column:
    return F.shiftrightunsigned(
        F.call_function("shiftleft", F.lit(1).cast("long"), position), 1
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Realign sorted batches to cell boundaries, yielding arrays with one row per input column."""
    remainder = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [remainder, [np.asarray(column, np.int64) for column in batch.columns]]
        )
        complete_cells, remainder = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield complete_cells
    yield remainder


def _find_close_pairs(
    cells: np.ndarray,
    fingerprints: np.ndarray,
    is_resident: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Pair each ``resident`` fingerprint with the others in its cell within ``max_distance``."""
    resident_indices = np.flatnonzero(is_resident)
    for start in range(0, len(resident_indices), _COMPARISON_BATCH_SIZE):
        left_indices = resident_indices[start : start + _COMPARISON_BATCH_SIZE]
        cell_starts = np.searchsorted(cells, cells[left_indices])
        sizes = np.searchsorted(cells, cells[left_indices], side="right") - cell_starts
        right_indices = np.arange(sizes.sum()) + np.repeat(
            cell_starts - lengths_to_offsets(sizes)[:-1], sizes
        )
        left = np.repeat(fingerprints[left_indices], sizes)
        right = fingerprints[right_indices]
        is_close = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left != right)
        yield np.stack([left[is_close], right[is_close]])
