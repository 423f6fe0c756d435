"""Skew-resistant window calculations that split large keys across tasks.

``Window.partitionBy("meter_id")`` sorts all of a meter's rows in one task, and one meter may hold
a third of the table. This module first range-partitions the rows into segments of roughly equal
size, regardless of skew. Windows then run within each segment, and state from other segments is
carried in through one summary row per key and segment. The data rows are shuffled once.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from meterworks.functions.numeric import flag
from meterworks.session import get_shuffle_partitions

SEGMENT_COLUMN = "_segment"
_CARRY_COLUMN = "_carried"

# Use one segment per shuffle partition, unless segments would have fewer rows than this minimum.
SEGMENT_ROWS_CONF_KEY = "spark.meterworks.minSegmentRows"
MIN_SEGMENT_ROWS = 20_000
# Cap the segment size at what one task can sort without significant spill.
MAX_SEGMENT_ROWS = 5_000_000

# Rows sampled per segment to choose boundaries, which balances segment sizes to within about 10%.
_SAMPLE_ROWS = 200
_MAX_SAMPLE_ROWS = 1_000_000
_MAX_SEGMENTS = _MAX_SAMPLE_ROWS // 20

_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# An aggregate that can also merge its own partial results. Its second argument binds each
# aggregate function to a window, or is the identity function in a ``groupBy``.
MergeFunction = Callable[[Column, Callable[[Column], Column]], Column]


class RunningAggregate(NamedTuple):
    """An aggregate over the rows of a key that precede or follow the current row."""

    merge: MergeFunction
    value: Column
    direction: Callable[[str], Column]


def aggregate_preceding(merge: MergeFunction, value: Column) -> RunningAggregate:
    """Aggregate ``value`` over all preceding rows. The frame is empty for the first row."""
    return RunningAggregate(merge, value, F.asc)


def aggregate_following(merge: MergeFunction, value: Column) -> RunningAggregate:
    """Aggregate ``value`` over all following rows. The frame is empty for the last row."""
    return RunningAggregate(merge, value, F.desc)


def total(value: Column, over: Callable[[Column], Column]) -> Column:
    """Merge values by summing them, returning 0 for empty input."""
    return F.coalesce(over(F.sum(value)), F.lit(0))


def greatest(value: Column, over: Callable[[Column], Column]) -> Column:
    """Merge values by taking the maximum."""
    return over(F.max(value))


@dataclass(frozen=True)
class Segments:
    """Range partitions over ``keys`` and ``order``, with JSON-encoded boundaries in ``cuts``.

    Boundaries are embedded in query plans as literals, so row assignment is deterministic when a
    task is recomputed. They affect only load balancing, never the result, so they can be reused
    for data aggregated or filtered from the rows they were sampled from.

    ``crowded`` lists the boundaries selected more than once: skewed values whose rows fill at
    least one segment each.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str] = ()
    crowded: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        split_factor: int = 1,
    ) -> Self:
        """Compute boundaries from a bounded sample of ``rows``, which should be cheap to scan.

        If the input needs more than one segment, the count is multiplied by ``split_factor``.
        """
        spark, row_count = rows.sparkSession, rows.count()
        min_rows = int(spark.conf.get(SEGMENT_ROWS_CONF_KEY, str(MIN_SEGMENT_ROWS)))
        num_segments = min(
            get_shuffle_partitions(spark), math.ceil(row_count / min_rows)
        )
        num_segments = max(
            num_segments, min(math.ceil(row_count / MAX_SEGMENT_ROWS), _MAX_SEGMENTS)
        )
        if num_segments < 2:
            return cls(keys, order)
        num_segments = min(num_segments * split_factor, _MAX_SEGMENTS)
        fraction = (
            min(num_segments * _SAMPLE_ROWS, _MAX_SAMPLE_ROWS, row_count) / row_count
        )
        sample = rows.select(F.struct(*keys, *order).alias("position")).sample(
            fraction, seed=0
        )

        def get_boundary(segment_id: Column) -> Column:
            index = (segment_id / num_segments * F.size("sorted")).cast("int")
            return F.to_json(F.get("sorted", index), _LOSSLESS_JSON_OPTIONS)

        (boundaries,) = (
            sample.agg(F.sort_array(F.collect_list("position")).alias("sorted"))
            .select(
                F.transform(F.sequence(F.lit(1), F.lit(num_segments - 1)), get_boundary)
            )
            .first()
        )
        counts = Counter(boundaries)
        return cls(
            keys,
            order,
            list(counts),
            [boundary for boundary in counts if counts[boundary] > 1],
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``SEGMENT_COLUMN`` by binary search over the boundaries, one bit per step."""
        sort_key = F.struct(*self.keys, *self.order)
        pivots_schema = ArrayType(rows.select(*self.keys, *self.order).schema)
        rows = rows.withColumn(SEGMENT_COLUMN, F.lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = ", ".join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            pivot = F.get(
                F.from_json(
                    F.lit(f"[{pivots}]"), pivots_schema, _LOSSLESS_JSON_OPTIONS
                ),
                SEGMENT_COLUMN,
            )
            rows = rows.withColumn(
                SEGMENT_COLUMN, 2 * F.col(SEGMENT_COLUMN) + flag(pivot <= sort_key)
            )
        return rows

    def deal(self, segmented: DataFrame) -> DataFrame:
        """Repartition by ``SEGMENT_COLUMN``, with one partition per segment."""
        return segmented.repartitionById(len(self.cuts) + 1, SEGMENT_COLUMN)

    def with_running(
        self, rows: DataFrame, then_by: Sequence[str] = (), **columns: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates per key. ``then_by`` breaks ties in ``order``."""
        order = [*self.order, *then_by]
        inputs = rows.withColumns(
            {name: running.value for name, running in columns.items()}
        )
        if not self.cuts:
            return inputs.withColumns(_build_running_columns(columns, self.keys, order))

        inputs = self.assign(inputs)
        partition_keys = [*self.keys, SEGMENT_COLUMN]
        summaries = inputs.groupBy(partition_keys).agg(
            *(
                running.merge(F.col(name), lambda aggregate: aggregate).alias(name)
                for name, running in columns.items()
            )
        )
        # A carry row aggregates all preceding (or following) segments and sorts first within its
        # own segment. The window that computes it holds at most one row per segment.
        carry_rows = summaries.withColumns(
            _build_running_columns(columns, self.keys, [SEGMENT_COLUMN])
        )
        return (
            inputs.withColumn(_CARRY_COLUMN, F.lit(False))
            .unionByName(
                carry_rows.withColumn(_CARRY_COLUMN, F.lit(True)),
                allowMissingColumns=True,
            )
            .transform(self.deal)
            .withColumns(
                _build_running_columns(
                    columns, partition_keys, order, F.desc(_CARRY_COLUMN)
                )
            )
            .filter(~F.col(_CARRY_COLUMN))
            .drop(SEGMENT_COLUMN, _CARRY_COLUMN)
        )


def add_row_numbers(
    rows: DataFrame, order: Sequence[str], name: str, together: int = 1
) -> DataFrame:
    """Add global 1-based row numbers, keeping each batch of ``together`` rows in one partition.

    A first pass numbers only the sort columns to align segment boundaries with batch starts.
    It also yields each new segment's row offset, which avoids counting the rows again.
    """

    def add_row_index(segments: Segments, df: DataFrame) -> DataFrame:
        return segments.with_running(df, **{name: aggregate_preceding(total, F.lit(1))})

    segments = Segments.of(rows, [], order)
    if together <= 1 or not segments.cuts:
        return add_row_index(segments, rows).withColumn(name, F.col(name) + 1)

    boundary_offsets = _find_batch_boundaries(segments, rows.select(*order), together)
    batch_segments = Segments([], order, list(boundary_offsets))
    return (
        add_row_index(
            Segments([SEGMENT_COLUMN], order),
            batch_segments.deal(batch_segments.assign(rows)),
        )
        .withColumn(
            name, _lookup_by_segment([0, *boundary_offsets.values()]) + F.col(name) + 1
        )
        .drop(SEGMENT_COLUMN)
    )


def _find_batch_boundaries(
    segments: Segments, sort_keys: DataFrame, together: int
) -> dict[str, int]:
    """Map evenly spaced, batch-aligned boundaries to their row offsets, in sort order."""
    segmented = segments.assign(sort_keys)
    num_segments = len(segments.cuts) + 1
    sizes = dict(segmented.groupBy(SEGMENT_COLUMN).count().collect())
    *offsets, row_count = accumulate(
        (sizes.get(segment, 0) for segment in range(num_segments)), initial=0
    )
    stride = together * math.ceil(row_count / together / num_segments)
    offset = _lookup_by_segment(offsets)
    window = Window.partitionBy(SEGMENT_COLUMN).orderBy(*segments.order)
    # Rows equal to a boundary all belong to the segment after it, so rank gives its row offset.
    ranked = segments.deal(segmented).select(
        F.struct(*segments.order).alias("position"),
        (offset + F.row_number().over(window) - 1).alias("number"),
        (offset + F.rank().over(window) - 1).alias("before"),
    )
    is_boundary = (F.col("number") % stride == 0) & (F.col("number") > 0)
    boundaries = (
        ranked.filter(is_boundary)
        .select("before", F.to_json("position", _LOSSLESS_JSON_OPTIONS))
        .collect()
    )
    return {boundary: row_offset for row_offset, boundary in sorted(boundaries)}


def _lookup_by_segment(values: Sequence[int]) -> Column:
    """Return the element of ``values`` indexed by the row's ``SEGMENT_COLUMN``."""
    return F.get(
        F.from_json(F.lit(json.dumps(values)), "array<bigint>"), SEGMENT_COLUMN
    )


def _build_running_columns(
    columns: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
    *order_prefix: Column,
) -> dict[str, Column]:
    def build_column(name: str, running: RunningAggregate) -> Column:
        window = Window.partitionBy(*keys).orderBy(
            *order_prefix, *map(running.direction, order)
        )
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return running.merge(F.col(name), lambda aggregate: aggregate.over(frame))

    return {name: build_column(name, running) for name, running in columns.items()}
