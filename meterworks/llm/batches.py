"""Helpers for running Arrow UDFs on size-limited batches and building their output arrays."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterworks.llm.documents import columns_except

# Text processing needs many times the input size in memory, so Spark's 64 MiB default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Iterable],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``batch_fn`` to each Arrow batch of ``input_col`` and add the resulting columns.

    ``schema_ddl`` defines the new columns. Only ``input_col`` is sent to Python, and only once,
    regardless of downstream filters.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names
    arrow_types = to_arrow_schema(schema).types

    @F.arrow_udf(schema)
    def process_batch(values: pa.Array) -> pa.Array:
        columns = zip(batch_fn(values), arrow_types, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(*column) for column in columns], names
        )

    return df.select(
        *columns_except(df, names), F.inline(F.array(process_batch(input_col)))
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a batch of strings to UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_python_lists(list_array: pa.ListArray) -> list[list]:
    """Convert Arrow lists of primitives to Python lists, much faster than ``to_pylist``."""
    values = list_array.flatten().to_numpy(zero_copy_only=False).tolist()
    offsets = lengths_to_offsets(list_array.value_lengths()).tolist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]
