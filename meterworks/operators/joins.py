"""Skew-aware lookup joins for data where a single key may account for most rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.session import get_shuffle_partitions
from meterworks.sources.scratch import materialize
from meterworks.sources.sizes import is_broadcastable

# Keep hot key splits much smaller than a partition, since several may hash to the same one.
_SPLITS_PER_TASK = 16
_SAMPLE_ROWS_PER_SPLIT = 20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a materialized lookup table with one or a few rows per key.

    A small lookup table is broadcast to avoid shuffling ``df``. A large one uses a salted join,
    which spreads each hot key across as many tasks as needed.
    The salt is a hash of the ``salt_by`` columns, which default to all columns of ``df``.
    """
    keys = list(keys)
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), keys, how)

    hot_keys = F.broadcast(find_hot_keys(df, keys, lookup.count()))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*(salt_by or df.columns)), num_salts)
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt", "_salts")


def find_hot_keys(df: DataFrame, keys: list[str], min_rows: int) -> DataFrame:
    """Sample ``df`` to find keys that exceed one split. There are fewer such keys than splits.

    ``min_rows`` is a lower bound on the row count of ``df``. The sample counts are materialized so
    that every use of the result sees the same keys and salt counts.
    """
    num_splits = get_shuffle_partitions(df.sparkSession) * _SPLITS_PER_TASK
    fraction = min(num_splits * _SAMPLE_ROWS_PER_SPLIT / max(min_rows, 1), 1.0)
    sample = df.select(keys).sample(fraction, seed=0)
    counts = materialize(sample.groupBy(keys).agg(F.count("*").alias("_rows")))
    rows_per_split = max((counts.agg(F.sum("_rows")).first()[0] or 0) / num_splits, 1)
    num_salts = F.ceil(F.col("_rows") / rows_per_split)
    return counts.filter(num_salts > 1).select(*keys, num_salts.alias("_salts"))
