"""Deterministic hash-based sampling and bucketing by row key.

``sample`` and ``randomSplit`` select different rows when the partitioning changes. Hashing the key
gives the same result across clusters, compactions and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterworks.defaults import SEED

_DOUBLE_BITS = 53


def uniform(key: str, salt: str, seed: int = SEED) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key))
    return F.shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def md5_bucket(key: str, num_buckets: int) -> Column:
    """Bucket by the first four hex digits of the key's MD5, reproducible in any SQL engine."""
    hex_prefix = F.substring(F.md5(F.col(key).cast("string")), 1, 4)
    return F.conv(hex_prefix, 16, 10).cast("int") % num_buckets
