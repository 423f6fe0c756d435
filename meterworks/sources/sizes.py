"""DataFrame size estimation for broadcast joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast threshold, measured in narrow-row equivalents.
BROADCAST_ROWS_CONF_KEY = "spark.meterworks.broadcastRows"
MAX_BROADCAST_ROWS = 500_000

_BYTES_PER_ROW = 64


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast. It should be cheap to scan.

    Each array element and each ``_BYTES_PER_ROW`` bytes of a string or binary count as an extra row.
    """
    row_weight = F.lit(1)
    for col_name, dtype in df.dtypes:
        if dtype.startswith("array"):
            row_weight += F.coalesce(F.array_size(col_name), F.lit(0))
        elif dtype in ("string", "binary"):
            row_weight += F.coalesce(
                F.floor(F.octet_length(col_name) / _BYTES_PER_ROW), F.lit(0)
            )
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF_KEY, str(MAX_BROADCAST_ROWS))
    )
    return (df.agg(F.sum(row_weight)).first()[0] or 0) <= max_rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the broadcast threshold."""
    return F.broadcast(df) if is_broadcastable(df) else df
