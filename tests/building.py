"""Builders for small test tables. All generated rows are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from meterworks.schema import CALENDAR_COLUMNS, FEATURES, MEASURES, POWER, RAW_COLUMNS

START = datetime(2025, 1, 6)

_ID, _TIME = pa.int64(), pa.timestamp("us")
_ID_FIELDS = {"reading_id": _ID, "meter_id": _ID}
_VALUE_FIELDS = dict.fromkeys(MEASURES, pa.float64()) | dict.fromkeys(
    CALENDAR_COLUMNS, pa.int32()
)
_FILE_FIELDS = {
    "file_id": _ID,
    "meter_id": _ID,
    "arrived_at": _TIME,
    "body": pa.string(),
}
_MODEL_PARAM_COLUMNS = ("threshold", "intercept", *(f"w_{name}" for name in FEATURES))
SCHEMAS = {
    "raw_readings": {"meter_id": _ID} | dict.fromkeys(RAW_COLUMNS, pa.string()),
    "raw_exports": _FILE_FIELDS,
    "model_ready": _ID_FIELDS | {"ts": _TIME} | _VALUE_FIELDS,
    "live_readings": _ID_FIELDS | {"arrived_at": _TIME, "ts": _TIME} | _VALUE_FIELDS,
    "incoming_files": _FILE_FIELDS,
    "scoring_versions": {"version_id": _ID, "saved_at": _TIME}
    | dict.fromkeys(_MODEL_PARAM_COLUMNS, pa.float64()),
}


def at(**offset: float) -> datetime:
    """Return ``START`` plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def reading(reading_id: int, power: float | None = 1.0, **columns) -> dict:
    """Build a history or feed row, with typical defaults for unspecified columns."""
    defaults = dict(
        zip(FEATURES, (0.1, 235.0, 4.0, 0.0, 1.0, 0.0, 0, 2, 1, 0), strict=True)
    )
    metadata = {
        "reading_id": reading_id,
        "meter_id": 1,
        "ts": START,
        "arrived_at": START,
    }
    return metadata | defaults | {POWER: power} | columns


def make_raw_row(power: str | None = "1.5", **columns) -> dict:
    """Build an unparsed row, with valid defaults for unspecified columns."""
    defaults = {"meter_id": 1, "date_text": "6/1/2025", "time_text": "0:05:00"}
    return defaults | dict.fromkeys(MEASURES, "0.5") | {POWER: power} | columns


def make_version_row(version_id: int, **columns) -> dict:
    """Build a model version that by default predicts 0.25 * current and alerts above 5 kW."""
    defaults = {"saved_at": at(days=-30), "threshold": 5.0, "w_global_intensity": 0.25}
    return (
        {"version_id": version_id}
        | dict.fromkeys(_MODEL_PARAM_COLUMNS, 0.0)
        | defaults
        | columns
    )


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows, using the named table's schema."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a Spark DataFrame from rows, using the named table's schema."""
    arrow_table = make_arrow_table(table_name, rows)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def frame(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a table into pandas, for assertions that do not use Spark."""
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")
