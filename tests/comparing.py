"""Helpers for order-insensitive result comparison and running SQL against a data directory."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""

    def get_schema(table: pa.Table) -> list[tuple]:
        dtypes = (getattr(dtype, "value_type", dtype) for dtype in table.schema.types)
        return list(zip(table.column_names, dtypes, strict=True))

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    assert_same_rows(actual.to_pandas(), expected.to_pandas())
    for name in actual.column_names:
        assert (
            actual[name].null_count == expected[name].null_count
        ), f"null or NaN in {name}"


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. Only float columns may differ, within ``tolerance``."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if actual.empty:
        return
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.columns:
        check_exact = not pd.api.types.is_float_dtype(expected[name])
        options = (
            {"check_exact": True} if check_exact else {"rtol": 0, "atol": tolerance}
        )
        pd.testing.assert_series_equal(
            actual[name], expected[name], check_dtype=False, **options
        )


def _sort_rows(df: pd.DataFrame) -> pd.DataFrame:
    """Sort by non-float columns first, so rounding errors do not change the row order."""
    datetime_dtypes = dict.fromkeys(df.select_dtypes("datetime"), "datetime64[us]")
    df = df.astype(datetime_dtypes).reset_index(drop=True)
    float_df = df.select_dtypes("floating")
    non_float_df = df.drop(columns=float_df.columns)
    non_float_df = non_float_df.assign(
        **non_float_df.select_dtypes(object).map(_sort_key)
    )
    sort_keys = pd.concat([non_float_df, float_df.round(6)], axis=1)
    return df.loc[sort_keys.sort_values(list(sort_keys.columns)).index].reset_index(
        drop=True
    )


def _sort_key(value: object) -> str:
    return repr(value.tolist() if hasattr(value, "tolist") else value)
