"""Tests of what a query returns. The queries of a module run side by side, ahead of its tests.

On small tables a query spends most of its time planning on one core, so this is several times
faster than asking one after the other.
"""

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from tests import building

Query = Callable[[SparkSession, str], DataFrame]


class Answer(NamedTuple):
    """What a query returned for a data folder."""

    query: Query
    data_dir: str
    table: pa.Table

    @property
    def frame(self) -> pd.DataFrame:
        """The result in pandas."""
        return self.table.to_pandas()

    def source(self, name: str) -> pd.DataFrame:
        """A table of the folder that the query read."""
        return building.frame(self.data_dir, name)

    @property
    def rows(self) -> list[Row]:
        """The result as rows."""
        return [Row(**record) for record in self.table.to_pylist()]


def parametrize_queries(
    *queries: Query, over: Sequence[str] = ("sample_dir", "awkward_dir")
) -> pytest.MarkDecorator:
    """Run a test with the ``answer`` of each query over each of the named folder fixtures."""
    cases = list(product(queries, over))
    names = [f"{query.__name__}-{folder}" for query, folder in cases]
    return pytest.mark.parametrize("answer", cases, indirect=True, ids=names)
