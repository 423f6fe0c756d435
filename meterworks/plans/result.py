"""Job results and helpers for reporting summary metrics."""

import json
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class JobResult(NamedTuple):
    """A job's main output table and a report whose size is independent of the input size."""

    table: DataFrame
    report: dict[str, Any]


class RowCounter:
    """Counts rows during a write using an ``Observation``, avoiding a second scan."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an observation that counts its rows during the next action."""
        return df.observe(self._observation, F.count("*").alias("rows"))

    @property
    def rows(self) -> int:
        """The row count, available once an action has run on the observed DataFrame."""
        return self._observation.get["rows"]


def finish_job(job: str, table: DataFrame, **report: Any) -> JobResult:
    """Print the job's report to stdout as a single line and return it with the table."""
    print(f"{job}: {json.dumps(report, default=str)}", flush=True)
    return JobResult(table, report)


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small DataFrame (top-k rows or a one-row summary) as dicts for a report."""
    return [row.asDict() for row in df.collect()]
