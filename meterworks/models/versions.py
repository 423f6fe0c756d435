"""Released model versions: a linear model and a threshold that are versioned together."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterworks.defaults import ERROR_LIMIT_KW
from meterworks.functions.clock import timestamp_ntz_literal
from meterworks.functions.numeric import all_finite, to_sql_double
from meterworks.models.linear import WEIGHT_COLUMNS, LinearModel
from meterworks.operators.scoring import score
from meterworks.sources.tables import create_small_dataframe

_NUMERIC_COLUMNS = ("threshold", "intercept", *WEIGHT_COLUMNS)
VERSIONS_SCHEMA = ", ".join(
    [
        "version_id bigint",
        "saved_at timestamp_ntz",
        *(f"{name} double" for name in _NUMERIC_COLUMNS),
    ]
)


@dataclass(frozen=True)
class ModelVersion:
    """One row of the model versions table."""

    version_id: int
    saved_at: datetime
    threshold: float
    model: LinearModel

    @classmethod
    def from_row(cls, row: Row) -> Self:
        """Create a version from a row matching ``VERSIONS_SCHEMA``."""
        model = LinearModel.of(row["intercept"], [row[name] for name in WEIGHT_COLUMNS])
        return cls(row["version_id"], row["saved_at"], row["threshold"], model)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return this version as a single-row DataFrame."""
        row = (self.version_id, self.saved_at, *self._numbers)
        return create_small_dataframe(spark, VERSIONS_SCHEMA, [row])

    def as_literal(self) -> Column:
        """Return the ID, threshold, intercept and weights as a struct literal to attach to rows."""
        params = zip(_NUMERIC_COLUMNS, self._numbers, strict=True)
        fields = ", ".join(
            f"{to_sql_double(value)} AS {name}" for name, value in params
        )
        return F.expr(f"struct({self.version_id:d}L AS version_id, {fields})")

    def scores_like(self, other: Self) -> bool:
        """Check whether two versions' parameters match within run-to-run numerical tolerance."""
        pairs = zip(self._numbers, other._numbers, strict=True)
        return all(math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-10) for a, b in pairs)

    @property
    def _numbers(self) -> tuple[float, ...]:
        return (self.threshold, self.model.intercept, *self.model.weights.values())


def iter_usable_versions(versions: DataFrame) -> Iterator[ModelVersion]:
    """Lazily iterate over the versions whose parameters are all finite."""
    return map(
        ModelVersion.from_row, _filter_usable_versions(versions).toLocalIterator()
    )


def get_current_version(versions: DataFrame) -> ModelVersion | None:
    """Return the usable version with the highest ID, or None if there is none."""
    row = _filter_usable_versions(versions).orderBy(F.desc("version_id")).first()
    return ModelVersion.from_row(row) if row else None


def load_current_version(spark: SparkSession, path: str) -> ModelVersion:
    """Load the current version from a Parquet table, raising ``ValueError`` if none is usable."""
    version = get_current_version(spark.read.parquet(path))
    if version is None:
        raise ValueError(f"{path} holds no version whose numbers are all finite")
    return version


def get_effective_versions(
    versions: DataFrame, start: datetime, end: datetime
) -> list[ModelVersion]:
    """Return the version active at ``start`` and those released in ``(start, end]``, newest first."""
    saved_at = F.col("saved_at")
    newest_first = _filter_usable_versions(versions).orderBy(
        saved_at.desc(), F.desc("version_id")
    )
    released = newest_first.filter(
        (saved_at > timestamp_ntz_literal(start))
        & (saved_at <= timestamp_ntz_literal(end))
    )
    active_at_start = newest_first.filter(
        saved_at <= timestamp_ntz_literal(start)
    ).take(1)
    return [
        ModelVersion.from_row(row) for row in (*released.collect(), *active_at_start)
    ]


def score_with_version(
    readings: DataFrame,
    version: ModelVersion | None,
    error_limit: float = ERROR_LIMIT_KW,
) -> DataFrame:
    """Score readings with ``version`` and add its ``version_id``. Returns no rows if it is None."""
    if version is None:
        scored = score(readings.limit(0), F.lit(0.0), None)
        version_id = None
    else:
        scored = score(
            readings, version.model.prediction(), version.threshold, error_limit
        )
        version_id = version.version_id
    return scored.withColumn("version_id", F.lit(version_id).cast("bigint"))


def _filter_usable_versions(versions: DataFrame) -> DataFrame:
    return versions.filter(all_finite(_NUMERIC_COLUMNS))
