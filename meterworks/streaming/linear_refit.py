"""Incremental linear regression, initialized from historical data and updated from the feed."""

from dataclasses import astuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.models.co_moments import co_moments
from meterworks.models.least_squares import CoMoments
from meterworks.models.linear import TERMS_SCHEMA, LinearModel
from meterworks.operators.readings import filter_complete
from meterworks.schema import MODEL_COLUMNS
from meterworks.sources.incremental import AppendOnlyTable
from meterworks.sources.tables import create_small_dataframe
from meterworks.streaming.feed import drop_redeliveries
from meterworks.streaming.runner import computed_once, for_each_batch

_FIT_STATS_SCHEMA = (
    "rows bigint, mean array<double>, scatter array<array<double>>, low array<double>, "
    "high array<double>"
)


class LinearRefit:
    """Saves a model after each micro-batch, equivalent to a full refit on all rows so far.

    In ``models``, load 0 is the fit on historical data and load N + 1 is the fit after batch N;
    ``load_linear`` can read any load's directory. Each step builds only on the previous step's
    co-moments, so it is idempotent and never rescans earlier rows.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._checkpoint = f"{output}/checkpoint"
        self._learned = AppendOnlyTable(spark, f"{output}/learned", _FIT_STATS_SCHEMA)
        self.models = AppendOnlyTable(
            spark, f"{output}/models", f"{TERMS_SCHEMA}, fit_rows bigint"
        )

    def learn_history(self, history_df: DataFrame) -> None:
        """Fit the initial model on complete historical readings, unless step 0 already exists."""
        if not self._learned.has(0):
            self._save(0, co_moments(filter_complete(history_df)))

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start updating the model with complete readings, resuming from the checkpoint."""
        if not self._learned.has(0):
            self._save(0, None)

        @computed_once
        def write_batch(readings_df: DataFrame, batch_id: int) -> None:
            prior = self._load(batch_id)
            delta = co_moments(readings_df)
            self._save(
                batch_id + 1, prior + delta if prior and delta else prior or delta
            )

        readings_df = drop_redeliveries(filter_complete(feed_df), *MODEL_COLUMNS)
        return for_each_batch(readings_df, write_batch, self._checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the latest model's terms and its training row count."""
        steps = sorted(int(step) for step in self.models.loads())
        return self.models.read(*steps[-1:])

    def _load(self, step: int) -> CoMoments | None:
        row = self._learned.read(step).first()
        return CoMoments(row["rows"], *map(np.array, row[1:])) if row else None

    def _save(self, step: int, moments: CoMoments | None) -> None:
        rows = []
        if moments:
            terms_df = LinearModel.of(*moments.solve()).terms(self._spark)
            fit_rows = F.lit(moments.rows).cast("bigint")
            self.models.append(
                step, terms_df.withColumn("fit_rows", fit_rows).coalesce(1)
            )
            rows.append([np.asarray(field).tolist() for field in astuple(moments)])
        self._learned.append(
            step, create_small_dataframe(self._spark, _FIT_STATS_SCHEMA, rows)
        )
