"""Streaming alerts based on a per-meter threshold computed from all readings so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.defaults import SIGMA_THRESHOLD
from meterworks.functions import moments
from meterworks.operators.baselines import detect_running_anomalies
from meterworks.operators.readings import filter_valid_power
from meterworks.schema import POWER
from meterworks.sources.incremental import AppendOnlyTable, MergeOnReadTable
from meterworks.streaming.feed import drop_redeliveries
from meterworks.streaming.runner import computed_once, for_each_batch

_ALERTS_SCHEMA = (
    f"reading_id bigint, meter_id bigint, ts timestamp_ntz, {POWER} double, "
    "baseline_rows bigint, threshold double"
)


class AdaptiveThreshold:
    """Appends anomalies to ``alerts`` and keeps a baseline of five summary statistics per meter.

    Baselines are stored in a table rather than keyed state to avoid skew: a stateful function
    would receive all of a high-volume meter's readings in one task.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._checkpoint = f"{output}/checkpoint"
        schema = f"meter_id bigint, power {moments.SUMMARY_TYPE}"
        self._baselines = MergeOnReadTable(
            spark, f"{output}/baselines", schema, ["meter_id"], _merge_baselines
        )
        self.alerts = AppendOnlyTable(spark, f"{output}/alerts", _ALERTS_SCHEMA)

    def start(
        self,
        feed: DataFrame,
        sigmas: float = SIGMA_THRESHOLD,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that detects anomalies in each micro-batch, then updates the baselines.

        The feed must be ordered by arrival time.
        """

        @computed_once
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Write alerts first: they cannot be recomputed once the baselines include this batch.
            if not self.alerts.has(batch_id):
                alerts = detect_running_anomalies(
                    batch_df, self._baselines.read(), sigmas
                )
                self.alerts.append(batch_id, alerts)
            power_summary = moments.summarize(F.col(POWER)).alias("power")
            self._baselines.merge(
                batch_id, batch_df.groupBy("meter_id").agg(power_summary)
            )

        readings = drop_redeliveries(
            filter_valid_power(feed), "meter_id", "arrived_at", "ts", POWER
        )
        return for_each_batch(readings, write_batch, self._checkpoint, interval)


def _merge_baselines(baselines: DataFrame) -> DataFrame:
    return baselines.groupBy("meter_id").agg(
        moments.merge(F.col("power")).alias("power")
    )
