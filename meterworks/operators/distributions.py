"""Exact order statistics from counts of distinct values.

Spark's exact ``median`` collects a group's values in one buffer. Running totals over segments give
the same result without holding an entire group in a single task's memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions import moments
from meterworks.functions.numeric import all_finite
from meterworks.operators.readings import deduplicate_deliveries
from meterworks.operators.segments import (
    Segments,
    aggregate_preceding,
    aggregate_following,
    total,
)
from meterworks.schema import MEASURES
from meterworks.sources.scratch import materialize
from meterworks.sources.tables import create_small_dataframe


def compute_medians(
    counts: DataFrame, keys: Sequence[str], value_column: str, *tiebreakers: str
) -> DataFrame:
    """Compute the exact ``median`` per key from rows containing a value and its ``count``.

    Rows with the same key and value must differ in ``tiebreakers``. A row is a middle row if neither
    its preceding nor its following rows exceed half the key's total count. Each key has one or two.
    """
    count = F.col("count")
    running_totals = Segments.of(counts, keys, [value_column]).with_running(
        counts,
        tiebreakers,
        below=aggregate_preceding(total, count),
        above=aggregate_following(total, count),
    )
    middle_rows = running_totals.filter(F.abs(F.col("below") - F.col("above")) <= count)
    return middle_rows.groupBy(*keys).agg(F.avg(value_column).alias("median"))


def compute_drift(
    history: DataFrame, feed: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the distribution drift between the history and the feed for each measure.

    ``mean_shift`` is in standard deviations of the history, and ``ks_distance`` is the exact
    Kolmogorov-Smirnov distance between the two distributions.
    """
    combined = history.select(*measures, F.lit(False).alias("live")).unionByName(
        deduplicate_deliveries(feed, *measures).select(
            *measures, F.lit(True).alias("live")
        )
    )
    counts = materialize(
        combined.unpivot("live", list(measures), "measure", "value")
        .filter(all_finite(["value"]))
        .groupBy("measure", "value")
        .agg(
            F.count_if(~F.col("live")).alias("history"),
            F.count_if("live").alias("live"),
        )
    )
    running_totals = Segments.of(counts, ["measure"], ["value"]).with_running(
        counts,
        history_below=aggregate_preceding(total, F.col("history")),
        history_above=aggregate_following(total, F.col("history")),
        live_below=aggregate_preceding(total, F.col("live")),
        live_above=aggregate_following(total, F.col("live")),
    )

    def empirical_cdf(source: str) -> Column:
        cumulative_count = F.col(f"{source}_below") + F.col(source)
        return F.try_divide(
            cumulative_count, cumulative_count + F.col(f"{source}_above")
        )

    def summarize_source(source: str) -> Column:
        value_stats = F.when(
            F.col(source) > 0, moments.summarize_repeated(F.col("value"), F.col(source))
        )
        return moments.merge(value_stats).alias(source)

    cdf_diff = F.abs(empirical_cdf("history") - empirical_cdf("live"))
    all_measures = create_small_dataframe(
        history.sparkSession, "measure string", zip(measures)
    )
    history_stats = F.col("history")
    live_stats = F.col("live")
    return (
        running_totals.unionByName(all_measures, allowMissingColumns=True)
        .groupBy("measure")
        .agg(
            summarize_source("history"),
            summarize_source("live"),
            F.max(cdf_diff).alias("ks_distance"),
        )
        .select(
            "measure",
            moments.count(history_stats).alias("history_values"),
            moments.count(live_stats).alias("live_values"),
            moments.mean(history_stats).alias("history_mean"),
            moments.mean(live_stats).alias("live_mean"),
            F.try_divide(
                moments.mean(live_stats) - moments.mean(history_stats),
                moments.std(history_stats),
            ).alias("mean_shift"),
            "ks_distance",
        )
    )
