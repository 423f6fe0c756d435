"""Detect sustained level shifts in each meter's consumption."""

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from meterworks.models import change_points
from meterworks.operators.readings import corrected, compute_hourly_loads

MIN_PERIOD_HOURS = 24

_PERIODS_SCHEMA = (
    "meter_id bigint, period_no int, first_hour timestamp_ntz, last_hour timestamp_ntz, "
    "hours bigint, mean_kw double, previous_kw double"
)

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(change_points)


def find_steady_periods(
    readings: DataFrame, min_hours: int = MIN_PERIOD_HOURS
) -> DataFrame:
    """Segment each meter's hourly loads into consecutive periods of constant mean load.

    For n loads, the segmentation minimizes the sum of squared deviations from the period means,
    plus a penalty per period of 2 ln(n) times the load variance. Hours without readings are
    skipped. A meter with too few loads for two periods, or with no level shift, has one period.

    Readings are aggregated by hour first, so a meter's group has at most 8,784 rows per year.
    """

    def segment_loads(hourly_loads: pa.Table) -> pa.Table:
        hourly_loads = hourly_loads.sort_by("hour_start")
        loads = hourly_loads["load_kw"].to_numpy()
        bounds = change_points.best_bounds(loads, min_hours)
        starts, lengths = bounds[:-1], np.diff(bounds)
        means = np.add.reduceat(loads, starts) / lengths
        return pa.table(
            {
                "meter_id": hourly_loads["meter_id"].take(starts),
                "period_no": np.arange(1, len(bounds), dtype=np.int32),
                "first_hour": hourly_loads["hour_start"].take(starts),
                "last_hour": hourly_loads["hour_start"].take(bounds[1:] - 1),
                "hours": lengths,
                "mean_kw": means,
                "previous_kw": pa.array([None, *means[:-1]], pa.float64()),
            }
        )

    by_meter = compute_hourly_loads(corrected(readings)).groupBy("meter_id")
    return by_meter.applyInArrow(segment_loads, _PERIODS_SCHEMA)
