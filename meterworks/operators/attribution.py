"""Attribution of anomalies to the household load component that increased the most."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.numeric import all_finite
from meterworks.operators.consumption import KW_PER_WH_PER_MINUTE
from meterworks.operators.joins import join_lookup
from meterworks.operators.thresholds import exceeds_threshold
from meterworks.schema import CIRCUITS, POWER
from meterworks.sources.scratch import materialize

# Baseline loads are summed in nondeterministic order, so treat excess loads this close as tied.
_TIE_TOLERANCE_KW = 1e-9

_READING_COLUMNS = ("reading_id", "meter_id", "ts", POWER)


def attribute_anomalies(readings: DataFrame, threshold: float | None) -> DataFrame:
    """Attribute each reading above the threshold to the component furthest above its baseline.

    ``main_part`` is one of the three metered circuits or the unmetered remainder, ``other``; ties
    go to the first in that order. A component's baseline is its mean over the meter's non-anomalous
    readings, or 0 if there are none. Readings with a missing power or circuit value are excluded.
    """
    components = _component_load_columns()
    valid_readings = readings.filter(all_finite([POWER, *CIRCUITS])).select(
        *_READING_COLUMNS, *CIRCUITS
    )
    baselines = (
        valid_readings.filter(~exceeds_threshold(threshold))
        .groupBy("meter_id")
        .agg(*(F.avg(load).alias(f"usual_{name}") for name, load in components.items()))
    )
    anomalies = join_lookup(
        valid_readings.filter(exceeds_threshold(threshold)),
        materialize(baselines),
        ["meter_id"],
        "left",
    )

    candidates = [
        F.struct(
            F.lit(name).alias("main_part"),
            load.alias("part_kw"),
            F.coalesce(f"usual_{name}", F.lit(0.0)).alias("usual_kw"),
        )
        for name, load in components.items()
    ]
    excess_cutoff = F.greatest(*map(_excess_load, candidates)) - _TIE_TOLERANCE_KW
    main_component = F.coalesce(
        *(
            F.when(_excess_load(candidate) >= excess_cutoff, candidate)
            for candidate in candidates
        )
    )
    return anomalies.withColumn("main", main_component).select(
        *_READING_COLUMNS, "main.*"
    )


def _component_load_columns() -> dict[str, Column]:
    circuits = {
        f"circuit_{number}": F.col(name) * KW_PER_WH_PER_MINUTE
        for number, name in enumerate(CIRCUITS, start=1)
    }
    return circuits | {"other": F.col(POWER) - sum(circuits.values())}


def _excess_load(part: Column) -> Column:
    return part["part_kw"] - part["usual_kw"]
