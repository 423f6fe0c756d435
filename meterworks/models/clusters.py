"""Cluster meters by their daily load profile."""

from collections.abc import Sequence
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.defaults import SEED
from meterworks.functions import moments
from meterworks.functions.chance import uniform
from meterworks.functions.numeric import to_sql_double
from meterworks.operators.readings import filter_timestamped
from meterworks.schema import POWER
from meterworks.sources.scratch import materialize, stores_result

HOURS_PER_DAY = 24

_PROFILE_COLUMNS = [f"hour_{hour}" for hour in range(HOURS_PER_DAY)]

# Distances between profiles below this tolerance are treated as rounding error.
_PROFILE_TOLERANCE = 1e-9

Centre = Sequence[float]
Centres = dict[int, Centre]


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each meter's mean power by hour of day, scaled to a maximum absolute value of 1.

    Hours without readings are imputed with the mean of the other hours.
    """
    by_hour = F.map_from_entries(F.sort_array(F.collect_list(F.struct("hour", "mean"))))
    means = F.map_values("means")
    peak = F.array_max(F.transform(means, lambda mean: F.abs(mean)))

    def scale_hourly_mean(hour: int) -> Column:
        mean = F.coalesce(F.try_element_at("means", F.lit(hour)), F.col("average"))
        return F.coalesce(F.try_divide(mean, F.col("peak")), F.lit(0.0))

    return (
        filter_timestamped(readings)
        .groupBy("meter_id", F.hour("ts").alias("hour"))
        .agg(moments.mean(moments.summarize(F.col(POWER))).alias("mean"))
        .groupBy("meter_id")
        .agg(by_hour.alias("means"))
        .withColumns({"peak": peak, "average": _array_sum(means) / F.size(means)})
        .select(
            "meter_id",
            F.size("means").alias("hours_covered"),
            *(
                scale_hourly_mean(hour).alias(name)
                for hour, name in enumerate(_PROFILE_COLUMNS)
            ),
        )
    )


@stores_result
def cluster_meters(
    readings: DataFrame, clusters: int = 4, seed: int = SEED
) -> DataFrame:
    """Cluster meters with k-means and add each meter's ``distance`` to its cluster centre.

    Clusters are numbered in order of their lowest meter ID. Fewer clusters than requested are
    returned only if there are too few distinct profiles.
    """
    profiles = materialize(compute_daily_profiles(readings))
    assignment_centres, centres = _run_kmeans(profiles, clusters, seed)
    cluster_no = F.array_position(
        F.lit(list(centres)), _nearest_centre(assignment_centres)
    ).cast("int")
    distances = F.array(*map(_euclidean_distance, centres.values()))
    return (
        profiles.withColumn("cluster_no", cluster_no)
        .withColumn("distance", F.get(distances, F.col("cluster_no") - 1))
        .drop(*_PROFILE_COLUMNS)
    )


def _run_kmeans(profiles: DataFrame, k: int, seed: int) -> tuple[Centres, Centres]:
    """Run Lloyd's algorithm, with one aggregation per iteration, until no meter is reassigned.

    Returns the centres used to assign meters, and the exact cluster means ordered by lowest meter
    ID. While there are fewer than ``k`` clusters, each iteration also samples a new centre weighted
    by squared distance, as in k-means++. Spark ML's k-means is not used because it may leave
    clusters empty, and fails when there are fewer distinct points than clusters.
    """
    distance = F.col("distance")
    label = F.col("label")
    weighted_draw = F.pow(distance, 2) / -F.log(uniform("meter_id", "centre", seed))
    sampling_key = F.when(distance > _PROFILE_TOLERANCE, weighted_draw)
    agg_exprs = (
        F.min("meter_id").alias("first_meter"),
        F.count("*").alias("meters"),
        F.count_if(label != F.col("before")).alias("restless"),
        F.array(*map(F.avg, _PROFILE_COLUMNS)).alias("mean"),
        F.max("lot").alias("lot"),
        F.array(*(F.max_by(name, "lot") for name in _PROFILE_COLUMNS)).alias("drawn"),
    )
    prev_centres = {0: [0.0] * HOURS_PER_DAY}
    centres = {0: [0.0] * HOURS_PER_DAY}
    centres_are_means = False
    while True:
        min_distance = F.array_min(F.array(*map(_euclidean_distance, centres.values())))
        assignment_cols = {
            "label": _nearest_centre(centres),
            "before": _nearest_centre(prev_centres),
            "distance": min_distance,
        }
        grouped = (
            profiles.withColumns(assignment_cols)
            .withColumn("lot", sampling_key)
            .groupBy(label)
        )
        cluster_stats = sorted(
            grouped.agg(*agg_exprs).collect(), key=attrgetter("first_meter")
        )
        candidates = [
            (row.lot, row.drawn)
            for row in cluster_stats
            if row.lot and len(cluster_stats) < k
        ]
        any_reassigned = any(row.restless for row in cluster_stats)
        if not cluster_stats or (
            centres_are_means and not candidates and not any_reassigned
        ):
            return prev_centres, centres
        prev_centres = centres
        centres = {row.label: row.mean for row in cluster_stats}
        centres_are_means = not candidates
        if candidates:
            centres[max(prev_centres) + 1] = max(candidates)[1]


def _nearest_centre(centres: Centres) -> Column:
    """Return the label of the centre nearest to each profile."""
    candidates = (
        F.struct(
            _euclidean_distance(centre).alias("distance"), F.lit(label).alias("label")
        )
        for label, centre in centres.items()
    )
    return F.array_min(F.array(*candidates))["label"]


def _euclidean_distance(centre: Centre) -> Column:
    diffs = (
        f"({name} - {to_sql_double(value)})"
        for name, value in zip(_PROFILE_COLUMNS, centre, strict=True)
    )
    return F.sqrt(F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
