"""Generate an exploratory analysis report and its chart data, excluding extreme power peaks."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterworks.defaults import PEAK_CAP_KW, SAMPLE_FRACTION
from meterworks.functions.chance import uniform
from meterworks.operators.exploration import correlation_matrix, histogram, power_report
from meterworks.plans.preprocess import preprocess
from meterworks.plans.result import JobResult
from meterworks.schema import POWER, VOLTAGE
from meterworks.session import run_concurrently
from meterworks.sources.tables import write_csv, write_table


def explore(
    spark: SparkSession,
    raw_path: str,
    output: str,
    cap_kw: float = PEAK_CAP_KW,
    mixed_headers: bool = False,
) -> JobResult:
    """Preprocess readings with a power cap, then write the chart tables under ``charts``.

    ``power_report`` holds the means by hour, day and weekday. The correlations and the histogram
    cover all retained readings; only the scatter plot points are sampled.
    """
    capped, report = preprocess(spark, raw_path, output, cap_kw, mixed_headers)
    charts_path = f"{output}/charts"
    keyed = capped.withColumn("row_key", F.xxhash64("meter_id", "ts"))
    scatter_sample = keyed.filter(
        uniform("row_key", "sample") < SAMPLE_FRACTION
    ).select(VOLTAGE, POWER)
    report_table, *_ = run_concurrently(
        spark,
        lambda: write_table(power_report(capped), f"{charts_path}/power_report"),
        lambda: write_csv(
            correlation_matrix(capped), f"{charts_path}/correlation_matrix"
        ),
        lambda: write_table(histogram(capped), f"{charts_path}/power_histogram"),
        lambda: write_table(scatter_sample, f"{charts_path}/voltage_power_sample"),
    )
    return JobResult(report_table, report)
