"""Tests for voltage sags and stuck meters, which are underrepresented in the smallest datasets."""

import math

from meterworks.operators.quality import find_stuck_days
from meterworks.operators.timelines import find_sags
from meterworks.queries import anomalies, audits
from tests.building import at, reading, table

SQL_BY_QUERY = {
    anomalies.voltage_sag_episodes: anomalies.SAGS_SQL,
    audits.stuck_meter_days: audits.STUCK_DAYS_SQL,
}


def test_sag_ends_on_normal_voltage_or_long_gap_but_not_on_missing_voltage(spark):
    samples = [(0, 200), (1, math.nan), (15, 190), (16, 207), (17, 206), (33, 205)]
    samples += [(34, 100), (34, 230)]
    rows = [
        reading(n, ts=at(minutes=minute), voltage=v)
        for n, (minute, v) in enumerate(samples)
    ]
    assert sorted(find_sags(table(spark, "model_ready", rows)).collect()) == [
        (1, at(minutes=0), at(minutes=15), 2, 190),
        (1, at(minutes=17), at(minutes=17), 1, 206),
        (1, at(minutes=33), at(minutes=33), 1, 205),
    ]


def test_stuck_meter_detection_ignores_duplicates_and_applies_corrections(spark):
    rows = [
        *(reading(n, meter_id=1, ts=at(minutes=n)) for n in range(3)),
        *(reading(n, meter_id=2) for n in range(3, 6)),
        *(reading(n, meter_id=3, ts=at(minutes=n)) for n in range(6, 9)),
        reading(9, 2.0, meter_id=3, ts=at(minutes=6)),
        reading(10, None, meter_id=1, ts=at(minutes=10)),
    ]
    stuck_days_df = find_stuck_days(table(spark, "model_ready", rows), min_readings=3)
    assert stuck_days_df.collect() == [(1, at().date(), 3, 1.0)]
