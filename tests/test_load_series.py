"""Tests for load series gap filling, day-ahead forecasting and anomaly attribution."""

import json

import pytest

from meterworks.cli import main
from meterworks.models.day_ahead import forecast_day_ahead
from meterworks.operators.attribution import attribute_anomalies
from meterworks.sources.tables import table_path
from tests.brute_force import compute_regression_metrics
from tests.building import at, reading, write_tables, table


def test_fill_method_depends_on_gap_length_and_rerun_overwrites_output(spark, tmp_path):
    load_by_slot = {0: 0.0, 9: -9.0, 19: 6.0, 116: 2.0, 214: 11.0}
    rows = [
        reading(slot, load, ts=at(minutes=15 * slot + 1))
        for slot, load in load_by_slot.items()
    ]
    history_path = table_path(write_tables(tmp_path, model_ready=rows), "model_ready")
    for _ in range(2):
        main(["fill-series", history_path, f"{tmp_path}/series"])
    series = spark.read.parquet(f"{tmp_path}/series").orderBy("slot_start").collect()
    assert [row.slot_start for row in series] == [
        at(minutes=15 * n) for n in (*range(117), 214)
    ]
    assert series[8][2:] == (-8.0, 0, "interpolated")
    assert series[9][2:] == (-9.0, 1, "measured")
    for slot, profile_load in {10: -9.0, 12: 2.0, 16: 6.0, 20: 6.5}.items():
        assert series[slot][2:] == (profile_load, 0, "profile")


def test_forecast_uses_only_data_available_before_midnight_cutoff(spark):
    history_rows = [
        reading(1, 4.0, ts=at(days=-1, hours=8)),
        reading(2, 50.0, ts=at(days=1)),
    ]
    live_rows = [
        reading(1, 1.0, ts=at(hours=9), arrived_at=at(hours=10)),
        reading(2, 10.0, ts=at(days=-1, hours=8), arrived_at=at(days=1)),
        reading(3, 7.0, meter_id=2, ts=at(days=1, hours=8)),
    ]
    input_dfs = table(spark, "model_ready", history_rows), table(
        spark, "live_readings", live_rows * 2
    )
    forecasts = {row[:2]: row[2:] for row in forecast_day_ahead(*input_dfs).collect()}
    assert len(forecasts) == 3 * 24
    assert forecasts[1, at(days=1)] == (2.5, 2.5, 50.0)
    assert forecasts[1, at(days=1, hours=8)] == (3.25, 2.5, None)
    assert forecasts[1, at(days=2, hours=8)] == (
        pytest.approx((7 + 58 / 3) / 2),
        16.25,
        None,
    )
    assert forecasts[2, at(days=1, hours=8)] == (0.0, None, 7.0)


def test_forecast_outperforms_mean_baseline_and_reports_metrics(
    spark, larger_dir, tmp_path, capsys
):
    input_paths = [
        table_path(larger_dir, name) for name in ("model_ready", "live_readings")
    ]
    main(["forecast-days", *input_paths, f"{tmp_path}/out"])
    report = json.loads(capsys.readouterr().out.removeprefix("forecast_days:"))
    eval_pdf = spark.read.parquet(f"{tmp_path}/out").dropna().toPandas()
    assert report["judged_hours"] == len(eval_pdf) >= 500
    for model in ("forecast", "baseline"):
        for metric, expected in compute_regression_metrics(
            eval_pdf.actual_kw, eval_pdf[f"{model}_kw"]
        ).items():
            assert report[f"{model}_{metric}"] == pytest.approx(expected)
    assert report["forecast_rmse"] ** 2 < 0.7 * report["baseline_rmse"] ** 2


def test_attribution_picks_component_with_largest_increase_and_first_on_tie(spark):
    rows = [
        reading(1, 5.0, sub_metering_1=80.0, sub_metering_2=0.0),
        reading(2, 7.0, sub_metering_1=80.0, sub_metering_2=0.0),
        reading(3, 6.0, meter_id=2, sub_metering_2=50.0, sub_metering_3=50.000000001),
        reading(4, 9.0, sub_metering_3=None),
    ]
    attributions = sorted(
        attribute_anomalies(table(spark, "model_ready", rows), 5.0).collect()
    )
    assert [row[4:] for row in attributions] == [
        ("other", pytest.approx(2.2), pytest.approx(0.2)),
        ("circuit_2", 3.0, 0.0),
    ]
