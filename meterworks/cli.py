"""Command-line interface. Each job has a subcommand whose arguments map to its parameters."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from meterworks import queries
from meterworks.defaults import PREVIEW_ROWS
from meterworks.operators.sql_view import offer_view
from meterworks.plans.averages import refresh_averages
from meterworks.plans.backfill import backfill_scores
from meterworks.plans.compact_predictions import compact_predictions
from meterworks.plans.day_ahead import forecast_days
from meterworks.plans.detect import detect
from meterworks.plans.end_to_end import raw_to_alerts
from meterworks.plans.explore import explore
from meterworks.plans.export_batches import export_batches
from meterworks.plans.fill_series import fill_series
from meterworks.plans.follow_feed import FEED_JOBS, follow_feed
from meterworks.plans.history import merge_history
from meterworks.plans.model_ready import load_exports, prepare
from meterworks.plans.preprocess import preprocess
from meterworks.plans.promote import retrain
from meterworks.plans.score_files import score_files
from meterworks.plans.train import train_models
from meterworks.session import build_session
from meterworks.sources.scratch import temporary_steps
from meterworks.sources.tables import write_table

Query = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job, which prints its report to stdout."""
    options = vars(_build_parser().parse_args(argv))
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    with temporary_steps():
        options.pop("run")(spark, **options)


def get_named_queries() -> dict[str, Query]:
    """Return the predefined queries, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if name[0] != "_"
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    rows: int = PREVIEW_ROWS,
) -> None:
    """Run a predefined query against a data directory."""
    _output_result(get_named_queries()[name](spark, data_dir), output, rows)


def run_sql(
    spark: SparkSession,
    cleaned_path: str,
    statement: str,
    output: str | None = None,
    rows: int = PREVIEW_ROWS,
) -> None:
    """Run a SQL statement with the cleaned table registered as the ``readings`` view."""
    offer_view(spark.read.parquet(cleaned_path))
    _output_result(spark.sql(statement), output, rows)


def _output_result(result_df: DataFrame, output: str | None, rows: int) -> None:
    (write_table(result_df, output) if output else result_df).show(rows, truncate=False)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterworks", description="Jobs on meter readings."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(handler).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(run=handler)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    preprocess_cmd = add_command("preprocess", preprocess, "raw_path", "output")
    explore_cmd = add_command("explore", explore, "raw_path", "output")
    for cmd in (preprocess_cmd, explore_cmd):
        cmd.add_argument(
            "--cap-kw", type=float, help="leave out readings above this power"
        )
        cmd.add_argument(
            "--mixed-headers", action="store_true", help="files differ in header"
        )
    prepare_cmd = add_command("prepare", prepare, "cleaned_path", "table_path")
    prepare_cmd.add_argument("--time-column", help="if the table does not call it ts")
    add_command("load-exports", load_exports, "folder", "table_path")
    detect_cmd = add_command("detect", detect, "table_path", "output")
    detect_cmd.add_argument(
        "--sigmas", type=float, help="standard deviations above the mean"
    )
    add_command("train", train_models, "table_path", "linear_path", "forest_path")
    export_cmd = add_command("export-batches", export_batches, "table_path", "archive")
    export_cmd.add_argument(
        "--paced", action="store_true", help="date files for an orderly replay"
    )
    for cmd in (
        export_cmd,
        add_command("run-all", raw_to_alerts, "raw_path", "output"),
    ):
        cmd.add_argument("--batch-rows", type=int, help="rows per batch file")

    score_cmd = add_command(
        "score-files", score_files, "folder", "model_path", "output"
    )
    score_cmd.add_argument(
        "--threshold-path", help="without it, model_path is a table of versions"
    )
    score_cmd.add_argument("--checkpoint", help="by default inside the output folder")
    score_cmd.add_argument(
        "--error-limit", type=float, help="tolerated model error in kW"
    )
    score_cmd.add_argument(
        "--preview-rows", type=int, help="rows to show of each batch"
    )
    score_cmd.add_argument(
        "--preview-alerts-only", action="store_true", help="show only alerts"
    )
    follow_cmd = add_command("follow-feed", follow_feed)
    follow_cmd.add_argument("job", choices=FEED_JOBS)
    for name in (
        "folder",
        "output",
        "--versions-path",
        "--history-path",
        "--forest-path",
    ):
        follow_cmd.add_argument(name)
    follow_cmd.add_argument(
        "--redelivery-window", help="how long to remember ids, as in '7 days'"
    )
    for cmd in (score_cmd, follow_cmd):
        cmd.add_argument("--max-files", type=int, help="files per micro-batch")
        cmd.add_argument(
            "--interval", help="keep polling this often, such as '5 seconds'"
        )

    add_command("compact-predictions", compact_predictions, "folder", "archive_path")
    add_command("forecast-days", forecast_days, "table_path", "feed_path", "output")
    fill_cmd = add_command("fill-series", fill_series, "table_path", "output")
    fill_cmd.add_argument(
        "--max-interpolated", type=int, help="most empty slots to interpolate"
    )
    fill_cmd.add_argument(
        "--max-filled", type=int, help="most empty slots to fill at all"
    )
    add_command("backfill", backfill_scores, "table_path", "versions_path", "output")
    add_command("retrain", retrain, "table_path", "feed_path", "versions_path")
    merge_cmd = add_command(
        "merge-history", merge_history, "table_path", "feed_path", "load", "output"
    )
    refresh_cmd = add_command(
        "refresh-averages", refresh_averages, "table_path", "feed_path", "output"
    )
    for cmd in (merge_cmd, refresh_cmd):
        cmd.add_argument(
            "--compact", action="store_true", help="fold pending loads in at once"
        )

    query_cmd = add_command("query", run_query)
    query_names = sorted(get_named_queries())
    query_cmd.add_argument(
        "name", choices=query_names, metavar="name", help="%(choices)s"
    )
    query_cmd.add_argument("data_dir")
    for cmd in (query_cmd, add_command("sql", run_sql, "cleaned_path", "statement")):
        cmd.add_argument(
            "--output", help="also store the whole result as a Parquet table"
        )
        cmd.add_argument("--rows", type=int, help="rows to show")
    return parser
