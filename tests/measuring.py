"""Helpers for collecting Spark stage metrics."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    input_bytes: int
    shuffle_bytes: int
    shuffle_rows: int
    input_rows: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Call `action` and return metrics for all stages that ran during the call."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return [
        StageMetrics(
            stage.numCompleteTasks(),
            stage.inputBytes(),
            stage.shuffleWriteBytes(),
            stage.shuffleWriteRecords(),
            stage.inputRecords(),
        )
        for stage in map(context.statusStore().lastStageAttempt, stage_ids)
    ]
