"""Streaming freshness checks on task runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from auditmarts.plans.freshness import (
    WATCHED_TASKS,
    evaluate_freshness,
    latest_run_per_task,
)
from auditmarts.settings import WAREHOUSE_ZONE, today
from auditmarts.sources.inputs import literal_rows
from auditmarts.sources.warehouse import Warehouse
from auditmarts.streaming import runner


def track_task_freshness(
    runs: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    watched: Sequence[str] = WATCHED_TASKS,
    day: date | None = None,
    zone: str = WAREHOUSE_ZONE,
) -> StreamingQuery:
    """Maintain each task's latest start time and freshness status in the control table ``live_task_freshness``.

    State is one row per task, and the max aggregate tolerates late and duplicate rows. Each micro-batch
    re-evaluates all tasks as of ``day`` (default: today), because a task can go stale without new rows.
    If no input arrives at all, no micro-batch runs; the batch monitor covers that case.
    """
    latest_runs = latest_run_per_task(runs)
    table = warehouse.control.table("live_task_freshness")

    def write_freshness(tasks_df: DataFrame, _: runner.BatchId | None = None) -> None:
        table.replace(evaluate_freshness(tasks_df, watched, day or today(zone), zone))

    if not table.exists():
        write_freshness(literal_rows(warehouse.spark, [], latest_runs.schema))
    return runner.start(
        "task_freshness", latest_runs, "complete", write_freshness, warehouse, interval
    )
