"""Monitoring jobs that run all their checks and persist every result before reporting any failure."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.jobs.outcome import conclude
from auditmarts.operators.joins import union_all
from auditmarts.plans.consistency import all_verdicts
from auditmarts.plans.freshness import WATCHED_TASKS, check_task_freshness
from auditmarts.plans.manual import manual_tree
from auditmarts.plans.organisation import entity_master_list
from auditmarts.settings import REPORTING_DAY, WAREHOUSE_ZONE
from auditmarts.sources.inputs import InputFolder
from auditmarts.sources.warehouse import Warehouse


def task_freshness_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tasks: Sequence[str] = WATCHED_TASKS,
    day: date = REPORTING_DAY,
    zone: str = WAREHOUSE_ZONE,
    strict: bool = False,
) -> DataFrame:
    """Check whether each monitored warehouse task last ran on ``day``."""
    table = Warehouse(spark, output_dir).control.table("task_freshness")
    table.replace(
        check_task_freshness(
            InputFolder(spark, data_dir)["task_history"], tasks, day, zone
        )
    )
    check_results = table.read()
    conclude(
        "task_freshness_monitor",
        _get_failed_names(check_results, "name", "fresh"),
        strict,
    )
    return check_results


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all consistency checks and return one result row per check."""
    sources = InputFolder(spark, data_dir)
    checks = all_verdicts(
        sources, manual_tree(spark, data_dir), entity_master_list(spark, data_dir)
    )
    table = Warehouse(spark, output_dir).control.table("quality_report")
    table.replace(union_all(checks))
    check_results = table.read()
    conclude(
        "quality_report",
        _get_failed_names(check_results, "check_name", "passed"),
        strict,
    )
    return check_results


def _get_failed_names(
    check_results: DataFrame, name_col: str, passed_col: str
) -> list[str]:
    """Return the sorted names of the failures. Safe to collect, as there is one row per configured task or check."""
    return sorted(
        row[name_col]
        for row in check_results.where(~F.col(passed_col)).select(name_col).collect()
    )
