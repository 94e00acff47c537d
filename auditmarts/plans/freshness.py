"""Monitor the freshness, outages and reliability of scheduled warehouse tasks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditmarts.functions.dates import to_local_date
from auditmarts.settings import REPORTING_DAY, WAREHOUSE_ZONE
from auditmarts.sources.inputs import InputFolder, literal_rows

# The warehouse tasks that must run every day.
WATCHED_TASKS = (
    "PBIREP_AUDIT_STATUS_TIMING_CORE_FACT_TABLE_DELETE",
    "PBIREP_AUDIT_STATUS_TIMING_CORE_FACT_TABLE_INSERT",
    "PBIREP_AUDIT_STATUS_TIMING_CORE_FACT_TABLE_TRANSFORM",
    "PBIREP_AUDIT_STATUS_TIMING_STATUS_AGGREGATION_TABLE_DELETE",
    "PBIREP_AUDIT_STATUS_TIMING_STATUS_AGGREGATION_TABLE_INSERT",
    "PBIREP_AUDIT_STATUS_TIMING_STATUS_MOVING_AVERAGE_TABLE_DELETE",
    "PBIREP_AUDIT_STATUS_TIMING_STATUS_MOVING_AVERAGE_TABLE_INSERT",
    "PBIREP_FINDING_BY_AUDIT_MANUAL_CATEGORY_TASK_DELETE",
    "PBIREP_FINDING_BY_AUDIT_MANUAL_CATEGORY_TASK_INSERT",
    "SECURITY_TBL_MAP_AUD_TREE_DELETE",
    "SECURITY_TBL_MAP_AUD_TREE_INSERT",
    "SECURITY_TBL_MAP_AUD_TREE_INSERT_CORP_CONTR",
)


def latest_run_per_task(history: DataFrame) -> DataFrame:
    """Return each task's ``latest_start`` regardless of run state; ``history`` may be a streaming DataFrame."""
    return history.groupBy("name").agg(F.max("query_start_time").alias("latest_start"))


def evaluate_freshness(
    latest_runs: DataFrame, watched: Sequence[str], day: date, zone: str
) -> DataFrame:
    """Return each task that ran or is watched, flagged as ``fresh`` only if it last started on ``day``."""
    watched_df = literal_rows(
        latest_runs.sparkSession, [(name,) for name in watched], "name string"
    )
    tasks = (
        latest_runs.withColumn("watched", F.lit(False))
        .unionByName(
            watched_df.withColumn("watched", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("name")
        .agg(
            F.bool_or("watched").alias("watched"),
            F.max("latest_start").alias("latest_start"),
        )
    )
    latest_day = to_local_date(F.col("latest_start"), zone)
    return tasks.withColumns(
        {"latest_day": latest_day, "fresh": latest_day.eqNullSafe(F.lit(day))}
    )


def check_task_freshness(
    history: DataFrame,
    watched: Sequence[str] = WATCHED_TASKS,
    day: date = REPORTING_DAY,
    zone: str = WAREHOUSE_ZONE,
) -> DataFrame:
    """Return each watched task's latest start date and whether it equals ``day``."""
    latest_runs = latest_run_per_task(history.where(F.col("name").isin(list(watched))))
    return evaluate_freshness(latest_runs, watched, day, zone).select(
        "name", "latest_day", "fresh"
    )


def find_outages(
    history: DataFrame, day: date = REPORTING_DAY, zone: str = WAREHOUSE_ZONE
) -> DataFrame:
    """Return the date ranges in which a task did not start, from its first run through ``day``.

    Runs are first deduplicated by date, so each window partition has one row per day however often a task runs.
    """
    run_days = (
        history.select(
            "name", to_local_date(F.col("query_start_time"), zone).alias("ran")
        )
        .where(F.col("ran") <= F.lit(day))
        .distinct()
    )
    next_run = F.lead("ran").over(Window.partitionBy("name").orderBy("ran"))
    gaps = run_days.select(
        "name",
        F.date_add("ran", 1).alias("first_day"),
        F.coalesce(F.date_sub(next_run, 1), F.lit(day)).alias("last_day"),
    )
    return gaps.where(F.col("first_day") <= F.col("last_day")).withColumns(
        {
            "days": F.datediff("last_day", "first_day") + 1,
            "ongoing": F.col("last_day") == F.lit(day),
        }
    )


def summarise_runs(history: DataFrame) -> DataFrame:
    """Summarise each task's distinct runs: counts by state, mean wait, maximum duration and latest error."""
    state = F.col("run_state")
    is_failed = F.col("run_state") == "FAILED"

    def seconds_between(start_column: str, end_column: str) -> Column:
        return F.unix_seconds(end_column) - F.unix_seconds(start_column)

    last_failure = F.max(F.when(is_failed, F.struct("scheduled_time", "error_message")))
    return (
        history.distinct()
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(state == "SUCCEEDED").alias("succeeded"),
            F.count_if(is_failed).alias("failed"),
            F.avg(seconds_between("scheduled_time", "query_start_time")).alias(
                "mean_wait_seconds"
            ),
            F.max(seconds_between("query_start_time", "completed_time")).alias(
                "max_run_seconds"
            ),
            last_failure["scheduled_time"].alias("last_failed"),
            last_failure["error_message"].alias("last_error"),
        )
    )


def task_outages(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Return the date ranges in which a warehouse task did not start."""
    return find_outages(InputFolder(spark, data_dir)["task_history"], day)


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts and durations per task; a task that always fails can still pass the freshness check."""
    return summarise_runs(InputFolder(spark, data_dir)["task_history"])
