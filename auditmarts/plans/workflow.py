"""Audit workflow reports: status transitions, chain breaks, durations and work in progress."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditmarts.functions.dates import hour_number
from auditmarts.operators.joins import lookup_join, salted_lookup_join
from auditmarts.operators.profiling import SKETCH_PRECISION
from auditmarts.operators.sequences import as_of_join, heavy_keys, with_neighbours
from auditmarts.plans.organisation import audit_divisions, map_audits_to_divisions
from auditmarts.plans.timing import (
    build_audit_intervals,
    closed,
    filter_dated_changes,
    find_skewed_audits,
    get_latest_statuses,
    build_status_intervals,
)
from auditmarts.settings import HISTORY_START, REPORTING_DAY
from auditmarts.sources.inputs import InputFolder

FINAL_STATUSES = ("Closed", "Cancelled")
DURATION_PERCENTILES = (50, 90, 99)


def is_running(status: Column) -> Column:
    return status.isNull() | ~status.isin(*FINAL_STATUSES)


def with_audit_type(df: DataFrame, auditing: DataFrame) -> DataFrame:
    """Add the ``audit_type`` column, which is null for unknown audits."""
    return lookup_join(
        df,
        auditing.select(F.col("id").alias("auditing_id"), "audit_type"),
        "auditing_id",
    )


def find_chain_breaks(
    status_log: DataFrame, skewed_keys: Sequence[int] | None = None
) -> DataFrame:
    """Return status changes whose ``from_status`` differs from the ``to_status`` of the previously saved change.

    Changes are deduplicated first, keeping the lowest id.
    """
    skewed_keys = find_skewed_audits(status_log, skewed_keys)
    changes = (
        status_log.where(
            F.col("auditing_id").isNotNull() & F.col("metatime").isNotNull()
        )
        .groupBy("auditing_id", "metatime", "from_status", "to_status")
        .agg(F.min("id").alias("id"))
    )
    hour = hour_number(F.col("metatime"))
    chained = with_neighbours(
        changes,
        "auditing_id",
        ["metatime", "id"],
        hour,
        skewed_keys,
        carry=["to_status"],
    )
    previous = F.col("previous")
    return chained.where(
        previous.isNotNull() & ~F.col("from_status").eqNullSafe(previous["to_status"])
    ).select(
        "id",
        "auditing_id",
        "metatime",
        "from_status",
        previous["id"].alias("previous_id"),
        previous["to_status"].alias("previous_status"),
    )


def find_status_conflicts(auditing: DataFrame, status_log: DataFrame) -> DataFrame:
    """Return audits whose manually maintained status differs from the one implied by their latest logged change."""
    latest_statuses = get_latest_statuses(status_log).withColumnRenamed(
        "status", "logged_status"
    )
    implied_status = F.when(is_running(F.col("logged_status")), "open").otherwise(
        F.lower("logged_status")
    )
    audits = auditing.select(
        F.col("id").alias("auditing_id"),
        "a_number",
        F.col("status").alias("audit_status"),
    )
    joined = audits.join(latest_statuses, "auditing_id").withColumn(
        "implied_status", implied_status
    )
    return joined.where(~F.col("audit_status").eqNullSafe(F.col("implied_status")))


def attach_status(
    issue: DataFrame, status_log: DataFrame, skewed_keys: Sequence[int] | None = None
) -> DataFrame:
    """Join each finding to its audit's latest saved status change as of the time the finding was entered."""
    findings = issue.select(F.col("id").alias("issue_id"), "auditing_id", "metatime")
    changes = status_log.select(
        "auditing_id",
        "metatime",
        F.col("id").alias("log_id"),
        F.col("to_status").alias("status"),
        F.col("metatime").alias("status_since"),
    )
    if skewed_keys is None:
        skewed_keys = heavy_keys(
            status_log.select("auditing_id").union(issue.select("auditing_id")),
            "auditing_id",
        )
    hour = hour_number(F.col("metatime"))
    return as_of_join(
        findings, changes, "auditing_id", "metatime", hour, skewed_keys
    ).drop("metatime")


def count_audits_by_day(
    status_log: DataFrame,
    first_day: date = HISTORY_START,
    last_day: date = REPORTING_DAY,
) -> DataFrame:
    """Count the audits in each status at the end of every day.

    To avoid exploding audits into daily rows, each status interval emits +1 when it starts and -1 when
    it ends; only the running totals are expanded over the date range. Both windows hold at most
    one row per day in each partition.
    """
    day = F.col("day")
    end_of_day_statuses = (
        filter_dated_changes(status_log)
        .withColumn("day", F.greatest("change_date", F.lit(first_day)))
        .where(day <= F.lit(last_day))
        .groupBy("auditing_id", "day")
        .agg(
            F.max_by("to_status", F.struct("change_date", "metatime", "id")).alias(
                "status"
            )
        )
    )
    intervals = end_of_day_statuses.withColumn(
        "left_on", F.lead(day).over(Window.partitionBy("auditing_id").orderBy(day))
    )
    start_event = F.struct(day, F.lit(1).alias("step"))
    end_event = F.struct(F.col("left_on").alias("day"), F.lit(-1).alias("step"))
    deltas = intervals.select(
        "status", F.inline(F.array(start_event, end_event))
    ).where(day.isNotNull())

    status_window = Window.partitionBy("status").orderBy(day)
    running_totals = (
        deltas.groupBy("status", "day")
        .agg(F.sum("step").alias("step"))
        .withColumn("audits", F.sum("step").over(status_window))
        .withColumn(
            "until",
            F.coalesce(F.date_sub(F.lead(day).over(status_window), 1), F.lit(last_day)),
        )
    )
    census_date = F.explode(F.sequence(day, F.col("until"))).alias("census_date")
    return running_totals.where(F.col("audits") > 0).select(
        census_date, "status", "audits"
    )


def count_status_transitions(intervals: DataFrame, auditing: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration of each status transition, per audit type."""
    per_audit = (
        closed(intervals)
        .groupBy("auditing_id", "status", "next_status")
        .agg(F.count(F.lit(1)).alias("moves"), F.sum("days").alias("days"))
    )
    transitions = (
        with_audit_type(per_audit, auditing)
        .groupBy("audit_type", "status", "next_status")
        .agg(
            F.sum("moves").alias("moves"),
            F.count(F.lit(1)).alias("audits"),
            (F.sum("days") / F.sum("moves")).alias("mean_days"),
        )
    )
    total_outgoing = F.sum("moves").over(Window.partitionBy("audit_type", "status"))
    return transitions.withColumn("share", F.col("moves") / total_outgoing)


def duration_percentiles(
    intervals: DataFrame, percentiles: Sequence[int] = DURATION_PERCENTILES
) -> DataFrame:
    """Compute percentiles of the days in each status, per audit type, from ``build_audit_intervals`` output.

    Durations are whole days, so their histogram is as compact and mergeable as a quantile sketch while
    giving exact results.
    """
    group_cols = ["audit_type", "status"]
    histogram = closed(intervals).groupBy(*group_cols, "days").count()
    group_window = Window.partitionBy(group_cols)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(group_window.orderBy("days")),
            "total": F.sum("count").over(group_window),
        }
    )
    conditions = {
        pct: F.col("up_to") * 100 >= F.col("total") * pct for pct in percentiles
    }
    return cumulative.groupBy(group_cols).agg(
        F.sum("count").alias("intervals"),
        *[
            F.min(F.when(condition, F.col("days"))).alias(f"p{pct}_days")
            for pct, condition in conditions.items()
        ],
    )


def estimate_activity(status_log: DataFrame, bridge: DataFrame) -> DataFrame:
    """Estimate distinct audits and people per division and month, with subtotals and a grand total.

    HLL sketches are built once, at the finest grain; the totals merge sketches instead of rescanning rows.
    """
    sketches = (
        salted_lookup_join(
            filter_dated_changes(status_log),
            audit_divisions(bridge),
            "auditing_id",
            find_skewed_audits(status_log),
            ["id"],
            "inner",
        )
        .groupBy("division", F.trunc("change_date", "month").alias("month_start"))
        .agg(
            F.hll_sketch_agg("auditing_id", SKETCH_PRECISION).alias("audits"),
            F.hll_sketch_agg("auditor_id", SKETCH_PRECISION).alias("people"),
        )
    )
    return sketches.cube("division", "month_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("audits")).alias("audits_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("people_estimate"),
    )


def status_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report status changes that don't continue from the audit's previous change."""
    return find_chain_breaks(InputFolder(spark, data_dir)["wal_state_log"])


def audit_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audits whose status would differ between the status mart and the timing mart."""
    sources = InputFolder(spark, data_dir)
    return find_status_conflicts(sources["auditing"], sources["wal_state_log"])


def status_at_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audit's status at the time each finding was entered."""
    sources = InputFolder(spark, data_dir)
    return attach_status(sources["issue"], sources["wal_state_log"])


def daily_status_census(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Report work in progress as the daily audit count per status, up to and including ``day``."""
    return count_audits_by_day(
        InputFolder(spark, data_dir)["wal_state_log"], last_day=day
    )


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of each status transition per audit type, including rework."""
    sources = InputFolder(spark, data_dir)
    return count_status_transitions(
        build_status_intervals(sources["wal_state_log"]), sources["auditing"]
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and tail durations in days, per status and audit type."""
    return duration_percentiles(build_audit_intervals(InputFolder(spark, data_dir)))


def approx_active_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate counts of active audits and people per division and month, with totals."""
    sources = InputFolder(spark, data_dir)
    return estimate_activity(sources["wal_state_log"], map_audits_to_divisions(sources))
