"""Build the status-timing mart, which measures how long audits stay in each workflow status."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditmarts.functions.columns import pushdown_barrier, map_value
from auditmarts.functions.text import full_name
from auditmarts.operators.checks import (
    check_unique_key,
    count_rows_by_key,
    sort_by_row_count_desc,
)
from auditmarts.operators.joins import lookup_join, salted_lookup_join
from auditmarts.operators.sequences import heavy_keys, with_neighbours
from auditmarts.plans.organisation import (
    LOCATION_COLUMNS,
    link_audits_to_divisions,
    list_active_entities,
)
from auditmarts.settings import REPORTING_DAY
from auditmarts.sources.inputs import InputFolder, TableProvider
from auditmarts.sources.storage import materialize

# Standard audit statuses, in workflow order.
WORKFLOW = (
    "Planned",
    "Announced",
    "Fieldwork",
    "Draft",
    "Review",
    "Final",
    "Followup",
    "Closed",
)

# Deduplication and sort key for the status changes within an audit.
CHANGE_ORDER = ("change_date", "metatime", "to_status")

TRANSITION_COLUMNS = (
    *LOCATION_COLUMNS,
    "cc_sort_order",
    "audit_number",
    "audit_title",
    "audit_status",
    "ws_sort_order",
    "ws_status_rank",
    "lead_auditor",
    "auditor",
    "metatime",
    "from_status",
    "to_status",
    "change_date",
)
FACT_COLUMNS = (
    "auditing_id",
    "step_no",
    "audit_number",
    "status",
    "start_date",
    "end_date",
    "days",
    "is_open",
)

MOVING_AVERAGE_DAYS = 7


def find_skewed_audits(
    log_df: DataFrame, known_ids: Sequence[int] | None = None
) -> Sequence[int]:
    """Return the ids of audits with too many log rows for one task, or ``known_ids`` if provided."""
    return heavy_keys(log_df, "auditing_id") if known_ids is None else known_ids


def count_transitions(
    sources: TableProvider,
    bridge_df: DataFrame,
    master_list_df: DataFrame,
    heavy: Sequence[int] | None = None,
) -> DataFrame:
    """Return each distinct combination of ``TRANSITION_COLUMNS`` with its number of log rows as ``row_count``.

    Duplicates are counted while the log is still narrow, before the join fans it out to each audit's entities.
    The wide rows are shuffled only when they could duplicate another audit's rows, that is, when the audit
    is unknown or has no unique audit number. The count and the join share one shuffle by audit; only rows
    with a null audit id, and audits skewed by log rows or entities, are partitioned more finely.
    ``bridge_df`` is read more than once, so it should be materialized.
    """
    log_df = sources["wal_state_log"]
    heavy = find_skewed_audits(log_df, heavy)
    is_unskewed = _is_unskewed_audit([*heavy, *heavy_keys(bridge_df, "auditing_id")])
    enriched_log_df = lookup_join(
        log_df,
        _auditor_names(sources["auditor"], "auditor_id", "auditor"),
        "auditor_id",
    )
    change_keys = ["auditing_id", "auditor", "from_status", *CHANGE_ORDER]
    unskewed_df = count_rows_by_key(
        enriched_log_df.where(is_unskewed).repartition("auditing_id"), change_keys
    )
    skewed_df = count_rows_by_key(enriched_log_df.where(~is_unskewed), change_keys)
    entities_df = _audited_entities(sources, bridge_df, master_list_df)
    joined_df = unskewed_df.join(
        entities_df.where(is_unskewed), "auditing_id", "left"
    ).unionByName(
        salted_lookup_join(
            skewed_df,
            entities_df.where(~is_unskewed),
            "auditing_id",
            heavy,
            CHANGE_ORDER,
        )
    )

    rank = map_value(
        F.col("to_status"), {status: rank for rank, status in enumerate(WORKFLOW, 1)}
    )
    # Block predicate pushdown: pushing the two filters on this flag into the joins would duplicate the shuffles.
    flagged_df = joined_df.select(
        "*",
        pushdown_barrier(F.col("has_own_number").eqNullSafe(True).alias("distinctive")),
    )
    ranked_df = flagged_df.withColumns(
        {"ws_sort_order": rank * 10, "ws_status_rank": rank}
    )
    has_unique_number = F.col("distinctive")
    merged_df = (
        ranked_df.where(~has_unique_number)
        .groupBy(*TRANSITION_COLUMNS)
        .agg(F.sum("row_count").alias("row_count"))
    )
    return ranked_df.where(has_unique_number).select(merged_df.columns).union(merged_df)


def _is_unskewed_audit(skewed_ids: Sequence[int]) -> Column:
    """Return whether the audit id is non-null and not in ``skewed_ids``. The result is never null."""
    return F.col("auditing_id").isNotNull() & ~F.col("auditing_id").isin(
        list(skewed_ids)
    )


def _audited_entities(
    sources: TableProvider, bridge_df: DataFrame, master_list_df: DataFrame
) -> DataFrame:
    """Return the audit attributes for the timing input, with one row per audit, path and location."""
    auditing_df = sources["auditing"]
    with_lead_df = lookup_join(
        auditing_df,
        _auditor_names(sources["auditor"], "leading_auditor_id", "lead_auditor"),
        "leading_auditor_id",
    )
    audits_df = lookup_join(
        with_lead_df, check_unique_key(auditing_df, "a_number"), "a_number"
    ).select(
        F.col("id").alias("auditing_id"),
        F.col("a_number").alias("audit_number"),
        F.col("title").alias("audit_title"),
        F.col("status").alias("audit_status"),
        "lead_auditor",
        (F.col("a_number").isNotNull() & F.col("row_count").isNull()).alias(
            "has_own_number"
        ),
    )
    locations_df = master_list_df.select("cc_sort_order", *LOCATION_COLUMNS).distinct()
    return lookup_join(bridge_df.drop("division"), locations_df, "cc_sort_order").join(
        audits_df, "auditing_id"
    )


def _auditor_names(auditor_df: DataFrame, key_col: str, name_col: str) -> DataFrame:
    return auditor_df.select(
        F.col("id").alias(key_col),
        full_name(F.col("firstname"), F.col("lastname")).alias(name_col),
    )


def filter_dated_changes(log_df: DataFrame) -> DataFrame:
    """Return the log rows with a non-null audit id and change date."""
    return log_df.where(
        F.col("auditing_id").isNotNull() & F.col("change_date").isNotNull()
    )


def get_latest_statuses(log_df: DataFrame) -> DataFrame:
    """Return each audit's latest ``status``, with its start date as ``since``."""
    latest = F.max(F.struct(*CHANGE_ORDER))
    per_audit = filter_dated_changes(log_df).groupBy("auditing_id")
    return per_audit.agg(
        latest["to_status"].alias("status"), latest["change_date"].alias("since")
    )


def build_status_intervals(
    log_df: DataFrame, day: date = REPORTING_DAY, heavy: Sequence[int] | None = None
) -> DataFrame:
    """Convert each audit's deduplicated status changes into contiguous, non-overlapping intervals.

    The last interval is open and ends on the later of ``day`` and its start date. Changes of the skewed audits
    in ``heavy``, detected from the log by default, are sorted in parallel in hourly blocks.
    """
    heavy = find_skewed_audits(log_df, heavy)
    unskewed_df = _build_unskewed_intervals(log_df, day, heavy)
    return (
        unskewed_df.unionByName(_build_skewed_intervals(log_df, day, heavy))
        if heavy
        else unskewed_df
    )


def _build_unskewed_intervals(
    log_df: DataFrame, day: date, heavy: Sequence[int]
) -> DataFrame:
    """Build unskewed audits' intervals, reusing one shuffle for deduplication, ordering and a later join by audit."""
    changes_df = (
        filter_dated_changes(log_df)
        .where(_is_unskewed_audit(heavy))
        .select("auditing_id", *CHANGE_ORDER)
    )
    return _build_intervals(changes_df.repartition("auditing_id").distinct(), day, ())


def _build_skewed_intervals(
    log_df: DataFrame, day: date, heavy: Sequence[int]
) -> DataFrame:
    changes_df = (
        filter_dated_changes(log_df)
        .where(~_is_unskewed_audit(heavy))
        .select("auditing_id", *CHANGE_ORDER)
    )
    return _build_intervals(changes_df.distinct(), day, heavy)


def _build_intervals(
    changes_df: DataFrame, day: date, heavy: Sequence[int]
) -> DataFrame:
    start = F.col("change_date")
    end = F.coalesce(F.col("next.change_date"), F.greatest(start, F.lit(day)))
    return with_neighbours(
        changes_df, "auditing_id", CHANGE_ORDER, _change_block(), heavy
    ).select(
        "auditing_id",
        F.col("position").alias("step_no"),
        F.col("to_status").alias("status"),
        F.col("next.to_status").alias("next_status"),
        "metatime",
        start.alias("start_date"),
        end.alias("end_date"),
        F.datediff(end, start).alias("days"),
        F.col("next").isNull().alias("is_open"),
    )


def _change_block() -> Column:
    """Return a block id that splits each change date by ``metatime``: hourly on that date, daily otherwise."""
    lag_days = F.datediff(F.col("metatime").cast("date"), "change_date").cast("long")
    block_offset = (
        F.when(lag_days == 0, F.hour("metatime"))
        .when(lag_days > 0, lag_days + 23)
        .otherwise(lag_days)
    )
    return F.unix_date("change_date").cast("long") * 2**32 + F.coalesce(
        block_offset, F.lit(-(2**31))
    )


def closed(intervals_df: DataFrame) -> DataFrame:
    return intervals_df.where(~F.col("is_open"))


def build_audit_intervals(
    sources: TableProvider,
    day: date = REPORTING_DAY,
    heavy: Sequence[int] | None = None,
) -> DataFrame:
    """Build status intervals enriched with ``audit_number`` and ``audit_type``, which are null for unknown audits."""
    log_df = sources["wal_state_log"]
    heavy = find_skewed_audits(log_df, heavy)
    audits_df = sources["auditing"].select(
        F.col("id").alias("auditing_id"),
        F.col("a_number").alias("audit_number"),
        "audit_type",
    )
    unskewed_df = _build_unskewed_intervals(log_df, day, heavy).join(
        audits_df, "auditing_id", "left"
    )
    if not heavy:
        return unskewed_df
    skewed_df = _build_skewed_intervals(log_df, day, heavy)
    skewed_audits_df = audits_df.where(~_is_unskewed_audit(heavy))
    return unskewed_df.unionByName(
        salted_lookup_join(
            skewed_df,
            skewed_audits_df,
            "auditing_id",
            heavy,
            ["start_date", "metatime"],
        )
    )


def summarise_statuses(intervals_df: DataFrame) -> DataFrame:
    """Return the count and the minimum, mean and maximum duration of closed intervals per status."""
    return (
        closed(intervals_df)
        .groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("intervals"),
            F.min("days").alias("min_days"),
            (F.sum("days") / F.count(F.lit(1))).alias("mean_days"),
            F.max("days").alias("max_days"),
        )
    )


def compute_moving_average(
    intervals_df: DataFrame, window_days: int = MOVING_AVERAGE_DAYS
) -> DataFrame:
    """Compute the mean duration of intervals closed in the trailing ``window_days`` days, per status and date.

    The window runs over daily totals, so each partition has at most one row per calendar day regardless of log size.
    """
    daily_df = (
        closed(intervals_df)
        .groupBy("status", "end_date")
        .agg(F.count(F.lit(1)).alias("day_intervals"), F.sum("days").alias("day_total"))
    )
    trailing_window = (
        Window.partitionBy("status")
        .orderBy(F.unix_date("end_date"))
        .rangeBetween(1 - window_days, 0)
    )
    interval_count = F.sum("day_intervals").over(trailing_window)
    return daily_df.select(
        "status",
        "end_date",
        "day_intervals",
        interval_count.alias("window_intervals"),
        (F.sum("day_total").over(trailing_window) / interval_count).alias("mean_days"),
    )


def status_timing_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct status change per audited entity, with location, auditors and status rank."""
    return _build_transitions(InputFolder(spark, data_dir)).drop("row_count")


def duplicate_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timing input rows produced by multiple log rows, sorted by descending row count."""
    return sort_by_row_count_desc(
        _build_transitions(InputFolder(spark, data_dir)).where(F.col("row_count") > 1)
    )


def status_timing_fact(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Build the fact table of days that each audit spent in each of its statuses."""
    return build_audit_intervals(InputFolder(spark, data_dir), day).select(
        *FACT_COLUMNS
    )


def status_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing seven-day average of the time that audits spent in each status."""
    return compute_moving_average(
        build_status_intervals(InputFolder(spark, data_dir)["wal_state_log"])
    )


def _build_transitions(sources: TableProvider) -> DataFrame:
    master_list_df = list_active_entities(sources["audit_universe"])
    return count_transitions(
        sources,
        materialize(link_audits_to_divisions(sources), "bridge"),
        master_list_df,
    )
