"""Streaming jobs that maintain tables from the status change log.

Changes can arrive weeks late and must not be dropped or double-counted, so these jobs set no watermark. State
grows with the number of audits or distinct changes and is stored in RocksDB. No batch rescans the log.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditmarts.functions.dates import week_start
from auditmarts.operators.joins import lookup_join
from auditmarts.plans.organisation import audit_divisions
from auditmarts.plans.timing import CHANGE_ORDER, filter_dated_changes
from auditmarts.sources.keyed import UpsertTable
from auditmarts.sources.storage import materialize
from auditmarts.sources.warehouse import Warehouse
from auditmarts.streaming import runner

DURATIONS = "auditing_id bigint, status string, intervals bigint, total_days bigint"
DAILY_CHANGES = "auditing_id bigint, change_date date, status string, changes bigint, last_saved timestamp_ntz"
WEEKLY_TRANSITIONS = (
    "division string, week_start date, to_status string, transitions bigint"
)
TRANSITION_LEDGER = "auditing_id bigint, week_start date, to_status string, transitions bigint, division string"


def track_current_status(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each audit's latest change and log row count into the mart table ``current_status``.

    The stream emits a full row for each changed audit, so batch writes are idempotent.
    """
    latest = F.max(F.struct("change_date", "metatime", "id", "to_status"))
    statuses = (
        log.where(F.col("auditing_id").isNotNull())
        .groupBy("auditing_id")
        .agg(
            latest["id"].alias("log_id"),
            latest["to_status"].alias("status"),
            latest["change_date"].alias("change_date"),
            F.count(F.lit(1)).alias("log_rows"),
        )
    )
    table = UpsertTable(
        warehouse.mart.table("current_status"), ["auditing_id"], statuses.schema
    )
    return runner.start(
        "current_status",
        statuses,
        "update",
        lambda df, _: table.update(df),
        warehouse,
        interval,
    )


def count_division_transitions(
    log: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    bridge: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain distinct change counts per division, week and status in the mart table ``division_transitions``.

    If ``bridge`` is omitted, each batch uses the currently published ``auditing_to_division`` table. Batch counts
    are staged in the control table ``transition_ledger``. Counts for audits with no match in the bridge stay
    there with a null division and are retried in every later batch.
    """
    transitions = (
        filter_dated_changes(log)
        .select("auditing_id", "from_status", *CHANGE_ORDER)
        .dropDuplicates()
    )
    table = warehouse.mart.table("division_transitions").create(WEEKLY_TRANSITIONS)
    ledger = warehouse.control.table("transition_ledger").create(TRANSITION_LEDGER)
    static_lookup = (
        None if bridge is None else materialize(audit_divisions(bridge), "divisions")
    )

    def assign_divisions(batch_df: DataFrame) -> DataFrame:
        unmatched = ledger.read().where(F.col("division").isNull()).drop("division")
        incoming = batch_df.select(
            "auditing_id", week_start(F.col("change_date")), "to_status", F.lit(1)
        )
        by_audit = unmatched.union(incoming).groupBy(
            "auditing_id", "week_start", "to_status"
        )
        counts = by_audit.agg(F.sum("transitions").alias("transitions"))
        return lookup_join(
            counts,
            published_divisions(warehouse) if static_lookup is None else static_lookup,
            "auditing_id",
        )

    def merge_counts(batch_df: DataFrame, batch_id: runner.BatchId) -> None:
        if runner.is_new_batch(ledger, batch_id):
            ledger.replace(assign_divisions(batch_df), runner.batch_metadata(batch_id))
        if not runner.is_new_batch(table, batch_id):
            return
        new_counts = ledger.read().dropna(subset="division").drop("auditing_id")
        # Overwrite the whole table: it has only one row per division, week and status regardless of input volume.
        by_division = (
            table.read()
            .unionByName(new_counts)
            .groupBy("division", "week_start", "to_status")
        )
        table.replace(
            by_division.agg(F.sum("transitions").alias("transitions")),
            runner.batch_metadata(batch_id),
        )

    return runner.start(
        "division_transitions", transitions, "append", merge_counts, warehouse, interval
    )


def published_divisions(warehouse: Warehouse) -> DataFrame:
    """Return the audit-to-division mapping, computed once per version of the published bridge table."""
    bridge = warehouse.dimension.table("auditing_to_division")
    cache = warehouse.control.table("audit_divisions")
    metadata = {"bridge_version": bridge.version().number}
    if cache.version().notes != metadata:
        cache.replace(audit_divisions(bridge.read()), metadata)
    return cache.read()


def track_status_durations(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain closed interval counts and total days per audit and status in the mart table ``status_durations``.

    A late change can split any interval, so every audit in a batch is recomputed. This requires only the
    daily totals in the control table ``daily_changes``, not the individual changes.
    """
    changes = (
        filter_dated_changes(log).select("auditing_id", *CHANGE_ORDER).dropDuplicates()
    )
    daily_changes = UpsertTable(
        warehouse.control.table("daily_changes"), ["auditing_id"], DAILY_CHANGES
    )
    durations = UpsertTable(
        warehouse.mart.table("status_durations"), ["auditing_id"], DURATIONS
    )

    def recompute_durations(batch_df: DataFrame, batch_id: runner.BatchId) -> None:
        daily_totals = daily_changes.rows_of(batch_df)
        if runner.is_new_batch(daily_changes.table, batch_id):
            daily_totals = daily_changes.update(
                add_daily_changes(daily_totals, batch_df),
                runner.batch_metadata(batch_id),
            )
        durations.update(durations_from_daily_totals(daily_totals))

    return runner.start(
        "status_durations", changes, "append", recompute_durations, warehouse, interval
    )


def add_daily_changes(daily_totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge previously unseen changes into the change count and latest save time per audit, day and status."""
    increments = changes.select(
        "auditing_id", "change_date", "to_status", F.lit(1), "metatime"
    )
    return (
        daily_totals.union(increments)
        .groupBy("auditing_id", "change_date", "status")
        .agg(F.sum("changes").alias("changes"), F.max("last_saved").alias("last_saved"))
    )


def durations_from_daily_totals(daily_totals: DataFrame) -> DataFrame:
    """Compute the closed interval count and total days per audit and status from daily totals.

    Only a day's last change can have a nonzero duration, and only an audit's last interval is open. The
    window holds one row per day and status regardless of how many changes an audit has.
    """
    window = Window.partitionBy("auditing_id").orderBy(
        "change_date", "last_saved", "status"
    )
    duration_days = F.col("length")
    return (
        daily_totals.withColumn(
            "length", F.datediff(F.lead("change_date").over(window), "change_date")
        )
        .groupBy("auditing_id", "status")
        .agg(
            (F.sum("changes") - F.count_if(duration_days.isNull())).alias("intervals"),
            F.coalesce(F.sum(duration_days), F.lit(0)).alias("total_days"),
        )
        .where(F.col("intervals") > 0)
    )
