"""Forecast the days until an audit closes, modeling each audit type's workflow as a Markov chain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.functions.columns import pushdown_barrier
from auditmarts.operators.checks import max_group_size
from auditmarts.operators.joins import lookup_join
from auditmarts.plans.timing import get_latest_statuses, build_status_intervals
from auditmarts.plans.workflow import (
    count_status_transitions,
    is_running,
    with_audit_type,
)
from auditmarts.sources.inputs import InputFolder
from auditmarts.sources.storage import materialize

LOOKAHEAD_TRANSITIONS = 100

# Maximum number of distinct transitions an audit type can have for its chain to be processed in a single row.
MAX_TRANSITIONS_IN_ROW = 10_000
_JOINS_PER_WRITE = 5
_STATE_COLUMNS = ["audit_type", "status"]


def expected_days(
    transitions: DataFrame,
    steps: int = LOOKAHEAD_TRANSITIONS,
    max_in_row: int = MAX_TRANSITIONS_IN_ROW,
) -> DataFrame:
    """Compute the expected days to a final status per audit type and status, over at most ``steps`` transitions.

    A workflow has a few dozen statuses regardless of log size, so each type's chain is normally
    iterated within a single row. Falls back to iterative joins if any chain exceeds ``max_in_row`` transitions.
    """
    transitions = materialize(transitions.where(is_running(F.col("status"))), "moves")
    max_chain_size = (
        max_group_size(transitions, ["audit_type"]).first().max_row_count or 0
    )
    return (
        _iterate_in_row(transitions, steps)
        if max_chain_size <= max_in_row
        else _iterate_with_joins(transitions, steps)
    )


def forecast_running_audits(status_log: DataFrame, auditing: DataFrame) -> DataFrame:
    """Return each audit in a non-final status with its expected remaining days, counted from its latest change."""
    running_audits = with_audit_type(
        get_latest_statuses(status_log).where(is_running(F.col("status"))), auditing
    )
    forecasts = expected_days(
        count_status_transitions(build_status_intervals(status_log), auditing)
    )
    return lookup_join(
        running_audits, forecasts, _STATE_COLUMNS, nulls_match=True
    ).select(
        "auditing_id",
        *_STATE_COLUMNS,
        "since",
        F.coalesce("expected_days", F.lit(0.0)).alias("expected_days"),
    )


def _weighted_days(
    probability: Column, mean_days: Column, remaining_days: Column
) -> Column:
    return probability * (mean_days + F.coalesce(remaining_days, F.lit(0.0)))


def _iterate_in_row(transitions: DataFrame, steps: int) -> DataFrame:
    outgoing_transitions = F.sort_array(
        F.collect_list(F.struct("next_status", "share", "mean_days"))
    ).alias("exits")
    states = F.collect_list(F.struct("status", "exits")).alias("states")
    chains = (
        transitions.groupBy(_STATE_COLUMNS)
        .agg(outgoing_transitions)
        .groupBy("audit_type")
        .agg(states)
    )

    def with_target_index(transition: Column) -> Column:
        is_target = F.transform(
            "states.status", lambda status: status.eqNullSafe(transition["next_status"])
        )
        return transition.withField(
            "target", F.array_position(is_target, True).cast("int") - 1
        )

    def update_expected_days(days: Column, _: Column) -> Column:
        def add_weighted_days(acc: Column, transition: Column) -> Column:
            return acc + _weighted_days(
                transition["share"],
                transition["mean_days"],
                F.get(days, transition["target"]),
            )

        return F.transform(
            "numbered",
            lambda outgoing: F.aggregate(outgoing, F.lit(0.0), add_weighted_days),
        )

    indexed_transitions = F.transform(
        "states.exits", lambda outgoing: F.transform(outgoing, with_target_index)
    )
    initial_days = F.array_repeat(F.lit(0.0), F.array_size("states"))
    estimates = chains.select(
        "*", pushdown_barrier(indexed_transitions.alias("numbered"))
    ).select(
        "audit_type",
        F.col("states.status").alias("status"),
        F.aggregate(
            F.array_repeat(F.lit(0), steps), initial_days, update_expected_days
        ).alias("expected_days"),
    )
    return estimates.select(
        "audit_type", F.inline(F.arrays_zip("status", "expected_days"))
    )


def _iterate_with_joins(transitions: DataFrame, steps: int) -> DataFrame:
    estimates = (
        transitions.select(_STATE_COLUMNS)
        .distinct()
        .withColumn("expected_days", F.lit(0.0))
    )
    weighted_sum = F.sum(
        _weighted_days(F.col("share"), F.col("mean_days"), F.col("expected_days"))
    )
    for step in range(1, steps + 1):
        next_state_estimates = estimates.withColumnRenamed("status", "next_status")
        joined = lookup_join(
            transitions,
            next_state_estimates,
            ["audit_type", "next_status"],
            nulls_match=True,
        )
        estimates = joined.groupBy(_STATE_COLUMNS).agg(
            weighted_sum.alias("expected_days")
        )
        if step % _JOINS_PER_WRITE == 0:
            estimates = materialize(estimates, "expected-days")
    return estimates


def expected_days_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each running audit's remaining days, including rework loops."""
    sources = InputFolder(spark, data_dir)
    return forecast_running_audits(sources["wal_state_log"], sources["auditing"])
