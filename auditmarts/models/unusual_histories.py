"""Rank audits by how anomalous their status history is for their audit type.

Baselines for three signals are fitted on all histories: status transitions (``order``), time spent in a status
(``duration``), and the gap between a change's effective date and the date it was saved (``backdating``). Each
observation gets a tail probability: the fraction of comparable observations that are at least as extreme. An
audit's score for a signal is -log10 of its smallest tail probability, corrected for its number of observations
so that long histories aren't penalized. A score of 3 corresponds to one audit in a thousand.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditmarts.operators.joins import lookup_join
from auditmarts.plans.timing import build_audit_intervals
from auditmarts.sources.inputs import InputFolder, TableProvider
from auditmarts.sources.storage import materialize

SIGNALS = ("order", "duration", "backdating")

_CONTEXT_COLUMNS = ["signal", "audit_type", "status"]
_OBSERVATION_COLUMNS = [*_CONTEXT_COLUMNS, "next_status", "days"]
_SCORE_DECIMALS = 3


def extract_observations(intervals: DataFrame) -> DataFrame:
    """Return one row per interval and applicable signal, with the observed value and its context columns."""

    def build_observation(
        signal: str,
        condition: Column,
        status: Column,
        next_status: Column,
        days: Column,
    ) -> Column:
        fields = {
            "signal": F.lit(signal),
            "status": status,
            "next_status": next_status,
            "days": days,
        }
        return F.when(
            condition, F.struct(*[field.alias(name) for name, field in fields.items()])
        )

    is_closed = ~F.col("is_open")
    status = F.col("status")
    null_string = F.lit(None).cast("string")
    gap_days = F.abs(F.datediff(F.col("metatime").cast("date"), "start_date"))
    observations = F.array(
        build_observation("order", is_closed, status, F.col("next_status"), F.lit(0)),
        build_observation("duration", is_closed, status, null_string, F.col("days")),
        build_observation(
            "backdating", gap_days.isNotNull(), null_string, null_string, gap_days
        ),
    )
    return intervals.select("auditing_id", "audit_type", F.inline(observations)).where(
        F.col("signal").isNotNull()
    )


def fit_baselines(observations: DataFrame) -> DataFrame:
    """Compute each distinct observation's ``tail``: the fraction of its context that is at least as long or as rare.

    ``rarity`` ranks observations within each signal by ascending tail probability. The output size is
    bounded by the number of distinct statuses and durations in days.
    """
    context_window = Window.partitionBy(_CONTEXT_COLUMNS)
    tail_count = F.sum("count").over(context_window.orderBy(F.desc("days"), "count"))
    counts = observations.groupBy(_OBSERVATION_COLUMNS).count()
    baselines = counts.select(
        *_OBSERVATION_COLUMNS,
        (tail_count / F.sum("count").over(context_window)).alias("tail"),
    )
    return baselines.withColumn(
        "rarity",
        F.row_number().over(
            Window.partitionBy("signal").orderBy("tail", *_OBSERVATION_COLUMNS)
        ),
    )


def score_histories(observations: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each audit's per-signal scores, their total, and a description of the top contributing observation."""
    most_extreme = (
        lookup_join(
            observations, baselines, _OBSERVATION_COLUMNS, "inner", nulls_match=True
        )
        .groupBy("auditing_id", "signal")
        .agg(F.min("rarity").alias("rarity"), F.count(F.lit(1)).alias("observations"))
    )
    p_value = 1 - F.pow(1 - F.col("tail"), F.col("observations"))
    signal_scores = lookup_join(
        most_extreme, baselines, ["signal", "rarity"], "inner"
    ).withColumn("score", F.abs(F.log10(p_value)))
    signal = F.col("signal")
    reason = (
        F.when(
            signal == "order",
            F.format_string("moved from %s to %s", "status", "next_status"),
        )
        .when(
            signal == "duration",
            F.format_string("stayed %d days in %s", "days", "status"),
        )
        .otherwise(
            F.format_string("dated a change %d days from when it was saved", "days")
        )
    )

    def sum_scores(score: Column) -> Column:
        return F.round(F.sum(score), _SCORE_DECIMALS)

    return signal_scores.groupBy("auditing_id", "audit_type").agg(
        sum_scores(F.col("score")).alias("score"),
        *[
            sum_scores(F.when(signal == name, F.col("score")).otherwise(0)).alias(
                f"{name}_score"
            )
            for name in SIGNALS
        ],
        F.max_by(reason, F.struct("score", "signal")).alias("reason"),
    )


def rank_by_score(scored: DataFrame) -> DataFrame:
    """Add a ``rank`` column, with 1 for the highest score and equal ranks for ties.

    Only the score histogram is sorted in a single task. Because scores are rounded, it has a few
    thousand rows regardless of the number of audits.
    """
    higher_count = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    ranks = (
        scored.groupBy("score")
        .count()
        .select("score", (higher_count + 1).alias("rank"))
    )
    return lookup_join(scored, ranks, "score").select("rank", *scored.columns)


def rank_histories(sources: TableProvider) -> DataFrame:
    """Rank all audits that have a dated status change, from most to least anomalous."""
    intervals = build_audit_intervals(sources).drop(
        "step_no", "end_date", "audit_number"
    )
    observations = extract_observations(materialize(intervals, "intervals"))
    baselines = materialize(fit_baselines(observations), "norms")
    return rank_by_score(
        materialize(score_histories(observations, baselines), "scores")
    )


def unusual_audit_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank audits by anomalies in their status order, durations and backdating."""
    return rank_histories(InputFolder(spark, data_dir)).orderBy("rank", "auditing_id")
