"""Detect repeat findings: those already raised on the same guideline by another audit that shares a unit.

To avoid a pairwise self-join, findings are aggregated to one row per audit, guideline and date, as they share
a predecessor. That row is joined to the daily history of each match group (``venue``) its audit belongs to,
to find the latest earlier finding from a different member (``party``) of the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditmarts.functions.dates import parse_date_text
from auditmarts.operators.joins import lookup_join
from auditmarts.operators.sequences import heavy_keys
from auditmarts.sources.inputs import InputFolder, literal_rows

WIDE_AUDIT_LINKS = 200

_MATCH_KEYS = ["kind", "venue", "guideline_id"]


def find_repeats(
    issue_df: DataFrame, links_df: DataFrame, wide: Sequence[int] | None = None
) -> DataFrame:
    """Return each repeat finding with its latest predecessor, breaking ties by highest id."""
    wide = (
        heavy_keys(links_df, "auditing_id", WIDE_AUDIT_LINKS) if wide is None else wide
    )
    findings_df = issue_df.select(
        F.col("id").alias("issue_id"),
        "auditing_id",
        "guideline_id",
        parse_date_text(F.col("found_date")).alias("found_date"),
    ).dropna()
    daily_keys = ["auditing_id", "guideline_id", "found_date"]
    daily_df = findings_df.groupBy(daily_keys).agg(F.max("issue_id").alias("issue_id"))
    group_findings_df = lookup_join(
        daily_df,
        build_match_groups(links_df.dropna().distinct(), wide),
        "auditing_id",
        "inner",
    )

    latest = F.col("latest")
    predecessor = F.when(latest["party"] != F.col("party"), latest).otherwise(
        F.col("latest_other")
    )
    predecessors_df = (
        lookup_join(
            group_findings_df,
            _find_prior_findings(group_findings_df),
            [*_MATCH_KEYS, "found_date"],
            "inner",
        )
        .where(predecessor.isNotNull())
        .groupBy(daily_keys)
        .agg(F.max(predecessor).alias("previous"))
    )
    return lookup_join(findings_df, predecessors_df, daily_keys, "inner").select(
        "issue_id",
        "guideline_id",
        "found_date",
        F.col("previous.issue_id").alias("previous_issue_id"),
        F.datediff("found_date", "previous.found_date").alias("days_since"),
    )


def build_match_groups(links_df: DataFrame, wide: Sequence[int]) -> DataFrame:
    """Build match groups so that two audits share a unit if and only if their ``party`` differs in a common group.

    By default each unit is a group and each audit is its own party. That would fan out the findings of a
    ``wide`` audit across its many units, so wide audits are excluded from unit groups. The widest audit of a
    unit gets its own 'host' group, where it is one party and all other audits of those units are the second.
    Units with the same set of remaining wide audits form one 'circle' group, where each of those audits
    is a party and all non-wide audits share one more.
    """

    def assign_group(
        df: DataFrame, kind: str, group_col: str, party_col: Column | str
    ) -> DataFrame:
        return df.select("auditing_id", F.lit(kind), group_col, party_col).toDF(
            "auditing_id", "kind", "venue", "party"
        )

    if not wide:
        return assign_group(links_df, "unit", "planning_unit_id", "auditing_id")
    ranks_df = literal_rows(
        links_df.sparkSession, enumerate(wide), "rank bigint, auditing_id bigint"
    )
    ranked_df = lookup_join(links_df, ranks_df, "auditing_id")
    rank = F.col("rank")
    sorted_ranks = F.sort_array(F.collect_list(rank))
    units_df = (
        ranked_df.dropna(subset="rank")
        .groupBy("planning_unit_id")
        .agg(
            F.min(rank).alias("host"),
            F.slice(sorted_ranks, 2, len(wide)).alias("guests"),
        )
    )
    circle_ids_df = (
        units_df.where(F.size("guests") > 0)
        .groupBy("guests")
        .agg(F.min("planning_unit_id").alias("circle"))
    )
    enriched_df = lookup_join(
        ranked_df,
        lookup_join(units_df, circle_ids_df, "guests").drop("guests"),
        "planning_unit_id",
    )
    is_host = rank.eqNullSafe(F.col("host"))
    unit_groups_df = assign_group(
        ranked_df.where(rank.isNull()), "unit", "planning_unit_id", "auditing_id"
    )
    host_groups_df = assign_group(
        enriched_df.dropna(subset="host"), "host", "host", is_host.cast("long")
    )
    circle_groups_df = assign_group(
        enriched_df.dropna(subset="circle").where(~is_host),
        "circle",
        "circle",
        F.nvl(rank, F.lit(-1)),
    )
    return unit_groups_df.union(host_groups_df.union(circle_groups_df).distinct())


def _find_prior_findings(group_findings_df: DataFrame) -> DataFrame:
    """Per match group, guideline and date, return the ``latest`` earlier finding and the latest from another party.

    For any party, the predecessor is one of these two. Only the top two parties per date can qualify, so each
    sorted history holds at most two rows per calendar day.
    """
    rank = F.row_number().over(
        Window.partitionBy(*_MATCH_KEYS, "found_date").orderBy(F.desc("issue_id"))
    )
    history_window = Window.partitionBy(_MATCH_KEYS).orderBy("found_date", "issue_id")
    latest = F.col("latest")
    other_party_finding = F.when(latest["party"] != F.col("party"), latest)
    preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        group_findings_df.groupBy(*_MATCH_KEYS, "found_date", "party")
        .agg(F.max("issue_id").alias("issue_id"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= 2)
        .withColumn(
            "latest",
            F.lag(F.struct("found_date", "issue_id", "party")).over(history_window),
        )
        .withColumn(
            "latest_other",
            F.last(other_party_finding, ignorenulls=True).over(preceding_window),
        )
        .where(latest["found_date"] < F.col("found_date"))
        .select(*_MATCH_KEYS, "found_date", "latest", "latest_other")
    )


def repeat_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings that an earlier audit already raised on the same guideline at the same unit."""
    sources = InputFolder(spark, data_dir)
    return find_repeats(sources["issue"], sources["contains_pu"])
