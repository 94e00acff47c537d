"""Aggregate findings and audits across the organisation without double-counting multi-unit audits."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.functions.dates import parse_date_text
from auditmarts.functions.flags import is_set
from auditmarts.functions.paths import classify_division
from auditmarts.operators.joins import lookup_join
from auditmarts.plans.organisation import map_audits_to_divisions, resolve_entity_chains
from auditmarts.settings import REPORTING_DAY
from auditmarts.sources.inputs import InputFolder, TableProvider

AUDIT_MEASURES = ("audits", "findings", "open_findings")


def compute_audit_measures(auditing: DataFrame, issue: DataFrame) -> DataFrame:
    """Return one row per audit with ``AUDIT_MEASURES``, which are additive across distinct audits."""
    finding_counts = issue.groupBy("auditing_id").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_if(~is_set(F.col("closed"))).alias("open_findings"),
    )
    audits = auditing.select(
        F.col("id").alias("auditing_id"), F.lit(1).cast("long").alias("audits")
    )
    return audits.join(finding_counts, "auditing_id", "left").fillna(0, AUDIT_MEASURES)


def summed_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in AUDIT_MEASURES]


def roll_up_findings(sources: TableProvider) -> DataFrame:
    """Count the distinct audits and their findings at or below each node of the organisation tree."""
    nodes = resolve_entity_chains(sources["audit_universe"]).where(
        F.col("chain").isNotNull()
    )
    measures = compute_audit_measures(sources["auditing"], sources["issue"])
    unit_audits = lookup_join(
        sources["contains_pu"].distinct(), measures, "auditing_id", "inner"
    )
    ancestors = nodes.select(
        F.col("id").alias("planning_unit_id"), F.col("chain.id").alias("ancestor_ids")
    )
    totals = (
        lookup_join(unit_audits, ancestors, "planning_unit_id", "inner")
        .select(F.explode("ancestor_ids").alias("id"), "auditing_id", *AUDIT_MEASURES)
        .distinct()
        .groupBy("id")
        .agg(*summed_measures())
    )
    return (
        nodes.select("id", "entity_name")
        .join(totals, "id", "left")
        .fillna(0, AUDIT_MEASURES)
    )


def measure_coverage(sources: TableProvider, day: date = REPORTING_DAY) -> DataFrame:
    """Return each active entity's last audit start date and whether its suggested next audit is overdue."""
    started_audits = (
        sources["auditing"]
        .where(~F.col("status").eqNullSafe("cancelled"))
        .select(
            F.col("id").alias("auditing_id"),
            parse_date_text(F.col("start_date")).alias("start"),
        )
        .where(F.col("start") <= F.lit(day))
    )
    audit_history = (
        lookup_join(
            sources["contains_pu"].distinct(), started_audits, "auditing_id", "inner"
        )
        .groupBy(F.col("planning_unit_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("audits"), F.max("start").alias("last_start"))
    )
    last_start = F.col("last_start")
    next_due = parse_date_text(F.col("suggested_next_au"))
    is_overdue = (next_due < F.lit(day)) & (
        last_start.isNull() | (last_start < next_due)
    )
    active_entities = sources["audit_universe"].where(is_set(F.col("active")))
    return active_entities.join(audit_history, "id", "left").select(
        "id",
        classify_division(F.col("cc_sort_order")).alias("division"),
        F.coalesce("audits", F.lit(0)).alias("audits"),
        last_start,
        next_due.alias("next_due"),
        F.coalesce(is_overdue, F.lit(False)).alias("overdue"),
    )


def cube_findings(issue: DataFrame, bridge: DataFrame) -> DataFrame:
    """Aggregate findings and exposure over every grouping set of division, severity and year.

    A finding can belong to several divisions, so summing across them would double-count it. Instead, each
    audit is also assigned to a null division representing the total, which avoids a distinct count.
    """
    audit_totals = issue.groupBy(
        "auditing_id",
        "severity",
        F.year(parse_date_text(F.col("found_date"))).alias("found_year"),
    ).agg(F.count(F.lit(1)).alias("findings"), F.sum("exposure").alias("exposure"))
    # There are only a dozen division labels, so the collected array stays small for any audit.
    divisions_with_total = F.array_append(
        F.collect_set("division"), F.lit(None).cast("string")
    )
    audit_divisions = bridge.groupBy("auditing_id").agg(
        divisions_with_total.alias("divisions")
    )

    aggregations = [
        F.sum("findings").alias("findings"),
        F.sum("exposure").cast("decimal(24,2)").alias("exposure"),
    ]
    base_totals = (
        lookup_join(audit_totals, audit_divisions, "auditing_id", "inner")
        .withColumn("division", F.explode("divisions"))
        .groupBy("division", "severity", "found_year")
        .agg(*aggregations)
    )
    grouping_sets = [
        ["division", *dims]
        for dims in ([], ["severity"], ["found_year"], ["severity", "found_year"])
    ]
    cube = base_totals.groupingSets(
        grouping_sets, "division", "severity", "found_year"
    ).agg(F.grouping_id().alias("left_out"), *aggregations)
    grouping_id = F.col("left_out").cast("int") + F.when(
        F.col("division").isNull(), 4
    ).otherwise(0)
    return cube.select(
        grouping_id.alias("rolled_up"),
        "division",
        "severity",
        "found_year",
        "findings",
        "exposure",
    )


def entity_finding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up audit and finding counts through the organisation tree."""
    return roll_up_findings(InputFolder(spark, data_dir))


def audit_coverage(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Return each entity's last audit and whether the next one is overdue, for audit planning."""
    return measure_coverage(InputFolder(spark, data_dir), day)


def findings_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals of findings by division, severity and year, with all subtotals."""
    sources = InputFolder(spark, data_dir)
    return cube_findings(sources["issue"], map_audits_to_divisions(sources))
