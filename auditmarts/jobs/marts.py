"""Hourly full refreshes of the reporting marts.

All tables in a mart are staged before any is published, so a failed write or data quality check leaves the whole
mart unchanged.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from auditmarts.jobs.outcome import Outcome, conclude
from auditmarts.operators.checks import evaluate, get_failed_check_names, max_group_size
from auditmarts.plans import actions, assurance, manual, organisation, timing
from auditmarts.plans.consistency import entity_key_verdict
from auditmarts.plans.security import visible_entities
from auditmarts.session import run_concurrently
from auditmarts.settings import REPORTING_DAY
from auditmarts.sources.inputs import InputFolder, TableProvider
from auditmarts.sources.published import Draft
from auditmarts.sources.storage import materialize
from auditmarts.sources.warehouse import Warehouse, publish_all

log = logging.getLogger(__name__)


def refresh_assurance_mart(
    sources: TableProvider, dimensions: TableProvider, warehouse: Warehouse
) -> Outcome:
    """Overwrite the assurance fact table and its three slicers, then check for duplicate audits."""
    tree = dimensions["manual_tree"]
    procedures = dimensions["manual_procedures"]
    published = warehouse.mart.replace(
        {
            "assurance_fact": assurance.assurance_core_fact(
                sources, tree, dimensions["auditing_to_division"]
            ),
            "manual_slicer": manual.slice_by_manual(tree),
            "chapter_slicer": manual.slice_by_chapter(procedures),
            "procedure_slicer": manual.slice_by_procedure(procedures),
        }
    )
    audits = assurance.attach_lead(sources["auditing"], sources["auditor"])
    max_audits_per_key = (
        max_group_size(audits, assurance.LEAD_KEY).first().max_row_count
    )
    log.info("at most %s audits share a number and a lead", max_audits_per_key)
    return Outcome(
        published, figures={"max_audits_per_number_and_lead": max_audits_per_key}
    )


def refresh_timing_mart(
    sources: TableProvider,
    dimensions: TableProvider,
    warehouse: Warehouse,
    day: date = REPORTING_DAY,
    gate_transitions: bool = False,
) -> Outcome:
    """Overwrite the four status-timing tables if the entity keys are unique.

    Duplicate transitions (those derived from multiple log rows) are counted and reported. With ``gate_transitions``
    they also block publishing. If a check fails, the summary is written to the control table
    ``refused_status_aggregation`` instead.
    """
    master_list = dimensions["entity_master_list"]
    skewed_audits = timing.find_skewed_audits(sources["wal_state_log"])
    observation = Observation()

    def stage_input() -> dict[str, Draft]:
        transitions = timing.count_transitions(
            sources, dimensions["auditing_to_division"], master_list, skewed_audits
        )
        observed_df = transitions.observe(
            observation,
            F.count_if(F.col("row_count") > 1).alias("repeated_transitions"),
        )
        return warehouse.mart.stage(
            {"status_timing_input": observed_df.drop("row_count")}
        )

    def stage_fact() -> dict[str, Draft]:
        intervals = timing.build_audit_intervals(sources, day, skewed_audits).select(
            *timing.FACT_COLUMNS
        )
        staged_fact = warehouse.mart.stage({"status_timing_fact": intervals})
        fact = staged_fact["status_timing_fact"].read()
        return staged_fact | warehouse.mart.stage(
            {
                "status_aggregation": timing.summarise_statuses(fact),
                "status_moving_average": timing.compute_moving_average(fact),
            }
        )

    steps = {
        "input": stage_input,
        "fact": stage_fact,
        "verdicts": lambda: evaluate([entity_key_verdict(master_list)]),
    }
    results = run_concurrently(warehouse.spark, steps)
    staged = results["input"] | results["fact"]
    failed_checks = get_failed_check_names(results["verdicts"])
    metrics = observation.get
    if duplicate_count := metrics["repeated_transitions"]:
        log.warning("%d transitions come from more than one log row", duplicate_count)
        failed_checks += ("transition",) if gate_transitions else ()
    if failed_checks:
        warehouse.control.table("refused_status_aggregation").replace(
            staged["status_aggregation"].read()
        )
        for staged_table in staged.values():
            staged_table.discard()
        return Outcome({}, failed_checks, metrics)
    return Outcome(publish_all(staged), figures=metrics)


def refresh_audit_status_mart(
    sources: TableProvider, warehouse: Warehouse, day: date = REPORTING_DAY
) -> Outcome:
    """Overwrite the audit-status input table and the fact and due-date tables derived from it."""
    staged = warehouse.mart.stage(
        {"audit_status_input": actions.list_findings_and_actions(sources)}
    )
    status_input = staged["audit_status_input"].read()
    staged |= warehouse.mart.stage(
        {
            "audit_status_fact": actions.audit_status_core_fact(status_input, day),
            "action_due_dates": actions.due_date_table(status_input, day),
        }
    )
    return Outcome(publish_all(staged))


def assurance_mart_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the assurance mart and return procedures and findings per audit, division and chapter."""
    sources = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    outline = manual.resolve_outline(sources["guideline"])
    dimensions = {
        "manual_tree": manual.list_manual_nodes(outline),
        "manual_procedures": manual.list_procedures(outline),
        "auditing_to_division": organisation.link_audits_to_divisions(sources),
    }
    refresh_assurance_mart(sources, dimensions, warehouse)
    return warehouse.mart["assurance_fact"]


def status_timing_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = REPORTING_DAY,
    gate_transitions: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the status-timing mart and return its per-status summary with the results of both checks."""
    sources = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    dimensions = {
        "entity_master_list": organisation.list_active_entities(
            sources["audit_universe"]
        ),
        "auditing_to_division": materialize(
            organisation.link_audits_to_divisions(sources), "bridge"
        ),
    }
    outcome = refresh_timing_mart(sources, dimensions, warehouse, day, gate_transitions)
    failed_checks = outcome.failed
    duplicate_count = F.lit(outcome.figures["repeated_transitions"]).cast("long")
    conclude("status_timing_refresh", failed_checks, strict)
    summary = (
        warehouse.control["refused_status_aggregation"]
        if failed_checks
        else warehouse.mart["status_aggregation"]
    )
    check_columns = {
        "published": F.lit(not failed_checks),
        "repeated_transitions": duplicate_count,
        "transitions_passed": duplicate_count == 0,
    }
    return summary.withColumns(check_columns)


def audit_status_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = REPORTING_DAY,
) -> DataFrame:
    """Rebuild the audit-status mart and return findings and open, closed and overdue actions per audit."""
    warehouse = Warehouse(spark, output_dir)
    refresh_audit_status_mart(InputFolder(spark, data_dir), warehouse, day)
    return warehouse.mart["audit_status_fact"]


def findings_by_manual_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the report of findings per manual chapter and severity."""
    issue = InputFolder(spark, data_dir)["issue"]
    table = Warehouse(spark, output_dir).mart.table("findings_by_manual_category")
    table.replace(
        assurance.count_findings_by_chapter(issue, manual.manual_tree(spark, data_dir))
    )
    return table.read()


def security_tree_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the row-level security table, which maps each user to the entities they can access."""
    sources = InputFolder(spark, data_dir)
    table = Warehouse(spark, output_dir).mart.table("security_tree_map")
    table.replace(visible_entities(sources["auditor"], sources["audit_universe"]))
    return table.read()
