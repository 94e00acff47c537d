"""Small jobs that publish data downstream: a JSON export, a shared work item table and SQL-defined reports."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.sources import sinks
from auditmarts.sources.inputs import SOURCE_TABLES, InputFolder
from auditmarts.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPORTED_FINDING_COLUMNS = (
    "id",
    "auditing_id",
    "severity",
    "finding_title",
    "exposure",
    "likelihood",
    "found_date",
    "metatime",
)

WORK_ITEM_SCHEMA = (
    "kind string, id bigint, auditing_id bigint, issue_id bigint, description string"
)

WORKLOAD_BY_AUDIT_TYPE_SQL = """
    SELECT audit_type, count(*) AS audits, sum(planned_days) AS planned_days
    FROM auditing
    WHERE status = :status
    GROUP BY audit_type"""


def json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export findings as JSON Lines with explicit nulls, then read back and return the export."""
    export = Warehouse(spark, output_dir).export("issue_json", "json")
    exported_count = export.replace(
        InputFolder(spark, data_dir)["issue"].select(*EXPORTED_FINDING_COLUMNS)
    )
    log.info("exported %d findings to %s", exported_count, export.path)
    return export.read()


def append_named_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate the work item table, append findings followed by actions, and return the table."""
    sources = InputFolder(spark, data_dir)
    table = (
        Warehouse(spark, output_dir).mart.table("work_items").clear(WORK_ITEM_SCHEMA)
    )
    findings_df = sources["issue"].select(
        F.lit("finding"), "id", "auditing_id", "finding_title"
    )
    sinks.append_rows(findings_df, table, ["kind", "id", "auditing_id", "description"])
    actions_df = sources["suggestion"].select(
        "action_description", "issue_id", "id", F.lit("action")
    )
    sinks.append_rows(actions_df, table, ["DESCRIPTION", "ISSUE_ID", "ID", "KIND"])
    return table.read()


def refresh_from_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: str = WORKLOAD_BY_AUDIT_TYPE_SQL,
    runs: Sequence[Mapping] = ({"status": "closed"}, {"status": "open"}),
    target: str = "workload_by_audit_type",
) -> DataFrame:
    """Rebuild a mart table from a SQL query on the source tables, once per parameter set, and return it."""
    sources = InputFolder(spark, data_dir)
    table = Warehouse(spark, output_dir).mart.table(target)
    views = {name: sources[name] for name in SOURCE_TABLES if name in sources}
    for parameters in runs:
        sinks.refresh_from_sql(spark, query, table, parameters, views)
    return table.read()
