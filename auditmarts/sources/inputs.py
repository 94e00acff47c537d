"""The raw input tables and their declared schemas."""

from collections.abc import Iterable, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditmarts.sources.storage import Location

# The tables of the operational audit database.
SOURCE_TABLES = (
    "auditing",
    "auditor",
    "audit_universe",
    "contains_pu",
    "guideline",
    "issue",
    "suggestion",
    "wal_state_log",
)

SCHEMAS = {
    "auditing": """
        id bigint, a_number string, title string, status string, audit_type string,
        leading_auditor_id bigint, start_date string, planned_days int, confidential decimal(2,1),
        procedure_codes array<string>""",
    "auditor": """
        id bigint, firstname string, lastname string, email string, active int, corporate int,
        granted_paths array<string>""",
    "audit_universe": """
        id bigint, parent_id bigint, cc_sort_order string, entity_name string, au_type string, active int,
        city string, postal_code string, country string, country_code string, risk_score double,
        last_review string, suggested_next_au string""",
    "contains_pu": "auditing_id bigint, planning_unit_id bigint",
    "guideline": """
        id bigint, parent_id bigint, ordinal int, title string, code string, instructions string,
        valid_date string""",
    "issue": """
        id bigint, auditing_id bigint, guideline_id bigint, severity string, finding_title string,
        closed int, exposure decimal(14,2), likelihood double, found_date string, attachment binary,
        internal_note string, metatime timestamp_ntz""",
    "suggestion": """
        id bigint, issue_id bigint, responsible_id bigint, action_description string, priority int,
        accepted string, budget decimal(14,2), due_date string, closed_when string,
        metatime timestamp_ntz""",
    "wal_state_log": """
        id bigint, auditing_id bigint, auditor_id bigint, from_status string, to_status string,
        metatime timestamp_ntz, change_date date, change_comment string""",
    "task_history": """
        name string, run_state string, scheduled_time timestamp, query_start_time timestamp,
        completed_time timestamp, error_message string""",
    "account_listing": """
        name string, created_on timestamp, login_name string, display_name string, first_name string,
        last_name string, email string, mins_to_unlock string, days_to_expiry string, comment string,
        disabled string, must_change_password string, account_lock string, default_warehouse string,
        default_namespace string, default_role string, default_secondary_roles string,
        ext_authn_enabled string, ext_authn_uid string, mins_to_bypass_mfa string, owner string,
        last_success_login timestamp, expires_at_time timestamp, locked_until_time timestamp,
        has_password string, has_rsa_public_key string, account_type string, has_mfa string""",
    "catalog_columns": """
        side string, table_schema string, table_name string, table_type string, column_name string,
        data_type string, ordinal_position int""",
    "staged_records": "file_path string, record_no bigint, landed_at timestamp, content string",
}

# A folder may also contain a snapshot of a source table from a later load.
LATER_SUFFIX = "_later"
SCHEMAS |= {
    name + LATER_SUFFIX: SCHEMAS[name]
    for name in ("auditor", "audit_universe", "contains_pu", "issue")
}


class TableProvider(Protocol):
    """Any object that maps table names to DataFrames: a folder, a database, a layer or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class InputFolder:
    """A folder that stores each input table as ``<name>.parquet``, either a file or a folder of files.

    Reports read with the declared schemas. Jobs that must detect schema drift pass
    ``declared=False`` to infer the schemas from the files.
    """

    def __init__(self, spark: SparkSession, path: str, declared: bool = True):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.declared = declared

    def __contains__(self, name: str) -> bool:
        return Location(self.spark, f"{self.path}/{name}.parquet").exists()

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name.removesuffix(LATER_SUFFIX)])
            if self.declared
            else self.spark.read
        )
        return reader.parquet(f"{self.path}/{name}.parquet")


class LaterState:
    """A folder's tables as of its later load: reads ``<name>_later`` if it exists, otherwise ``<name>``."""

    def __init__(self, folder: InputFolder):
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.folder[
            name + LATER_SUFFIX if name + LATER_SUFFIX in self.folder else name
        ]


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
