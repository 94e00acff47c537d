"""Parse landing-zone files: a CSV feed of financial controlling figures and hourly JSON contact extracts.

Functions take *staged* rows, one per top-level record of a file: ``file_path``, ``record_no``,
``landed_at`` and the raw ``content``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditmarts.functions import records
from auditmarts.functions.columns import pushdown_barrier
from auditmarts.functions.text import is_full_match
from auditmarts.operators.conform import clean_text
from auditmarts.operators.versions import diff_snapshots
from auditmarts.sources.csv_files import parse_csv_records
from auditmarts.sources.inputs import InputFolder

# Input file pattern for each load, matched against the full path.
LOAD_PATTERNS = {
    "feed": r"feed\.csv.*",
    "auditee": r"extract/[^/]+/auditee\.json.*",
    "auditee_group": r"extract/[^/]+/auditee_group\.json.*",
}
COMPLETION_MARKER = r"extract/[^/]+/complete"

FEED_SCHEMA = (
    StructType()
    .add("unit_path", "string")
    .add("period", "date")
    .add("measure", "string")
    .add("amount", "decimal(14,2)")
    .add("remark", "string")
)
FEED_COLUMNS = tuple(FEED_SCHEMA.names)

CONTACT_SCHEMA = (
    StructType()
    .add("id", "long")
    .add("full_name", "string")
    .add("active", "boolean")
    .add("valid_date", "string")
    .add("change_comment", "string")
)


def match_files(staged_df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return each file's record count, content size and first matching load, if any."""
    files_df = staged_df.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.octet_length("content")).alias("content_bytes"),
    )
    load_matches = [
        F.when(is_full_match(F.col("file_path"), pattern), name)
        for name, pattern in patterns.items()
    ]
    load_name = F.coalesce(*load_matches, F.lit(None).cast("string"))
    return files_df.select(
        "file_path", load_name.alias("load_name"), "records", "content_bytes"
    )


def parse_feed(staged_df: DataFrame) -> DataFrame:
    """Parse staged feed rows, adding ``FEED_COLUMNS`` and a rejection ``reason`` (null for valid records)."""
    feed_df = staged_df.where(is_full_match(F.col("file_path"), LOAD_PATTERNS["feed"]))
    return parse_csv_records(feed_df, FEED_SCHEMA).select(
        *staged_df.columns, "fields.*", "reason"
    )


def filter_accepted_records(parsed_df: DataFrame, *lineage_cols: str) -> DataFrame:
    return parsed_df.where(F.col("reason").isNull()).select(
        *FEED_COLUMNS, *lineage_cols
    )


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("reason").isNotNull()).select(
        "file_path", "record_no", "reason", "content"
    )


def compute_control_totals(accepted_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the loaded and rejected record counts and the total loaded amount for each file."""
    combined_df = accepted_df.select("file_path", "amount").unionByName(
        rejected_df.select("file_path", "reason"), allowMissingColumns=True
    )
    return combined_df.groupBy("file_path").agg(
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count("reason").alias("rejected"),
        F.sum("amount").alias("amount_total"),
    )


def select_extract_files(
    staged_df: DataFrame, pattern: str = LOAD_PATTERNS["auditee"]
) -> DataFrame:
    """Filter staged rows to extract files matching ``pattern`` and add their ``snapshot`` name."""
    snapshot = F.split_part("file_path", F.lit("/"), F.lit(2))
    return staged_df.where(is_full_match(F.col("file_path"), pattern)).withColumn(
        "snapshot", snapshot
    )


def list_completed_snapshots(staged_df: DataFrame) -> list[str]:
    """Return the sorted names of snapshots with a completion marker, collecting only one row per hourly run."""
    markers_df = (
        select_extract_files(staged_df, COMPLETION_MARKER).select("snapshot").distinct()
    )
    return sorted(name for (name,) in markers_df.collect())


def parse_contacts(files_df: DataFrame) -> DataFrame:
    """Parse extract files into cleaned contacts with their snapshot. Malformed files produce no rows."""
    contacts = F.inline(records.extract_json_records(F.col("document"), CONTACT_SCHEMA))
    return clean_text(_with_document(files_df).select("snapshot", contacts))


def find_unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the extract files that do not contain a complete JSON array of contacts."""
    malformed_df = _with_document(files_df).where(
        ~records.is_valid_json_document(F.col("document"), CONTACT_SCHEMA)
    )
    return malformed_df.select("file_path", "record_no", "snapshot", "content")


def parse_contacts_with_id(staged_df: DataFrame, snapshots: list[str]) -> DataFrame:
    """Return contacts with a non-null id, parsing only the files in the given snapshots."""
    files_df = select_extract_files(staged_df).where(F.col("snapshot").isin(snapshots))
    return parse_contacts(files_df).where(F.col("id").isNotNull())


def _with_document(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        "*",
        pushdown_barrier(
            records.parse_json_document(F.col("content"), CONTACT_SCHEMA).alias(
                "document"
            )
        ),
    )


def file_pattern_scan(
    spark: SparkSession, data_dir: str, patterns: Mapping[str, str] = LOAD_PATTERNS
) -> DataFrame:
    """Report how much data each load would read from each file, and which files match no load."""
    return match_files(InputFolder(spark, data_dir)["staged_records"], patterns)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts inserted, updated and deleted between consecutive full snapshots."""
    staged_df = InputFolder(spark, data_dir)["staged_records"]
    snapshots = list_completed_snapshots(staged_df)
    return diff_snapshots(parse_contacts_with_id(staged_df, snapshots), snapshots, "id")
