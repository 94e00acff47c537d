"""Convert hourly JSON extracts to Parquet and maintain the SCD Type 2 history that full reloads would lose."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditmarts.jobs.outcome import Outcome
from auditmarts.operators.versions import extend_history, rewind_history
from auditmarts.plans import landing
from auditmarts.sources.inputs import InputFolder
from auditmarts.sources.published import Table
from auditmarts.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HISTORY_SCHEMA = (
    StructType(list(landing.CONTACT_SCHEMA))
    .add("valid_from", "string")
    .add("valid_to", "string")
)
_CURRENT_SEGMENT = 0


def convert_extracts(staged_df: DataFrame, warehouse: Warehouse) -> Outcome:
    """Overwrite the ``auditee`` Parquet export with all readable extracts and quarantine unreadable files."""
    files_df = landing.select_extract_files(staged_df)
    unreadable_count = warehouse.control.table("unreadable_extracts").replace(
        landing.find_unreadable_files(files_df)
    )
    exported_count = warehouse.export("auditee").replace(
        landing.parse_contacts(files_df)
    )
    log.info(
        "exported %d contacts and set %d files aside", exported_count, unreadable_count
    )
    return Outcome({"auditee": exported_count, "unreadable_extracts": unreadable_count})


def merge_snapshots(
    staged_df: DataFrame, snapshots: Sequence[str], history: Table
) -> None:
    """Merge the given snapshots into the history table, skipping any that were already merged.

    Only current row versions are read and rewritten; closed versions are left untouched. A late-arriving
    snapshot rolls the history back to that point and replays all subsequent snapshots, so those
    must still be staged.
    """
    version = history.create(HISTORY_SCHEMA).version()
    merged_ids = version.notes.get("snapshots", [])
    new_ids = set(snapshots) - set(merged_ids)
    if not new_ids:
        return
    all_ids = sorted(new_ids.union(merged_ids))
    pending_ids = all_ids[all_ids.index(min(new_ids)) :]
    if len(pending_ids) == len(new_ids):
        replaced_segments = [str(_CURRENT_SEGMENT)]
        base_df = history.read(replaced_segments)
    else:
        if missing_ids := set(pending_ids) - set(
            landing.list_completed_snapshots(staged_df)
        ):
            raise LookupError(
                f"{min(new_ids)} came late, and {', '.join(sorted(missing_ids))} can't be merged again"
            )
        replaced_segments = None
        base_df = rewind_history(history.read(), pending_ids[0])

    is_current = F.col("valid_to").isNull()
    updated_df = extend_history(
        base_df.where(is_current),
        landing.parse_contacts_with_id(staged_df, pending_ids),
        pending_ids,
    )
    segment = F.when(is_current, _CURRENT_SEGMENT).otherwise(version.number)
    history.stage(updated_df.unionByName(base_df.where(~is_current)), segment).publish(
        replaced_segments, {"snapshots": all_ids}
    )


def json_extract_to_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert staged JSON extracts to cleaned Parquet and return the result."""
    warehouse = Warehouse(spark, output_dir)
    convert_extracts(InputFolder(spark, data_dir)["staged_records"], warehouse)
    return warehouse.export("auditee").read()


def snapshot_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the contact history table through the latest completed extract and return it.

    Any backlog is backfilled in one merge, then the latest extract is merged as in a regular hourly run.
    """
    staged_df = InputFolder(spark, data_dir)["staged_records"]
    history = Warehouse(spark, output_dir).dimension.table("auditee_history")
    completed_snapshots = landing.list_completed_snapshots(staged_df)
    merge_snapshots(staged_df, completed_snapshots[:-1], history)
    merge_snapshots(staged_df, completed_snapshots[-1:], history)
    return history.read()
