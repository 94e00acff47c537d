"""Ingest feed and extract files as they arrive, instead of polling for them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditmarts.functions.text import is_full_match
from auditmarts.plans import landing
from auditmarts.sources.published import Table
from auditmarts.sources.warehouse import Warehouse
from auditmarts.streaming import runner

log = logging.getLogger(__name__)


def ingest_feed(
    staged: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each feed record exactly once, to the replica ``live_feed`` or to ``live_feed_rejects``."""
    # Only rejected records need their raw text after parsing.
    parsed = landing.parse_feed(staged).withColumn(
        "content", F.when(F.col("reason").isNotNull(), F.col("content"))
    )

    def filter_accepted(df: DataFrame) -> DataFrame:
        return landing.filter_accepted_records(df, "file_path", "record_no")

    feed = warehouse.replica.table("live_feed").create(filter_accepted(parsed).schema)
    quarantine = warehouse.control.table("live_feed_rejects").create(
        landing.rejected_records(parsed).schema
    )

    def append_batch(batch_df: DataFrame, batch_id: runner.BatchId) -> None:
        runner.append_once(quarantine, landing.rejected_records(batch_df), batch_id)
        runner.append_once(feed, filter_accepted(batch_df), batch_id)

    return runner.start(
        "feed_ingest", parsed, "append", append_batch, warehouse, interval
    )


def ingested_totals(warehouse: Warehouse) -> DataFrame:
    """Return per-file control totals for all records loaded or rejected by ``ingest_feed``."""
    return landing.compute_control_totals(
        warehouse.replica["live_feed"], warehouse.control["live_feed_rejects"]
    )


def publish_newest_snapshot(
    staged: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Refresh the replica ``auditee`` with the contacts from the latest complete snapshot.

    Micro-batches do not align with snapshots, so raw files are buffered in the staging table ``extract_inbox``
    until their completion marker arrives. A file that arrives after its marker causes the snapshot to be
    republished. Older snapshots are ignored and pruned from the inbox.
    """
    is_marker = is_full_match(F.col("file_path"), landing.COMPLETION_MARKER)
    extract_files = landing.select_extract_files(
        staged, f"{landing.LOAD_PATTERNS['auditee']}|{landing.COMPLETION_MARKER}"
    )
    inbox = warehouse.staging.table("extract_inbox").create(extract_files.schema)
    replica = warehouse.replica.table("auditee").create(
        landing.parse_contacts(extract_files).schema
    )

    def refresh_snapshot(batch_df: DataFrame, batch_id: runner.BatchId) -> None:
        if not runner.is_new_batch(replica, batch_id):
            return
        # Map each snapshot in the batch to whether the batch contains its completion marker.
        snapshots = dict(
            batch_df.groupBy("snapshot").agg(F.bool_or(is_marker)).collect()
        )
        published = replica.version().notes.get("snapshot", "")
        latest = max(
            [
                published,
                *(name for name, is_complete in snapshots.items() if is_complete),
            ]
        )
        if any(name >= latest for name in snapshots) and runner.is_new_batch(
            inbox, batch_id
        ):
            _update_inbox(
                inbox,
                batch_df.where(~is_marker & (F.col("snapshot") >= latest)),
                max(snapshots),
                latest,
                batch_id,
            )
        if latest in snapshots:
            contacts = landing.parse_contacts(
                inbox.read().where(F.col("snapshot") == latest)
            )
            row_count = replica.replace(
                contacts, {"snapshot": latest, **runner.batch_metadata(batch_id)}
            )
            log.info("published %d contacts of snapshot %s", row_count, latest)

    return runner.start(
        "snapshot_refresh",
        extract_files,
        "append",
        refresh_snapshot,
        warehouse,
        interval,
    )


def _update_inbox(
    inbox: Table,
    files: DataFrame,
    max_snapshot: str,
    oldest_retained: str,
    batch_id: runner.BatchId,
) -> None:
    """Append files to the inbox and drop segments that contain only outdated snapshots."""
    draft = inbox.stage(files)
    max_snapshots = draft.base.notes.get("last_snapshots", {}) | dict.fromkeys(
        draft.segments, max_snapshot
    )
    retained = {
        segment: snapshot
        for segment, snapshot in max_snapshots.items()
        if snapshot >= oldest_retained
    }
    draft.publish(
        max_snapshots.keys() - retained.keys(),
        {"last_snapshots": retained, **runner.batch_metadata(batch_id)},
    )
