"""Tests that each streaming job produces the same result as its batch counterpart across restarts and replays."""

import json
import random
import shutil
from collections import Counter
from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from auditmarts.definitions import load_sql_definition
from auditmarts.plans.organisation import auditing_to_division
from auditmarts.settings import REPORTING_DAY
from auditmarts.sources.inputs import literal_rows
from auditmarts.sources.published import Draft
from auditmarts.sources.warehouse import Warehouse
from auditmarts.streaming import freshness, landing, status
from auditmarts.streaming.runner import read_stream
from tests.support import (
    arrow_table,
    assert_matches_sql,
    sort_rows,
    read_records,
    records,
    rows_of,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes one file per batch of rows and runs a job until all input is processed."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run(job, table_name, *batches):
        for rows in batches:
            pq.write_table(
                arrow_table(table_name, rows),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )
        job(
            read_stream(spark, landing_dir, table_name, max_files=1), warehouse
        ).awaitTermination()

    return run


@pytest.fixture
def replay(deliver, awkward_dir, monkeypatch):
    """Return a function that streams a table in random order, injecting a crash right after a batch is published."""
    original_publish = Draft.publish

    def publish_then_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("crashed on purpose")

    def run(job, table_name):
        rows = read_records(awkward_dir, table_name)
        random.Random(3).shuffle(rows)
        deliver(job, table_name, rows[0::4])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed on purpose"
        ):
            patch.setattr(Draft, "publish", publish_then_crash)
            deliver(job, table_name, rows[1::4] + rows[2::4])
        deliver(job, table_name, rows[3::4], [])
        return rows

    return run


def test_current_status(replay, warehouse):
    state_log = replay(status.track_current_status, "wal_state_log")
    changes = sort_rows(
        (r["auditing_id"], r["change_date"], r["metatime"], r["id"], r["to_status"])
        for r in state_log
    )
    counts = Counter(change[0] for change in changes)
    latest_by_audit = {
        audit_id: (audit_id, id_, to_status, day, counts[audit_id])
        for audit_id, day, _, id_, to_status in changes
        if audit_id is not None
    }
    assert rows_of(warehouse.mart["current_status"]) == list(latest_by_audit.values())


def test_division_transitions(spark, replay, warehouse, awkward_dir):
    warehouse.dimension.table("auditing_to_division").replace(
        auditing_to_division(spark, awkward_dir)
    )
    state_log = replay(status.count_division_transitions, "wal_state_log")
    divisions = set(
        rows_of(warehouse.dimension["auditing_to_division"], "auditing_id", "division")
    )
    distinct_changes = {
        (
            r["auditing_id"],
            r["change_date"],
            r["to_status"],
            r["from_status"],
            r["metatime"],
        )
        for r in state_log
    }
    expected = Counter(
        (division, day - timedelta(day.weekday()), to_status)
        for audit_id, day, to_status, *_ in distinct_changes
        for bridge_audit_id, division in divisions
        if day and bridge_audit_id == audit_id
    )
    assert rows_of(warehouse.mart["division_transitions"]) == sort_rows(
        (*key, n) for key, n in expected.items()
    )


def test_running_stream_recomputes_interval_split_by_late_change(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    query = status.track_status_durations(
        read_stream(spark, landing_dir, "wal_state_log"), warehouse, "100 milliseconds"
    )

    def ingest_changes(file_name, *changes):
        rows = records(
            "auditing_id, to_status, change_date",
            *[(1, to_status, date(2024, 1, day)) for to_status, day in changes],
        )
        pq.write_table(arrow_table("wal_state_log", rows), tmp_path / file_name)
        (tmp_path / file_name).rename(landing_dir / file_name)
        # The first call may return based on a directory listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
        return rows_of(warehouse.mart["status_durations"], "status", "total_days")

    try:
        assert ingest_changes("first.parquet", ("Draft", 1), ("Final", 11)) == [
            ("Draft", 10)
        ]
        assert ingest_changes("late.parquet", ("Review", 4), ("Draft", 1)) == [
            ("Draft", 3),
            ("Review", 7),
        ]
    finally:
        query.stop()


def test_task_freshness(replay, warehouse, awkward_dir):
    replay(partial(freshness.track_task_freshness, day=REPORTING_DAY), "task_history")
    assert_matches_sql(
        warehouse.control["live_task_freshness"],
        load_sql_definition("task_verdicts"),
        awkward_dir,
    )


def test_monitored_tasks_are_stale_before_any_run_arrives(deliver, warehouse):
    deliver(partial(freshness.track_task_freshness, watched=["A"]), "task_history")
    assert rows_of(warehouse.control["live_task_freshness"]) == [
        ("A", True, None, None, False)
    ]


def test_feed_ingest(replay, warehouse, awkward_dir):
    replay(landing.ingest_feed, "staged_records")
    loaded_df = warehouse.replica["live_feed"].drop("file_path", "record_no")
    assert_matches_sql(loaded_df, load_sql_definition("csv_feed_load"), awkward_dir)
    assert_matches_sql(
        warehouse.control["live_feed_rejects"],
        load_sql_definition("csv_feed_rejects"),
        awkward_dir,
    )
    assert [
        loaded + rejected
        for loaded, rejected in rows_of(
            landing.ingested_totals(warehouse), "loaded", "rejected"
        )
    ] == [120] * 4


def test_snapshot_refresh(replay, warehouse, awkward_dir):
    replay(landing.publish_newest_snapshot, "staged_records")
    expected_sql = f"SELECT * FROM ({load_sql_definition('json_extract_to_parquet')}) WHERE snapshot = 'T7'"
    assert_matches_sql(warehouse.replica["auditee"], expected_sql, awkward_dir)


def test_only_latest_complete_snapshot_is_published(deliver, warehouse):
    def ingest_files(*files):
        rows = [
            (f"extract/{path}", 1, json.dumps([{"id": contact_id}]))
            for path, contact_id in files
        ]
        deliver(
            landing.publish_newest_snapshot,
            "staged_records",
            records("file_path, record_no, content", *rows),
        )
        return rows_of(warehouse.replica["auditee"], "snapshot", "id")

    assert ingest_files(("T2/auditee.json", 1)) == []
    assert ingest_files(("T2/complete", None), ("T3/auditee.json", 2)) == [("T2", 1)]
    assert ingest_files(("T1/auditee.json", 3), ("T1/complete", None)) == [("T2", 1)]
    assert ingest_files(("T2/auditee.json.1", 4)) == [("T2", 1), ("T2", 4)]
    assert ingest_files(("T3/complete", None)) == [("T3", 2)]
    assert ingest_files(("T4/complete", None)) == []
    assert warehouse.staging["extract_inbox"].count() == 0


def test_early_arriving_change_is_counted_after_audit_is_added_to_bridge(
    spark, deliver, warehouse
):
    bridge_table = warehouse.dimension.table("auditing_to_division")
    monday = date(2024, 1, 1)
    change = records("id, auditing_id, to_status, change_date", (1, 7, "Draft", monday))
    for bridge_rows, expected in (
        ([], []),
        *[([(7, "CORP")], [("CORP", monday, "Draft", 1)])] * 2,
    ):
        bridge_table.replace(
            literal_rows(spark, bridge_rows, "auditing_id bigint, division string")
        )
        deliver(status.count_division_transitions, "wal_state_log", change)
        assert rows_of(warehouse.mart["division_transitions"]) == expected


def test_bridge_is_deduplicated_once_per_version(spark, warehouse):
    bridge_table = warehouse.dimension.table("auditing_to_division")
    for version, division in enumerate(["CORP", "GFPS"], start=1):
        bridge_table.replace(
            literal_rows(
                spark, [(7, division)] * 2, "auditing_id bigint, division string"
            )
        )
        for _ in range(2):
            assert rows_of(status.published_divisions(warehouse)) == [(7, division)]
        assert warehouse.control.table("audit_divisions").version().number == version


def test_new_checkpoint_with_existing_tables_raises(
    spark, deliver, warehouse, tmp_path
):
    deliver(
        landing.ingest_feed,
        "staged_records",
        records("file_path, record_no, content", ("feed.csv", 1, ",,,,")),
    )
    shutil.copytree(
        warehouse.root, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoints")
    )
    staged_df = read_stream(spark, tmp_path / "landing", "staged_records")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        landing.ingest_feed(
            staged_df, Warehouse(spark, tmp_path / "copy")
        ).awaitTermination()
