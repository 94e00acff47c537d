"""Edge case tests for the reports, with hand-calculated expected results. All test data is synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from auditmarts.entry_points import discover_entry_points
from tests.support import sort_rows, records, rows_of, utc, write_tables


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs the named report on the given tables; all other tables are empty."""
    return lambda name, **tables: discover_entry_points()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_findings_cube_counts_finding_once_per_division_and_once_in_total(report):
    exposure = Decimal("10.00")
    cube_df = report(
        "findings_cube",
        auditing=records("id", (1,), (2,)),
        audit_universe=records(
            "id, cc_sort_order, active",
            (1, " 001", 1),
            (2, " 004", 1),
            (3, " 004. 001", 1),
        ),
        contains_pu=records(
            "auditing_id, planning_unit_id", (1, 1), (1, 2), (1, 2), (1, 3), (9, 1)
        ),
        issue=records(
            "id, auditing_id, severity, exposure, found_date",
            (1, 1, "high", exposure, "2024/03/05 10:00"),
            (2, 2, None, None, "2024/02/30"),
            (3, 9, "high", exposure, "2024/03/05"),
        ),
    )
    levels = [(0, "high", 2024), (1, "high", None), (2, None, 2024), (3, None, None)]
    expected = [
        (level, division, *dims, 1, exposure)
        for division in ("CORP", "GFPS")
        for level, *dims in levels
    ]
    expected += [(level, "no_division", None, None, 1, None) for level in (0, 1, 2, 3)]
    expected += [
        (4, None, "high", 2024, 1, exposure),
        (5, None, "high", None, 1, exposure),
        (6, None, None, 2024, 1, exposure),
    ]
    expected += [(level, None, None, None, 1, None) for level in (4, 5, 6)]
    assert rows_of(cube_df) == sort_rows(
        [*expected, (7, None, None, None, 2, exposure)]
    )


def test_status_census_forward_fills_latest_status_of_each_day(report):
    saved_at = datetime(2021, 1, 1, 9)
    state_log = records(
        "id, auditing_id, to_status, change_date, metatime",
        (1, 1, "Planned", date(2020, 12, 1), None),
        (2, 1, "Draft", date(2021, 1, 3), saved_at),
        (3, 1, "Hold", date(2021, 1, 3), None),
        (4, 2, "Draft", date(2021, 1, 2), saved_at),
        (5, 2, None, date(2021, 1, 2), saved_at),
        (6, 2, "Draft", date(2024, 6, 30), saved_at),
        (7, 2, "Final", date(2024, 7, 1), saved_at),
        (8, None, "Final", date(2021, 1, 1), saved_at),
        (9, 3, "Final", None, saved_at),
    )
    daily_counts = rows_of(report("daily_status_census", wal_state_log=state_log))
    first_days = [(1, "Planned"), (2, None), (2, "Planned"), (3, None), (3, "Draft")]
    assert daily_counts[:5] == [
        (date(2021, 1, day), status, 1) for day, status in first_days
    ]
    assert daily_counts[-2:] == [
        (date(2024, 6, 29), "Draft", 1),
        (date(2024, 6, 30), "Draft", 2),
    ]


def test_moving_average_uses_seven_day_window_and_weights_intervals_equally(report):
    intervals = [(1, 1, 3), (2, 2, 3), (2, 2, 3), (3, 3, 9), (4, 6, 10)]
    changes = [
        (audit_id, "Draft", date(2024, 1, start)) for audit_id, start, _ in intervals
    ]
    changes += [
        (audit_id, "Final", date(2024, 1, end)) for audit_id, _, end in intervals
    ]
    averages_df = report(
        "status_moving_average",
        wal_state_log=records("auditing_id, to_status, change_date", *changes),
    )
    assert rows_of(averages_df) == [
        ("Draft", date(2024, 1, 3), 2, 2, 1.5),
        ("Draft", date(2024, 1, 9), 1, 3, 3.0),
        ("Draft", date(2024, 1, 10), 1, 2, 5.0),
    ]


def test_task_outages_use_local_dates_through_reporting_day(report):
    history = records(
        "name, query_start_time",
        ("load", utc("2024-06-24 21:59")),
        *[("load", utc("2024-06-26 22:00"))] * 2,
        ("load", utc("2024-06-30 22:00")),
        ("LOAD", utc("2024-06-29 12:00")),
        ("LOAD", utc("2024-06-30 21:59")),
        ("never", None),
    )
    assert rows_of(report("task_outages", task_history=history)) == [
        ("load", date(2024, 6, 25), date(2024, 6, 26), 2, False),
        ("load", date(2024, 6, 28), date(2024, 6, 30), 3, True),
    ]


def test_snapshot_changes_compare_only_complete_snapshots_in_name_order(report):
    def contacts_json(*rows: tuple) -> str:
        return json.dumps(records("id, full_name, valid_date", *rows))

    files = {
        "extract/d/complete": "",
        "extract/c/auditee.json.1": contacts_json(
            *[(1, "Kim", "2024-03-05")] * 2, (2, "lee", None), (4, "Ola", None)
        ),
        "extract/c/complete": "",
        "extract/b/auditee.json.1": contacts_json((9, "Unfinished", None)),
        "extract/a/auditee.json.1": contacts_json(
            (1, "Kim", "2024/03/05"), (2, "Lee", None), (3, None, None)
        ),
        "extract/a/auditee.json.2": contacts_json((None, "Nobody", None)),
        "extract/a/complete": "",
    }
    staged_rows = [
        (path, 1, utc(f"2024-06-30 0{hour}:00"), text)
        for hour, (path, text) in enumerate(files.items())
    ]
    changes_df = report(
        "snapshot_changes",
        staged_records=records(
            "file_path, record_no, landed_at, content", *staged_rows
        ),
    )
    assert rows_of(changes_df) == [
        ("c", 2, "a", "updated"),
        ("c", 3, "a", "deleted"),
        ("c", 4, "a", "inserted"),
        *[("d", contact_id, "c", "deleted") for contact_id in (1, 2, 4)],
    ]


def test_account_change_problems_include_only_invalid_changes(report):
    problems_df = report(
        "account_change_problems",
        account_listing=records(
            "name, email, comment",
            ("LEFT", "left@example.com", "AUDIT_AUTO"),
            ("BY_HAND", "moved@example.com", "AUDIT_AUTO"),
            ("KIM", "kim@example.org", None),
        ),
        auditor=records(
            "id, email, active",
            (1, "kim@example.com", 1),
            (2, "@example.com", 1),
            (3, "new@example.com", 1),
        ),
    )
    assert rows_of(problems_df, "action", "problem", "email", "user_name") == [
        ("create", "collision", "kim@example.com", "KIM"),
        ("create", "no_name", "@example.com", None),
        ("drop", "renamed", "moved@example.com", "MOVED"),
    ]


def test_status_conflicts_use_only_latest_logged_change(report):
    changes = [
        (1, "Closed", 1),
        (1, "Followup", 2),
        (2, "Closed", 1),
        (3, "Cancelled", 1),
        (4, None, 1),
    ]
    state_log = [
        (audit_id, status, date(2024, 1, day)) for audit_id, status, day in changes
    ]
    conflicts_df = report(
        "audit_status_conflicts",
        auditing=records(
            "id, status",
            (1, "closed"),
            (2, "closed"),
            (3, None),
            (4, "open"),
            (5, "closed"),
        ),
        wal_state_log=records("auditing_id, to_status, change_date", *state_log),
    )
    assert rows_of(conflicts_df, "auditing_id", "audit_status", "implied_status") == [
        (1, "closed", "open"),
        (3, None, "cancelled"),
    ]


def test_idle_grants_report_first_matching_reason(report):
    idle_grants_df = report(
        "idle_grants",
        audit_universe=records(
            "id, cc_sort_order, active", (1, " 001. 002. 003", 1), (2, " 002", 0)
        ),
        auditor=records(
            "id, active, corporate, granted_paths",
            (1, 1, 0, [" 001", " 001. 002", " 001. 00", " 002"]),
            (2, 1, 1, [" 001", " 009"]),
            (3, 0, 0, [" 009"]),
            (4, 1, 0, [" 001. 002", " 001. 002"]),
        ),
    )
    assert rows_of(idle_grants_df, "user_id", "granted_path", "reason") == [
        (1, " 001. 00", "no_entity"),
        (1, " 001. 002", "covered"),
        (1, " 002", "no_entity"),
        (2, " 001", "corporate"),
        (2, " 009", "no_entity"),
    ]


def test_task_reliability_deduplicates_runs_and_reports_latest_error(report):
    def utc_at(time_of_day: str) -> datetime:
        return utc(f"2024-06-30 {time_of_day}")

    history = records(
        "name, run_state, scheduled_time, query_start_time, completed_time, error_message",
        *[
            (
                "load",
                "FAILED",
                utc_at("01:00"),
                utc_at("01:00:10"),
                utc_at("01:00:15"),
                "timeout",
            )
        ]
        * 2,
        (
            "load",
            "FAILED",
            utc_at("02:00"),
            utc_at("02:00:20"),
            utc_at("02:00:21"),
            "no space",
        ),
        (
            "load",
            "SUCCEEDED",
            utc_at("03:00"),
            utc_at("03:01:00"),
            utc_at("03:03:00"),
            None,
        ),
        ("load", "SKIPPED", utc_at("04:00"), None, None, None),
    )
    assert rows_of(report("task_reliability", task_history=history)) == [
        ("load", 4, 1, 2, 30.0, 120, utc_at("02:00"), "no space")
    ]
