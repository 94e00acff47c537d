"""Tests that data quality checks gate publishing and existing tables stay readable after any failure."""

from datetime import date
from pathlib import Path

import pytest

from auditmarts.jobs import marts, reconciliation
from tests.support import records, rows_of, utc, write_tables

UNIT_COLUMNS = "id, cc_sort_order, entity_name, au_type, active"
CONSISTENT_TABLES = {
    "guideline": records(
        "id, parent_id, ordinal, title", (1, 0, 1, "Cash"), (2, 1, 1, "Count")
    ),
    "audit_universe": records(
        UNIT_COLUMNS, (1, " 001. 001", "North", "Business Unit", 1)
    ),
    "auditing": records("id, a_number", (1, "A1"), (2, "A1")),
    "contains_pu": records("auditing_id, planning_unit_id", (1, 1)),
    "issue": records("id, auditing_id, guideline_id", (1, 1, 2)),
    "suggestion": records("id, issue_id, due_date", (1, 1, "2024/03/01")),
    "wal_state_log": records(
        "id, auditing_id, to_status, change_date",
        (1, 1, "Draft", date(2024, 1, 1)),
        (2, 1, "Final", date(2024, 1, 4)),
    ),
}
SECOND_UNIT = records(UNIT_COLUMNS, (2, " 001. 001", "South", "Business Unit", 1))


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a function that writes CONSISTENT_TABLES, plus any extra rows, to a new folder."""

    def write_inputs(**extra_rows):
        tables = {
            name: CONSISTENT_TABLES.get(name, []) + extra_rows.get(name, [])
            for name in CONSISTENT_TABLES | extra_rows
        }
        return write_tables(tmp_path_factory.mktemp("inputs"), **tables)

    return write_inputs


def versions(layer) -> dict[str, int]:
    return {
        folder.name: layer.table(folder.name).version().number
        for folder in Path(layer.path).iterdir()
    }


def test_duplicate_entity_keys_block_timing_mart_refresh(spark, inputs, warehouse):
    published = marts.status_timing_refresh(spark, inputs(), warehouse.root)
    assert rows_of(published) == [("Draft", 1, 3, 3.0, 3, True, 0, True)]
    later_change = records(
        "id, auditing_id, to_status, change_date", (3, 1, "Closed", date(2024, 1, 6))
    )
    duplicate_keys_dir = inputs(audit_universe=SECOND_UNIT, wal_state_log=later_change)
    summary = marts.status_timing_refresh(spark, duplicate_keys_dir, warehouse.root)
    assert rows_of(summary) == [
        ("Draft", 1, 3, 3.0, 3, False, 0, True),
        ("Final", 1, 2, 2.0, 2, False, 0, True),
    ]
    assert list(versions(warehouse.mart).values()) == [1] * 4
    assert warehouse.mart["status_timing_fact"].count() == 2


def test_account_reconciliation_applies_drops_before_creates(spark, inputs, warehouse):
    # These users and email addresses are synthetic.
    users = [
        (1, "ann@new.example", 1),
        (2, "a.nn@new.example", 1),
        (3, "bo@x.example", 0),
        (4, "CY@x.example", 1),
    ]
    existing = [
        ("ANN", "ann@old.example"),
        ("BO", "bo@x.example"),
        ("CY", "cy@x.example"),
        ("MOVED", "di@x.example"),
    ]
    folder = inputs(
        auditor=records(
            "id, email, active", *users, (5, "ed@x.example", 1), (6, "nameless", 1)
        ),
        account_listing=records(
            "name, email, comment", *[(*account, "AUDIT_AUTO") for account in existing]
        ),
    )
    accounts = reconciliation.account_reconciliation(spark, folder, warehouse.root)
    assert rows_of(accounts, "name", "outcome", "email") == [
        ("ANN", "replaced", "a.nn@new.example"),
        ("BO", "dropped", "bo@x.example"),
        ("CY", "kept", "cy@x.example"),
        ("ED", "created", "ed@x.example"),
        ("MOVED", "kept", "di@x.example"),
    ]
    assert rows_of(warehouse.mart["account_change_counts"], "action", "changes") == [
        ("create", 4),
        ("drop", 3),
    ]
    problems = rows_of(warehouse.mart["account_change_problems"], "problem", "user_id")
    assert problems == [
        ("collision", 1),
        ("collision", 2),
        ("no_name", 6),
        ("renamed", None),
    ]
