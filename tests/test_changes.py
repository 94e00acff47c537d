"""Tests for comparing two source snapshots, using hand-computed expected results."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from auditmarts.jobs.verification import replica_reconciliation
from auditmarts.operators.checksums import compare_by_key_range
from auditmarts.operators.conform import conform_to_schema, extract_rejected_values
from auditmarts.plans.movements import diff_access, roll_findings_forward
from auditmarts.plans.source_profiles import replication_rejects
from auditmarts.sources.inputs import literal_rows
from tests.support import rows_of, table


def test_reports_missing_extra_and_changed_rows_per_key_range(spark):
    common = [(None, "n", None), (1, "a", ["x"]), (1, "b", []), (-1, "", None)]
    source = [
        *common,
        (10, "gone", None),
        (21, "a", ["x", None]),
        (22, None, ["x"]),
        (23, "twice", None),
    ]
    replica = [
        *reversed(common),
        (11, "new", None),
        (21, "a", [None, "x"]),
        (22, "x", None),
        *[(23, "twice", None)] * 2,
    ]
    dfs = (
        literal_rows(spark, rows, "id long, name string, tags array<string>")
        for rows in (source, replica)
    )
    ranges = rows_of(compare_by_key_range(*dfs, "id", range_width=10))
    assert [row[:6] for row in ranges] == [
        (None, 1, 1, 0, 0, 0),
        (-1, 1, 1, 0, 0, 0),
        (0, 2, 2, 0, 0, 0),
        (1, 1, 1, 1, 1, 0),
        (2, 3, 4, 0, 0, 3),
    ]
    assert (
        [row[8] for row in ranges]
        == [row[6] == row[7] for row in ranges]
        == [True, True, True, False, False]
    )


def test_reconciliation_fails_only_for_tables_changed_after_load(
    spark, small_dir, warehouse
):
    replica_reconciliation(spark, small_dir, warehouse.root)
    results = dict(
        rows_of(warehouse.control["replica_verdicts"], "table_name", "passed")
    )
    assert [name for name in results if not results[name]] == [
        "audit_universe",
        "auditor",
        "contains_pu",
        "issue",
    ]
    assert len(results) == 8 and warehouse.replica.table("issue").version().number == 1


def test_access_diff_assigns_first_matching_cause(spark):
    def make_snapshot(paths: list[str], *users: tuple) -> dict:
        return {
            "audit_universe": table(
                spark,
                "audit_universe",
                "cc_sort_order, active",
                *((path, 1) for path in paths)
            ),
            "auditor": table(
                spark, "auditor", "id, active, corporate, granted_paths", *users
            ),
        }

    before = make_snapshot(
        ["a.1", "b"],
        (1, 1, 0, ["b"]),
        (2, 1, 0, ["a"]),
        (3, 1, 1, None),
        (4, 1, 0, ["a.1"]),
    )
    after = make_snapshot(
        ["a.1", "a.2", "b"],
        (1, 0, 0, ["b"]),
        (2, 1, 0, ["a"]),
        (3, 1, 0, ["a.1"]),
        (4, 1, 0, ["a.1", "b"]),
    )
    assert rows_of(diff_access(before, after).drop("email")) == [
        (1, "b", "lost", "user"),
        (2, "a.2", "gained", "entity"),
        (3, "b", "lost", "corporate"),
        (4, "b", "gained", "grant"),
    ]


def test_roll_forward_classifies_all_open_finding_movements(spark):
    def make_snapshot(*findings: tuple) -> dict:
        return {
            "auditing": table(spark, "auditing", "id", (1,), (2,)),
            "audit_universe": table(
                spark, "audit_universe", "id, cc_sort_order, active", (1, " 001", 1)
            ),
            "contains_pu": table(
                spark, "contains_pu", "auditing_id, planning_unit_id", (1, 1), (1, 1)
            ),
            "issue": table(spark, "issue", "id, auditing_id, closed", *findings),
        }

    before = make_snapshot(
        (1, 1, 0), (2, 1, None), (3, 1, 0), (4, 1, 0), (5, 1, 1), (7, 9, 0)
    )
    after = make_snapshot(
        (1, 1, 0), (2, 1, 2), (4, 2, 0), (5, 1, 0), (6, 1, 0), (7, 9, 0)
    )
    expected = [
        ("GFPS", 4, 1, 1, 0, 1, 1, 1, 3),
        ("no_division", 0, 0, 0, 1, 0, 0, 0, 1),
    ]
    assert rows_of(roll_findings_forward(before, after)) == expected


def test_rejects_numeric_casts_that_lose_precision(spark):
    values = [(1, 12.75, 1e-12, "1.239"), (2, 12.0, 0.1, "1.20")]
    df = literal_rows(spark, values, "id int, a double, b double, c string")
    conformed = conform_to_schema(
        df, StructType.fromDDL("id int, a bigint, b decimal(38,10), c decimal(5,2)")
    )
    assert rows_of(conformed, "id", "a", "b", "c") == [
        (1, None, None, None),
        (2, 12, Decimal("0.1"), Decimal("1.2")),
    ]
    assert rows_of(extract_rejected_values(conformed)) == [
        ("1", "a", "12.75"),
        ("1", "b", "1.0E-12"),
        ("1", "c", "1.239"),
    ]
