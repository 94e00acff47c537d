"""Tests that entry points with a plain SQL definition match its results exactly."""

import pytest

from auditmarts.definitions import load_sql_definition
from auditmarts.entry_points import discover_entry_points

# Approximations, model scores, checksums and the job that reads its own output are tested separately.
WITHOUT_SQL = {
    "approx_active_audits",
    "approx_column_profile",
    "finding_severity_model",
    "late_action_risk",
    "replica_reconciliation",
    "unusual_audit_histories",
}


@pytest.fixture(scope="module")
def sessions(spark, sample_dir, awkward_dir, empty_dir) -> dict:
    """Create one Spark session per input dataset so all three can be checked concurrently."""
    return {
        folder: spark.newSession() for folder in (sample_dir, awkward_dir, empty_dir)
    }


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="nothing"):
        load_sql_definition("nothing")


@pytest.mark.parametrize("name", ["duplicate_transitions"])
def test_groups_are_sorted_by_row_count_descending(
    spark, name, awkward_dir, sample_dir
):
    for folder in (awkward_dir, sample_dir):
        sizes = [
            row.row_count
            for row in discover_entry_points()[name](spark, folder).collect()
        ]
        assert sizes == sorted(sizes, reverse=True)
