"""Tests that approximate counts are within 5% of the exact count or within 2, whichever is larger."""

from auditmarts.definitions import load_sql_definition
from auditmarts.plans.source_profiles import approx_column_profile
from auditmarts.plans.workflow import approx_active_audits
from auditmarts.sources.inputs import SOURCE_TABLES
from tests.support import connect_duckdb, sort_rows, rows_of


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_profile_is_close(spark, folder: str) -> None:
    connection, expected = connect_duckdb(folder), []
    for table in SOURCE_TABLES:
        for column, data_type, *_ in connection.sql(f"DESCRIBE {table}").fetchall():
            if data_type not in ("BLOB", "VARCHAR[]"):
                count_query = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
                expected.append(
                    (table, column, *connection.sql(count_query).fetchall()[0])
                )
    for actual_row, expected_row in zip(
        rows_of(approx_column_profile(spark, folder)), sorted(expected), strict=True
    ):
        assert actual_row[:4] == expected_row[:4]
        assert (
            is_close(actual_row[4], expected_row[4])
            and actual_row[4] <= actual_row[2] - actual_row[3]
        )


def assert_activity_is_close(spark, folder: str) -> None:
    expected = sort_rows(
        connect_duckdb(folder)
        .sql(load_sql_definition("exact_active_audits"))
        .fetchall()
    )
    for actual_row, expected_row in zip(
        rows_of(approx_active_audits(spark, folder)), expected, strict=True
    ):
        assert actual_row[:2] == expected_row[:2]
        assert is_close(actual_row[2], expected_row[2]) and is_close(
            actual_row[3], expected_row[3]
        )


def test_column_profile(spark, data_dir):
    assert_profile_is_close(spark, data_dir)
