from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from auditmarts.operators.conform import (
    REJECTED,
    conform_to_schema,
    extract_rejected_values,
)
from auditmarts.sources.inputs import literal_rows
from tests.support import rows_of, utc


def conform(spark, source_ddl: str, rows: list, target_ddl: str, **options):
    return conform_to_schema(
        literal_rows(spark, rows, source_ddl), StructType.fromDDL(target_ddl), **options
    )


def test_output_columns_and_order_match_target_schema(spark):
    target_ddl = "NOTE string, ID bigint, BLOB string, N int, OK boolean, SEEN date, RATIO double"
    conformed = conform(
        spark, "Id int, blob binary, extra string", [(1, b"x", "y")], target_ddl
    ).drop(REJECTED)
    assert conformed.columns == ["note", "id", "blob", "n", "ok", "seen", "ratio"]
    assert rows_of(conformed) == [("", 1, "", 0, False, None, None)]


def test_null_integers_and_decimals_default_to_zero_unless_excluded(spark):
    schema = "a int, b decimal(5,2), c double, parent_id bigint"
    conformed = conform(spark, schema, [(None,) * 4], schema, keep_nulls=["parent_id"])
    assert rows_of(conformed.drop(REJECTED)) == [(0, Decimal(0), None, None)]


def test_truncates_timestamps_to_day(spark):
    row = (
        datetime(2024, 1, 1, 23, 30),
        utc("2024-01-01 23:30"),
        "2024-01-01 23:30:00-05:00",
    )
    target_ddl = "a timestamp_ntz, b timestamp, c date"
    conformed = conform(
        spark, "a timestamp_ntz, b timestamp, c string", [row], target_ddl, zone="CET"
    )
    assert rows_of(conformed.drop(REJECTED)) == [
        (datetime(2024, 1, 1), utc("2024-01-01 23:00"), date(2024, 1, 1))
    ]


def test_failed_casts_become_null_and_are_recorded_as_rejects(spark):
    rows = [
        (1, "true", "tbd", "x"),
        (2, "", "", ""),
        (3, None, None, None),
        (4, "2", "2024/01/02", "7"),
    ]
    conformed = conform(
        spark,
        "id int, ok string, day string, n string",
        rows,
        "id int, ok boolean, day date, n int",
    )
    assert rows_of(conformed.drop(REJECTED)) == [
        (1, None, None, None),
        (2, None, None, None),
        (3, False, None, 0),
        (4, True, date(2024, 1, 2), 7),
    ]
    assert rows_of(extract_rejected_values(conformed)) == [
        ("1", "day", "tbd"),
        ("1", "n", "x"),
        ("1", "ok", "true"),
    ]


def test_supports_dots_and_spaces_in_column_names(spark):
    conformed = conform(spark, "`a.b c` int", [(None,)], "`A.B C` bigint")
    assert rows_of(conformed.drop(REJECTED)) == [(0,)]


def test_rejects_columns_that_differ_only_in_case(spark):
    with pytest.raises(ValueError, match="ambiguous"):
        conform(spark, "id int, ID int", [(1, 2)], "id int")
