"""Tests for column functions on literal inputs. Email addresses and malformed records are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from auditmarts.functions import dates, flags, paths, records, text
from auditmarts.sources.inputs import literal_rows
from tests.support import utc


def apply(spark, function, values, data_type="string") -> list:
    df = literal_rows(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


def assert_outputs(spark, function, expected: dict, data_type="string") -> None:
    assert dict(zip(expected, apply(spark, function, expected, data_type))) == expected


def test_normalizes_date_text_without_validation(spark):
    expected = {
        "2024/03/05 10:11": "2024-03-05",
        "//": "",
        "----/--/--": "",
        "2024//": "2024",
        "///": "-",
    }
    assert_outputs(
        spark,
        dates.normalize_date_text,
        expected | {"31/12/2024": "31-12-2024", None: None},
    )


def test_parses_only_valid_dates(spark):
    invalid = [
        None,
        "",
        "2024",
        "2024/3/5",
        "2023/02/29",
        " 2024/01/01",
        "31/12/2024",
        "0000/01/01",
        "２０２４/01/01",
    ]
    valid = {
        "2024/02/29": date(2024, 2, 29),
        "2024-01-01 23:30:00-05:00": date(2024, 1, 1),
    }
    assert_outputs(spark, dates.parse_date_text, valid | dict.fromkeys(invalid))


def test_date_parser_returns_date_values_unchanged(spark):
    assert_outputs(
        spark,
        dates.parse_date_text,
        {date(2024, 2, 29): date(2024, 2, 29), None: None},
        "date",
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_local_date_and_hour_number_ignore_session_time_zone(
    spark, configure, session_zone
):
    configure({"spark.sql.session.timeZone": session_zone})
    expected_dates = {
        utc("2024-01-15 22:59:59"): date(2024, 1, 15),
        utc("2024-01-15 23:00"): date(2024, 1, 16),
        utc("2024-06-29 22:00"): date(2024, 6, 30),
        utc("1969-12-31 22:59:59.5"): date(1969, 12, 31),
    }
    assert_outputs(
        spark,
        lambda timestamp: dates.to_local_date(timestamp, "CET"),
        expected_dates,
        "timestamp",
    )
    expected_hours = {
        datetime(1969, 12, 31, 23, 59): -1,
        datetime(2024, 3, 10, 2, 30): 19792 * 24 + 2,
    }
    assert_outputs(spark, dates.hour_number, expected_hours, "timestamp_ntz")


def test_detects_date_text_columns_by_name():
    names = [
        "due_date",
        "CLOSED_WHEN",
        "suggested_next_au",
        "last_review",
        "date",
        "update",
    ]
    assert list(filter(dates.is_date_text_column, names)) == names[:3]


def test_flags(spark):
    assert_outputs(
        spark, flags.is_set, {None: False, 0: False, 1: True, -1: True, 2: True}, "int"
    )
    assert_outputs(
        spark, flags.is_set, {None: False, False: False, True: True}, "boolean"
    )
    decimal_cases = {Decimal("0.9"): False, Decimal("-0.9"): False, Decimal("-1"): True}
    assert_outputs(spark, flags.number_flag, decimal_cases, "decimal(2,1)")
    assert_outputs(
        spark,
        flags.text_flag,
        {
            "-00": False,
            " +2 ": True,
            "9" * 40: True,
            "true": None,
            "": None,
            "1\n": None,
        },
    )
    assert_outputs(
        spark,
        flags.word_flag,
        {"TRUE": True, "False": False, " true": None, "1": None, None: None},
    )


def test_strip_cjk_removes_only_ideographs(spark):
    preserved = "。かな한\U00020000\u33ff\u4dc0\ua000\uf8ff\ufb00"
    block_bounds = "\u3400\u4dbf\u4e00\u9fff\uf900\ufaff"
    assert_outputs(
        spark,
        text.strip_cjk,
        {"a审计 b": "a b", block_bounds: "", preserved: preserved, None: None},
    )


def test_derives_username_from_email(spark):
    usernames = {
        "jörg.o-k_1@x.example": "JÖRGOK_1",
        "a@b@x.example": "AB",
        "jo\u0308@x": "JO",
        "a\nb@x": "AB",
    }
    assert_outputs(
        spark,
        text.username_from_email,
        usernames | dict.fromkeys(["nope", "@x.example", "...@x.example", "", None]),
    )


def test_classifies_division_from_path(spark):
    unknown = dict.fromkeys(
        [" 016", " 007", "abcd", "+001", "1.0", "\t001", "", None], "no_division"
    )
    assert_outputs(
        spark,
        paths.classify_division,
        {" 001.002": "GFPS", "   1": "GFPS", " 015": "NonStandard[IT]"} | unknown,
    )


def test_path_segments_and_ancestors(spark):
    assert_outputs(
        spark,
        paths.segment,
        {0: " 000", 43: " 043", 999: " 999", 1000: None, -1: None, None: None},
        "int",
    )
    assert_outputs(
        spark,
        paths.ancestor_paths,
        {"a.b.c": ["a", "a.b", "a.b.c"], "": [""], ".a": ["", ".a"], None: None},
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\n\r\\ é😀', max_size=6), min_size=1, max_size=5),
        min_size=1,
        max_size=40,
    )
)
def test_csv_parser_round_trips_stdlib_writer_output(spark, rows):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def parse(record):
        return F.transform(records.split_csv_fields(record), records.csv_value)

    assert apply(spark, parse, map(to_csv_record, rows)) == rows


def test_large_quoted_field_does_not_overflow_stack(spark):
    record = 'a,"' + 'x""' * 300_000 + '"'
    assert apply(
        spark,
        lambda value: records.csv_value(records.split_csv_fields(value)[1]),
        [record],
    ) == ['x"' * 300_000]
