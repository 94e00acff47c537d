"""Tests for CSV feed and JSON extract ingestion. All records, including malformed ones, are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from auditmarts.definitions import load_sql_definition
from auditmarts.jobs import extracts, feed
from auditmarts.plans import landing
from auditmarts.sources.inputs import InputFolder
from tests.support import assert_matches_sql, inject_failure, rows_of, table


def make_staged_records(spark, path: str, *contents: str):
    rows = [(path, record_no, content) for record_no, content in enumerate(contents, 1)]
    return table(spark, "staged_records", "file_path, record_no, content", *rows)


def test_invalid_records_get_first_matching_reject_reason(spark):
    reasons = {
        'a,2024-01-01,m,1,"never closed': "quoting",
        '"a"b,x': "quoting",
        'a,2024-01-01,m,1,"""': "quoting",
        "": "field_count",
        "a,2024-01-01,m,1,r,": "field_count",
        "unit,period,measure,amount,remark": "period",
        r'a,"\N",m,1,r': "period",
        "a,2024-01-01 ,m,1,r": "period",
        "a,2024-01-01,m,1.234,r": "amount",
        "a,2024-01-01,m,1\n,r": "amount",
        'a"b,2024-01-01, "m,-0.5,r"': None,
    }
    assert (
        dict(
            rows_of(
                landing.parse_feed(make_staged_records(spark, "feed.csv", *reasons)),
                "content",
                "reason",
            )
        )
        == reasons
    )


def test_only_unquoted_fields_can_be_null(spark):
    parsed = landing.parse_feed(
        make_staged_records(
            spark,
            "feed.csv",
            r',"",\N,"",""',
            r'"\N","2024-01-01","a,""b""","-1.5", x ',
        )
    )
    assert rows_of(landing.filter_accepted_records(parsed)) == [
        (None, None, None, None, ""),
        (r"\N", date(2024, 1, 1), 'a,"b"', Decimal("-1.5"), " x "),
    ]


def test_feed_load_is_idempotent_and_preserves_data_on_failure(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        feed.csv_feed_load(spark, awkward_dir, warehouse.root)
    with pytest.raises(PySparkException):
        feed.load_feed(
            inject_failure(InputFolder(spark, awkward_dir)["staged_records"]), warehouse
        )
    assert_matches_sql(
        warehouse.replica["feed"], load_sql_definition("csv_feed_load"), awkward_dir
    )
    assert_matches_sql(
        warehouse.control["feed_rejects"],
        load_sql_definition("csv_feed_rejects"),
        awkward_dir,
    )


def test_feed_upsert_is_idempotent_and_order_independent(spark, awkward_dir, warehouse):
    records = InputFolder(spark, awkward_dir)["staged_records"]
    target_table = warehouse.replica.table("figures")
    for predicate in (
        "record_no > 80",
        "record_no <= 40",
        "record_no BETWEEN 30 AND 90",
        "record_no <= 40",
        "false",
    ):
        feed.merge_feed(records.where(predicate), target_table)
    with pytest.raises(PySparkException):
        feed.merge_feed(inject_failure(records), target_table)
    assert_matches_sql(
        warehouse.replica["figures"].drop("landed_at"),
        load_sql_definition("feed_upsert"),
        awkward_dir,
    )


def test_malformed_extracts_are_skipped_and_quarantined(spark, warehouse):
    malformed = [
        '[{"id": 1}, {"id": 2',
        '[{"id": 1}] []',
        '{"id": 1}',
        "[{'id': 1}]",
        '[{"id": 1}, 2]',
        "[null]",
        "",
    ]
    malformed += [
        '[{"id": 1.5}]',
        '[{"active": "yes"}]',
        '[{"id": 1}, {"full_name": {}}]',
        '[],"whole":true}',
    ]
    valid = [
        "[]",
        ' [{"id": 7, "valid_date": "2024/01/02 10:00", "change_comment": "a审", "desk": 1}, {}]\n',
    ]
    extracts.convert_extracts(
        make_staged_records(spark, "extract/T1/auditee.json", *malformed, *valid),
        warehouse,
    )
    exported = warehouse.export("auditee").read()
    assert rows_of(exported) == [
        ("T1", *[None] * 5),
        ("T1", 7, None, None, "2024-01-02", "a"),
    ]
    assert rows_of(warehouse.control["unreadable_extracts"], "content") == sorted(
        (text,) for text in malformed
    )


@pytest.mark.parametrize(
    "merges",
    [
        [["T1"], ["T10"], ["T2"], ["T2"], ["T4"], ["T5"], ["T6"], ["T7"], ["T1"]],
        [["T10", "T6"], ["T7", "T4"], ["T5"], ["T2", "T1"]],
    ],
    ids=["in order", "late"],
)
def test_history_is_independent_of_snapshot_arrival_order(
    spark, awkward_dir, warehouse, merges
):
    records = InputFolder(spark, awkward_dir)["staged_records"]
    history = warehouse.dimension.table("history")
    for snapshots in merges:
        extracts.merge_snapshots(records, snapshots, history)
    assert_matches_sql(
        history.read(), load_sql_definition("snapshot_history"), awkward_dir
    )


def test_rejects_late_snapshot_when_newer_snapshots_are_missing(
    spark, awkward_dir, warehouse
):
    records = InputFolder(spark, awkward_dir)["staged_records"]
    history = warehouse.dimension.table("history")
    extracts.merge_snapshots(records, ["T2"], history)
    with pytest.raises(LookupError, match="T2"):
        extracts.merge_snapshots(
            records.where(~F.col("file_path").contains("T2")), ["T1"], history
        )
