"""Tests for loading CSV and JSON folders. All file contents, including malformed data, are synthetic."""

import csv
import io
import random
from decimal import Decimal
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from auditmarts.jobs.folders import convert_json_folder, load_csv_folder
from auditmarts.plans import landing
from auditmarts.sources.csv_files import read_csv_records
from tests.support import explain_plan, rows_of, table

MALFORMED_JSON = ['[{"id":1}],"x":1', '[{"id":2}],"records":[{"id":3}]', "[] []"]
MALFORMED_JSON += ['[{"id":4}', '{"id":5}', '[{"id":6},null]']


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def load(warehouse, folder):
    def write_and_load(text: str, schema: str, pattern: str = ".*", **options):
        (folder / "f.csv").write_bytes(text.encode())
        tables = warehouse.replica.table("t"), warehouse.control.table("rejects")
        return load_csv_folder(str(folder), pattern, schema, *tables, **options)

    return write_and_load


def test_csv_is_read_by_position_with_no_header_by_default(load, warehouse):
    text = '1,"a,b"\r\n2,"say ""hi"""\n3,"two\r\nlines"\n4,\\N\n5,""\n6,\n7,C:\\new\n8,"\\N"\n9,5" disk'
    values = [
        "a,b",
        'say "hi"',
        "two\r\nlines",
        None,
        "",
        None,
        "C:\\new",
        "\\N",
        '5" disk',
    ]
    load(text, "n int, t string")
    assert rows_of(warehouse.replica["t"]) == list(enumerate(values, 1))
    load(text, "n int, t string", header_records=1)
    assert warehouse.replica["t"].count() == 8


def test_invalid_records_are_quarantined_and_optionally_fail_load(load, warehouse):
    schema = "n int, amount decimal(6,2)"
    load('1,"1,5"\n2,1.239\n3,1.2\n\n 5,1\n6,"open\n7,1\n', schema)
    reasons = [
        (1, "amount"),
        (2, "amount"),
        (4, "field_count"),
        (5, "n"),
        (6, "quoting"),
    ]
    assert rows_of(warehouse.control["rejects"], "record_no", "reason") == reasons
    assert load("8,1\nnine,1\n", schema, allow_rejects=False).failed
    with pytest.raises(FileNotFoundError):
        load("8,1\n", schema, pattern="mistyped")
    assert rows_of(warehouse.replica["t"]) == [(3, Decimal("1.20"))]


def test_detects_record_boundaries_across_file_splits(spark, folder, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "128",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        "".join(random.Random(seed).choices('"",a', k=seed % 7)) + "\n"
        for seed in range(600)
    ]
    (folder / "f.csv").write_text("".join(lines) + "end")
    reader = csv.reader(io.StringIO("".join(lines) + "end"))
    ends = [reader.line_num for _ in reader]
    expected = [
        "".join([*lines, "end"][start:end]).removesuffix("\n")
        for start, end in zip([0, *ends], ends)
    ]
    assert rows_of(
        read_csv_records(spark, str(folder)), "record_no", "content"
    ) == list(enumerate(expected, 1))


def test_exports_cleaned_json_arrays_and_quarantines_malformed_files(warehouse, folder):
    valid_json = '[\n {"id": 7, "due_date": "2024/01/02 x", "note": "2024/01/02", "tags": [null]},'
    valid_json += '\n {"id": 8, "none": null}\n]'
    for index, text in enumerate([*MALFORMED_JSON, valid_json, "[]"]):
        (folder / f"{index}.json").write_text(text)
    export = warehouse.export("t")
    quarantine = warehouse.control.table("unreadable")
    assert convert_json_folder(str(folder), export, quarantine) == (
        2,
        len(MALFORMED_JSON),
        ["note"],
    )
    exported = rows_of(export.read(), "id", "due_date", "none", "tags")
    assert exported == [(7, "2024-01-02", None, [None]), (8, *[None] * 3)]
    assert rows_of(quarantine.read()) == [
        (f"{index}.json", text) for index, text in enumerate(MALFORMED_JSON)
    ]
    convert_json_folder(str(folder), export, quarantine, schema="id int")
    with pytest.raises(Py4JJavaError, match="INVALID_VARIANT_CAST"):
        convert_json_folder(str(folder), export, quarantine, schema="note int")
    assert pq.read_table(export.path).to_pydict() == {"id": [7, 8]}
    assert convert_json_folder(str(folder), export, quarantine, pattern=r"7\.json") == (
        0,
        0,
        [],
    )


def test_json_is_parsed_only_once_during_export_write(
    spark, warehouse, folder, monkeypatch
):
    (folder / "whole.json").write_text('[{"id":1},{}]')
    (folder / "cut.json").write_text('[{"id":2}')
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(explain_plan(df)) or get_writer(df)),
    )
    export = warehouse.export("t")
    quarantine = warehouse.control.table("unreadable")
    assert convert_json_folder(str(folder), export, quarantine, schema="id int") == (
        2,
        1,
        [],
    )
    assert [
        plan.count("parseJson") + plan.count("jsonObjectKeys") for plan in plans
    ] == [1, 0]


def test_json_file_must_contain_single_array_of_objects(warehouse, folder):
    malformed = [
        '[{"id":1}]]',
        '[{"id":1}],[]',
        '[{"id":1}],"end"]',
        '[[{"id":1}]',
        '[[{"id":1}]]',
        " ",
        "null",
        '"[]"',
    ]
    malformed += [
        '[{"id":"no number"},1]',
        '["{}"]',
        '[{"id":1},]',
        '[{"id":1,"id":2}]',
        "[{'id':1}]",
        '[{"id":1}],"',
    ]
    for index, text in enumerate([*malformed, ' [{"id":7,"more":{"a":[1]}}]\n']):
        (folder / f"{index:02d} +%.json").write_text(text)
    export = warehouse.export("t")
    quarantine = warehouse.control.table("unreadable")
    assert convert_json_folder(str(folder), export, quarantine, schema="id int") == (
        1,
        len(malformed),
        [],
    )
    assert rows_of(export.read()) == [(7,)]
    assert rows_of(quarantine.read()) == [
        (f"{index:02d} +%.json", text) for index, text in enumerate(malformed)
    ]


def test_failed_conversion_quarantines_unreadable_files_and_preserves_export(
    warehouse, folder, monkeypatch
):
    export = warehouse.export("t")
    quarantine = warehouse.control.table("unreadable")
    (folder / "whole.json").write_text('[{"id":1,"note":"x"}]')
    convert_json_folder(str(folder), export, quarantine, schema="id int")
    (folder / "cut.json").write_text("[")
    with pytest.raises(Py4JJavaError, match="INVALID_VARIANT_CAST"):
        convert_json_folder(str(folder), export, quarantine, schema="note int")
    assert rows_of(quarantine.read()) == [("cut.json", "[")]
    monkeypatch.setattr(quarantine, "replace", Mock(side_effect=OSError))
    with pytest.raises(OSError):
        convert_json_folder(str(folder), export, quarantine, schema="note string")
    assert pq.read_table(export.path).to_pydict() == {"id": [1]}


def test_malformed_staged_extracts_produce_no_rows(spark):
    files = [("extract/T/auditee.json", text) for text in MALFORMED_JSON]
    staged = table(spark, "staged_records", "file_path, content", *files)
    assert landing.parse_contacts(landing.select_extract_files(staged)).isEmpty()
