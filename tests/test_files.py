"""Tests for reading landing zone files. All file contents, including malformed data, are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from auditmarts.sources import files
from tests.support import rows_of, table


@pytest.fixture
def folder(tmp_path):
    landing = tmp_path / "landing zone+1"
    (landing / "backup").mkdir(parents=True)
    return landing


def test_pattern_must_match_entire_relative_path(spark, folder):
    names = [
        "issue.csv",
        "issue.csv a+b",
        "old_issue.csv",
        "issue_log.csv",
        "ISSUE.CSV.1",
        "backup/issue.csv",
    ]
    for name in names:
        (folder / name).write_text(name)

    def read(pattern):
        return rows_of(
            files.scan_matching_files(spark, folder, "text", "value string", pattern)
        )

    assert read(r"issue\.csv.*") == [("issue.csv",), ("issue.csv a+b",)]
    assert read(r"backup/.*|.* a\+b") == [("backup/issue.csv",), ("issue.csv a+b",)]


def test_parquet_columns_match_by_name_in_each_file(spark, folder):
    pq.write_table(
        pa.table({"TITLE": ["a"], "EXTRA": [0], "ID": pa.array([1], pa.int32())}),
        folder / "t.parquet.1",
    )
    pq.write_table(pa.table({"id": [2]}), folder / "t.parquet.2")
    (folder / "old_t.parquet").write_text("not Parquet, and never opened")
    loaded = files.load_parquet_by_name(
        spark, folder, "id bigint, title string, note string", r"t\.parquet.*"
    )
    assert rows_of(loaded) == [(1, "a", None), (2, None, None)]


def test_unpacked_records_round_trip(spark, tmp_path):
    contents = ["\ufeffa", "", "1,2", '"open\n', "\r\n", "ÿ\n", "\x00审"]
    rows = [
        ("a/b %=", record_no, content) for record_no, content in enumerate(contents, 1)
    ]
    staged = table(
        spark,
        "staged_records",
        "file_path, record_no, content",
        *rows,
        ("other", 1, "x")
    )
    files.unpack_records(staged, str(tmp_path / "files"))
    assert (
        rows_of(files.read_unpacked_records(spark, str(tmp_path / "files"), "a/.*"))
        == rows
    )
