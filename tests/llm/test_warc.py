"""Tests for reading and writing WARC files. The pages and corrupt archives defined here are synthetic."""

import gzip
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditmarts.definitions import load_sql_definition
from auditmarts.llm.queries import archived_pages
from auditmarts.llm.warc import archive_pages, read_warc
from auditmarts.llm.warc_format import CorruptArchiveError, compress_record
from auditmarts.llm.warc_source import WarcReader, WarcWriter
from auditmarts.sources.inputs import literal_rows
from tests.llm.corpora import (
    generate_text,
    read_table,
    with_conflicting_columns,
    write_like,
)
from tests.support import assert_matches_sql, rows_of

NESTED_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
BLOCKS = [random.Random(size).randbytes(size) for size in (0, 5, 200_000, 3000)] + [
    NESTED_RECORD.encode()
]
RECORD_TYPES = ["warcinfo", "response", "request", "response", "response"]
MEMBERS = [
    compress_record({"WARC-Type": record_type, "N": n}, BLOCKS[n], 1)
    for n, record_type in enumerate(RECORD_TYPES)
]
LAYOUTS = {
    "sized.warc.gz": b"".join(MEMBERS),
    "members.warc.gz": b"".join(
        gzip.compress(gzip.decompress(member)) for member in MEMBERS
    ),
    "whole.warc.gz": gzip.compress(gzip.decompress(b"".join(MEMBERS))),
    "plain.warc": gzip.decompress(b"".join(MEMBERS)),
}
RESPONSE_FILTER = api.EqualTo(("record_type",), "response")


def make_reader(path, *filters, **options) -> WarcReader:
    schema = StructType.fromDDL("n long, record_type string, payload binary")
    reader = WarcReader(schema, {"path": str(path), **options})
    assert not list(reader.pushFilters(list(filters)))
    return reader


def read_payloads(reader: WarcReader) -> list[bytes]:
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [payload for batch in batches for payload in batch["payload"].to_pylist()]


@pytest.mark.parametrize("name", LAYOUTS)
def test_reads_every_layout_and_detects_truncation(tmp_path, name):
    (tmp_path / name).write_bytes(LAYOUTS[name])
    assert read_payloads(make_reader(tmp_path)) == BLOCKS
    assert (
        read_payloads(
            make_reader(tmp_path, RESPONSE_FILTER, api.GreaterThan(("n",), 1))
        )
        == BLOCKS[3:]
    )
    assert (
        read_payloads(make_reader(tmp_path, api.Not(api.In(("n",), (1, None))))) == []
    )
    (tmp_path / name).write_bytes(LAYOUTS[name][:100_000])
    for filters in ([], [RESPONSE_FILTER]):
        with pytest.raises(CorruptArchiveError, match=name):
            read_payloads(make_reader(tmp_path, *filters))
    assert read_payloads(make_reader(tmp_path, skip_damaged="true")) == BLOCKS[:2]


def test_filter_pushdown_skips_decompressing_excluded_payloads(tmp_path):
    corrupted = bytearray(LAYOUTS["sized.warc.gz"])
    corrupted[100_000:100_100] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(corrupted)
    assert read_payloads(make_reader(tmp_path, RESPONSE_FILTER)) == [
        BLOCKS[1],
        *BLOCKS[3:],
    ]
    with pytest.raises(CorruptArchiveError):
        read_payloads(make_reader(tmp_path))


def test_reads_only_committed_files_and_splits_large_files(tmp_path):
    blocks = [random.Random(seed).randbytes(1000) for seed in range(60)]
    writer = WarcWriter(
        {"path": str(tmp_path), "file_bytes": "40000", "split_bytes": "2000"}
    )
    _, commit_message = (
        writer.write(iter([pa.record_batch({"payload": blocks})])) for _ in range(2)
    )
    writer.commit([commit_message])
    assert len(list(tmp_path.glob("[!.]*.warc.gz"))) == 2
    default_reader = make_reader(tmp_path)
    split_reader = make_reader(tmp_path, partition_bytes="7000")
    assert (
        len(default_reader.partitions()) == 1 and len(split_reader.partitions()) >= 10
    )
    assert (
        sorted(read_payloads(default_reader))
        == sorted(read_payloads(split_reader))
        == sorted(blocks)
    )


def test_archives_edge_case_pages_and_pushed_filters_match_spark_semantics(
    spark, tmp_path
):
    long_text = generate_text(0, 300_000, "cc")
    rows = [
        (1, "u\r\nPage-Id: 9", NESTED_RECORD),
        (2, None, NESTED_RECORD),
        (3, "u", None),
        (4, "u", ""),
    ]
    rows += [(5, "u", long_text), (None, "u", long_text)]
    pages = with_conflicting_columns(
        literal_rows(spark, [*rows, rows[0]], "page_id long, url string, html string")
    )
    archive_pages(pages, str(tmp_path), min_revisit_bytes=1)
    columns = [
        "page_id",
        "record_type",
        "target_uri",
        "payload",
        "record_id",
        "refers_to",
    ]
    records = read_warc(spark, str(tmp_path), columns)
    assert rows_of(
        records.where("record_type != 'response' AND length(payload) = 0"), "page_id"
    ) == [(1,), (1,)]
    actual = rows_of(records)
    assert [row[:4] for row in actual] == [
        (None, "response", "u", long_text.encode()),
        *[(1, "revisit", "u%0D%0APage-Id: 9", b"")] * 2,
        (2, "response", "about:blank", NESTED_RECORD.encode()),
        (3, "response", "u", b""),
        (4, "response", "u", b""),
        (5, "response", "u", long_text.encode()),
    ]
    assert actual[1][5] == actual[3][4]
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*.gz")
    )
    assert rows_of(records.where(F.col("page_id").isin(2, 3)), "page_id") == [
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("copies", [0, 3])
def test_query_matches_sql_definition(spark, small_dir, tmp_path, copies):
    pages = [*read_table(small_dir, "pages"), {"html": None}, {"html": ""}] * copies
    write_like(
        tmp_path,
        small_dir,
        "pages",
        [page | {"page_id": page_id} for page_id, page in enumerate(pages)],
    )
    with ThreadPoolExecutor() as thread_pool:
        result = thread_pool.submit(archived_pages, spark, str(tmp_path)).result()
    assert_matches_sql(result, load_sql_definition("archived_pages"), str(tmp_path))
