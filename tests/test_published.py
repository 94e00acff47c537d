"""Tests that tables are published atomically and failed writes preserve existing data."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from auditmarts.operators.checks import CheckFailed, check_unique_keys
from auditmarts.sources import keyed, storage
from auditmarts.sources.exports import Export
from auditmarts.sources.inputs import literal_rows
from auditmarts.sources.published import Table
from tests.support import inject_failure, rows_of

ORIGINAL_ROWS = [(0,), (1,), (2,)]


@pytest.fixture
def table(spark, warehouse) -> Table:
    table = warehouse.mart.table("numbers")
    assert table.replace(spark.range(3)) == 3
    return table


def test_reading_unpublished_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.mart["nothing"]


def test_table_can_be_overwritten_from_its_own_data(table):
    original_df = table.read()
    table.replace(table.read().select(F.col("id") * 10))
    assert rows_of(table.read()) == [(0,), (10,), (20,)]
    assert rows_of(original_df) == ORIGINAL_ROWS


def test_staged_rows_are_invisible_until_published(spark, table):
    staged_write = table.stage(spark.range(1))
    assert rows_of(table.read()) == ORIGINAL_ROWS
    staged_write.publish()
    assert rows_of(table.read()) == [(0,)]


def test_failed_write_leaves_no_orphan_files(spark, table):
    with pytest.raises(PySparkException):
        table.replace(inject_failure(spark.range(5, numPartitions=1)))
    assert rows_of(table.read()) == ORIGINAL_ROWS
    assert [
        str(folder) for folder in Path(table.path).glob("rows-*")
    ] == table.live_folders()


def test_multi_table_replace_publishes_nothing_if_any_write_fails(
    spark, warehouse, table
):
    with pytest.raises(PySparkException):
        warehouse.mart.replace(
            {"numbers": spark.range(9), "other": inject_failure(spark.range(5))}
        )
    assert rows_of(table.read()) == ORIGINAL_ROWS


def test_detects_concurrent_write_conflict(spark, table):
    stale_write = table.stage(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(FileExistsError):
        stale_write.publish()
    assert table.read().count() == 2


def test_upsert_writes_only_updated_keys_and_compacts_small_batches(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_DELIVERIES", 3)
    table = keyed.UpsertTable(
        warehouse.mart.table("keyed"), ["id"], "id bigint, value int"
    )
    table.update(spark.range(10_000).withColumn("value", F.lit(0)))
    for value in range(1, 7):
        table.update(
            literal_rows(spark, [(value % 3, value)] * 2, "id bigint, value int")
        )
    assert rows_of(table.rows_of(spark.range(4))) == [
        *[(0, 6)] * 2,
        *[(1, 4)] * 2,
        *[(2, 5)] * 2,
        (3, 0),
    ]
    assert (
        warehouse.mart["keyed"].count() == 10_003
        and len(table.table.live_folders()) <= 3
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(table.table.path).rglob("*.parquet")
        )
        < 10_030
    )


def test_json_export_writes_explicit_nulls_and_round_trips(spark, tmp_path):
    values = [
        (1, None, None),
        (2, "", datetime(2024, 3, 31, 2, 30, 0, 123456)),
        (3, 'None "\\\r\n审😀', None),
    ]
    export = Export(spark, tmp_path / "export", "json")
    export.replace(spark.range(5))
    assert (
        export.replace(
            literal_rows(spark, values, "id int, note string, at timestamp_ntz")
        )
        == 3
    )
    assert rows_of(export.read()) == values
    lines = [
        line
        for part in Path(export.path).rglob("*.json")
        for line in part.read_bytes().splitlines()
    ]
    assert [list(json.loads(line)) for line in lines] == [["id", "note", "at"]] * 3


def test_external_readers_see_only_last_successful_export(spark, warehouse, tmp_path):
    export = warehouse.export("numbers")
    for start in (0, 10):
        export.replace(spark.range(start, start + 2))
    with pytest.raises(PySparkException):
        export.replace(inject_failure(spark.range(3)))
    assert rows_of(spark.read.parquet(export.path, recursiveFileLookup=True)) == [
        (10,),
        (11,),
    ]
    assert sorted(pq.read_table(export.path)["id"].to_pylist()) == [10, 11]
    with pytest.raises(FileExistsError):
        Export(spark, tmp_path).replace(spark.range(1))


def test_expires_only_paths_unreferenced_by_retained_versions(spark, warehouse):
    table = warehouse.control.table("nested/numbers")
    table.replace(spark.range(1))
    (first_folder,) = table.live_folders()
    for write in (
        table.replace,
        table.append,
        table.append,
        *[warehouse.export("numbers").replace] * 2,
    ):
        write(spark.range(1))
    superseded_export, *table_paths = sorted(warehouse.expired(keep=2), reverse=True)
    assert "/exports/_superseded/numbers-" in superseded_export
    assert table_paths == [
        first_folder,
        *(f"{table.path}/_versions/000000000{version}.json" for version in (2, 1)),
    ]


def test_temporary_folder_is_under_shared_folder_and_deleted_on_exit(spark):
    with storage.temporary_folder(spark, "test") as folder:
        spark.range(1).write.parquet(folder)
        assert folder.startswith(storage.get_shared_folder(spark))
    assert not storage.Location(spark, folder).exists()
