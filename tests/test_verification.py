"""Tests that replica reconciliation matches a brute-force comparison of all rows by key."""

import json
from collections import Counter, defaultdict
from pathlib import Path

from auditmarts.definitions import load_sql_definition
from auditmarts.jobs.verification import REPLICA_KEYS, replica_reconciliation
from auditmarts.sources.inputs import LATER_SUFFIX
from tests.support import connect_duckdb, sort_rows, rows_of

DIFFERENCES = ("missing_keys", "extra_keys", "changed_keys")
COUNTS = ("source_rows", "replica_rows", *DIFFERENCES)


def rows_by_key(connection) -> dict[tuple, Counter]:
    """Count occurrences of each row that a load would publish, grouped by table name and key."""
    row_counts = defaultdict(Counter)
    for table_name, row_json in connection.sql(
        load_sql_definition("replica_rows")
    ).fetchall():
        row_counts[table_name, json.loads(row_json)[REPLICA_KEYS[table_name]]][
            row_json
        ] += 1
    return row_counts


def brute_force(data_dir: str) -> list[tuple]:
    connection = connect_duckdb(data_dir)
    replicas = rows_by_key(connection)
    for path in Path(data_dir).glob(f"*{LATER_SUFFIX}.parquet"):
        connection.execute(
            f"CREATE OR REPLACE VIEW {path.stem.removesuffix(LATER_SUFFIX)} AS SELECT * FROM '{path}'"
        )
    sources = rows_by_key(connection)
    counts_by_range = defaultdict(Counter)
    for table_name, key in sources.keys() | replicas.keys():
        source = sources[table_name, key]
        replica = replicas[table_name, key]
        counts = counts_by_range[table_name, None if key is None else key // 1000]
        counts.update(source_rows=source.total(), replica_rows=replica.total())
        if source != replica:
            counts[
                (
                    "missing_keys"
                    if not replica
                    else "extra_keys" if not source else "changed_keys"
                )
            ] += 1
    return sort_rows(
        (
            *group_key,
            *(counts[metric] for metric in COUNTS),
            not any(counts[metric] for metric in DIFFERENCES),
        )
        for group_key, counts in counts_by_range.items()
    )


def test_counts_are_exact_and_checksums_differ_only_for_mismatched_ranges(
    spark, data_dir
):
    result_df = replica_reconciliation(spark, data_dir)
    assert rows_of(
        result_df, "table_name", "key_range", *COUNTS, "matches"
    ) == brute_force(data_dir)
    for source_checksum, replica_checksum, matches in rows_of(
        result_df, "source_checksum", "replica_checksum", "matches"
    ):
        assert (
            None not in (source_checksum, replica_checksum)
            and (source_checksum == replica_checksum) == matches
        )
