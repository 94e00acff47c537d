import shutil

from auditmarts.cli import main
from auditmarts.entry_points import discover_entry_points
from tests.support import rows_of


def test_list_command_prints_all_entry_points(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_entry_points()
    )


def test_failed_job_returns_nonzero_exit_code(small_dir, warehouse):
    assert (
        main(
            [
                "run",
                "task_freshness_monitor",
                "--input",
                small_dir,
                "--output",
                warehouse.root,
            ]
        )
        == 1
    )
    assert warehouse.control["task_freshness"].count() == 12


def test_stream_command_processes_available_data_and_exits(
    small_dir, warehouse, tmp_path
):
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(f"{small_dir}/staged_records.parquet", landing)
    assert (
        main(
            [
                "stream",
                "feed_ingest",
                "--landing",
                str(landing),
                "--output",
                warehouse.root,
            ]
        )
        == 0
    )
    assert warehouse.replica["live_feed"].count() > 0


def test_load_command_replaces_replica_from_csv(warehouse, tmp_path):
    (tmp_path / "rates.csv").write_text('"a,b",1\n')
    (tmp_path / "old_rates.csv").write_text("c,2\n")
    source_args = [
        "--landing",
        str(tmp_path),
        "--format",
        "csv",
        "--pattern",
        r"rates\.csv.*",
    ]
    assert (
        main(
            [
                "load",
                "rates",
                *source_args,
                "--schema",
                "name string, rate int",
                "--output",
                warehouse.root,
            ]
        )
        == 0
    )
    assert rows_of(warehouse.replica["rates"]) == [("a,b", 1)]


def test_sql_command_replaces_mart_table_from_query_file(
    small_dir, warehouse, tmp_path
):
    query_file = tmp_path / "query.sql"
    query_file.write_text("SELECT id FROM auditing WHERE id = :wanted")
    path_args = ["--input", small_dir, "--output", warehouse.root]
    assert (
        main(
            [
                "sql",
                "chosen",
                str(query_file),
                "--parameters",
                '{"wanted": 7}',
                *path_args,
            ]
        )
        == 0
    )
    assert rows_of(warehouse.mart["chosen"]) == [(7,)]
