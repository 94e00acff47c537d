import os
from pathlib import Path

import pytest

from auditmarts.session import build_session
from auditmarts.sources.inputs import LATER_SUFFIX
from auditmarts.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import read_records, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # The tests run many tiny plans, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def replica_catalog(small_dir) -> list[dict]:
    return [
        row
        for row in read_records(small_dir, "catalog_columns")
        if row["table_schema"] == "PUBLIC"
    ]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, replica_catalog) -> str:
    tables = generate_edge_case_tables(seed=1)
    tables["catalog_columns"] += replica_catalog
    for name, changed_rows in generate_edge_case_tables(seed=2).items():
        split_index = len(changed_rows) // 3
        tables[name + LATER_SUFFIX] = (
            changed_rows[2:split_index] + tables[name][split_index:]
        )
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, replica_catalog) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), catalog_columns=replica_catalog
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty input datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
