from types import SimpleNamespace

import pytest

from auditmarts.session import run_concurrently, where_unset
from auditmarts.sources.storage import get_shared_folder


def test_config_defaults_preserve_existing_values_and_are_unset_on_exit(
    spark, configure
):
    configure({"example.chosen": "mine"})
    with where_unset(spark, {"example.chosen": "default", "example.open": "default"}):
        assert (spark.conf.get("example.chosen"), spark.conf.get("example.open")) == (
            "mine",
            "default",
        )
    assert (spark.conf.get("example.chosen"), spark.conf.get("example.open", None)) == (
        "mine",
        None,
    )


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "bad": lambda: 1 / 0,
                "good": lambda: results.append(spark.range(3).count()),
            },
        )
    assert results == [3]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
