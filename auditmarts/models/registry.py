"""Persist trained models and their evaluation metrics in the warehouse."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from auditmarts.sources.inputs import literal_rows
from auditmarts.sources.storage import ManagedFolder
from auditmarts.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MODEL_QUALITY_SCHEMA = (
    "model string, path string, metric string, value double, rows_judged bigint"
)


def new_model_path(warehouse: Warehouse, name: str) -> str:
    return ManagedFolder(warehouse.spark, f"{warehouse.root}/models", name).uri


def save_model(model: PipelineModel, warehouse: Warehouse, name: str) -> str:
    """Save a new version of the named model, keeping earlier versions, and return its path."""
    path = new_model_path(warehouse, name)
    model.save(path)
    return path


def record_model_quality(
    warehouse: Warehouse,
    name: str,
    path: str,
    metric: str,
    value: float | None,
    row_count: int,
) -> None:
    """Append a model's holdout evaluation metric to the ``model_quality`` control table."""
    log.info("%s: %s is %s on %d rows", name, metric, value, row_count)
    record = literal_rows(
        warehouse.spark, [(name, path, metric, value, row_count)], _MODEL_QUALITY_SCHEMA
    )
    warehouse.control.table("model_quality").append(
        record.withColumn("trained_at", F.current_timestamp())
    )
