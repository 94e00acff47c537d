"""Spark runtime helpers for the operators: code distribution, Arrow batch sizing and scratch tables."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.session import where_unset
from auditmarts.sources.storage import (
    Location,
    materialize,
    materialized,
    create_scratch_folder,
)

Batches = Iterator[pa.RecordBatch]

SESSION_SETTINGS = {
    # Keep batches small: a Python worker's intermediate arrays take tens of times the memory of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.python.filterPushdown.enabled": "true",
}

# Upstream shuffle files are no longer needed once a result is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SLICE_ELEMENTS = 1 << 15
_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_app_ids: set[str] = set()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Ship the package to the executors once per application, and apply any ``SESSION_SETTINGS`` not already set."""
    for name, value in SESSION_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    sc = spark.sparkContext
    if sc.applicationId not in _prepared_app_ids and _PACKAGE_DIR.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
                )
        target = (
            Location(spark, create_scratch_folder(spark, "code"))
            / f"{_PACKAGE_DIR.name}.zip"
        )
        target.create(buffer.getvalue())
        sc.addPyFile(target.uri)
        _prepared_app_ids.add(sc.applicationId)
    return spark


class Workspace(ExitStack):
    """Manages the scratch tables of one operator run, kept on shared storage so they survive executor loss."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__()
        self.spark = prepare_session(spark)
        self._label = label

    def table(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` for use until the ``with`` block exits."""
        with where_unset(self.spark, _SHUFFLE_CLEANUP_SETTINGS):
            return self.enter_context(materialized(df, self._label))

    def result(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` for use until the application ends."""
        with where_unset(self.spark, _SHUFFLE_CLEANUP_SETTINGS):
            return materialize(df, self._label)


def compute_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the task count needed to split ``total_size`` into at most ``max_per_task`` each, minimum one per core."""
    return max(
        math.ceil(total_size / max_per_task), spark.sparkContext.defaultParallelism
    )


def make_arrow_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so it runs once even if a filter and a projection both use it."""
    return F.arrow_udf(
        lambda *columns: function(*columns), result_type
    ).asNondeterministic()


def sanitise_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any columns with the same names."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def merge_arrays(
    df: DataFrame,
    partition_fn: Callable[[Batches], np.ndarray],
    initial: np.ndarray,
    merge: np.ufunc = np.add,
) -> np.ndarray:
    """Compute one array per partition of ``df`` and reduce them, starting from ``initial``. All shapes must match.

    The arrays are split into slices that executors merge in parallel, so only the result is collected to the driver.
    """
    dtype = initial.dtype

    def to_batch(offset: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"slice": [offset], "values": [values.tobytes()]})

    def emit_slices(batches: Batches) -> Batches:
        values = partition_fn(batches).astype(dtype, copy=False).ravel()
        for offset in range(0, len(values), _SLICE_ELEMENTS):
            yield to_batch(offset, values[offset : offset + _SLICE_ELEMENTS])

    def merge_slices(batches: Batches) -> Batches:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, data in zip(*batch.to_pydict().values()):
                values = np.frombuffer(data, dtype)
                merged[offset] = (
                    merge(merged[offset], values) if offset in merged else values
                )
        return (to_batch(offset, values) for offset, values in merged.items())

    schema = "slice long, values binary"
    result = initial.flatten()
    for offset, data in (
        df.mapInArrow(emit_slices, schema)
        .repartition("slice")
        .mapInArrow(merge_slices, schema)
        .collect()
    ):
        target = result[offset : offset + _SLICE_ELEMENTS]
        merge(target, np.frombuffer(data, dtype), out=target)
    return result.reshape(initial.shape)
