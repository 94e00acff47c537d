"""Exports: plain folders of Parquet or JSON files at a fixed path, for consumers that don't use this library."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditmarts.sources.storage import Location, ManagedFolder

# Spark's JSON defaults would omit null fields and truncate timestamps to milliseconds.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}
SUPERSEDED = "_superseded"

_SCHEMA_FILE = "_schema"


class Export:
    """An export at ``path``. JSON output is JSON Lines, which unlike an array can be written and read in parallel."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.file_format = file_format
        self._folder = Location(spark, path)
        self.path = self._folder.uri

    def read(self) -> DataFrame:
        schema = StructType.fromJson(
            json.loads((self._folder / _SCHEMA_FILE).read_text())
        )
        return self.spark.read.load(
            self.path, self.file_format, schema, **FORMAT_OPTIONS[self.file_format]
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the export with ``df`` and return the row count.

        Data is written to a staging folder and renamed into place, so a failure preserves the previous export. The
        replaced export moves to the sibling folder ``_superseded``. Raises ``FileExistsError`` if the target folder
        is neither empty nor an export.
        """
        with self.replacing(df) as row_count:
            return row_count

    @contextmanager
    def replacing(self, df: DataFrame) -> Iterator[int]:
        """Like ``replace``, but commit the staged data only after the ``with`` block succeeds."""
        existing_files = self._folder.children()
        if existing_files and _SCHEMA_FILE not in existing_files:
            raise FileExistsError(f"{self.path} holds files that are no export")
        parent = self._folder.parent()
        observation = Observation()
        staging_folder = ManagedFolder(self.spark, parent.uri, "pending")
        try:
            observed_df = df.observe(observation, F.count(F.lit(1)).alias("row_count"))
            observed_df.write.save(
                staging_folder.uri, self.file_format, **FORMAT_OPTIONS[self.file_format]
            )
            (staging_folder / _SCHEMA_FILE).create_text(df.schema.json())
            yield observation.get["row_count"]
        except Exception:
            staging_folder.remove()
            raise
        if self._folder.exists():
            self._folder.move_to(
                parent
                / SUPERSEDED
                / f"{self.path.rpartition('/')[2]}-{uuid.uuid4().hex}"
            )
        staging_folder.move_to(self._folder)
