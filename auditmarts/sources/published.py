"""Versioned tables with atomic commits.

Overwriting a folder in place deletes the old data before the new data exists. Instead, each write goes to a new
folder and is published by creating a small manifest file that lists the table's current folders::

    <table>/_versions/0000000002.json
    <table>/rows-<random>/part-*.parquet

A table supports one writer at a time. Superseded folders are retained so that in-flight reads don't fail;
``expired`` lists those that can be deleted.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditmarts.sources.inputs import literal_rows
from auditmarts.sources.storage import Location, ManagedFolder

_SEGMENT = "table_segment"


@dataclass(frozen=True)
class Version:
    """A table snapshot: the data folder of each segment, plus writer-supplied metadata in ``notes``."""

    number: int = 0
    schema: dict | None = None
    segments: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Table:
    """A published table under ``path``, created on first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = Location(spark, f"{self.path}/_versions")

    def version(self) -> Version:
        """Return the current version; its number is 0 if nothing has been published."""
        latest_manifest = self._versions.last_match("*.json")
        return (
            Version(**json.loads(latest_manifest.read_text()))
            if latest_manifest
            else Version()
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self, segments: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``segments``; later writes don't affect the result."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        folders = [
            folder
            for name, folder in version.segments.items()
            if segments is None or name in segments
        ]
        return self._scan(version.schema, folders)

    def live_folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return [f"{self.path}/{folder}" for folder in self.version().segments.values()]

    def expired(self, keep: int) -> list[str]:
        """List the manifests and data folders not needed by the latest ``keep`` versions (at least one is kept)."""
        manifests = [
            self._versions / name
            for name in self._versions.children()
            if name.endswith(".json")
        ]
        stale = manifests[: -max(keep, 1)]
        retained = manifests[-max(keep, 1) :]

        def get_data_folders(version_files: list[Location]) -> set[str]:
            segment_maps = (
                Version(**json.loads(file.read_text())).segments
                for file in version_files
            )
            return {
                folder.partition("/")[0]
                for segments in segment_maps
                for folder in segments.values()
            }

        return [
            f"{self.path}/{name}"
            for name in sorted(get_data_folders(stale) - get_data_folders(retained))
        ] + [file.uri for file in stale]

    def create(self, schema: str | StructType) -> "Table":
        """Create an empty table if it doesn't exist."""
        return self if self.exists() else self.clear(schema)

    def clear(self, schema: str | StructType, notes: Mapping | None = None) -> "Table":
        """Publish an empty version, discarding the previous ``notes``."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._commit(
            Version(
                self.version().number + 1,
                schema.toNullable().jsonValue(),
                notes=dict(notes or {}),
            )
        )
        return self

    def stage(self, df: DataFrame, segment: Column | None = None) -> "Draft":
        """Write ``df`` to a new folder without making it visible to readers.

        If ``segment``, an integer column of bounded cardinality, is given, the output is partitioned by it and
        each segment can later be read or replaced independently.
        """
        base = self.version()
        folder = ManagedFolder(self.spark, self.path, "rows")
        observation = Observation()
        row_count = F.count(F.lit(1)).alias("row_count")
        if segment is None:
            writer = df.observe(observation, row_count).write
        else:
            segmented_df = df.withColumn(_SEGMENT, segment).hint("rebalance", _SEGMENT)
            segment_values = F.collect_set(_SEGMENT).alias("segments")
            writer = segmented_df.observe(
                observation, row_count, segment_values
            ).write.partitionBy(_SEGMENT)
        try:
            writer.parquet(folder.uri)
        except Exception:
            folder.remove()
            raise
        if segment is None:
            segments = (
                {folder.name: folder.name} if observation.get["row_count"] else {}
            )
        else:
            segments = {
                str(value): f"{folder.name}/{_SEGMENT}={value}"
                for value in observation.get["segments"]
            }
        schema = df.schema.toNullable().jsonValue()
        return Draft(self, base, folder, schema, segments, observation.get["row_count"])

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> int:
        """Overwrite the table with ``df``, which may derive from the table itself, and return the row count."""
        return self.stage(df).publish(notes=notes)

    def append(self, df: DataFrame, notes: Mapping | None = None) -> int:
        """Append ``df`` without rewriting existing data, and return the number of rows added."""
        return self.stage(df).publish(replacing=(), notes=notes)

    def _scan(self, schema: dict, folders: Collection[str]) -> DataFrame:
        if not folders:
            return literal_rows(self.spark, [], StructType.fromJson(schema))
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _commit(self, version: Version) -> None:
        (self._versions / f"{version.number:010d}.json").create_text(
            json.dumps(asdict(version))
        )


@dataclass(frozen=True)
class Draft:
    """A staged write that can be validated before it is published."""

    table: Table
    base: Version
    folder: ManagedFolder
    schema: dict
    segments: dict[str, str]
    row_count: int

    def read(self) -> DataFrame:
        return self.table._scan(self.schema, self.segments.values())

    def publish(
        self, replacing: Collection[str] | None = None, notes: Mapping | None = None
    ) -> int:
        """Commit the staged rows, replacing the named segments (all by default), and return the staged row count.

        Raises ``FileExistsError`` if another writer has published since the rows were staged.
        """
        retained = {}
        if replacing is not None:
            if self.base.number and self.schema != self.base.schema:
                self.discard()
                raise ValueError(
                    f"the rows don't have the columns and types of {self.table.path}"
                )
            retained = {
                name: folder
                for name, folder in self.base.segments.items()
                if name not in replacing
            }
        merged_notes = {**self.base.notes, **(notes or {})}
        self.table._commit(
            Version(
                self.base.number + 1,
                self.schema,
                retained | self.segments,
                merged_notes,
            )
        )
        return self.row_count

    def discard(self) -> None:
        self.folder.remove()
