"""Warehouse layout: one directory per layer, each containing published tables."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from auditmarts.session import run_concurrently
from auditmarts.sources.exports import SUPERSEDED, Export
from auditmarts.sources.keyed import read_current_rows
from auditmarts.sources.published import Draft, Table
from auditmarts.sources.storage import Location, create_scratch_folder


class Layer:
    """A directory of published tables. Use ``layer[name]`` to read a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def __getitem__(self, name: str) -> DataFrame:
        return read_current_rows(self.table(name))

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return the number of rows visible to readers in each named table."""
        return run_concurrently(self.spark, {name: self[name].count for name in names})

    def stage(self, tables: Mapping[str, DataFrame]) -> dict[str, Draft]:
        """Write the tables concurrently without publishing them."""
        write_tasks = {
            name: partial(self.table(name).stage, df) for name, df in tables.items()
        }
        return run_concurrently(self.spark, write_tasks)

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite the tables and return their row counts. Nothing is published if any write fails."""
        return publish_all(self.stage(tables))


def publish_all(drafts: Mapping[str, Draft]) -> dict[str, int]:
    """Publish staged tables sequentially and return their row counts."""
    return {name: draft.publish() for name, draft in drafts.items()}


class Warehouse:
    """The warehouse layers under ``root``, which defaults to a scratch directory.

    ``staging`` holds incoming tables, ``replica`` holds copies of the source tables, ``dimension`` and
    ``mart`` hold derived tables, and ``control`` holds rejected records, check results and run records.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_scratch_folder(spark, "warehouse")
        )
        self.staging = Layer(spark, f"{self.root}/staging")
        self.replica = Layer(spark, f"{self.root}/replica")
        self.dimension = Layer(spark, f"{self.root}/dimension")
        self.mart = Layer(spark, f"{self.root}/mart")
        self.control = Layer(spark, f"{self.root}/control")

    def export(self, name: str, file_format: str = "parquet") -> Export:
        """Return the export that downstream tools read from ``exports/<name>``."""
        return Export(self.spark, f"{self.root}/exports/{name}", file_format)

    def expired(self, keep: int) -> Iterator[str]:
        """Yield superseded export paths and paths used only by versions older than each table's latest ``keep``."""
        folders = [Location(self.spark, self.root)]
        for folder in folders:
            child_names = folder.children()
            if "_versions" in child_names:
                yield from Table(self.spark, folder.uri).expired(keep)
            elif folder.uri.endswith(f"/{SUPERSEDED}"):
                yield from ((folder / name).uri for name in child_names)
            elif (
                "_SUCCESS" not in child_names
                and folder.uri != f"{self.root}/checkpoints"
            ):
                folders += [folder / name for name in child_names]
