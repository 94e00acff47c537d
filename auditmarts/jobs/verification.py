"""Post-load validation that checks every replica against its source and reports mismatched key ranges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.jobs.outcome import Outcome, conclude
from auditmarts.jobs.replication import MANUAL_ADJUSTMENTS, applicable, replicate_tables
from auditmarts.operators.checksums import compare_by_key_range
from auditmarts.operators.conform import REJECTED, conform_to_schema
from auditmarts.operators.corrections import Correction, apply_corrections
from auditmarts.operators.joins import union_all
from auditmarts.plans.catalog import target_columns, target_schema
from auditmarts.sources.inputs import (
    SOURCE_TABLES,
    InputFolder,
    LaterState,
    TableProvider,
    literal_rows,
)
from auditmarts.sources.warehouse import Warehouse

REPLICA_KEYS = dict.fromkeys(SOURCE_TABLES, "id") | {"contains_pu": "auditing_id"}


def reconcile_replicas(
    sources: TableProvider,
    catalog: DataFrame,
    warehouse: Warehouse,
    keys: Mapping[str, str] = REPLICA_KEYS,
    range_width: int = 1000,
    adjustments: Mapping[str, Sequence[Correction]] = MANUAL_ADJUSTMENTS,
) -> Outcome:
    """Compare the published replicas with the expected result of loading ``sources``.

    ``keys`` maps each table to its integer key column. Writes one row per key range to the control table
    ``replica_ranges`` and one row per table to ``replica_verdicts``.
    """
    columns_by_table = target_columns(catalog, list(keys))

    def compare_table(name: str) -> DataFrame:
        source_df = sources[name]
        schema = target_schema(columns_by_table[name], source_df.schema)
        conformed_df = conform_to_schema(source_df, schema).drop(REJECTED)
        expected_df = apply_corrections(
            conformed_df, applicable(adjustments.get(name, ()), schema)
        )
        comparison_df = compare_by_key_range(
            expected_df, warehouse.replica[name], keys[name], range_width
        )
        return comparison_df.select(F.lit(name.lower()).alias("table_name"), "*")

    report = warehouse.control.table("replica_ranges")
    row_count = report.replace(union_all(map(compare_table, keys)))
    mismatch_counts = dict(
        report.read().where(~F.col("matches")).groupBy("table_name").count().collect()
    )
    results = [
        (name, mismatch_counts.get(name, 0), name not in mismatch_counts)
        for name in map(str.lower, keys)
    ]
    result_schema = "table_name string, differing_ranges bigint, passed boolean"
    warehouse.control.table("replica_verdicts").replace(
        literal_rows(warehouse.spark, results, result_schema)
    )
    return Outcome({"replica_ranges": row_count}, failed=tuple(sorted(mismatch_counts)))


def replica_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load any missing replicas, then compare the replicas with the latest source state by key range."""
    warehouse = Warehouse(spark, output_dir)
    catalog = InputFolder(spark, data_dir)["catalog_columns"]
    sources = InputFolder(spark, data_dir, declared=False)
    if missing_tables := [
        name for name in SOURCE_TABLES if not warehouse.replica.table(name).exists()
    ]:
        replicate_tables(sources, catalog, warehouse, missing_tables)
    keys = {
        name: key
        for name, key in REPLICA_KEYS.items()
        if warehouse.replica.table(name).exists()
    }
    failed_tables = reconcile_replicas(
        LaterState(sources), catalog, warehouse, keys
    ).failed
    conclude(
        "replica_reconciliation",
        [*failed_tables, *sorted(REPLICA_KEYS.keys() - keys.keys())],
        strict,
    )
    return warehouse.control["replica_ranges"]
