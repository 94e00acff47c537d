"""Record versioning: deduplication by key, snapshot diffs and SCD Type 2 history.

A *snapshot* is a full copy of a table. Each record has its snapshot's name in the ``snapshot`` column, and
``snapshots`` lists the names to process in order; a listed snapshot with no records is treated as empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditmarts.operators.joins import lookup_join
from auditmarts.sources.inputs import literal_rows


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the max row per key by ``order_by``, nulls lowest; each task shuffles only one row per key."""
    value_columns = [name for name in df.columns if name not in keys]
    max_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(df.columns)


def diff_snapshots(records: DataFrame, snapshots: Sequence[str], key: str) -> DataFrame:
    """Return the keys 'inserted', 'deleted' or 'updated' in each snapshot relative to the previous one.

    Every record is counted on the new side of its own snapshot and on the old side of the next, so all
    comparisons take two aggregations and no self-join. A key's versions are compared as a set.
    """
    value_columns = [name for name in records.columns if name not in ("snapshot", key)]
    snapshot_pairs = list(zip(snapshots, snapshots[1:]))
    comparison_rows = [
        (name, newer, older, name == newer)
        for older, newer in snapshot_pairs
        for name in (older, newer)
    ]
    comparisons = literal_rows(
        records.sparkSession,
        comparison_rows,
        "snapshot string, newer string, older string, is_new boolean",
    )
    in_new, in_old = F.col("in_new"), F.col("in_old")
    change_type = (
        F.when(~F.bool_or(in_old), "inserted")
        .when(~F.bool_or(in_new), "deleted")
        .when(F.bool_or(in_new != in_old), "updated")
    )
    return (
        lookup_join(records, comparisons, "snapshot", "inner")
        .groupBy("newer", "older", key, *value_columns)
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
        )
        .groupBy(
            F.col("newer").alias("snapshot"),
            key,
            F.col("older").alias("previous_snapshot"),
        )
        .agg(change_type.alias("change_type"))
        .where(F.col("change_type").isNotNull())
    )


def extend_history(
    current_versions: DataFrame, records: DataFrame, snapshots: Sequence[str]
) -> DataFrame:
    """Extend a history's ``current_versions`` with any number of later snapshots in one pass.

    Returns one row per version and run of consecutive snapshots. ``valid_from`` is the run's first snapshot
    and ``valid_to`` the first one after it, or null. Each window partition has at most one row per snapshot.
    """
    version_columns = [name for name in records.columns if name != "snapshot"]
    incoming_df = lookup_join(
        records.distinct(),
        _build_timeline(records.sparkSession, snapshots),
        "snapshot",
        "inner",
    )
    existing_df = current_versions.withColumns(
        {"position": F.lit(0), "valid_to": F.lit(snapshots[0])}
    )
    combined_df = incoming_df.withColumnRenamed("snapshot", "valid_from").unionByName(
        existing_df
    )
    run_id = F.col("position") - F.row_number().over(
        Window.partitionBy(version_columns).orderBy("position")
    )
    return (
        combined_df.withColumn("run", run_id)
        .groupBy(*version_columns, "run")
        .agg(
            F.min_by("valid_from", "position").alias("valid_from"),
            F.max_by("valid_to", "position").alias("valid_to"),
        )
        .drop("run")
    )


def rewind_history(history: DataFrame, snapshot: str) -> DataFrame:
    """Roll back the history to its state before ``snapshot``, assuming snapshots are ordered by name."""
    prior_versions = history.where(F.col("valid_from") < snapshot)
    return prior_versions.withColumn(
        "valid_to", F.when(F.col("valid_to") < snapshot, F.col("valid_to"))
    )


def _build_timeline(spark: SparkSession, snapshots: Sequence[str]) -> DataFrame:
    rows = zip(snapshots, range(1, len(snapshots) + 1), [*snapshots[1:], None])
    return literal_rows(spark, rows, "snapshot string, position int, valid_to string")
