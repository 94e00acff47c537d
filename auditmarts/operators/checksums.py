"""Reconcile two copies of a table using row counts and checksums, without shuffling full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from auditmarts.functions.columns import column_named

_SIDES = ("source", "replica")
_MEASURES = ("rows", "low", "high")


def compare_by_key_range(
    source: DataFrame, replica: DataFrame, key: str, range_width: int = 1000
) -> DataFrame:
    """Return both sides' row counts and checksums, mismatched key counts and a ``matches`` flag per ``key_range``.

    A key is missing if it is only in the source, extra if it is only in the replica, and changed if its rows differ,
    including in their number of duplicates. Null keys are treated as one key in a separate range. Checksums are sums
    of 128-bit hashes over all columns, so they are order-independent and each task shuffles only one row per key.
    """
    row_hashes = _hash_rows(source, key, "source").unionByName(
        _hash_rows(replica, key, "replica"), allowMissingColumns=True
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in row_hashes.columns
        if name != "key"
    ]
    in_source = F.col("source_rows") > 0
    in_replica = F.col("replica_rows") > 0
    ranges = (
        row_hashes.groupBy("key")
        .agg(*totals)
        .groupBy(_floor_divide(F.col("key"), range_width).alias("key_range"))
        .agg(
            F.count_if(~in_replica).alias("missing_keys"),
            F.count_if(~in_source).alias("extra_keys"),
            F.count_if(
                in_source
                & in_replica
                & (_checksum_array("source") != _checksum_array("replica"))
            ).alias("changed_keys"),
            *totals,
        )
    )
    diff_columns = ["missing_keys", "extra_keys", "changed_keys"]
    checksums = [
        F.md5(_checksum_array(side).cast("string")).alias(f"{side}_checksum")
        for side in _SIDES
    ]
    matches = (F.greatest(*diff_columns) == 0).alias("matches")
    return ranges.select(
        "key_range", "source_rows", "replica_rows", *diff_columns, *checksums, matches
    )


def _hash_rows(df: DataFrame, key: str, side: str) -> DataFrame:
    hash_inputs = []
    for field in sorted(df.schema, key=lambda field: field.name):
        value = column_named(field.name)
        # Hashing skips nulls, including inside arrays, so null positions are encoded explicitly.
        hash_inputs += (
            value if isinstance(field.dataType, AtomicType) else F.to_json(value)
        ), value.isNull()
    measures = F.lit(1), *(
        F.xxhash64(F.lit(salt), *hash_inputs).cast("decimal(38,0)") for salt in (1, 2)
    )
    aliased_measures = [
        measure.alias(f"{side}_{name}") for measure, name in zip(measures, _MEASURES)
    ]
    return df.select(column_named(key).cast("long").alias("key"), *aliased_measures)


def _checksum_array(side: str) -> Column:
    return F.array(*(f"{side}_{name}" for name in _MEASURES))


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("long")
