"""Join operators for data with skewed keys.

No broadcast hints are used. Spark broadcasts a side once runtime statistics show that it is small, and
otherwise shuffles; these operators structure the shuffle join so that adaptive query execution (AQE)
can split skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS_PER_KEY = 128


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df`` without duplicating the key columns.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream step
    relies on the join's partitioning. A plain equi-join breaks that condition when ``lookup_df`` was
    aggregated by the same key. Null-safe equality partitions by derived keys, which no aggregation or
    window shares. Another ``lookup_join`` on the same key does share them, so don't chain two directly.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_looked_up_{key}" for key in join_keys}
    if not nulls_match:
        keys_not_null = reduce(and_, [F.col(key).isNotNull() for key in join_keys])
        lookup_df = lookup_df.where(keys_not_null)
        df = df.where(keys_not_null) if how in ("inner", "left_semi") else df
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence,
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run ``lookup_join``, salting the rows of ``hot_keys`` with a hash of their ``salt_columns``.

    AQE only splits partitions of hundreds of compressed megabytes, too high a threshold when the join
    fans out or widens its rows. The lookup rows for a hot key are replicated to every salt bucket.
    """
    if not hot_keys:
        return lookup_join(df, lookup_df, key, how)
    num_buckets = F.when(
        F.col(key).isin(list(hot_keys)), SALT_BUCKETS_PER_KEY
    ).otherwise(1)
    salted_df = df.withColumn("_shard", F.pmod(F.hash(*salt_columns), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return lookup_join(salted_df, replicated_df, [key, "_shard"], how).drop("_shard")


def left_join_children(
    parents: DataFrame, children: DataFrame, key: str, keys_in: DataFrame | None = None
) -> DataFrame:
    """Left-join ``parents`` to ``children``, where one parent may have most of the children.

    AQE can't split the nullable side of an outer join, so this inner-joins children to parents and then
    unions the childless parents. ``keys_in`` is an optional, cheaper source of the children's keys.
    """
    child_keys = (children if keys_in is None else keys_in).select(key).distinct()
    unmatched_parents = parents.join(child_keys, key, "left_anti")
    return lookup_join(children, parents, key, "inner").unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name; they must all have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
