"""Resolve parent links into root-to-node ancestor chains, handling any depth, orphans and cycles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from auditmarts.operators.joins import lookup_join
from auditmarts.sources.storage import materialize

_HOPS_PER_PASS = 3


def is_root(parent_id: Column) -> Column:
    """Check whether ``parent_id`` is null or 0, the value replication writes for a node with no parent."""
    return parent_id.isNull() | (parent_id == 0)


def resolve_ancestor_chains(
    nodes: DataFrame, chain_columns: Sequence[str]
) -> DataFrame:
    """Add a ``chain`` array holding the ``chain_columns`` of each node from the root to the current node.

    ``nodes`` must have a unique ``id`` and a ``parent_id``. The chain is null for a node that reaches no
    root because an ancestor is missing or because it is in or below a cycle.

    Uses pointer jumping: each node tracks its partial chain and the id of the next ancestor. Each pass
    prepends its ancestors' partial chains, quadrupling the maximum chain length, so the number of passes
    is logarithmic in the depth. Once no resolved chain has that maximum length, no deeper node can exist,
    and any unresolved node is in or below a cycle.
    """
    chains = nodes.select(
        "*",
        F.array(F.struct(*chain_columns)).alias("chain"),
        F.when(~is_root(F.col("parent_id")), F.col("parent_id")).alias("above"),
    )
    is_resolved = F.col("above").isNull()
    max_chain_length = 1
    while True:
        observation = Observation()
        extended_chains = _extend_chains(chains).observe(
            observation,
            F.count_if(~is_resolved).alias("climbing"),
            F.max(F.when(is_resolved, F.array_size("chain"))).alias("deepest"),
        )
        chains = materialize(extended_chains, "chains")
        max_chain_length *= _HOPS_PER_PASS + 1
        if (
            not observation.get["climbing"]
            or observation.get["deepest"] != max_chain_length
        ):
            return chains.select(
                *nodes.columns, F.when(is_resolved, F.col("chain")).alias("chain")
            )


def _extend_chains(chains: DataFrame) -> DataFrame:
    """Prepend the next ancestors' partial chains; a missing ancestor sets ``chain`` and ``above`` to null."""
    ancestors = chains.select("id", "chain", "above").toDF(
        "target", "upper_chain", "upper_above"
    )
    node_columns = chains.drop("chain", "above").columns
    is_resolved = F.col("above").isNull()
    for _ in range(_HOPS_PER_PASS):
        # Resolved nodes join on their own id to avoid skew on a null join key.
        chains = lookup_join(
            chains.withColumn("target", F.coalesce("above", "id")), ancestors, "target"
        ).select(
            *node_columns,
            F.when(is_resolved, F.col("chain"))
            .otherwise(F.concat("upper_chain", "chain"))
            .alias("chain"),
            F.when(~is_resolved, F.col("upper_above")).alias("above"),
        )
    return chains


def build_level_columns(names: Column, num_levels: int) -> list[Column]:
    """Build columns ``level_1`` onward from a root-first array of names; levels past its end are null."""
    return [
        F.get(names, index).alias(f"level_{index + 1}") for index in range(num_levels)
    ]


def filter_leaves(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``id`` has no children in ``nodes``."""
    parent_ids = (
        nodes.where(~is_root(F.col("parent_id")))
        .select(F.col("parent_id").alias("id"))
        .distinct()
    )
    return df.join(parent_ids, "id", "left_anti")
