"""Build the organisation hierarchy, the entity master list and the audit-to-division bridge table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.functions.flags import is_set
from auditmarts.functions.paths import (
    NO_DIVISION,
    business_unit_path,
    classify_division,
)
from auditmarts.operators.hierarchy import resolve_ancestor_chains, build_level_columns
from auditmarts.operators.joins import lookup_join, left_join_children
from auditmarts.sources.inputs import InputFolder, TableProvider

BUSINESS_UNIT = "Business Unit"
LOCATION_COLUMNS = ("city", "postal_code", "country", "country_code")
DRILL_DOWN_LEVELS = 6


def list_active_entities(universe_df: DataFrame) -> DataFrame:
    """Return the deduplicated master list of active entities with their path, name, type and location."""
    active_df = universe_df.where(is_set(F.col("active")))
    return active_df.select(
        "cc_sort_order", "entity_name", "au_type", *LOCATION_COLUMNS
    ).distinct()


def active_paths(universe_df: DataFrame) -> DataFrame:
    """Return the distinct non-null paths of active entities."""
    path = F.col("cc_sort_order")
    return (
        universe_df.where(is_set(F.col("active")) & path.isNotNull())
        .select(path)
        .distinct()
    )


def business_units(entities_df: DataFrame) -> DataFrame:
    return entities_df.where(F.col("au_type") == BUSINESS_UNIT)


def resolve_entity_chains(universe_df: DataFrame) -> DataFrame:
    """Return each node with its root-to-node ``chain`` of ids and names, which is null if no root is reachable."""
    return resolve_ancestor_chains(
        universe_df.select("id", "parent_id", "entity_name"), ["id", "entity_name"]
    )


def list_ancestors(chains_df: DataFrame) -> DataFrame:
    """Return each node's depth, root and ancestors. Nodes with no reachable root are flagged, not dropped."""
    chain = F.col("chain")
    return chains_df.select(
        "id",
        chain.isNotNull().alias("resolved"),
        F.get(chain, 0)["id"].alias("root_id"),
        F.array_size(chain).alias("depth"),
        chain["id"].alias("ancestor_ids"),
        chain["entity_name"].alias("ancestor_names"),
    )


def flatten_entities(
    chains_df: DataFrame, levels: int = DRILL_DOWN_LEVELS
) -> DataFrame:
    """Flatten each node's top ``levels`` ancestors into one name column per level."""
    names = F.col("chain")["entity_name"]
    return chains_df.select(
        "id",
        "entity_name",
        F.array_size(names).alias("depth"),
        *build_level_columns(names, levels)
    )


def unit_paths(universe_df: DataFrame) -> DataFrame:
    """Return the path of each planning unit, including inactive units, if an active entity still has that path."""
    units_df = universe_df.select(
        F.col("id").alias("planning_unit_id"), "cc_sort_order"
    )
    return lookup_join(
        units_df, active_paths(universe_df), "cc_sort_order", "left_semi"
    )


def link_audits_to_divisions(sources: TableProvider) -> DataFrame:
    """Build the bridge table from each audit to the paths it covers and their divisions.

    Every audit is included. An audit with no links, or with links that match no active path, gets one row
    with a null path.
    """
    audits_df = sources["auditing"].select(F.col("id").alias("auditing_id"))
    links_df = sources["contains_pu"]
    resolved_df = lookup_join(
        links_df, unit_paths(sources["audit_universe"]), "planning_unit_id"
    )
    audit_paths_df = resolved_df.select("auditing_id", "cc_sort_order").distinct()
    bridge_df = left_join_children(
        audits_df, audit_paths_df, "auditing_id", keys_in=links_df
    )
    return bridge_df.withColumn("division", classify_division(F.col("cc_sort_order")))


def audit_divisions(bridge_df: DataFrame) -> DataFrame:
    """Return each audit's distinct divisions. Join on these instead of paths to avoid double-counting measures."""
    return bridge_df.select("auditing_id", "division").distinct()


def map_audits_to_divisions(sources: TableProvider) -> DataFrame:
    """Return the rows of ``audit_divisions`` without building the bridge table, for reports that need no paths.

    An audit has at most a dozen divisions regardless of how many units it covers, so links are partially aggregated
    before the shuffle by audit. The links and audits are each scanned once.
    """
    resolved_df = lookup_join(
        sources["contains_pu"],
        unit_paths(sources["audit_universe"]),
        "planning_unit_id",
    )
    divisions = F.collect_set(classify_division(F.col("cc_sort_order"))).alias(
        "divisions"
    )
    audits_df = sources["auditing"].select(F.col("id").alias("auditing_id"))
    joined_df = audits_df.join(
        resolved_df.groupBy("auditing_id").agg(divisions), "auditing_id", "left"
    )
    return joined_df.select(
        "auditing_id",
        F.explode(F.coalesce("divisions", F.lit([NO_DIVISION]))).alias("division"),
    )


def assign_business_units(master_list_df: DataFrame) -> DataFrame:
    """Each entity's division, and the business unit whose path is the start of the entity's."""
    path = F.col("cc_sort_order")
    units_df = business_units(master_list_df).select(
        path.alias("unit_path"), F.col("entity_name").alias("business_unit")
    )
    entities_df = master_list_df.select(
        path,
        classify_division(path).alias("division"),
        business_unit_path(path).alias("unit_path"),
    )
    return lookup_join(entities_df, units_df, "unit_path").drop("unit_path")


def auditing_to_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisation units and divisions that each audit covers."""
    return link_audits_to_divisions(InputFolder(spark, data_dir))


def entity_master_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active entities with their path, type and location."""
    return list_active_entities(InputFolder(spark, data_dir)["audit_universe"])


def division_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The division and business unit of every entity."""
    return assign_business_units(entity_master_list(spark, data_dir))


def entity_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the organisation's parent-child hierarchy into each node's depth, root and ancestors."""
    return list_ancestors(
        resolve_entity_chains(InputFolder(spark, data_dir)["audit_universe"])
    )


def entity_tree_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the organisation hierarchy into one name column per level for drill-down."""
    return flatten_entities(
        resolve_entity_chains(InputFolder(spark, data_dir)["audit_universe"])
    )
