"""Row-level security: determine which entities, audits and findings each user can access.

A user's access rights are normalised to *scopes*: non-overlapping subtrees of the organisation. Every path belongs
to one scope per hierarchy level, so rights and entities can be matched with an equi-join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditmarts.functions.flags import is_set
from auditmarts.functions.paths import SEPARATOR, ancestor_paths
from auditmarts.operators.joins import lookup_join
from auditmarts.plans.findings import (
    AUDIT_MEASURES,
    compute_audit_measures,
    summed_measures,
)
from auditmarts.plans.organisation import active_paths, unit_paths
from auditmarts.sources.inputs import InputFolder, TableProvider
from auditmarts.sources.storage import materialize

# Other scopes are their top node's path plus a separator, so no grant can collide with the empty string.
ROOT_SCOPE = ""

TILE_SIZE = 1000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def scopes_of_path(path: Column) -> Column:
    """Return all scopes that contain ``path``, from the root scope down to the path's own scope."""
    return F.array_prepend(F.transform(ancestor_paths(path), _scope), ROOT_SCOPE)


def user_scopes(auditor_df: DataFrame) -> DataFrame:
    """Return each active user's sorted ``scopes``, dropping grants nested under another of their grants."""
    top_level_grants = F.filter(
        "grants", lambda grant: ~_is_nested_grant(grant, F.col("grants"))
    )
    granted_scopes = F.sort_array(F.transform(top_level_grants, _scope))
    scopes = F.when(is_set(F.col("corporate")), F.array(F.lit(ROOT_SCOPE))).otherwise(
        granted_scopes
    )
    return _active_users(auditor_df).select("user_id", "email", scopes.alias("scopes"))


def visible_entities(
    auditor_df: DataFrame, universe_df: DataFrame, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return one row per user and accessible entity path.

    A user's scopes don't overlap, so the join produces no duplicates and needs no deduplication shuffle.
    """
    entities_df = active_paths(universe_df).withColumn(
        "scope", F.explode(scopes_of_path(F.col("cc_sort_order")))
    )
    rights_df = user_scopes(auditor_df).select(
        "user_id", "email", F.explode("scopes").alias("scope")
    )
    return join_by_scope(entities_df, rights_df, ["scope"], tile_side).select(
        "user_id", "cc_sort_order", "email"
    )


def join_by_scope(
    entities_df: DataFrame,
    rights_df: DataFrame,
    join_keys: list[str],
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Join each scope's entities to its users, salting both sides into buckets of about ``tile_side`` rows.

    Adaptive query execution sees only the small join inputs, not the output size. Both sides are therefore counted, and
    a large scope's bucket pairs (tiles) are spread over a fixed number of partitions, regardless of its depth.
    """

    def count_buckets(df: DataFrame, salt_col: str) -> DataFrame:
        return df.groupBy(join_keys).agg(
            F.ceil(F.count(F.lit(1)) / tile_side).alias(f"{salt_col}s")
        )

    bucket_counts_df = count_buckets(entities_df, "entity_strip").join(
        count_buckets(rights_df, "holder_strip"), join_keys
    )
    salted_keys = [*join_keys, "entity_strip", "holder_strip"]
    num_partitions = int(rights_df.sparkSession.conf.get(_SHUFFLE_PARTITIONS))

    def salt_and_replicate(
        df: DataFrame, id_col: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted_df = lookup_join(df, bucket_counts_df, join_keys, "inner").withColumn(
            salt_col, F.pmod(F.xxhash64(id_col), F.col(f"{salt_col}s"))
        )
        replicated_df = salted_df.withColumn(
            other_salt_col,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)),
        )
        return replicated_df.drop(f"{salt_col}s", f"{other_salt_col}s").repartition(
            num_partitions, *salted_keys
        )

    salted_rights_df = salt_and_replicate(
        rights_df, "user_id", "holder_strip", "entity_strip"
    )
    return (
        salt_and_replicate(entities_df, "cc_sort_order", "entity_strip", "holder_strip")
        .join(salted_rights_df, salted_keys)
        .drop(*salted_keys[-2:])
    )


def count_visible_findings(sources: TableProvider) -> DataFrame:
    """Count the distinct audits that each user can access, and their findings.

    To avoid joining users to all their audits, each user's scopes are ordered from largest to smallest. Each *step*
    adds its scope's totals minus the audits already counted in a larger scope. Each distinct step is computed once,
    so users with, say, the same two divisions and a small individual grant share the expensive computation.
    """
    user_scopes_df = user_scopes(sources["auditor"]).select(
        "user_id", F.explode_outer("scopes").alias("scope")
    )
    scope_audits_df = materialize(
        _audits_by_scope(sources, user_scopes_df), "scope-audits"
    )
    steps_df = materialize(
        build_scope_steps(user_scopes_df, scope_audits_df), "scope-steps"
    )
    candidates_df = find_overlap_candidates(steps_df, scope_audits_df)
    overlaps_df = (
        lookup_join(
            candidates_df, scope_audits_df, ["scope", "auditing_id"], "left_semi"
        )
        .drop("scope")
        .distinct()
    )
    overlap_totals_df = overlaps_df.groupBy("step").agg(
        *(F.sum(name).alias(f"surplus_{name}") for name in AUDIT_MEASURES)
    )
    net_totals = [
        F.sum(F.zeroifnull(name) - F.zeroifnull(f"surplus_{name}")).alias(name)
        for name in AUDIT_MEASURES
    ]
    return (
        lookup_join(steps_df, overlap_totals_df, "step")
        .groupBy("user_id")
        .agg(*net_totals)
    )


def build_scope_steps(
    user_scopes_df: DataFrame, scope_audits_df: DataFrame
) -> DataFrame:
    """Return each user scope with its totals, the user's ``larger`` scopes, and a ``step`` hash of all these scopes."""
    size_window = Window.partitionBy("user_id").orderBy(F.desc("audits"), "scope")
    larger_scopes = F.collect_list("scope").over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = lookup_join(
        user_scopes_df,
        scope_audits_df.groupBy("scope").agg(*summed_measures()),
        "scope",
    ).withColumn("larger", larger_scopes)
    return totals_df.withColumn(
        "step",
        F.unhex(F.sha2(F.to_json(F.array_append("larger", F.col("scope"))), 256)),
    )


def find_overlap_candidates(
    steps_df: DataFrame, scope_audits_df: DataFrame
) -> DataFrame:
    """Return each distinct step's audits, once per larger ``scope`` that may already have counted them."""
    later_steps_df = (
        steps_df.where(F.size("larger") > 0)
        .select("step", "scope", "larger")
        .distinct()
    )
    step_audits_df = lookup_join(later_steps_df, scope_audits_df, "scope", "inner")
    return step_audits_df.select(
        "step", F.explode("larger").alias("scope"), "auditing_id", *AUDIT_MEASURES
    )


def find_redundant_grants(auditor_df: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Return active users' grants that can be revoked without changing their effective access.

    ``reason`` is the first that applies: 'no_entity' if there is no active entity at or below the path,
    'corporate' if the user already has full access, and 'covered' if it is nested under another of their grants.
    """
    grant = F.col("granted_path")
    redundancy_reason = F.when(is_set(F.col("corporate")), "corporate").when(
        _is_nested_grant(grant, F.col("grants")), "covered"
    )
    grants_df = (
        _active_users(auditor_df)
        .withColumn("granted_path", F.explode("grants"))
        .select(
            "user_id",
            "email",
            grant,
            _scope(grant).alias("scope"),
            redundancy_reason.alias("needless"),
        )
    )
    entity_scopes_df = active_paths(universe_df).select(
        F.explode(scopes_of_path(F.col("cc_sort_order"))).alias("scope")
    )
    reason = F.when(F.col("count").isNull(), "no_entity").otherwise(F.col("needless"))
    joined_df = lookup_join(
        grants_df, entity_scopes_df.groupBy("scope").count(), "scope"
    )
    return joined_df.where(reason.isNotNull()).select(
        "user_id", "email", grant, reason.alias("reason")
    )


def _active_users(auditor_df: DataFrame) -> DataFrame:
    users_df = auditor_df.where(is_set(F.col("active"))).withColumnRenamed(
        "id", "user_id"
    )
    return users_df.withColumn(
        "grants", F.array_distinct(F.array_compact("granted_paths"))
    )


def _is_nested_grant(grant: Column, grants: Column) -> Column:
    return F.exists(grants, lambda other: grant.startswith(_scope(other)))


def _audits_by_scope(sources: TableProvider, user_scopes_df: DataFrame) -> DataFrame:
    paths_df = unit_paths(sources["audit_universe"])
    links_df = lookup_join(
        sources["contains_pu"].distinct(), paths_df, "planning_unit_id", "inner"
    )
    measures_df = lookup_join(
        links_df,
        compute_audit_measures(sources["auditing"], sources["issue"]),
        "auditing_id",
        "inner",
    )
    scope = F.explode(scopes_of_path(F.col("cc_sort_order"))).alias("scope")
    scoped_df = measures_df.select(scope, "auditing_id", *AUDIT_MEASURES)
    return lookup_join(
        scoped_df, user_scopes_df.select("scope").distinct(), "scope", "left_semi"
    ).distinct()


def _scope(path: Column) -> Column:
    return F.concat(path, F.lit(SEPARATOR))


def secured_finding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the audits and findings that each active user can access."""
    return count_visible_findings(InputFolder(spark, data_dir))


def idle_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grants that add no access because they are mistyped, outdated or redundant."""
    sources = InputFolder(spark, data_dir)
    return find_redundant_grants(sources["auditor"], sources["audit_universe"])
