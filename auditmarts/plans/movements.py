"""Detect changes between two source snapshots and classify their causes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditmarts.functions.flags import is_set
from auditmarts.operators.joins import lookup_join, union_all
from auditmarts.plans.organisation import active_paths, map_audits_to_divisions
from auditmarts.plans.security import (
    ROOT_SCOPE,
    join_by_scope,
    scopes_of_path,
    user_scopes,
)
from auditmarts.sources.inputs import InputFolder, LaterState, TableProvider


def diff_access(earlier: TableProvider, later: TableProvider) -> DataFrame:
    """Return the entity access each user 'gained' or 'lost' between two snapshots, with the first matching cause.

    The cause is 'user' if the user is not active in the other snapshot, 'entity' if the path is not an active entity
    there, 'corporate' if the access comes from the root scope, and 'grant' otherwise. Neither security table is built
    in full: a scope that a user holds in both snapshots is joined only to added or removed entities.
    """
    snapshot_pairs = {"gained": (later, earlier), "lost": (earlier, later)}
    rights_df, entities_df = (
        union_all(
            build(*pair).withColumn("change_type", F.lit(change))
            for change, pair in snapshot_pairs.items()
        )
        for build in (_candidate_rights, _candidate_entities)
    )
    path = F.col("cc_sort_order")
    cause = (
        F.when(F.col("other_scopes").isNull(), "user")
        .when(~F.col("lasts"), "entity")
        .when(F.arrays_overlap("other_scopes", scopes_of_path(path)), None)
        .when(F.col("scope") == ROOT_SCOPE, "corporate")
        .otherwise("grant")
    )
    joined_df = join_by_scope(
        entities_df, rights_df, ["change_type", "scope", "held_in_both"]
    )
    return joined_df.select(
        "user_id", path, "change_type", cause.alias("cause"), "email"
    ).dropna(subset="cause")


def _candidate_rights(own: TableProvider, other: TableProvider) -> DataFrame:
    other_df = user_scopes(other["auditor"]).select(
        "user_id", F.coalesce("scopes", F.array()).alias("other_scopes")
    )
    rights_df = (
        user_scopes(own["auditor"])
        .join(other_df, "user_id", "left")
        .withColumn("scope", F.explode("scopes"))
    )
    is_covered = F.exists(
        "other_scopes", lambda scope: F.col("scope").startswith(scope)
    )
    return rights_df.drop("scopes").withColumn(
        "held_in_both", F.coalesce(is_covered, F.lit(False))
    )


def _candidate_entities(own: TableProvider, other: TableProvider) -> DataFrame:
    other_df = active_paths(other["audit_universe"]).withColumn("lasts", F.lit(True))
    paths_df = (
        active_paths(own["audit_universe"])
        .join(other_df, "cc_sort_order", "left")
        .fillna(False, "lasts")
    )
    held_in_both_values = F.when(F.col("lasts"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    scoped_df = paths_df.withColumn(
        "scope", F.explode(scopes_of_path(F.col("cc_sort_order")))
    )
    return scoped_df.withColumn("held_in_both", F.explode(held_in_both_values))


def roll_findings_forward(earlier: TableProvider, later: TableProvider) -> DataFrame:
    """Reconcile each division's opening and closing counts of open findings between two snapshots.

    An open finding counts in every division of its audit. Additions are raised, reopened or moved in, and removals are
    deleted, closed or moved out, depending on whether the finding is absent, closed or open in the other snapshot.
    """
    opening_df = _open_findings_with_other_state(earlier, later, "was")
    closing_df = _open_findings_with_other_state(later, earlier, "is")
    opening, closing = F.col("was"), F.col("is")
    additions = {"raised": "absent", "reopened": "closed", "moved_in": "open"}
    removals = {"closed": "closed", "deleted": "absent", "moved_out": "open"}
    return (
        opening_df.join(closing_df, ["id", "division"], "full")
        .groupBy("division")
        .agg(
            F.count(opening).alias("opening"),
            *(
                F.count_if(opening.isNull() & (closing == status)).alias(name)
                for name, status in additions.items()
            ),
            *(
                F.count_if(closing.isNull() & (opening == status)).alias(name)
                for name, status in removals.items()
            ),
            F.count(closing).alias("closing"),
        )
    )


def _open_findings_with_other_state(
    own: TableProvider, other: TableProvider, status_col: str
) -> DataFrame:
    """Return one row per open finding and division, with its status in the ``other`` snapshot as ``status_col``."""
    is_closed = is_set(F.col("closed"))
    other_status_df = other["issue"].select(
        "id", F.when(is_closed, "closed").otherwise("open").alias(status_col)
    )
    findings_df = (
        own["issue"]
        .where(~is_closed)
        .select("id", "auditing_id")
        .join(other_status_df, "id", "left")
    )
    return lookup_join(
        findings_df.fillna("absent", status_col),
        map_audits_to_divisions(own),
        "auditing_id",
        "inner",
    ).drop("auditing_id")


def security_map_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the entity access that users gained or lost between two loads, with the cause."""
    sources = InputFolder(spark, data_dir)
    return diff_access(sources, LaterState(sources))


def open_findings_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each division's open finding count between two loads."""
    sources = InputFolder(spark, data_dir)
    return roll_findings_forward(sources, LaterState(sources))
