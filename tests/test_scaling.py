"""Tests that query plans scale to large and skewed tables."""

import inspect
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from auditmarts.entry_points import discover_entry_points
from auditmarts.operators.joins import (
    lookup_join,
    salted_lookup_join,
    left_join_children,
)
from auditmarts.plans import landing, repeats, security, timing
from auditmarts.plans.freshness import check_task_freshness
from auditmarts.plans.organisation import (
    audit_divisions,
    auditing_to_division,
    map_audits_to_divisions,
    entity_master_list,
)
from auditmarts.sources.inputs import InputFolder, literal_rows
from tests.support import explain_plan, rows_of, table

REPORTS = [
    name
    for name, run in discover_entry_points().items()
    if "output_dir" not in inspect.signature(run).parameters
]

# Make a few megabytes of data behave like tables too large to broadcast or process in a single task.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def make_skewed_rows(spark, num_rows: int = 180_000):
    """Build a skewed DataFrame in which about a third of the rows have key 1."""
    key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 5000)
    return spark.range(num_rows, numPartitions=8).withColumn("k", key)


def largest_partition_share(df) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def count_shuffled_rows(df, *columns: str) -> int:
    """Execute ``df`` and count the rows written by shuffles containing all of ``columns``. AQE must be disabled."""

    def count_in_subtree(node) -> int:
        is_matching_exchange = node.nodeName() == "Exchange" and set(columns) <= set(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_exchange
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return count_in_subtree(fresh_df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_have_no_broadcast_cross_join_or_python_nodes(
    spark, configure, awkward_dir, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = explain_plan(discover_entry_points()[name](spark, awkward_dir))
    assert not [
        node
        for node in ("Broadcast", "Cartesian", "Python", "Pandas", "ExistingRDD")
        if node in plan
    ]


def test_lookup_join_splits_hot_key_when_joining_to_own_aggregate(spark, configure):
    configure(LARGE_SCALE_SETTINGS)
    skewed_df = make_skewed_rows(spark)
    assert (
        largest_partition_share(
            skewed_df.join(skewed_df.groupBy("k").count(), "k", "left")
        )
        > 1 / 3
    )
    assert (
        largest_partition_share(
            lookup_join(skewed_df, skewed_df.groupBy("k").count(), "k")
        )
        < 1 / 6
    )


def test_salted_lookup_join_distributes_hot_key_without_aqe(spark, configure):
    configure(LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"})
    assert (
        largest_partition_share(
            salted_lookup_join(
                make_skewed_rows(spark), spark.range(5000).toDF("k"), "k", [1], ["id"]
            )
        )
        < 1 / 6
    )


def test_left_join_children_splits_hot_parent_key(spark, configure):
    configure(LARGE_SCALE_SETTINGS)
    assert (
        largest_partition_share(
            left_join_children(
                spark.range(6000).toDF("k"), make_skewed_rows(spark), "k"
            )
        )
        < 1 / 6
    )


@pytest.mark.parametrize(
    "dated",
    ["date(metatime)", "DATE '1970-03-01'"],
    ids=["when saved", "all on one day"],
)
def test_status_intervals_sort_skewed_audit_across_partitions(spark, configure, dated):
    configure(LARGE_SCALE_SETTINGS)
    saved_at = F.timestamp_seconds(F.col("id") * 60).cast("timestamp_ntz")
    log_df = make_skewed_rows(spark).withColumns(
        {"auditing_id": F.col("k"), "metatime": saved_at, "to_status": F.lit("Draft")}
    )
    assert (
        largest_partition_share(
            timing.build_status_intervals(
                log_df.withColumn("change_date", F.expr(dated))
            )
        )
        < 1 / 6
    )


@pytest.mark.parametrize("heavy", [[], [0]], ids=["no heavy audit", "one heavy audit"])
def test_timing_mart_avoids_extra_shuffles_for_non_skewed_audits(
    spark, configure, heavy
):
    configure(LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"})
    audit_ids = range(1000)
    changes = [
        (audit_id, day, date(2024, 1, day))
        for audit_id in audit_ids
        for day in range(1, 6)
    ]
    sources = {
        "wal_state_log": table(
            spark, "wal_state_log", "auditing_id, auditor_id, change_date", *changes
        ),
        "auditing": table(
            spark,
            "auditing",
            "id, a_number",
            *((audit_id, f"A{audit_id}") for audit_id in audit_ids),
        ),
        "auditor": table(spark, "auditor", "id, lastname", (1, "x")),
    }
    links = [(audit_id, "p", "d") for audit_id in audit_ids]
    bridge_df = literal_rows(
        spark, links, "auditing_id long, cc_sort_order string, division string"
    )
    master_list_df = table(spark, "audit_universe", "cc_sort_order, city", ("p", "c"))
    transitions_df = timing.count_transitions(sources, bridge_df, master_list_df, heavy)
    intervals_df = timing.build_audit_intervals(sources, heavy=heavy)
    assert transitions_df.count() == intervals_df.count() == len(changes)
    assert count_shuffled_rows(intervals_df, "metatime") == pytest.approx(
        len(changes), rel=0.01
    )
    assert count_shuffled_rows(transitions_df, "metatime") == pytest.approx(
        2 * len(changes), rel=0.01
    )
    assert count_shuffled_rows(transitions_df, "auditing_id", "city") == pytest.approx(
        len(audit_ids), rel=0.2
    )


def test_count_transitions_distributes_skewed_and_null_audit_ids(spark, configure):
    configure(LARGE_SCALE_SETTINGS)
    saved_at = F.timestamp_seconds(F.col("id") * 60).cast("timestamp_ntz")
    log_df = make_skewed_rows(spark).select(
        F.when(F.col("id") % 3 != 1, F.col("k")).alias("auditing_id"),
        saved_at.alias("metatime"),
    )
    sources = {
        "wal_state_log": log_df.unionByName(
            table(spark, "wal_state_log"), allowMissingColumns=True
        ),
        "auditing": table(spark, "auditing", "id, a_number", (1, "A1")),
        "auditor": table(spark, "auditor"),
    }
    bridge_df = literal_rows(
        spark,
        [(1, "p", "d")],
        "auditing_id long, cc_sort_order string, division string",
    )
    assert (
        largest_partition_share(
            timing.count_transitions(sources, bridge_df, table(spark, "audit_universe"))
        )
        < 1 / 6
    )


def test_wide_audit_findings_do_not_fan_out_per_planning_unit(spark):
    links_df = make_skewed_rows(spark, 3000).select(
        F.col("k").alias("auditing_id"), (F.col("id") % 500).alias("planning_unit_id")
    )
    assert (
        repeats.build_match_groups(links_df.distinct(), wide=[1])
        .where("auditing_id = 1")
        .count()
        == 1
    )


def test_audit_divisions_match_with_and_without_bridge_table(spark, data_dir):
    bridge_divisions_df = audit_divisions(auditing_to_division(spark, data_dir))
    assert rows_of(map_audits_to_divisions(InputFolder(spark, data_dir))) == rows_of(
        bridge_divisions_df
    )


@pytest.mark.parametrize("name", ["findings_cube", "approx_active_audits"])
def test_division_totals_scan_audits_and_links_once(spark, configure, small_dir, name):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = explain_plan(discover_entry_points()[name](spark, small_dir))
    assert (plan.count("/auditing.parquet"), plan.count("/contains_pu.parquet")) == (
        1,
        1,
    )


def test_freshness_check_pushes_down_task_name_filter(spark, small_dir):
    plan = explain_plan(
        check_task_freshness(InputFolder(spark, small_dir)["task_history"], ["A", "B"])
    )
    assert "PushedFilters: [In(name, [A,B])]" in plan


def test_each_record_is_parsed_once(spark, small_dir):
    staged_df = InputFolder(spark, small_dir)["staged_records"]
    assert (
        explain_plan(
            landing.filter_accepted_records(landing.parse_feed(staged_df))
        ).count("regexp_extract_all")
        == 1
    )
    assert (
        explain_plan(landing.parse_contacts_with_id(staged_df, ["T1"])).count(
            "from_json"
        )
        == 1
    )


def test_wide_audits_sharing_units_produce_few_match_groups(spark):
    audit_id_col = F.explode(
        F.array(F.lit(1), F.lit(2), F.lit(3), F.col("id") + 10)
    ).alias("auditing_id")
    links_df = spark.range(500).select(
        audit_id_col, F.col("id").alias("planning_unit_id")
    )
    group_counts_df = (
        repeats.build_match_groups(links_df, wide=[1, 2, 3])
        .where("auditing_id < 10")
        .groupBy("auditing_id")
        .count()
    )
    assert rows_of(group_counts_df) == [(1, 1), (2, 2), (3, 2)]


def test_large_nested_scope_with_many_users_is_distributed_across_partitions(spark):
    scope = " 001. 001. 001. 001"
    active_col = F.lit(1).alias("active")
    universe_df = spark.range(300).select(
        F.concat(F.lit(f"{scope}."), "id").alias("cc_sort_order"), active_col
    )
    users_df = table(
        spark,
        "auditor",
        "id, active, granted_paths",
        *((user_id, 1, [scope]) for user_id in range(300)),
    )
    visible_df = security.visible_entities(users_df, universe_df, tile_side=30)
    partition_sizes = [
        row_count
        for _, row_count in rows_of(visible_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 300 * 300
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_users_with_same_two_divisions_share_overlap_candidates(spark):
    grants = [
        (user_id, scope)
        for user_id in range(200)
        for scope in ("a", "b", f"own{user_id}")
    ]
    audits = (
        [("a", n) for n in range(1000)]
        + [("b", n) for n in range(900)]
        + [(f"own{n}", n) for n in range(200)]
    )
    measures = dict.fromkeys(security.AUDIT_MEASURES, F.lit(1))
    scope_audits_df = literal_rows(
        spark, audits, "scope string, auditing_id long"
    ).withColumns(measures)
    steps_df = security.build_scope_steps(
        literal_rows(spark, grants, "user_id long, scope string"), scope_audits_df
    )
    assert (
        security.find_overlap_candidates(steps_df, scope_audits_df).count()
        == 900 + 2 * 200
    )
