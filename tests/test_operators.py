"""Tests for the generic operators against brute-force results computed in plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from auditmarts.operators import checks
from auditmarts.operators.hierarchy import resolve_ancestor_chains
from auditmarts.operators.joins import lookup_join, left_join_children
from auditmarts.operators.profiling import exact_profile
from auditmarts.sources.inputs import literal_rows
from tests.support import rows_of


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    df = literal_rows(spark, [(None,), (0,), (1,)], "k int")
    lookup_df = literal_rows(spark, [(None, "null"), (1, "one")], "k int, name string")
    assert rows_of(lookup_join(df, lookup_df, "k")) == [
        (None, None),
        (0, None),
        (1, "one"),
    ]
    assert rows_of(lookup_join(df, lookup_df, "k", nulls_match=True)) == [
        (None, "null"),
        (0, None),
        (1, "one"),
    ]
    assert rows_of(lookup_join(df, lookup_df, "k", "left_anti")) == [(None,), (0,)]


def test_left_join_children_matches_builtin_left_join(spark):
    parents = literal_rows(
        spark, [(None, "x"), (1, "a"), (2, "b")], "k int, name string"
    )
    children = literal_rows(spark, [(None, 0), (1, 1), (1, 1), (3, 2)], "k int, n int")
    expected = parents.join(children, "k", "left")
    assert rows_of(
        left_join_children(parents, children, "k"), *expected.columns
    ) == rows_of(expected)


@pytest.mark.parametrize("depth", [1, 3, 4, 5, 16, 17, 70])
def test_ancestor_chains_resolve_at_any_depth_and_handle_cycles_and_orphans(
    spark, depth
):
    valid_links = [(node, node - 1) for node in range(1, depth + 1)]
    broken_links = [
        (101, 101),
        (102, 103),
        (103, 104),
        (104, 102),
        (105, 104),
        (106, 999),
        (107, 106),
    ]
    nodes = literal_rows(
        spark, [*valid_links, *broken_links, (200, None)], "id bigint, parent_id bigint"
    )
    expected = {node: list(range(1, node + 1)) for node, _ in valid_links} | {
        node: None for node, _ in broken_links
    }
    assert dict(
        rows_of(resolve_ancestor_chains(nodes, ["id"]), "id", "chain.id")
    ) == expected | {200: [200]}


def test_null_key_handling_differs_by_check(spark):
    df = literal_rows(
        spark, [(1, None), (2, None), (3, "abc"), (4, "ab")], "id int, k string"
    )
    assert rows_of(checks.check_unique_key(df, "k")) == []
    assert rows_of(checks.check_composite_key(df, ["k"])) == [(None, 2)]
    assert rows_of(
        checks.flag_duplicate_rows(df, ["k"], "id").where("surplus"), "id"
    ) == [(2,)]
    assert rows_of(
        checks.flag_invalid_key_length(df, "k", 3).where("wrong_length"), "id"
    ) == [(4,)]
    assert rows_of(checks.max_group_size(df, ["k"])) == [(2,)]


def test_duplicate_rows_are_sorted_by_count_descending(spark):
    df = literal_rows(spark, [(key,) for key in "abbccccddd"], "k string")
    assert checks.check_duplicate_rows(df).collect() == [("c", 4), ("d", 3), ("b", 2)]


def test_rows_with_nulls_in_different_columns_are_distinct(spark):
    df = literal_rows(
        spark,
        [("a", None), (None, "a"), (None, None), ("", None)],
        "x string, y string",
    )
    quality_checks = [
        checks.check_distinct_rows("once", df),
        checks.check_distinct_rows("twice", df.union(df)),
    ]
    assert checks.evaluate(quality_checks) == [
        checks.CheckResult("once", 4, 0, 1, True),
        checks.CheckResult("twice", 8, 4, 2, False),
    ]


def test_empty_input_fails_only_checks_that_require_rows(spark):
    empty_df = literal_rows(spark, [], "k int")
    quality_checks = [
        checks.check_unique_keys("lenient", empty_df, ["k"]),
        checks.check_unique_keys("keys", empty_df, ["k"], require_rows=True),
        checks.check_rule("rule", empty_df, F.col("k") < 0, require_rows=True),
    ]
    with pytest.raises(checks.CheckFailed) as exc_info:
        checks.require_checks_pass(quality_checks)
    assert exc_info.value.names == ("keys", "rule")


def test_exact_profile_compares_values_not_string_representations(spark):
    arrays = [["a", "b"], ["a, b"], ["null"], [None], [], None, ["a", "b"]]
    numbers = [0.0, -0.0, float("nan"), float("nan"), 1.0, None, None]
    df = literal_rows(spark, zip(arrays, numbers), "codes array<string>, score double")
    profile = exact_profile(spark, {"t": df, "bare": literal_rows(spark, [], "id int")})
    assert rows_of(profile) == [
        ("bare", "id", 0, 0, 0),
        ("t", "codes", 7, 1, 5),
        ("t", "score", 7, 2, 3),
    ]
