import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditmarts.definitions import load_sql_definition
from auditmarts.llm import voronoi
from auditmarts.llm.components import connected_components
from auditmarts.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from auditmarts.llm.queries import near_duplicate_classes
from auditmarts.llm.runtime import Workspace
from auditmarts.sources.inputs import literal_rows
from tests.llm.corpora import documents, replace_words, generate_text
from tests.support import assert_matches_sql, rows_of


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets: dict, threshold_pct: int) -> list[tuple]:
    pairs = combinations(sorted(sets), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def brute_force(texts: dict, config: SimilarityConfig) -> list[tuple]:
    sets = {doc_id: shingles(text, config.width) for doc_id, text in texts.items()}
    pairs = find_similar_pairs(sets, config.percent)
    roots = {doc_id: doc_id for doc_id in texts}
    while unmerged_pairs := [(a, b) for a, b in pairs if roots[a] != roots[b]]:
        for a, b in unmerged_pairs:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return [
        (
            doc_id,
            len(sets[doc_id]),
            roots[doc_id],
            sum(doc_id in pair for pair in pairs),
        )
        for doc_id in sorted(texts)
    ]


def test_clusters_match_brute_force_when_regions_are_split(spark):
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 700).split()
    long_text = generate_text(3, 30_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "one\x0btwo",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a",
    ]
    texts += [replace_words(base_text, seed, seed % 5) for seed in range(120)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 600, 5)]
    texts += [f"{generate_text(4, 60)} filling{i}" for i in range(30)] + [
        generate_text(5, 40)
    ] * 20
    texts += [
        long_text,
        replace_words(long_text, 0, 100),
        *(generate_text(seed, 30) for seed in range(10, 40)),
    ]
    texts_by_id = dict(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts)
    )
    rows = [*texts_by_id.items(), *list(texts_by_id.items())[10:20], (None, base_text)]
    result = cluster_near_duplicates(documents(spark, rows), region_load=40_000)
    assert rows_of(result) == brute_force(texts_by_id, SimilarityConfig())


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_cluster(spark):
    words = [f"w{i}" for i in range(30)]
    rows = list(
        enumerate(map(" ".join, [words[:10], words[:9], words[10:19], words[10:18]]), 1)
    )
    docs = documents(spark, [*rows, rows[0], (5, None), (6, None)])
    deduplicated = drop_near_duplicates(docs, SimilarityConfig(width=1, percent=90))
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated, "doc_id") == [(1,), (3,), (4,), (5,), (6,)]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_sql_definition(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_classes(spark, sample_dir),
        load_sql_definition("near_duplicate_classes"),
        sample_dir,
    )


def generate_overlapping_sets(seed: int, count: int) -> dict[int, set]:
    rng = random.Random(seed)
    starts = (rng.randint(1, 200) for _ in range(count))
    return {
        set_id: set(range(start, start + rng.randint(20, 30)))
        for set_id, start in enumerate(starts)
    }


@settings(max_examples=30, deadline=None)
@given(st.integers(0, 10**6), st.integers(2, 250), st.sampled_from([50, 80, 90, 100]))
def test_in_task_recursion_finds_each_similar_pair_exactly_once(
    seed, count, threshold_pct
):
    sets = generate_overlapping_sets(seed, count)
    members = [
        voronoi.Member(set_id, len(tokens), np.array([*tokens]), np.zeros(0, np.int64))
        for set_id, tokens in sets.items()
    ]
    actual = np.hstack(list(voronoi.find_links(members, threshold_pct)))
    assert sorted(map(tuple, actual.T.tolist())) == find_similar_pairs(
        sets, threshold_pct
    )


def test_pivot_partitioning_of_large_region_does_not_drop_or_duplicate_pairs(spark):
    sets = generate_overlapping_sets(0, 300)
    schema = "region long, id long, weight long, size long, tokens array<long>, marks array<long>"
    members = literal_rows(
        spark,
        [(0, set_id, 1, len(tokens), [*tokens], []) for set_id, tokens in sets.items()],
        schema,
    )
    with Workspace(spark, "test") as workspace:
        degrees = (
            voronoi.similarity_join_regions(members, 90, workspace, region_load=100_000)
            .groupBy("id")
            .sum("links")
        )
        endpoints = [node for pair in find_similar_pairs(sets, 90) for node in pair]
        assert rows_of(degrees) == [
            (node, endpoints.count(node)) for node in sorted(set(endpoints))
        ]


def test_connected_components_span_partitions(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((100, leaf) for leaf in range(90, 130))]
    with Workspace(spark, "test") as workspace:
        roots = connected_components(
            literal_rows(spark, edges, "a long, b long"), workspace, edges_per_task=40
        )
        assert rows_of(roots) == [(node, 0) for node in range(1, 40)] + [
            (node, 90) for node in range(91, 130)
        ]


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
