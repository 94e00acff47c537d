import numpy as np
import pytest

from auditmarts.llm.neighbours import build_index, nearest_neighbours
from auditmarts.llm.queries import nearest_embeddings
from auditmarts.llm.routing import balanced_partition, build_knn_graph
from auditmarts.sources.inputs import literal_rows
from tests.llm.corpora import read_table, with_conflicting_columns
from tests.support import rows_of


def table(spark, rows):
    return with_conflicting_columns(
        literal_rows(spark, rows, "vec_id long, embedding array<double>").coalesce(2)
    )


def brute_force(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(
                -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
            )
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id) for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return neighbours


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.standard_normal((32, 16))[rng.integers(32, size=count)]
    points += 0.2 * rng.standard_normal((count, 16))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1e200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [9.0] * 5000,
    ]
    embeddings = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    result = nearest_neighbours(
        embeddings, embeddings.where("vec_id = 0 OR vec_id >= 10"), k=20
    )
    assert rows_of(result) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1e200)]


def test_empty_input_returns_no_neighbours(spark):
    assert nearest_neighbours(table(spark, []), table(spark, []), k=3).isEmpty()


def test_search_on_clustered_data_has_high_recall_with_few_probes_and_is_exact_with_all(
    spark,
):
    vectors = generate_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    embeddings = table(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings, k=10, max_cells=16)
    queries = embeddings.where("vec_id % 50 = 0")
    expected = brute_force(vectors, range(0, 3000, 50), 10)
    assert index.sizes.sum() == 2011 and index.sizes.max() < 2 * index.sizes.mean()
    assert (
        rows_of(
            index.search(queries, 16, tile_values=500), "query_id", "rank", "vec_id"
        )
        == expected
    )
    approx_neighbours = set(rows_of(index.search(queries, 3), "query_id", "vec_id"))
    assert (
        np.mean(
            [
                (query_id, vec_id) in approx_neighbours
                for query_id, _, vec_id in expected
            ]
        )
        > 0.95
    )


def test_graph_partition_is_balanced_with_low_edge_cut():
    neighbours = build_knn_graph(generate_clustered_vectors(2000))
    partition_ids = balanced_partition(neighbours, 4)
    assert np.bincount(partition_ids).tolist() == [125] * 16
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.8


def test_query_recall_and_scores(spark, sample_dir):
    embeddings_by_id = {
        row["vec_id"]: row["embedding"] for row in read_table(sample_dir, "embeddings")
    }
    vectors = np.array(
        [embeddings_by_id[vec_id] for vec_id in range(len(embeddings_by_id))]
    )
    actual = rows_of(nearest_embeddings(spark, sample_dir))
    expected = brute_force(vectors, range(0, len(vectors), 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], abs=1e-12
    )
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
