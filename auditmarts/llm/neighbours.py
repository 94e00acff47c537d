"""Approximate maximum inner product search using learned partitions.

Each vector is assigned to the cell that the router scores highest. A query probes its most probable cells and is
scored exactly against every vector in them. The number of probes is tuned by measuring recall against an
exhaustive search. Queries and vectors are co-partitioned by a shuffle, so neither side needs to be small.
"""

from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditmarts.llm.arrays import lengths_to_bounds, split_batches_by_key, list_column
from auditmarts.llm.routing import Router, fit_router
from auditmarts.llm.runtime import Batches, Workspace, make_arrow_udf
from auditmarts.sources.inputs import literal_rows

_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class VectorIndex:
    """Index for top-``k`` search. ``rows`` holds the vectors with their ``cell``; ``sizes`` is the count per cell."""

    rows: DataFrame
    sizes: np.ndarray
    router: Router
    k: int

    @property
    def dimension(self) -> int:
        return len(self.router.centre)

    def search(
        self, queries: DataFrame, probes: int, tile_values: int = 1 << 21
    ) -> DataFrame:
        """Return each query's top ``k`` rows from its ``probes`` most probable cells, probing more if too few match.

        Cells are split into tiles of about ``tile_values`` vector components; queries are streamed against each tile.
        """
        tile_bounds = F.lit(
            lengths_to_bounds(-(-self.sizes * self.dimension // tile_values))
        )
        start = tile_bounds[F.col("cell")]
        end = tile_bounds[F.col("cell") + 1]
        indexed = self.rows.withColumn(
            "tile", start + F.pmod(F.xxhash64("vec_id"), end - start)
        )
        route_udf = make_arrow_udf(
            partial(_route_to_cells, self.router, self.sizes, probes, self.k),
            "array<int>",
        )
        routed = (
            _filter_valid_vectors(queries, self.dimension)
            .distinct()
            .withColumn("cells", route_udf("embedding"))
        )
        probe_df = routed.select(
            "vec_id", "embedding", F.explode("cells").alias("cell")
        )
        probe_df = probe_df.withColumn("tile", F.explode(F.sequence(start, end - 1)))
        unioned = indexed.withColumn("is_query", F.lit(False)).unionByName(
            probe_df.withColumn("is_query", F.lit(True))
        )
        num_tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tiles = unioned.repartitionById(
            num_tasks, F.col("tile").cast("int")
        ).sortWithinPartitions("tile", "is_query")
        matches = tiles.mapInArrow(
            partial(_rerank, self.k),
            "query_id long, vec_id long, score double, cell int",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return matches.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "cell"
        ).where(F.col("rank") <= self.k)

    def recall_by_probes(
        self, queries: DataFrame, sample_size: int = 256
    ) -> np.ndarray:
        """Measure recall at 1, 2, ... probes against an exhaustive search for at most ``sample_size`` queries."""
        sample = _sample_vectors(
            _filter_valid_vectors(queries, self.dimension), sample_size
        )
        if not len(sample):
            return np.ones(self.router.cells)
        ground_truth = self.search(
            queries.sparkSession.createDataFrame(sample), self.router.cells
        ).collect()
        ranked_cells = self.router.preferences(
            _to_matrix(sample["embedding"].combine_chunks())
        )
        cell_ranks = dict(
            zip(sample["vec_id"].to_pylist(), np.argsort(ranked_cells, axis=1))
        )
        hit_ranks = [cell_ranks[row.query_id][row.cell] for row in ground_truth] or [0]
        return np.cumsum(np.bincount(hit_ranks, minlength=self.router.cells)) / len(
            hit_ranks
        )


def build_index(
    vectors: DataFrame, k: int, max_cells: int = 64, sample_size: int = 8192
) -> VectorIndex | None:
    """Fit the router on at most ``sample_size`` distinct vectors and assign rows to cells; ``None`` if none is valid.

    Among duplicate vectors only the ``k + 1`` smallest ids are kept, since tie-breaking never selects the others.
    """
    (dimension,) = (
        _filter_valid_vectors(vectors)
        .agg(F.mode(F.size("embedding"), deterministic=True))
        .first()
    )
    if dimension is None:
        return None
    with Workspace(vectors.sparkSession, "neighbours") as workspace:
        rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
        valid_df = workspace.table(
            _filter_valid_vectors(vectors, dimension)
            .distinct()
            .withColumn("copy", rank)
            .where(F.col("copy") <= k + 1)
        )
        sample = _sample_vectors(valid_df.where("copy = 1"), sample_size)
        router = fit_router(_to_matrix(sample["embedding"].combine_chunks()), max_cells)
        cell_udf = make_arrow_udf(
            lambda column: pa.array(
                router.logits(_to_matrix(column)).argmax(axis=1), pa.int32()
            ),
            "int",
        )
        indexed = workspace.result(
            valid_df.select("vec_id", "embedding", cell_udf("embedding").alias("cell"))
        )
    cell_counts = dict(indexed.groupBy("cell").count().collect())
    return VectorIndex(
        indexed,
        np.array([cell_counts.get(cell, 0) for cell in range(router.cells)]),
        router,
        k,
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    **index_options
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate ``k`` nearest neighbours.

    Self-matches are excluded. The score is the double-precision inner product, and ties go to the smaller id. Both
    inputs need ``vec_id`` and ``embedding``; other columns are ignored and rows are deduplicated. A row is dropped if
    its id is null, or if its vector is null, empty or zero, has a null or non-finite component, or doesn't have the
    most common dimension in ``vectors``. Queries probe the fewest cells for which measured recall reaches ``recall``.
    """
    index = build_index(vectors, k, **index_options)
    if index is None:
        return literal_rows(
            vectors.sparkSession,
            [],
            "query_id long, rank int, vec_id long, score double",
        )
    probes = int(np.searchsorted(index.recall_by_probes(queries), recall)) + 1
    return index.search(queries, probes).drop("cell")


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    dim_matches = F.lit(True) if dimension is None else F.size("embedding") == dimension
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.where(
        F.col("vec_id").isNotNull()
        & dim_matches
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def _sample_vectors(df: DataFrame, size: int) -> pa.Table:
    return (
        df.select("vec_id", "embedding")
        .orderBy(F.xxhash64("vec_id"), "embedding")
        .limit(size)
        .toArrow()
    )


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _route_to_cells(
    router: Router, sizes: np.ndarray, probes: int, k: int, column: pa.Array
) -> pa.Array:
    cells = router.preferences(_to_matrix(column))
    counts = sizes[cells]
    probe_mask = (
        (np.arange(router.cells) < probes) | (np.cumsum(counts, axis=1) - counts <= k)
    ) & (counts > 0)
    return list_column(
        cells[probe_mask].astype(np.int32), lengths_to_bounds(probe_mask.sum(axis=1))
    )


def _rerank(k: int, batches: Batches) -> Batches:
    for _, slices in groupby(split_batches_by_key(batches, "tile"), itemgetter(0)):
        vector_batches, tile = [], None
        for _, batch in slices:
            num_vectors = batch["is_query"].false_count
            if num_vectors:
                vector_batches.append(batch.slice(0, num_vectors))
            if num_vectors < len(batch):
                tile = tile or _Tile(pa.concat_batches(vector_batches), k)
                for start in range(num_vectors, len(batch), tile.block):
                    yield tile.best(batch.slice(start, tile.block))


class _Tile:
    def __init__(self, batch: pa.RecordBatch, k: int):
        self.k = k
        self.ids = batch["vec_id"].to_numpy()
        self.vectors = _to_matrix(batch["embedding"])
        self.block = max(1, _MATRIX_CELLS // max(len(batch), k * self.vectors.shape[1]))
        self.rounding = 1e-12 * np.abs(self.vectors).max(axis=0)

    def best(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's top ``k``, rescoring candidates because matrix product rounding depends on position."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries["embedding"])
        not_self = query_ids[:, None] != self.ids
        approx_scores = np.where(not_self, query_vectors @ self.vectors.T, -np.inf)
        top_k = min(self.k, len(self.ids))
        threshold = (
            np.partition(approx_scores, -top_k, axis=1)[:, -top_k]
            - np.abs(query_vectors) @ self.rounding
        )
        query_idx, vec_idx = np.nonzero(
            (approx_scores >= threshold[:, None]) & not_self
        )
        scores = (query_vectors[query_idx] * self.vectors[vec_idx]).sum(axis=1)
        order = np.lexsort([self.ids[vec_idx], -scores, query_idx])
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < self.k
        ]
        matches = {
            "query_id": query_ids[query_idx[order]],
            "vec_id": self.ids[vec_idx[order]],
            "score": scores[order],
        }
        return pa.record_batch(
            matches | {"cell": queries["cell"].take(query_idx[order])}
        )
