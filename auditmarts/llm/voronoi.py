"""Exact similarity self-join on Jaccard distance, using Voronoi partitioning.

A region is partitioned around pivots. Each member's home cell is the Voronoi cell of its nearest pivot, or an outer
cell if no pivot is within ``CELL_RADIUS``. By the triangle inequality, a member can have a neighbour at distance ``e``
in another cell only if that cell's pivot is at most ``2e`` farther than its nearest one and within
``CELL_RADIUS + e``. Members within those bounds are replicated to the cell if its index is lower than their home
cell's. Each cell becomes a new region: Spark splits regions until they fit in a task, and the task splits them
further until they are small enough for pairwise comparison.

Every pair is compared exactly once. Members are tagged with *marks*, and a pair that shares a mark is skipped
because it is handled elsewhere. For example, all members replicated to a cell share that cell's mark.

Members have the columns ``region``, ``id``, ``weight``, ``size``, ``tokens`` and ``marks``. ``size`` counts all
elements of the set, while ``tokens`` may omit elements that occur in no other set.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditmarts.llm.arrays import flatten_values, split_batches_by_key
from auditmarts.llm.components import find_component_roots
from auditmarts.llm.runtime import Batches, Workspace
from auditmarts.operators.joins import lookup_join, union_all

NUM_PIVOTS = 16
CELL_RADIUS = 0.5
LEAF_MEMBERS = 16

# Pivots cannot partition a region whose members are roughly equidistant. A split is ineffective
# if the total size of its cells, or its largest cell, exceeds these multiples of the region's size.
MAX_GROWTH = 2.0
MAX_CELL_SHARE = 0.9

_EPSILON = 1e-9
_MIN_LOAD = 1000
_MATRIX_CELLS = 1 << 22
_MEMBER_COLUMNS = ("id", "weight", "size", "tokens")


def similarity_join_regions(
    members: DataFrame, percent: int, workspace: Workspace, region_load: int
) -> DataFrame:
    """Link members of each region whose similarity is at least ``percent``, without emitting individual pairs.

    Returns one row per linked member and region, with its ``id``, the smallest id in its connected component as
    ``root``, and the total weight of its neighbours as ``links``. A task processes regions of up to
    ``region_load`` tokens, with each member counting as at least 1,000 tokens.
    """
    small_regions = union_all(
        _split_large_regions(members, 1 - percent / 100, workspace, region_load)
    )
    num_partitions = int(workspace.spark.conf.get("spark.sql.shuffle.partitions"))
    by_region = small_regions.repartition(
        num_partitions, "region"
    ).sortWithinPartitions("region", "id")
    return by_region.mapInArrow(
        partial(_join_partition, percent), "id long, root long, links long"
    )


def _split_large_regions(
    members: DataFrame, max_distance: float, workspace: Workspace, region_load: int
) -> Iterator[DataFrame]:
    load = F.sum(F.greatest(F.size("tokens"), F.lit(_MIN_LOAD)))
    while True:
        members = workspace.table(members)
        regions = members.groupBy("region").agg(
            load.alias("load"), F.count("*").alias("members")
        )
        large_regions = workspace.table(
            regions.where((F.col("load") > region_load) & (F.col("members") > 2))
        )
        if large_regions.isEmpty():
            yield members
            return
        yield lookup_join(members, large_regions, "region", "left_anti")
        assigned = workspace.table(
            _assign_cells(
                lookup_join(members, large_regions, "region", "left_semi"), max_distance
            )
        )
        cell_loads = (
            assigned.withColumn("cell", F.explode("cells"))
            .groupBy("region", "cell")
            .agg(load.alias("cell_load"))
        )
        split_stats = cell_loads.groupBy("region").agg(
            F.sum("cell_load").alias("total"), F.max("cell_load").alias("largest")
        )
        is_effective = _is_effective_split(
            F.col("load"), F.col("total"), F.col("largest")
        )
        with_stats = lookup_join(
            assigned,
            workspace.table(split_stats.join(large_regions, "region")),
            "region",
            "inner",
        )
        yield _split_into_tiles(with_stats.where(~is_effective), region_load)
        members = _explode_cells(with_stats.where(is_effective))


def _is_effective_split(
    load: Column | int, total_cell_load: Column | int, max_cell_load: Column | int
) -> Column | bool:
    return (total_cell_load <= load * MAX_GROWTH) & (
        max_cell_load <= load * MAX_CELL_SHARE
    )


def _assign_cells(members: DataFrame, max_distance: float) -> DataFrame:
    """Add each member's ``home`` cell and all ``cells`` that it belongs to."""
    sample_rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.xxhash64("id", "region"), "id")
    )
    candidates = members.select("region", "tokens", sample_rank.alias("draw")).where(
        F.col("draw") <= NUM_PIVOTS
    )
    samples = candidates.groupBy("region").agg(
        F.sort_array(F.collect_list(F.struct("draw", "tokens")))["tokens"].alias("s")
    )

    def is_well_separated(candidate: Column, position: Column) -> Column:
        earlier = F.slice("s", 1, position)
        return F.forall(
            earlier,
            lambda other: _jaccard_distance(candidate, F.size(candidate), other)
            > CELL_RADIUS,
        )

    pivots = samples.select("region", F.filter("s", is_well_separated).alias("pivots"))
    distances = F.transform(
        "pivots", lambda pivot: _jaccard_distance(F.col("tokens"), F.col("size"), pivot)
    )
    with_distances = (
        lookup_join(members, pivots, "region", "inner")
        .withColumn("distances", distances)
        .drop("pivots")
    )
    nearest = F.array_min("distances")
    home_cell = F.when(
        nearest <= CELL_RADIUS, F.array_position("distances", nearest) - 1
    ).otherwise(F.size("distances"))
    replication_radius = (
        F.least(nearest + 2 * max_distance, F.lit(CELL_RADIUS + max_distance))
        + _EPSILON
    )
    cells = F.filter(
        F.sequence(F.lit(0), "home"),
        lambda cell: (cell == F.col("home"))
        | (F.get("distances", cell) <= replication_radius),
    )
    return (
        with_distances.withColumn("home", home_cell.cast("int"))
        .withColumn("cells", cells)
        .drop("distances")
    )


def _jaccard_distance(tokens: Column, size: Column, pivot: Column) -> Column:
    total_size = size + F.size(pivot)
    return 2 - total_size / (total_size - F.size(F.array_intersect(tokens, pivot)))


def _explode_cells(assigned: DataFrame) -> DataFrame:
    region = F.xxhash64("region", "cell")
    marks = F.when(F.col("cell") == F.col("home"), F.col("marks")).otherwise(
        F.array_append("marks", region)
    )
    replicated = assigned.withColumn("cell", F.explode("cells"))
    return replicated.select(
        region.alias("region"), *_MEMBER_COLUMNS, marks.alias("marks")
    )


def _split_into_tiles(members: DataFrame, region_load: int) -> DataFrame:
    """Hash a region that pivots cannot split into buckets of half ``region_load``, with one tile per bucket pair."""
    num_buckets = F.least(F.ceil(2 * F.col("load") / region_load), F.col("members"))
    bucketed = members.withColumn(
        "own", F.pmod(F.xxhash64("region", "id"), num_buckets)
    )
    replicated = bucketed.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    region = F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
    bucket_mark = F.xxhash64("region", "own", F.lit("group"))
    marks = F.when(F.col("own") == F.col("other"), F.col("marks")).otherwise(
        F.array_append("marks", bucket_mark)
    )
    return replicated.select(
        region.alias("region"), *_MEMBER_COLUMNS, marks.alias("marks")
    )


class Member(NamedTuple):
    """A member of a region that fits in one task; ``position`` is its row index in that region."""

    position: int
    size: int
    tokens: np.ndarray
    marks: np.ndarray


def _join_partition(percent: int, batches: Batches) -> Batches:
    for _, slices in groupby(split_batches_by_key(batches, "region"), itemgetter(0)):
        region = pa.concat_batches([rows for _, rows in slices])
        ids = region["id"].to_numpy()
        weights = region["weight"].to_numpy()
        columns = (
            range(len(ids)),
            region["size"].to_numpy(),
            _to_numpy_arrays(region["tokens"]),
            _to_numpy_arrays(region["marks"]),
        )
        left, right = np.hstack(list(find_links(list(map(Member, *columns)), percent)))
        if len(left):
            links = np.zeros(len(ids), np.int64)
            np.add.at(links, left, weights[right])
            np.add.at(links, right, weights[left])
            roots = ids[find_component_roots(len(ids), left, right)]
            yield pa.record_batch({"id": ids, "root": roots, "links": links}).filter(
                links > 0
            )


def _to_numpy_arrays(column: pa.Array) -> list[np.ndarray]:
    values, bounds = flatten_values(column)
    return np.split(values.to_numpy(), bounds[1:-1])


def find_links(
    members: list[Member], percent: int, depth: int = 0
) -> Iterator[np.ndarray]:
    """Recursively split the region and yield the positions of linked pairs as arrays of shape ``(2, n)``."""
    if len(members) > LEAF_MEMBERS:
        rng = np.random.default_rng(depth)
        home_cells, membership = _assign_cells_locally(members, 1 - percent / 100, rng)
        if _is_effective_split(
            len(members), membership.sum(), membership.sum(axis=0).max()
        ):
            mark = rng.integers(-(2**63), 2**63 - 1)
            for cell in np.unique(home_cells):
                cell_members = [
                    (
                        members[row]
                        if home_cells[row] == cell
                        else _with_mark(members[row], mark)
                    )
                    for row in np.flatnonzero(membership[:, cell])
                ]
                yield from find_links(cell_members, percent, depth + 1)
            return
    yield _compare_all_pairs(members, percent)


def _with_mark(member: Member, mark: int) -> Member:
    return member._replace(marks=np.append(member.marks, mark))


def _assign_cells_locally(
    members: list[Member], max_distance: float, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Return each member's home cell and a boolean member-by-cell membership matrix."""
    _, sizes, tokens, _ = zip(*members)
    pivot_rows = rng.choice(len(members), NUM_PIVOTS, replace=False)
    pivots = [tokens[row] for row in pivot_rows]
    overlap = _intersection_sizes(tokens, pivots)
    distances = 1 - overlap / (
        np.add.outer(sizes, [len(pivot) for pivot in pivots]) - overlap
    )
    distances = distances[
        :, ~np.tril(distances[pivot_rows] <= CELL_RADIUS, -1).any(axis=1)
    ]
    nearest = distances.min(axis=1)
    cells = np.arange(distances.shape[1] + 1)
    home_cells = np.where(nearest <= CELL_RADIUS, distances.argmin(axis=1), cells[-1])
    replication_radius = (
        np.minimum(nearest + 2 * max_distance, CELL_RADIUS + max_distance) + _EPSILON
    )
    membership = cells == home_cells[:, None]
    membership[:, :-1] |= (distances <= replication_radius[:, None]) & (
        cells[:-1] < home_cells[:, None]
    )
    return home_cells, membership


def _compare_all_pairs(members: list[Member], percent: int) -> np.ndarray:
    positions, sizes, tokens, marks = zip(*members)
    is_linked = np.triu(_intersection_sizes(marks, marks) == 0, 1)
    if is_linked.any():
        overlap = _intersection_sizes(tokens, tokens)
        is_linked &= 100 * overlap >= percent * (np.add.outer(sizes, sizes) - overlap)
    return np.array(positions)[np.stack(np.nonzero(is_linked))]


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying indicator matrices, in chunks to bound memory use."""
    sets = left if left is right else [*left, *right]
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    rows = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(elements) for elements in sets]
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_width = max(1, _MATRIX_CELLS // len(sets))
    for offset in range(0, num_distinct, chunk_width):
        in_chunk = (codes >= offset) & (codes < offset + chunk_width)
        indicators = np.zeros(
            (len(sets), min(chunk_width, num_distinct - offset)), np.float32
        )
        indicators[rows[in_chunk], codes[in_chunk] - offset] = 1
        counts += (indicators[: len(left)] @ indicators[-len(right) :].T).astype(
            np.int64
        )
    return counts
