"""Learned partitioning of a vector space: compute a balanced partition of a bounded sample's k-NN graph, then train
a classifier to assign all other vectors to the resulting cells."""

from dataclasses import dataclass

import numpy as np

from auditmarts.llm.arrays import lengths_to_bounds

GRAPH_DEGREE = 10

_SAMPLES_PER_CELL = 32
_GRAPH_BLOCK_SIZE = 512
_SMOOTHING_STEPS, _SHARPENING_STEPS = 40, 15
_TRAINING_STEPS = 80
_LEARNING_RATE = 0.5
_MOMENTUM = 0.9


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps a vector's direction to the cells likely to contain its neighbours."""

    centre: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def cells(self) -> int:
        return len(self.bias)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return (_l2_normalise(vectors) - self.centre) @ self.weights + self.bias

    def preferences(self, vectors: np.ndarray) -> np.ndarray:
        """Return all cell ids for each vector, sorted by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, max_cells: int) -> Router:
    """Fit a router with as many cells as the sample supports, a power of two up to ``max_cells``."""
    points = _l2_normalise(sample)
    depth = max(min(max_cells, len(points) // _SAMPLES_PER_CELL), 1).bit_length() - 1
    if not depth:
        return Router(points.mean(axis=0), np.zeros((points.shape[1], 1)), np.zeros(1))
    neighbours = build_knn_graph(points)
    cells = balanced_partition(neighbours, depth)
    # Soft labels cover a point's own cell and its neighbours' cells, since those are the cells a query must probe.
    targets = np.zeros((len(points), 1 << depth), np.float32)
    for cell_ids in [cells, *cells[neighbours].T]:
        targets[np.arange(len(points)), cell_ids] += 1 / (GRAPH_DEGREE + 1)
    return _fit_softmax(points, targets)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each point's ``GRAPH_DEGREE`` nearest neighbours, excluding itself."""
    blocks = []
    for start in range(0, len(points), _GRAPH_BLOCK_SIZE):
        scores = points[start : start + _GRAPH_BLOCK_SIZE] @ points.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        blocks.append(
            np.argpartition(scores, -GRAPH_DEGREE, axis=1)[:, -GRAPH_DEGREE:].copy()
        )
    return np.vstack(blocks)


def balanced_partition(neighbours: np.ndarray, depth: int) -> np.ndarray:
    """Recursively bisect the graph into ``2**depth`` equal-sized parts with a small edge cut.

    Each part is split at the median of a vector that is smooth along its edges. The vector is built by repeatedly
    averaging random values over neighbours; sharpening it with tanh then moves individual nodes to the better side.
    """
    num_nodes = len(neighbours)
    rng = np.random.default_rng(0)
    edges = np.stack(
        [np.repeat(np.arange(num_nodes), neighbours.shape[1]), neighbours.ravel()]
    )
    edges = np.hstack([edges, edges[::-1]])
    part_ids = np.zeros(num_nodes, np.int64)
    for _ in range(depth):
        sources, targets = edges = edges[:, part_ids[edges[0]] == part_ids[edges[1]]]
        sizes = np.bincount(part_ids)
        degrees = np.bincount(sources, minlength=num_nodes)
        values = rng.standard_normal(num_nodes)
        for step in range(_SMOOTHING_STEPS + _SHARPENING_STEPS):
            values = values if step < _SMOOTHING_STEPS else np.tanh(2 * values)
            values = (values + np.bincount(sources, values[targets], num_nodes)) / (
                1 + degrees
            )
            values -= (np.bincount(part_ids, values) / sizes)[part_ids]
            values /= (
                np.sqrt(np.bincount(part_ids, values**2) / sizes)[part_ids] + 1e-12
            )
        ranks = (
            np.argsort(np.lexsort([values, part_ids]))
            - lengths_to_bounds(sizes)[part_ids]
        )
        part_ids = 2 * part_ids + (ranks >= sizes[part_ids] // 2)
    return part_ids


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _fit_softmax(points: np.ndarray, targets: np.ndarray) -> Router:
    centre = points.mean(axis=0)
    scale = np.linalg.norm(points - centre, 2) / np.sqrt(len(points)) + 1e-6
    inputs = np.column_stack([(points - centre) / scale, np.ones(len(points))]).astype(
        np.float32
    )
    weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    step_size = _LEARNING_RATE * targets.shape[1] / len(points)
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        exps = np.exp(logits - logits.max(axis=1, keepdims=True))
        velocity = _MOMENTUM * velocity - step_size * inputs.T @ (
            exps / exps.sum(axis=1, keepdims=True) - targets
        )
        weights += velocity
    return Router(centre, weights[:-1] / scale, weights[-1])
