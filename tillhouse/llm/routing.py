"""Learned partitioning of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A softmax
classifier is then trained on these assignments so that it can route vectors outside the sample.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.optimise import adam

_GRAPH_DEGREE = 10
_GRAPH_BLOCK_ROWS = 512
_SMOOTHING_STEPS = 60


@dataclass(frozen=True)
class Router:
    """A linear classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    def logits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of each partition for each vector."""
        return unit_vectors @ self.weights + self.biases

    def ranked(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        return np.argsort(-self.logits(unit_vectors), axis=1, kind="stable")


def train_router(unit_vectors: np.ndarray, num_partitions: int) -> Router:
    """Fit a router to sampled unit vectors. Soft labels average the assignments of each vector and its neighbours."""
    router = Router(
        np.zeros((unit_vectors.shape[1], num_partitions), np.float32),
        np.zeros(num_partitions, np.float32),
    )
    if num_partitions == 1:
        return router
    unit_vectors = unit_vectors.astype(np.float32)
    neighbours = build_knn_graph(unit_vectors)
    one_hot = np.eye(num_partitions, dtype=np.float32)[
        partition_graph(neighbours, num_partitions)
    ]
    soft_labels = (one_hot + sum(one_hot[column] for column in neighbours.T)) / (
        1 + neighbours.shape[1]
    )

    def compute_gradients() -> list[np.ndarray]:
        logits = router.logits(unit_vectors)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        residuals = exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels
        return [unit_vectors.T @ residuals, residuals.sum(axis=0)]

    adam([router.weights, router.biases], compute_gradients, steps=120, rate=0.5)
    return router


def build_knn_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the row indices of each vector's nearest neighbours, excluding itself."""
    degree = min(_GRAPH_DEGREE, len(unit_vectors) - 1)
    blocks = []
    for start in range(0, len(unit_vectors), _GRAPH_BLOCK_ROWS):
        similarities = unit_vectors[start : start + _GRAPH_BLOCK_ROWS] @ unit_vectors.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        blocks.append(
            np.argpartition(similarities, -degree, axis=1)[:, -degree:].copy()
        )
    return np.vstack(blocks)


def partition_graph(neighbours: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign graph nodes to balanced partitions by recursive spectral bisection."""
    src = np.repeat(np.arange(len(neighbours)), neighbours.shape[1])
    dst = neighbours.ravel()
    return _bisect(
        len(neighbours),
        np.hstack([[src, dst], [dst, src]]),
        num_partitions,
        np.random.default_rng(0),
    )


def _bisect(
    num_nodes: int, edges: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Approximate the Fiedler vector by smoothing random values over the edges, then split by rank and recurse."""
    assignments = np.zeros(num_nodes, np.int64)
    if num_partitions == 1:
        return assignments
    values = rng.standard_normal(num_nodes)
    degrees = np.bincount(edges[0], minlength=num_nodes) + 1
    for _ in range(_SMOOTHING_STEPS):
        values = (values + np.bincount(edges[0], values[edges[1]], num_nodes)) / degrees
        values = (values - values.mean()) / (values.std() or 1.0)
    left_partitions = num_partitions // 2
    is_left = (
        np.argsort(np.argsort(values, kind="stable"))
        < num_nodes * left_partitions // num_partitions
    )
    for mask, offset, count in (
        (is_left, 0, left_partitions),
        (~is_left, left_partitions, num_partitions - left_partitions),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        assignments[mask] = offset + _bisect(
            int(mask.sum()), subgraph_edges, count, rng
        )
    return assignments
