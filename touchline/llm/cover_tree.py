"""Cover trees over blocks of vectors, with dual-tree traversal (Beygelzimer et al., 2006).

The metric is chord distance between unit vectors: ``sqrt(2 - 2c)`` for cosine similarity ``c``.
"""

import math
import pickle
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from touchline.llm.arrays import (
    interval_mask,
    lengths_to_offsets,
    concat_ranges,
    union_components,
)

_MAX_LEVELS = 16
_NODES_PER_STEP = 128


def chord(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the chord distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows losslessly by powers of two to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row."""
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def select_farthest_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` centres for a tree's top level by farthest-point sampling."""
    centre_indices = [0]
    max_similarity = points @ points[0]
    while len(centre_indices) < min(count, len(points)):
        centre_indices.append(int(max_similarity.argmin()))
        max_similarity = np.maximum(max_similarity, points @ points[centre_indices[-1]])
    return points[centre_indices]


class CoverTree:
    """Array-backed cover tree. Each node is a contiguous range of vectors, with its centre first.

    Level 0 is the root, level ``i`` has covering radius ``2 / 2**i`` and each leaf is one vector.
    ``bounds`` holds each level's node offsets and ``radii`` holds the nodes' actual covering radii.
    """

    def __init__(self, ids, weights, vectors, bounds, radii):
        self.ids = ids
        self.weights = weights
        self.vectors = vectors
        self.bounds, self.radii = bounds, radii
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.points = (vectors / self.norms[:, None]).astype(np.float32)

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        weights: np.ndarray,
        vectors: np.ndarray,
        min_radius: float,
    ) -> "CoverTree":
        """Build a tree by splitting nodes, halving the radius per level down to ``min_radius``."""
        points, order = normalize_vectors(vectors), np.arange(len(ids))
        bounds, radius = [np.array([0, len(ids)])], 1.0
        while radius >= min_radius and len(bounds) < _MAX_LEVELS:
            centres = np.arange(len(ids))
            for start, end in pairwise(bounds[-1].tolist()):
                if end - start > 1:
                    centres[start:end] = start + _assign_centres(
                        points[start:end], radius
                    )
            centre_order = np.argsort(centres, kind="stable")
            points, order = points[centre_order], order[centre_order]
            bounds.append(
                np.flatnonzero(np.diff(centres[centre_order], prepend=-1, append=-1))
            )
            radius /= 2
        bounds.append(np.arange(len(ids) + 1))
        radii = [_covering_radii(points, offsets) for offsets in bounds]
        return cls(
            ids[order], weights[order], rescale_vectors(vectors)[order], bounds, radii
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree for a binary column, storing vectors as float32 when lossless."""
        downcast = self.vectors.astype(np.float32)
        vectors = downcast if np.array_equal(downcast, self.vectors) else self.vectors
        return pickle.dumps((self.ids, self.weights, vectors, self.bounds, self.radii))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree written by :meth:`to_bytes`."""
        ids, weights, vectors, bounds, radii = pickle.loads(data)
        return cls(ids, weights, vectors.astype(np.float64), bounds, radii)

    def span(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each node's vectors."""
        return self.bounds[level][nodes], self.bounds[level][nodes + 1]

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened child indices of ``nodes`` and the child count per node."""
        starts, ends = np.searchsorted(self.bounds[level + 1], self.span(level, nodes))
        return concat_ranges(starts, ends - starts), ends - starts


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(level, left_nodes, right_nodes)``, covering each matching vector pair exactly once.

    Vectors match if their cosine similarity is at least ``threshold``. A node pair is pruned if
    its radii rule out any match, accepted if they guarantee that all its vector pairs match, and
    otherwise expanded into child pairs. Bounds use float32 with an error margin; vector pairs
    within the margin are compared in float64.
    """
    max_distance = float(chord(threshold))
    margin = math.sqrt(2 * (left.points.shape[1] + 4) * np.finfo(np.float32).eps)

    def traverse(
        level: int, rows: np.ndarray, columns: np.ndarray, undecided: np.ndarray
    ):
        centres = (
            left.points[left.bounds[level][rows]],
            right.points[right.bounds[level][columns]],
        )
        excess_distance = chord(centres[0] @ centres[1].T) - max_distance
        combined_radii = left.radii[level][rows, None] + (
            right.radii[level][columns] + margin
        )
        undecided &= excess_distance <= combined_radii
        accepted = undecided & (excess_distance <= -combined_radii)
        undecided &= ~accepted
        if level == len(left.bounds) - 1:
            row, column = np.nonzero(undecided)
            a, b = rows[row], columns[column]
            dot_products = np.einsum("ij,ij->i", left.vectors[a], right.vectors[b])
            accepted[row, column] = (
                dot_products / (left.norms[a] * right.norms[b]) >= threshold
            )
        else:
            active_rows = np.flatnonzero(undecided.any(axis=1))
            child_rows, child_counts = left.children(level, rows[active_rows])
            parents = np.repeat(active_rows, child_counts)
            for start in range(0, len(parents), _NODES_PER_STEP):
                chunk = slice(start, start + _NODES_PER_STEP)
                child_mask = undecided[parents[chunk]]
                active_columns = np.flatnonzero(child_mask.any(axis=0))
                child_columns, child_counts = right.children(
                    level, columns[active_columns]
                )
                child_mask = child_mask.take(
                    np.repeat(active_columns, child_counts), axis=1
                )
                yield from traverse(
                    level + 1, child_rows[chunk], child_columns, child_mask
                )
        row, column = np.divmod(np.flatnonzero(accepted), len(columns))
        yield level, rows[row], columns[column]

    root = np.zeros(1, np.int64)
    return traverse(0, root, root, np.ones((1, 1), bool))


def link_trees(
    left: CoverTree, right: CoverTree, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's total neighbour weight and connected component label.

    Results list the vectors of ``left`` followed by those of ``right``. Only edges between the two
    trees count, and each component is labelled by its smallest vector index.
    """
    right_offset = len(left.ids)
    num_vectors = len(left.ids) + len(right.ids)
    cumulative_weights = lengths_to_offsets(
        np.concatenate([left.weights, right.weights])
    )
    weight_deltas = np.zeros(num_vectors + 1, np.int64)
    labels = np.arange(num_vectors)
    for level, left_nodes, right_nodes in find_close_node_pairs(left, right, threshold):
        if not len(left_nodes):
            continue
        spans = left.span(level, left_nodes), np.add(
            right.span(level, right_nodes), right_offset
        )
        for (start, end), (other_start, other_end) in (spans, spans[::-1]):
            weight = cumulative_weights[other_end] - cumulative_weights[other_start]
            np.add.at(weight_deltas, start, weight)
            np.subtract.at(weight_deltas, end, weight)
            linked_to_next = np.flatnonzero(interval_mask(num_vectors, start, end - 1))
            labels = union_components(labels, linked_to_next, linked_to_next + 1)
        labels = union_components(labels, spans[0][0], spans[1][0])
    return np.cumsum(weight_deltas[:-1]), labels


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily assign each point a centre within ``radius``; centres are over ``radius`` apart."""
    centres = np.full(len(points), -1)
    min_cosine = 1 - radius**2 / 2
    points = points.astype(np.float32)
    for index in range(len(points)):
        if centres[index] < 0:
            remaining = centres[index:]
            remaining[
                (remaining < 0) & (points[index:] @ points[index] >= min_cosine)
            ] = index
            centres[index] = index
    return centres


def _covering_radii(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    distances = np.linalg.norm(
        points - points[np.repeat(offsets[:-1], np.diff(offsets))], axis=1
    )
    return np.maximum.reduceat(distances, offsets[:-1]).astype(np.float32)
