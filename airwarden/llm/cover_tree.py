"""A cover tree over one bounded block of vectors, with dual-tree traversal.

See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006). The metric is the Euclidean
(chord) distance between unit vectors, which satisfies the triangle inequality and decreases as
cosine similarity increases. Each level covers the block with balls of half the radius of the level
above, and keeps that level's centres. Two vectors are linked if their cosine similarity is at least
the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from airwarden.llm.clusters import merge_labels
from airwarden.llm.ragged import enumerate_repeats

# Safety margin for distance bounds, larger than any rounding error in a distance.
DISTANCE_TOLERANCE = 1e-6

_LEVELS_BELOW_LINK_RADIUS = 3
_CANDIDATE_BATCH_SIZE = 256
_NODE_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 4096


def cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def compute_level_radii(threshold: float) -> list[float]:
    """Return the radii of the levels below the root, one of which is the link radius."""
    link_radius = max(cosine_to_distance(threshold), 0.01)
    n_levels_above = math.ceil(math.log2(2 / link_radius))
    return [
        link_radius * 2.0**power
        for power in range(n_levels_above - 1, -_LEVELS_BELOW_LINK_RADIUS - 1, -1)
    ]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_centres(unit_vectors: np.ndarray, radii: list[float]) -> np.ndarray:
    """Return the row index of each vector's covering centre, for the root and for each radius."""
    assignments = [
        np.full(len(unit_vectors), np.argmax(unit_vectors @ unit_vectors.sum(axis=0)))
    ]
    for radius in radii:
        assignment = assignments[-1].copy()
        for centre in np.flatnonzero(np.bincount(assignments[-1]) > 1):
            members = np.flatnonzero(assignments[-1] == centre)
            uncovered = members[
                cosine_to_distance(unit_vectors[members] @ unit_vectors[centre])
                > radius
            ]
            while len(uncovered):
                centres = _select_separated_centres(
                    unit_vectors, uncovered[:_CANDIDATE_BATCH_SIZE], radius
                )
                cosines = unit_vectors[uncovered] @ unit_vectors[centres].T
                nearest = cosines.argmax(axis=1)
                assignment[uncovered] = centres[nearest]
                uncovered = uncovered[
                    cosine_to_distance(cosines[np.arange(len(nearest)), nearest])
                    > radius
                ]
        assignments.append(assignment)
    return np.stack(assignments)


def _select_separated_centres(
    unit_vectors: np.ndarray, candidates: np.ndarray, radius: float
) -> np.ndarray:
    """Greedily select centres in order, skipping candidates within `radius` of a selected one."""
    is_close = np.triu(
        unit_vectors[candidates] @ unit_vectors[candidates].T >= 1 - radius**2 / 2, 1
    )
    is_selected = np.ones(len(candidates), bool)
    for i in np.flatnonzero(is_close.any(axis=1)):
        if is_selected[i]:
            is_selected &= ~is_close[i]
    return candidates[is_selected]


class Level(NamedTuple):
    """One tree level. Node `i` covers vectors `bounds[i]:bounds[i + 1]` within its radius."""

    bounds: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


@dataclass(frozen=True)
class CoverTree:
    """A cover tree ordered so that each node is a contiguous range. Each leaf holds one vector."""

    ids: np.ndarray
    vectors: np.ndarray
    levels: list[Level]

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, threshold: float
    ) -> "CoverTree":
        """Build a tree over finite, non-zero vectors for the cosine similarity `threshold`."""
        unit_vectors = l2_normalize(vectors)
        assignments = np.vstack(
            [
                assign_centres(unit_vectors, compute_level_radii(threshold)),
                np.arange(len(ids)),
            ]
        )
        order = np.lexsort(assignments[::-1])
        inverse_order, levels = np.argsort(order), []
        for assignment in assignments[:, order]:
            starts = np.flatnonzero(np.diff(assignment, prepend=-1))
            distances = np.linalg.norm(
                unit_vectors[order] - unit_vectors[assignment], axis=1
            )
            radii = np.maximum.reduceat(distances, starts)
            levels.append(
                Level(
                    np.append(starts, len(ids)),
                    inverse_order[assignment[starts]],
                    radii,
                )
            )
        return cls(ids[order], vectors[order], levels)

    def children(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of `nodes` and the index of each child's parent in `nodes`."""
        bounds = self.levels[depth].bounds
        child_bounds = self.levels[depth + 1].bounds
        first_child = np.searchsorted(child_bounds, bounds[nodes])
        parents, offsets = enumerate_repeats(
            np.searchsorted(child_bounds, bounds[nodes + 1]) - first_child
        )
        return first_child[parents] + offsets, parents


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield `(depth, left_nodes, right_nodes)` batches of node pairs whose vectors are all linked.

    Every linked vector pair belongs to exactly one yielded node pair. A node pair is pruned if its
    balls are too far apart for any link, yielded if they are close enough to guarantee every link,
    and otherwise expanded into its child pairs. Leaves are compared by cosine similarity.
    """
    link_radius = cosine_to_distance(threshold)
    leaf_depth = len(left.levels) - 1
    left_normalized = l2_normalize(left.vectors)
    right_normalized = l2_normalize(right.vectors)

    def traverse(
        depth: int,
        left_nodes: np.ndarray,
        right_nodes: np.ndarray,
        is_candidate: np.ndarray,
    ):
        left_level = left.levels[depth]
        right_level = right.levels[depth]
        centres = (
            left_normalized[left_level.centres[left_nodes]],
            right_normalized[right_level.centres[right_nodes]],
        )
        may_link = (
            _may_overlap(
                *centres,
                left_level.radii[left_nodes] + link_radius,
                right_level.radii[right_nodes]
            )
            & is_candidate
        )
        left_indices = np.flatnonzero(may_link.any(axis=1))
        right_indices = np.flatnonzero(may_link.any(axis=0))
        rows, columns = np.nonzero(may_link[np.ix_(left_indices, right_indices)])
        a = left_nodes[left_indices[rows]]
        b = right_nodes[right_indices[columns]]
        distances = cosine_to_distance(
            (centres[0][left_indices] @ centres[1][right_indices].T)[rows, columns]
        )
        is_linked = (
            distances + left_level.radii[a] + right_level.radii[b]
            < link_radius - DISTANCE_TOLERANCE
        )
        if depth == leaf_depth:
            borderline = np.flatnonzero(~is_linked)
            for chunk in np.array_split(
                borderline, len(borderline) // _PAIR_BATCH_SIZE + 1
            ):
                is_linked[chunk] = (
                    _cosine_similarities(
                        left.vectors[a[chunk]], right.vectors[b[chunk]]
                    )
                    >= threshold
                )
        if is_linked.any():
            yield depth, a[is_linked], b[is_linked]
        if depth == leaf_depth or is_linked.all():
            return

        pending_left, rows = np.unique(a[~is_linked], return_inverse=True)
        pending_right, columns = np.unique(b[~is_linked], return_inverse=True)
        is_pending = np.zeros((len(pending_left), len(pending_right)), bool)
        is_pending[rows, columns] = True
        left_children, left_parents = left.children(depth, pending_left)
        right_children, right_parents = right.children(depth, pending_right)
        for start in range(0, len(left_children), _NODE_BATCH_SIZE):
            tile = slice(start, start + _NODE_BATCH_SIZE)
            pair_mask = is_pending[left_parents[tile]].take(right_parents, axis=1)
            right_mask = pair_mask.any(axis=0)
            yield from traverse(
                depth + 1,
                left_children[tile],
                right_children[right_mask],
                pair_mask.compress(right_mask, 1),
            )

    root = np.zeros(1, np.int64)
    return traverse(0, root, root, np.ones((1, 1), bool))


def _may_overlap(
    left: np.ndarray, right: np.ndarray, left_radii: np.ndarray, right_radii: np.ndarray
) -> np.ndarray:
    """Return a pairwise mask of the balls around unit vectors that may overlap.

    The test 2 - 2 x.y <= (r + s)^2 is computed as one dot product of vectors augmented with three
    terms. Single precision is sufficient, given a margin for rounding error.
    """
    r, s = left_radii[:, None], right_radii[:, None]
    left_augmented = np.hstack([left, r, r * r / 2, np.ones_like(r)], dtype=np.float32)
    right_augmented = np.hstack(
        [right, s, np.ones_like(s), s * s / 2], dtype=np.float32
    )
    return (
        left_augmented @ right_augmented.T
        >= 1 - 4 * left_augmented.shape[1] * np.finfo(np.float32).eps
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


def count_links(
    left: CoverTree, right: CoverTree, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's id, its link count into the other tree, and its component's minimum id.

    Counts are updated per node rather than per vector pair, so the cost of a near-duplicate cluster
    is linear in its size. Pass the same tree twice to count the links within it.
    """
    right_offset = 0 if left is right else len(left.ids)
    ids = left.ids if left is right else np.append(left.ids, right.ids)
    count_deltas = np.zeros(len(ids) + 1, np.int64)
    labels = np.arange(len(ids))
    for depth, a, b in find_linked_nodes(left, right, threshold):
        left_level = left.levels[depth]
        right_level = right.levels[depth]
        labels = merge_labels(
            labels, left_level.centres[a], right_level.centres[b] + right_offset
        )
        sides = [(left_level, a, 0, np.diff(right_level.bounds)[b])]
        if right_offset:
            sides.append((right_level, b, right_offset, np.diff(left_level.bounds)[a]))
        for level, nodes, offset, n_links in sides:
            np.add.at(count_deltas, level.bounds[nodes] + offset, n_links)
            np.subtract.at(count_deltas, level.bounds[nodes + 1] + offset, n_links)
            nodes = np.flatnonzero(np.bincount(nodes))
            node_indices, member_offsets = enumerate_repeats(
                np.diff(level.bounds)[nodes]
            )
            starts = level.bounds[nodes[node_indices]] + offset
            labels = merge_labels(labels, starts, starts + member_offsets)
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    # In a self-join, subtract each vector's match with itself.
    return ids, np.cumsum(count_deltas)[:-1] - (left is right), min_ids[labels]
