"""A ball tree over integer points, built middle-out using the anchors hierarchy.

About sqrt(n) of the n points are selected as anchors by farthest-first traversal. Their bounding
balls are merged bottom-up, smallest enclosing ball first, and each is recursively subdivided in
the same way. Based on Moore, "The Anchors Hierarchy: Using the Triangle Inequality to Survive High
Dimensional Data" (2000).
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from registrum.llm.vectors import accumulate_points, squared_distances, squared_norms

# Relative tolerance, well above rounding error. Entries this close to a tie are not pruned.
_MARGIN = 1e-9


class Candidates:
    """Codebook `entries` and their pairwise distances. Duplicates resolve to the first entry."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.places = entries.astype(np.float64)
        self.apart = np.sqrt(squared_distances(entries, entries))
        self.distinct = np.unique(self.apart.argmin(axis=1))
        # For a point x, planes @ [x, 1] gives its squared distance to each entry minus |x|^2.
        self.planes = np.column_stack([-2 * self.places, squared_norms(self.places)])

    def near(
        self, candidates: np.ndarray, centre: np.ndarray, radius: float
    ) -> np.ndarray:
        """Prune candidates dominated throughout a ball by the one nearest to its centre."""
        sq_dists = squared_norms(self.places.take(candidates, axis=0) - centre)
        best = sq_dists.argmin()
        bounds = sq_dists[best] + 2.0 * radius * self.apart[candidates[best]].take(
            candidates
        )
        return candidates[sq_dists * (1 - _MARGIN) <= bounds]

    def nearest(
        self, points: np.ndarray, leaves: list[tuple[slice, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """Yield each point's exact nearest candidate, per leaf. Ties go to the lowest index."""
        augmented = np.column_stack([points, np.ones(len(points))])
        is_float_exact = (
            np.abs(augmented).max(axis=0) @ np.abs(self.planes).max(axis=0) < 1 << 52
        )
        for span, candidates in leaves:
            if is_float_exact:
                scores = augmented[span] @ self.planes.take(candidates, axis=0).T
            else:
                scores = squared_distances(points[span], self.entries[candidates])
            yield candidates.take(scores.argmin(axis=1))


@dataclass(frozen=True)
class BallTree:
    """A ball tree stored in pre-order, where each node covers a contiguous slice of `points`.

    `order` holds each point's input index. For each node, `starts` holds its offset in `points`,
    `radii` its radius around the mean, and `totals` its coordinate sums followed by its point
    count. The left child is the next node; `seconds` holds the right child's index, 0 for a leaf.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    seconds: np.ndarray
    totals: np.ndarray
    radii: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, leaf_points: int) -> "BallTree":
        """Build a tree. A leaf holds at most `leaf_points` points unless all are identical."""
        coords = points.astype(np.float64)
        root = _subdivide_ball(
            _build_bounding_ball(coords, np.arange(len(points))), coords, leaf_points
        )
        balls = []
        starts = []
        right_children = []
        stack = [(root, 0, None)]
        while stack:
            ball, start, parent = stack.pop()
            if parent is not None:
                right_children[parent] = len(balls)
            if ball.children:
                left, right = ball.children
                stack += [
                    (right, start + len(left.members), len(balls)),
                    (left, start, None),
                ]
            balls.append(ball)
            starts.append(start)
            right_children.append(0)

        order = np.concatenate([ball.members for ball in balls if not ball.children])
        prefix_sums = np.cumsum(np.insert(points[order], 0, 0, axis=0), axis=0)
        starts = np.array(starts)
        counts = np.array([len(ball.members) for ball in balls])
        totals = np.column_stack(
            [prefix_sums[starts + counts] - prefix_sums[starts], counts]
        )
        radii = np.ceil([ball.radius for ball in balls]).astype(np.int64)
        return cls(
            points[order], order, starts, np.array(right_children), totals, radii
        )

    def to_bytes(self) -> bytes:
        """Serialise the tree's arrays, each in the smallest dtype that fits its values."""
        buffer = io.BytesIO()
        for values in vars(self).values():
            np.save(
                buffer, values.astype(np.min_scalar_type(-1 - np.abs(values).max()))
            )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "BallTree":
        buffer = io.BytesIO(content)
        return cls(
            *(np.load(buffer).astype(np.int64) for _ in cls.__dataclass_fields__)
        )

    def cover(self, codebook: Candidates) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield (node index, point slice, candidates) for nodes that partition the points.

        Each node prunes its parent's candidates. Traversal stops at a leaf, or when only one
        candidate remains, which is then the nearest entry for every point in the node.
        """
        centres = self.totals[:, :-1] / self.totals[:, -1:]
        radii = self.radii.tolist()
        right_children = self.seconds.tolist()
        stops = self.starts + self.totals[:, -1]
        stack = [(0, codebook.distinct)]
        while stack:
            node, parent_candidates = stack.pop()
            candidates = codebook.near(parent_candidates, centres[node], radii[node])
            if len(candidates) > 1 and right_children[node]:
                stack += [(right_children[node], candidates), (node + 1, candidates)]
            else:
                yield node, slice(self.starts[node], stops[node]), candidates

    def add_to(self, totals: np.ndarray, codebook: Candidates) -> None:
        """Add each point to its nearest entry's totals. Single-candidate nodes use cached sums."""
        unresolved = []
        for node, span, candidates in self.cover(codebook):
            if len(candidates) == 1:
                totals[candidates[0]] += self.totals[node]
            else:
                unresolved.append((span, candidates))
        if unresolved:
            labels = np.concatenate(list(codebook.nearest(self.points, unresolved)))
            accumulate_points(
                totals,
                labels,
                np.concatenate([self.points[span] for span, _ in unresolved]),
            )

    def assign(self, codebook: Candidates) -> np.ndarray:
        """Return the index of each point's nearest codebook entry, in input order."""
        labels = np.empty(len(self.points), np.int64)
        unresolved = []
        for _, span, candidates in self.cover(codebook):
            if len(candidates) == 1:
                labels[self.order[span]] = candidates
            else:
                unresolved.append((span, candidates))
        for (span, _), nearest in zip(
            unresolved, codebook.nearest(self.points, unresolved)
        ):
            labels[self.order[span]] = nearest
        return labels


class _Ball(NamedTuple):
    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["_Ball", ...] = ()


def _build_bounding_ball(
    coords: np.ndarray, members: np.ndarray, *children: _Ball
) -> _Ball:
    member_coords = coords.take(members, axis=0)
    centre = np.einsum("ij->j", member_coords) / len(members)
    member_coords -= centre
    return _Ball(
        members, centre, math.sqrt(squared_norms(member_coords).max()), children
    )


def _subdivide_ball(ball: _Ball, coords: np.ndarray, leaf_points: int) -> _Ball:
    size = len(ball.members)
    if size <= leaf_points or not ball.radius:
        return ball
    max_anchors = max(min(math.isqrt(size), math.ceil(size / leaf_points)), 2)
    labels = _assign_nearest_anchors(coords[ball.members], max_anchors)
    groups = np.split(
        ball.members[np.argsort(labels)], np.cumsum(np.bincount(labels))[:-1]
    )
    subtrees = [
        _subdivide_ball(_build_bounding_ball(coords, group), coords, leaf_points)
        for group in groups
    ]
    return _merge_balls(subtrees, coords)


def _assign_nearest_anchors(coords: np.ndarray, max_anchors: int) -> np.ndarray:
    """Select up to `max_anchors` anchors, farthest first, and assign each point to the nearest."""
    anchors = [0]
    labels = np.zeros(len(coords), np.intp)
    sq_dists = squared_norms(coords - coords[0])
    while len(anchors) < max_anchors and sq_dists[farthest := sq_dists.argmax()]:
        anchor_sq_dists = squared_norms(coords[anchors] - coords[farthest])
        # Triangle inequality: skip points within half the distance from their anchor to the new one.
        candidates = np.flatnonzero(sq_dists > (anchor_sq_dists / 4).take(labels))
        offsets = coords.take(candidates, axis=0)
        offsets -= coords[farthest]
        new_sq_dists = squared_norms(offsets)
        closer = np.flatnonzero(new_sq_dists < sq_dists.take(candidates))
        labels[candidates[closer]], sq_dists[candidates[closer]] = (
            len(anchors),
            new_sq_dists[closer],
        )
        anchors.append(farthest)
    return labels


def _merge_balls(balls: list[_Ball], coords: np.ndarray) -> _Ball:
    """Repeatedly merge the pair with the smallest enclosing ball and return the root."""
    centres = np.array([b.centre for b in balls])
    radii = np.array([b.radius for b in balls])

    def compute_merged_diameters(i: int) -> np.ndarray:
        extents = np.sqrt(squared_norms(centres - centres[i])) + radii + radii[i]
        extents[i] = np.inf
        return np.maximum(extents, 2 * np.maximum(radii, radii[i]))

    diameters = np.array([compute_merged_diameters(i) for i in range(len(balls))])
    for _ in balls[1:]:
        dst, src = divmod(diameters.argmin(), len(balls))
        members = np.concatenate([balls[dst].members, balls[src].members])
        parent = balls[dst] = _build_bounding_ball(
            coords, members, balls[dst], balls[src]
        )
        centres[dst], radii[dst], radii[src] = parent.centre, parent.radius, np.inf
        diameters[dst] = diameters[:, dst] = compute_merged_diameters(dst)
        diameters[src] = diameters[:, src] = np.inf
    return parent
