"""An R-tree over the count vectors of sets, used for a similarity self-join within a task.

Based on Zhang et al., "An efficient framework for exact set similarity search using tree structure
indexes" (2017). Each set is a point whose coordinates count its members in each hash group. The
overlap of two sets is at most the sum of their coordinate-wise minima, and the upper corners of two
bounding boxes bound that sum for all points inside them.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

N_GROUPS = 128

_FANOUT = 4
_PAIRS_PER_BATCH = 1 << 11


class Boxes(NamedTuple):
    """The bounding boxes of one tree level. At the leaf level, each box is a single set.

    Sets are paired only if they share a cell and have different labels. ``reach`` is an additional
    upper bound on the set's overlap with any other, and ``overflow`` is the number of members that
    did not fit in the one-byte ``counts``. Lower bounds are negated so that every field of a parent
    is the maximum over its children.
    """

    counts: np.ndarray
    overflow: np.ndarray
    reach: np.ndarray
    negated_size: np.ndarray
    cell: np.ndarray
    negated_cell: np.ndarray
    label: np.ndarray
    negated_label: np.ndarray

    @classmethod
    def of_points(
        cls,
        counts: np.ndarray,
        size: np.ndarray,
        max_overlap: np.ndarray,
        cell: np.ndarray,
        label: np.ndarray,
    ) -> "Boxes":
        overflow = size - counts.sum(axis=1, dtype=np.int64)
        return cls(counts, overflow, max_overlap, -size, cell, -cell, label, -label)

    def parents(self) -> "Boxes":
        last = len(self.cell) - 1
        children = np.minimum(
            np.arange(0, last + 1, _FANOUT) + np.arange(_FANOUT)[:, None], last
        )
        return self._make(field[children].max(axis=0) for field in self)


def count_vector(members: np.ndarray) -> bytes:
    """Count the members in each hash group, using one byte per group and saturating at 255."""
    groups = (members % np.uint64(N_GROUPS)).view(np.int64)
    return (
        np.minimum(np.bincount(groups, minlength=N_GROUPS), 255)
        .astype(np.uint8)
        .tobytes()
    )


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether each overlap gives a Jaccard similarity of at least ``threshold``."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def find_candidate_pairs(
    points: Boxes, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(left, right, bound)`` batches of pairs whose similarity may meet the threshold.

    The points must be sorted by cell; the tree is bulk-loaded bottom-up in that order.
    """
    levels = [points]
    while len(levels) == 1 or len(levels[-1].cell) > 1:
        levels.append(levels[-1].parents())
    root = np.zeros(1, np.int64)
    stack = [(len(levels) - 2, root, root)]
    while stack:
        level, *parents = stack.pop()
        left, right, bound = _filter_child_pairs(levels[level], *parents, threshold)
        if level == 0:
            yield left, right, bound
            continue
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            stack.append((level - 1, left[batch], right[batch]))


def _filter_child_pairs(
    boxes: Boxes,
    left_parents: np.ndarray,
    right_parents: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    left = (left_parents[:, None] * _FANOUT + left_child).ravel()
    right = (right_parents[:, None] * _FANOUT + right_child).ravel()
    is_valid = (left <= right) & (right < len(boxes.cell))
    left, right = left[is_valid], right[is_valid]

    max_label = np.maximum(boxes.label[left], boxes.label[right])
    min_label = -np.maximum(boxes.negated_label[left], boxes.negated_label[right])
    can_pair = (boxes.cell[left] >= -boxes.negated_cell[right]) & (
        min_label < max_label
    )
    left, right = left[can_pair], right[can_pair]

    def pair_min(field: np.ndarray) -> np.ndarray:
        return np.minimum(field.take(left, axis=0), field.take(right, axis=0))

    summed_minima = pair_min(boxes.counts).sum(axis=1, dtype=np.uint16) + pair_min(
        boxes.overflow
    )
    max_overlap = np.minimum(summed_minima, pair_min(boxes.reach))
    size_sum = -boxes.negated_size[left] - boxes.negated_size[right]
    is_candidate = meets_jaccard_threshold(max_overlap, size_sum, threshold)
    return (
        left[is_candidate],
        right[is_candidate],
        (max_overlap / size_sum)[is_candidate],
    )
