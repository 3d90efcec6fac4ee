"""Anchor chaining: find the longest chain of anchors that is collinear in both reads."""

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def longest_increasing_subsequence(values: str | Column) -> Column:
    """Return 0-based indices of a longest strictly increasing subsequence of an integer array."""

    def compute_lis(arrays: pd.Series) -> pd.Series:
        return arrays.map(_lis_indices)

    return F.pandas_udf(compute_lis, "ARRAY<INT>")(values)


def _lis_indices(values: np.ndarray) -> np.ndarray:
    """Find LIS indices by patience sorting, then backtracking to select one index per pile."""
    if (np.diff(values) > 0).all():
        return np.arange(len(values), dtype=np.int32)
    pile_tops, pile_ids = [], []
    for value in values.tolist():
        pile_id = bisect_left(pile_tops, value)
        pile_tops[pile_id : pile_id + 1] = [value]
        pile_ids.append(pile_id)
    indices = []
    for i in reversed(range(len(pile_ids))):
        if pile_ids[i] == len(pile_tops) - len(indices) - 1:
            indices.append(i)
    return np.array(indices[::-1], np.int32)
