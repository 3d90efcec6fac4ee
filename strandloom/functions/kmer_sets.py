"""Count the k-mers shared by two sequences."""

from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_INVALID_BASE_CODE = 4
_BASE_CODES = np.full(256, _INVALID_BASE_CODE, np.int64)
_BASE_CODES[list(b"ACGTacgt")] = [0, 1, 2, 3] * 2


def count_shared_kmers(seq_a: str, seq_b: str, k: int) -> Column:
    """Count the distinct canonical k-mers shared by two non-null sequences."""

    def count_shared(left: pd.Series, right: pd.Series) -> pd.Series:
        get_kmers = lru_cache(maxsize=16)(partial(_canonical_kmer_set, k=k))
        pairs = zip(map(get_kmers, left), map(get_kmers, right), strict=True)
        return pd.Series(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )

    return F.pandas_udf(count_shared, "INT")(seq_a, seq_b)


def _canonical_kmer_set(seq: str, k: int) -> np.ndarray:
    codes = _BASE_CODES[np.frombuffer(seq.encode().ljust(k), np.uint8)]
    digits, weights = codes & 3, 4 ** np.arange(k)
    forward = np.convolve(digits, weights, "valid")
    revcomp = np.correlate(3 - digits, weights)
    invalid_cumsum = np.cumsum(np.append(0, codes == _INVALID_BASE_CODE))
    sorted_kmers = np.sort(
        np.minimum(forward, revcomp)[invalid_cumsum[k:] == invalid_cumsum[:-k]]
    )
    return sorted_kmers[np.diff(sorted_kmers, prepend=-1) != 0]
