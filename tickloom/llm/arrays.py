"""Small numpy helpers for work inside tasks."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier, so that it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every member of the half-open ranges, as the number of its range and its value."""
    sizes = ends - starts
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + (ends - np.cumsum(sizes))[owners]


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose costs add up to about ``budget`` each."""
    cuts = np.flatnonzero(np.diff(np.cumsum(costs) // budget)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *cuts, len(costs)])
        if start < end
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists as the rows of a matrix. Short ones are padded with zeros."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width), values.dtype)
    rows[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return rows


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, with a line feed after each, and the position at which each text starts."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return codes, np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]


class SubstringHashes:
    """64-bit polynomial hashes of any substrings of one sequence of code points, in constant time each."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64)) * codes,
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(np.full(len(codes), _HASH_BASE_INVERSE, np.uint64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ((self._sums[ends] - self._sums[starts]) * self._unshift[starts]).view(
            np.int64
        )
