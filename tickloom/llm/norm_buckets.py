"""The search for largest inner products inside one task (Teflioudi, Gemulla and Mykytiuk, "LEMP", 2015).

Vectors are taken in buckets of similar length, longest first. A query that must reach the score s needs a cosine of
at least s / (|query| * |longest vector|) in a bucket. Above 1, the bucket is skipped. A high value confines each
coordinate of a match to a narrow range, and a low one only rules out the vectors that are too short.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import slice_by_cost, expand_ranges

_LEAST_BUCKET = 64
_MOST_BUCKET = 2_048
_LENGTH_SPREAD = 0.9
_FOCUS_COORDINATES = 4
_MIN_COSINE_TO_INDEX = 0.5
# Verifying one candidate from the index costs about as much as this many inner products in a matrix multiplication.
_SCATTER_COST = 8
_VALUES_PER_BATCH = 1 << 20
_ANGLE_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)

Pairs = tuple[np.ndarray, np.ndarray]


class Matches(NamedTuple):
    """Parallel arrays of query indices, vector indices and their inner products."""

    queries: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return np.divide(
        numerators, denominators, out=np.zeros(numerators.shape), where=denominators > 0
    )


class NormBucket:
    """Vectors of similar norm, sorted by descending norm."""

    def __init__(self, vectors: np.ndarray, norms: np.ndarray):
        self.vectors, self.lengths = vectors, norms

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The coordinate index: each vector's angle to each axis, the sorted angle keys and their vector indices.
        Keys for axis a are offset by 4a, so a single sorted array holds the lists for all axes.
        """
        angles = np.arccos(
            np.clip(_safe_divide(self.vectors, self.lengths[:, None]), -1, 1)
        )
        keys = (angles + 4 * np.arange(angles.shape[1])).ravel()
        order = np.argsort(keys)
        return angles, keys[order], order // angles.shape[1]

    def candidates(
        self, queries: np.ndarray, min_scores: np.ndarray, top_n: int, error: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield candidate pairs that include each query's ``top_n`` matches in the bucket, provided they reach
        ``min_scores``. Each query uses the cheaper of norm-based and coordinate-based pruning.
        """
        query_norms = np.linalg.norm(queries, axis=1)
        norm_cutoffs = np.searchsorted(
            -self.lengths, -_safe_divide(min_scores, query_norms), "right"
        )
        min_cosines = _safe_divide(min_scores, query_norms * self.lengths[0])
        use_norm_scan = norm_cutoffs > 0
        if len(
            indexable := np.flatnonzero(
                use_norm_scan & (min_cosines >= _MIN_COSINE_TO_INDEX)
            )
        ):
            directions = queries[indexable] / query_norms[indexable, None]
            use_index, pairs = self._by_coordinates(
                directions,
                min_cosines[indexable],
                norm_cutoffs[indexable] // _SCATTER_COST,
            )
            use_norm_scan[indexable[use_index]] = False
            yield from (
                (indexable[query_idx], vector_idx) for query_idx, vector_idx in pairs
            )

        remaining = np.flatnonzero(use_norm_scan)
        remaining = remaining[np.argsort(norm_cutoffs[remaining])]
        for query_idx in filter(
            len,
            np.array_split(
                remaining, 1 + len(remaining) * len(self.vectors) // _VALUES_PER_BATCH
            ),
        ):
            products = (
                queries[query_idx] @ self.vectors[: norm_cutoffs[query_idx[-1]]].T
            )
            is_candidate = products >= min_scores[query_idx, None]
            if len(
                over_limit := np.flatnonzero(
                    np.count_nonzero(is_candidate, axis=1) > top_n
                )
            ):
                score_cutoffs = (
                    np.partition(products[over_limit], -top_n, axis=1)[:, -top_n]
                    - 2 * error[query_idx[over_limit]]
                )
                is_candidate[over_limit] = (
                    products[over_limit] >= score_cutoffs[:, None]
                )
            rows, vector_idx = np.divmod(
                np.flatnonzero(is_candidate), is_candidate.shape[1]
            )
            yield query_idx[rows], vector_idx

    def _by_coordinates(
        self, directions: np.ndarray, min_cosines: np.ndarray, budgets: np.ndarray
    ) -> tuple[np.ndarray, Iterator[Pairs]]:
        """Return a mask of queries whose index scan fits their budget, and the pairs within range on all focus axes.

        If a vector is within angle b of a query, their angles to any axis differ by at most b.
        """
        angles, keys, sorted_vector_idx = self._index
        axes = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
        query_angles = np.arccos(
            np.clip(np.take_along_axis(directions, axes, axis=1), -1, 1)
        )
        max_angles = np.arccos(np.minimum(min_cosines, 1))[:, None] + _ANGLE_TOLERANCE
        starts = np.searchsorted(
            keys, 4 * axes + np.maximum(query_angles - max_angles, 0)
        )
        ends = np.searchsorted(
            keys,
            4 * axes + np.minimum(query_angles + max_angles, np.pi + _ANGLE_TOLERANCE),
            "right",
        )
        narrowest = np.arange(len(axes)), (ends - starts).argmin(axis=1)
        starts, ends = starts[narrowest], ends[narrowest]
        use_index = ends - starts <= budgets
        ends = np.where(use_index, ends, starts)

        def scan_batch(batch: slice) -> Pairs:
            query_idx, key_idx = expand_ranges(starts[batch], ends[batch])
            query_idx = query_idx + batch.start
            vector_idx = sorted_vector_idx[key_idx]
            in_range = (
                np.abs(
                    angles[vector_idx[:, None], axes[query_idx]]
                    - query_angles[query_idx]
                )
                <= max_angles[query_idx]
            ).all(axis=1)
            return query_idx[in_range], vector_idx[in_range]

        return use_index, map(
            scan_batch,
            slice_by_cost(ends - starts, _VALUES_PER_BATCH // _FOCUS_COORDINATES),
        )


def _iter_norm_buckets(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, NormBucket]]:
    norms = np.linalg.norm(vectors, axis=1)
    remaining = np.argsort(-norms)
    while len(remaining):
        n_similar = np.count_nonzero(
            norms[remaining[:_MOST_BUCKET]] >= _LENGTH_SPREAD * norms[remaining[0]]
        )
        members, remaining = np.split(remaining, [max(n_similar, _LEAST_BUCKET)])
        yield members, NormBucket(vectors[members], norms[members])


def _products(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Compute row-wise inner products. Integer results are exact, but clamped to the int64 range."""
    if left.dtype.kind == "i" and bound >= _INT64_INFO.max / 2:
        return np.clip(
            (left.astype(object) * right.astype(object)).sum(axis=1),
            _INT64_INFO.min,
            _INT64_INFO.max,
        ).astype(np.int64)
    return (left * right).sum(axis=1)


def rounding_error_bound(dim: int) -> float:
    """Return an error bound for a float64 inner product, relative to the product of the two norms."""
    return 8 * (dim + 2) * float(np.finfo(np.float64).eps)


def search(
    queries: np.ndarray,
    excluded_ids: np.ndarray,
    min_scores: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[Matches, np.ndarray]:
    """Return each query's top ``k`` vectors that reach its minimum score, skipping its excluded id. Ties go to the
    smaller integer id. Also return ``min_scores``, raised to the k-th best score for queries with ``k`` matches.
    """
    float_queries = queries.astype(np.float64)
    min_scores = min_scores.copy()
    query_norms = np.linalg.norm(float_queries, axis=1)
    dim = queries.shape[1]
    top_n = k + int(np.unique_counts(ids).counts.max(initial=0))
    top_matches = Matches(
        np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0, queries.dtype)
    )

    for members, bucket in _iter_norm_buckets(vectors.astype(np.float64)):
        upper_bounds = query_norms * bucket.lengths[0]
        error = upper_bounds * rounding_error_bound(dim)
        for pairs in bucket.candidates(float_queries, min_scores - error, top_n, error):
            n_batches = 1 + len(pairs[0]) * dim // _VALUES_PER_BATCH
            for query_idx, vector_idx in zip(
                np.array_split(pairs[0], n_batches),
                np.array_split(members[pairs[1]], n_batches),
            ):
                scores = _products(
                    queries[query_idx], vectors[vector_idx], upper_bounds.max()
                )
                is_match = (scores >= min_scores[query_idx]) & (
                    ids[vector_idx] != excluded_ids[query_idx]
                )
                merged = (
                    np.concatenate([old, new[is_match]])
                    for old, new in zip(top_matches, (query_idx, vector_idx, scores))
                )
                top_matches = _keep_top_k(Matches(*merged), ids, k, min_scores)
    return top_matches, min_scores


def _keep_top_k(
    matches: Matches, ids: np.ndarray, k: int, min_scores: np.ndarray
) -> Matches:
    """Return the top ``k`` matches per query, updating ``min_scores`` in place."""
    order = np.lexsort((-ids[matches.vectors], matches.scores, -matches.queries))[::-1]
    query_idx = matches.queries[order]
    ranks = np.arange(len(order)) - np.searchsorted(query_idx, query_idx)
    min_scores[query_idx[ranks == k - 1]] = matches.scores[order[ranks == k - 1]]
    return Matches(*(column[order[ranks < k]] for column in matches))
