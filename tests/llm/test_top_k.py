import numpy as np
import pytest

from tests.llm.support import frame, with_clashes
from tests.support import assert_rows_equal
from tickloom.llm.norm_buckets import NormBucket, search
from tickloom.llm.top_k import top_k_inner_products

WHOLE = "vec_id bigint, embedding array<bigint>"
REAL = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        rows += [
            (int(query_id), rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def as_queries(vectors_df):
    return vectors_df.withColumnRenamed("vec_id", "query_id")


@pytest.mark.parametrize(
    ("width", "length_spread"), [(2, 0.0), (3, 0.05), (4, 1.0), (32, 0.5)]
)
def test_local_search_matches_brute_force(width, length_spread):
    rng = np.random.default_rng(width)
    directions = rng.normal(size=(6_000, width))
    norms = 60 * rng.lognormal(sigma=length_spread, size=(6_000, 1))
    vectors = (
        directions / np.linalg.norm(directions, axis=1, keepdims=True) * norms
    ).astype(np.int64)
    vectors[:3] = 0
    ids = np.arange(len(vectors))
    top_k, _ = search(vectors[:60], ids[:60], np.full(60, -np.inf), vectors, ids, k=7)
    assert list(zip(*top_k)) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, range(60), 7)
    ]


def test_high_threshold_uses_coordinate_pruning_and_unreachable_threshold_skips_bucket():
    angles = np.linspace(0, 2 * np.pi, 2_000, endpoint=False)
    bucket = NormBucket(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), np.ones(2_000)
    )
    query = np.array([[1.0, 0.0]])

    def count_candidates(threshold: float) -> int:
        return sum(
            len(pairs[1])
            for pairs in bucket.candidates(query, np.array([threshold]), 3, np.zeros(1))
        )

    # The index returns all 29 vectors in the cone, whereas a full matrix product would keep only the top 3.
    assert (count_candidates(1.01), count_candidates(0.999), count_candidates(0.2)) == (
        0,
        29,
        3,
    )


def test_blocked_search_matches_brute_force_with_ties_and_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(600, 4)) * rng.lognormal(1, 0.7, size=(600, 1))).astype(
        np.int64
    )
    vectors[::3] = [30, 0, 0, 0]
    vectors_df = frame(spark, enumerate(vectors.tolist()), WHOLE)
    result = top_k_inner_products(
        as_queries(vectors_df.filter("vec_id % 20 = 0")),
        vectors_df,
        k=6,
        block_rows=50,
        query_block_rows=12,
    )
    assert_rows_equal(result, brute_force_top_k(vectors, range(0, 600, 20), 6))


def test_ignores_invalid_rows_and_returns_all_matches_when_fewer_than_k(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-3.0]), (3, []), (None, [9.0, 9.0])]
    vectors_df = with_clashes(
        frame(
            spark, [*rows, (4, None), (5, [1.0, None]), (6, [float("nan"), 1.0])], REAL
        )
    )
    queries_df = as_queries(vectors_df.filter("NOT vec_id <=> 2"))
    assert_rows_equal(
        top_k_inner_products(queries_df, vectors_df),
        [(1, 1, 3, 0.0), (1, 2, 2, -3.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)],
    )


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(
    spark,
):
    vectors_df = frame(
        spark,
        [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3]), (4, [2**62, 0])],
        WHOLE,
    )
    result = top_k_inner_products(
        as_queries(vectors_df.filter("vec_id = 1")), vectors_df, k=4, exclude_own=False
    )
    assert_rows_equal(
        result,
        [
            (1, 1, 4, 2**63 - 1),
            (1, 2, 3, 2**62 + 3),
            (1, 3, 2, 2**62 + 2),
            (1, 4, 1, 2**62 + 1),
        ],
    )


def test_empty_queries_or_vectors_return_no_rows(spark):
    empty_df = frame(spark, [], WHOLE)
    single_row_df = frame(spark, [(1, [1])], WHOLE)
    assert (
        top_k_inner_products(as_queries(single_row_df), empty_df).count()
        == top_k_inner_products(as_queries(empty_df), single_row_df).count()
        == 0
    )
