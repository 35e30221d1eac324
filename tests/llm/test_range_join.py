import numpy as np
import pytest

from tests.llm.support import frame, reference_connected_components, with_clashes
from tests.support import assert_rows_equal
from tickloom.llm.range_join import cluster_by_cosine, place

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_compares_each_close_pair_once_and_prunes_distant_cells():
    points = normalize_vectors(np.random.default_rng(1).normal(size=(1_500, 3)))
    cell_ids, probe_mask = place(points, points[:40], radius=0.15)
    left, right = np.nonzero(np.linalg.norm(points[:, None] - points, axis=2) <= 0.15)
    comparison_counts = np.sum(
        [
            cell_ids[left] == cell_ids[right],
            probe_mask[left, cell_ids[right]],
            probe_mask[right, cell_ids[left]],
        ],
        axis=0,
    )
    assert set(comparison_counts) == {1}
    assert probe_mask.sum(axis=1).mean() < 2


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.995), (8, 0.9)])
def test_clusters_and_counts_match_brute_force_on_skewed_data(spark, width, threshold):
    rng = np.random.default_rng(width)
    random_vectors = rng.normal(size=(400, width))
    dense_cluster = random_vectors[0] + rng.normal(scale=0.02, size=(160, width))
    vectors = rng.permutation(
        np.concatenate(
            [random_vectors, dense_cluster, np.repeat(dense_cluster[:2], 20, axis=0)]
        )
    )
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= threshold
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert_rows_equal(
        cluster_by_cosine(
            frame(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
            threshold,
            cell_rows=30,
        ),
        expected,
    )


def test_handles_edge_case_vectors_and_similarity_exactly_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [1e300]),
        (11, [4.0, 3.0]),
        (12, [4.0, -3.000000001]),
    ]
    rows += [(13, [0.0, 0.0, 1e-300])] * 2
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 12)
    ]
    expected += [
        (None, 0, None, False),
        (10, 1, 10, True),
        (11, 1, 10, False),
        (13, 1, 13, True),
        (13, 1, 13, True),
    ]
    assert_rows_equal(
        cluster_by_cosine(
            with_clashes(frame(spark, rows, VECTORS_SCHEMA)), threshold=0.8
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_cosine(frame(spark, [], VECTORS_SCHEMA)).count() == 0
