"""Find near-duplicate embeddings with an exact metric range join.

For unit vectors, a cosine of at least t means a distance of at most sqrt(2 - 2t). Each vector is assigned to the cell
of its nearest pivot (its home cell) and replicated to other cells that the triangle inequality cannot prune, so cells
can be joined independently (Das Sarma, He and Chaudhuri, "ClusterJoin", 2014). Identical vectors are deduplicated
first, large cells are split into tiles, and each tile returns a count and one edge per vector instead of all pairs.

Pruning effectiveness depends on the data. Clustered vectors are replicated to few cells. Uniformly distributed
high-dimensional vectors are replicated to about half of them, making the cost quadratic, as for any exact method.
"""

from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from tickloom.llm.arrays import to_padded_matrix
from tickloom.llm.batches import chunked_arrow_udf
from tickloom.llm.columns import bounded_sample, hash_bucket, is_finite_vector
from tickloom.llm.components import UnionFind, connected_components
from tickloom.workspace import materialize

_MIN_PIVOTS = 8
_PRODUCTS_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-6
# A tile joins build rows (_HOST) with probe rows from the same cell (_RESIDENT) or replicated from another (_VISITOR).
_HOST, _RESIDENT, _VISITOR = range(3)


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled float64 vectors and their norms. Scaling by a power of two is exact and keeps squares in range."""
    matrix = to_padded_matrix(vectors, dim).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix, norms = _scale_vectors(vectors, dim)
    return matrix / norms[:, None]


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def place(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a boolean mask of the other cells it is replicated to.

    If x has nearest pivot p and its neighbour y has q, then d(x, q) <= r + d(y, q) <= r + d(y, p) <= 2r + d(x, p).
    The segment from x to y also crosses the hyperplane bisecting p and q, so x is within r of that hyperplane.
    Replication between any two cells goes in one direction only, so each pair is compared exactly once.
    """
    cosines = unit_vectors @ pivots.T
    home_cells = cosines.argmax(axis=1)
    max_cosines = cosines.max(axis=1, keepdims=True)
    replica_mask = (
        _cosine_to_euclidean(cosines)
        <= _cosine_to_euclidean(max_cosines) + 2 * radius + _ROUNDING_TOLERANCE
    )
    replica_mask &= (
        max_cosines - cosines
        <= radius * _cosine_to_euclidean(pivots[home_cells] @ pivots.T)
        + _ROUNDING_TOLERANCE
    )
    cell_deltas = np.arange(len(pivots)) - home_cells[:, None]
    return home_cells, replica_mask & (cell_deltas != 0) & (
        (cell_deltas > 0) == (cell_deltas % 2 == 1)
    )


def _assign_cells(vectors: pa.Array, pivots: np.ndarray, radius: float) -> pa.Array:
    """Return each vector's home cell followed by the cells it is replicated to."""
    unit_vectors = _normalize_vectors(vectors, pivots.shape[1])
    cell_lists = []
    for batch in np.array_split(
        unit_vectors, 1 + len(unit_vectors) * len(pivots) // _PRODUCTS_PER_BATCH
    ):
        home_cells, replica_mask = place(batch, pivots, radius)
        offsets = np.cumsum([0, *replica_mask.sum(axis=1)])
        cells = np.insert(np.nonzero(replica_mask)[1], offsets[:-1], home_cells).astype(
            np.int32
        )
        cell_lists.append(
            pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), cells)
        )
    return pa.concat_arrays(cell_lists)


def _join_tile(tile: pa.Table, dim: int, threshold: float) -> pa.Table:
    """Join one tile in single precision, rechecking pairs near the threshold in double precision."""
    matrix, norms = _scale_vectors(tile["embedding"], dim)
    unit_f32 = (matrix / norms[:, None]).astype(np.float32)
    error = (dim + 4) * float(np.finfo(np.float32).eps)
    roles = tile["role"].to_numpy()
    copies = tile["copies"].to_numpy()
    nodes = tile["node"]
    point_ids = pc.struct_field(nodes, "point").to_numpy()
    build_idx = np.flatnonzero(roles == _HOST)
    probe_idx = np.flatnonzero(roles != _HOST)
    build_matrix = unit_f32[build_idx].T
    link_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))

    for probes in np.array_split(
        probe_idx, 1 + len(probe_idx) * len(build_idx) // _PRODUCTS_PER_BATCH
    ):
        cosines = unit_f32[probes] @ build_matrix
        has_candidate = cosines.max(axis=1, initial=-np.inf) >= threshold - error
        probes = probes[has_candidate]
        cosines = cosines[has_candidate]
        is_candidate = cosines.max(axis=0, initial=-np.inf) >= threshold - error
        candidates = build_idx[is_candidate]
        cosines = cosines[:, is_candidate]

        adjacency = cosines > threshold + error
        near_threshold = np.abs(cosines - threshold) <= 2 * error
        needs_recheck = near_threshold.any(axis=1)
        products = matrix[probes[needs_recheck]] @ matrix[candidates].T
        adjacency[needs_recheck] = (
            products / np.outer(norms[probes[needs_recheck]], norms[candidates])
            >= threshold
        )
        adjacency &= (roles[probes, None] == _VISITOR) | (
            point_ids[probes, None] < point_ids[candidates]
        )

        link_counts[probes] += adjacency @ copies[candidates]
        link_counts[candidates] += copies[probes] @ adjacency
        _union_linked_pairs(union_find, probes, candidates, adjacency)

    matched_idx = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes.take(matched_idx),
            "neighbour": nodes.take(union_find.roots[matched_idx]),
            "links": link_counts[matched_idx],
        }
    )


def _union_linked_pairs(
    union_find: UnionFind, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> None:
    """Union all adjacent pairs. Each pass takes one edge per row and column, which is enough for a dense matrix."""
    while adjacency.any():
        rows = np.flatnonzero(adjacency.any(axis=1))
        columns = np.flatnonzero(adjacency.any(axis=0))
        union_find.join(left[rows], right[adjacency.argmax(axis=1)[rows]])
        union_find.join(left[adjacency.argmax(axis=0)[columns]], right[columns])
        adjacency = adjacency & (
            union_find.roots[left, None] != union_find.roots[right]
        )


def _group_into_tiles(assignments: DataFrame, cell_rows: int) -> GroupedData:
    """Split each cell's build rows into blocks and probe rows into chunks, with one tile per (block, chunk) pair."""
    members = assignments.select("*", posexplode("cells").alias("rank", "cell")).drop(
        "cells"
    )
    is_home = col("rank") == 0
    # One row per pivot, so at most max_pivots rows are broadcast.
    tile_layout = members.groupBy("cell").agg(
        F.ceil(count_if(is_home) / (1.5 * cell_rows)).alias("blocks"),
        F.ceil(count("*") / (4 * cell_rows)).alias("chunks"),
    )
    members = members.join(broadcast(tile_layout.filter("blocks > 0")), "cell")
    common_cols = ["embedding", "node", "copies", "cell"]
    build_rows = members.filter(is_home).select(
        *common_cols,
        lit(_HOST).alias("role"),
        hash_bucket(col("blocks"), "node").alias("block"),
        explode(sequence(lit(0), col("chunks") - 1)).alias("chunk"),
    )
    probe_rows = members.select(
        *common_cols,
        when(is_home, _RESIDENT).otherwise(_VISITOR).alias("role"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        hash_bucket(col("chunks"), "node").alias("chunk"),
    )
    return build_rows.unionByName(probe_rows).groupBy("cell", "block", "chunk")


def cluster_by_cosine(
    vectors: DataFrame,
    threshold: float = 0.9,
    cell_rows: int = 4_096,
    max_pivots: int = 4_096,
) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) by cosine similarity, returning one row per input row.

    The output columns are vec_id; n_links, the number of other rows with a cosine of at least ``threshold``;
    component_id, the minimum id in the connected component; and kept, whether vec_id equals component_id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Rows with a null id
    have no links and are not kept. Duplicate rows link to each other, while rows that share only an id are evaluated
    independently. Short vectors are zero-padded. Other columns are ignored, and empty input gives empty output.

    One pivot is sampled per ``cell_rows`` vectors, up to ``max_pivots``. Neither setting affects the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine, from -1 to 1.")
    can_link = (
        col("vec_id").isNotNull()
        & is_finite_vector("embedding")
        & exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select(
        "vec_id", "embedding", coalesce(can_link, lit(False)).alias("can_link")
    )
    valid_rows = rows.filter("can_link")
    deduplicated = valid_rows.groupBy("embedding").agg(
        F.min("vec_id").alias("id"), count("*").alias("copies")
    )
    node = struct("id", monotonically_increasing_id().alias("point"))
    points = materialize(
        deduplicated.select("embedding", node.alias("node"), "copies"), "points"
    )

    n_points, dim = points.agg(
        count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    n_pivots = min(max_pivots, max(_MIN_PIVOTS, ceil(n_points / cell_rows)))
    pivots = _normalize_vectors(
        bounded_sample(points, n_pivots, "embedding").toArrow()["embedding"], dim
    )
    assign_cells_udf = chunked_arrow_udf(
        partial(_assign_cells, pivots=pivots, radius=sqrt(2 - 2 * threshold)),
        "array<int>",
    )
    tiles = _group_into_tiles(
        materialize(points.withColumn("cells", assign_cells_udf("embedding")), "cells"),
        cell_rows,
    )

    schema = points.select(
        "node", col("node").alias("neighbour"), col("copies").alias("links")
    ).schema
    edges = materialize(
        tiles.applyInArrow(lambda tile: _join_tile(tile, dim, threshold), schema),
        "partners",
    )
    clusters = (
        points.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .select(
            "embedding", "n_links", coalesce("root", "node")["id"].alias("component_id")
        )
    )
    return (
        valid_rows.join(clusters, "embedding")
        .select("vec_id", "n_links", "component_id")
        .union(rows.filter("NOT can_link").select("vec_id", lit(0), "vec_id"))
        .withColumn("kept", coalesce(col("vec_id") == col("component_id"), lit(False)))
    )
