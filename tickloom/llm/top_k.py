"""Exact top-k inner product search over vectors bucketed by norm.

The highest-norm vectors give a lower bound on each query's k-th best score. Query blocks are then routed only to
vector blocks whose norms are large enough to reach that bound, and :mod:`tickloom.llm.norm_buckets` searches each
pair of blocks. Each task returns at most k rows per query. If norms are similar and directions are uniformly
distributed, little can be pruned and the cost is that of a blocked multiplication of all queries by all vectors.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    lit,
    log2,
    row_number,
    sequence,
    size,
    sqrt,
)
from pyspark.sql.types import IntegralType

from tickloom.llm.arrays import to_padded_matrix, slice_by_cost
from tickloom.llm.columns import hash_bucket
from tickloom.llm.norm_buckets import Matches, rounding_error_bound, search
from tickloom.workspace import materialize

# Doubles span about 2,100 octaves (powers of two), which bounds the number of norm bins for any input.
_BINS_PER_OCTAVE = 32
_ZERO_NORM_BIN = -2_000 * _BINS_PER_OCTAVE


def _filter_valid_vectors(df: DataFrame, id_col: str, numeric_type: str) -> DataFrame:
    embedding = col("embedding").cast(f"array<{numeric_type}>")
    norm = sqrt(
        aggregate(
            embedding,
            lit(0.0),
            lambda acc, x: acc + x.cast("double") * x.cast("double"),
        )
    )
    with_norm_df = df.select(id_col, embedding.alias("embedding"), norm.alias("length"))
    return with_norm_df.filter(col(id_col).isNotNull() & (col("length") < float("inf")))


def _assign_blocks_by_norm(
    vectors: DataFrame, block_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Assign ``block`` ids in descending norm order, and return the rows along with each block's maximum norm.

    Small norm bins are merged into one block, and large bins are hash-partitioned across several.
    """
    norm_bin = coalesce(floor(log2("length") * _BINS_PER_OCTAVE), lit(_ZERO_NORM_BIN))
    binned_df = vectors.withColumn("bin", norm_bin)
    bin_stats = (
        binned_df.groupBy("bin")
        .agg(count("*").alias("rows"), F.max("length").alias("longest"))
        .toArrow()
    )
    bin_ids, row_counts, bin_max_norms = (
        column.to_numpy()
        for column in bin_stats.sort_by([("bin", "descending")]).columns
    )
    first_blocks = np.zeros_like(row_counts)
    block_counts = np.zeros_like(row_counts)
    block_max_norms = []
    for bin_slice in slice_by_cost(row_counts, block_rows):
        n_blocks = ceil(row_counts[bin_slice].sum() / block_rows)
        first_blocks[bin_slice], block_counts[bin_slice] = (
            len(block_max_norms),
            n_blocks,
        )
        block_max_norms += [bin_max_norms[bin_slice].max(initial=0)] * n_blocks
    layout_df = vectors.sparkSession.createDataFrame(
        pa.table({"bin": bin_ids, "first": first_blocks, "blocks": block_counts})
    )
    block_id = col("first") + hash_bucket(col("blocks"), "vec_id", "embedding")
    blocked_df = binned_df.join(broadcast(layout_df), "bin").select(
        *vectors.columns, block_id.alias("block")
    )
    return blocked_df, np.array(block_max_norms)


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    exclude_own: bool = True,
    block_rows: int = 8_192,
    query_block_rows: int = 2_048,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the highest inner products for each of ``queries``
    (query_id, embedding): query_id, rank from 1, vec_id and score. Ties go to the lesser vec_id.

    Scores of integer vectors are exact longs that stop at the limits of the type; others are doubles.
    ``exclude_own`` leaves out the vector whose id is the query's. Rows take no part if their id or vector is null or
    the vector's length is not a finite number, as with a null component. Repeated rows count once, and queries that
    share an id share one ranking. Short vectors are padded with zeros. Other columns are ignored, and there are no
    rows if either side has none. The block sizes bound a task's memory and do not change the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    valid_queries_df = materialize(
        _filter_valid_vectors(queries, "query_id", numeric_type).distinct(), "queries"
    )
    # Duplicate vectors tie for every query, so only the k + 1 lowest ids can appear in the results.
    duplicate_rank = dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    candidates_df = (
        _filter_valid_vectors(vectors, "vec_id", numeric_type)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    candidates_df = materialize(candidates_df.distinct(), "vectors")
    dim = (
        valid_queries_df.select("embedding")
        .union(candidates_df.select("embedding"))
        .agg(F.max(size("embedding")))
        .first()[0]
        or 1
    )
    blocked_df, block_max_norms = _assign_blocks_by_norm(candidates_df, block_rows)
    seed_vectors = (
        blocked_df.filter("block = 0")
        .orderBy(desc("length"), "vec_id")
        .limit(max(k + 1, block_rows // 4))
        .toArrow()
    )

    def search_block(
        query_block: pa.Table, lower_bounds: np.ndarray, vector_block: pa.Table
    ) -> tuple[Matches, np.ndarray]:
        all_ids = np.concatenate(
            [query_block["query_id"].to_numpy(), vector_block["vec_id"].to_numpy()]
        )
        query_ids, vector_ids = np.split(
            np.unique_inverse(all_ids).inverse_indices, [len(query_block)]
        )
        excluded_ids = query_ids if exclude_own else np.full_like(query_ids, -1)
        return search(
            to_padded_matrix(query_block["embedding"], dim),
            excluded_ids,
            lower_bounds,
            to_padded_matrix(vector_block["embedding"], dim),
            vector_ids,
            k,
        )

    def add_pruning_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, lower_bounds = search_block(
                pa.table(batch), np.full(len(batch), -np.inf), seed_vectors
            )
            query_norms = batch["length"].to_numpy()
            min_norms = np.divide(
                lower_bounds,
                query_norms,
                out=np.zeros(len(batch)),
                where=query_norms > 0,
            )
            block_counts = np.searchsorted(
                -block_max_norms * (1 + rounding_error_bound(dim)), -min_norms, "right"
            )
            yield batch.append_column("floor", pa.array(lower_bounds)).append_column(
                "blocks", pa.array(block_counts)
            )

    def find_block_top_k(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        matches, _ = search_block(
            query_block, query_block["floor"].to_numpy(), vector_block
        )
        ids = {
            "query_id": query_block["query_id"].take(matches.queries),
            "vec_id": vector_block["vec_id"].take(matches.vectors),
        }
        return pa.table({**ids, "score": matches.scores})

    n_query_blocks = max(1, ceil(valid_queries_df.count() / query_block_rows))
    bounds_template_df = valid_queries_df.withColumns(
        {"floor": lit(None).cast("double"), "blocks": lit(None).cast("bigint")}
    )
    routed_queries_df = (
        valid_queries_df.mapInArrow(add_pruning_bounds, bounds_template_df.schema)
        .filter("blocks > 0")
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("query_block", hash_bucket(n_query_blocks, "query_id", "embedding"))
    )
    query_block_ids = sequence(lit(0).cast("bigint"), lit(n_query_blocks - 1))
    replicated_vectors_df = blocked_df.withColumn(
        "query_block", explode(query_block_ids)
    )
    schema = f"query_id {dict(valid_queries_df.dtypes)['query_id']}, vec_id {dict(candidates_df.dtypes)['vec_id']}, score {numeric_type}"
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        routed_queries_df.groupBy("block", "query_block")
        .cogroup(replicated_vectors_df.groupBy("block", "query_block"))
        .applyInArrow(find_block_top_k, schema)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
