"""Near-duplicate detection with SimHash, using bit planes to compare 64 fingerprints at a time.

Fingerprints within Hamming distance r match on at least one of r + 1 bands, so only those sharing a band bucket
are compared. Fingerprints are deduplicated before comparison, and each task returns at most one edge per
fingerprint rather than every matching pair.
"""

from collections.abc import Iterator
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tickloom.llm.arrays import slice_by_cost, expand_ranges
from tickloom.llm.batches import chunked_arrow_udf, iter_text_chunks
from tickloom.llm.columns import hash_bucket, quoted_col, unique_column_name
from tickloom.llm.components import UnionFind, connected_components
from tickloom.workspace import materialize

BITS = 64
SEED = 42

_LANES = 64
_LANE_SUFFIX_MASKS = np.array(
    [(1 << _LANES) - (1 << lane) for lane in range(_LANES + 1)], np.uint64
)
_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 1 << 14


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(BITS, np.int64), 0, []
    for _, chunk in iter_text_chunks(text):
        # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + chunk.encode().lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts += _unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    if not n_shingles:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"), "little"
    )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text: a bit is set if over half of the shingles' XXH64 hashes set it.

    A-Z are lowercased and words are split on ASCII whitespace. Text shorter than a shingle is hashed as a single
    shingle. Null text or text with no words returns zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text or "", shingle_words)
            for text in texts.to_pylist()
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return chunked_arrow_udf(fingerprint_batch, "bigint")(text)


def find_pairs_within_radius(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs i < j of fingerprints that share a bucket and are within Hamming distance ``radius``.

    ``buckets`` must be sorted. Word b of plane p holds bit p of the 64 fingerprints in block b, one per lane.
    Each fingerprint probes the blocks containing the rest of its bucket.
    """
    bit_columns = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES))).T
    planes = np.packbits(
        np.ascontiguousarray(bit_columns), axis=1, bitorder="little"
    ).view(np.uint64)
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    probe_indices = np.flatnonzero(bucket_ends > np.arange(len(fingerprints)) + 1)
    first_blocks = (probe_indices + 1) // _LANES
    end_blocks = -(-bucket_ends[probe_indices] // _LANES)

    for batch_slice in slice_by_cost(end_blocks - first_blocks, _BLOCKS_PER_BATCH):
        range_indices, blocks = expand_ranges(
            first_blocks[batch_slice], end_blocks[batch_slice]
        )
        probes = probe_indices[batch_slice][range_indices]
        first_lanes, end_lanes = (
            np.clip(bound - blocks * _LANES, 0, _LANES)
            for bound in (probes + 1, bucket_ends[probes])
        )
        lane_masks = _LANE_SUFFIX_MASKS[first_lanes] & ~_LANE_SUFFIX_MASKS[end_lanes]
        match_indices, lane_masks = _find_lanes_within_radius(
            planes, blocks, fingerprints[probes], lane_masks, radius
        )
        hit, lane = np.nonzero(_unpack_bits(lane_masks))
        yield probes[match_indices[hit]], blocks[match_indices[hit]] * _LANES + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    probes: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and updated lane masks of probe-block comparisons with an active lane within ``radius``.

    The 64 Hamming distances are stored as vertical counters, one word per binary digit, initialised to overflow
    exactly when the distance exceeds the radius. A carry-save adder processes two planes at a time.
    """
    n_digits = max(1, radius.bit_length())
    initial_count = (1 << n_digits) - 1 - radius
    digits = np.zeros((n_digits, len(blocks)), np.uint64)
    digits[[digit for digit in range(n_digits) if initial_count >> digit & 1]] = (
        _LANE_SUFFIX_MASKS[0]
    )
    match_indices = np.arange(len(blocks))

    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(probes >> bit & 1) for bit in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & digits[0]
        digits[0] ^= partial_sum
        for digit in digits[1:]:
            digit ^= carry
            carry &= ~digit
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            match_indices, blocks, probes, lane_masks = (
                match_indices[active],
                blocks[active],
                probes[active],
                lane_masks[active],
            )
            digits = digits[:, active]
            if not len(active):
                break
    return match_indices, lane_masks


def _build_edges(fingerprints: DataFrame, radius: int, cell_rows: int) -> DataFrame:
    """Build enough edges to connect all distinct ``fingerprints`` (fingerprint, node) within ``radius`` of each other.

    Buckets are hash-partitioned into cells of about ``cell_rows`` rows. A cell skewed by a large bucket is split
    into slices, and each pair of slices is compared in a separate task.
    """
    n_bands = radius + 1
    band_masks = np.array(
        [
            sum(1 << bit for bit in range(band, BITS, n_bands))
            for band in range(n_bands)
        ],
        np.uint64,
    )
    buckets = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in band_masks.view(np.int64).tolist()
    ]
    shuffle_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_cells = max(shuffle_partitions, ceil(fingerprints.count() * n_bands / cell_rows))
    bucketed_df = fingerprints.withColumn(
        "bucket", explode(array(*buckets))
    ).withColumn("cell", pmod("bucket", n_cells))
    skewed_cells_df = (
        bucketed_df.groupBy("cell")
        .agg(F.ceil(count("*") / cell_rows).alias("slices"))
        .filter("slices > 2")
    )

    def build_cell_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("bucket")
        union_find = UnionFind(len(cell))
        cell_fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
        for left, right in find_pairs_within_radius(
            cell_fingerprints, cell["bucket"].to_numpy(), radius
        ):
            union_find.join(left, right)
        non_roots = np.flatnonzero(union_find.roots != np.arange(len(cell)))
        return pa.table(
            {
                "node": cell["node"].take(non_roots),
                "neighbour": cell["node"].take(union_find.roots[non_roots]),
            }
        )

    n_slices = coalesce("slices", lit(1))
    slice_id = hash_bucket(n_slices, "fingerprint")
    return (
        bucketed_df.join(materialize(skewed_cells_df, "crowded-cells"), "cell", "left")
        .withColumn("other", explode(sequence(lit(0), n_slices - 1)))
        .withColumns(
            {"low": least(slice_id, "other"), "high": greatest(slice_id, "other")}
        )
        .drop("slices", "other")
        .groupBy("cell", "low", "high")
        .applyInArrow(
            build_cell_edges,
            fingerprints.select("node", col("node").alias("neighbour")).schema,
        )
    )


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, cell_rows: int = 8_192
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of ``docs`` (doc_id, text). Fingerprints within
    Hamming distance ``radius`` are connected, and component_id is the minimum doc_id in the connected component.

    Null texts and texts with no words have fingerprint zero and are clustered normally, as are duplicate rows and
    rows with a null id. component_id is null only if every id in the component is null. Rows that share only an id
    are treated independently. Other columns are ignored, and empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError(
            f"Shingles need a word at least, and the radius must be from 0 to {BITS - 1}."
        )
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    node = struct(
        F.min("doc_id").isNull().alias("is_unnamed"),
        F.min("doc_id").alias("id"),
        "fingerprint",
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(node.alias("node")),
        "distinct-fingerprints",
    )
    components_df = nodes_df.join(
        connected_components(_build_edges(nodes_df, radius, cell_rows)), "node", "left"
    )
    return fingerprints_df.join(components_df, "fingerprint", "left").select(
        "doc_id", "fingerprint", coalesce("root", "node")["id"].alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the lowest doc_id (nulls last) in each near-duplicate cluster, preserving all columns.

    Rows with the same id but different text are treated independently. Ties between rows with the same id and
    text are broken deterministically.
    """
    key_col = unique_column_name(docs, "identity")
    row_number_col = unique_column_name(docs, "place")
    # Match the key's type after materialization so the join needs no cast and can reuse the window's shuffle.
    stored_type = f"struct<is_unnamed: boolean, doc_id: {dict(docs.dtypes)['doc_id']}, text_hash: bigint>"
    keyed_df = docs.withColumn(
        key_col, struct(isnull("doc_id"), "doc_id", xxhash64("text")).cast(stored_type)
    )
    clusters_df = cluster_by_simhash(
        keyed_df.select(col(key_col).alias("doc_id"), "text"), shingle_words, radius
    )
    canonical_keys_df = (
        clusters_df.filter("doc_id = component_id")
        .select(col("doc_id").alias(key_col))
        .distinct()
    )
    tiebreaker = to_json(
        struct(*(quoted_col(name) for name in docs.columns if name != "text"))
    )
    ranked_df = keyed_df.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
    )
    return (
        ranked_df.filter(col(row_number_col) == 1)
        .join(canonical_keys_df, key_col)
        .drop(key_col, row_number_col)
    )
