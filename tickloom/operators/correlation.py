"""Pairwise return correlations and co-movement groups of symbols.

A self-join of returns on minute would produce one row per symbol pair and minute. Instead, the returns
form a symbol-by-minute matrix that is split into tiles. Each task multiplies two tiles, one multi-day
span at a time, and aggregates the spans locally, so symbol pairs are never shuffled.
"""

from collections.abc import Iterator
from itertools import groupby
from math import ceil
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from tickloom.functions.epoch import MINUTE_MS, floor_to
from tickloom.operators.metrics import filter_valid_price
from tickloom.operators.ordered import join_lookup_table
from tickloom.operators.series import compute_minute_returns
from tickloom.schemas import DOUBLE, LONG, STRING, schema_of
from tickloom.workspace import materialize

# Sums of squared ranks over a span must be exact in double precision, which holds up to 9,700 minutes.
_MINUTES_PER_SPAN = 4 * 1_440
_EPSILON = 1e-6
_CORRELATION_SCHEMA = schema_of(
    x_symbol=STRING, y_symbol=STRING, n=LONG, correlation=DOUBLE
)


def _correlate(
    series: DataFrame, num_tiles: int, min_minutes: int, min_correlation: float
) -> DataFrame:
    """Correlate each symbol pair over its common minutes. A task holds one span of two tiles in memory at a time."""
    aggregations = dict.fromkeys(("n", "xy", "x", "xx", "y", "yy"), "sum")
    aggregations |= {
        f"{side}_{bound}": bound for side in "xy" for bound in ("min", "max")
    }
    epsilon = _EPSILON

    def build_tile(rows: pd.DataFrame, minutes: np.ndarray) -> SimpleNamespace:
        """Build symbol-by-minute matrices, plus ``by_rank``, which holds each symbol's sorted distinct returns."""
        present, returns, ranks, by_rank = np.zeros((4, len(rows), len(minutes)))
        for row, (symbol_minutes, symbol_returns) in enumerate(
            zip(rows["minutes"], rows["returns"])
        ):
            columns = np.searchsorted(minutes, symbol_minutes)
            distinct_returns, symbol_ranks = np.unique(
                symbol_returns, return_inverse=True
            )
            present[row, columns], returns[row, columns], ranks[row, columns] = (
                1,
                symbol_returns,
                symbol_ranks,
            )
            by_rank[row, : len(distinct_returns)] = distinct_returns
        symbols = rows["symbol"].to_numpy()
        return SimpleNamespace(
            symbols=symbols,
            present=present,
            returns=returns,
            ranks=ranks,
            by_rank=by_rank,
        )

    def compute_side_stats(
        side: str,
        tile: SimpleNamespace,
        other: SimpleNamespace,
        pairs: tuple,
        n: np.ndarray,
    ) -> dict:
        """Compute the statistics columns for one side of ``pairs``, which have ``n`` minutes in common."""

        def sum_over_overlap(matrix: np.ndarray) -> np.ndarray:
            return (matrix @ other.present.T)[pairs]

        # Ranks are integers, so their variance is exactly zero when the returns are all equal.
        rank_sum = sum_over_overlap(tile.ranks)
        is_constant = n * sum_over_overlap(tile.ranks**2) == rank_sum**2
        constant_return = tile.by_rank[pairs[0], (rank_sum // n).astype("int64")]
        return {
            f"{side}_symbol": tile.symbols[pairs[0]],
            f"{side}_min": np.where(is_constant, constant_return, -np.inf),
            f"{side}_max": np.where(is_constant, constant_return, np.inf),
            side: sum_over_overlap(tile.returns),
            side + side: sum_over_overlap(tile.returns**2),
        }

    def multiply_tiles(x_tile: int, y_tile: int, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol")
        minutes = np.unique(np.concatenate(rows["minutes"].to_list()))
        x, y = (
            build_tile(rows[rows["tile"] == tile], minutes) for tile in (x_tile, y_tile)
        )
        overlap_counts = x.present @ y.present.T
        i, j = np.nonzero(
            np.triu(overlap_counts, 1) if x_tile == y_tile else overlap_counts
        )
        n = overlap_counts[i, j]
        joint_stats = {"n": n.astype("int64"), "xy": (x.returns @ y.returns.T)[i, j]}
        return pd.DataFrame(
            joint_stats
            | compute_side_stats("x", x, y, (i, j), n)
            | compute_side_stats("y", y, x, (j, i), n)
        )

    def compute_pearson(sums: pd.DataFrame) -> pd.DataFrame:
        sums = sums[
            (sums.n >= min_minutes)
            & (sums.x_min < sums.x_max)
            & (sums.y_min < sums.y_max)
        ]
        xy, xx, yy = (
            sums[a + b] - sums[a] * sums[b] / sums.n for a, b in ("xy", "xx", "yy")
        )
        corr = (xy / np.sqrt(abs(xx * yy)).replace(0, np.nan)).clip(-1, 1)
        pairs = sums[["x_symbol", "y_symbol", "n"]].assign(
            correlation=corr.where(abs(corr) >= epsilon, 0.0)
        )
        return pairs[pairs.correlation >= min_correlation]

    def correlate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for tile_pair, pair_rows in groupby(rows, attrgetter("x_tile", "y_tile")):
            sums = None
            for _, span_rows in groupby(pair_rows, attrgetter("span_ms")):
                combined = pd.concat(
                    [sums, multiply_tiles(*tile_pair, pd.DataFrame(span_rows))]
                )
                sums = combined.groupby(
                    ["x_symbol", "y_symbol"], as_index=False, sort=False
                ).agg(aggregations)
            yield compute_pearson(sums)

    return (
        series.withColumn("tile", pmod(F.hash("symbol"), lit(num_tiles)))
        .withColumn("other", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns(
            {"x_tile": least("tile", "other"), "y_tile": greatest("tile", "other")}
        )
        .repartition(num_tiles * num_tiles, "x_tile", "y_tile")
        .sortWithinPartitions("x_tile", "y_tile", "span_ms")
        .mapInPandas(correlate_partition, _CORRELATION_SCHEMA)
    )


def return_correlations(
    trades: DataFrame,
    min_minutes: int = 10,
    symbols_per_tile: int = 256,
    min_correlation: float = -1.0,
) -> DataFrame:
    """Compute the Pearson correlation of minute returns for each symbol pair over their common minutes.

    Pairs below ``min_correlation`` are filtered out within the task that computes them.
    """
    span_ms = floor_to("window_start_ms", _MINUTES_PER_SPAN * MINUTE_MS)
    series = materialize(
        compute_minute_returns(trades)
        .groupBy("symbol", span_ms.alias("span_ms"))
        .agg(collect_list(struct("window_start_ms", "log_return")).alias("points"))
        .selectExpr(
            "symbol",
            "span_ms",
            "points.window_start_ms AS minutes",
            "points.log_return AS returns",
        ),
        "return-series",
    )
    num_symbols = series.agg(approx_count_distinct("symbol")).first()[0]
    return _correlate(
        series,
        max(1, ceil(num_symbols / symbols_per_tile)),
        min_minutes,
        min_correlation,
    ).select(
        least("x_symbol", "y_symbol").alias("symbol_a"),
        greatest("x_symbol", "y_symbol").alias("symbol_b"),
        col("n").alias("common_minutes"),
        "correlation",
    )


def _to_bidirectional_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return pairs.selectExpr(
        f"stack(2, {src_col}, {dst_col}, {dst_col}, {src_col}) AS (node, neighbour)"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its ``component``. ``edges`` must contain both directions.

    Uses label propagation: in each iteration, a node takes the minimum label in its neighbourhood. Shortcut edges
    between each node and its label let a chain converge in far fewer iterations than its length.
    """
    labels = edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("component")
    )
    while True:
        augmented_edges = edges.unionByName(
            _to_bidirectional_edges(labels, "node", "component")
        )
        neighbour_labels = augmented_edges.join(
            labels.selectExpr("node AS neighbour", "component"), "neighbour"
        )
        labels = materialize(
            neighbour_labels.select("node", "component")
            .unionByName(
                labels.selectExpr("node", "component", "component AS before"),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(
                F.min("component").alias("component"), F.min("before").alias("before")
            ),
            "components",
        )
        if labels.where("component != before").isEmpty():
            return labels.select("node", "component")


def comovement_groups(
    trades: DataFrame, min_minutes: int = 20, min_correlation: float = 0.7
) -> DataFrame:
    """Group symbols linked by correlation, directly or transitively. Isolated symbols form singleton groups."""
    correlated_pairs = return_correlations(
        trades, min_minutes, min_correlation=min_correlation
    )
    edges = materialize(
        _to_bidirectional_edges(correlated_pairs, "symbol_a", "symbol_b"),
        "symbol-links",
    )
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(count("*").alias("group_size"))
    degrees = edges.groupBy("node").agg(count("*").alias("links"))
    members = (
        join_lookup_table(components, sizes, ["component"])
        .join(degrees, "node")
        .withColumnRenamed("node", "symbol")
    )
    return (
        filter_valid_price(trades)
        .select("symbol")
        .distinct()
        .join(members, "symbol", "left")
        .selectExpr(
            "symbol",
            "coalesce(component, symbol) AS group_symbol",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(links, 0) AS links",
        )
    )
