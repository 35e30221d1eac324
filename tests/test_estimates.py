"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import T0, assert_rows_equal, to_sorted_rows, run_sql, trade
from tickloom.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS
from tickloom.models import anomalies, forecasts, segments
from tickloom.operators.metrics import sliding_metrics
from tickloom.plans.catalog import load_duckdb_sql
from tickloom.plans.ingest.queries import history_republish
from tickloom.plans.learning import queries
from tickloom.sources.tables import read_table


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def select(columns, query_name, data_dir):
    result = run_sql(f"SELECT {columns} FROM ({load_duckdb_sql(query_name)})", data_dir)
    return list(zip(*(column.to_pylist() for column in result.columns)))


def assert_near_rank(sorted_values, value, percentile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    n = len(sorted_values)
    assert min_rank <= max_rank
    assert (
        min_rank - (0.001 * n + 1) <= n * percentile / 100 <= max_rank + (0.001 * n + 1)
    )


def test_trade_quantiles(spark, data_dir):
    columns = "symbol, list(price ORDER BY price), list(quantity ORDER BY quantity)"
    result = run_sql(
        f"SELECT {columns} FROM trades WHERE event_time IS NOT NULL GROUP BY symbol",
        data_dir,
    )
    exact = {symbol: values for symbol, *values in to_sorted_rows(result)}
    rows = queries.approx_trade_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (s, p) for s in exact for p in (1, 25, 50, 75, 99)
    )
    for row in rows:
        prices, quantities = exact[row.symbol]
        assert row.trade_rows == len(prices)
        assert_near_rank(prices, row.price, row.pct)
        assert_near_rank(quantities, row.quantity, row.pct)


def test_latency_percentiles(spark, data_dir):
    exact = defaultdict(list)
    for append_ms, event_time, trade_time in select(
        "append_ms, event_time, trade_time", "valid_records", data_dir
    ):
        exact["transit", append_ms // MINUTE_MS * MINUTE_MS].append(
            max(append_ms - event_time, 0)
        )
        if trade_time is not None:
            exact["exchange", append_ms // MINUTE_MS * MINUTE_MS].append(
                max(event_time - trade_time, 0)
            )
    rows = queries.approx_latency_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        latencies = sorted(exact[row[:2]])
        assert (row.records, row.max_ms) == (len(latencies), latencies[-1])
        assert row.p50_ms <= row.p95_ms <= row.p99_ms
        for percentile in (50, 95, 99):
            assert_near_rank(latencies, row[f"p{percentile}_ms"], percentile)


def test_distinct_trades(spark, data_dir):
    exact = defaultdict(list)
    for event_time, symbol, trade_id in select(
        "event_time, symbol, trade_id", "timed_trades", data_dir
    ):
        if trade_id is not None:
            for period in (
                ("hour", event_time - event_time % HOUR_MS),
                ("day", event_time - event_time % DAY_MS),
                ("all", 0),
            ):
                exact[period].append((symbol, trade_id))
    rows = queries.approx_distinct_trades(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        trades = exact[row[:2]]
        assert row.trade_rows == len(trades)
        assert row.distinct_trades == pytest.approx(len(set(trades)), rel=0.05, abs=2)
        assert row.distinct_symbols == pytest.approx(len(dict(trades)), rel=0.05, abs=2)


def test_hot_symbols(spark, data_dir):
    exact = Counter(
        select("append_ms // 600000 * 600000, symbol", "valid_records", data_dir)
    )
    totals = Counter(period for period, _ in exact.elements())
    estimates = {
        row[:2]: row for row in queries.approx_hot_symbols(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.02 * totals[key[0]]
    } <= estimates.keys()
    for key, row in estimates.items():
        assert row.period_records == totals[key[0]]
        assert exact[key] >= 0.01 * row.period_records
        assert abs(row.estimated_records - exact[key]) <= 0.005 * row.period_records


def test_republished_history_decodes_to_archived_trades(spark, awkward_dir):
    rows = history_republish(spark, awkward_dir).collect()
    decoded = [tuple(json.loads(row.record_value).values()) for row in rows]
    assert [(row.event_time, row.record_key, row.trade_id) for row in rows] == [
        values[:3] for values in decoded
    ]
    assert_rows_equal(decoded, read_table(spark, awkward_dir, "trades"), tolerance=0)


def held_out(columns, data_dir):
    """Return the held-out candles that the forecasts must score, with the given ground-truth columns."""
    return run_sql(
        f"""
        WITH real_prices AS (SELECT * FROM trades WHERE price > 0), candles AS (
            WITH trades AS (SELECT * FROM real_prices)
            SELECT *, close_1m >= open_1m AS is_bullish, (high_1m - low_1m) / close_1m AS actual_range,
                4 * window_start_ms >= min(window_start_ms) OVER () + 3 * max(window_start_ms) OVER () AS is_later
            FROM ({load_duckdb_sql("minute_candles")})
        ), targets AS (
            SELECT c.*, b.actual_range AS previous_range,
                avg(c.is_bullish::INT) FILTER (NOT c.is_later) OVER () AS base_rate
            FROM candles AS c JOIN candles AS b ON c.symbol = b.symbol AND c.window_start_ms = b.window_end_ms
        )
        SELECT symbol, window_start_ms, {columns} FROM targets WHERE is_later""",
        data_dir,
    )


def test_trend_model_beats_the_base_rate(spark, data_dir):
    scored = queries.next_trend_model(spark, data_dir)
    assert_rows_equal(
        scored.drop("probability"), held_out("is_bullish, base_rate", data_dir)
    )
    pdf = scored.toPandas()
    assert pdf.probability.between(0, 1).all()
    if len(pdf) >= 5_000:
        assert ((pdf.probability - pdf.is_bullish) ** 2).mean() < (
            (pdf.base_rate - pdf.is_bullish) ** 2
        ).mean()


def test_range_forecast_beats_previous_range_and_zero_baselines(spark, data_dir):
    scored = queries.volatility_forecast(spark, data_dir)
    assert_rows_equal(
        scored.drop("forecast_range"),
        held_out("actual_range, previous_range", data_dir),
    )
    pdf = scored.toPandas()
    assert np.isfinite(pdf.forecast_range).all() and (pdf.forecast_range >= 0).all()
    if len(pdf) >= 5_000:
        errors = pdf.forecast_range - pdf.actual_range
        assert (
            errors.abs().mean() < (pdf.previous_range - pdf.actual_range).abs().mean()
        )
        assert (errors**2).mean() < (pdf.actual_range**2).mean()


@pytest.mark.parametrize(
    "model", [forecasts.trend_forecasts, forecasts.range_forecasts]
)
def test_forecast_has_no_leakage_from_target_minute(table, model):
    rng = random.Random(2)
    history = [
        trade(n * 20_000, price=rng.uniform(9, 11), is_buyer_maker=rng.random() < 0.5)
        for n in range(240)
    ]
    perturbed = [*history, trade(80 * MINUTE_MS - 1, price=0.5, is_buyer_maker=True)]
    before, after = (model(table(rows)) for rows in (history, perturbed))
    columns = ("window_start_ms", before.columns[-1])
    assert_rows_equal(before.select(*columns), after.select(*columns))


def test_forecasts_fall_back_without_training_data(table):
    trades = table(
        [
            trade(0),
            trade(9 * MINUTE_MS, price=1),
            trade(9 * MINUTE_MS + 1, price=2),
            trade(10 * MINUTE_MS),
        ]
    )
    assert_rows_equal(
        forecasts.trend_forecasts(trades),
        [("AAA", T0 + 10 * MINUTE_MS, True, 0.5, 0.5)],
    )
    assert_rows_equal(
        forecasts.range_forecasts(trades), [("AAA", T0 + 10 * MINUTE_MS, 0.0, 0.5, 0.5)]
    )


def test_clusters_are_compact_and_symbols_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    clustered = queries.symbol_segments(spark, data_dir)
    features_sql = """
        SELECT symbol, ln(sum(n)), median(r), avg((r = 0)::INT) FROM (
            SELECT symbol, count(*) AS n, (max(price) - min(price)) / max(price) AS r
            FROM trades WHERE price > 0 AND event_time IS NOT NULL GROUP BY symbol, event_time // 60000
        ) GROUP BY symbol"""
    assert_rows_equal(clustered.drop("segment"), run_sql(features_sql, data_dir))

    pdf = clustered.toPandas()
    points = pdf[list(segments.FEATURES)]
    points = (points / points.std()).loc[:, points.std() > 0]
    centroids = points.groupby(pdf.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.log_trades.is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        distances[pdf.index, pdf.segment].sum()
        <= ((points - points.mean()) ** 2).to_numpy().sum() / 2
    )


@pytest.mark.parametrize("symbols", [0, 1, 3])
def test_symbols_with_identical_features_share_a_cluster(table, symbols):
    clustered = segments.cluster_symbols(
        table([trade(0, f"S{n}") for n in range(symbols)])
    )
    assert [row.segment for row in clustered.collect()] == [0] * symbols


def test_anomaly_scores_are_mahalanobis_distances(spark, awkward_dir):
    windows = sliding_metrics(read_table(spark, awkward_dir, "trades")).where(
        "symbol = 'ADENQ'"
    )
    pdf = anomalies.score_windows(windows, anomalies.fit_profiles(windows)).toPandas()
    cube_roots = np.cbrt(pdf[list(anomalies.MEASURES.values())].to_numpy())
    z = (cube_roots - cube_roots.mean(axis=0)) / cube_roots.std(axis=0)
    inverse_corr = np.linalg.inv(0.95 * np.corrcoef(z.T) + 0.05 * np.eye(3))
    assert pdf.anomaly_score.to_numpy() == pytest.approx(
        np.sqrt(np.einsum("ij,jk,ik->i", z, inverse_corr, z))
    )


def test_windows_with_price_outlier_score_highest(table):
    rng = random.Random(4)
    rows = [
        trade(n * 2_000, price=rng.gauss(100, 0.05), quantity=rng.uniform(1, 2))
        for n in range(3_600)
    ]
    windows = sliding_metrics(
        table([*rows, trade(HOUR_MS, price=108), trade(0, "ONCE")])
    )
    scored = anomalies.score_history(windows).toPandas()
    top = scored.nlargest(12, "anomaly_score")
    assert sorted(top.window_end_ms - T0 - HOUR_MS) == list(range(5_000, 60_001, 5_000))
    assert top.is_anomaly.all() and scored.is_anomaly.mean() < 0.03
    assert (scored[scored.symbol == "ONCE"].anomaly_score == 0).all()


def test_flags_windows_with_price_change_in_otherwise_constant_series(table):
    windows = sliding_metrics(
        table(
            [trade(n * MINUTE_MS) for n in range(100)] + [trade(0, price=2, quantity=0)]
        )
    )
    flagged = anomalies.score_windows(
        windows, anomalies.fit_robust_profiles(windows)
    ).where("is_anomaly")
    assert_rows_equal(
        flagged.select("window_end_ms"),
        [(T0 + end,) for end in range(5_000, 60_001, 5_000)],
    )


def test_every_window_gets_a_finite_score(spark, awkward_dir):
    scored = queries.window_anomaly_scores(spark, awkward_dir).where(
        "anomaly_score BETWEEN 0 AND 1e12"
    )
    expected = select(
        "symbol, window_end_ms, volume_1m", "sliding_metrics", awkward_dir
    )
    assert_rows_equal(scored.select("symbol", "window_end_ms", "volume_1m"), expected)
