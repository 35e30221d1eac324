"""One-minute-ahead forecasts of candle trend and price range.

The train/test split is chronological: models are fitted on the earlier period and score the later one. Features
use only preceding candles, so there is no look-ahead bias and scores match what a live model would have produced.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    lag,
    lit,
    signum,
    sqrt,
    stddev_pop,
    struct,
)

from tickloom.functions.epoch import MINUTE_MS, floor_to
from tickloom.functions.prices import TRADE_ORDER
from tickloom.operators.metrics import candles, filter_valid_price
from tickloom.operators.series import symbol_minute_window
from tickloom.workspace import materialize

TRAIN_FRACTION = 0.75
# Each signal becomes one feature per lookback: its rolling mean over that many preceding candles.
LOOKBACKS = (1, 4, 16)
_RIDGE_PENALTY = 0.01


def examples(
    trades: DataFrame,
    minute_candles: DataFrame,
    signals: Mapping[str, Column],
    *labels: Column,
) -> DataFrame:
    """Build ``labels``, features and ``is_training`` for each candle that has a candle in the preceding minute."""
    first_minute = floor_to(F.min("event_time"), MINUTE_MS)
    last_minute = floor_to(F.max("event_time"), MINUTE_MS)
    train_cutoff = (
        filter_valid_price(trades)
        .agg(first_minute + (last_minute - first_minute) * TRAIN_FRACTION)
        .scalar()
    )
    start = col("window_start_ms")
    features = [
        avg(name)
        .over(symbol_minute_window().rowsBetween(-lookback, -1))
        .alias(f"feature_{name}_{lookback}")
        for name in signals
        for lookback in LOOKBACKS
    ]
    is_consecutive = (
        start - lag(start).over(symbol_minute_window()) == MINUTE_MS
    ).alias("follows")
    dataset = minute_candles.withColumns(dict(signals)).select(
        "symbol", start, is_consecutive, *labels, *features
    )
    return materialize(
        dataset.filter("follows").withColumn("is_training", start < train_cutoff),
        "examples",
    )


def fit_linear(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame
) -> Column:
    """Fit ``estimator`` on the features from :func:`examples` and return its linear predictor.

    The predictor is a plain column expression, so scoring builds no vectors and calls no UDF.
    """
    feature_cols = [name for name in train_df.columns if name.startswith("feature_")]
    model = estimator.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            train_df
        )
    )
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def trend_forecasts(trades: DataFrame) -> DataFrame:
    """Return each test candle's probability of being Bullish from logistic regression, along with the base rate.

    Buying and selling pressure persist, and a thinly traded symbol's candles are often flat, which
    counts as Bullish. The signals capture both effects.
    """
    side = expr(
        "CASE WHEN is_buyer_maker THEN -1 WHEN NOT is_buyer_maker THEN 1 ELSE 0 END AS side"
    )
    minute_candles = candles(
        filter_valid_price(trades),
        count("*").alias("trade_rows"),
        avg(side).alias("mean_side"),
        F.max(struct(*TRADE_ORDER, side)).alias("last"),
    )
    price_change = col("close_1m") - col("open_1m")
    signals = {
        "direction": signum(price_change),
        "flat": (price_change == 0).cast("double"),
        "thinness": F.pow("trade_rows", -0.5),
        "pressure": col("mean_side"),
        "last_side": col("last.side"),
    }
    dataset = examples(
        trades,
        minute_candles,
        signals,
        (price_change >= 0).cast("double").alias("label"),
    )
    train_df = dataset.filter("is_training")
    test_df = dataset.filter("NOT is_training")

    bullish_share = train_df.agg(avg("label")).first()[0]
    base_rate = probability = lit(0.5 if bullish_share is None else bullish_share)
    if bullish_share not in (None, 0.0, 1.0):
        log_odds = fit_linear(
            LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5), train_df
        )
        probability = 1 / (1 + exp(-log_odds))
    return test_df.select(
        "symbol",
        "window_start_ms",
        (col("label") == 1).alias("is_bullish"),
        base_rate.alias("base_rate"),
        probability.alias("probability"),
    )


def range_forecasts(trades: DataFrame) -> DataFrame:
    """Forecast each test candle's relative range from rolling means over several horizons (Corsi, 2009).

    The regression uses a square-root transform so that a few outlier prices do not dominate the fit.
    """
    minute_candles = candles(filter_valid_price(trades)).withColumn(
        "range", expr("(high_1m - low_1m) / close_1m")
    )
    previous_range = lag("range").over(symbol_minute_window()).alias("previous_range")
    sqrt_range = sqrt("range")
    dataset = examples(
        trades,
        minute_candles,
        {"root": sqrt_range},
        sqrt_range.alias("label"),
        col("range"),
        previous_range,
    )
    train_df = dataset.filter("is_training")
    test_df = dataset.filter("NOT is_training")

    forecast = col("previous_range")
    mean_range, label_stddev = train_df.agg(avg("range"), stddev_pop("label")).first()
    if label_stddev:
        # Spark divides the penalty by the label's standard deviation, so scale it to compensate.
        sqrt_forecast = fit_linear(
            LinearRegression(regParam=_RIDGE_PENALTY * label_stddev, solver="normal"),
            train_df,
        )
        forecast = F.pow(greatest(sqrt_forecast, lit(0.0)), 2)
    elif mean_range is not None:
        forecast = lit(mean_range)
    return test_df.select(
        "symbol",
        "window_start_ms",
        col("range").alias("actual_range"),
        "previous_range",
        forecast.alias("forecast_range"),
    )
