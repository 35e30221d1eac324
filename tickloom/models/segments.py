"""Cluster symbols into segments with similar activity and price movement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, get, lit, log, median

from tickloom.operators.metrics import filter_valid_price
from tickloom.operators.series import minute_start
from tickloom.workspace import materialize

FEATURES = ("log_trades", "median_range", "flat_share")

# Restart k-means, up to the initialization limit, while the unexplained variance ratio exceeds this threshold.
_UNEXPLAINED_VARIANCE_RATIO = 0.4
_NUM_INITIALIZATIONS = 8


def symbol_features(trades: DataFrame) -> DataFrame:
    """Compute each symbol's log trade count, median relative range per minute and share of flat minutes.

    The exact median is taken over one value per minute, so its cost does not grow with a symbol's trade rate.
    """
    return (
        filter_valid_price(trades)
        .groupBy("symbol", minute_start())
        .agg(
            count("*").alias("rows"),
            expr("(max(price) - min(price)) / max(price)").alias("range"),
        )
        .groupBy("symbol")
        .agg(
            log(F.sum("rows")).alias("log_trades"),
            median("range").alias("median_range"),
            (count_if(col("range") == 0) / count("*")).alias("flat_share"),
        )
    )


def cluster_symbols(trades: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster symbols with k-means on standardized features. Segments are numbered from least to most active."""
    features = materialize(symbol_features(trades), "symbol-features")
    num_symbols = features.count()
    if num_symbols < 2:
        return features.withColumn("segment", lit(0))

    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled").transform(
        features
    )
    scaler = StandardScaler(
        inputCol="unscaled", outputCol="features", withMean=True
    ).fit(vectors)
    scaled_df = scaler.transform(vectors)
    total_cost = (num_symbols - 1) * scaler.std.numNonzeros()

    candidates = []
    for seed in range(_NUM_INITIALIZATIONS):
        model = KMeans(k=num_segments, seed=seed, maxIter=200, tol=0.0).fit(scaled_df)
        num_empty_clusters = model.summary.clusterSizes.count(0)
        cost = model.summary.trainingCost
        candidates.append(((num_empty_clusters, cost), model))
        if cost == 0 or (
            not num_empty_clusters and cost <= _UNEXPLAINED_VARIANCE_RATIO * total_cost
        ):
            break
    _, best_model = min(candidates, key=lambda candidate: candidate[0])

    centers = [tuple(center) for center in best_model.clusterCenters()]
    segment_ids = lit([sorted(centers).index(center) for center in centers])
    return best_model.transform(scaled_df).select(
        "symbol", *FEATURES, get(segment_ids, "prediction").alias("segment")
    )
