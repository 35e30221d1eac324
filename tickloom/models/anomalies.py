"""Per-symbol anomaly detection for sliding windows.

A symbol's volume, volatility and range are modeled as a three-dimensional Gaussian over their cube
roots, which are approximately normal (Wilson and Hilferty, 1931) and defined at zero. A window's score is its
Mahalanobis distance, so it does not depend on the symbol's units, and a wide range on low volume
can be flagged even when neither is an outlier on its own.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    cbrt,
    coalesce,
    col,
    covar_pop,
    expr,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from tickloom.workspace import materialize

MEASURES = {"volume": "volume_1m", "volatility": "volatility_1m", "spread": "spread_1m"}

# Under a three-dimensional normal distribution, 0.1% of windows exceed this score.
ANOMALY_THRESHOLD = 4.03
# 2.5% of windows exceed this score, and excluding them shrinks each standard deviation by the correction factor.
_INLIER_THRESHOLD = 3.06
_TRUNCATION_CORRECTION = 1.04
# Volatility and range can be perfectly collinear. Shrinkage keeps the correlation matrix invertible.
_SHRINKAGE = 0.05


def fit_profiles(windows: DataFrame) -> DataFrame:
    """Compute means, standard deviations and correlations in a single aggregation, with one row per symbol."""
    cube_roots = {name: cbrt(column) for name, column in MEASURES.items()}

    def stddev(name: str) -> Column:
        """Return the standard deviation, or null if the measure is constant up to rounding error."""
        value = stddev_pop(cube_roots[name])
        return when(value > F.abs(avg(cube_roots[name])) * 1e-9, value)

    def correlation(a: str, b: str) -> Column:
        raw_correlation = (
            covar_pop(cube_roots[a], cube_roots[b]) / stddev(a) / stddev(b)
        )
        return coalesce(raw_correlation * (1 - _SHRINKAGE), lit(0.0))

    return windows.groupBy("symbol").agg(
        *[avg(root).alias(f"{name}_mean") for name, root in cube_roots.items()],
        *[stddev(name).alias(f"{name}_deviation") for name in cube_roots],
        *[
            correlation(a, b).alias(f"{a}_with_{b}")
            for a, b in combinations(cube_roots, 2)
        ],
    )


def fit_robust_profiles(windows: DataFrame, num_refits: int = 2) -> DataFrame:
    """Fit profiles, then iteratively refit them with outliers excluded (Rousseeuw and van Zomeren, 1990).

    A few extreme windows can inflate the variance enough to mask themselves. The first refit typically removes windows
    whose price defaulted to 0.0, and the second those with an outlier price. ``windows`` is scanned on every fit.
    """
    stddev_cols = [f"{name}_deviation" for name in MEASURES]
    profiles = materialize(fit_profiles(windows), "window-profiles")
    for _ in range(num_refits):
        inliers = score_windows(windows, profiles).filter(
            col("anomaly_score") <= _INLIER_THRESHOLD
        )
        refitted = fit_profiles(inliers).join(
            profiles.select("symbol", struct(*stddev_cols).alias("before")), "symbol"
        )
        # If a measure varies only among outliers, keep its previous standard deviation so they are still flagged.
        corrected = {
            name: coalesce(col(name) * _TRUNCATION_CORRECTION, f"before.{name}")
            for name in stddev_cols
        }
        profiles = materialize(
            refitted.withColumns(corrected).drop("before"), "window-profiles"
        )
    return profiles


def score_windows(
    windows: DataFrame, profiles: DataFrame, is_partial: Column | None = None
) -> DataFrame:
    """Score a batch or stream of windows and report the measure with the largest absolute z-score.

    Low values are expected where ``is_partial`` is true, so negative z-scores are clipped to zero there.
    Symbols without a profile get a null score.
    """

    def standardize(name: str) -> Column:
        z_score = expr(
            f"coalesce((cbrt({MEASURES[name]}) - {name}_mean) / {name}_deviation, 0)"
        )
        return (
            z_score
            if is_partial is None
            else when(is_partial & (z_score < 0), 0.0).otherwise(z_score)
        )

    z_scores = {f"{name}_z": standardize(name) for name in MEASURES}
    x, y, z = map(col, z_scores)
    xy, xz, yz = (col(f"{a}_with_{b}") for a, b in combinations(MEASURES, 2))
    # Decompose the Mahalanobis distance into each measure's residual after regressing on the preceding ones.
    y_residual, y_variance = y - xy * x, 1 - xy * xy
    zy_slope = (yz - xy * xz) / y_variance
    z_residual = z - xz * x - zy_slope * y_residual
    z_variance = 1 - xz * xz - zy_slope * zy_slope * y_variance
    score = sqrt(
        x * x
        + y_residual * y_residual / y_variance
        + z_residual * z_residual / z_variance
    )
    main_measure = greatest(
        *[expr(f"named_struct('size', abs({n}_z), 'name', '{n}')") for n in MEASURES]
    )
    return (
        windows.join(profiles, "symbol", "left")
        .withColumns(z_scores)
        .withColumn("anomaly_score", score)
        .select(
            "symbol",
            "window_end_ms",
            *MEASURES.values(),
            "anomaly_score",
            (col("anomaly_score") > ANOMALY_THRESHOLD).alias("is_anomaly"),
            when(col("anomaly_score") > 0, main_measure["name"]).alias("main_measure"),
        )
    )


def score_history(windows: DataFrame) -> DataFrame:
    """Fit robust profiles on historical sliding windows and score every window."""
    windows = materialize(windows, "sliding-windows")
    first_end, last_start = windows.agg(
        F.min("window_end_ms"), F.max("window_start_ms")
    ).first()
    is_partial = (col("window_start_ms") < first_end) | (
        col("window_end_ms") > last_start
    )
    return score_windows(windows, fit_robust_profiles(windows), is_partial)
