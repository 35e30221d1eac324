"""Estimate each observer's clock offset and drift relative to the exchange."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regr_slope,
    shiftright,
    struct,
    when,
)

from tickloom.operators.ordered import as_of_join, join_lookup_table

_DRIFT_EPSILON_PPM = 0.001


def _probe_offset() -> Column:
    """Return a probe's offset: the local midpoint, rounded down, minus the server time. Null if the probe failed."""
    return (shiftright(col("start_ms") + col("end_ms"), 1) - col("server_ms")).alias(
        "offset_ms"
    )


def _probe_struct() -> Column:
    """Return a struct that sorts probes by start time and ID and includes the offset."""
    return struct("start_ms", "probe_id", _probe_offset())


def _filter_successful_probes(probes: DataFrame) -> DataFrame:
    return probes.filter("end_ms IS NOT NULL AND server_ms IS NOT NULL")


def clock_offsets(probes: DataFrame) -> DataFrame:
    """Return each observer's offset from its startup probe, or 0 if that probe failed. Later probes are ignored."""
    return (
        probes.groupBy("observer_id")
        .agg(F.min(_probe_struct()).alias("startup"))
        .selectExpr(
            "observer_id",
            "startup.probe_id",
            "startup.offset_ms IS NOT NULL AS is_calibrated",
            "coalesce(startup.offset_ms, 0) AS offset_ms",
        )
    )


def with_offset(df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add the observer's ``offset_ms``, defaulting to 0 for observers with no probes."""
    joined = join_lookup_table(
        df, offsets.select("observer_id", "offset_ms"), ["observer_id"]
    )
    return joined.withColumn("offset_ms", coalesce("offset_ms", lit(0)))


def with_latest_offset(polls: DataFrame, probes: DataFrame) -> DataFrame:
    """Add ``fresh_offset_ms`` from the observer's latest probe response as of ``poll_ms``, or null if there is none."""
    joined = as_of_join(
        polls,
        _filter_successful_probes(probes),
        {"answer": struct("end_ms", "probe_id", _probe_offset())},
        keys=["observer_id"],
        request_time="poll_ms",
        event_time="end_ms",
    )
    return joined.select(
        *polls.columns, col("answer.offset_ms").alias("fresh_offset_ms")
    )


def compute_clock_drift(probes: DataFrame) -> DataFrame:
    """Compute each observer's first, last and shortest-round-trip offsets, and its drift in parts per million."""
    successful_probes = _filter_successful_probes(probes)
    # Measure time from the earliest response to preserve floating-point precision in the regression.
    elapsed = col("server_ms") - successful_probes.agg(F.min("server_ms")).scalar()
    probe_by_rtt = struct((col("end_ms") - col("start_ms")).alias("trip_ms"), "probe")
    # Rounding error when merging partial aggregates can give identical timestamps a spurious variance and slope.
    times_differ = F.min("server_ms") < F.max("server_ms")
    drift = when(times_differ, regr_slope("probe.offset_ms", "elapsed_ms") * 1_000_000)
    return (
        successful_probes.withColumns({"probe": _probe_struct(), "elapsed_ms": elapsed})
        .groupBy("observer_id")
        .agg(
            count("*").alias("probes"),
            F.min("probe")["offset_ms"].alias("first_offset_ms"),
            F.max("probe")["offset_ms"].alias("last_offset_ms"),
            F.min(probe_by_rtt)["probe"]["offset_ms"].alias("best_offset_ms"),
            when(F.abs(drift) < _DRIFT_EPSILON_PPM, 0.0)
            .otherwise(drift)
            .alias("drift_ppm"),
        )
    )
