"""Queries for observer clock offsets, feed latency and screen contents."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.screen_table import write_screens
from tickloom.operators import clocks, feed, screens
from tickloom.sources.tables import read_table
from tickloom.workspace import new_work_dir


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.readings(
        read_table(spark, data_dir, "polls"), clock_offsets(spark, data_dir)
    )


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each observer's clock offset from the exchange using its startup probe.

    Returns one row per observer. The offset is the round-trip midpoint minus the exchange's server time. If the
    first probe failed, the observer runs uncalibrated with an offset of 0.
    """
    return clocks.clock_offsets(read_table(spark, data_dir, "clock_probes"))


def clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each observer's clock drift to check whether a single calibration is enough.

    Returns one row per observer with a successful probe: its first and last offsets, the offset at the minimum
    round-trip time, and the fitted drift in parts per million.
    """
    return clocks.compute_clock_drift(read_table(spark, data_dir, "clock_probes"))


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency error caused by calibrating each observer only at startup.

    Returns one row per observer. Each reading is recomputed with the latest successful probe as of that reading.
    ``wrong_bands`` counts the readings that would have fallen in a different latency band.
    """
    return feed.calibration_error(
        _load_readings(spark, data_dir), read_table(spark, data_dir, "clock_probes")
    )


def feed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each poll's clock-corrected latency, latency band and Active or Idle state.

    Returns one row per poll. A poll with a new event time is Active and measures latency. A poll with an
    unchanged event time is Idle, carries that latency forward and reports the idle duration in seconds. The band
    thresholds are 300 ms for yellow and 1,000 ms for red.
    """
    return feed.feed_states(
        read_table(spark, data_dir, "polls"), clock_offsets(spark, data_dir)
    )


def latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each symbol against the 200 ms latency target, with exact percentiles and band counts.

    Returns one row per symbol, across all observers. Idle polls are excluded because their carried-forward
    latency would overweight inactive periods.
    """
    return feed.build_latency_report(_load_readings(spark, data_dir))


def latency_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which most latency readings across all observers were in the red band.

    These indicate a problem with the service rather than a single observer. Readings are grouped into 5-second
    buckets of exchange time. Returns one row per run of consecutive buckets with a red majority.
    """
    return feed.latency_incidents(_load_readings(spark, data_dir))


def idle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an observer saw no new trades for a symbol.

    Returns one row per reading followed by at least one Idle poll, with the idle duration and whether the feed
    resumed.
    """
    return feed.find_idle_episodes(read_table(spark, data_dir, "polls"))


def store_as_of_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored prices and their staleness as of each poll.

    Returns one row per poll with the raw string values of both VWAPs and the close, as of the poll time on the
    exchange's clock. Fields that were unset or deleted at that time are null.
    """
    polls = read_table(spark, data_dir, "polls")
    writes = read_table(spark, data_dir, "metric_writes")
    return screens.get_store_as_of_polls(polls, clock_offsets(spark, data_dir), writes)


def observer_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each observer's final screen to a table: metrics, trend, latency and feed state.

    Returns one row per observer and symbol, using the store as of the last poll. ``screen`` is ``shown``,
    ``waiting`` if the symbol has no stored fields, or ``unreadable`` if a number is malformed.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("polls", "clock_probes", "metric_writes")
    )
    return write_screens(*tables, new_work_dir(spark, "screens")).read()


def observer_screen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each observer's final screen for display, with latency, state and clock labels.

    Returns the rows of ``observer_dashboard`` with labels such as ``1,204 ms``, ``Idle: 1.5s`` and ``+50 ms``.
    """
    return screens.format_screen_labels(observer_dashboard(spark, data_dir))
