"""Topic partition metrics: throughput, stalls and the distribution of symbols across partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    struct,
    when,
)

from tickloom.functions.epoch import DAY_MS, MINUTE_MS, SECOND_MS, floor_to
from tickloom.operators.ordered import with_previous_row

TOPIC_PARTITION_KEY = ("topic", "partition_no")


def partition_throughput(records: DataFrame) -> DataFrame:
    """Compute record count, bytes, peak records per second and key skew per topic partition and minute.

    Grouping sets aggregate by second and by key with a single scan and a single shuffle of partial counts.
    """
    group_cols = [*TOPIC_PARTITION_KEY, "minute_ms"]
    record_sizes = records.select(
        *TOPIC_PARTITION_KEY,
        "record_key",
        floor_to("append_ms", MINUTE_MS).alias("minute_ms"),
        floor_to("append_ms", SECOND_MS).alias("second_ms"),
        expr(
            "coalesce(length(record_key), 0L) + coalesce(length(record_value), 0L)"
        ).alias("size"),
    )
    counts = record_sizes.groupingSets(
        [[*group_cols, "second_ms"], [*group_cols, "record_key"]],
        *group_cols,
        "second_ms",
        "record_key",
    ).agg(count("*").alias("rows"), F.sum("size").alias("bytes"))
    is_per_second = isnotnull("second_ms")
    is_per_key = isnotnull("record_key")
    return counts.groupBy(*group_cols).agg(
        F.sum(when(is_per_second, col("rows"))).alias("records"),
        F.sum(when(is_per_second, col("bytes"))).alias("total_bytes"),
        F.max(when(is_per_second, col("rows"))).alias("peak_per_second"),
        count_if(is_per_key).alias("distinct_keys"),
        F.max(when(is_per_key, col("rows")).otherwise(0)).alias("top_key_records"),
    )


def partition_stalls(records: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Find intervals longer than ``gap_seconds`` in which a partition received no records.

    Other partitions keep advancing the watermark, so a stalled partition's backlog arrives late. A stall that is
    still ongoing at the log's latest record has a null ``resumed_ms``.
    """
    per_second_bounds = records.groupBy(
        *TOPIC_PARTITION_KEY, floor_to("append_ms", SECOND_MS).alias("second_ms")
    ).agg(F.min("append_ms").alias("first_ms"), F.max("append_ms").alias("last_ms"))
    closed_gaps = with_previous_row(
        per_second_bounds,
        keys=TOPIC_PARTITION_KEY,
        order=["second_ms"],
        block_size=DAY_MS,
    ).selectExpr(
        *TOPIC_PARTITION_KEY,
        "previous.last_ms AS last_append_ms",
        "first_ms AS resumed_ms",
    )
    open_gaps = records.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.max("append_ms").alias("last_append_ms")
    )
    gap_end_ms = coalesce("resumed_ms", records.agg(F.max("append_ms")).scalar())
    return (
        closed_gaps.unionByName(open_gaps, allowMissingColumns=True)
        .withColumn("stalled_ms", gap_end_ms - col("last_append_ms"))
        .filter(col("stalled_ms") > gap_seconds * SECOND_MS)
    )


def audit_record_keys(decoded_records: DataFrame) -> DataFrame:
    """Count each symbol's valid records with a missing or mismatched key, and those outside its busiest partition.

    The broker only guarantees ordering within a partition, so these records may be consumed out of order.
    """
    key = col("record_key")
    return (
        decoded_records.filter("is_valid")
        .groupBy("symbol", "partition_no")
        .agg(
            count("*").alias("rows"),
            count_if(key.isNull()).alias("keyless"),
            count_if(key != col("symbol").cast("binary")).alias("foreign"),
        )
        .groupBy("symbol")
        .agg(
            F.sum("rows").alias("records"),
            F.sum("keyless").alias("keyless_records"),
            F.sum("foreign").alias("foreign_key_records"),
            count("*").alias("partitions"),
            F.min(struct(-col("rows"), "partition_no"))["partition_no"].alias(
                "main_partition_no"
            ),
            (F.sum("rows") - F.max("rows")).alias("strayed_records"),
        )
    )


def summarize_consumed_offsets(decoded_records: DataFrame) -> DataFrame:
    """Return the offset range and record counts per partition for a batch or streaming DataFrame."""
    return decoded_records.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        count("*").alias("records"),
        count_if("is_valid").alias("valid_records"),
    )
