"""Whether the trades that were kept are all there, once each, and unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, when

from tickloom.operators.ordered import with_previous_row
from tickloom.schemas import TRADES_SCHEMA
from tickloom.workspace import materialize

_IDS_PER_BLOCK = 100_000


def build_quality_report(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Per symbol: counts of each fault, and the VWAP with and without repeats and defaulted prices."""
    measures = {
        "trade_rows": "copies",
        "no_event_time": "IF(event_time IS NULL, copies, 0)",
        "no_trade_id": "IF(trade_id IS NULL, copies, 0)",
        "zero_price": "IF(price = 0, copies, 0)",
        "zero_quantity": "IF(quantity = 0, copies, 0)",
        "repeated_rows": "copies - 1",
    }

    def mean_price(weight: str) -> Column:
        return expr(f"try_divide(sum(price * {weight}), sum({weight}))")

    distinct_rows = trades.groupBy(*TRADES_SCHEMA.names).agg(count("*").alias("copies"))
    totals = distinct_rows.groupBy("symbol").agg(
        *[F.sum(expr(measure)).alias(name) for name, measure in measures.items()],
        mean_price("IF(event_time IS NOT NULL, quantity * copies, NULL)").alias(
            "raw_vwap"
        ),
        mean_price("IF(event_time IS NOT NULL AND price > 0, quantity, NULL)").alias(
            "clean_vwap"
        ),
    )
    # Counting ``copies`` keeps this branch's input equal to the other's, so both read the same shuffle.
    conflicts = (
        distinct_rows.groupBy("symbol", "trade_id")
        .agg(count_if(col("copies") > 0).alias("versions"))
        .groupBy("symbol")
        .agg(
            count_if(expr("trade_id IS NOT NULL AND versions > 1")).alias(
                "conflicting_ids"
            )
        )
    )
    listed = markets.select("symbol", lit(True).alias("is_listed"))
    return (
        totals.join(conflicts, "symbol")
        .join(listed, "symbol", "left")
        .fillna({"is_listed": False})
        .select(
            "symbol",
            "is_listed",
            *measures,
            "conflicting_ids",
            "raw_vwap",
            "clean_vwap",
        )
    )


def find_id_gaps(trades: DataFrame) -> DataFrame:
    """The ranges of ids missing between each symbol's trades, with the times on either side."""
    ids = (
        trades.filter("trade_id IS NOT NULL")
        .groupBy("symbol", "trade_id")
        .agg(
            F.min("event_time").alias("first_ms"), F.max("event_time").alias("last_ms")
        )
    )
    return (
        with_previous_row(
            ids, keys=["symbol"], order=["trade_id"], block_size=_IDS_PER_BLOCK
        )
        .filter("previous.trade_id + 1 < trade_id")
        .selectExpr(
            "symbol",
            "previous.trade_id + 1 AS first_missing_id",
            "trade_id - 1 AS last_missing_id",
            "try_subtract(trade_id - 1, previous.trade_id) AS missing_trades",
            "previous.last_ms AS before_ms",
            "first_ms AS after_ms",
        )
    )


def reconcile_trades(received: DataFrame, published: DataFrame) -> DataFrame:
    """Compare the trades received with those published, over the span of event time that both cover."""
    version = ("symbol", "trade_id", "event_time", "price", "quantity")
    sides = received.select(*version, lit(True).alias("is_frame")).unionByName(
        published.select(*version, lit(False).alias("is_frame"))
    )
    versions = materialize(
        sides.filter("trade_id IS NOT NULL")
        .groupBy(*version)
        .agg(
            count_if("is_frame").alias("frames"),
            count_if(~col("is_frame")).alias("records"),
        ),
        "trade-versions",
    )
    spans = versions.selectExpr("""named_struct(
            'first_frame', min(event_time) FILTER (WHERE frames > 0),
            'last_frame', max(event_time) FILTER (WHERE frames > 0),
            'first_record', min(event_time) FILTER (WHERE records > 0),
            'last_record', max(event_time) FILTER (WHERE records > 0))""")
    in_both = expr(
        "event_time BETWEEN span.first_frame AND span.last_frame"
        " AND event_time BETWEEN span.first_record AND span.last_record"
    )
    status = (
        when(col("record_rows") == 0, "not_published")
        .when(col("frame_rows") == 0, "no_frame")
        .when(col("is_one_sided"), "altered")
        .when(col("frame_rows") != col("record_rows"), "count_differs")
        .otherwise("matched")
    )
    return (
        versions.withColumn("span", spans.scalar())
        .groupBy("symbol", "trade_id")
        .agg(
            F.sum("frames").alias("frame_rows"),
            F.sum("records").alias("record_rows"),
            bool_or(expr("frames = 0 OR records = 0")).alias("is_one_sided"),
            bool_or(in_both).alias("is_covered"),
        )
        .filter("is_covered")
        .select(
            "symbol", "trade_id", "frame_rows", "record_rows", status.alias("status")
        )
    )
