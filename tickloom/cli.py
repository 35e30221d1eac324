"""Command-line interface with one subcommand per job. Run ``python -m tickloom --help``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tickloom.functions.epoch import HOUR_MS
from tickloom.jobs import archive, candle_table
from tickloom.jobs.quarantine import Quarantine
from tickloom.jobs.screen_table import write_screens
from tickloom.jobs.store_rebuild import rebuild_store
from tickloom.operators.clocks import clock_offsets
from tickloom.operators.metrics import DEFAULT_WINDOW_CONFIG, WindowConfig
from tickloom.operators.records import decode_records, encode_trades, valid_records
from tickloom.operators.snapshots import typed_snapshots, with_metric_labels
from tickloom.operators.store import symbol_to_key
from tickloom.plans.catalog import discover_queries
from tickloom.schemas import (
    CLOCK_PROBES_SCHEMA,
    METRIC_WRITES_SCHEMA,
    POLLS_SCHEMA,
    TRADE_TOPIC,
    TRADES_SCHEMA,
)
from tickloom.session import build_session, disk_state_conf
from tickloom.sources.hash_store import open_redis_store
from tickloom.sources.landing import frames_from_records, read_frames, stream_frames
from tickloom.sources.metric_store import LoggedStore, MetricStore, Store
from tickloom.sources.tables import open_archive, read_table, stream_parquet
from tickloom.sources.topics import Position, Topics, open_topics
from tickloom.sources.versioned import empty_dataframe
from tickloom.streaming import service, windows
from tickloom.streaming.alerts import start_price_alerts
from tickloom.streaming.feed import start_feed_states, start_screens
from tickloom.streaming.repeats import start_unique_trades
from tickloom.streaming.runner import Streams
from tickloom.streaming.silences import start_silences
from tickloom.streaming.watch import start_watch

CommandHandler = Callable[[SparkSession, Namespace], None]

# Windowed aggregations available to the ``stream`` command. Each takes a stream of valid records.
STREAM_WINDOWS: dict[str, Callable[[DataFrame, WindowConfig], DataFrame]] = {
    "sliding": windows.sliding_metrics,
    "candles": windows.candles,
    "bursts": lambda trades, windowing: windows.trading_bursts(
        trades, delay_ms=windowing.delay_ms
    ),
}


def _parse_position(text: str) -> Position:
    return text if text in ("earliest", "latest") else int(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _required_arg(help_text: str) -> dict:
    return {"required": True, "help": help_text}


def _repeatable_arg(
    arg_type: Callable[[str], object], metavar: str, help_text: str
) -> dict:
    return {
        "type": arg_type,
        "action": "append",
        "default": [],
        "metavar": metavar,
        "help": help_text,
    }


ARGUMENTS: dict[str, dict] = {
    "name": {
        "metavar": "NAME",
        "choices": sorted(discover_queries()),
        "help": "a query, as shown by 'list'",
    },
    "table": {
        "choices": [*STREAM_WINDOWS, "silences", "unique-trades"],
        "help": "what to compute",
    },
    "--conf": _repeatable_arg(_parse_key_value, "KEY=VALUE", "a Spark setting"),
    "--data": _required_arg("folder with the input tables"),
    "--frames": _required_arg(
        "folder where frames land, or the name of the topic that carries them"
    ),
    "--frame-format": {"choices": ["parquet", "text", "topic"], "default": "parquet"},
    "--topics": _required_arg("kafka://host:port, or a folder"),
    "--topic-option": _repeatable_arg(
        _parse_key_value, "KEY=VALUE", "passed to Spark's connector"
    ),
    "--topic": {"default": TRADE_TOPIC, "help": "name of the trade topic"},
    "--pattern": {
        "default": TRADE_TOPIC,
        "help": "regular expression for whole topic names",
    },
    "--start": {
        "type": _parse_position,
        "default": "latest",
        "help": "earliest, latest (default) or epoch milliseconds",
    },
    "--trades": _required_arg("Parquet table of trades"),
    "--writes": _required_arg("folder where metric writes land"),
    "--polls": _required_arg("folder of polls"),
    "--probes": {
        "help": "Parquet table of clock probes; without it, all clocks are taken to be right"
    },
    "--archive": _required_arg("folder of the trade archive"),
    "--candles": _required_arg("folder of the candle table"),
    "--store": _required_arg(
        "folder of the metric store; all but upsert and compact also take redis://host:port"
    ),
    "--writer": {
        "default": service.STREAM_WRITER,
        "help": "the part of the store that this job owns",
    },
    "--quarantine": _required_arg("folder for input that cannot be used"),
    "--decoded": {
        "help": "folder for the decoded topic; by default it is kept with the saved progress"
    },
    "--log": {
        "help": "folder in which to log each write to the store, as a metric_writes table"
    },
    "--add": {
        "action": "store_true",
        "help": "add to the hours instead of replacing them, as for a new landing",
    },
    "--memory-ms": {
        "type": int,
        "default": HOUR_MS,
        "help": "how long unique-trades remembers a trade",
    },
    "--family": _repeatable_arg(
        Path, "FILE.sql", "further metrics: an aggregate by symbol over {trades}"
    ),
    "--output": _required_arg("folder for the result"),
    "--save": {
        "help": "write the result to this new folder instead of showing its first rows"
    },
    "--tolerance": {
        "type": float,
        "default": 0.01,
        "help": "relative distance that raises no alert",
    },
    "--symbols": {"nargs": "+", "required": True},
    "--observer": {
        "type": int,
        "required": True,
        "help": "id under which the polls are recorded",
    },
    "--progress": _required_arg("folder for saved progress and state"),
    "--interval": {
        "help": "run without end, with a batch every INTERVAL, such as '1 second'"
    },
    "--window-interval": {
        "default": service.WINDOW_INTERVAL,
        "help": "the interval for all but ingest and totals",
    },
    "--size-ms": {
        "type": int,
        "default": DEFAULT_WINDOW_CONFIG.size_ms,
        "help": "length of windows and candles",
    },
    "--slide-ms": {
        "type": int,
        "default": DEFAULT_WINDOW_CONFIG.slide_ms,
        "help": "time between sliding windows",
    },
    "--delay-ms": {
        "type": int,
        "default": DEFAULT_WINDOW_CONFIG.delay_ms,
        "help": "disorder to tolerate",
    },
}
TOPIC_ARGS = ("--topics", "--topic-option")
SUBSCRIPTION_ARGS = (*TOPIC_ARGS, "--pattern", "--start")
STREAMING_ARGS = ("--progress", "--interval")
WINDOWING_ARGS = ("--size-ms", "--slide-ms", "--delay-ms")
SERVICE_ARGS = (
    "--store",
    "--log",
    "--quarantine",
    *STREAMING_ARGS,
    "--window-interval",
    *WINDOWING_ARGS,
)

COMMANDS: dict[str, tuple[CommandHandler, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _create_streams(spark: SparkSession, args: Namespace) -> Streams:
    return Streams(
        spark,
        args.progress,
        args.interval,
        disk_state_conf(spark),
        getattr(args, "window_interval", None),
    )


def _open_topics(args: Namespace) -> Topics:
    return open_topics(args.topics, dict(args.topic_option))


def _create_windowing(args: Namespace) -> WindowConfig:
    return WindowConfig(args.size_ms, args.slide_ms, args.delay_ms)


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    is_redis = args.store.startswith(("redis://", "rediss://"))
    return open_redis_store(args.store) if is_redis else MetricStore(spark, args.store)


def _open_logged_store(spark: SparkSession, args: Namespace) -> Store:
    return (
        LoggedStore(_open_store(spark, args), args.log)
        if args.log
        else _open_store(spark, args)
    )


def _load_clock_offsets(spark: SparkSession, args: Namespace) -> DataFrame:
    probes = (
        spark.read.schema(CLOCK_PROBES_SCHEMA).parquet(args.probes)
        if args.probes
        else empty_dataframe(spark, CLOCK_PROBES_SCHEMA)
    )
    return clock_offsets(probes)


def _read_frame_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.frame_format == "topic":
        return frames_from_records(
            _open_topics(args).subscribe(spark, args.frames, "earliest", args.progress)
        )
    return stream_frames(spark, args.frames, args.frame_format)


def _read_trade_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return valid_records(
        decode_records(
            _open_topics(args).subscribe(spark, args.pattern, args.start, args.progress)
        )
    )


def _read_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    table = open_archive(spark, args.archive)
    if not table.exists():
        raise SystemExit(
            f"There is no archive at {args.archive}; 'backfill' and 'load' make one."
        )
    return table.read()


def _create_symbols_df(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.range(1).select(explode(lit(args.symbols)).alias("symbol"))


@command("query", "name", "--data", "--save")
def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


@command(
    "ingest", "--frames", "--frame-format", *TOPIC_ARGS, "--topic", *STREAMING_ARGS
)
def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish a stream of frames as trade records."""
    with _create_streams(spark, args) as streams:
        service.start_ingest(
            streams, _read_frame_stream(spark, args), _open_topics(args), args.topic
        )


@command("metrics", *SUBSCRIPTION_ARGS, "--decoded", "--family", *SERVICE_ARGS)
def run_metrics(spark: SparkSession, args: Namespace) -> None:
    """Compute the 14 metrics from the trade topic and upsert them into a store."""
    with _create_streams(spark, args) as streams:
        service.start_metrics(
            streams,
            _open_topics(args),
            _open_logged_store(spark, args),
            args.quarantine,
            pattern=args.pattern,
            start=args.start,
            windowing=_create_windowing(args),
            decoded_dir=args.decoded,
            sql_families={
                file.stem: file.read_text(encoding="utf-8") for file in args.family
            },
        )


@command("service", "--frames", "--frame-format", *TOPIC_ARGS, "--start", *SERVICE_ARGS)
def run_service(spark: SparkSession, args: Namespace) -> None:
    """Run ingest and metrics together."""
    with _create_streams(spark, args) as streams:
        frames = _read_frame_stream(spark, args)
        topics = _open_topics(args)
        store = _open_logged_store(spark, args)
        options = {"start": args.start, "windowing": _create_windowing(args)}
        service.start_service(
            streams, frames, topics, store, args.quarantine, **options
        )


@command(
    "stream",
    "table",
    *SUBSCRIPTION_ARGS,
    "--output",
    "--memory-ms",
    *STREAMING_ARGS,
    *WINDOWING_ARGS,
)
def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Append windows, bursts, silences or deduplicated trades from the trade topic to a table."""
    trades = _read_trade_stream(spark, args)
    windowing = _create_windowing(args)
    with _create_streams(spark, args) as streams:
        if args.table == "silences":
            start_silences(
                streams, trades, args.output, windowing.size_ms, windowing.delay_ms
            )
        elif args.table == "unique-trades":
            start_unique_trades(streams, trades, args.output, args.memory_ms)
        else:
            transform = partial(STREAM_WINDOWS[args.table], windowing=windowing)
            windows.start_windows(streams, args.table, trades, transform, args.output)


@command(
    "alerts",
    *SUBSCRIPTION_ARGS,
    "--tolerance",
    "--output",
    *STREAMING_ARGS,
    *WINDOWING_ARGS,
)
def run_alerts(spark: SparkSession, args: Namespace) -> None:
    """Append trades that deviate from the previous minute's VWAP by more than the tolerance to a table."""
    with _create_streams(spark, args) as streams:
        start_price_alerts(
            streams,
            _read_trade_stream(spark, args),
            args.output,
            args.tolerance,
            _create_windowing(args),
        )


@command("board", "--store", "--symbols")
def show_board(spark: SparkSession, args: Namespace) -> None:
    """Show the stored metrics for the given symbols."""
    keys = _create_symbols_df(spark, args).select(symbol_to_key().alias("metric_key"))
    metrics = with_metric_labels(typed_snapshots(_open_store(spark, args).fetch(keys)))
    metrics.orderBy("symbol").show(len(args.symbols), truncate=False, vertical=True)


@command(
    "watch",
    "--store",
    "--symbols",
    "--observer",
    "--polls",
    "--probes",
    "--output",
    *STREAMING_ARGS,
)
def run_watch(spark: SparkSession, args: Namespace) -> None:
    """Poll the store and record each poll with its full screen: metrics, trend, latency and state."""
    store = _open_store(spark, args)
    symbols = _create_symbols_df(spark, args)
    load_offsets = partial(_load_clock_offsets, spark, args)
    with _create_streams(spark, args) as streams:
        start_watch(
            streams,
            store,
            symbols,
            args.observer,
            args.polls,
            args.output,
            load_offsets,
        )


@command("feed-states", "--polls", "--probes", "--output", *STREAMING_ARGS)
def run_feed_states(spark: SparkSession, args: Namespace) -> None:
    """Track latency and Active or Idle state on a stream of polls."""
    polls = stream_parquet(spark, args.polls, POLLS_SCHEMA)
    with _create_streams(spark, args) as streams:
        start_feed_states(
            streams, polls, partial(_load_clock_offsets, spark, args), args.output
        )


@command("live-screens", "--polls", "--probes", "--writes", "--output", *STREAMING_ARGS)
def run_live_screens(spark: SparkSession, args: Namespace) -> None:
    """Build the full screen for each streamed poll from the store's write log and append it to a table."""
    polls = stream_parquet(spark, args.polls, POLLS_SCHEMA)
    read_writes = partial(spark.read.schema(METRIC_WRITES_SCHEMA).parquet, args.writes)
    with _create_streams(spark, args) as streams:
        start_screens(
            streams,
            polls,
            partial(_load_clock_offsets, spark, args),
            read_writes,
            args.output,
        )


@command("screens", "--data", "--output")
def run_screens(spark: SparkSession, args: Namespace) -> None:
    """Write each observer's final screen to a table."""
    tables = (
        read_table(spark, args.data, name)
        for name in ("polls", "clock_probes", "metric_writes")
    )
    write_screens(*tables, args.output)


@command("upsert", "--writes", "--store", "--writer", *STREAMING_ARGS)
def run_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a stream of metric writes into a Parquet store."""
    with _create_streams(spark, args) as streams:
        writes = stream_parquet(spark, args.writes, METRIC_WRITES_SCHEMA)
        service.start_upserts(
            streams, writes, MetricStore(spark, args.store), args.writer
        )


@command("compact", "--store", "--writer")
def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stopped writer's partition of a Parquet store and list the directories that can be expired."""
    store = MetricStore(spark, args.store)
    store.compact(args.writer)
    print("\n".join(store.table.superseded()))


@command("rebuild", "--archive", "--store", *WINDOWING_ARGS)
def run_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute the 14 metrics from the archive and write them to a store."""
    rebuild_store(
        _read_archive(spark, args), _open_store(spark, args), _create_windowing(args)
    )


@command("backfill", "--frames", "--frame-format", "--archive", "--quarantine", "--add")
def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Load landed frame files into the archive, overwriting or appending to their hourly partitions."""
    if args.frame_format == "topic":
        raise SystemExit("A backfill reads files; use 'ingest' for frames on a topic.")
    frames = read_frames(spark, args.frames, args.frame_format)
    load = archive.add_frames if args.add else archive.backfill
    load(frames, open_archive(spark, args.archive), Quarantine(spark, args.quarantine))


@command("load", "--trades", "--archive", "--quarantine")
def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load a table of trades into the archive, overwriting the affected hourly partitions."""
    trades = spark.read.schema(TRADES_SCHEMA).parquet(args.trades)
    archive.load_trades(
        trades, open_archive(spark, args.archive), Quarantine(spark, args.quarantine)
    )


@command("merge", *TOPIC_ARGS, "--pattern", "--archive", "--quarantine")
def run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the topic's trades into the archive."""
    records = _open_topics(args).read(spark, args.pattern)
    archive.merge_records(
        records, open_archive(spark, args.archive), Quarantine(spark, args.quarantine)
    )


@command("republish", "--archive", *TOPIC_ARGS, "--topic")
def run_republish(spark: SparkSession, args: Namespace) -> None:
    """Publish archived trades as topic records."""
    _open_topics(args).publish(encode_trades(_read_archive(spark, args), args.topic))


@command("candles", "--archive", *TOPIC_ARGS, "--pattern", "--candles")
def run_candles(spark: SparkSession, args: Namespace) -> None:
    """Refresh the candle table with the topic's trades, first building it from the archive if it does not exist."""
    archived = _read_archive(spark, args)
    table = candle_table.open_candle_table(spark, args.candles)
    if not table.exists():
        candle_table.build_candles(archived, table)
    recent = valid_records(decode_records(_open_topics(args).read(spark, args.pattern)))
    candle_table.refresh_candles(archived, recent, table)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickloom", description="Market-trade analytics on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.")
    commands.add_parser("describe", help="Say what a query returns.").add_argument(
        "name", **ARGUMENTS["name"]
    )
    for name, (handler, arguments) in COMMANDS.items():
        subparser = commands.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:28}{_get_doc_summary(query)}"
                for name, query in discover_queries().items()
            )
        )
    elif args.command == "describe":
        print(inspect.getdoc(discover_queries()[args.name]))
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("tickloom").setLevel(logging.INFO)
        handler, _ = COMMANDS[args.command]
        handler(
            spark or build_session(f"tickloom-{args.command}", dict(args.conf)), args
        )
