"""Run built-in queries and streaming jobs, query a store, or correct its metric table types."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ductflow.jobs.corrections import correct_types, replay_quarantine
from ductflow.jobs.requests import KINDS, Request, answer
from ductflow.operators.catalog import COLUMN_TYPES
from ductflow.plans.listing import discover_queries
from ductflow.session import build_session
from ductflow.sources.inputs import SCHEMAS
from ductflow.sources.store import Store
from ductflow.streaming.alerts import AlertStream
from ductflow.streaming.archive import ArchiveStream
from ductflow.streaming.carried import (
    CommandOutcomeStream,
    DeduplicationStream,
    MonitorStream,
    NodeCountStream,
)
from ductflow.streaming.ingest import IngestStream
from ductflow.streaming.subscriber import SubscriberStream
from ductflow.streaming.upserts import CurrentValueStream, NodeHourlyStream
from ductflow.streaming.windows import RateStream, SilenceStream

STREAM_JOBS = {
    "subscriber": SubscriberStream,
    "archive": ArchiveStream,
    "ingest": IngestStream,
    "monitor": MonitorStream,
    "node-counts": NodeCountStream,
    "alerts": AlertStream,
    "rates": RateStream,
    "silence": SilenceStream,
    "first-deliveries": DeduplicationStream,
    "command-outcomes": CommandOutcomeStream,
    "current-values": CurrentValueStream,
    "node-hourly": NodeHourlyStream,
}

# Parameters exposed as CLI options, mapped to their type and help text.
_OPTION_SPECS = {
    "output": (str, "the folder for the tables that the query stores"),
    "now": (
        datetime.fromisoformat,
        "the moment to report on, in UTC unless it names a zone",
    ),
    "day": (date.fromisoformat, "the UTC day to report on"),
    "training_end": (
        datetime.fromisoformat,
        "the moment before which a model is trained",
    ),
    "name": (str, "the metric table to show"),
    "subscriber": (str, "the subscriber whose messages to take"),
    "hours": (float, "how far to look back"),
    "limit": (int, "the most rows to show"),
    "metric": (str, "the metric of a time series, or else the metric table"),
    "node": (str, "only this node"),
    "device": (str, "only this device"),
    "from_ms": (int, "the start of the range in epoch milliseconds"),
    "to_ms": (int, "the end of the range in epoch milliseconds"),
    "known_tables": (str, "a Parquet table of existing metric tables"),
    "subscriptions": (str, "a Parquet table of subscribers and their topic filters"),
    "buckets": (
        int,
        "how many parts the table of current values has, fixed at the first start",
    ),
    "state_partitions": (
        int,
        "how many parts the job's state has, fixed at the first start",
    ),
}
_QUERY_OPTIONS = (
    "output",
    "now",
    "day",
    "training_end",
    "name",
    "subscriber",
    "hours",
    "limit",
)
_STREAM_OPTIONS = (
    "known_tables",
    "subscriptions",
    "subscriber",
    "buckets",
    "state_partitions",
)
_REQUEST_OPTIONS = tuple(field.name for field in fields(Request)[1:])


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one CLI command using ``spark``, or a session with the recommended settings if omitted."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    kwargs = {
        name: value for name, value in vars(args).items() if name in _OPTION_SPECS
    }

    def validate_options(name: str, target: Callable) -> None:
        params = dict(list(inspect.signature(target).parameters.items())[2:])
        if unsupported := kwargs.keys() - params.keys():
            parser.error(f"{name} does not take {', '.join(sorted(unsupported))}")
        if missing := [
            n
            for n in params
            if params[n].default is params[n].empty and n not in kwargs
        ]:
            parser.error(f"{name} needs {', '.join(missing)}")

    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "query":
        validate_options(args.query, query := discover_queries()[args.query])
        _write_or_show(
            query(spark or build_session(), args.data_dir, **kwargs), args.save
        )
    elif args.command == "stream":
        validate_options(args.job, STREAM_JOBS[args.job])
        _run_stream(spark or build_session(), args, kwargs)
    elif args.command == "ask":
        request = Request(args.kind, **kwargs)
        _write_or_show(
            answer(Store(spark or build_session(), args.store), request), args.save
        )
    else:
        store = Store(spark or build_session(), args.store)
        correct_types(store, {args.table: args.type})
        replay_quarantine(store, [args.table])


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _run_stream(spark: SparkSession, args: argparse.Namespace, kwargs: dict) -> None:
    tables = {
        n: spark.read.schema(SCHEMAS[n]).parquet(kwargs[n])
        for n in kwargs
        if n in SCHEMAS
    }
    job = STREAM_JOBS[args.job](spark, args.store, **kwargs | tables)
    trigger_interval = timedelta(seconds=args.every) if args.every else None
    job.run(job.source(args.landing, args.max_bytes), trigger_interval)
    job.flush()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ductflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, options: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        for option in options:
            (arg_type, help_text), flag = _OPTION_SPECS[option], "--" + option.replace(
                "_", "-"
            )
            subparser.add_argument(
                flag, type=arg_type, help=help_text, default=argparse.SUPPRESS
            )
        return subparser

    add_command("list", "name and describe the ready-made queries")

    query = add_command("query", "run a ready-made query", _QUERY_OPTIONS)
    query.add_argument("query", choices=discover_queries(), metavar="QUERY")
    query.add_argument("data_dir", help="the folder that holds the input tables")

    stream = add_command("stream", "run or resume a streaming job", _STREAM_OPTIONS)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "landing", help="where files land: JSON lines for archive, else Parquet"
    )
    stream.add_argument("store", help="the folder for the job's tables and checkpoint")
    stream.add_argument(
        "--every", type=float, help="keep running, with a batch every N seconds"
    )
    stream.add_argument(
        "--max-bytes", type=int, help="the most input that one batch takes"
    )

    ask = add_command(
        "ask", "answer a request from what ingest has stored", _REQUEST_OPTIONS
    )
    ask.add_argument("kind", choices=KINDS)

    correct = add_command(
        "correct", "change a metric table's type and replay its quarantined metrics"
    )
    correct.add_argument("table")
    correct.add_argument("type", choices=COLUMN_TYPES)

    for store_parser in (ask, correct):
        store_parser.add_argument(
            "store", help="the output folder of batch or streamed ingest"
        )
    for result_parser in (query, ask):
        result_parser.add_argument("--save", help="write the result to this new folder")
    return parser
