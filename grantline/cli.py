"""The command line: land files, run the producer and the consumer, export, and run any job by name."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from grantline.operators import messages
from grantline.plans.registry import discover_jobs
from grantline.session import build_session
from grantline.sources import landing
from grantline.sources.batch_tables import BatchTable, StreamTable
from grantline.sources.cassandra import CassandraTable
from grantline.sources.csv_export import export_table
from grantline.sources.folders import Folder
from grantline.sources.log import open_log, wait_until_reachable
from grantline.streaming import consumer, producer
from grantline.streaming.delivery import AVAILABLE_NOW_TRIGGER, SERVICE_TRIGGER
from grantline.streaming.file_producer import publish_large_file

_DECODERS = {"strict": messages.decode_strictly, "lenient": messages.decode_leniently}


def land_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record a downloaded CSV list as the next poll."""
    print(
        f"poll {landing.land_snapshot(spark, args.path, args.data, args.http_status)} recorded"
    )


def land_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take newly delivered semicolon files in."""
    print(f"{landing.land_flat_files(spark, args.path, args.data)} files added")


def produce(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the polls' new records, or the flat files, to the log."""
    wait_until_reachable(open_log(spark, args.log), args.wait)
    print(
        f"{producer.ingest(spark, args.data, args.log, args.state, args.mode, args.delivery)} messages sent"
    )


def produce_file(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish one semicolon file of any size to the log, without landing it first."""
    report = publish_large_file(
        args.path, open_log(spark, args.log), Folder(spark, args.report)
    )
    print(f"{report.n_sent} messages sent, {report.defects.count()} defects found")


def consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the log's messages in the table."""
    log = open_log(spark, args.log)
    table = _create_stream_table(spark, args)
    wait_until_reachable(log, args.wait)
    row_key = consumer.repeatable_uuid if args.cassandra else consumer.random_uuid
    decode = _DECODERS[args.typing]
    consumer.consume_log(
        log.stream(), table, decode=decode, row_key=row_key, delivery=args.delivery
    ).final()


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the stored table as CSV."""
    folder = Folder(spark, args.to)
    n_rows = export_table(
        _create_stream_table(spark, args).read(), folder, single_file=args.single_file
    )
    print(f"{n_rows} rows exported to {folder.current_version().path}")


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on the input tables."""
    job = discover_jobs()[args.job]
    result = (
        job(spark, args.data, args.output) if args.output else job(spark, args.data)
    )
    if args.save:
        Folder(spark, args.save).write(result)
    else:
        result.show(truncate=40)


def _create_stream_table(spark: SparkSession, args: argparse.Namespace) -> StreamTable:
    folder = Folder(spark, args.table)
    return (
        CassandraTable(folder, *args.cassandra)
        if args.cassandra
        else BatchTable(folder, consumer.CONSUMED_SCHEMA)
    )


def _build_parser() -> argparse.ArgumentParser:
    data, log, table = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    data.add_argument("--data", required=True, help="the folder of the input tables")
    log.add_argument(
        "--log", required=True, help="a folder, or kafka://host:port/topic"
    )
    log.add_argument(
        "--wait",
        type=float,
        default=300,
        metavar="SECONDS",
        help="how long the log may take to come up",
    )
    log.add_argument(
        "--follow",
        dest="delivery",
        action="store_const",
        const=SERVICE_TRIGGER,
        help="look for more every 10 seconds",
    )
    log.set_defaults(delivery=AVAILABLE_NOW_TRIGGER)
    table.add_argument(
        "--table",
        required=True,
        help="the table's folder; with --cassandra, that of its checkpoint",
    )
    table.add_argument("--cassandra", nargs=3, metavar=("CATALOG", "KEYSPACE", "TABLE"))

    parser = argparse.ArgumentParser(prog="grantline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs.")

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__.replace("_", "-"), parents=shared, help=action.__doc__
        )
        options.set_defaults(action=action)
        return options

    options = command(land_snapshot, data)
    options.add_argument(
        "path", help="a CSV file, or a folder of parts with the same header"
    )
    options.add_argument(
        "--http-status",
        type=int,
        default=200,
        help="the status with which the download ended",
    )

    command(land_files, data).add_argument("path", help="a file, folder or pattern")

    options = command(produce, data, log)
    options.add_argument(
        "--state",
        required=True,
        help="where the producer keeps its progress and saved snapshot",
    )
    options.add_argument(
        "--mode", choices=producer.INGEST_MODES, default=messages.REALTIME
    )

    options = command(produce_file)
    options.add_argument("path", help="the file")
    options.add_argument(
        "--log", required=True, help="a folder, or kafka://host:port/topic"
    )
    options.add_argument(
        "--report",
        required=True,
        help="where the defects of a rejected file are listed",
    )

    options = command(consume, log, table)
    options.add_argument(
        "--typing",
        choices=_DECODERS,
        default="lenient",
        help='strict drops "84" and 84.0 as ints',
    )

    options = command(export, table)
    options.add_argument("--to", required=True, help="the folder of the exports")
    options.add_argument(
        "--single-file", action="store_true", help="one file, joined from parts"
    )

    options = command(run, data)
    options.add_argument("job", choices=discover_jobs(), metavar="JOB")
    options.add_argument(
        "--output", help="where a job that writes keeps its tables and progress"
    )
    options.add_argument(
        "--save",
        help="write the result to this new folder as Parquet, instead of showing some rows",
    )
    return parser


def _stop_streams_on_signal(spark: SparkSession) -> None:
    """Let Ctrl-C and SIGTERM end the running streams, so that the command returns as it normally does."""

    def stop_streams() -> bool:
        streams = spark.streams.active
        for stream in streams:
            stream.stop()
        return bool(streams)

    def interrupt(*_) -> None:
        # The interrupted thread is in the middle of a call to Spark and cannot make another.
        with ThreadPoolExecutor(1) as helper:
            if not helper.submit(stop_streams).result():
                raise KeyboardInterrupt

    signal.signal(signal.SIGINT, interrupt)
    signal.signal(signal.SIGTERM, interrupt)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Carry out one command. Ctrl-C stops a stream cleanly, and the next start resumes it."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command == "jobs":
        print(
            "\n".join(
                f"{name:30}{job.__doc__}" for name, job in discover_jobs().items()
            )
        )
        return
    if (
        args.command == "run"
        and args.output
        and "output_dir" not in inspect.signature(discover_jobs()[args.job]).parameters
    ):
        parser.error(
            f"{args.job} writes no tables of its own; use --save to keep its result"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if spark is None:
        spark = build_session(f"grantline {args.command}")
        _stop_streams_on_signal(spark)
    args.action(spark, args)
