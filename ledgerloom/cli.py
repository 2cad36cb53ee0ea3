"""The command line: run a ready-made job, ingest entities from a feed, watch nodes, or keep chain statistics."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import is_dataclass, replace
from functools import partial
from types import UnionType
from typing import Union, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import launch
from ledgerloom.catalog import JOBS
from ledgerloom.entities import ENTITIES, IngestOptions
from ledgerloom.functions.addresses import ADDRESS_FORMATS
from ledgerloom.ingest import IngestJob
from ledgerloom.rules.events import Envelope
from ledgerloom.rules.files import RuleFile
from ledgerloom.session import prepare_for_threads, session_builder
from ledgerloom.sinks.files import FileFormat
from ledgerloom.sinks.outbox import wall_clock
from ledgerloom.sinks.outputs import parse_output
from ledgerloom.sources.lists import read_list
from ledgerloom.sources.live import FollowConfig
from ledgerloom.streaming import silence, statistics
from ledgerloom.streaming.increments import Increment, follow
from ledgerloom.streaming.watch import LedgerWatcher

_ENVELOPE_FIELDS = (
    "detector",
    "source",
    "category",
    "alert_type",
    "severity",
    "monitored_contract",
)
_LATEST = "latest"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(args)
    except ValueError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not as spark-submit says",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="list the jobs and the entities").set_defaults(
        command=_cmd_list
    )

    run = subparsers.add_parser("run", help="run a ready-made job over an archive")
    run.set_defaults(command=_cmd_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--archive", required=True, help="the folder of the archive's tables"
    )
    run.add_argument(
        "--out",
        help="the folder for the job's tables; without it, the first rows are shown",
    )
    run.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="text, else JSON",
    )

    ingest = subparsers.add_parser(
        "ingest", help="decode entities from a feed and send them to an output"
    )
    ingest.set_defaults(command=_cmd_ingest)
    _add_ingest_arguments(ingest)

    watch = subparsers.add_parser(
        "watch",
        help="follow nodes of any families, storing transactions and reorganisations",
    )
    watch.set_defaults(command=_cmd_watch)
    watch.add_argument(
        "--node",
        type=_parse_key_value,
        action="append",
        required=True,
        metavar="CHAIN=[FAMILY+]URL",
    )
    watch.add_argument(
        "--work", required=True, help="the folder for the tables and the saved progress"
    )
    watch.add_argument(
        "--first",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="CHAIN=BLOCK",
        help="else latest",
    )
    watch.add_argument(
        "--last",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="CHAIN=BLOCK",
        help="else no end",
    )
    watch.add_argument(
        "--depth",
        type=int,
        default=LedgerWatcher.depth,
        help="recent blocks to ask for again",
    )
    watch.add_argument(
        "--batch",
        type=int,
        default=FollowConfig.batch_size,
        help="the most blocks in one request",
    )
    watch.add_argument(
        "--throttle",
        type=float,
        default=0.0,
        help="seconds that a connection waits before a request",
    )
    watch.add_argument(
        "--every",
        default=launch.NODE_POLL_INTERVAL,
        help="how often the nodes are polled",
    )

    stats = subparsers.add_parser(
        "stats", help="publish block and transaction counts of exported transactions"
    )
    stats.set_defaults(command=_cmd_stats)
    stats.add_argument(
        "--feed",
        type=_parse_key_value,
        action="append",
        required=True,
        metavar="CHAIN=FEED",
    )
    stats.add_argument(
        "--work",
        required=True,
        help="the folder for the statistics and the saved progress",
    )
    stats.add_argument(
        "-o",
        "--output",
        default="none",
        help="where else the records go; as for ingest",
    )
    stats.add_argument(
        "--every", help='keep polling at this interval, such as "5 seconds"'
    )
    stats.add_argument(
        "--interval-ms",
        type=int,
        default=3000,
        help="the least time between a chain's records",
    )
    stats.add_argument(
        "--idle-ms",
        type=int,
        help="also publish closing statistics when a chain is silent that long",
    )
    return parser


def _add_ingest_arguments(parser: argparse.ArgumentParser) -> None:
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    add = parser.add_argument
    add(
        "-e",
        "--entities",
        required=True,
        type=lambda text: text.split(","),
        help="names, separated by commas",
    )
    add(
        "-f",
        "--feed",
        required=True,
        help="archive:FOLDER, kafka://SERVERS/TOPIC, [FAMILY+]http(s)://NODE or files",
    )
    add(
        "--feed-of",
        **key_value_kwargs,
        metavar="ENTITY=FEED",
        help="another feed for one entity",
    )
    add(
        "--chain",
        default="ethereum",
        help="the name that rows get, unless they come from an archive",
    )
    add(
        "--work",
        required=True,
        help="the folder for saved progress, the quarantine and, by default, the output",
    )
    add("--every", help='keep polling at this interval, such as "5 seconds"')
    add(
        "--strict",
        action="store_true",
        help="fail on a block that lacks a receipt instead of holding it back",
    )
    add(
        "--delimiter",
        default="\n",
        help="what separates messages in text files; empty for one message per file",
    )

    add = parser.add_argument_group("output").add_argument
    add(
        "-o",
        "--output",
        help="console, none, kafka://SERVERS[/TOPIC], http(s)://HOOK, lake:FOLDER or a folder",
    )
    add(
        "--output-of",
        **key_value_kwargs,
        metavar="ENTITY=OUTPUT",
        help="another output for one entity",
    )
    add("--format", default="parquet", choices=("parquet", "json", "csv", "log"))
    add("--hourly", action="store_true", help="write folders by chain, date and hour")
    add("--rows-per-file", type=int)
    add("--bytes-per-file", type=int)
    add(
        "--limit", type=int, help="for a trial, end once each entity has that many rows"
    )
    add("--address-format", choices=ADDRESS_FORMATS)
    add("--simulation", help="a tag for the fat transactions of a simulated run")

    add = parser.add_argument_group(
        "selection", "A LIST is comma-separated text or @FILE."
    ).add_argument
    add(
        "--first",
        type=_parse_block_number,
        help="the first block; for a node by default its latest",
    )
    add(
        "--last",
        type=_parse_last_block,
        help="the last block, or `latest` for a node's head at the start",
    )
    add("--blocks", metavar="LIST", help="take only these block numbers")
    add("--skip", metavar="LIST", help="leave out the blocks with these hashes")
    add(
        "--transactions",
        metavar="LIST",
        help="take only the transactions with these hashes",
    )
    add(
        "--replay",
        action="store_true",
        help="present each fat transaction as the only one of its block",
    )

    add = parser.add_argument_group("nodes").add_argument
    add("--node", help="the EVM node to ask about pushed heads and hashes")
    add("--token-file", help="a file that holds the nodes' bearer token")
    add(
        "--batch",
        type=int,
        default=FollowConfig.batch_size,
        help="the most blocks in one request",
    )
    add(
        "--keep-last",
        type=int,
        help="shed load by fetching only that many blocks of each batch",
    )
    add(
        "--connections",
        type=int,
        default=FollowConfig.connections,
        help="the most tasks that talk to one node",
    )
    add(
        "--throttle",
        type=float,
        default=0.0,
        help="seconds that a connection waits before each request",
    )
    add(
        "--receipts",
        default="block",
        choices=("block", "batch", "none"),
        help="how EVM receipts are fetched",
    )
    add(
        "--receipt-delay",
        type=float,
        default=0.0,
        help="seconds to wait between blocks and their receipts",
    )
    add(
        "--receipt-batch",
        type=int,
        default=launch.SourceConfig.receipt_batch,
        help="the most receipt calls in one request",
    )
    add(
        "--receipt-throttle",
        type=float,
        default=0.0,
        help="further seconds to wait before each request for receipts",
    )
    add("--lag", type=int, default=0, help="stay that many blocks behind the head")
    add(
        "--reorg-depth",
        type=int,
        default=0,
        help="ask for that many recent blocks again and report reorganisations",
    )
    add(
        "--pass-repeats",
        action="store_true",
        help="pass on blocks that come again unchanged",
    )

    add = parser.add_argument_group("rules").add_argument
    add(
        "--rules",
        metavar="FILE",
        help="SQL rules as JSON lines, or a .py file with RULES; may change at any time",
    )
    add("--alerts", metavar="OUTPUT", help="where the rules' results go")
    add(
        "--plain-alerts",
        action="store_true",
        help="send the results without an event envelope",
    )
    for name in _ENVELOPE_FIELDS:
        default = getattr(Envelope, name)
        add(
            f"--{name.replace('_', '-')}",
            type=type(default),
            default=default,
            help="of events; default %(default)s",
        )
    add(
        "--chain-id",
        **key_value_kwargs,
        metavar="CHAIN=ID",
        help="the id that events give a chain",
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_block_number(text: str) -> int:
    return int(text, 16 if text.lower().startswith("0x") else 10)


def _parse_last_block(text: str) -> int | str:
    return text if text == _LATEST else _parse_block_number(text)


def _session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or session_builder(args.local).getOrCreate()


def _cmd_list(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
    print("\nEntities:", ", ".join(entity.name for entity in ENTITIES))


def _cmd_run(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    for name, text in args.set:
        if (
            name not in parameters
            or parameters[name].kind is not inspect.Parameter.KEYWORD_ONLY
        ):
            raise ValueError(f"{args.job} has no parameter {name!r}")
        job_kwargs[name] = (
            text if _accepts_str(parameters[name].annotation) else json.loads(text)
        )
        if is_dataclass(default := parameters[name].default):
            job_kwargs[name] = replace(default, **job_kwargs[name])
    if "out_dir" in parameters:
        job_kwargs["out_dir"] = args.out
    result_df = job(_session(args), args.archive, **job_kwargs)
    if args.out is None:
        result_df.show()
    elif "out_dir" not in parameters:
        result_df.write.parquet(f"{args.out}/result")


def _accepts_str(annotation: object) -> bool:
    return annotation is str or (
        get_origin(annotation) in (Union, UnionType) and str in get_args(annotation)
    )


def _cmd_ingest(args: argparse.Namespace) -> None:
    spark = _session(args)
    source_config = launch.SourceConfig(
        chain=args.chain,
        every=args.every,
        delimiter=args.delimiter,
        lookup_node=args.node,
        token=(
            spark.read.text(args.token_file).first().value.strip()
            if args.token_file
            else None
        ),
        throttle=args.throttle,
        receipts=None if args.receipts == "none" else args.receipts,
        receipt_delay=args.receipt_delay,
        receipt_batch=args.receipt_batch,
        receipt_throttle=args.receipt_throttle,
    )
    if args.last == _LATEST:
        args.last = source_config.node(args.feed).head()
    follow_config = FollowConfig(
        start={} if args.first is None else {args.chain: args.first},
        end={} if args.last is None else {args.chain: args.last},
        lag=args.lag,
        reask=args.reorg_depth,
        batch_size=args.batch,
        keep_last=args.keep_last,
        connections=args.connections,
    )
    source_config = replace(source_config, following=follow_config)
    source_jobs = list(
        _build_ingest_job(spark, args).per_source(
            args.feed, dict(args.feed_of), args.work
        )
    )
    prepare_for_threads(spark)
    with ThreadPoolExecutor(len(source_jobs)) as pool:
        futures = [
            pool.submit(launch.ingest_from, spark, *source_job, source_config)
            for source_job in source_jobs
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            for query in spark.streams.active:
                query.stop()


def _build_ingest_job(spark: SparkSession, args: argparse.Namespace) -> IngestJob:
    def read_optional_list(text: str | None, kind: str) -> DataFrame | None:
        return read_list(spark, text, args.chain, kind) if text else None

    file_format = FileFormat(
        args.format,
        rows_per_file=args.rows_per_file,
        bytes_per_file=args.bytes_per_file,
    )
    build_output = partial(parse_output, file_format=file_format, hourly=args.hourly)
    options = IngestOptions(
        first_block=args.first,
        last_block=args.last,
        block_list=read_optional_list(args.blocks, "block"),
        skip_list=read_optional_list(args.skip, "skip"),
        transaction_list=read_optional_list(args.transactions, "tx"),
        receipts=args.receipts != "none",
        strict=args.strict,
        simulation=args.simulation,
        reorg_depth=args.reorg_depth,
        pass_repeats=args.pass_repeats,
    )
    envelope = Envelope(
        **{name: getattr(args, name) for name in _ENVELOPE_FIELDS},
        chain_ids=dict(args.chain_id),
    )
    return IngestJob(
        args.entities,
        output=build_output(args.output or args.work),
        outputs={entity: build_output(text) for entity, text in args.output_of},
        options=options,
        address_format=args.address_format,
        replay=args.replay,
        limit=args.limit,
        rules=RuleFile(spark, args.rules) if args.rules else (),
        alert_output=build_output(args.alerts or args.work),
        envelope=None if args.plain_alerts else envelope,
    )


def _cmd_watch(args: argparse.Namespace) -> None:
    start, end = (
        {chain: _parse_block_number(text) for chain, text in pairs}
        for pairs in (args.first, args.last)
    )
    follow_config = FollowConfig(start, end, reask=args.depth, batch_size=args.batch)
    nodes = {
        chain: launch.SourceConfig(chain, throttle=args.throttle).node(url)
        for chain, url in args.node
    }
    launch.watch_nodes(_session(args), nodes, args.work, follow_config, args.every)


def _cmd_stats(args: argparse.Namespace) -> None:
    spark = _session(args)
    feeds = {
        chain: launch.read_message_stream(spark, feed, launch.SourceConfig(chain))
        for chain, feed in args.feed
    }
    output = parse_output(args.output)

    def publish_stats(increment: Increment, batch_df: DataFrame) -> None:
        statistics.publish_throttled(
            increment, batch_df, interval_ms=args.interval_ms, also_to=output
        )
        if args.idle_ms:
            silence.publish_on_silence(
                increment,
                batch_df,
                idle_ms=args.idle_ms,
                clock=wall_clock,
                also_to=output,
            )

    follow(
        statistics.combine_feeds(feeds),
        publish_stats,
        args.work,
        args.every,
        wake_up=bool(args.idle_ms),
    )
