"""Command-line interface with one subcommand per job."""

import argparse
import logging
import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plugtide import schemas
from plugtide.errors import DataError
from plugtide.functions.text import split_names
from plugtide.operators import inspection, sensor_specs, shards
from plugtide.operators.messages import (
    KEY_STRATEGIES,
    TOPIC_MODES,
    PublisherConfig,
    RoutingConfig,
)
from plugtide.operators.topics import Subscription
from plugtide.plans import end_to_end, maintenance, publishing, reports, requests
from plugtide.plans.energy import analyze_energy, refresh_energy
from plugtide.plans.readings import write_reading_tables
from plugtide.queries import all_queries
from plugtide.session import build_session
from plugtide.sources import broker as brokers
from plugtide.sources.dataset import stream_files
from plugtide.sources.results import WRITE_MODES, write_result
from plugtide.sources.store import open_store, read_documents
from plugtide.sources.tables import open_table
from plugtide.sources.text_files import read_sensor_profiles
from plugtide.streaming import ingest, plugs, sensors
from plugtide.streaming.replay import replay_stream
from plugtide.streaming.runner import run_until

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, Namespace], DataFrame | None]
Option = tuple[str, dict]

_COMMANDS: dict[str, tuple[Job, Sequence[Option]]] = {}


def _register_command(name: str, *options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, options
        return job

    return register


def _option(flag: str, help_text: str, **kwargs) -> Option:
    return flag, {"help": help_text, **kwargs}


_COMMON_OPTIONS = (
    _option(
        "--scratch",
        "folder that all executors share, unless spark.checkpoint.dir names one",
    ),
    _option("--map-tasks", "least number of tasks that read the input", type=int),
    _option("--reduce-tasks", "number of shuffle partitions", type=int),
    _option("--show", "how many result rows to print", type=int, default=100),
)
_BROKER_OPTION = _option("--broker", "kafka://host:port,... or a folder", required=True)
_DELIVERY_OPTIONS = (
    _BROKER_OPTION,
    _option(
        "--acks", "replicas that must confirm", choices=("0", "1", "all"), default="all"
    ),
    _option(
        "--linger-ms",
        "wait to fill a request",
        type=int,
        default=brokers.ProducerConfig.linger_ms,
    ),
    _option(
        "--retries",
        "attempts after a failure",
        type=int,
        default=brokers.ProducerConfig.retries,
    ),
    _option("--compression", "codec of the messages", choices=brokers.COMPRESSIONS),
)
_TOPIC_OPTION = _option("--topic", "the shared topic", default=PublisherConfig.topic)
_ROUTING_OPTIONS = (
    _TOPIC_OPTION,
    _option(
        "--topic-mode",
        "one topic, or one per sensor",
        choices=TOPIC_MODES,
        default=RoutingConfig.topic_mode,
    ),
    _option(
        "--key-strategy",
        "what keys a message",
        choices=KEY_STRATEGIES,
        default=RoutingConfig.key_strategy,
    ),
)
_PUBLISHER_OPTIONS = (
    _TOPIC_OPTION,
    _option(
        "--device-id",
        "device stamped on each reading",
        default=PublisherConfig.device_id,
    ),
    _option("--source", "site stamped on each reading", default=PublisherConfig.source),
)
_SHARD_OPTIONS = (
    _option("--shards", "comma-separated shard names; they win over count and prefix"),
    _option("--shard-count", "number of shards", type=int, default=shards.SHARD_COUNT),
    _option(
        "--shard-prefix", "start of numbered shard names", default=shards.SHARD_PREFIX
    ),
)
_STORE_OPTION = _option("--store", "a folder or mongodb://host/database", required=True)
_DESTINATION_OPTIONS = (
    _STORE_OPTION,
    _option("--rejects", "table of rejected records", required=True),
    *_SHARD_OPTIONS,
)
_SUBSCRIPTION_OPTIONS = (
    _option(
        "--pattern",
        "regular expression for the start of topic names; wins over --topics",
    ),
    _option("--topics", "comma-separated topics; without these or a pattern, all"),
)
_CHECKPOINT_OPTION = _option(
    "--checkpoint", "shared folder for the stream's progress", required=True
)
_TRIGGER_OPTIONS = (
    _option(
        "--every",
        "keep running with this trigger, such as '1 minute'; else drain and stop",
    ),
    _option("--batch-size", "most Kafka records, or files, in a batch", type=int),
)
_CONSUMER_OPTIONS = (
    _BROKER_OPTION,
    *_SUBSCRIPTION_OPTIONS,
    _option(
        "--start",
        "where a new consumer begins",
        choices=brokers.START_POSITIONS,
        default="latest",
    ),
    _CHECKPOINT_OPTION,
    *_TRIGGER_OPTIONS,
)
_WRITE_MODE_OPTION = _option(
    "--write-mode", "for existing tables", choices=WRITE_MODES, default="append"
)
_SOURCE_OPTION = _option(
    "source", "a store folder, mongodb://host/database or a Parquet dump"
)
_SOURCE_AND_TARGET_OPTIONS = (
    _SOURCE_OPTION,
    _option("target", "a store folder or mongodb://host/database"),
)
_SHARD_GLOB_OPTION = _option(
    "--pattern", "glob of the source shards", default=maintenance.SHARD_GLOB
)

_LIVE_TABLES = {
    "plug-load": (plugs.avg_load_per_plug, schemas.PLUG_READINGS_SCHEMA),
    "house-work": (plugs.total_work_per_house, schemas.PLUG_READINGS_SCHEMA),
    "house-load": (plugs.sliding_house_load, schemas.PLUG_READINGS_SCHEMA),
    "distinct-readings": (plugs.deduplicate_readings, schemas.PLUG_READINGS_SCHEMA),
    "load-work-pairs": (plugs.pair_load_and_work, schemas.PLUG_READINGS_SCHEMA),
    "sensor-windows": (sensors.sensor_windows, schemas.SENSOR_READINGS_SCHEMA),
    "sensor-values": (sensors.latest_values, schemas.SENSOR_READINGS_SCHEMA),
    "publisher-sessions": (sensors.publisher_sessions, schemas.SENSOR_READINGS_SCHEMA),
    "topic-throughput": (ingest.topic_throughput, schemas.BROKER_MESSAGES_SCHEMA),
}


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _shards(args: Namespace) -> tuple[str, ...]:
    return shards.shard_names(args.shards, args.shard_count, args.shard_prefix)


def _open_output_broker(args: Namespace) -> brokers.Broker:
    producer_config = brokers.ProducerConfig(
        args.acks, args.linger_ms, args.retries, args.compression
    )
    return brokers.open_broker(args.broker, producer_config)


def _build_publisher(args: Namespace) -> PublisherConfig:
    return PublisherConfig(args.topic, args.device_id, args.source)


def _build_routing(args: Namespace) -> RoutingConfig:
    return RoutingConfig(args.topic, args.topic_mode, args.key_strategy)


def _build_consumer(args: Namespace) -> brokers.ConsumerConfig:
    return brokers.ConsumerConfig(
        Subscription.of(args.pattern, args.topics), args.start, args.batch_size
    )


def _build_destination(spark: SparkSession, args: Namespace) -> ingest.IngestSink:
    return ingest.IngestSink.at(spark, args.store, args.rejects, _shards(args))


@_register_command(
    "energy",
    _option("input", "a store, a table of plug readings or mongodb://host/database"),
    _option("output", "a folder or mongodb://host/database"),
    *_SHARD_OPTIONS,
    _WRITE_MODE_OPTION,
)
def _write_energy_tables(spark, args):
    """Write the average load per plug and the total work per house."""
    return analyze_energy(
        spark, args.input, _shards(args), args.output, args.write_mode
    )


@_register_command(
    "refresh-energy",
    _option("readings", "table of plug readings"),
    _option("table", "the per-plug table to keep current"),
    _option(
        "--before", "merge only earlier days", type=date.fromisoformat, required=True
    ),
)
def _refresh_energy(spark, args):
    """Merge new days of readings into the per-plug energy table."""
    return refresh_energy(
        _read_parquet(spark, args.readings, schemas.PLUG_READINGS_SCHEMA),
        args.table,
        args.before,
    )


@_register_command(
    "replay",
    _option("files", "plug CSV files or folders", nargs="+"),
    _option("--quarantine", "table for bad lines; without it they fail the job"),
    *_DELIVERY_OPTIONS,
    *_PUBLISHER_OPTIONS,
)
def _replay(spark, args):
    """Publish recorded plug files."""
    publishing.replay_files(
        spark,
        args.files,
        _open_output_broker(args),
        _build_publisher(args),
        args.quarantine,
    )


@_register_command(
    "replay-strict",
    _option("files", "plug CSV files or folders", nargs="+"),
    _option("--limit", "most messages per file; 0 for all", type=int, default=0),
    *_DELIVERY_OPTIONS,
    *_PUBLISHER_OPTIONS,
)
def _replay_strict(spark, args):
    """Publish each plug file up to its first invalid line or the message limit."""
    return publishing.replay_until_stop(
        spark, args.files, _open_output_broker(args), args.limit, _build_publisher(args)
    )


@_register_command(
    "replay-stream",
    _option("folder", "where plug CSV files land"),
    _option("--quarantine", "table for bad lines", required=True),
    _CHECKPOINT_OPTION,
    *_TRIGGER_OPTIONS,
    *_DELIVERY_OPTIONS,
    *_PUBLISHER_OPTIONS,
)
def _replay_stream(spark, args):
    """Publish plug files as they arrive in a directory."""
    locations = (
        args.folder,
        _open_output_broker(args),
        args.quarantine,
        args.checkpoint,
    )
    replay_stream(
        spark, *locations, _build_publisher(args), args.batch_size, args.every
    ).wait()


@_register_command(
    "publish-sensors",
    _option("readings", "table of sensor readings"),
    _option("configs", "table of settings that single devices have", nargs="?"),
    *_ROUTING_OPTIONS,
    *_DELIVERY_OPTIONS,
)
def _publish_sensors(spark, args):
    """Publish sensor readings using per-device configs, falling back to the command-line options."""
    readings_df = _read_parquet(spark, args.readings, schemas.SENSOR_READINGS_SCHEMA)
    configs_df = (
        _read_parquet(spark, args.configs, schemas.PUBLISHER_CONFIGS_SCHEMA)
        if args.configs
        else None
    )
    publishing.publish_sensor_readings(
        readings_df, configs_df, _open_output_broker(args), _build_routing(args)
    )


@_register_command(
    "profiles",
    _option(
        "profiles", "a JSON profile, or a folder of them named after their devices"
    ),
    _option("presets", "table of sensor presets"),
    _option(
        "--strict", "fail on an entry that cannot be completed", action="store_true"
    ),
)
def _show_profiles(spark, args):
    """Show sensor profiles resolved against the preset catalog."""
    presets_df = _read_parquet(spark, args.presets, schemas.SENSOR_PRESETS_SCHEMA)
    return sensor_specs.resolve_profiles(
        read_sensor_profiles(spark, args.profiles), presets_df, args.strict
    )


@_register_command("ingest", *_CONSUMER_OPTIONS, *_DESTINATION_OPTIONS)
def _ingest(spark, args):
    """Consume topics into the sharded document store. Flush and stop on SIGINT or SIGTERM."""
    ingest_args = (
        brokers.open_broker(args.broker),
        _build_consumer(args),
        _build_destination(spark, args),
    )
    stop_event = threading.Event()
    if args.every:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
    run_until(
        stop_event,
        partial(ingest.ingest_stream, spark, *ingest_args, args.checkpoint),
        args.every,
    )


@_register_command(
    "resume-group",
    _option("group", "id of the stopped consumer group"),
    _option("--commits", "table of its offset commits", required=True),
    _option("--positions", "table for the new commits", required=True),
    *_CONSUMER_OPTIONS,
    *_DESTINATION_OPTIONS,
)
def _resume_group(spark, args):
    """Resume ingestion from a consumer group's committed offsets."""
    return ingest.resume_group(
        _read_parquet(spark, args.commits, schemas.OFFSET_COMMITS_SCHEMA),
        args.group,
        brokers.open_broker(args.broker),
        _build_destination(spark, args),
        args.positions,
        args.checkpoint,
        _build_consumer(args),
        args.every,
    ).result()


@_register_command(
    "ingest-requests",
    _option("requests", "table of ingest requests"),
    _option(
        "--quarantine",
        "table for the bodies and items that become no document",
        required=True,
    ),
    _option(
        "--load-id", "names this load, so that running it again stores nothing twice"
    ),
    _STORE_OPTION,
    *_SHARD_OPTIONS,
)
def _ingest_requests(spark, args):
    """Ingest documents from single and bulk requests."""
    requests_df = _read_parquet(spark, args.requests, schemas.INGEST_REQUESTS_SCHEMA)
    store = open_store(spark, args.store)
    requests.ingest_requests(
        requests_df, store, args.quarantine, _shards(args), args.load_id
    )


@_register_command(
    "relay",
    _option("records", "table of broker records"),
    *_DELIVERY_OPTIONS,
    *_SUBSCRIPTION_OPTIONS,
    _CHECKPOINT_OPTION,
    *_DESTINATION_OPTIONS,
)
def _relay(spark, args):
    """Publish archived records to a broker and ingest them into a store."""
    records_df = _read_parquet(spark, args.records, schemas.BROKER_MESSAGES_SCHEMA)
    subscription = Subscription.of(args.pattern, args.topics)
    end_to_end.relay(
        records_df,
        _open_output_broker(args),
        _build_destination(spark, args),
        args.checkpoint,
        subscription,
    )


@_register_command(
    "files-to-energy",
    _option("csv_folder", "where plug CSV files land"),
    _option("folder", "for the messages, the store and the results"),
    *_PUBLISHER_OPTIONS,
)
def _files_to_energy(spark, args):
    """Publish plug files, ingest the messages and compute the energy tables."""
    return end_to_end.plug_files_to_energy(
        spark, args.csv_folder, args.folder, _build_publisher(args)
    )


@_register_command(
    "sensors-to-levels",
    _option("readings", "where Parquet files of sensor readings land"),
    _option("folder", "for the messages, the store and the results"),
    *_ROUTING_OPTIONS,
)
def _sensors_to_levels(spark, args):
    """Publish sensor readings, ingest the messages and compute hourly levels."""
    return end_to_end.sensor_readings_to_levels(
        spark, args.readings, args.folder, _build_routing(args)
    )


@_register_command(
    "reading-tables",
    _SOURCE_OPTION,
    _option("output", "dataset folder for the queries to read"),
)
def _write_reading_tables(spark, args):
    """Extract a store's plug and sensor readings into tables for analysis."""
    return write_reading_tables(spark, args.source, args.output).groupBy("kind").count()


@_register_command(
    "latest",
    _option("store", "a store or a Parquet dump"),
    _option(
        "-n",
        "how many, from 1 to 100",
        type=int,
        default=inspection.DEFAULT_LATEST_LIMIT,
    ),
    _option("--source", "show whole documents, of this source only"),
    *_SHARD_OPTIONS,
)
def _show_latest_documents(spark, args):
    """Show the latest documents."""
    documents_df = shards.select_shards(
        read_documents(spark, args.store), _shards(args)
    )
    if args.source is None:
        return inspection.latest(documents_df, args.n)
    return inspection.get_latest_for_source(documents_df, args.source, args.n)


@_register_command(
    "shard-counts", _option("store", "a store or a Parquet dump"), *_SHARD_OPTIONS
)
def _count_documents_per_shard(spark, args):
    """Count the documents in each shard."""
    documents_df = shards.filter_by_shard_prefix(
        read_documents(spark, args.store), args.shard_prefix
    )
    return shards.shard_distribution(documents_df, _shards(args)).orderBy("shard")


@_register_command(
    "copy-shards",
    *_SOURCE_AND_TARGET_OPTIONS,
    _SHARD_GLOB_OPTION,
    _option(
        "--drop",
        "shards to empty; by default the usual six, but none with --pattern",
        type=split_names,
    ),
)
def _copy_shards(spark, args):
    """Overwrite the target store's shards with the source's and verify the copy."""
    copied_df = maintenance.copy_shards(
        spark, args.source, args.target, args.pattern, args.drop
    )
    return shards.count_shards(copied_df)


@_register_command(
    "export",
    _SOURCE_OPTION,
    _option("target", "mongodb://host/database, or a folder for a dump of JSON lines"),
    _option(
        "--set-aside", "table for the texts that are no JSON object", required=True
    ),
)
def _export(spark, args):
    """Export each shard of a store as a collection of flat documents."""
    return shards.count_shards(
        maintenance.export_store(spark, args.source, args.target, args.set_aside)
    )


@_register_command("upsert-replica", *_SOURCE_AND_TARGET_OPTIONS, _SHARD_GLOB_OPTION)
def _upsert_replica(spark, args):
    """Upsert a store's documents into a replica by id."""
    merged_df = maintenance.upsert_replica(
        spark, args.source, args.target, args.pattern
    )
    return merged_df.groupBy("action").count()


@_register_command("reshard", *_SOURCE_AND_TARGET_OPTIONS, *_SHARD_OPTIONS)
def _reshard(spark, args):
    """Redistribute a store's documents evenly across new shards."""
    return shards.count_shards(
        maintenance.reshard(spark, args.source, args.target, _shards(args))
    )


@_register_command("deduplicate", *_SOURCE_AND_TARGET_OPTIONS)
def _deduplicate(spark, args):
    """Remove duplicate documents caused by delivery retries."""
    return (
        maintenance.deduplicate(spark, args.source, args.target)
        .groupBy("copies")
        .count()
    )


@_register_command(
    "backfill", _option("records", "table of broker records"), *_DESTINATION_OPTIONS
)
def _backfill(spark, args):
    """Backfill broker records that are missing from a store."""
    records_df = _read_parquet(spark, args.records, schemas.BROKER_MESSAGES_SCHEMA)
    return maintenance.backfill(records_df, _build_destination(spark, args))


@_register_command(
    "report",
    _option("folder", "holds the results_*.csv files"),
    _option("prefix", "start of the output paths"),
)
def _write_timing_report(spark, args):
    """Write the percentiles and distributions of experiment timings."""
    return reports.full_report(spark, args.folder, args.prefix).orderBy("experiment")


@_register_command(
    "live",
    _option("table", "which table to maintain", choices=list(_LIVE_TABLES)),
    _option("input", "where Parquet files of readings or records land"),
    _option("folder", "for the table and its checkpoint"),
    *_TRIGGER_OPTIONS,
)
def _stream_live_table(spark, args):
    """Incrementally update a table from a stream."""
    job, schema = _LIVE_TABLES[args.table]
    stream_df = stream_files(spark, args.input, schema, args.batch_size)
    return job(stream_df, args.folder, args.every).result()


@_register_command(
    "alerts",
    _option("input", "where Parquet files of sensor readings land"),
    _option("presets", "table of sensor presets"),
    _option("folder", "for the alerts and their checkpoint"),
    *_TRIGGER_OPTIONS,
)
def _raise_alerts(spark, args):
    """Raise alerts on sensors that are repeatedly out of range."""
    stream_df = stream_files(
        spark, args.input, schemas.SENSOR_READINGS_SCHEMA, args.batch_size
    )
    presets_df = _read_parquet(spark, args.presets, schemas.SENSOR_PRESETS_SCHEMA)
    return sensors.range_alerts(stream_df, presets_df, args.folder, args.every).result()


@_register_command(
    "table",
    _option("path", "a live table, a store or another table that jobs keep adding to"),
    _option(
        "--compact",
        "rewrite the files of many small writes as few",
        action="store_true",
    ),
)
def _show_or_compact_table(spark, args):
    """Show or compact a table that a job maintains."""
    table = open_table(spark, args.path)
    return table.replace(table.read()) if args.compact else table.read()


@_register_command(
    "query",
    _option(
        "name", "one of: %(choices)s", choices=sorted(all_queries()), metavar="name"
    ),
    _option("data_dir", "dataset folder"),
    _option("--output", "folder or mongodb://host/database for the result"),
    _WRITE_MODE_OPTION,
)
def _query(spark, args):
    """Run a predefined query on a dataset directory."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    return (
        write_result(result_df, args.output, args.name, args.write_mode)
        if args.output
        else result_df
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="plugtide", description="Telemetry jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for flag, kwargs in (*options, *_COMMON_OPTIONS):
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("plugtide").setLevel(logging.INFO)
    conf_overrides = {
        "spark.checkpoint.dir": args.scratch,
        "spark.sql.files.minPartitionNum": args.map_tasks,
        "spark.sql.shuffle.partitions": args.reduce_tasks,
    }
    settings = {key: str(value) for key, value in conf_overrides.items() if value}
    try:
        result_df = args.job(
            build_session(f"plugtide {args.command}", settings=settings), args
        )
    except DataError as error:
        log.error("%s", error)
        return 1
    if result_df is not None:
        result_df.show(args.show, truncate=False)
    return 0
