"""Command-line interface for the jobs: ``python -m tarnflow --lake PATH COMMAND ...``.

Each public method of ``Commands`` is a subcommand, and its parameters are the subcommand's arguments.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import SparkSession

from tarnflow.jobs import (
    enrichment,
    forum,
    ingest,
    joined_tables,
    joins,
    meters,
    topics,
)
from tarnflow.lake import Lake
from tarnflow.operators.keyed import parse_column_names
from tarnflow.plans.catalogue import all_runs
from tarnflow.session import build_session
from tarnflow.sources.channels import Channel
from tarnflow.sources.delimited import read_lines
from tarnflow.sources.parquet import read_parquet
from tarnflow.sources.registry import SchemaRegistry
from tarnflow.sources.topics import Topic, open_topic
from tarnflow.storage import Location
from tarnflow.streaming.running import Job
from tarnflow.streaming.sinks import DrainTrigger, Trigger
from tarnflow.tables.catalog import create_database, list_catalog

log = logging.getLogger(__name__)


class Commands:
    def __init__(
        self,
        spark: SparkSession,
        lake: str | None,
        topics: str | None,
        registry: str | None,
    ):
        self._spark = spark
        self._lake_path = lake
        self._topics = topics
        self._registry_path = registry

    def ingest(
        self,
        topic: str,
        table: str,
        keys: str,
        order_by: str,
        partition_by: str = "",
        schema_file: str = "",
        fmt: str = "json",
        database: str = "",
        operation: str = "upsert",
        buckets: int = 0,
        trigger: Trigger = 120,
    ) -> Job:
        """Stream a topic into a keyed table, using the schema file if given and the registry otherwise."""
        if schema_file:
            schema = Location(self._spark, schema_file).read_text()
        else:
            latest = self._registry.latest(topic)
            schema = latest.schema_text
            fmt = latest.format_name
        options = {
            "partition_by": partition_by,
            "database": database,
            "operation": operation,
            "buckets": buckets,
        }
        source = self._topic(topic)
        return ingest.ingest_topic(
            self._lake,
            source,
            table,
            keys,
            order_by,
            schema,
            fmt,
            trigger=trigger,
            **options,
        )

    def drain(self, topic: str, output: str) -> Job:
        """Append a topic's new messages to plain Parquet and stop."""
        return ingest.drain_topic(self._lake, self._channel(topic), output)

    def route_feed(
        self,
        feed: str,
        communities: str,
        posts: str = "posts",
        comments: str = "comments",
    ) -> None:
        """Route polled records from the listed communities to the posts and comments topics."""
        targets = {"post": self._topic(posts), "comment": self._topic(comments)}
        forum.route_feed(
            read_parquet(self._spark, feed), parse_column_names(communities), targets
        )

    def seed(self, topic: str, records: int, seed: int = 0) -> None:
        """Seed an Avro topic with generated records."""
        topics.seed_topics([self._channel(topic)], [records], seed)

    def transform(
        self,
        source: str,
        target: str,
        column: str = "feature1",
        factor: float = 1000,
        trigger: Trigger = 0,
    ) -> Job:
        """Copy a topic with one field scaled."""
        return topics.transform_topic(
            self._lake,
            self._channel(source),
            self._channel(target),
            column,
            factor,
            trigger,
        )

    def enrich(
        self,
        events: str,
        updates: str,
        target: str,
        grace_seconds: float = enrichment.GRACE_PERIOD.total_seconds(),
        trigger: Trigger = 30,
    ) -> Job:
        """Publish each event with its user's value as of the event time, after a grace period for late updates."""
        inputs = self._inputs(events, updates)
        grace = timedelta(seconds=grace_seconds) if grace_seconds else None
        return enrichment.enrich_topic(
            self._lake, inputs, self._channel(target), grace, trigger=trigger
        )

    def upsert_enriched(
        self, topic: str, table: str, database: str, trigger: Trigger = 30
    ) -> Job:
        """Upsert the latest record for each user into a table."""
        return enrichment.upsert_enriched(
            self._lake, self._channel(topic), table, database, trigger=trigger
        )

    def ordered_join(
        self,
        events: str,
        updates: str,
        table: str,
        database: str,
        trigger: Trigger = 30,
    ) -> Job:
        """Maintain a table of each user's latest event, joined to the latest update before it."""
        inputs = self._inputs(events, updates)
        return joined_tables.ordered_join_to_table(
            self._lake, inputs, table, database, trigger=trigger
        )

    def lookup_join(
        self,
        events: str,
        updates: str,
        lookup: str,
        table: str,
        database: str,
        trigger: Trigger = 30,
    ) -> Job:
        """Maintain a lookup table of user values and join events against it."""
        inputs = self._inputs(events, updates)
        return joined_tables.lookup_join_to_table(
            self._lake, inputs, lookup, table, database, trigger
        )

    def full_join(
        self, events: str, updates: str, table: str, trigger: Trigger = 30
    ) -> Job:
        """Maintain a full outer join of the two topics, with one row per user."""
        return joined_tables.full_join_to_table(
            self._lake, self._inputs(events, updates), table, trigger=trigger
        )

    def publish_readings(self, files: str, topic: str) -> None:
        """Validate meter files and publish the valid lines."""
        rejected_df = meters.publish_readings(
            self._lake, read_lines(self._spark, files), self._channel(topic)
        )
        log.warning("dropped %d lines", rejected_df.count())

    def preview_readings(self, topic: str, trigger: Trigger = 10) -> Job:
        """Show cleaned meter readings on the console."""
        return meters.preview_readings(
            self._lake, self._channel(topic), trigger=trigger
        )

    def archive_readings(self, topic: str, output: str, trigger: Trigger = 10) -> Job:
        """Append cleaned meter readings to an archive partitioned by date."""
        return meters.archive_readings(
            self._lake, self._channel(topic), output, trigger
        )

    def load_readings(
        self, archive: str, table: str, database: str, limit: int | None = None
    ) -> None:
        """Overwrite a keyed table with the readings archive."""
        meters.load_readings(self._lake, archive, table, database, limit)

    def create_database(self, name: str) -> None:
        """Create a database if it does not exist, then list all databases."""
        create_database(self._spark, name)
        list_catalog(self._spark).show(1000, truncate=False)

    def sql(self, statement: str, rows: int = 20) -> None:
        """Query the registered tables."""
        self._spark.sql(statement).show(rows)

    def run(self, name: str, data_dir: str, rows: int = 20) -> None:
        """Execute a predefined run on a directory of recorded topics and tables, and show the result."""
        if name not in all_runs():
            raise SystemExit(
                f"unknown run {name!r}; choose from {', '.join(sorted(all_runs()))}"
            )
        all_runs()[name](self._spark, data_dir).show(rows)

    @property
    def _lake(self) -> Lake:
        return Lake.at(self._spark, _require_option("--lake", self._lake_path))

    @cached_property
    def _registry(self) -> SchemaRegistry:
        return SchemaRegistry.from_table(
            read_parquet(
                self._spark, _require_option("--registry", self._registry_path)
            )
        )

    def _topic(self, name: str) -> Topic:
        return (
            open_topic(self._spark, self._topics, name)
            if self._topics
            else self._lake.topic(name)
        )

    def _channel(self, name: str) -> Channel:
        return Channel(self._topic(name), self._registry.latest(name).format)

    def _inputs(self, events: str, updates: str) -> joins.JoinInputs:
        return joins.JoinInputs(self._channel(events), self._channel(updates))


def _require_option(option: str, value: str | None) -> str:
    if not value:
        raise SystemExit(f"this command needs {option}")
    return value


def _parse_trigger(text: str) -> Trigger:
    return DrainTrigger(text) if text in DrainTrigger else float(text)


def _build_parser() -> argparse.ArgumentParser:
    trigger_help = "A --trigger is a number of seconds, 'once', or 'final' to also release whatever is held back."
    parser = argparse.ArgumentParser(prog="tarnflow", description=trigger_help)
    parser.add_argument(
        "--lake", help="folder for tables, outputs, rejects and checkpoints"
    )
    parser.add_argument(
        "--topics",
        help="kafka://HOST:PORT or a folder of topics; by default the lake's own",
    )
    parser.add_argument("--registry", help="Parquet table of schema versions")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    converters = {
        "str": str,
        "int": int,
        "int | None": int,
        "float": float,
        "Trigger": _parse_trigger,
    }
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=method.__doc__, description=method.__doc__
        )
        for parameter in list(inspect.signature(method).parameters.values())[1:]:
            converter = converters[parameter.annotation]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=converter)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=converter,
                    default=parameter.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    name = args.pop("command")
    global_options = [args.pop(option) for option in ("lake", "topics", "registry")]
    job = getattr(
        Commands(build_session(f"tarnflow {name}"), *global_options),
        name.replace("-", "_"),
    )(**args)
    if job:
        job.wait()
