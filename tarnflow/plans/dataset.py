"""Access to a directory of recorded topics and tables, with a fresh lake for job output."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tarnflow.lake import Lake
from tarnflow.sources.channels import Channel
from tarnflow.sources.forum import create_comments_channel, create_posts_channel
from tarnflow.sources.parquet import read_parquet
from tarnflow.sources.registry import REGISTRY_SCHEMA, SchemaRegistry
from tarnflow.sources.topics import FileTopic
from tarnflow.storage import Location, create_scratch_folder, generate_unique_name
from tarnflow.tables.catalog import create_database

# The table in which each topic is recorded.
TOPIC_TABLES = {
    "posts": "post_messages",
    "comments": "comment_messages",
    "table1": "table1_messages",
    "table2": "table2_messages",
    "joined-tables": "joined_messages",
    "power-consumption": "meter_messages",
}

# Topics recorded separately, with an arrival timestamp for each message.
ARRIVAL_TABLES = {"devices": "device_arrivals"}


class Dataset:
    """The read-only ``<name>.parquet`` inputs in ``data_dir``, each a file or a directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, registry: str = "schema_versions"
    ):
        self.spark = spark
        self._root = Location(spark, str(data_dir))
        self._registry_table = registry

    def location(self, table: str) -> Location:
        return self._root / f"{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.location(name).path)

    def topic(self, name: str) -> FileTopic:
        return FileTopic(name, self.location((TOPIC_TABLES | ARRIVAL_TABLES)[name]))

    def channel(self, name: str, *keys: str) -> Channel:
        """Return a channel for a recorded topic, using its latest registered schema."""
        return Channel(self.topic(name), self.registry.latest(name).format, keys)

    def new_channel(self, name: str) -> Channel:
        """Return a channel for an empty topic in the lake, using its latest registered schema."""
        return Channel(self.lake.topic(name), self.registry.latest(name).format)

    @property
    def posts(self) -> Channel:
        return create_posts_channel(self.topic("posts"))

    @property
    def comments(self) -> Channel:
        return create_comments_channel(self.topic("comments"))

    @cached_property
    def registry(self) -> SchemaRegistry:
        reader = self.spark.read.schema(REGISTRY_SCHEMA)
        return SchemaRegistry.from_table(
            reader.parquet(self.location(self._registry_table).path)
        )

    @cached_property
    def lake(self) -> Lake:
        return Lake(create_scratch_folder(self.spark).location)

    @cached_property
    def database(self) -> str:
        """The name of a database created for this run and located in its lake."""
        name = f"run_{generate_unique_name()}"
        create_database(self.spark, name, self.lake.root / name)
        return name
