"""Streaming job management: query lifecycle, dead-letter outputs and access to results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnflow.lake import Lake
from tarnflow.operators.codec import ENVELOPE_COLUMNS, REJECTION_COLUMN
from tarnflow.operators.transforms import union_all
from tarnflow.session import tuned
from tarnflow.sources.channels import Channel
from tarnflow.sources.topics import Topic
from tarnflow.storage import cached, generate_unique_name
from tarnflow.streaming.sinks import (
    DrainTrigger,
    MicroBatch,
    Trigger,
    write_batches,
    write_parquet_stream,
)
from tarnflow.streaming.state import MultiplexedStreams
from tarnflow.tables.folders import BatchFolder, ParquetFolder

_POLL_SECONDS = 0.5
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


class Readable(Protocol):
    def read(self) -> DataFrame: ...


class Job:
    """Configures a named streaming job in a lake and manages its queries after launch.

    Invalid records are never lost and never block valid ones. ``consume`` quarantines them within each
    micro-batch. When a subscribed channel feeds a built-in Spark sink, a separate dead-letter query does.
    """

    def __init__(self, lake: Lake, name: str, trigger: Trigger):
        self.lake = lake
        self.name = name
        self.trigger = trigger
        self.checkpoint = lake.checkpoint(name) / "query"
        self.state = lake.checkpoint(name) / "state"
        self.queries: list[StreamingQuery] = []
        self.output: Readable | None = None
        self._notice = self.state / "closings" / generate_unique_name()
        self._rejected: dict[str, DataFrame] = {}
        self._reject_outputs: list[Readable] = []

    def messages(self, topic: Topic) -> DataFrame:
        """Stream a topic's raw messages."""
        return (
            topic.unthrottled() if self.trigger is DrainTrigger.FINAL else topic
        ).stream()

    def follow(self, channel: Channel) -> DataFrame:
        """Stream a channel's valid records, leaving rejects to the job that ingests the topic."""
        return channel.accept(self.messages(channel.topic))

    def subscribe(self, channel: Channel) -> DataFrame:
        """Stream a channel's valid records and route rejects to this job's dead-letter output."""
        self._rejected[channel.topic.name] = channel.reject(
            self.messages(channel.topic)
        )
        return self.follow(channel)

    def judged(self, channel: Channel) -> DataFrame:
        """Stream a channel's valid and rejected messages, decoded once, for use with ``consume``."""
        return channel.judge(self.messages(channel.topic))

    def consume(
        self,
        streams: Sequence[DataFrame],
        batch_fn: Callable[..., object],
        output: Readable,
    ) -> Job:
        """Launch a single query over ``streams``, at least one of which must come from ``judged``.

        Each micro-batch writes its rejects, then calls ``batch_fn`` with the batch and each stream's valid rows.
        The pass that writes the rejects also counts the valid rows to set the batch's ``has_records``.
        """
        multiplexed = MultiplexedStreams(*streams)

        def select_rejects(df: DataFrame) -> DataFrame:
            return df.filter(f"{REJECTION_COLUMN} IS NOT NULL").select(
                *ENVELOPE_COLUMNS, f"{REJECTION_COLUMN}.*"
            )

        def process_batch(batch: MicroBatch) -> None:
            with tuned(batch.rows.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS), cached(
                batch.rows
            ) as batch_df:
                observation = Observation()
                observed_df = batch_df.observe(
                    observation, F.count_if(F.isnull(REJECTION_COLUMN)).alias("records")
                )
                if reject_output.append(select_rejects(observed_df), batch.write_id):
                    batch = replace(batch, has_records=observation.get["records"] > 0)
                batch_fn(
                    batch,
                    *(
                        valid_df.drop(REJECTION_COLUMN)
                        for valid_df in multiplexed.split(
                            batch_df.filter(f"{REJECTION_COLUMN} IS NULL")
                        )
                    ),
                )

        reject_output = BatchFolder(
            self.lake.rejects(self.name) / "messages",
            select_rejects(multiplexed.stream).schema,
        )
        self._reject_outputs.append(reject_output)
        return self.launch(
            write_batches(
                multiplexed.stream, process_batch, self.checkpoint, self.trigger
            ),
            output,
        )

    def closings(self) -> DataFrame:
        """Stream end-of-input markers: one row for each ``close`` and each ``DrainTrigger.FINAL`` run."""
        folder = self._notice.parent.make_folder()
        if self.trigger is DrainTrigger.FINAL:
            self.close()
        return self.lake.spark.readStream.text(folder.path)

    def close(self) -> Job:
        """Signal end of input, so that the next micro-batch flushes all buffered records."""
        if not self._notice.exists():
            self._notice.write_text("closed")
        return self

    def was_closed(self) -> bool:
        return self._notice.parent.last_match("[^_.]*") is not None

    def launch(self, query: StreamingQuery, output: Readable | None) -> Job:
        """Register the running main query and start the dead-letter queries."""
        self.queries.append(query)
        self.output = output
        try:
            for topic, rejected_df in self._rejected.items():
                checkpoint = self.lake.checkpoint(self.name) / f"rejects-{topic}"
                folder = self.lake.rejects(self.name) / topic
                self.queries.append(
                    write_parquet_stream(rejected_df, folder, checkpoint, self.trigger)
                )
                self._reject_outputs.append(ParquetFolder(folder, rejected_df.schema))
        except Exception:
            self.stop()
            raise
        return self

    def include(self, other: Job) -> Job:
        """Add another job's queries to this job, so that they are awaited and stopped together."""
        self.queries += other.queries
        return self

    def observed(self) -> list[dict[str, dict]]:
        """Return the main query's observed metrics for each recent micro-batch."""
        reports = (
            progress.observedMetrics for progress in self.queries[0].recentProgress
        )
        return [
            {name: metrics.asDict() for name, metrics in report.items()}
            for report in reports
            if report
        ]

    def read(self) -> DataFrame:
        """Read the job's current output."""
        return self.output.read()

    def rejects(self) -> DataFrame:
        """Return the messages that the job has rejected so far."""
        if not self._reject_outputs:
            raise LookupError(f"the job {self.name} keeps no rejects")
        return union_all(output.read() for output in self._reject_outputs)

    def catch_up(self) -> Job:
        """Block until every query has processed all available messages."""
        for query in self.queries:
            query.processAllAvailable()
        return self

    def wait(self) -> Job:
        """Block until the job terminates; see ``await_jobs``."""
        await_jobs(self)
        return self

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def await_jobs(*jobs: Job) -> None:
    """Wait for concurrent jobs until all have drained, or until a query fails or is stopped.

    Any remaining queries are then stopped, and a query failure is propagated.
    """
    active_queries = [(job, query) for job in jobs for query in job.queries]
    try:
        while active_queries:
            job, query = active_queries.pop(0)
            if not query.awaitTermination(_POLL_SECONDS):
                active_queries.append((job, query))
            elif not isinstance(job.trigger, DrainTrigger):
                break
    finally:
        for job in jobs:
            job.stop()
