"""Channels, which pair a topic with its value format."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tarnflow.operators.codec import (
    get_accepted_records,
    get_rejected_messages,
    with_rejection_reason,
    with_rejection,
)
from tarnflow.operators.formats import ValueFormat
from tarnflow.operators.skew import HotKeys
from tarnflow.sources.topics import Topic


@dataclass(frozen=True)
class Channel:
    """A typed view of a topic. If ``keys`` is set, a record must have at least one of them to be accepted."""

    topic: Topic
    format: ValueFormat
    keys: tuple[str, ...] = ()

    def only(self, *field_names: str) -> Channel:
        """Return a copy of this channel that decodes only its keys and ``field_names``."""
        return replace(
            self, format=self.format.only(*dict.fromkeys((*self.keys, *field_names)))
        )

    def accept(self, messages: DataFrame) -> DataFrame:
        """Decode raw ``messages`` and return the accepted records: four ``kafka_`` columns, then the payload."""
        return get_accepted_records(messages, self.format, self.keys)

    def reject(self, messages: DataFrame) -> DataFrame:
        """Return the rejected ``messages`` with their rejection reason and raw bytes."""
        return get_rejected_messages(messages, self.format, self.keys)

    def judge(self, messages: DataFrame) -> DataFrame:
        """Return both accepted and rejected rows from a single decoding pass; see ``with_rejection``."""
        return with_rejection(
            with_rejection_reason(self.format.decode(messages), self.keys), "payload.*"
        )

    def read(self) -> DataFrame:
        """Read all accepted records currently in the topic."""
        return self.accept(self.topic.read())

    def hot_keys(self, fields: Sequence[str]) -> HotKeys:
        """Find the topic's hot keys over ``fields``. Only a sample is decoded."""
        return HotKeys.find(
            self.topic.read(), fields, prepare=self.only(*fields).accept
        )
