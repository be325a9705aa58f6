"""Decode raw messages into records and encode them back. All operators support batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.functions.avro import AvroSchema, evolve_record
from tarnflow.functions.frames import frame_fault, frame_schema_id
from tarnflow.functions.json_objects import encode_json
from tarnflow.functions.keys import any_not_null
from tarnflow.operators.formats import AvroFormat, JsonFormat, ValueFormat
from tarnflow.operators.transforms import evaluate_once, rekey, union_all

MESSAGE_ORDER_COLUMNS = ("kafka_timestamp", "kafka_partition", "kafka_offset")
MESSAGE_ID_COLUMNS = ("kafka_partition", "kafka_offset")
ENVELOPE_COLUMNS = (*MESSAGE_ORDER_COLUMNS, "kafka_key")
REJECTION_COLUMN = "_rejection"

_ENVELOPE_EXPRS = [
    f"`{name.removeprefix('kafka_')}` AS {name}" for name in ENVELOPE_COLUMNS
]


def decode_topic(messages: DataFrame, value_format: ValueFormat) -> DataFrame:
    """Add a ``payload`` struct column, which is null where the value cannot be decoded."""
    return value_format.decode(messages)


def decode_avro_topic(messages: DataFrame, schema: AvroSchema) -> DataFrame:
    """Decode framed Avro with a fixed schema, ignoring the schema ID in each frame."""
    return decode_topic(messages, AvroFormat(schema))


def decode_json_topic(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode JSON objects, including nested maps and arrays. Malformed input yields nulls instead of errors."""
    return decode_topic(messages, JsonFormat(schema))


def decode_with_writer_schema(
    messages: DataFrame, versions: Mapping[int, AvroFormat]
) -> DataFrame:
    """Decode each value with the writer schema identified by its frame, then evolve it to the latest version.

    Adds ``version_no``, ``payload`` and, where the payload is null, a rejection ``reason``.
    """
    reader_schema = versions[max(versions)].schema
    with_schema_id = messages.withColumn("_schema_id", frame_schema_id(F.col("value")))
    version_exprs = []
    decode_exprs = []
    evolved_exprs = []
    for version_no, writer in versions.items():
        matches_schema = F.col("_schema_id") == writer.schema_id
        field_name = f"id_{writer.schema_id}"
        version_exprs.append(F.when(matches_schema, version_no))
        decode_exprs.append(
            writer.record_of(F.when(matches_schema, F.col("value"))).alias(field_name)
        )
        evolved_exprs.append(
            evolve_record(F.col("_attempts")[field_name], writer.schema, reader_schema)
        )
    reason = F.coalesce(
        frame_fault(F.col("value")),
        F.when(F.col("version_no").isNull(), "unknown_schema").when(
            F.col("payload").isNull(), "malformed"
        ),
    )
    return (
        evaluate_once(with_schema_id, "_attempts", F.struct(*decode_exprs))
        .withColumns(
            {
                "version_no": F.coalesce(*version_exprs),
                "payload": F.coalesce(*evolved_exprs),
            }
        )
        .withColumn("reason", reason)
        .drop("_schema_id", "_attempts")
    )


def with_envelope(messages: DataFrame, *columns: str) -> DataFrame:
    """Select the four ``kafka_`` envelope columns from raw messages, followed by ``columns``."""
    return messages.selectExpr(*_ENVELOPE_EXPRS, *columns)


def flatten_envelope(decoded: DataFrame) -> DataFrame:
    """Select the four ``kafka_`` envelope columns, followed by the payload's top-level fields."""
    return with_envelope(decoded, "payload.*")


def select_payload(decoded: DataFrame) -> DataFrame:
    """Select the payload's top-level fields, without the envelope."""
    return decoded.select("payload.*")


def drop_envelope(records: DataFrame) -> DataFrame:
    """Drop the Kafka partition, offset and key columns, keeping the timestamp."""
    return records.drop("kafka_partition", "kafka_offset", "kafka_key")


def get_accepted_records(
    messages: DataFrame, value_format: ValueFormat, keys: Sequence[str] = ()
) -> DataFrame:
    """Return flattened records for decodable messages. If ``keys`` are given, at least one must be non-null."""
    records = flatten_envelope(
        decode_topic(messages, value_format).filter("payload IS NOT NULL")
    )
    return (
        records.filter(any_not_null([F.col(key) for key in keys])) if keys else records
    )


def get_rejected_messages(
    messages: DataFrame, value_format: ValueFormat, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the messages ``get_accepted_records`` drops, with reason ``tombstone``, ``malformed`` or ``no_<keys>``."""
    payload_keys = [key for key in keys if key not in ENVELOPE_COLUMNS]
    decoded = decode_topic(
        messages, value_format.only(*payload_keys) if payload_keys else value_format
    )
    return to_dead_letters(with_rejection_reason(decoded, keys))


def with_rejection_reason(decoded: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for accepted messages."""
    reason = F.when(F.col("value").isNull(), "tombstone").when(
        F.col("payload").isNull(), "malformed"
    )
    if keys:
        values = [
            F.col(
                key.removeprefix("kafka_")
                if key in ENVELOPE_COLUMNS
                else f"payload.{key}"
            )
            for key in keys
        ]
        reason = reason.when(~any_not_null(values), "_".join(("no", *keys)))
    return decoded.withColumn("reason", reason)


def with_rejection(validated: DataFrame, *columns: str) -> DataFrame:
    """Select the envelope, ``columns`` and a ``REJECTION_COLUMN`` struct that is null unless ``reason`` is set."""
    rejection = "if(reason IS NULL, NULL, struct(topic, reason, value AS raw_value))"
    return with_envelope(validated, *columns, f"{rejection} AS {REJECTION_COLUMN}")


def to_dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages that have a rejection ``reason``, with the columns needed to repair and replay them."""
    return with_envelope(
        messages.filter("reason IS NOT NULL"), "topic", "reason", "value AS raw_value"
    )


def encode_topic(
    records: DataFrame,
    value_format: ValueFormat,
    key: str | None = None,
    time: str | None = None,
) -> DataFrame:
    """Add the message ``key``, ``value`` and ``timestamp`` columns to each record.

    ``key`` and ``time`` are column names; if omitted, the key is null and the current timestamp is used.
    """
    keyed = (
        rekey(records, key)
        if key
        else records.withColumn("key", F.lit(None).cast("binary"))
    )
    timestamp = F.col(time) if time else F.current_timestamp()
    return keyed.withColumns(
        {"value": value_format.encode(records.schema), "timestamp": timestamp}
    )


def encode_avro_topic(
    records: DataFrame, schema: AvroSchema, schema_id: int, key: str | None = None
) -> DataFrame:
    """Encode records as framed Avro messages with a string, integer or null key."""
    return encode_topic(records, AvroFormat(schema, schema_id), key)


@dataclass(frozen=True)
class Route:
    """The routing rule for one kind of feed row: the struct column holding its record, and the destination topic."""

    record: str
    topic: str


def route_json_topics(
    feed: DataFrame,
    routes: Mapping[str, Route],
    allow: Collection[str],
    kind_col: str = "kind",
    allow_field: str = "subreddit",
    key_field: str = "id",
) -> DataFrame:
    """Select the rows to publish and add ``topic``, ``key`` and a schemaless JSON ``value``.

    A row is selected if its kind has a route and its record's ``allow_field`` is in ``allow``. Filtering
    on ``topic`` prunes the other routes' record columns from the scan.
    """

    def apply_route(kind_name: str, route: Route) -> DataFrame:
        record: Column = F.col(route.record)
        allowed_rows = feed.filter(
            (F.col(kind_col) == kind_name) & record[allow_field].isin(*allow)
        )
        message_cols = {"topic": F.lit(route.topic), "value": encode_json(record)}
        return rekey(allowed_rows, f"{route.record}.{key_field}").withColumns(
            message_cols
        )

    return union_all(
        apply_route(kind_name, route) for kind_name, route in routes.items()
    )
