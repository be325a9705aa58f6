"""Serialization formats for topic message values. Schemas are always declared, never inferred."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.functions.avro import AvroSchema, decode_avro, encode_avro
from tarnflow.functions.frames import add_frame, strip_frame
from tarnflow.functions.json_objects import (
    null_if_corrupt,
    encode_json,
    is_nested,
    extract_nested_json,
    parse_with_end_marker,
    parse_nested,
    extract_single_object,
)
from tarnflow.operators.transforms import evaluate_once


@dataclass(frozen=True)
class AvroFormat:
    """Avro with a schema registry header. Decoding skips the header; encoding writes ``schema_id`` to it."""

    schema: AvroSchema
    schema_id: int | None = None
    wanted: tuple[str, ...] | None = None

    def only(self, *field_names: str) -> AvroFormat:
        """Return a copy of this format that decodes only ``field_names``."""
        return replace(self, wanted=field_names)

    def record_of(self, value: Column) -> Column:
        return decode_avro(strip_frame(value), self.schema, self.wanted)

    def decode(self, messages: DataFrame) -> DataFrame:
        """Add the decoded ``payload`` column, which is null unless a complete record follows the header."""
        return evaluate_once(messages, "payload", self.record_of(F.col("value")))

    def encode(self, input_schema: StructType) -> Column:
        if self.schema_id is None:
            raise ValueError("writing framed Avro needs the schema's registry id")
        return add_frame(encode_avro(self.schema, input_schema), self.schema_id)


@dataclass(frozen=True)
class JsonFormat:
    """One UTF-8 JSON object per message."""

    schema: StructType

    def only(self, *field_names: str) -> JsonFormat:
        """Return a copy of this format that decodes only ``field_names``."""
        return JsonFormat(StructType([self.schema[name] for name in field_names]))

    def decode(self, messages: DataFrame) -> DataFrame:
        """Add the decoded ``payload`` column. Missing or mistyped fields are null; other fields are unaffected."""
        parsed = evaluate_once(
            messages, "payload", parse_with_end_marker(F.col("value"), self.schema)
        )
        payload = F.col("payload")
        decoded = parsed.withColumn("payload", extract_single_object(payload))
        for field in filter(is_nested, self.schema):
            nested_json = extract_nested_json(
                F.col("value"), field, payload[field.name]
            )
            with_nested = evaluate_once(
                decoded, "_nested", parse_nested(nested_json, field.dataType)
            )
            updated_payload = payload.withField(
                f"`{field.name}`", null_if_corrupt(F.col("_nested"))
            )
            decoded = evaluate_once(with_nested, "payload", updated_payload).drop(
                "_nested"
            )
        return decoded

    def encode(self, input_schema: StructType) -> Column:
        return encode_json(
            F.struct(
                *(name for name in self.schema.names if name in input_schema.names)
            )
        )


ValueFormat = AvroFormat | JsonFormat


def value_format(schema: str, fmt: str, schema_id: int | None = None) -> ValueFormat:
    """Build a format from a JSON schema string: an Avro record for ``avro``, a Spark ``StructType`` for ``json``."""
    if not schema:
        raise ValueError("a topic cannot be decoded without a schema")
    if fmt == "avro":
        return AvroFormat(AvroSchema.from_json(schema), schema_id)
    if fmt == "json":
        return JsonFormat(StructType.fromJson(json.loads(schema)))
    raise ValueError(f"unknown value format {fmt!r}; use 'json' or 'avro'")
