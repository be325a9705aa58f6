"""Strict decoding of JSON messages with Spark's built-in parser.

Each check has two steps: an expensive parse that should be evaluated once, and a cheap validation of its result.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_CORRUPT_RECORD_FIELD = "fault"
_END_MARKER = f"end_{secrets.token_hex(8)}"
_GENERIC_OBJECT_TYPE = MapType(StringType(), StringType())
_STRINGIFIED_JSON_PATTERN = r':\s*" *[{\[\\]'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))


def parse_with_end_marker(value: Column, schema: StructType) -> Column:
    """Wrap UTF-8 bytes in a JSON array with an end marker and parse it, leaving nested fields as strings.

    On its own, ``from_json`` ignores anything after the first object and parses malformed input as an
    empty object. In the array, the marker is the second element only if the message is exactly one
    complete value. Messages cannot forge the marker because its name is randomly generated per process.
    """
    flat_fields = [
        StructField(f.name, StringType() if is_nested(f) else f.dataType)
        for f in schema
    ]
    wrapped = F.concat(
        F.lit("["),
        F.try_validate_utf8(value.cast("string")),
        F.lit(f',{{"{_END_MARKER}":true}}]'),
    )
    return F.from_json(
        wrapped,
        ArrayType(StructType(flat_fields).add(_END_MARKER, "boolean")),
        _STRICT_JSON_OPTIONS,
    )


def extract_single_object(parsed: Column) -> Column:
    """Return the struct from ``parse_with_end_marker``, or null unless the input was exactly one JSON object."""
    return F.when(
        (F.array_size(parsed) == 2) & F.get(parsed, 1)[_END_MARKER],
        F.get(parsed, 0).dropFields(_END_MARKER),
    )


def extract_nested_json(value: Column, field: StructField, text: Column) -> Column:
    """Return a nested field's ``text`` from ``parse_with_end_marker``, or null if the field was a JSON string.

    To tell them apart, only the rare messages with a string that resembles an object or array are parsed again.
    """
    container_type = (
        ArrayType(StringType())
        if isinstance(field.dataType, ArrayType)
        else _GENERIC_OBJECT_TYPE
    )
    message = value.cast("string")
    parsed = F.from_json(
        message,
        StructType([StructField(field.name, container_type)]),
        _STRICT_JSON_OPTIONS,
    )
    return F.when(
        (text != "")
        & (~message.rlike(_STRINGIFIED_JSON_PATTERN) | parsed[field.name].isNotNull()),
        text,
    )


def parse_nested(text: Column, data_type: DataType) -> Column:
    """Parse a nested field separately, so that a type mismatch inside it does not affect sibling fields."""
    schema = StructType(
        [
            StructField("content", data_type),
            StructField(_CORRUPT_RECORD_FIELD, StringType()),
        ]
    )
    wrapped = F.concat(F.lit('{"content":'), text, F.lit("}"))
    return F.from_json(
        wrapped,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD},
    )


def null_if_corrupt(parsed: Column) -> Column:
    """Return the value from ``parse_nested``, or null if any part of it did not match the schema."""
    return F.when(parsed[_CORRUPT_RECORD_FIELD].isNull(), parsed["content"])


def encode_json(record: Column) -> Column:
    """Serialize a struct as a UTF-8 JSON object, without a schema envelope or null fields."""
    return F.to_json(record).cast("binary")
