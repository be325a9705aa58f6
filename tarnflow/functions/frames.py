"""Confluent wire format for Avro messages: a five-byte header with a zero magic byte and a big-endian schema ID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = b"\x00"
ID_LENGTH = 4
FRAME_LENGTH = len(MAGIC) + ID_LENGTH


def strip_frame(value: Column) -> Column:
    """Return the payload after the header, without validating the header."""
    return F.substr(value, F.lit(FRAME_LENGTH + 1))


def add_frame(record: Column, schema_id: int) -> Column:
    """Prepend a header containing ``schema_id`` to ``record``."""
    return F.concat(F.lit(MAGIC + schema_id.to_bytes(ID_LENGTH, "big")), record)


def frame_fault(value: Column) -> Column:
    """Return the framing error (``tombstone``, ``short`` or ``bad_magic``), or null if the header is valid."""
    return (
        F.when(value.isNull(), "tombstone")
        .when(F.length(value) < FRAME_LENGTH, "short")
        .when(F.substring(value, 1, len(MAGIC)) != F.lit(MAGIC), "bad_magic")
    )


def frame_schema_id(value: Column) -> Column:
    """Extract the unsigned schema ID, or return null if the header is invalid."""
    hex_id = F.hex(F.substring(value, len(MAGIC) + 1, ID_LENGTH))
    return F.when(frame_fault(value).isNull(), F.conv(hex_id, 16, 10).cast("long"))
