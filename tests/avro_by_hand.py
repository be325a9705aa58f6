"""A value-by-value reference Avro codec, written from the specification to verify the columnar codec."""

from __future__ import annotations

import io
import json
import struct

_FIXED_WIDTH_FORMATS = {"float": "<f", "double": "<d"}
_PYTHON_TYPES = {
    "null": type(None),
    "boolean": bool,
    "int": int,
    "long": int,
    "float": float,
    "double": float,
    "bytes": bytes,
    "string": str,
    "record": dict,
}


def build_record_schema(**fields) -> str:
    return json.dumps(
        {
            "type": "record",
            "name": "test",
            "fields": [{"name": n, "type": t} for n, t in fields.items()],
        }
    )


def _get_type_name(avro_type) -> str:
    return avro_type["type"] if isinstance(avro_type, dict) else avro_type


def write_value(avro_type, value) -> bytes:
    if isinstance(avro_type, list):
        branch_index = [
            _PYTHON_TYPES[_get_type_name(branch)] for branch in avro_type
        ].index(type(value))
        return write_value("long", branch_index) + write_value(
            avro_type[branch_index], value
        )
    type_name = _get_type_name(avro_type)
    if type_name == "record":
        return b"".join(
            write_value(field["type"], value.get(field["name"]))
            for field in avro_type["fields"]
        )
    if type_name == "enum":
        return write_value("int", avro_type["symbols"].index(value))
    if type_name == "array":
        return _encode_blocks([write_value(avro_type["items"], item) for item in value])
    if type_name == "map":
        return _encode_blocks(
            [
                write_value("string", key) + write_value(avro_type["values"], item)
                for key, item in value
            ]
        )
    if type_name in ("int", "long"):
        zigzag = 2 * value if value >= 0 else -2 * value - 1
        octets = []
        while zigzag >= 128:
            zigzag, low_bits = divmod(zigzag, 128)
            octets.append(low_bits + 128)
        return bytes([*octets, zigzag])
    if type_name in ("string", "bytes"):
        raw = value.encode() if type_name == "string" else value
        return write_value("long", len(raw)) + raw
    if type_name in _FIXED_WIDTH_FORMATS:
        return struct.pack(_FIXED_WIDTH_FORMATS[type_name], value)
    return b"" if type_name == "null" else bytes([value])


def _encode_blocks(entries: list[bytes]) -> bytes:
    """Encode the first entry in a count-only block and the rest in a block that includes its byte size."""
    remaining = b"".join(entries[1:])
    first_block = write_value("long", 1) + entries[0] if entries else b""
    sized_block = (
        write_value("long", 1 - len(entries))
        + write_value("long", len(remaining))
        + remaining
        if remaining
        else b""
    )
    return first_block + sized_block + b"\0"


def write_record(schema: str, record: dict) -> bytes:
    """Encode a record as Avro. Maps are passed as lists of pairs to allow duplicate keys."""
    return write_value(json.loads(schema), record)


def write_framed_record(schema: str, schema_id: int, record: dict) -> bytes:
    return struct.pack(">bI", 0, schema_id) + write_record(schema, record)


def _read_bytes(stream: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(stream.getvalue()) - stream.tell():
        raise ValueError("the record ends early")
    return stream.read(size)


def _read_value(avro_type, stream: io.BytesIO):
    if isinstance(avro_type, list):
        return _read_value(
            dict(enumerate(avro_type))[_read_value("long", stream)], stream
        )
    type_name = _get_type_name(avro_type)
    if type_name in ("int", "long"):
        bit_width, octets = 32 if type_name == "int" else 64, _read_bytes(stream, 1)
        while octets[-1] >= 128:
            octets += _read_bytes(stream, 1)
        zigzag = sum(octet % 128 * 128**i for i, octet in enumerate(octets))
        if zigzag >= 2**bit_width or 7 * (len(octets) - 1) >= bit_width:
            raise ValueError("the number is too long")
        return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
    if type_name in ("string", "bytes"):
        raw = _read_bytes(stream, _read_value("long", stream))
        return raw.decode() if type_name == "string" else raw
    if type_name in _FIXED_WIDTH_FORMATS:
        return struct.unpack(
            _FIXED_WIDTH_FORMATS[type_name],
            _read_bytes(stream, struct.calcsize(_FIXED_WIDTH_FORMATS[type_name])),
        )[0]
    return (
        None
        if type_name == "null"
        else {b"\0": False, b"\1": True}[_read_bytes(stream, 1)]
    )


def read_record(schema: str, data: bytes) -> dict | None:
    """Decode the record at the start of ``data``, or return ``None`` if it is malformed."""
    stream = io.BytesIO(data)
    try:
        return {
            field["name"]: _read_value(field["type"], stream)
            for field in json.loads(schema)["fields"]
        }
    except (ValueError, KeyError):
        return None
