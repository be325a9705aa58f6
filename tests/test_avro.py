from __future__ import annotations

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tarnflow.functions import avro
from tarnflow.functions.avro import AvroSchema
from tarnflow.functions.avro_arrays import decode_records, encode_records
from tarnflow.functions.avro_nested import read_record as read_nested
from tarnflow.operators.codec import (
    decode_avro_topic,
    decode_with_writer_schema,
    encode_avro_topic,
    select_payload,
)
from tarnflow.operators.formats import value_format
from tests.avro_by_hand import (
    write_framed_record,
    read_record,
    build_record_schema,
    write_record,
)
from tests.comparing import assert_rows_equal
from tests.helpers import create_df

SIMPLE_SCHEMA = AvroSchema.from_json(
    build_record_schema(x="int", y="boolean", z="string")
)
ALL_TYPES_SCHEMA = build_record_schema(
    flag="boolean",
    small="int",
    large={"type": "long", "logicalType": "date"},
    text=["string", "null"],
    single="float",
    raw="bytes",
    either=["null", "double", "int"],
)
LAYOUT = AvroSchema.from_json(ALL_TYPES_SCHEMA).layout

int32_values = st.integers(-(2**31), 2**31 - 1)
records = st.fixed_dictionaries(
    {
        "flag": st.booleans(),
        "small": int32_values,
        "large": st.integers(-(2**63), 2**63 - 1),
        "text": st.none() | st.text(max_size=200),
        "single": st.floats(width=32),
        "raw": st.binary(),
        "either": st.none() | st.floats() | int32_values,
    }
)


def decode_messages(messages: list[bytes | None]) -> pa.StructArray:
    # Slice the array so it has a nonzero offset into its buffers.
    return decode_records(
        pa.array([b"skipped", *messages], pa.binary())[1:],
        LAYOUT,
        [name for name, *_ in LAYOUT],
    )


def unwrap_union(record: dict | None) -> dict | None:
    members = (record and record["either"] or {}).values()
    return record and record | {
        "either": next((member for member in members if member is not None), None)
    }


@st.composite
def damaged(draw) -> bytes | None:
    """A record with a stretch cut out or replaced; the damage is made up for the test."""
    data = write_record(ALL_TYPES_SCHEMA, draw(records))
    start = draw(st.integers(0, len(data)))
    replacement = draw(st.binary(max_size=3) | st.just(b"\xff" * 11))
    return draw(
        st.sampled_from(
            [
                data[:start] + replacement + data[start + draw(st.integers(0, 2)) :],
                data[:start],
                None,
            ]
        )
    )


@settings(deadline=None, database=None)
@given(st.lists(records, max_size=8))
def test_vectorized_codec_matches_reference_codec(rows):
    messages = [write_record(ALL_TYPES_SCHEMA, row) for row in rows]
    expected = [read_record(ALL_TYPES_SCHEMA, message) for message in messages]
    assert repr(
        [unwrap_union(row) for row in decode_messages(messages).to_pylist()]
    ) == repr(expected)
    assert encode_records(decode_messages(messages), LAYOUT).to_pylist() == messages


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(damaged(), max_size=8))
def test_corrupt_message_decodes_to_null_without_affecting_other_rows(messages):
    expected = [
        None if message is None else read_record(ALL_TYPES_SCHEMA, message)
        for message in messages
    ]
    assert repr(
        [unwrap_union(row) for row in decode_messages(messages).to_pylist()]
    ) == repr(expected)
    record_schema = AvroSchema.from_json(ALL_TYPES_SCHEMA).record
    assert repr(
        [unwrap_union(read_nested(message, record_schema)) for message in messages]
    ) == repr(expected)


def test_reference_codec_matches_spark_bundled_avro_library(spark):
    jvm_avro = spark._jvm.org.apache.avro
    record = {
        "flag": True,
        "small": -(2**31),
        "large": 2**62,
        "text": "é" * 70,
        "single": 0.5,
        "either": 7,
    }
    reader = jvm_avro.generic.GenericDatumReader(
        jvm_avro.Schema.Parser().parse(ALL_TYPES_SCHEMA)
    )
    decoder = jvm_avro.io.DecoderFactory.get().binaryDecoder(
        write_record(ALL_TYPES_SCHEMA, record | {"raw": b"ab"}), None
    )
    assert json.loads(reader.read(None, decoder).toString()) == record | {"raw": "ab"}


def test_record_encodes_to_expected_bytes_and_round_trips(spark):
    df = create_df(
        spark,
        [(1, True, "test string", "test_key")],
        "x int, y boolean, z string, name string",
    )
    messages_df = encode_avro_topic(df, SIMPLE_SCHEMA, schema_id=1, key="name").select(
        "key", "value"
    )
    assert_rows_equal(
        messages_df,
        [(b"test_key", bytes.fromhex("00 00000001 02 01 16 7465737420737472696e67"))],
    )
    assert_rows_equal(
        select_payload(decode_avro_topic(messages_df, SIMPLE_SCHEMA)),
        [(1, True, "test string")],
    )


def test_encoding_rejects_null_in_required_field(spark):
    with pytest.raises(PythonException, match="field z is required"):
        encode_avro_topic(
            create_df(spark, [(1, True, None)], "x int, y boolean, z string"),
            SIMPLE_SCHEMA,
            1,
        ).collect()


def test_encoding_rejects_value_with_no_matching_union_branch(spark):
    schema = AvroSchema.from_json(build_record_schema(x=["double", "int"]))
    with pytest.raises(ValueError, match="no branch"):
        encode_avro_topic(create_df(spark, [("1",)], "x string"), schema, 1)


@pytest.mark.parametrize(
    "schema",
    [
        '"int"',
        build_record_schema(),
        build_record_schema(x="null"),
        build_record_schema(x="test"),
    ],
)
def test_rejects_schemas_not_representable_as_struct(schema):
    with pytest.raises(ValueError):
        AvroSchema.from_json(schema)


def test_schema_resolution_matches_fields_by_name_with_type_promotion_and_defaults(
    spark,
):
    old_schema = build_record_schema(gone="string", count="int")
    new_schema = json.loads(build_record_schema(count="long", unit="string"))
    new_schema["fields"][1]["default"] = "kW"
    new_schema = json.dumps(new_schema)
    values = [
        write_framed_record(old_schema, 2**32 - 1, {"gone": "x", "count": 3}),
        write_framed_record(new_schema, 8, {"count": 2**40, "unit": "W"}),
        write_framed_record(new_schema, 9, {"count": 1, "unit": "W"}),
        write_framed_record(new_schema, 8, {"count": 1, "unit": "W"})[:-1],
        b"\1\0\0\0\x08\0\0",
        None,
    ]
    versions = {
        1: value_format(old_schema, "avro", 2**32 - 1),
        2: value_format(new_schema, "avro", 8),
    }
    result_df = decode_with_writer_schema(
        create_df(spark, zip(values), "value binary"), versions
    )
    assert_rows_equal(
        result_df.select("version_no", "payload.*", "reason"),
        [
            (1, 3, "kW", None),
            (2, 2**40, "W", None),
            (None, None, None, "unknown_schema"),
            (2, None, None, "malformed"),
            (None, None, None, "bad_magic"),
            (None, None, None, "tombstone"),
        ],
    )


def make_nested_schema(*extra_fields: dict) -> str:
    point = {
        "type": "record",
        "name": "point",
        "fields": [{"name": "x", "type": "int"}, *extra_fields],
    }
    return build_record_schema(
        first=point,
        rest={"type": "map", "values": {"type": "array", "items": ["null", "point"]}},
    )


def test_added_nested_fields_use_defaults(spark):
    old_schema = make_nested_schema()
    new_schema = make_nested_schema(
        {"name": "y", "type": {"type": "array", "items": "int"}, "default": [7]}
    )
    # Encodes first=point(1) and rest={"k": [null, point(2)]}, with the map and array each in a single block.
    value = bytes.fromhex("00 00000001 02 02 026b 04 00 0204 00 00")
    versions = {
        1: value_format(old_schema, "avro", 1),
        2: value_format(new_schema, "avro", 2),
    }
    messages_df = create_df(spark, [(value,), (value[:-1],)], "value binary")
    payloads = [
        row.payload
        for row in decode_with_writer_schema(messages_df, versions).collect()
    ]
    assert payloads == [((1, [7]), {"k": [None, (2, [7])]}), None]


def test_uses_jvm_codec_when_spark_avro_is_available(spark, monkeypatch):
    schema = AvroSchema.from_json(make_nested_schema())
    captured_schemas = []

    def make_stub(result):
        return (
            lambda column, schema_json, *options: captured_schemas.append(schema_json)
            or result
        )

    monkeypatch.setattr(avro, "has_avro_package", lambda: True)
    monkeypatch.setattr(
        avro,
        "from_avro",
        make_stub(F.struct(F.lit(None).cast(schema.spark_type).alias("content"))),
    )
    monkeypatch.setattr(avro, "to_avro", make_stub(F.lit(b"native")))
    decoded_df = select_payload(
        decode_avro_topic(create_df(spark, [(b"",)], "value binary"), schema)
    )
    assert_rows_equal(
        encode_avro_topic(decoded_df, schema, 1).select("value"),
        [(b"\0\0\0\0\1native",)],
    )
    parsed_schemas = [
        spark._jvm.org.apache.avro.Schema.Parser().parse(schema_json)
        for schema_json in captured_schemas
    ]
    assert [
        record_schema.getFields()[0].name() for record_schema in parsed_schemas
    ] == ["content", "first"]
