"""Detect schema drift between JSON messages and their declared schema.

Spark's parsers cannot distinguish 1.0 from 1 or resolve duplicate keys, so each message is parsed in
Python. Findings are partially aggregated in each task before the shuffle.
"""

from __future__ import annotations

import json
import sys
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps parsed Python types to JSON type names. Integers are parsed as Decimal, which has no size limit.
_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    Decimal: "integer",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}
_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}
_DRIFT_FINDING_SCHEMA = (
    StructType()
    .add("field_name", "string")
    .add("json_type", "string")
    .add("is_lost", "boolean")
)


def audit_schema_drift(messages: DataFrame, schema: StructType) -> DataFrame:
    """Report message counts, first/last seen times and ``lost`` values per topic, top-level field and JSON type.

    A non-null value is lost on ingestion if its field is undeclared or any part of it does not match
    the declared type. Declared fields absent from a message are reported with the type ``missing``.
    Messages that are not a single valid JSON object are skipped.
    """
    declared_types = {field.name: field.dataType for field in schema}

    @F.arrow_udf(ArrayType(_DRIFT_FINDING_SCHEMA))
    def detect_drift_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                _detect_field_drift(payload, declared_types)
                for payload in payloads.to_pylist()
            ],
            pa.list_(to_arrow_type(_DRIFT_FINDING_SCHEMA)),
        )

    findings_df = messages.select(
        "topic", "timestamp", F.inline(detect_drift_udf("value"))
    )
    is_declared = F.col("field_name").isin(*declared_types).alias("is_declared")
    return findings_df.groupBy("topic", "field_name", "json_type", is_declared).agg(
        F.count("*").alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_if("is_lost").alias("lost"),
    )


def _detect_field_drift(
    payload: bytes | None, declared_types: dict[str, DataType]
) -> list[tuple[str | bytes, str, bool]]:
    try:
        record = json.loads(
            (payload or b"").decode(),
            parse_int=Decimal,
            parse_constant=_reject_json_constant,
        )
    except (ValueError, RecursionError):
        return []
    if not isinstance(record, dict):
        return []
    present_fields = [
        (
            name.encode(errors="replace"),
            _JSON_TYPES[type(value)],
            not _matches_type(value, declared_types.get(name)),
        )
        for name, value in record.items()
    ]
    return [
        *present_fields,
        *((name, "missing", False) for name in declared_types.keys() - record.keys()),
    ]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _matches_type(value: object, data_type: DataType | None) -> bool:
    match data_type, value:
        case (
            (_, None)
            | (StringType(), _)
            | (BooleanType(), bool())
            | (FractionalType(), Decimal() | float())
        ):
            return True
        case IntegralType(), Decimal():
            bound = 2 ** (_INTEGER_BITS[type(data_type)] - 1)
            return -bound <= value < bound
        case ArrayType(), list():
            return all(_matches_type(item, data_type.elementType) for item in value)
        case MapType(), dict():
            return all(
                _matches_type(item, data_type.valueType) for item in value.values()
            )
        case StructType(), dict():
            return all(
                _matches_type(value.get(field.name), field.dataType)
                for field in data_type
            )
    return False
