"""Message keys, record keys and partition paths."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    NullType,
    StringType,
)

# Placeholders for null and empty values in record keys and Hive-style partition paths.
NULL_TEXT = "__null__"
EMPTY_TEXT = "__empty__"
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_NEEDS_SUFFIX_PATTERN = rf"\A({DEFAULT_PARTITION})?({EMPTY_TEXT})*\z"


def serialize_key(key: Column, data_type: DataType) -> Column:
    """Serialize a message key as Kafka's serializers do: strings as UTF-8, integers as big-endian bytes."""
    if isinstance(data_type, IntegerType):
        return F.unhex(F.lpad(F.hex(F.pmod(key, F.lit(2**32))), 8, "0"))
    if isinstance(data_type, LongType):
        return F.unhex(F.lpad(F.hex(key), 16, "0"))
    if isinstance(data_type, (StringType, BinaryType, NullType)):
        return key.cast("binary")
    raise ValueError(f"a message key cannot be of type {data_type.simpleString()}")


def any_not_null(columns: Sequence[Column]) -> Column:
    """Check whether at least one of ``columns`` is not null."""
    return reduce(or_, (column.isNotNull() for column in columns))


def record_key(fields: Sequence[str]) -> Column:
    """Build a record key of the form ``f1:v1,f2:v2``, or return null if every field is null or empty."""
    if not fields:
        raise ValueError("a record key needs at least one field")

    def format_field(name: str) -> Column:
        placeholder = F.when(F.col(name).isNull(), NULL_TEXT).otherwise(EMPTY_TEXT)
        return F.concat(
            F.lit(f"{name}:"), F.coalesce(_null_if_empty(name), placeholder)
        )

    has_value = any_not_null([_null_if_empty(name) for name in fields])
    return F.when(has_value, F.concat_ws(",", *map(format_field, fields)))


def partition_path(fields: Sequence[str]) -> Column:
    """Build an unescaped ``p1=v1/p2=v2`` partition path, which is empty if there are no partition fields."""
    segments = [
        F.concat(
            F.lit(f"{name}="),
            F.coalesce(_null_if_empty(name), F.lit(DEFAULT_PARTITION)),
        )
        for name in fields
    ]
    return F.concat_ws("/", *segments)


def encode_partition_value(value: Column) -> Column:
    """Escape partition values that Spark would read back as null, such as the empty string.

    These values get the suffix ``__empty__``, as do values that already look escaped, which keeps
    the encoding reversible. All other values are unchanged.
    """
    return F.when(
        value.rlike(_NEEDS_SUFFIX_PATTERN), F.concat(value, F.lit(EMPTY_TEXT))
    ).otherwise(value)


def decode_partition_value(value: Column) -> Column:
    """Reverse the escaping applied by ``encode_partition_value``."""
    has_suffix = value.endswith(EMPTY_TEXT) & value.rlike(_NEEDS_SUFFIX_PATTERN)
    return F.when(
        has_suffix, F.left(value, F.length(value) - len(EMPTY_TEXT))
    ).otherwise(value)


def decode_partition_value_sql(column: str) -> str:
    """Return the SQL equivalent of ``decode_partition_value`` for a quoted column, for use in views."""
    has_suffix = f"endswith({column}, '{EMPTY_TEXT}') AND {column} RLIKE r'{_NEEDS_SUFFIX_PATTERN}'"
    return f"if({has_suffix}, left({column}, length({column}) - {len(EMPTY_TEXT)}), {column})"


def _null_if_empty(name: str) -> Column:
    return F.nullif(F.col(name).cast("string"), F.lit(""))
