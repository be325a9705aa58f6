"""Avro record schemas and column functions for decoding and encoding Avro binary data.

A union with one non-null branch maps to a nullable column; a union with several maps to a struct of
``member0``, ``member1`` and so on. Enums map to their symbol names. Logical types are ignored, so an
annotated long stays a long.

The ``spark-avro`` package is used when available, which keeps the work in the JVM. Otherwise, Arrow
UDFs are the fallback: vectorized for flat records, and row by row (decoding only) for nested records.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import SparkContext, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.avro.functions import from_avro, to_avro
from pyspark.sql.pandas.types import to_arrow_type

from tarnflow.functions import avro_arrays, avro_nested

# Pickle by value so that executors need NumPy and Arrow, but not this package.
cloudpickle.register_pickle_by_value(avro_arrays)
cloudpickle.register_pickle_by_value(avro_nested)

# The Spark type of each Avro primitive.
SPARK_TYPES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
}

AvroType = dict | list[dict]
"""An Avro type as a dict without annotations, or a list of them for a union. Named types are inlined."""

_ELEMENT_TYPE_KEYS = {"array": "items", "map": "values"}


@dataclass(frozen=True)
class AvroField:
    """An Avro record field. The ``low`` and ``high`` bounds apply only to generated data, not real messages."""

    name: str
    declared: AvroType
    low: float | None = None
    high: float | None = None

    @property
    def branches(self) -> tuple[str, ...]:
        return tuple(branch["type"] for branch in _union_branches(self.declared))

    @property
    def kinds(self) -> tuple[str, ...]:
        """The type names of the non-null branches."""
        return tuple(branch for branch in self.branches if branch != "null")

    @property
    def spark_type(self) -> DataType:
        return _to_spark_type(self.declared)

    def conform(self, value: Column, given: DataType) -> Column:
        """Cast ``value`` to this field's type, using the union branch that matches its source type ``given``."""
        target = self.spark_type
        if given == target:
            return value
        if self.kinds == ("record",):
            return value.cast(target)
        by_type = (
            {f.dataType: value[f.name] for f in given}
            if isinstance(given, StructType)
            else {given: value}
        )
        if not isinstance(target, StructType):
            return F.coalesce(*(member.cast(target) for member in by_type.values()))
        if not set(by_type) <= {member.dataType for member in target}:
            raise ValueError(
                f"no branch of the Avro field {self.name} holds {given.simpleString()}"
            )
        members = [
            by_type.get(f.dataType, F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target
        ]
        return F.when(value.isNotNull(), F.struct(*members))


@dataclass(frozen=True)
class AvroSchema:
    record: dict
    fields: tuple[AvroField, ...]

    @classmethod
    def from_json(cls, text: str) -> AvroSchema:
        """Parse a schema, failing fast if it cannot be represented as a Spark struct."""
        raw_schema = json.loads(text)
        if not isinstance(raw_schema, dict) or raw_schema.get("type") != "record":
            raise ValueError("an Avro schema must be a record")
        record = _resolve_type(raw_schema, {})
        fields = (
            AvroField(field["name"], field["type"], *_parse_bounds(raw_field["type"]))
            for field, raw_field in zip(record["fields"], raw_schema["fields"])
        )
        return cls(record, tuple(fields))

    @property
    def spark_type(self) -> StructType:
        return _to_spark_type(self.record)

    @property
    def is_flat(self) -> bool:
        return all(set(field.kinds) <= set(SPARK_TYPES) for field in self.fields)

    @property
    def layout(self) -> list[tuple[str, tuple[str, ...], bool]]:
        return [
            (field.name, field.branches, isinstance(field.declared, list))
            for field in self.fields
        ]


def _union_branches(avro_type: object) -> list:
    return avro_type if isinstance(avro_type, list) else [avro_type]


def _non_null_branches(avro_type: AvroType) -> list[dict]:
    return [branch for branch in _union_branches(avro_type) if branch["type"] != "null"]


def _parse_bounds(given: object) -> tuple[float | None, float | None]:
    ranges = (
        branch.get("arg.properties", {}).get("range")
        for branch in _union_branches(given)
        if isinstance(branch, dict)
    )
    bounds = next(filter(None, ranges), {})
    return bounds.get("min"), bounds.get("max")


def _resolve_type(given: object, named_types: dict[str, dict]) -> AvroType:
    """Normalize an Avro type and inline references to named types.

    A type is added to ``named_types`` only once fully resolved, so recursive types are rejected as unknown.
    """

    def resolve_branch(branch: str | dict) -> dict:
        branch = branch if isinstance(branch, dict) else {"type": branch}
        kind = branch["type"]
        if kind == "null" or kind in SPARK_TYPES:
            return {"type": kind}
        if kind in _ELEMENT_TYPE_KEYS:
            return {
                "type": kind,
                _ELEMENT_TYPE_KEYS[kind]: _resolve_type(
                    branch[_ELEMENT_TYPE_KEYS[kind]], named_types
                ),
            }
        definition_key = {"record": "fields", "enum": "symbols", "fixed": "size"}.get(
            kind
        )
        if definition_key and (definition := branch.get(definition_key)):
            if kind == "record":
                definition = [
                    field | {"type": _resolve_type(field["type"], named_types)}
                    for field in definition
                ]
            name = branch["name"].rpartition(".")[2]
            named_types[name] = {"type": kind, "name": name, definition_key: definition}
            return named_types[name]
        if not definition_key and (
            named_type := named_types.get(kind.rpartition(".")[2])
        ):
            return named_type
        raise ValueError(
            f"the Avro type {branch.get('name', kind)} is unknown, empty or recursive"
        )

    resolved = (
        [resolve_branch(branch) for branch in given]
        if isinstance(given, list)
        else resolve_branch(given)
    )
    if not _non_null_branches(resolved):
        raise ValueError("an Avro type must allow more than null")
    return resolved


def _to_spark_type(avro_type: AvroType) -> DataType:
    first, *rest = branches = _non_null_branches(avro_type)
    if rest:
        return StructType(
            [
                StructField(f"member{i}", _to_spark_type(branch))
                for i, branch in enumerate(branches)
            ]
        )
    match first["type"]:
        case "record":
            return StructType(
                [
                    StructField(field["name"], _to_spark_type(field["type"]))
                    for field in first["fields"]
                ]
            )
        case "array":
            return ArrayType(_to_spark_type(first["items"]))
        case "map":
            return MapType(StringType(), _to_spark_type(first["values"]))
        case kind:
            return SPARK_TYPES[{"enum": "string", "fixed": "bytes"}.get(kind, kind)]


def schema_text(avro_type: AvroType) -> str:
    """Serialize a type to schema JSON, giving each definition the unique name that Avro's parser requires."""

    def rename_types(node: AvroType, path: str) -> AvroType:
        if isinstance(node, list):
            return [
                rename_types(branch, f"{path}_{i}") for i, branch in enumerate(node)
            ]
        changes = {
            key: rename_types(node[key], path)
            for key in _ELEMENT_TYPE_KEYS.values()
            if key in node
        }
        if "fields" in node:
            fields = enumerate(node["fields"])
            changes["fields"] = [
                {"name": f["name"], "type": rename_types(f["type"], f"{path}_{i}")}
                for i, f in fields
            ]
        return node | changes | ({"name": path} if "name" in node else {})

    return json.dumps(rename_types(avro_type, "value"))


def has_avro_package() -> bool:
    """Check whether ``spark-avro``, which ``from_avro`` and ``to_avro`` require, is on the classpath."""
    jvm_utils = getattr(SparkContext._jvm, "org.apache.spark.util.Utils")
    return jvm_utils.classIsLoadable("org.apache.spark.sql.avro.AvroDataToCatalyst")


def decode_avro(
    record: Column, schema: AvroSchema, field_names: Sequence[str] | None = None
) -> Column:
    """Decode ``record`` into a struct, or return null if it is truncated or malformed.

    Trailing bytes are ignored. ``field_names`` selects the output fields; all fields are still validated.
    """
    layout = schema.layout
    avro_type = schema.record
    is_flat = schema.is_flat
    full_schema = schema.spark_type
    field_names = list(field_names or full_schema.names)
    if has_avro_package():
        # Spark decodes a malformed record as a struct of nulls. Wrapping it in a required field gives a null struct.
        wrapper_schema = {
            "type": "record",
            "name": "holder",
            "fields": [{"name": "content", "type": avro_type}],
        }
        decoded = from_avro(
            record, schema_text(wrapper_schema), {"mode": "PERMISSIVE"}
        )["content"]

        def select_fields(struct: Column) -> Column:
            return F.when(
                struct.isNotNull(),
                F.struct(*(struct[name].alias(name) for name in field_names)),
            )

        return F.transform(F.array(decoded), select_fields)[0]

    output_schema = StructType([full_schema[name] for name in field_names])
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def decode_avro_records(messages: pa.Array) -> pa.Array:
        if is_flat:
            return avro_arrays.decode_records(messages, layout, field_names)
        return pa.array(
            [avro_nested.read_record(data, avro_type) for data in messages.to_pylist()],
            arrow_type,
        )

    return decode_avro_records(record)


def encode_avro(schema: AvroSchema, columns: StructType) -> Column:
    """Encode a DataFrame's ``columns`` as an Avro binary record, matching them to fields by name."""
    values = F.struct(
        *(
            f.conform(F.col(f.name), columns[f.name].dataType).alias(f.name)
            for f in schema.fields
        )
    )
    if has_avro_package():
        return to_avro(values, schema_text(schema.record))
    if not schema.is_flat:
        raise ValueError("writing nested Avro records needs the spark-avro package")
    layout = schema.layout

    @F.arrow_udf(BinaryType())
    def encode_avro_records(records: pa.Array) -> pa.Array:
        return avro_arrays.encode_records(records, layout)

    return encode_avro_records(values)


def evolve_record(record: Column, writer: AvroSchema, reader: AvroSchema) -> Column:
    """Convert a decoded record from the writer schema to the reader schema.

    Fields are matched by name at every nesting level, and missing fields take their default values.
    """
    return _evolve_value(record, writer.record, reader.record, reader.record["name"])


def _evolve_value(
    value: Column, writer_type: AvroType, wanted: AvroType, name: str
) -> Column:
    if _to_spark_type(writer_type) == _to_spark_type(wanted):
        return value
    match _non_null_branches(writer_type), _non_null_branches(wanted):
        case [{"fields": old_fields}], [{"fields": new_fields}]:
            old_types = {field["name"]: field["type"] for field in old_fields}

            def evolve_field(field: dict) -> Column:
                key = field["name"]
                evolved = (
                    _evolve_value(value[key], old_types[key], field["type"], key)
                    if key in old_types
                    else _default_value(field)
                )
                return evolved.alias(key)

            return F.when(value.isNotNull(), F.struct(*map(evolve_field, new_fields)))
        case [{"items": old_items}], [{"items": new_items}]:
            return F.transform(
                value, lambda item: _evolve_value(item, old_items, new_items, name)
            )
        case [{"values": old_values}], [{"values": new_values}]:
            return F.transform_values(
                value, lambda _, item: _evolve_value(item, old_values, new_values, name)
            )
    return AvroField(name, wanted).conform(value, _to_spark_type(writer_type))


def _default_value(field: dict) -> Column:
    """Return the field's default as a column. A union's default has the type of its first non-null branch."""
    default_type = _to_spark_type(_non_null_branches(field["type"])[0])
    default = field.get("default")
    if isinstance(default, (dict, list)):
        value = F.from_json(F.lit(json.dumps(default)), default_type)
    else:
        value = F.lit(default).cast(default_type)
    return AvroField(field["name"], field["type"]).conform(value, default_type)
