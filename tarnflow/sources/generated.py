"""Deterministic staging records generated from an Avro schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.avro import SPARK_TYPES, AvroField, AvroSchema

KEY_COUNT = 1000

# Default range of each numeric type when the schema declares none; the upper bound is exclusive.
_DEFAULT_RANGES = {
    "int": (-(2**31), 2**31 - 1),
    "long": (-(2**63), 2**63 - 1),
    "float": (0, 1),
    "double": (0, 1),
}
_MAX_STRING_LENGTH = 12


def generate_records(
    spark: SparkSession, schema: AvroSchema, num_records: int, seed: int | str
) -> DataFrame:
    """Generate ``num_records`` rows with ``record_no``, ``record_key`` and the schema's fields.

    Every value is derived from a hash of the seed, record number and field name, so the output is
    deterministic regardless of partitioning or task retries. The key is a number below 1000, cast to string.
    """
    if not schema.is_flat:
        raise ValueError(
            "records can be generated only from primitives and unions of primitives"
        )

    def seeded_hash(*salts: str) -> Column:
        return F.xxhash64(F.lit("/".join((str(seed), *salts))), "record_no")

    def generate_field(field: AvroField) -> Column:
        branch_index = F.pmod(
            seeded_hash("branch", field.name), F.lit(len(field.branches))
        )
        branch_values = [
            F.when(
                branch_index == field.branches.index(avro_type),
                field.conform(
                    _generate_primitive(
                        avro_type, field, seeded_hash("value", field.name)
                    ),
                    SPARK_TYPES[avro_type],
                ),
            )
            for avro_type in field.kinds
        ]
        return F.coalesce(*branch_values).alias(field.name)

    key = (
        F.pmod(seeded_hash("key"), F.lit(KEY_COUNT)).cast("string").alias("record_key")
    )
    return (
        spark.range(num_records)
        .toDF("record_no")
        .select("record_no", key, *map(generate_field, schema.fields))
    )


def _generate_primitive(
    avro_type: str, field: AvroField, random_bits: Column
) -> Column:
    """Generate an ``avro_type`` value within the field's range from 64 random bits."""
    if avro_type == "boolean":
        return random_bits < 0
    if avro_type in ("string", "bytes"):
        base36_hash = F.conv(F.xxhash64(random_bits).cast("string"), 10, 36)
        return F.right(
            base36_hash, F.pmod(random_bits, F.lit(_MAX_STRING_LENGTH)).cast("int") + 1
        ).cast(SPARK_TYPES[avro_type])
    default_low, default_high = _DEFAULT_RANGES[avro_type]
    if avro_type in ("int", "long"):
        low = default_low if field.low is None else int(field.low)
        high = default_high if field.high is None else int(field.high)
        return _generate_integer(random_bits, low, high).cast(avro_type)
    low = (
        field.low
        if field.low is not None
        else (default_high if field.high is None else field.high) - 1
    )
    high = field.high if field.high is not None else low + 1
    value = (
        F.shiftrightunsigned(random_bits, 11) / 2.0**53 * float(high - low) + float(low)
    ).cast(avro_type)
    return F.when(value < high, value).otherwise(F.lit(low).cast(avro_type))


def _generate_integer(random_bits: Column, low: int, high: int) -> Column:
    if high <= low:
        raise ValueError(f"the range from {low} to {high} is empty")
    if high - low < 2**63:
        return F.pmod(random_bits, F.lit(high - low)) + low
    return (
        F.pmod(
            random_bits.cast("decimal(21)"), F.lit(str(high - low)).cast("decimal(21)")
        )
        + low
    )
