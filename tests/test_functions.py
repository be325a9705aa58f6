from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from tarnflow.functions import dates, frames, keys, numbers
from tarnflow.operators.codec import decode_json_topic
from tests.helpers import create_df


def check(spark, column_fn, input_type: str, expected: dict) -> None:
    input_df = create_df(spark, zip(expected), f"given {input_type}")
    assert (
        dict(input_df.select("given", column_fn(F.col("given"))).collect()) == expected
    )


def test_day_month_year_normalizes_to_iso_date_or_null(spark):
    valid = {
        "7/3/2024": "2024-03-07",
        "07/03/2024": "2024-03-07",
        "29/2/2024": "2024-02-29",
        "1/1/0987": "0987-01-01",
    }
    invalid = [
        "29/2/2023",
        "1/13/2024",
        "1/1/24",
        "1/1/0000",
        "001/1/2024",
        "1/1/2024/1",
        " 1/1/2024",
        "1/1/2024\n",
        None,
    ]
    check(spark, dates.normalize_date, "string", valid | dict.fromkeys(invalid))


def test_iso_date_and_time_parsing_is_strict(spark):
    invalid_dates = ["2024-3-7", "2024-02-30", "2024-03-07 10:00", "2024", None]
    check(
        spark,
        dates.parse_iso_date,
        "string",
        {"2024-03-07": date(2024, 3, 7)} | dict.fromkeys(invalid_dates),
    )
    invalid_times = ["24:00:00", "7:00:00", "12:60:00", "12:00", "", None]
    check(
        spark,
        dates.second_of_day,
        "string",
        {"00:00:00": 0, "23:59:59": 86399} | dict.fromkeys(invalid_times),
    )


def test_utc_day_returns_null_for_out_of_range_epoch_seconds(spark):
    expected_dates = {
        -1: date(1969, 12, 31),
        86399: date(1970, 1, 1),
        253402300799: date(9999, 12, 31),
    }
    check(
        spark,
        dates.utc_day,
        "long",
        expected_dates | dict.fromkeys([253402300800, -(2**63), None]),
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1.50": 1.5, " +2.5E-1  ": 0.25, ".5": 0.5, "5.": 5.0, "-0": 0.0}
    invalid = [
        "",
        ".",
        "?",
        "1,5",
        "1d",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "1 2",
        "\t1",
        "1\n",
        "٣",
        None,
    ]
    check(spark, numbers.parse_number, "string", valid | dict.fromkeys(invalid))


def test_strip_frame_skips_validation_but_schema_id_requires_valid_header(spark):
    values = [b"\0\xff\xff\xff\xfeab", b"\1\0\0\0\2ab", b"\0\0\0\0", None]
    check(
        spark,
        frames.strip_frame,
        "binary",
        dict(zip(values, [b"ab", b"ab", b"", None])),
    )
    check(
        spark,
        frames.frame_schema_id,
        "binary",
        dict(zip(values, [2**32 - 2, None, None, None])),
    )
    check(
        spark,
        frames.frame_fault,
        "binary",
        dict(zip(values, [None, "bad_magic", "short", "tombstone"])),
    )


@pytest.mark.parametrize(("kind", "width"), [(IntegerType(), 4), (LongType(), 8)])
def test_integer_keys_are_big_endian(spark, kind, width):
    expected = {
        number: number.to_bytes(width, "big", signed=True)
        for number in (0, 258, -1, -(2**31), 2**31 - 1)
    }
    check(
        spark,
        lambda key: keys.serialize_key(key, kind),
        kind.simpleString(),
        expected | {None: None},
    )


def test_record_key_requires_fields_but_partition_path_does_not(spark):
    with pytest.raises(ValueError):
        keys.record_key([])
    check(spark, lambda _: keys.partition_path([]), "string", {"anything": ""})


def test_partition_value_encoding_round_trips_and_avoids_null_sentinels(spark):
    texts = [
        "",
        "plain",
        "__empty__",
        "__empty____empty__",
        "a__empty__",
        keys.DEFAULT_PARTITION,
    ]
    check(
        spark,
        lambda t: keys.decode_partition_value(keys.encode_partition_value(t)),
        "string",
        {t: t for t in [*texts, None]},
    )
    expected_is_sentinel = dict.fromkeys(texts, False)
    check(
        spark,
        lambda text: keys.encode_partition_value(text).isin("", keys.DEFAULT_PARTITION),
        "string",
        expected_is_sentinel,
    )


def test_json_decoding_requires_single_object_and_nulls_only_invalid_fields(spark):
    # Synthetic malformed messages.
    malformed = [
        b"",
        b"[]",
        b"null",
        b"7",
        b'{"n":1',
        b'{"n":1}x',
        b'{"n":1},{},{}]',
        b'{"n":NaN}',
        b'{"s":"\xff"}',
    ]
    malformed += [
        b'{"s":"c"},null,null] junk',
        b'{"s":"c"},{"end":true}]',
        b'{"s":"c"}]',
        b'{"s":["c"',
    ]
    expected = dict.fromkeys([*malformed, None]) | {
        b'{"m":"{}","n":1}': (1, None, None),
        b'{"m": " \\u007b\\"a\\":[]}"}': (None, None, None),
        b'{"m":{},"s":"{}"}': (None, {}, "{}"),
        b" {} \n": (None, None, None),
        b'{"s":"\\u00e9","extra":[1],"n":2}': (2, None, "é"),
        b'{"n":1.5,"s":{"a":1}}': (None, None, '{"a":1}'),
        b'{"m":{"a":[{"k":1}]},"n":"2"}': (None, {"a": [{"k": 1}]}, None),
        b'{"m":{"a":[{"k":"x"},{"n":7}]},"s":"kept"}': (None, None, "kept"),
        b'{"N":1,"m":""}': (None, None, None),
    }
    schema = StructType.fromDDL(
        "n long, m map<string, array<map<string, int>>>, s string"
    )
    assert (
        dict(
            decode_json_topic(
                create_df(spark, zip(expected), "value binary"), schema
            ).collect()
        )
        == expected
    )
