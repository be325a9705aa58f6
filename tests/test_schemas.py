"""Test schema evolution in nested payloads and schema drift in JSON topics."""

from __future__ import annotations

from pyspark.sql.types import StructType

from tarnflow.analytics.drift import audit_schema_drift
from tarnflow.plans.devices.flows import land_nested_payloads
from tests.awkward_data import generate_device_messages
from tests.comparing import assert_rows_equal
from tests.helpers import at, create_df


def flatten_report_channels(report: dict) -> list[tuple]:
    site = report.get("site") or {}
    labels = ";".join(
        f"{key}={value}"
        for key, value in sorted(dict(report.get("labels", [])).items())
    )
    site_fields = (site.get("site_name"), (site.get("mount") or {}).get("floor_no"))
    report_fields = (
        report["device_id"],
        report.get("battery_pct"),
        report.get("state", "UNKNOWN"),
        *site_fields,
        labels,
    )
    channels = [
        (
            index,
            channel["channel_name"],
            len(channel["samples"]),
            sum(filter(None, channel["samples"])),
        )
        for index, channel in enumerate(report.get("channels", []))
    ]
    return [(*report_fields, *channel) for channel in channels or [(None,) * 4]]


def test_nested_reports_round_trip_for_every_schema_version(spark, awkward_dir):
    reports = filter(
        None, (message["report"] for message in generate_device_messages(awkward_dir))
    )
    expected = [row for report in reports for row in flatten_report_channels(report)]
    assert_rows_equal(land_nested_payloads(spark, str(awkward_dir)), expected)


def test_drift_is_reported_by_field_and_json_type(spark):
    # All messages are synthetic; the last five are deliberately invalid.
    values = [
        b'{"n":1,"m":{"a":[1,null]},"new":null}',
        b'{"n":"x","\\u006e":9223372036854775807,"m":{"a":[1.0]},"new":[]}',
        b'{"n":9223372036854775808,"m":"{}"}',
        b'{"n":1e2,"N":true}',
        *(b'{"n":NaN}', b'{"n":1} x', b"[]", b'{"n":"\xff"}', None),
    ]
    rows = (("t", at(hour), value) for hour, value in enumerate(values))
    messages_df = create_df(
        spark, rows, "topic string, timestamp timestamp, value binary"
    )
    report_df = audit_schema_drift(
        messages_df, StructType.fromDDL("n long, m map<string, array<long>>")
    )
    assert_rows_equal(
        report_df.drop("topic"),
        [
            ("n", "integer", True, 3, at(0), at(2), 1),
            ("n", "number", True, 1, at(3), at(3), 1),
            ("m", "object", True, 2, at(0), at(1), 1),
            ("m", "string", True, 1, at(2), at(2), 1),
            ("m", "missing", True, 1, at(3), at(3), 0),
            ("new", "null", False, 1, at(0), at(0), 0),
            ("new", "array", False, 1, at(1), at(1), 1),
            ("N", "boolean", False, 1, at(3), at(3), 1),
        ],
    )
