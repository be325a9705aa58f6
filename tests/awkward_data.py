"""Generators for a small dataset of edge cases: ties, nulls, hot keys, cycles and malformed records.

All of the data, including the corrupted messages and lines, is synthetic.
"""

from __future__ import annotations

import json
import math
import random
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.avro_by_hand import write_framed_record

REGISTRIES = ("schema_versions", "device_schemas")
START = datetime(2024, 3, 9, 22, tzinfo=timezone.utc)
# Kafka represents a missing timestamp as -1 ms from the Unix epoch.
NO_TIMESTAMP = datetime.fromtimestamp(-0.001, timezone.utc)
SUBREDDITS = ["ZorvaCoin"] * 5 + [
    "zorvacoin",
    "vlb",
    "00417",
    "a/b=c:d%",
    "it's ${x}\\",
    "",
    "__empty__",
    None,
]
AUTHORS = [
    "ann",
    "Ann",
    "bo",
    "cy",
    "di",
    "ed",
    "flo",
    "gus",
    "émile",
    "",
    "[deleted]",
    None,
]
BODIES = [
    "alpha beta",
    "Alpha  GAMMA x1y",
    "béta Über 日本語",
    "[deleted]",
    "alpha beta ",
    "",
    "no",
    "😀 ab_cd",
    None,
]
MEASUREMENTS = [
    0.0,
    0.0,
    0.25,
    0.5,
    1.5,
    1.5,
    3.0,
    17.0,
    -2.0,
    1e-310,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
DATES = ["9/3/2024"] * 4 + [
    "09/03/2024",
    "29/2/2024",
    "29/2/2023",
    "31/4/2024",
    "1/1/24",
    "9/3/2024\n",
    "",
    None,
]
TIMES = [
    "00:00:00",
    "07:30:15",
    "07:45:00",
    "23:59:59",
    "24:00:00",
    "7:30:15",
    "12:61:00",
    "",
    None,
]
MALFORMED_JSON = [
    None,
    b"",
    b"[]",
    b"null",
    b"{}",
    b'"text"',
    b"<html>made up</html>",
    b'{"id":"c1"',
    b'{"id":"c1"} tail',
    b'{"id":"c1"}{"id":"c2"}',
    b'{"id":"c1"},{"id":"c2"}',
    b'[{"id":"c1"}]',
    b"{'id':'c1'}",
    b'{"id":"c\xff"}',
    b'{"ID":"c1","subreddit":"vlb","author":"zed"}',
]
PREVIEWS = [
    None,
    {},
    {"images": []},
    {
        "images": [
            {"source": {"url": "u", "width": 640, "clip": None}, "variants": None},
            None,
            {"thumb": {"h": "1"}},
        ]
    },
    {"images": [{"source": {"url": "u"}}], "enabled": False},
    {"images": [{"id": "inner", "source": {"url": "u"}}, {"score": 5}]},
    {"images": [[{"id": "inner"}]]},
    [1, 2],
    "",
]


def write_edge_case_data(output_dir: Path, like: Path, seed: int = 1) -> Path:
    """Generate and write all tables, reusing the schemas and schema registry of the data directory ``like``."""
    draw = random.Random(seed)
    registry = pq.read_table(like / "schema_versions.parquet").to_pylist()
    tables = {
        "post_messages": _topic(draw, _generate_json_payloads(draw, _random_post, 90)),
        "comment_messages": _topic(
            draw, _generate_json_payloads(draw, _random_comment, 260)
        ),
        "table1_messages": _topic(
            draw,
            _generate_avro_payloads(
                draw, registry, "table1", _user_record_factory(1, 10)
            ),
        ),
        "table2_messages": _topic(
            draw,
            _generate_avro_payloads(
                draw, registry, "table2", _user_record_factory(2, 20)
            ),
        ),
        "joined_messages": _topic(
            draw,
            _generate_avro_payloads(
                draw, registry, "joined-tables", _random_joined_record
            ),
        ),
        "meter_messages": _topic(
            draw,
            _generate_avro_payloads(
                draw, registry, "power-consumption", _random_meter_record
            ),
        ),
        "forum_feed": [
            _random_feed_row(draw, feed_id) for feed_id in draw.sample(range(500), 80)
        ],
        "stored_posts": _shuffle_with_duplicates(
            draw, [_random_stored_post(draw) for _ in range(70)]
        ),
        "post_batches": [
            _random_queued_write(draw, write_id)
            for write_id in draw.sample(range(500), 120)
        ],
        "meter_csv_lines": [
            line
            for file_id in (3, 1, 2**40)
            for line in _generate_meter_file_rows(draw, file_id)
        ],
        "meter_archive": _shuffle_with_duplicates(
            draw, [_random_archive_row(draw) for _ in range(200)]
        ),
        "device_arrivals": generate_device_messages(like, seed),
    }
    return write_tables(output_dir, like, tables)


def write_tables(output_dir: Path, like: Path, tables: dict[str, list[dict]]) -> Path:
    for registry in REGISTRIES:
        shutil.copyfile(
            like / f"{registry}.parquet", output_dir / f"{registry}.parquet"
        )
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(like / f"{name}.parquet")),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def generate_device_messages(like: Path, seed: int = 1) -> list[dict]:
    """Generate device messages across all schema versions. Correctly framed ones include their source ``report``."""
    draw, reports_by_payload = random.Random(seed), {}
    versions = sorted(
        pq.read_table(like / "device_schemas.parquet").to_pylist(),
        key=lambda v: v["version_no"],
    )
    for _ in range(120):
        version, report = draw.choice([*versions, versions[-1]]), _random_device_report(
            draw
        )
        record = {
            field["name"]: report[field["name"]]
            for field in json.loads(version["schema_text"])["fields"]
        }
        reports_by_payload[
            write_framed_record(version["schema_text"], version["schema_id"], record)
            + draw.choice([b"", b"tail"])
        ] = record
    payload = write_framed_record(
        versions[-1]["schema_text"],
        versions[-1]["schema_id"],
        _random_device_report(draw),
    )
    malformed_payloads = [
        None,
        b"",
        payload[:5],
        payload[:-1],
        b"\7" + payload[1:],
        b"\0\xff\xff\xff\xff" + payload[5:],
    ]
    arrival_times = [
        datetime(2024, 5, 5, tzinfo=timezone.utc) + timedelta(microseconds=shift)
        for shift in (-1, -1, 0, 1)
    ]
    return [
        message
        | {
            "arrived_at": draw.choice(arrival_times),
            "report": reports_by_payload.get(message["msg_value"]),
        }
        for message in _topic(draw, [*reports_by_payload, *malformed_payloads])
    ]


def _random_device_report(draw: random.Random) -> dict:
    def random_channel() -> dict:
        samples = draw.choices([None, -3, 2**31 - 1], k=draw.choice([0, 1, 5]))
        return {"channel_name": draw.choice(["main", ""]), "samples": samples}

    mount = draw.choice([None, {"floor_no": -1, "indoors": True}])
    return {
        "device_id": draw.choice([1, 1, 2, 2**40, draw.randrange(20)]),
        "district": draw.choice(["007", "Hurn/East", "hurn/east", "", None]),
        "firmware": draw.choice(["1.0", ""]),
        "total_wh": draw.choice([5, None]),
        "battery_pct": draw.choice([0.5, 99.0, None]),
        "state": draw.choice(["OK", "FAULT"]),
        "site": draw.choice([None, {"site_name": "émile's", "mount": mount}]),
        "channels": [random_channel() for _ in range(draw.randrange(4))],
        "labels": [
            (draw.choice(["a", "a!", "B", "é"]), draw.choice(["", "x", "😀"]))
            for _ in range(draw.randrange(5))
        ],
    }


def _random_timestamp(draw: random.Random) -> datetime:
    """Return a timestamp on or very near a half-hour boundary, so that ties and boundary values are common."""
    return START + timedelta(
        minutes=30 * draw.randrange(24),
        microseconds=draw.choice([0, 0, 0, 0, 1, -1, 1000]),
    )


def _shuffle_with_duplicates(draw: random.Random, rows: list) -> list:
    rows_with_duplicates = [*rows, *draw.sample(rows, len(rows) // 10), *[rows[0]] * 25]
    return draw.sample(rows_with_duplicates, len(rows_with_duplicates))


def _topic(draw: random.Random, payloads: list[bytes | None]) -> list[dict]:
    payloads = _shuffle_with_duplicates(draw, payloads)
    return [
        {
            "msg_offset": offset + 2**33 * (offset % 2),
            "msg_partition": draw.choice([0, 0, 0, 1, 7]),
            "msg_timestamp": (
                NO_TIMESTAMP if draw.random() < 0.03 else _random_timestamp(draw)
            ),
            "msg_key": draw.choice([None, None, b"", b"7", b"\xff"]),
            "msg_value": payload,
        }
        for offset, payload in zip(draw.sample(range(2000), len(payloads)), payloads)
    ]


def _generate_json_payloads(
    draw: random.Random, make_record, count: int
) -> list[bytes | None]:
    def serialize(record: dict) -> bytes:
        fields = [
            field
            for field in draw.sample(list(record.items()), len(record))
            if draw.random() > 0.04
        ]
        return json.dumps(
            dict(fields),
            ensure_ascii=draw.random() < 0.5,
            indent=draw.choice([None, 1]),
        ).encode()

    return [*(serialize(make_record(draw)) for _ in range(count)), *MALFORMED_JSON]


def _random_forum_fields(draw: random.Random) -> dict:
    created_utc = 1712534400 + 43200 * draw.randrange(-20, 6)
    return {
        "subreddit": draw.choice(SUBREDDITS),
        "author": draw.choice(AUTHORS),
        "created_utc": draw.choice(
            [created_utc] * 12
            + [created_utc - 1, created_utc + 0.5, -5, 10**15, "1", None]
        ),
        "score": draw.choice(
            [0, 1, 1, 5, -3, 2**40, 10**20, "hidden", {"up": [1]}, None]
        ),
        "saved": draw.choice([True, False, "true", 1]),
        "unknown": {"id": "nested"},
    }


def _random_post(draw: random.Random) -> dict:
    return _random_forum_fields(draw) | {
        "id": draw.choice([f"p{draw.randrange(30)}"] * 12 + ["", 7, None]),
        "title": draw.choice(BODIES),
        "link_flair_text": draw.choice(["News", "Question", None]),
        "num_comments": draw.choice([0, 3, None]),
        "removed": draw.choice([True, False, False, False, None]),
        "spam": draw.choice([True, *[False] * 6, None]),
        "preview": draw.choice(PREVIEWS),
    }


def _random_comment(draw: random.Random) -> dict:
    comment_no = draw.randrange(90)
    link_id = draw.choice(
        ["t3_p1", f"t3_p{draw.randrange(35)}"] * 2 + ["t3_", "p1", None]
    )
    # Comments 0 to 2 form a cycle and comment 3 is its own parent.
    cyclic_parent_ids = {0: "t1_c1", 1: "t1_c2", 2: "t1_c0", 3: "t1_c3"}
    parent_ids = (
        [f"t1_c{comment_no - 1}"] * 8
        + [f"t1_c{draw.randrange(95)}"] * 3
        + [link_id, link_id, "c1"]
    )
    return _random_forum_fields(draw) | {
        "id": f"c{comment_no}",
        "link_id": link_id,
        "parent_id": cyclic_parent_ids.get(comment_no) or draw.choice(parent_ids),
        "body": draw.choice(BODIES),
        "controversiality": draw.choice([0, 1, None]),
        "replies": draw.choice([None, "", {"kind": "more"}, [{"id": "inner"}]]),
    }


def _generate_avro_payloads(
    draw: random.Random, registry: list[dict], topic: str, make_record
) -> list[bytes | None]:
    versions = sorted(
        (v for v in registry if v["subject"] == f"{topic}-value"),
        key=lambda v: v["version_no"],
    )

    def make_payload() -> bytes:
        version = draw.choice([*versions, *[versions[-1]] * 8])
        return write_framed_record(
            version["schema_text"],
            version["schema_id"],
            make_record(draw, version["version_no"]),
        )

    wrong_subject_header = next(
        v["schema_id"] for v in registry if v not in versions
    ).to_bytes(5, "big")
    malformed_payloads = [
        None,
        b"",
        b"\0\0",
        make_payload()[:5],
        make_payload()[:-1],
        make_payload() + b"tail",
        b"\7" + make_payload()[1:],
        b"\0" + b"\xff" * 30,
    ]
    return [
        *(make_payload() for _ in range(150)),
        *malformed_payloads,
        wrong_subject_header + make_payload()[5:],
        b"\0\xff\xff\xff\xff" + make_payload()[5:],
    ]


def _user_record_factory(hot_user_id: int, unmatched_user_id: int):
    def make_record(draw: random.Random, version_no: int) -> dict:
        feature = draw.choice(MEASUREMENTS[:-1])
        user_ids = [hot_user_id] * 6 + [
            1,
            2,
            3,
            3,
            3,
            0,
            -5,
            2**31 - 1,
            unmatched_user_id,
            draw.randrange(30, 45),
        ]
        timestamps = [1_600_000_000_000 + draw.randrange(8)] * 8 + [0, -1, 2**61]
        features = {"feature1": feature, "feature2": feature}
        return {
            "event_timestamp": draw.choice(timestamps),
            "user_id": draw.choice(user_ids),
            **features,
        }

    return make_record


def _random_joined_record(draw: random.Random, version_no: int) -> dict:
    features = {
        "feature1": draw.choice([1.0, None]),
        "feature2": draw.choice(MEASUREMENTS),
    }
    return _user_record_factory(1, 10)(draw, version_no) | features


def _random_meter_record(draw: random.Random, version_no: int) -> dict:
    columns = [
        "Global_active_power",
        "Global_reactive_power",
        "Voltage",
        *(f"Sub_metering_{n}" for n in (1, 2, 3)),
    ]
    intensity = draw.choice([4, -(2**31), None] + ([4.5] if version_no > 1 else []))
    datetime_fields = {
        "Date": draw.choice(DATES),
        "Time": draw.choice([*TIMES, "é" * 100]),
    }
    return (
        {name: draw.choice(MEASUREMENTS) for name in columns}
        | datetime_fields
        | {"Global_intensity": intensity}
    )


def _random_stored_post(draw: random.Random) -> dict:
    return {
        "id": draw.choice([f"p{draw.randrange(12)}"] * 10 + [""]),
        "subreddit": draw.choice(SUBREDDITS),
        "kafka_timestamp": draw.choice([START, START, _random_timestamp(draw), None]),
        "author": draw.choice(AUTHORS),
        "title": draw.choice(BODIES),
        "score": draw.choice([1, 2, None]),
    }


def _random_queued_write(draw: random.Random, write_id: int) -> dict:
    operations = (
        ["upsert", "delete"] * 12
        + ["insert", "bulk_insert"] * 4
        + ["insert_overwrite", "Upsert"]
    )
    operation = "delete_partition" if write_id % 25 == 0 else draw.choice(operations)
    key_override = (
        {"id": None} if operation == "delete_partition" or draw.random() < 0.1 else {}
    )
    write_metadata = {
        "write_id": write_id,
        "batch_no": draw.choice([-1, 10]),
        "write_op": operation,
    }
    return _random_stored_post(draw) | key_override | write_metadata


def _random_feed_row(draw: random.Random, feed_id: int) -> dict:
    def make_record() -> dict | None:
        fields = {
            "id": draw.choice(["a", "b", "c", None]),
            "score": draw.choice([1, 10, 100, None]),
        }
        fields |= {"subreddit": draw.choice(SUBREDDITS), "author": draw.choice(AUTHORS)}
        return draw.choice([fields] * 8 + [None])

    kind = draw.choice(["post", "comment"] * 5 + ["Post", None])
    polled_at = START + timedelta(hours=draw.randrange(2))
    return {
        "feed_id": feed_id,
        "polled_at": polled_at,
        "kind": kind,
        "post_data": make_record(),
        "comment_data": make_record(),
    }


def _generate_meter_file_rows(draw: random.Random, file_id: int) -> list[dict]:
    valid_values = ["1.50", "1.5", "0", " 2.25 ", "+1.0E+00", '"3."', ".5", "-0.25"]
    invalid_values = [
        "?",
        "",
        "1,5",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1 kW",
        "\t1",
        '""1""',
        '"',
        "1e",
        ".",
    ]
    timestamp = datetime(2024, 2, 29, 23, 10)
    lines = ["1/3/2024;00:00:00;9;9;9;9;9;9;9"]
    for _ in range(0 if file_id == 1 else 120):
        timestamp += timedelta(seconds=draw.choice([60] * 14 + [0, 30, 61, 120, 300]))
        date = draw.choice(
            [f"{timestamp.day}/{timestamp.month}/2024"] * 30
            + [f'"{timestamp:%d/%m/%Y}"', "30/2/2024", ""]
        )
        fields = [
            date,
            f"{timestamp:%H:%M:%S}",
            *(
                draw.choice(invalid_values if draw.random() < 0.02 else valid_values)
                for _ in range(8)
            ),
        ]
        lines.append(";".join(fields[: draw.choice([9] * 40 + [10, 10, 8, 0])]))
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]
    return draw.sample(rows, len(rows))


def _random_archive_row(draw: random.Random) -> dict:
    columns = [
        "global_active_power",
        "global_reactive_power",
        "voltage",
        "global_intensity",
    ]
    dates = ["2024-03-09"] * 5 + [
        "2024-03-10",
        "2024-02-29",
        "2023-02-29",
        "2024-3-9",
        "0987-01-02",
        "soon",
        "",
        None,
    ]
    return {
        "kafka_timestamp": _random_timestamp(draw),
        "reading_date": draw.choice(dates),
        "reading_time": draw.choice(TIMES),
        **{
            name: draw.choice(MEASUREMENTS)
            for name in (*columns, *(f"sub_metering_{n}" for n in (1, 2, 3)))
        },
    }
