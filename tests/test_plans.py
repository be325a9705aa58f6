"""Test every catalogue run on recorded data, edge-case data with skew handling forced on, and empty input."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tarnflow.operators.skew import MIN_SPLIT_ROWS_CONF
from tarnflow.plans.catalogue import all_runs
from tarnflow.plans.statements import list_statement_names
from tarnflow.session import clone_session
from tarnflow.sources.meters import MEASURES
from tests.avro_by_hand import write_framed_record, read_record
from tests.awkward_data import REGISTRIES, write_tables
from tests.brute_force import exact_page_rank, compute_expected_join_losses
from tests.comparing import assert_rows_equal, plain, stated
from tests.helpers import run_in_parallel


@dataclass
class Results:
    folder: Path
    outcomes: dict[str, Future]

    def columns(self, run: str) -> list[str]:
        return self.outcomes[run].result()[0]

    def __getitem__(self, run: str) -> list:
        return self.outcomes[run].result()[1]

    def table(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def stated(self, name: str) -> list[dict]:
        relation = stated(self.folder, name)
        return [
            dict(zip(relation.columns, map(plain, row))) for row in relation.fetchall()
        ]

    def latest_schema(self, topic: str) -> tuple[str, int]:
        versions = [
            row
            for row in self.table("schema_versions")
            if row["subject"] == f"{topic}-value"
        ]
        return itemgetter("schema_text", "schema_id")(
            max(versions, key=itemgetter("version_no"))
        )

    def assert_as_stated(self, run: str, statement: str) -> None:
        """Assert that the run matches the reference SQL statement on the columns the statement returns."""
        expected = stated(self.folder, statement)
        columns = expected.columns
        assert_rows_equal(
            ([row[name] for name in columns] for row in self[run]), expected.fetchall()
        )


@pytest.fixture(scope="module", params=["recorded", "awkward", "empty"])
def results(request, spark, data_root, awkward_dir, tmp_path_factory) -> Results:
    data_dir = data_root / "sf0.01"
    if request.param == "awkward":
        data_dir = awkward_dir
        spark = clone_session(
            spark,
            {
                MIN_SPLIT_ROWS_CONF: "5",
                "spark.sql.session.timeZone": "America/St_Johns",
            },
        )
    if request.param == "empty":
        tables = {
            table.stem: []
            for table in awkward_dir.iterdir()
            if table.stem not in REGISTRIES
        }
        data_dir = write_tables(tmp_path_factory.mktemp("empty"), awkward_dir, tables)

    def execute_run(name: str) -> tuple:
        result_df = all_runs()[name](spark, str(data_dir))
        return result_df.columns, result_df.collect()

    return Results(data_dir, run_in_parallel(execute_run, all_runs()))


@pytest.mark.parametrize("run", sorted(set(all_runs()) & list_statement_names()))
def test_result_matches_reference_sql(results, run):
    assert results.columns(run) == stated(results.folder, run).columns
    results.assert_as_stated(run, run)


def test_routed_json_values_round_trip_all_fields(results):
    summary_columns = ["topic", "id", "subreddit", "author", "created_utc", "score"]

    def get_payload_fields(record: dict) -> list:
        return sorted(
            (k, v)
            for k, v in record.items()
            if v is not None and k not in ("topic", "feed_id", "polled_at")
        )

    assert_rows_equal(
        (
            (
                *itemgetter(*summary_columns)(row),
                get_payload_fields(json.loads(row.value_json)),
            )
            for row in results["route_forum_feed"]
        ),
        (
            (*itemgetter(*summary_columns)(record), get_payload_fields(record))
            for record in results.stated("routed_records")
        ),
    )


def _encode_message_hex(
    schema: tuple[str, int], date_text: str | None, reading: dict
) -> str:
    record = {"Date": date_text, "Time": reading["reading_time"]} | {
        name: reading[name.lower()] for name in MEASURES
    }
    return write_framed_record(*schema, record).hex().upper()


def test_published_readings_match_expected_bytes(results):
    schema = results.latest_schema("power-consumption")
    expected = (
        (None, _encode_message_hex(schema, reading["date_text"], reading))
        for reading in results.stated("file_readings")
    )
    assert_rows_equal(results["publish_readings"], expected)


def test_republished_archive_matches_expected_bytes(results):
    def format_day_month_year(iso_date: str | None) -> str | None:
        try:
            parsed = date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", iso_date)[0])
        except (TypeError, ValueError):
            return None
        return f"{parsed.day}/{parsed.month}/{parsed.year:04d}"

    schema = results.latest_schema("power-consumption")
    archive = results.table("meter_archive")
    expected = (
        (
            r["kafka_timestamp"],
            _encode_message_hex(schema, format_day_month_year(r["reading_date"]), r),
        )
        for r in archive
    )
    assert_rows_equal(results["republish_archive"], expected)


def test_transformed_topic_contains_scaled_records(results):
    results.assert_as_stated("transform_topic", "scaled_updates")
    schema = results.latest_schema("trans-table1")
    assert all(
        row.value_hex == write_framed_record(*schema, row.asDict()).hex().upper()
        for row in results["transform_topic"]
    )


def test_rekeyed_topic_partitions_by_user_and_preserves_order(results):
    results.assert_as_stated("rekey_topic", "rekeyed_events")
    rows = sorted(
        results["rekey_topic"], key=itemgetter("key_hex", "kafka_timestamp", 0, 1)
    )
    num_partitions = len(
        {message["msg_partition"] for message in results.table("table2_messages")}
    )
    assert len({(row.new_partition, row.new_offset) for row in rows}) == len(rows)
    assert all(0 <= row.new_partition < num_partitions for row in rows)
    for earlier, later in pairwise(rows):
        if earlier.key_hex == later.key_hex:
            assert (
                earlier.new_partition == later.new_partition
                and earlier.new_offset < later.new_offset
            )


def test_seeded_records_are_numbered_sequentially_and_round_trip(results):
    expected_counts = {
        name: len(results.table(f"{name}_messages")) for name in ("table1", "table2")
    } | {"test-topic": 1000}
    for topic, expected_count in expected_counts.items():
        rows = [row for row in results["seed_topics"] if row.topic == topic]
        schema, schema_id = results.latest_schema(topic)
        assert sorted(row.record_no for row in rows) == list(range(expected_count))
        for row in rows:
            value = bytes.fromhex(row.value_hex)
            record = read_record(schema, value[5:])
            assert (
                write_framed_record(schema, schema_id, record) == value
                and row.schema_id == schema_id
            )
            assert (
                0 <= int(row.key_text) < 1000
                and 1 <= record.get("user_id", 1) < 1000
                and record.get("col1", 0) >= 0
            )


def test_resent_messages_are_deduplicated(results):
    input_messages = {
        (
            m["msg_key"],
            m["msg_value"].hex().upper(),
            plain(m["msg_timestamp"]),
            m["msg_partition"],
            m["msg_offset"],
        )
        for m in results.table("meter_messages")
        if m["msg_value"] is not None
    }
    deduplicated = [tuple(map(plain, row)) for row in results["stream_drop_resends"]]
    assert set(deduplicated) <= input_messages
    assert_rows_equal(
        (row[:2] for row in deduplicated), {row[:2] for row in input_messages}
    )


def test_live_lookup_stores_latest_event_with_existing_update_or_nulls(results):
    get_event_fields = itemgetter(
        "table2_user_id", "table2_kafka_timestamp", "feature2"
    )
    assert_rows_equal(
        map(get_event_fields, results["lookup_join_live"]),
        map(get_event_fields, results.stated("lookup_join_to_table")),
    )
    updates = {
        (u["user_id"], u["kafka_timestamp"], repr(u["feature1"]))
        for u in results.stated("user_updates")
    }
    for row in results["lookup_join_live"]:
        assert (
            row[:3] == (None, None, None)
            or (row.table2_user_id, row[1], repr(row[2])) in updates
        )


def test_late_data_losses_match_watermark_advancing_once_per_interval(results):
    topics = [
        (results.table(f"{name}_messages"), results.latest_schema(name)[0])
        for name in ("table2", "table1")
    ]
    assert_rows_equal(
        results["join_streams_late_drop"],
        compute_expected_join_losses(*topics, interval=timedelta(hours=6)),
    )


def test_restarted_ingest_decodes_with_schema_version_of_each_run(results):
    schemas = {
        row["version_no"]: row["schema_text"] for row in results.table("device_schemas")
    }
    latest_by_key = {}
    sort_key = itemgetter("msg_timestamp", "msg_partition", "msg_offset")
    for message in sorted(results.table("device_arrivals"), key=sort_key):
        version = (
            1
            if message["arrived_at"] < datetime(2024, 5, 5, tzinfo=timezone.utc)
            else 2
        )
        if record := read_record(schemas[version], (message["msg_value"] or b"")[5:]):
            values = map(record.get, results.columns("upsert_new_schema_version")[3:])
            latest_by_key[record["district"], record["device_id"]] = (
                *sort_key(message),
                *values,
            )
    assert_rows_equal(results["upsert_new_schema_version"], latest_by_key.values())


def test_drift_audit_counts_every_object_for_each_declared_field(results):
    field_counts = Counter()
    for row in results["audit_schema_drift"]:
        field_counts[row.topic, row.field_name] += row.messages * row.is_declared
    object_counts = Counter(row["topic"] for row in results.stated("forum_objects"))
    assert {(topic, count) for (topic, _), count in (+field_counts).items()} == set(
        object_counts.items()
    )


def test_author_rank_matches_exact_page_rank_within_tolerance(results):
    edges = [(edge["source"], edge["target"]) for edge in results.stated("reply_edges")]
    in_degrees = Counter(target for _, target in edges)
    assert {
        row.author: row.influence for row in results["author_rank"]
    } == pytest.approx(exact_page_rank(edges), 1e-3)
    assert all(row.repliers == in_degrees[row.author] for row in results["author_rank"])


def test_author_sketches_are_exact_at_low_cardinality(results):
    expected = (
        row.values()
        for row in results.stated("exact_distinct_authors")
        if row["messages"]
    )
    assert_rows_equal(results["approx_distinct_authors"], expected)


def test_approx_quantiles_are_input_values_within_rank_tolerance(results):
    groups = defaultdict(list)
    for reading in results.table("meter_archive"):
        for measure in ("global_active_power", "voltage"):
            if reading[measure] is not None and math.isfinite(reading[measure]):
                groups[reading["reading_date"], measure].append(reading[measure])
    assert_rows_equal(
        (row[:3] for row in results["approx_power_quantiles"]),
        ((*g, len(v)) for g, v in groups.items()),
    )
    for row in results["approx_power_quantiles"]:
        values = groups[row[:2]]
        for probability, estimate in zip((0.05, 0.5, 0.95, 0.99), row[3:]):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.005) * len(values) - 1
            )


def test_every_held_out_reading_gets_a_finite_forecast(results):
    results.assert_as_stated("forecast_load", "held_out_readings")
    assert all(math.isfinite(row.forecast_kw) for row in results["forecast_load"])


def test_load_state_clusters_cover_all_valid_readings(results):
    get_measures = itemgetter(*results.columns("cluster_load_states")[1:5])
    valid_count = sum(
        all(v is not None and math.isfinite(v) for v in get_measures(r))
        for r in results.table("meter_archive")
    )
    states = sorted(
        results["cluster_load_states"],
        key=itemgetter("global_active_power", "state_no"),
    )
    assert [state.state_no for state in states] == list(
        range(1, 7 if valid_count else 1)
    )
    assert sum(state.readings for state in states) == valid_count
    assert all(
        state.readings > 0 and state.total_readings == valid_count for state in states
    )


def test_every_new_post_gets_a_flair_seen_in_training(results):
    posts = [
        p
        for p in results.stated("forum_rows")
        if p["topic"] == "posts" and p["created_utc"] is not None
    ]
    new_posts = [post for post in posts if post["created_utc"] >= 1712534400]
    training_labels = {
        post["link_flair_text"] for post in posts if post["created_utc"] < 1712534400
    } - {None}
    predictions = results["predict_post_flair"]
    assert_rows_equal(
        (row[:3] for row in predictions),
        map(itemgetter("subreddit", "id", "link_flair_text"), new_posts),
    )
    assert {row.predicted_flair for row in predictions} <= training_labels
