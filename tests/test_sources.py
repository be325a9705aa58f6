from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.functions.avro import AvroSchema
from tarnflow.session import tuned
from tarnflow.sources.delimited import read_delimited, read_lines
from tarnflow.sources.generated import generate_records
from tarnflow.sources.parquet import read_parquet
from tarnflow.sources.registry import SchemaRegistry, SchemaVersion
from tarnflow.sources.topics import KafkaTopic, open_topic, read_topic, write_topic
from tarnflow.streaming.sinks import DrainTrigger, write_parquet_stream
from tests.avro_by_hand import build_record_schema
from tests.comparing import assert_rows_equal
from tests.helpers import at, create_df, send


def create_numbered_messages_df(spark, numbers):
    rows = [
        (b"hot" if number % 3 else bytes([number % 7]), bytes([number]), at(0), number)
        for number in numbers
    ]
    return create_df(
        spark, rows, "key binary, value binary, timestamp timestamp, number int"
    ).repartition(4)


def test_offsets_follow_sort_order_across_publish_calls(spark, lake):
    topic = lake.topic("numbers", partitions=3)
    send(topic, [(at(0), b"\0")], key=b"first")
    for numbers in (range(1, 60), [], range(60, 100)):
        topic.publish(create_numbered_messages_df(spark, numbers), order=["number"])
    messages = topic.read().orderBy("offset").collect()
    assert [message.value[0] for message in messages] == list(range(100))
    assert len({message.offset for message in messages}) == 100
    assert len({(message.key, message.partition) for message in messages}) == len(
        {message.key for message in messages}
    )
    assert {message.partition for message in messages} <= {0, 1, 2}


def test_publish_is_idempotent_and_distributes_null_keys_across_partitions(spark, lake):
    topic = lake.topic("numbers")
    for _ in range(2):
        topic.publish(
            create_numbered_messages_df(spark, range(60)).withColumn(
                "key", F.lit(None).cast("binary")
            ),
            write_id="w",
        )
    assert (
        topic.read().count() == 60
        and topic.read().select("partition").distinct().count() == 6
    )


def test_topic_is_written_and_streamed_by_path_and_name(spark, lake, tmp_path):
    write_topic(create_numbered_messages_df(spark, range(5)), str(tmp_path), "numbers")
    stream_df = read_topic(spark, str(tmp_path), "numbers")
    assert stream_df.columns == [
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
    ]
    write_parquet_stream(
        stream_df, lake.output("copy"), lake.checkpoint("copy"), DrainTrigger.ONCE
    ).awaitTermination()
    output_df = read_parquet(spark, lake.output("copy").path).select("topic", "value")
    assert_rows_equal(output_df, [("numbers", bytes([number])) for number in range(5)])


def test_kafka_topic_reads_from_earliest_offset_and_writes_with_acks_all(spark):
    topic = open_topic(spark, "kafka://broker.example:9092", "posts")
    broker_options = {"kafka.bootstrap.servers": "broker.example:9092"}
    assert topic.read_options == broker_options | {
        "subscribe": "posts",
        "startingOffsets": "earliest",
    }
    assert topic.write_options == broker_options | {
        "topic": "posts",
        "kafka.acks": "all",
    }


def test_kafka_publish_sends_each_key_in_order_from_one_task(spark, monkeypatch):
    sent_rows = []
    task_id_col = F.spark_partition_id().alias("task")
    monkeypatch.setattr(
        KafkaTopic,
        "_send",
        lambda _, df: sent_rows.extend(df.select("*", task_id_col).collect()),
    )
    KafkaTopic("numbers", spark, "unused").publish(
        create_numbered_messages_df(spark, range(60)), order=["number"]
    )
    hot_key_rows = [row for row in sent_rows if row.key == b"hot"]
    assert (
        len(sent_rows) == 60
        and len({row.task for row in hot_key_rows}) == 1
        and hot_key_rows == sorted(hot_key_rows)
    )


def test_registry_returns_highest_version_of_subject():
    versions = [(5, "a-value", 2), (9, "a-value", 1), (7, "b-value", 3)]
    registry = SchemaRegistry(
        SchemaVersion(*version, "avro", build_record_schema(x="int"))
        for version in versions
    )
    assert registry.latest("a").format.schema_id == 5
    with pytest.raises(LookupError, match="c-value"):
        registry.latest("c")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.txt": [
            f"line {number}" if number % 50 else "" for number in range(1, 900)
        ],
        "short.txt": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with tuned(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, str(tmp_path)).withColumn(
            "file_id", F.substring_index("file_id", "/", -1)
        )
    assert_rows_equal(
        lines,
        [
            (name, *line)
            for name, file_lines in files.items()
            for line in enumerate(file_lines, start=1)
        ],
    )


def test_read_delimited_skips_one_header_and_maps_columns_by_position(spark, tmp_path):
    (tmp_path / "file.txt").write_text('b;a\n1;2;surplus\n"3";""4""\n5\n;\n"\nb;a\n')
    df = read_delimited(spark, str(tmp_path), ["a", "b"]).select("line_no", "a", "b")
    assert_rows_equal(
        df,
        [
            (2, "1", "2"),
            (3, "3", '"4"'),
            (4, "5", None),
            (5, "", ""),
            (6, '"', None),
            (7, "b", "a"),
        ],
    )


def test_declared_string_partition_columns_skip_type_inference(spark, tmp_path):
    df = create_df(
        spark, [("00417", 1), ("2024-03-07", 2), (None, 3)], "part string, n int"
    )
    df.write.partitionBy("part").parquet(str(tmp_path / "rows"))
    assert_rows_equal(
        read_parquet(
            spark, str(tmp_path / "rows"), StructType.fromDDL("part string, n int")
        ),
        df,
    )


def make_range_type(avro_type: str, **bounds) -> dict:
    return {"type": avro_type, "arg.properties": {"range": bounds}}


GENERATOR_SCHEMA = AvroSchema.from_json(
    build_record_schema(
        die=make_range_type("int", min=1, max=7),
        positive=make_range_type("long", min=0),
        anything="long",
        volts=make_range_type("double", min=220, max=240),
        ratio="float",
        flag="boolean",
        raw="bytes",
        note=["null", "string"],
        either=["double", "int"],
    )
)


def test_generated_values_are_uniformly_distributed_within_ranges(spark):
    rows = generate_records(spark, GENERATOR_SCHEMA, 6000, seed=1).collect()
    die_counts = Counter(row.die for row in rows)
    assert set(die_counts) == {1, 2, 3, 4, 5, 6} and max(
        die_counts.values()
    ) < 1.2 * min(die_counts.values())
    assert all(
        row.positive >= 0 and 220 <= row.volts < 240 and 0 <= row.ratio < 1 and row.raw
        for row in rows
    )
    assert len({row.record_key for row in rows} & set(map(str, range(1000)))) > 990
    indicators = [
        (
            r.anything < 0,
            r.volts < 230,
            r.flag,
            r.note is None,
            r.either.member0 is None,
        )
        for r in rows
    ]
    assert all(2800 < sum(column) < 3200 for column in zip(*indicators))


def test_generated_records_depend_on_seed_but_not_parallelism(spark):
    rows = generate_records(spark, GENERATOR_SCHEMA, 50, seed=1).collect()
    with tuned(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert generate_records(spark, GENERATOR_SCHEMA, 50, seed=1).collect() == rows
    assert generate_records(spark, GENERATOR_SCHEMA, 50, seed=2).collect() != rows
