"""Jobs that maintain one joined row per key in a table, without materializing every matching pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.jobs.ingest import ingest_channel
from tarnflow.jobs.joins import JoinInputs
from tarnflow.lake import Lake
from tarnflow.operators.codec import MESSAGE_ORDER_COLUMNS
from tarnflow.operators.joins import join_stream_asof, join_stream_static
from tarnflow.operators.keyed import (
    TableSpec,
    parse_column_names,
    latest_by_key,
    get_matching_stored_rows,
)
from tarnflow.operators.transforms import union_all
from tarnflow.storage import cached, snapshot
from tarnflow.streaming.running import Job
from tarnflow.streaming.sinks import DrainTrigger, MicroBatch, Trigger
from tarnflow.streaming.state import BatchLog


def ordered_join_to_table(
    lake: Lake,
    inputs: JoinInputs,
    table: str,
    database: str | None = None,
    trigger: Trigger = 30,
) -> Job:
    """Maintain an as-of join of each key's latest event with the latest update at or before it.

    This is equivalent to upserting all pairs of the ordered join. Both inputs may arrive arbitrarily
    late: a late update corrects the stored row, and because updates never expire, a late event joins
    the update in effect at its timestamp. No decodable message is dropped.
    """
    job = Job(lake, table, trigger)
    keys = [inputs.key]
    event_template, update_template = inputs.shapes()
    update_log = BatchLog(job.state / "updates", update_template.schema)
    schema = inputs.project(
        join_stream_static(event_template, update_template, keys)
    ).schema
    spec = _result_spec(inputs, inputs.event_name, inputs.update_name)
    target = lake.buffered_table(table, spec, database).create(schema)

    def upsert_batch(batch: MicroBatch, events: DataFrame, updates: DataFrame) -> None:
        update_log.add(updates.drop("kafka_key"), batch.number)
        candidates = events.drop("kafka_key")
        update_history = update_log.through(batch.number)
        if batch.number:
            stored_events = (
                target.read()
                .select(*schema.names[len(update_template.columns) :])
                .toDF(*event_template.columns)
            )
            candidates = candidates.unionByName(
                stored_events.join(updates.select(*keys).distinct(), keys, "left_semi")
            )
            affected_keys = events.select(*keys).union(updates.select(*keys)).distinct()
            update_history = update_history.join(affected_keys, keys, "left_semi")
        joined = join_stream_asof(
            latest_by_key(candidates, keys, MESSAGE_ORDER_COLUMNS),
            update_history,
            keys,
            MESSAGE_ORDER_COLUMNS,
        )
        with cached(inputs.project(joined)) as rows:
            target.upsert(rows, batch.write_id)

    return job.consume(list(map(job.judged, inputs.channels)), upsert_batch, target)


def lookup_join_to_table(
    lake: Lake,
    inputs: JoinInputs,
    lookup: str,
    table: str,
    database: str | None = None,
    trigger: Trigger = 30,
) -> Job:
    """Run two queries: one upserts each key's latest update into ``lookup``, the other joins events to it.

    Each micro-batch of events reads the lookup table at processing time: empty before its first
    write, and possibly newer than the event. The job ends when either query stops. With a
    ``DrainTrigger``, the lookup query finishes before any events are processed.
    """
    job = Job(lake, table, trigger)
    keys = [inputs.key]

    def join_with_lookup(events: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return inputs.project(
            join_stream_static(
                events.drop("kafka_key"), lookup_df.drop("kafka_key"), keys
            )
        )

    def upsert_batch(batch: MicroBatch, events: DataFrame) -> None:
        # Only the latest event per key can be stored, so deduplicate before the lookup.
        with lookup_table.lock:
            joined_snapshot = snapshot(
                join_with_lookup(
                    latest_by_key(events, keys, MESSAGE_ORDER_COLUMNS),
                    lookup_table.read(),
                )
            )
        target.upsert(joined_snapshot.rows, batch.write_id)
        joined_snapshot.folder.discard()

    lookup_table = lake.buffered_table(
        lookup, TableSpec(keys, MESSAGE_ORDER_COLUMNS), database
    )
    target = lake.buffered_table(
        table, _result_spec(inputs, inputs.event_name), database
    )
    target.create(join_with_lookup(*inputs.shapes()).schema)
    lookup_job = ingest_channel(lake, inputs.updates, lookup_table, trigger)
    if isinstance(trigger, DrainTrigger):
        lookup_job.wait()
    return job.consume([job.judged(inputs.events)], upsert_batch, target).include(
        lookup_job
    )


def full_join_to_table(
    lake: Lake,
    inputs: JoinInputs,
    table: str,
    order_by: str = "event_timestamp",
    trigger: Trigger = 30,
) -> Job:
    """Maintain one row per key seen in either topic, with each topic's latest record by ``order_by``.

    This is equivalent to upserting an unbounded full outer join. Each side's latest record is
    selected independently, so no state is needed beyond the table. Columns shared by both topics
    get the suffix 1 for updates and 2 for events.
    """
    job = Job(lake, table, trigger)

    def prepare_sides(events: DataFrame, updates: DataFrame) -> list[DataFrame]:
        shared_columns = set(events.columns) & set(updates.columns) - {inputs.key}
        return [
            side.select(
                *parse_column_names(
                    [inputs.key, order_by, *MESSAGE_ORDER_COLUMNS, *side.columns]
                )
            )
            .drop("kafka_key")
            .withColumnsRenamed({name: f"{name}{suffix}" for name in shared_columns})
            for suffix, side in ((1, updates), (2, events))
        ]

    def upsert_batch(batch: MicroBatch, events: DataFrame, updates: DataFrame) -> None:
        incoming = union_all(prepare_sides(events, updates))
        # A replayed batch may read back its own rows, which is safe because max is idempotent.
        rows = (
            incoming.unionByName(
                get_matching_stored_rows(target.read(), incoming, spec)
            )
            if batch.number
            else incoming
        )
        latest_per_side = [
            F.max(F.struct(*side.columns[1:])).alias(f"side{n}")
            for n, side in enumerate(templates)
        ]
        with cached(
            rows.groupBy(inputs.key)
            .agg(*latest_per_side)
            .select(inputs.key, "side0.*", "side1.*")
        ) as merged:
            target.upsert(merged, batch.write_id)

    templates = prepare_sides(*inputs.shapes())
    spec = TableSpec(inputs.key, [f"{order_by}1", f"{order_by}2"])
    target = lake.buffered_table(table, spec, keep_newest=False).create(
        union_all(templates).schema
    )
    return job.consume(list(map(job.judged, inputs.channels)), upsert_batch, target)


def _result_spec(inputs: JoinInputs, *sides: str) -> TableSpec:
    """Build a spec for one joined row per key, ordered by the message order columns of each side in turn."""
    order_columns = [
        f"{side}_{name}" for side in sides for name in MESSAGE_ORDER_COLUMNS
    ]
    return TableSpec(f"{inputs.event_name}_{inputs.key}", order_columns)
