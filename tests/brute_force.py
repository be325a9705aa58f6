"""Brute-force reference implementations used to verify the library's distributed computations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import cache

import numpy as np

from tarnflow.operators.keyed import TableSpec
from tests.avro_by_hand import read_record


def apply_reference_write(
    stored_rows: list[dict],
    batch: list[dict],
    operation: str,
    spec: TableSpec,
    keep_newest: bool = False,
) -> list[dict]:
    """Return the expected rows of a keyed table after one write."""

    def null_safe_key(row: dict, columns: Sequence[str]) -> list:
        return [(row[column] is not None, row[column]) for column in columns]

    def anti_join_stored(rows: list[dict], columns: Sequence[str]) -> list[dict]:
        incoming_keys = {tuple(null_safe_key(row, columns)) for row in rows}
        return [
            row
            for row in stored_rows
            if tuple(null_safe_key(row, columns)) not in incoming_keys
        ]

    def is_outdated(row: dict) -> bool:
        matches = [
            stored
            for stored in stored_rows
            if null_safe_key(stored, spec.identity) == null_safe_key(row, spec.identity)
        ]
        return any(
            null_safe_key(stored, spec.order_by) > null_safe_key(row, spec.order_by)
            for stored in matches
        )

    keyed_rows = [
        row for row in batch if any(row[key] is not None for key in spec.keys)
    ]
    match operation:
        case "insert" | "bulk_insert":
            return stored_rows + keyed_rows
        case "insert_overwrite":
            return anti_join_stored(keyed_rows, spec.partition_by) + keyed_rows
        case "delete":
            return anti_join_stored(keyed_rows, spec.identity)
        case "delete_partition":
            return anti_join_stored(batch, spec.partition_by)
        case "upsert":
            sorted_rows = sorted(
                keyed_rows,
                key=lambda row: null_safe_key(row, [*spec.order_by, *spec.tie_break]),
            )
            latest_rows = {
                tuple(null_safe_key(row, spec.identity)): row for row in sorted_rows
            }.values()
            upsert_rows = [
                row for row in latest_rows if not (keep_newest and is_outdated(row))
            ]
            return anti_join_stored(upsert_rows, spec.identity) + upsert_rows
    return stored_rows


def exact_page_rank(edges: Sequence[tuple], damping: float = 0.85) -> dict:
    """Compute exact PageRank scores by solving the dense linear system."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    if not node_index:
        return {}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport = np.full(len(node_index), (1 - damping) / len(node_index))
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(len(node_index)) - damping * adjacency / adjacency.sum(axis=0),
                teleport,
            ),
        )
    )


def compute_expected_join_losses(
    events: tuple[list[dict], str], updates: tuple[list[dict], str], interval: timedelta
) -> list[tuple]:
    """Count each user's total, late and dropped events, and the ordered join's possible, joined and lost pairs.

    Each topic is passed as a ``(messages, schema)`` tuple. The watermark is the minimum of the two topics'
    maximum timestamps in earlier intervals, truncated to milliseconds, minus one hour.
    """
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    watermark_delay = timedelta(hours=1)

    def decode_messages(messages: list[dict], schema: str) -> list[dict]:
        rows, arrival_times, max_event_times = [], {}, {}
        for message in sorted(messages, key=lambda message: message["msg_offset"]):
            partition = message["msg_partition"]
            timestamp = message["msg_timestamp"]
            arrival_times[partition] = max(
                arrival_times.get(partition, timestamp), timestamp
            )
            if record := read_record(schema, (message["msg_value"] or b"")[5:]):
                max_event_times[partition] = max(
                    max_event_times.get(partition, timestamp), timestamp
                )
                step = (arrival_times[partition] - epoch) // interval
                is_late = max_event_times[partition] - timestamp > watermark_delay
                rows.append(
                    {
                        "user": record["user_id"],
                        "time": timestamp,
                        "step": step,
                        "is_late": is_late,
                    }
                )
        return rows

    streams = decode_messages(*events), decode_messages(*updates)

    @cache
    def get_watermark(step: int) -> datetime:
        event_time = min(
            max((row["time"] for row in stream if row["step"] < step), default=epoch)
            for stream in streams
        )
        return (
            event_time.replace(microsecond=event_time.microsecond // 1000 * 1000)
            - watermark_delay
        )

    rows_by_user = defaultdict(lambda: ([], []))
    for stream_index, stream in enumerate(streams):
        for row in stream:
            rows_by_user[row["user"]][stream_index].append(
                row | {"is_kept": row["time"] > get_watermark(row["step"])}
            )
    report = []
    for user_id, (user_events, user_updates) in rows_by_user.items():
        joined_flags = [
            a["is_kept"] and b["is_kept"]
            for a in user_events
            for b in user_updates
            if b["time"] <= a["time"]
        ]
        late_count = sum(event["is_late"] for event in user_events)
        dropped_count = sum(not event["is_kept"] for event in user_events)
        report.append(
            (
                user_id,
                len(user_events),
                late_count,
                dropped_count,
                len(joined_flags),
                sum(joined_flags),
                len(joined_flags) - sum(joined_flags),
            )
        )
    return [row for row in report if row[1]]
