"""Pseudonymize PII with realistic, format-preserving surrogates.

Names, email addresses, phone, card, account and social security numbers and IP addresses get keyed
surrogates of the same gender, script and format. The mapping is consistent and one-to-one across the
corpus, which preserves referential integrity.

Surrogates are derived from the key and the value, so tasks need no mapping table. Only the few
collisions are resolved in Spark and joined back to the affected texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    repartition_if_small,
    split_text_batches,
)
from tarnflow.llm.entities import (
    IDENTIFIER_PREFILTER,
    NAME_PREFILTER,
    Mention,
    mentions,
)
from tarnflow.llm.lookups import Workspace, join_lookup, snapshot_with_metrics
from tarnflow.llm.surrogates import SAMPLED_KINDS, SurrogateGenerator, match_case
from tarnflow.operators.transforms import union_all
from tarnflow.storage import Snapshot

_ENTITIES_TYPE = "array<struct<start: long, end: long, kind: string>>"


def pseudonymize(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and the surrogate spans (``entities``) for each row.

    Keep ``key`` secret: anyone who has it can test guesses of the original values. Texts without PII,
    including null and empty ones, are returned unchanged. Long texts are never truncated. On a
    collision, the value that sorts first keeps the surrogate. Duplicate rows and null ids are
    preserved, and other columns are ignored.
    """
    generator = SurrogateGenerator(key)
    texts = select_id_and_text(
        repartition_if_small(docs), F.isnull("text").alias("is_null")
    )
    texts = texts.withColumn("text_key", F.xxhash64("doc_id", "text"))
    with Workspace() as workspace:
        text_entities = workspace.save(
            map_batches(
                texts, _extract_sampled_entities, "text_key long, entity string"
            )
        ).rows
        retries = _resolve_collisions(
            text_entities.select("entity").distinct(), generator, workspace
        )
        retry_set = F.collect_set(F.struct("entity", "attempt")).alias("redrawn")
        retries_by_text = snapshot_with_metrics(
            join_lookup(text_entities, retries, "entity")
            .groupBy("text_key")
            .agg(retry_set),
            F.size("redrawn"),
        )

    def pseudonymize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            rewritten = [None] * len(batch)
            entities = [[]] * len(batch)
            for row, text, spans in _mentions_by_row(batch["text"]):
                attempts = {
                    retry["entity"]: retry["attempt"]
                    for retry in batch["redrawn"][row].as_py() or ()
                }
                rewritten[row], entities[row] = _replace_mentions(
                    text, spans, generator, attempts
                )
            text = pc.coalesce(pa.array(rewritten, batch["text"].type), batch["text"])
            yield {
                "doc_id": batch["doc_id"],
                "text": pc.if_else(batch["is_null"], None, text),
                "entities": entities,
            }

    texts_with_retries = join_lookup(texts, retries_by_text, "text_key", "left")
    return map_batches(
        texts_with_retries,
        pseudonymize_batches,
        f"doc_id long, text string, entities {_ENTITIES_TYPE}",
    )


def _mentions_by_row(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    has_identifiers = np.asarray(pc.match_substring_regex(texts, IDENTIFIER_PREFILTER))
    has_names = np.asarray(pc.match_substring_regex(texts, NAME_PREFILTER))
    for row in np.flatnonzero(has_identifiers | has_names).tolist():
        text = texts[row].as_py()
        yield row, text, mentions(text, has_identifiers[row], has_names[row])


def _entity_key(kind: str, value: str) -> str:
    return f"{kind}:{value.lower()}"


def _extract_sampled_entities(batches: Batches) -> Iterator[Columns]:
    for batch in split_text_batches(batches):
        row_entities = {
            (row, _entity_key(kind, text[start:end]))
            for row, text, spans in _mentions_by_row(batch["text"])
            for start, end, kind in spans
            if kind in SAMPLED_KINDS
        }
        if row_entities:
            row_indices, entities = zip(*row_entities)
            yield {
                "text_key": batch["text_key"].take(list(row_indices)),
                "entity": entities,
            }


def _resolve_collisions(
    entities: DataFrame, generator: SurrogateGenerator, workspace: Workspace
) -> Snapshot:
    """Return each ``entity`` that needed a retry, with the ``attempt`` that gave it a unique surrogate.

    Each attempt samples from a much larger space than the last, so a few iterations suffice for any corpus.
    """

    def generate_candidates(pending: DataFrame, attempt: int) -> DataFrame:
        def sample_surrogates(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                surrogates = [
                    generator.draw(*entity.split(":", 1), attempt)
                    for entity in batch["entity"].to_pylist()
                ]
                yield {"entity": batch["entity"], "surrogate": surrogates}

        return map_batches(
            pending, sample_surrogates, "entity string, surrogate string"
        ).withColumn("attempt", F.lit(attempt))

    assignments: list[DataFrame] = []
    for attempt in itertools.count():
        candidates = workspace.save(generate_candidates(entities, attempt))
        by_surrogate = union_all([candidates.rows, *assignments]).groupBy("surrogate")
        deduplicated = by_surrogate.agg(
            F.min(F.struct("attempt", "entity")).alias("holder")
        ).select("surrogate", "holder.*")
        accepted = workspace.save(deduplicated.filter(F.col("attempt") == attempt))
        assignments.append(accepted.rows)
        if accepted.metrics["entries"] == candidates.metrics["entries"]:
            return workspace.save(
                union_all(assignments).filter("attempt > 0").select("entity", "attempt")
            )
        entities = candidates.rows.select("entity").join(
            accepted.rows, "entity", "left_anti"
        )


def _replace_mentions(
    text: str,
    spans: list[Mention],
    generator: SurrogateGenerator,
    attempts: dict[str, int],
) -> tuple[str, list[Mention]]:
    parts, new_spans, cursor, shift = [], [], 0, 0
    for start, end, kind in spans:
        value = text[start:end]
        if kind in SAMPLED_KINDS:
            surrogate = match_case(
                value,
                generator.draw(
                    kind, value.lower(), attempts.get(_entity_key(kind, value), 0)
                ),
            )
        else:
            surrogate = generator.number(kind, value)
        parts += [text[cursor:start], surrogate]
        new_spans.append(Mention(start + shift, start + shift + len(surrogate), kind))
        cursor = end
        shift = shift + len(surrogate) - len(value)
    return "".join([*parts, text[cursor:]]), new_spans
