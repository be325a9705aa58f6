"""Streaming exact deduplication of a growing directory of Parquet documents, using only SQL functions.

One query logs each incoming document's digest, id and locator (its file path and row index). A second
stores the id and locator of the first document for each digest in RocksDB state that never expires.
A later document with that digest is a candidate duplicate: both texts are fetched by locator and
compared byte for byte, so a hash collision cannot drop a document. If a micro-batch's candidates are
few enough to broadcast, only their texts are shuffled; otherwise, all texts in the scanned files are.

Texts are compared after collapsing each run of ASCII whitespace to a single space.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarnflow.llm.lookups import (
    Workspace,
    join_lookup,
    snapshot_with_metrics,
    anti_join,
)
from tarnflow.session import tuned
from tarnflow.sources.parquet import stream_parquet
from tarnflow.storage import Location, create_scratch_folder, snapshot
from tarnflow.streaming.sinks import DrainTrigger, MicroBatch, Trigger, write_batches
from tarnflow.tables.folders import BatchFolder

# Matches whitespace runs other than a single space, so typical text needs few replacements.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
_LOCATOR_TYPE = "struct<file: string, row: long>"
_INCOMING_SCHEMA = f"digest string, doc_id long, locator {_LOCATOR_TYPE}, batch long"
_DEDUP_RESULT_SCHEMA = (
    f"digest string, doc_id long, locator {_LOCATOR_TYPE}, colliding_text string"
)
_MOST_NAMED_FILES = 10_000


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _normalised_text() -> Column:
    return F.regexp_replace(
        F.coalesce(F.col("text").cast("string"), F.lit("")),
        _IRREGULAR_WHITESPACE_PATTERN,
        " ",
    )


def _file(scan: DataFrame) -> Column:
    """Return the normalized file path. Streaming and batch reads put different numbers of slashes after the scheme."""
    return F.regexp_replace(
        scan.metadataColumn("_metadata")["file_path"], "^([^:/]+):/+", "$1:/"
    )


def _row_locator(scan: DataFrame) -> Column:
    return F.struct(
        _file(scan).alias("file"),
        scan.metadataColumn("_metadata")["row_index"].alias("row"),
    )


def _precedence() -> Column:
    """Return a sort key that orders by ``doc_id`` ascending, nulls last, with the locator as a tiebreaker."""
    return F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "locator")


@dataclass(frozen=True)
class StreamingDedup:
    """Deduplicates documents as files arrive in ``source``, storing state and results in ``folder``.

    Source files must not be moved or deleted. Restarting with the same folder resumes from the
    checkpoint, and replaying a micro-batch is idempotent.
    """

    source: Location
    folder: Location
    schema: StructType | str = "doc_id long, text string"
    files_per_batch: int | None = None
    digest: Callable[[Column], Column] = sha256

    def start(self, trigger: Trigger = 60) -> list[StreamingQuery]:
        """Start the streaming queries that continuously process new source files."""
        return [self._log_arrivals(trigger), self._judge_arrivals(trigger)]

    def catch_up(self) -> StreamingDedup:
        """Process the files added since the last call, then stop."""
        self._log_arrivals(DrainTrigger.ONCE).awaitTermination()
        # This is the only batch, so its state can be unloaded from executor memory on commit.
        with tuned(
            self.folder.spark, {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
        ):
            dedup_query = self._judge_arrivals(DrainTrigger.ONCE)
        dedup_query.awaitTermination()
        return self

    def groups(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, digest, locator`` for each row processed so far.

        Exactly one row is kept per distinct text, even if ids repeat: the one with the smallest id.
        A null id is kept only if its group has no non-null id. Null text equals empty text, and long
        texts are compared in full. Other columns are ignored.
        """
        content_key = F.concat_ws(" ", "digest", "colliding_text")
        results_df = self._verdicts().read().withColumn("content", content_key)
        groups_df = results_df.groupBy("content").agg(
            F.min(_precedence()).alias("keeper"), F.count("*").alias("size")
        )
        return join_lookup(
            results_df,
            snapshot_with_metrics(groups_df.filter("size > 1"), F.lit(4)),
            "content",
            "left",
        ).selectExpr(
            "doc_id",
            "coalesce(keeper.doc_id, doc_id) AS keep_id",
            "coalesce(size, 1) AS group_size",
            "coalesce(keeper.locator = locator, true) AS kept",
            "digest",
            "locator",
        )

    def kept_rows(self) -> DataFrame:
        """Return the source rows with all schema columns, excluding the duplicates found so far."""
        scan = self._scan(self.source.spark)
        return anti_join(
            scan, _row_locator(scan), self.groups().filter("NOT kept").select("locator")
        )

    def _log_arrivals(self, trigger: Trigger) -> StreamingQuery:
        docs = stream_parquet(
            self.source, self.schema, maxFilesPerTrigger=self.files_per_batch
        )
        incoming = docs.select(
            self.digest(_normalised_text()).alias("digest"),
            F.col("doc_id").cast("long").alias("doc_id"),
            _row_locator(docs).alias("locator"),
        )
        ingest_log = BatchFolder(self.folder / "arrivals")

        def append_batch(batch: MicroBatch) -> None:
            ingest_log.append(
                batch.rows.withColumn("batch", F.lit(batch.number).cast("long")),
                batch.write_id,
            )

        return write_batches(
            incoming, append_batch, self.folder / "checkpoints" / "arrivals", trigger
        )

    def _judge_arrivals(self, trigger: Trigger) -> StreamingQuery:
        """Start the stateful deduplication query.

        Each micro-batch contains the incoming rows plus, for each of their digests, the first-seen
        document from the state store in the ``holder`` column.
        """
        incoming = stream_parquet(
            (self.folder / "arrivals").make_folder(),
            _INCOMING_SCHEMA,
            recursiveFileLookup=True,
        )
        first_seen = incoming.groupBy("digest").agg(
            F.min(F.struct("batch", _precedence().alias("first"))).alias("holder")
        )
        combined = first_seen.unionByName(incoming, allowMissingColumns=True)
        return write_batches(
            combined,
            self._judge,
            self.folder / "checkpoints" / "holders",
            trigger,
            "update",
        )

    def _judge(self, batch: MicroBatch) -> None:
        incoming = batch.rows.filter("holder IS NULL").select(
            "digest", "doc_id", "locator"
        )
        with Workspace() as workspace:
            by_digest = batch.rows.withColumn(
                "place", F.coalesce("locator", "holder.first.locator")
            ).groupBy("digest")
            digest_summary = by_digest.agg(
                F.max("holder.first.locator").alias("original"),
                (F.min("place") != F.max("place")).alias("hit"),
            )
            duplicate_digests = workspace.save(
                digest_summary.filter("hit").drop("hit"), F.lit(4)
            )
            candidates = join_lookup(incoming, duplicate_digests, "digest").filter(
                "locator != original"
            )
            locators = candidates.selectExpr(
                "locator", "digest", "false AS is_original"
            ).union(duplicate_digests.rows.selectExpr("original", "digest", "true"))
            texts = workspace.save(self._fetch(locators, workspace)).rows
            originals = texts.filter("is_original").selectExpr(
                "digest", "text AS original"
            )
            row_size = F.octet_length("original") / 64 + 2
            text_pairs = join_lookup(
                texts.filter("NOT is_original"),
                workspace.save(originals, row_size),
                "digest",
            )
            mismatches = text_pairs.filter("text != original").selectExpr(
                "locator", "text AS colliding_text"
            )
            collisions = workspace.save(
                mismatches, F.octet_length("colliding_text") / 64 + 2
            )
            self._verdicts().append(
                join_lookup(incoming, collisions, "locator", "left"), batch.write_id
            )

    def _fetch(self, wanted: DataFrame, workspace: Workspace) -> DataFrame:
        """Add the normalized ``text`` for each ``locator``, skipping unreferenced files when few are referenced."""
        lookup = workspace.save(wanted, F.lit(4))
        scan = self._scan(wanted.sparkSession)
        files = [
            path
            for (path,) in lookup.rows.select("locator.file")
            .distinct()
            .take(_MOST_NAMED_FILES + 1)
        ]
        file_filter = (
            _file(scan).isin(files) if len(files) <= _MOST_NAMED_FILES else F.lit(True)
        )
        source_texts = scan.filter(file_filter).select(
            _row_locator(scan).alias("locator"), "text"
        )
        return join_lookup(source_texts, lookup, "locator").withColumn(
            "text", _normalised_text()
        )

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.source.path)

    def _verdicts(self) -> BatchFolder:
        return BatchFolder(
            self.folder / "verdicts", StructType.fromDDL(_DEDUP_RESULT_SCHEMA)
        )


def deduplicate(docs: DataFrame) -> StreamingDedup:
    """Run a new streaming deduplication over ``docs``, reusing the source files if it is a plain Parquet scan."""
    source = _find_parquet_source(docs) or snapshot(docs).folder.location
    return StreamingDedup(
        source, create_scratch_folder(docs.sparkSession).location, docs.schema
    ).catch_up()


def _find_parquet_source(docs: DataFrame) -> Location | None:
    """Return the Parquet file or directory that contains exactly ``docs``, or None if there is none."""
    spark = docs.sparkSession
    files = sorted(docs.inputFiles())
    is_bare_scan = (
        docs._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    if not (is_bare_scan and files and files[0].endswith(".parquet")):
        return None
    source = (
        Location(spark, files[0])
        if len(files) == 1
        else Location(spark, files[0]).parent
    )
    if not source.exists():
        return None
    source_df = spark.read.parquet(source.path)
    return (
        source
        if (source_df.dtypes, sorted(source_df.inputFiles())) == (docs.dtypes, files)
        else None
    )
