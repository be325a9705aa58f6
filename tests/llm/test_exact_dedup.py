import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from tarnflow.llm import exact_dedup, runs
from tarnflow.llm.exact_dedup import StreamingDedup, deduplicate
from tests.llm.corpora import create_corpus_df, make_edge_case_documents, generate_text

WHITESPACE_ROWS = [
    (5, "a b"),
    (4, "a \t\r\n\x0b\x0c b"),
    (6, "a\nb"),
    (7, "a b "),
    (8, "a b"),
    (9, "A b"),
    (None, "a b"),
]


def compute_expected_groups(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    sorted_groups = [
        sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))
        for ids in groups.values()
    ]
    return Counter(
        (doc_id, ids[0], len(ids), not rank)
        for ids in sorted_groups
        for rank, doc_id in enumerate(ids)
    )


def collect_duplicate_groups(dedup: StreamingDedup) -> Counter:
    return Counter(row[:4] for row in dedup.groups().collect())


def test_deduplicates_edge_cases_and_skewed_text(spark, no_broadcasts):
    skewed_rows = [
        (100 + i, "the same" + " " * (1 + i % 3) + "again") for i in range(300)
    ]
    rows = [
        *make_edge_case_documents(),
        *WHITESPACE_ROWS,
        *skewed_rows,
        (10, generate_text(-1, 30_000) + "!"),
        (11, generate_text(-1, 30_000)),
    ]
    docs_df = create_corpus_df(spark, rows).withColumn(
        "_metadata", F.lit("not Spark's")
    )
    dedup = deduplicate(docs_df)
    expected = compute_expected_groups(rows)
    assert collect_duplicate_groups(dedup) == expected
    deduplicated_rows = dedup.kept_rows().collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        row[0] for row in expected if row[3]
    )
    assert set(deduplicated_rows) <= set(docs_df.collect())


def test_state_survives_restarts_and_hash_collisions_lose_no_rows(spark, folder):
    batches = [
        [(5, "a b"), (6, "xyz"), (7, "other")],
        [(8, "a  b"), (3, "xyz"), (9, "uvw"), (1, "other")],
    ]
    dedup = StreamingDedup(
        folder / "in",
        folder / "dedup",
        digest=lambda text: F.length(text).cast("string"),
    )
    for num_batches, rows in enumerate(batches, 1):
        create_corpus_df(spark, rows).select("doc_id", "text").write.mode(
            "append"
        ).parquet(dedup.source.path)
        assert collect_duplicate_groups(dedup.catch_up()) == compute_expected_groups(
            sum(batches[:num_batches], [])
        )

    # Simulate a crash just before the last batch was committed.
    checkpoint_dir = Path(dedup.folder.path, "checkpoints", "holders")
    for commit_file in (checkpoint_dir / "commits").glob("*1*"):
        commit_file.unlink()
    assert collect_duplicate_groups(dedup.catch_up()) == compute_expected_groups(
        sum(batches, [])
    )
    state_df = spark.read.format("statestore").load(str(checkpoint_dir))
    assert sorted(row.key.digest for row in state_df.collect()) == ["3", "5"]
    assert "RocksDB" in (checkpoint_dir / "offsets" / "1").read_text()


def test_hash_matches_are_verified_when_file_list_limit_is_exceeded(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_MOST_NAMED_FILES", 1)
    dedup = StreamingDedup(
        folder / "in",
        folder / "dedup",
        digest=lambda text: F.length(text).cast("string"),
    )
    create_corpus_df(spark, WHITESPACE_ROWS).select("doc_id", "text").write.option(
        "maxRecordsPerFile", 1
    ).parquet(dedup.source.path)
    assert collect_duplicate_groups(dedup.catch_up()) == compute_expected_groups(
        WHITESPACE_ROWS
    )


def test_streaming_queries_deduplicate_new_files(spark, folder):
    dedup = StreamingDedup((folder / "in").make_folder(), folder / "dedup")
    queries = dedup.start(trigger=0.1)
    try:
        create_corpus_df(spark, WHITESPACE_ROWS).select("doc_id", "text").coalesce(
            1
        ).write.mode("append").parquet(dedup.source.path)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_duplicate_groups(dedup) == compute_expected_groups(WHITESPACE_ROWS)


def test_deduplicate_respects_filter_on_file_source(spark, folder):
    create_corpus_df(spark, WHITESPACE_ROWS).select("doc_id", "text").write.parquet(
        folder.path
    )
    assert not collect_duplicate_groups(
        deduplicate(spark.read.parquet(folder.path).filter("doc_id > 100"))
    )


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = sorted(connection.sql(runs.EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(runs.exact_duplicates(spark, data_dir).collect()) == expected
