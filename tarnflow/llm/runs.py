"""Run each corpus operator with production settings on a directory of ``documents``, ``labels`` and ``benchmark``.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.llm.decontamination import find_contamination
from tarnflow.llm.encoding import Encoding, with_checksums
from tarnflow.llm.exact_dedup import deduplicate
from tarnflow.llm.jaccard import jaccard_join
from tarnflow.llm.language import fit_language_model, identify_languages
from tarnflow.llm.packing import LengthBuckets
from tarnflow.llm.pii import pseudonymize
from tarnflow.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, scan_secrets
from tarnflow.llm.token_counts import count_tokens
from tarnflow.llm.token_store import TokenStore
from tarnflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tarnflow.llm.transducer import Vocabulary
from tarnflow.plans.dataset import Dataset
from tarnflow.storage import create_scratch_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

SURROGATE_KEY_SETTING = "spark.tarnflow.surrogateSecret"
TRIAL_SURROGATE_KEY = "a public key for trial runs"

# DuckDB reference query for ``exact_duplicates``.
EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""

# DuckDB reference query for ``contamination``.
CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), phrases AS (
    SELECT doc_id, item_id, place, list(word) OVER onwards AS ahead
    FROM placed
    WINDOW onwards AS (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), windows AS (
    SELECT item_id, ahead AS phrase FROM phrases WHERE doc_id IS NULL AND (len(ahead) = 13 OR place = 1)
), candidates AS (
    SELECT doc_id, place, ahead[:width] AS phrase
    FROM phrases JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(ahead)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS place
          FROM candidates JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, with 20% of labels ``held_out`` for evaluation."""
    docs = _read_documents(spark, data_dir)
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted, "passages"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(_read_documents(spark, data_dir))


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, and read back each one's position, length and checksum."""
    store = TokenStore(create_scratch_folder(spark).location)
    store.write(
        _read_documents(spark, data_dir), _load_training_encoding(tokenizer_dir)
    )
    return with_checksums(store.documents())


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, with a count and digest of the matching items."""
    overlap = find_contamination(
        _read_documents(spark, data_dir), Dataset(spark, data_dir).table("benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, with 25% of documents ``held_out`` for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "spans",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences; see ``pack``."""
    return pack(_read_documents(spark, data_dir), tokenizer_dir)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    vocabulary = Vocabulary.from_file(
        _tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    counts = count_tokens(_read_documents(spark, data_dir), vocabulary)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups = deduplicate(_read_documents(spark, data_dir)).groups()
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the known-pattern matches."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    scanned = scan_secrets(_read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        digest,
        format_spans("secrets").alias("spans"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates.

    For real data, set ``spark.tarnflow.surrogateSecret``: the default key is not secret.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)
    pseudonymized = pseudonymize(_read_documents(spark, data_dir), key)
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("entities").cast("long").alias("n_entities"),
        "entities",
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the held-out ``labels``."""
    return fit_toxicity(
        docs,
        Dataset(docs.sparkSession, data_dir).table("labels").filter(~_in_fold(0, of=5)),
    )


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` to length buckets and return each chunk with its checksum. Each chunk fills one sequence."""
    buckets = LengthBuckets(create_scratch_folder(docs.sparkSession).location)
    buckets.write(docs, _load_training_encoding(tokenizer_dir), SEQUENCE_TOKENS)
    return with_checksums(buckets.sequences()).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "batch",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("documents")


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _load_training_encoding(tokenizer_dir: str | None) -> Encoding:
    return Encoding.from_file(
        _tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir), END_ID
    )
