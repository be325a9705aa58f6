"""Build training sequences from raw documents: toxicity filtering, deduplication, decontamination and packing.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark``
tables. The four filters return rows unchanged, with all columns. In every stage, null text is treated as empty,
long texts are evaluated without truncation, and empty input yields empty output. See each operator for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnflow.llm.decontamination import drop_contaminated
from tarnflow.llm.exact_dedup import deduplicate
from tarnflow.llm.jaccard import drop_near_duplicates
from tarnflow.llm.runs import pack, train_toxicity_model
from tarnflow.llm.toxicity import drop_toxic
from tarnflow.plans.dataset import Dataset
from tarnflow.storage import snapshot


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents with a toxicity probability above 0.5."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the row with the smallest id."""
    return deduplicate(docs).kept_rows()


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).table("benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into sequences with power-of-two lengths and return the resulting chunks."""
    return pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = Dataset(spark, sf_dir).table("documents")
    stage_snapshot = None
    for _, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        stage_snapshot = (
            stage_snapshot.replaced_by(result_df)
            if stage_snapshot
            else snapshot(result_df)
        )
        docs = stage_snapshot.rows
    return docs
