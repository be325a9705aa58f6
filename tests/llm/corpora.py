"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import struct
import zlib
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarnflow.llm.encoding import Encoding

Document = tuple[int | None, str | None]

# Column names that the operators also use, included to catch name collisions.
CONFLICTING_COLUMNS = (
    "score toxic fold words digest node label block class_id ids start length shard offset rank task spans "
    "n_bytes chunk locator batch kept key row is_same secrets entities text_key language item_ids word_spans"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko mi tu ren sol da fe gi lun or wa"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return documents with null, empty, blank, unusual Unicode and very long text, plus a duplicate and a null ID."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "?!... --- 123",
        "ǅ İß ﬁ é    😀😀 中文字 ▁ \x00 <s> <|endoftext|> it's ΟΔΟΣ",
        "x" * 5000,
        generate_text(-1, 30_000),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[4], (None, "a row without an id")]


def create_corpus_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to catch name collisions in operators."""
    rows = list(rows)
    doc_ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs_df = spark.createDataFrame(pa.table({"doc_id": doc_ids, "text": texts}))
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"])
    ).coalesce(3)


def recorded(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_reference_token_ids(
    encoding: Encoding, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the end-of-text token ID."""
    tokenizer = Tokenizer.from_str(encoding.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, encoding.end_id]
        for text in texts
    ]


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
