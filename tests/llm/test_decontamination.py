import re
from collections import Counter
from itertools import groupby

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnflow.llm import runs
from tarnflow.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from tarnflow.llm.fm_index import FMIndex, suffix_array
from tests.llm.corpora import create_corpus_df, make_edge_case_documents, generate_text

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG_BENCHMARK_ITEM = generate_text(1, 30, "qu iz ex am")
BENCHMARK_ITEMS = [
    (2, LONG_BENCHMARK_ITEM),
    (10, LONG_BENCHMARK_ITEM),
    (10, "Short Ítem"),
    (3, "la " * 20),
    (4, None),
    (5, "?!"),
    (None, "nameless item"),
    (6, "中文字"),
    (6, "中文字"),
]
ROWS = [
    *make_edge_case_documents(),
    (
        1,
        f"😀 {generate_text(2, 50)} {LONG_BENCHMARK_ITEM.upper().replace(' ', ', ')}. {generate_text(3, 50)}",
    ),
    (2, " ".join(LONG_BENCHMARK_ITEM.split()[:12])),
    (3, " ".join(LONG_BENCHMARK_ITEM.split()[12:25])),
    (4, f"{generate_text(4, 38)} SHORT_Ítem"),
    (5, f"{generate_text(4, 39)} short Ítem"),
    (6, "short ítem short"),
    (7, "Ítem " + "la " * 500 + "nameless item"),
    (8, f"{generate_text(5, 20_000)} {LONG_BENCHMARK_ITEM}"),
]


def find_words(text):
    return list(
        WORD_PATTERN.finditer(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
    )


def brute_force_contamination(text):
    ngram_index = {}
    for item_id, item_text in BENCHMARK_ITEMS:
        words = [match[0] for match in find_words(item_text)]
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    word_matches = find_words(text)
    words, hit_positions, item_ids = [match[0] for match in word_matches], set(), set()
    for ngram_size in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - ngram_size + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + ngram_size])):
                hit_positions.update(range(start, start + ngram_size))
                item_ids |= matched_ids - {None}
    hit_runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = tuple(
        (word_matches[run[0]].start(), word_matches[run[-1]].end()) for run in hit_runs
    )
    return (
        len(words),
        len(hit_positions),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        tuple(sorted(map(str, item_ids))),
        spans,
    )


@pytest.fixture
def benchmark_items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string").coalesce(
        1
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 5), min_size=1, max_size=200), st.data())
def test_fm_index_locates_all_occurrences(symbols, data):
    pattern = data.draw(st.lists(st.integers(1, max(symbols)), min_size=1, max_size=4))
    index = FMIndex(np.array(symbols))
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_suffix_array_handles_keys_too_wide_to_pack():
    symbols = [2**25, 7, 2**25, 7, 7, 2**25, 7, 0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(8), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(), ContaminationRule(shard_bytes=300, block_bytes=200)],
    ids=["at once", "in pieces"],
)
def test_contamination_matches_brute_force(spark, benchmark_items, rule):
    docs_df = create_corpus_df(spark, ROWS)
    results = find_contamination(docs_df, benchmark_items, rule).collect()
    expected = Counter(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in ROWS
    )
    assert (
        Counter((*row[:4], tuple(row.item_ids), tuple(row.spans)) for row in results)
        == expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_items, rule)
    assert Counter(clean_df.collect()) == Counter(
        row for row in docs_df.collect() if row.doc_id not in (1, 3, 4, 7, 9004)
    )


def test_empty_inputs_produce_no_matches(spark, benchmark_items):
    assert find_contamination(create_corpus_df(spark, []), benchmark_items).count() == 0
    assert {
        row.n_hit
        for row in find_contamination(
            create_corpus_df(spark, ROWS), benchmark_items.limit(0)
        ).collect()
    } == {0}


def test_remove_spans_preserves_surrounding_text(spark, benchmark_items):
    text = f"é😀 before {LONG_BENCHMARK_ITEM}, between; short Ítem after"
    result_df = find_contamination(
        create_corpus_df(spark, [(1, text)]), benchmark_items
    )
    assert (
        result_df.select(remove_spans(F.lit(text), F.col("spans"))).first()[0]
        == "é😀 before , between;  after"
    )


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = sorted(connection.sql(runs.CONTAMINATION_SQL).fetchall())
    assert sorted(runs.contamination(spark, data_dir).collect()) == expected
    assert any(row[-1] for row in expected)
