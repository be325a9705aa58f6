"""Every credential here is made up for the test."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnflow.llm import runs
from tarnflow.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    apply_benjamini_hochberg,
)
from tarnflow.llm.secret_scan import scan_secrets
from tests.llm.corpora import create_corpus_df, make_edge_case_documents, recorded

RULES = [
    (
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = "token PassWord api_key ſecret = : ' \" AKIA 0123456789AB deadbeef0123 abc 😀 é _ .".split() + [
    " ",
    "\n",
]
NON_SECRET_TEXT = """
AbstractSingletonProxyFactoryBean getElementsByTagNameNS2 convertUtf8ToBase64String org/apache/spark/sql/Dataset2
Donaudampfschifffahrtsgesellschaft the-quick-brown-fox-2024-edition MAX_RETRY_ATTEMPTS_BEFORE_FAILURE_3
abcdefghijklmnopqrstuvwxyz0123456789 A1A1A1A1A1A1A1A1A1A1A1A1A1 report_2024-03-09_final_version_2
XMLHttpRequestEventTarget usr/local/lib/python3/site-packages 31415926535897932384626
"""


def find_expected_secret_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def test_known_secret_patterns_match_reference_regexes(spark):
    rng = random.Random(0)
    rows = [
        (
            i,
            "".join(
                fragment * rng.randint(1, 2)
                for fragment in rng.choices(FRAGMENTS, k=60)
            ),
        )
        for i in range(400)
    ]
    rows += [
        *make_edge_case_documents(),
        (500, "token=token: abcdefgh"),
        (501, "é secret = hunter22\n" * 5000),
    ]
    results = scan_secrets(create_corpus_df(spark, rows)).collect()
    rule_matches = Counter(
        (row.doc_id, tuple(span for span in row.secrets if span.kind != "random"))
        for row in results
    )
    assert rule_matches == Counter(
        (doc_id, find_expected_secret_spans(text)) for doc_id, text in rows
    )
    assert {span.kind for row in results for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }
    assert scan_secrets(create_corpus_df(spark, [])).count() == 0


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # Synthetic credentials.
    cases = {
        "😀 PassWord = 'hunter22'": (1, 0, 0, "assign:2:22"),
        "password = abcde": (0, 0, 0, ""),
        f'token = "{"a" * 24}"': (1, 0, 1, "assign:0:33,hex:9:33"),
        f"api_key:AKIA{'Z' * 16}": (1, 1, 0, "assign:0:28,access:8:28"),
    }
    create_corpus_df(spark, enumerate(cases)).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert [
        row[1:] for row in sorted(runs.secrets(spark, str(tmp_path)).collect())
    ] == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in cases.values()
    ]


def test_detects_random_tokens_in_all_encodings_and_ignores_non_secrets(spark):
    rng = random.Random(1)
    tokens = [
        "".join(rng.choices(alphabet, k=k))
        for alphabet in ENCODINGS.values()
        for k in (32, 40, 64) * 8
    ]
    rows = [
        *((i, f"é {token} and {NON_SECRET_TEXT}") for i, token in enumerate(tokens)),
        (-1, NON_SECRET_TEXT),
    ]
    rows.append(
        (-2, f"some/long/path/with/many/ordinary/folders/{tokens[5 * 24 + 1]}/inside")
    )
    spans_by_id = dict(scan_secrets(create_corpus_df(spark, rows)).collect())
    exact_matches = [
        [span[1:] for span in spans_by_id[i]] == [(2, 2 + len(token))]
        for i, token in enumerate(tokens)
    ]
    assert (
        np.mean(exact_matches) > 0.9
        and spans_by_id[-1] == []
        and spans_by_id[-2] == [("random", 42, 82)]
    )


def test_random_token_statistics_follow_expected_distributions(spark):
    rng = random.Random(2)
    alphabet = ENCODINGS["base64"]
    tokens_df = create_corpus_df(
        spark, ((i, "".join(rng.choices(alphabet, k=48))) for i in range(1500))
    )
    results = tokens_df.select(
        F.inline(F.array(run_randomness_tests(F.col("text"), F.lit(alphabet))))
    ).toArrow()
    assert np.mean(results["cells"].to_numpy()) == pytest.approx(3, abs=0.25)
    for name in ("symbols", "runs", "serial"):
        values = results[name].to_numpy()
        assert (values.mean(), values.std()) == pytest.approx((0, 1), abs=0.1)


def test_benjamini_hochberg_applies_step_up_rule_and_weights(spark):
    families = [
        [(0.02, 1.0), (0.03, 1.0), (0.5, 1.0)],
        [(0.02, 1.0), (0.5, 1.0), (0.5, 1.0)],
        [(0.02, 4.0), (0.02, 1.0), (0.5, 1.0)],
        [],
    ]
    families_df = spark.createDataFrame(
        zip(families), "items array<struct<p_value: double, weight: double>>"
    )
    discoveries = [
        row[0]
        for row in families_df.select(
            apply_benjamini_hochberg(F.col("items"), 0.05)
        ).collect()
    ]
    assert discoveries == [families[0][:2], [], families[2][:1], []]


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark, data_dir, capsys):
    def build_expected_row(doc_id, text):
        spans = find_expected_secret_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, _, _ in spans)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    result_df = runs.secrets(spark, data_dir)
    documents = recorded(data_dir, "documents", "doc_id", "text")
    assert sorted(row[:5] for row in result_df.collect()) == sorted(
        build_expected_row(*row) for row in documents
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
