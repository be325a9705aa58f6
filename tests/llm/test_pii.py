"""All people, addresses and numbers here are made up for the test."""

import re
import unicodedata
from collections import Counter
from ipaddress import ip_address

import pytest

from tarnflow.llm import runs
from tarnflow.llm.entities import extract_digits, iban_residue, luhn_residue, mentions
from tarnflow.llm.names import CYRILLIC, FEMALE, GREEK, LATIN, MALE
from tarnflow.llm.pii import pseudonymize
from tarnflow.llm.surrogates import SurrogateGenerator
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    recorded,
)

SECRET_KEY = "made up for the test"
NUMERIC_PII_SAMPLES = [
    ("phone", "+1 (555) 010-4477"),
    ("phone", "+49 30 1234567"),
    ("phone", "555 010 4477"),
    ("card", "4111 1111 1111 1111"),
    ("card", "4111111111111112"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"),
    ("ssn", "078-05-1120"),
    ("ip", "192.0.2.17"),
]


def collect_surrogates(spark, texts):
    """Return the ``(original, surrogate)`` pairs for each text."""
    results = sorted(
        pseudonymize(create_corpus_df(spark, enumerate(texts)), SECRET_KEY).collect()
    )
    return [
        [
            (text[old.start : old.end], row.text[new.start : new.end])
            for old, new in zip(mentions(text), row.entities)
        ]
        for text, row in zip(texts, results, strict=True)
    ]


@pytest.mark.parametrize("kind, value", NUMERIC_PII_SAMPLES)
def test_numeric_surrogates_preserve_entity_type_format_and_checksum(kind, value):
    surrogate = SurrogateGenerator(SECRET_KEY).number(kind, value)
    assert surrogate not in (
        value,
        SurrogateGenerator("another key").number(kind, value),
    )
    assert re.sub(r"\d", "9", surrogate) == re.sub(r"\d", "9", value)
    assert (
        mentions(f"see {value}.")
        == mentions(f"see {surrogate}.")
        == [(4, 4 + len(value), kind)]
    )
    assert kind != "card" or luhn_residue(extract_digits(surrogate)) == luhn_residue(
        extract_digits(value)
    )
    assert kind != "iban" or iban_residue(surrogate) == 1


@pytest.mark.parametrize("size", [2, 10, 97, 1000])
def test_permutation_has_no_collisions_or_fixed_points(size):
    outputs = [
        SurrogateGenerator(SECRET_KEY).permute("test", value, size)
        for value in range(size)
    ]
    assert sorted(outputs) == list(range(size)) and all(
        output != value for value, output in enumerate(outputs)
    )


def test_ignores_non_pii_numbers_and_capitalized_words():
    text = "Apache License 2.0, on 2024-03-09 at 1710000000001, v1.2.3.4.5, 300.1.1.1, ab4111111111111111cd, @home"
    assert mentions(text) == []
    assert (
        mentions(
            "100 200 300 4000 or 200 300 4000 5000, taken 2024:03:09, face::add::bed, AB12 CDEF GHIJ"
        )
        == []
    )


@pytest.mark.parametrize(
    "marked",
    [
        "pay [BE68 5390 0754 7034] ASAP, or [BE68 5390 0754 7034] 25 euros",
        "in 2024 [4111 1111 1111 1111] was used, and [4111 1111 1111 1111] 1225",
        "[4111 1111 1111 1112] [4111 1111 1111 1113] are both mistyped",
        "order XY12 [4111 1111 1111 1111]",
        "[sean.o'brien@mail.example], u'[bo@mail.example]', [bo@münchen.example]",
        "пишите [иван@почта.испытание], 请联系[bo@mail.example]谢谢",
        "from [2001:db8::8a2e:370:7334] and [FE80::1:2].",
        "[Anna] M. [Weber], Mr. J.R. [Okafor] and [Klaus] von der [Heide]",
        "[ANNA] [WEBER] WRITES: I am [Anna] [Weber]. [Иван] [Петров] и [ПЕТРОВ]А",
    ],
)
def test_detects_entity_boundaries(marked):
    text = re.sub(r"[][]", "", marked)
    assert [text[start:end] for start, end, _ in mentions(text)] == re.findall(
        r"\[(.*?)]", marked
    )


def test_equivalent_representations_map_to_same_surrogate(spark):
    texts = [
        "fd00:db8::a:bcd",
        "FD00:0DB8:0:0:0:0:000A:0BCD",
        "Anna M. Weber, or WEBER",
        "иван@почта.испытание",
    ]
    [short_ip], [full_ip], name_pairs, [email] = collect_surrogates(spark, texts)
    assert ip_address(short_ip[1]) == ip_address(full_ip[1]) != ip_address(short_ip[0])
    assert (
        all(len(old) == len(new) for old, new in (short_ip, full_ip, email))
        and full_ip[1].isupper()
    )
    assert dict(name_pairs)["WEBER"] == dict(name_pairs)["Weber"].upper()
    assert email[0] != email[1] and re.fullmatch(r"[а-я]+@[а-я]+\.испытание", email[1])


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Weber met Mr. Weber and Dr. John Okafor. Weber thanked John.",
        "Иван Петров и Мария Петрова. Μαρία Νικολάου. 王先生说",
        f"{generate_text(1, 30_000)} Frau Weber, ANNA.W@MAIL.EXAMPLE, anna.w@mail.example, bo@mail.example",
    ]
    english_pairs, non_latin_pairs, long_text_pairs = collect_surrogates(spark, texts)
    pairs = {*english_pairs, *non_latin_pairs, *long_text_pairs}
    surrogates = dict(pairs)
    assert [old for old, _ in english_pairs] == [
        "Anna",
        "Weber",
        "Weber",
        "John",
        "Okafor",
        "Weber",
        "John",
    ]
    assert [old for old, _ in non_latin_pairs] == [
        "Иван",
        "Петров",
        "Мария",
        "Петров",
        "Μαρία",
        "Νικολά",
        "王",
    ]
    assert len(pairs) == len(surrogates) == len(set(surrogates.values())) and all(
        old != new for old, new in pairs
    )
    assert (
        surrogates["Anna"] in LATIN.common[FEMALE]
        and surrogates["John"] in LATIN.common[MALE]
    )
    assert (
        surrogates["Иван"] in CYRILLIC.common[MALE]
        and surrogates["Μαρία"] in GREEK.common[FEMALE]
    )
    assert all(
        len({unicodedata.name(letter).split()[0] for letter in old + new}) == 1
        for old, new in non_latin_pairs
    )
    assert (
        surrogates["ANNA.W@MAIL.EXAMPLE"] == surrogates["anna.w@mail.example"].upper()
    )
    assert re.fullmatch(
        r"[a-z]{4}\.[a-z]" + re.escape(surrogates["bo@mail.example"][2:]),
        surrogates["anna.w@mail.example"],
    )


def test_surrogates_from_small_value_spaces_are_unique_across_documents(
    spark, no_broadcasts
):
    texts = [
        f"{name} Weber wrote to {i % 10}@x.example"
        for i, name in enumerate(LATIN.common[FEMALE] * 2)
    ]
    pairs = {
        pair for doc_pairs in collect_surrogates(spark, texts) for pair in doc_pairs
    }
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({new for _, new in pairs})
        == len(LATIN.common[FEMALE]) + 11
    )


def test_texts_without_pii_are_unchanged(spark):
    rows = make_edge_case_documents()
    assert Counter(
        pseudonymize(create_corpus_df(spark, rows), SECRET_KEY)
        .select("doc_id", "text")
        .collect()
    ) == Counter(rows)
    assert pseudonymize(create_corpus_df(spark, []), SECRET_KEY).count() == 0


def test_replaces_all_identifiers_in_sample_corpus(spark, data_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    originals = dict(recorded(data_dir, "documents", "doc_id", "text"))
    results = runs.pseudonymized_texts(spark, data_dir).collect()
    assert len(results) == len(originals) and any(row.n_entities for row in results)
    for row in results:
        original = originals[row.doc_id]
        assert not set(pii_pattern.findall(original)) & set(
            pii_pattern.findall(row.text)
        )
        assert pii_pattern.sub("#", original) == pii_pattern.sub("#", row.text)
