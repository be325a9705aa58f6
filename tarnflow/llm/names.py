"""Per-script personal name patterns, used to detect names and generate synthetic ones."""

from __future__ import annotations

from dataclasses import dataclass

import regex

FEMALE = "female"
MALE = "male"
GIVEN = "given"
FAMILY = "family"

# Honorifics that precede a name, keyed by the gender they indicate.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа κυρία".split(),
    MALE: "Mr Herr Monsieur Señor Sr господин κύριος".split(),
    GIVEN: "Dr Prof".split(),
}

# Particles that may appear between a given name or title and the family name.
PARTICLES = "al bin da de del della den der di dos du la van von zu".split()

# Chinese honorifics, which follow the family name.
HAN_TITLES = "先生 女士 小姐".split()


@dataclass(frozen=True)
class NameStyle:
    """Common names in one script, and the letters and endings used to generate synthetic names.

    ``inflection`` is a regex that matches the gender-specific suffix of a family name.
    """

    script: str
    common: dict[str, list[str]]
    onsets: str
    vowels: str
    endings: dict[str, list[str]]
    inflection: str = ""


LATIN = NameStyle(
    "Latin",
    {
        FEMALE: (
            "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer "
            "Jessica Julia Laura Linda Lisa Lucia Maria Marie Mary Olivia Patricia Priya Sarah Sophie Susan"
        ).split(),
        MALE: (
            "Ahmed Andrew Antonio Bob Carlos Charles Daniel David Hans James Jean John Jose Joseph Juan Klaus Luis "
            "Matthew Michael Miguel Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Thomas William"
        ).split(),
    },
    "bcdfghjklmnprstvz",
    "aeiou",
    {
        FEMALE: "lia na ra tte".split(),
        MALE: "do n rd s".split(),
        GIVEN: "l n y".split(),
        FAMILY: "ford ley man ner rez son ton".split(),
    },
)
CYRILLIC = NameStyle(
    "Cyrillic",
    {
        FEMALE: "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
        MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    },
    "бвгдзклмнпрстф",
    "аеиоу",
    {
        FEMALE: "лия на".split(),
        MALE: "мир слав".split(),
        GIVEN: "ня ша".split(),
        FAMILY: "ков лин нов рев".split(),
    },
    "(?<=ов|ев|ёв|ин)а",
)
GREEK = NameStyle(
    "Greek",
    {
        FEMALE: "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
        MALE: "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
    },
    "βγδκλμνπρστ",
    "αειο",
    {
        FEMALE: "λία νίκη".split(),
        MALE: "νος της".split(),
        GIVEN: ["νι"],
        FAMILY: "δάκ λίδ νόπουλ".split(),
    },
    "ος|ου|ης|η|ας|α",
)
HAN = NameStyle(
    "Han",
    {FAMILY: list("王李张刘陈杨黄赵吴周徐孙马朱胡郭")},
    "欧司东南西北长公夏皇宇令慕端",
    "阳马方门宫孙侯甫文容木",
    {},
)
STYLES = (LATIN, CYRILLIC, GREEK, HAN)


def detect_name_style(name: str) -> NameStyle:
    return next(
        (style for style in STYLES if regex.match(rf"\p{{{style.script}}}", name)),
        LATIN,
    )


def family_stem(name: str) -> str:
    """Return the family name without its gender-specific suffix."""
    return regex.sub(f"(?<=..)(?:{detect_name_style(name).inflection})$", "", name)
