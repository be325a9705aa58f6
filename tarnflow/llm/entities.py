"""Detect PII in a text: person names and personal identifiers."""

from __future__ import annotations

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex

from tarnflow.llm.names import (
    FAMILY,
    FEMALE,
    GIVEN,
    HAN,
    HAN_TITLES,
    MALE,
    PARTICLES,
    STYLES,
    TITLES,
    family_stem,
)

_LETTERS = r"\p{Latin}\p{Cyrillic}\p{Greek}"
_EMAIL_LOCAL_CHAR = rf"[{_LETTERS}\d_.+-]"
_CARD_GROUP = r"(?:[ -][0-9]{4}\b)"
_GROUPED_CARD = regex.compile(r"[0-9]{4}(?:[ -][0-9]{4}){3}")
_MIN_IBAN_LENGTH = 15

# Regex for each identifier type. If two match at the same position, the one listed first takes precedence.
IDENTIFIER_PATTERNS = {
    "email": (
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?:'(?<=\b[DOdo]'){_EMAIL_LOCAL_CHAR}++)?@"
        rf"(?:[{_LETTERS}0-9-]+\.)+(?:[A-Za-z]{{2,}}|[\p{{Cyrillic}}\p{{Greek}}]{{2,}})"
    ),
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "card": (
        r"[0-9]{13,19}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
        rf"|{_GROUPED_CARD.pattern}(?:{_CARD_GROUP}{{1,3}}+(?!{_CARD_GROUP}))?"
    ),
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "ip": r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
    "ipv6": r"(?<![0-9A-Fa-f]{4}:)[23Ff][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!:[0-9A-Fa-f]{4}:)",
    "phone": (
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[.-][0-9]{3}[.-])[0-9]{4}"
        r"|\+[0-9](?:[ .-]?\(?[0-9]\)?){6,13}[ .-]?[0-9]"
        r"|(?<![0-9][ .,])[2-9][0-9]{2} [0-9]{3}[ -][0-9]{4}(?![ .,][0-9])"
    ),
}

_GENDERS = {
    name: gender
    for style in STYLES
    for gender in (FEMALE, MALE)
    for name in style.common.get(gender, [])
}
_TITLE_GENDERS = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_CAPITALISED = rf"(?=[{_LETTERS}])(?:O')?\p{{Lu}}\p{{Ll}}+(?:-?\p{{Lu}}\p{{Ll}}+)?\b"
_ALL_CAPS = r"(?:O')?\p{Lu}{2,}+(?:-\p{Lu}{2,}+)?\b"
_FAMILY_NAME = (
    rf"(?:\p{{Lu}}\. ?){{0,3}}(?:\L<particles> ){{0,2}}(?P<family>{_CAPITALISED})"
)

_IDENTIFIER = regex.compile(
    "(?<![A-Za-z0-9_])(?:"
    + "|".join(
        f"(?P<{kind}>{pattern})" for kind, pattern in IDENTIFIER_PATTERNS.items()
    )
    + ")(?![A-Za-z0-9_])"
)
_PERSON = regex.compile(
    rf"\b(?P<title>\L<titles>)\.? (?:\L<titles>\.? )?(?:(?P<given>{_CAPITALISED}) )?{_FAMILY_NAME}"
    rf"|\b(?P<given>\L<given>) (?:(?P<middle>\L<given>) )?{_FAMILY_NAME}"
    r"|(?P<family>\L<han>)(?=\L<han_titles>)",
    titles=list(_TITLE_GENDERS),
    given=list(_GENDERS),
    particles=PARTICLES,
    han=HAN.common[FAMILY],
    han_titles=HAN_TITLES,
)
_CAPITALISED_WORD = regex.compile(rf"\b(?:{_CAPITALISED}|{_ALL_CAPS})")

# Any text with a mention matches its prefilter. These are simple enough for a fast regex engine to rule out most texts.
IDENTIFIER_PREFILTER = r"@|[0-9](?:[ .()-]{0,3}[0-9]){3}|[0-9A-Fa-f]{4}::?[0-9A-Fa-f]"
NAME_PREFILTER = "|".join(
    [*(f"{word}[. ]" for word in (*_TITLE_GENDERS, *_GENDERS)), *HAN_TITLES]
)


class Mention(NamedTuple):
    start: int
    end: int
    kind: str


def luhn_residue(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_residue(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def find_identifiers(text: str) -> Iterator[Mention]:
    """Yield validated identifiers. The search resumes after each mention, or one character into an invalid match."""
    position = 0
    while match := _IDENTIFIER.search(text, position):
        position = match.start() + 1
        if span := _validate_match(match.lastgroup, match[0]):
            position = match.start() + span.stop
            yield Mention(match.start() + span.start, position, match.lastgroup)


def _validate_match(kind: str, value: str) -> slice | None:
    """Return the span of a match that passes checksum or range validation, or None.

    Patterns for grouped formats can also capture adjacent text, so the span may be shorter than the
    match. A 16-digit number counts as a card even if its checksum fails, since it may be mistyped.
    """
    full_span = slice(0, len(value))
    if kind == "card":
        spans = [
            slice(*card.span())
            for card in _GROUPED_CARD.finditer(value, overlapped=True)
        ] or [full_span]
        fallback = spans[0] if len(extract_digits(value[spans[0]])) == 16 else None
        return next(
            (span for span in spans if not luhn_residue(extract_digits(value[span]))),
            fallback,
        )
    if kind == "iban":
        spans = [
            slice(0, group.end())
            for group in regex.finditer(r"\S+", value)
            if group.end() >= _MIN_IBAN_LENGTH
        ]
        return next(
            (span for span in reversed(spans) if iban_residue(value[span]) == 1), None
        )
    if kind in ("ip", "ipv6"):
        try:
            ipaddress.ip_address(value)
        except ValueError:
            return None
    return full_span


def find_name_parts(text: str) -> Iterator[Mention]:
    """Yield mentions of given names and family name stems.

    A person is detected by a title or a common given name. Each part of the name is then matched
    throughout the text, so "Anna Weber" and a later "Weber" or "WEBER" resolve to the same
    person. Initials and particles such as "von" are skipped.
    """
    kind_by_name: dict[str, str] = {}
    for match in _PERSON.finditer(text):
        if match["family"] in HAN.common[FAMILY]:
            yield Mention(*match.span(), FAMILY)
        kind_by_name.setdefault(family_stem(match["family"].lower()), FAMILY)
        for given_name in filter(None, match.group("given", "middle")):
            if kind_by_name.get(given_name.lower(), GIVEN) == GIVEN:
                kind_by_name[given_name.lower()] = (
                    _GENDERS.get(given_name) or _TITLE_GENDERS[match["title"]]
                )
    for match in _CAPITALISED_WORD.finditer(text) if kind_by_name else ():
        word = match[0].lower()
        name = word if word in kind_by_name else family_stem(word)
        if name in kind_by_name:
            yield Mention(
                match.start(), match.end() - len(word) + len(name), kind_by_name[name]
            )


def mentions(
    text: str, has_identifiers: bool = True, has_names: bool = True
) -> list[Mention]:
    """Return non-overlapping mentions sorted by position. On overlap, keep the earliest, then the longest."""
    candidates = [
        *(find_identifiers(text) if has_identifiers else ()),
        *(find_name_parts(text) if has_names else ()),
    ]
    non_overlapping: list[Mention] = []
    for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
        if not non_overlapping or mention.start >= non_overlapping[-1].end:
            non_overlapping.append(mention)
    return non_overlapping
