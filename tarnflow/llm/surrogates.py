"""Generate keyed surrogates that preserve the type and format of PII values.

Numbers use a keyed, format-preserving permutation, so they never collide or map to themselves.
Names and email addresses are sampled; collisions are possible and are retried with a higher ``attempt``.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator, Sequence
from itertools import count
from string import digits

from tarnflow.llm.entities import extract_digits, iban_residue, luhn_residue
from tarnflow.llm.names import FAMILY, FEMALE, GIVEN, MALE, detect_name_style

SAMPLED_KINDS = frozenset({"email", FEMALE, MALE, GIVEN, FAMILY})

_FEISTEL_PASSES = 8
_SUBSCRIBER_DIGITS = 7
_MAX_FORMAT_PRESERVING_ATTEMPTS = 2
_VOWELS = "aeiou"
_CONSONANTS = "bcdfghjklmnpqrstvwxyz"
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SIGNIFICANT_HEX = re.compile("[1-9a-f][0-9a-f]*", re.IGNORECASE)


class SurrogateGenerator:
    def __init__(self, key: str | bytes):
        if not key:
            raise ValueError("surrogates need a key")
        self._key = hashlib.sha256(
            key.encode() if isinstance(key, str) else key
        ).digest()

    def number(self, kind: str, value: str) -> str:
        """Return a surrogate for a phone, card, account or social security number or IP address, preserving separators."""
        if kind == "ip":
            return self._address(value)
        if kind == "ipv6":
            return self._long_address(value)
        raw_digits = extract_digits(value)
        if kind == "phone":
            # Replace only the subscriber digits, so a number maps consistently with or without its prefixes.
            return _replace_digits(
                value,
                raw_digits[:-_SUBSCRIBER_DIGITS]
                + self._digits(kind, raw_digits[-_SUBSCRIBER_DIGITS:]),
            )
        if kind == "card":
            payload = raw_digits[0] + self._digits(kind, raw_digits[1:-1])
            return _replace_digits(
                value,
                payload
                + str((luhn_residue(raw_digits) - luhn_residue(payload + "0")) % 10),
            )
        if kind == "iban":
            zeroed_iban = _replace_digits(
                value, "00" + self._digits(kind, raw_digits[2:])
            )
            return f"{zeroed_iban[:2]}{98 - iban_residue(zeroed_iban):02d}{zeroed_iban[4:]}"
        return _replace_digits(value, self._digits(kind, raw_digits))

    def draw(self, kind: str, value: str, attempt: int = 0) -> str:
        """Sample a surrogate for a lowercase name or email address. The result never equals ``value``.

        Later attempts produce longer surrogates, so the output space can fit any number of distinct values.
        """
        rng = self._dice(kind, value, attempt)
        while True:
            candidate = (
                self._email(value, attempt, rng)
                if kind == "email"
                else _generate_name(kind, value, attempt, rng)
            )
            if candidate != value:
                return candidate

    def permute(self, tweak: str, value: int, size: int) -> int:
        """Return the successor of ``value`` in a keyed cyclic permutation of ``range(size)``."""
        modulus = math.isqrt(size - 1) + 1

        def apply_feistel(number: int, rounds: Sequence[int], sign: int) -> int:
            while True:
                halves = list(divmod(number, modulus))
                for step in rounds:
                    shift = self._hash(tweak, size, step, halves[1 - step % 2])
                    halves[step % 2] = (halves[step % 2] + sign * shift) % modulus
                if (number := halves[0] * modulus + halves[1]) < size:
                    return number

        rounds = range(_FEISTEL_PASSES)
        return apply_feistel(
            (apply_feistel(value, rounds, 1) + 1) % size, rounds[::-1], -1
        )

    def _digits(self, kind: str, raw_digits: str) -> str:
        return raw_digits and str(
            self.permute(kind, int(raw_digits), 10 ** len(raw_digits))
        ).zfill(len(raw_digits))

    def _address(self, value: str) -> str:
        """Permute an IPv4 address, preserving the number of digits in each octet."""
        octets = value.split(".")
        permuted = self._permute_together(
            "ip",
            list(map(int, octets)),
            [_OCTETS_BY_WIDTH[len(octet)] for octet in octets],
        )
        return ".".join(map(str, permuted))

    def _long_address(self, value: str) -> str:
        """Permute an IPv6 address, keeping the first group and leading zeros so abbreviated forms map consistently."""
        prefix, suffix = value[:4], value[4:]
        groups = _SIGNIFICANT_HEX.findall(suffix)
        ranges = [range(16 ** (len(group) - 1), 16 ** len(group)) for group in groups]
        permuted = iter(
            self._permute_together("ipv6", [int(group, 16) for group in groups], ranges)
        )
        return prefix + _SIGNIFICANT_HEX.sub(
            lambda _: format(next(permuted), "X" if value.isupper() else "x"), suffix
        )

    def _permute_together(
        self, tweak: str, parts: Sequence[int], ranges: Sequence[range]
    ) -> list[int]:
        """Permute ``parts`` as a single mixed-radix number over the Cartesian product of ``ranges``."""
        number = 0
        for part, allowed in zip(parts, ranges):
            number = number * len(allowed) + allowed.index(part)
        number = self.permute(tweak, number, math.prod(map(len, ranges)))
        permuted = []
        for allowed in reversed(ranges):
            number, index = divmod(number, len(allowed))
            permuted.append(allowed[index])
        return permuted[::-1]

    def _email(self, value: str, attempt: int, rng: Iterator[int]) -> str:
        """Generate a surrogate email. The host is seeded separately, so addresses that share a domain still do."""
        local_part, domain = value.split("@")
        host, tld = domain.rsplit(".", 1)
        padded = local_part + "00" * max(
            attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS,
            0 if local_part.strip("_.+-") else 1,
        )
        return f"{_randomize_characters(padded, rng)}@{_randomize_characters(host, self._dice('host', host))}.{tld}"

    def _dice(self, *seed: object) -> Iterator[int]:
        seed_hash = self._hash(*seed)
        return (self._hash(seed_hash, counter) for counter in count())

    def _hash(self, *parts: object) -> int:
        message = "\0".join(map(str, parts)).encode()
        return int.from_bytes(
            hashlib.blake2b(message, key=self._key, digest_size=16).digest()
        )


def match_case(original: str, surrogate: str) -> str:
    """Uppercase or capitalize a lowercase ``surrogate`` to match ``original``."""
    if original.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if original[0].isupper() else surrogate


def _pick(choices: Sequence[str], rng: Iterator[int]) -> str:
    return choices[next(rng) % len(choices)]


def _generate_name(kind: str, value: str, attempt: int, rng: Iterator[int]) -> str:
    """Sample a common name of the same script and gender, or synthesize one on retries or if none is available."""
    style = detect_name_style(value)
    common_names = style.common.get(kind)
    if common_names and not attempt:
        return _pick(common_names, rng).lower()
    syllables = (
        _pick(style.onsets, rng) + _pick(style.vowels, rng)
        for _ in range(attempt + (0 if common_names else 2))
    )
    return "".join(syllables) + _pick(style.endings.get(kind, [""]), rng)


def _randomize_characters(value: str, rng: Iterator[int]) -> str:
    """Replace each digit, vowel and consonant with a random character of the same class and script."""

    def get_character_class(character: str) -> str:
        if not character.isalpha():
            return digits if character.isdigit() else character
        if character.isascii():
            return _VOWELS if character in _VOWELS else _CONSONANTS
        style = detect_name_style(character)
        return style.vowels if character in style.vowels else style.onsets

    return "".join(_pick(get_character_class(character), rng) for character in value)


def _replace_digits(value: str, new_digits: str) -> str:
    replacements = iter(new_digits)
    return "".join(
        next(replacements) if character.isdigit() else character for character in value
    )
