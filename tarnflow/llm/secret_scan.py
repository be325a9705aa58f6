"""Finding credentials in texts with SQL functions alone: by known shapes, and by their randomness.

Any long token that mixes kinds of characters goes through a battery of tests in the encoding that it
appears to use. It is a secret if the battery cannot tell it from random, and can tell it from
ordinary text. The tokens of one text are judged together under a false-discovery rate that favours
long ones, so a file full of identifiers does not yield secrets by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.expressions import let, matches, running
from tarnflow.llm.randomness import apply_benjamini_hochberg, p_values

RANDOM_KIND = "random"

# The known shapes: a pattern, whose whole match is the span, a group in it, and the least length of that group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
_TOKEN_PART_PATTERN = r"[A-Za-z0-9]{20,}"
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]")


@dataclass(frozen=True)
class ScanThresholds:
    """``false_discovery_rate`` holds per text. A truly random token fails the battery with about ``miss_rate``.

    ``effect`` is the least departure from uniformity, as Cohen's w, that ordinary text is taken to show.
    """

    false_discovery_rate: float = 0.05
    miss_rate: float = 1e-4
    effect: float = 0.9


def scan_secrets(
    docs: DataFrame, strictness: ScanThresholds = ScanThresholds()
) -> DataFrame:
    """Per row: ``doc_id`` and its ``secrets`` as ``kind, start, end``, by start and then in the order of ``KINDS``.

    An assignment spans its name and its value. Spans of different known shapes may overlap; a random
    one is left out if it lies within an earlier span. Texts of any length are scanned whole, and null
    or empty ones have no secrets. Rows are judged alone, so repeated rows and null ids come back as
    they came. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # As a generator, the scan is done once, however many columns or filters are derived from it.
    return docs.select(
        "doc_id",
        F.explode(F.array(find_secret_spans(text, strictness))).alias("secrets"),
    )


def find_secret_spans(
    text: Column, strictness: ScanThresholds = ScanThresholds()
) -> Column:
    """The secrets of a text that is not null. Most texts fail two cheap tests and are spared all others."""
    may_assign = text.contains("=") | text.contains(":")
    in_tokens = F.concat(
        _find_pattern_secrets(text, "access"),
        _find_pattern_secrets(text, "hex"),
        _find_random_tokens(text, strictness),
    )
    parts = F.array(
        F.when(may_assign, _find_pattern_secrets(text, "assign")),
        F.when(text.rlike(_TOKEN_PATTERN), in_tokens),
    )
    return let(F.sort_array(F.flatten(F.array_compact(parts))), _drop_covered_spans)


def _to_sortable_spans(spans: Column, kind: str) -> Column:
    """As structs that sort by start, then by kind, and then longest first."""
    rank = F.lit(SECRET_KINDS.index(kind)).alias("rank")
    return F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"), rank, (-span["end"]).alias("minus_end")
        ),
    )


def _find_pattern_secrets(text: Column, kind: str) -> Column:
    pattern, group, least = SECRET_PATTERNS[kind]
    return _to_sortable_spans(
        F.filter(
            matches(text, pattern, group), lambda span: F.length(span["value"]) >= least
        ),
        kind,
    )


def _find_random_tokens(text: Column, strictness: ScanThresholds) -> Column:
    """Whole tokens are tested, and so are their alphanumeric parts, which finds a key inside a path."""

    def is_mixed(span: Column) -> Column:
        return (
            sum(span["value"].rlike(kind).cast("int") for kind in _CHARACTER_CLASSES)
            >= 2
        )

    def tested(span: Column) -> Column:
        fits = p_values(F.btrim(span["value"], F.lit("=")), strictness.effect)
        p_value = let(
            fits,
            lambda fit: F.when(
                fit["random"] >= strictness.miss_rate, fit["ordinary"]
            ).otherwise(1.0),
        )
        return span.withField("p_value", p_value).withField(
            "weight", F.log(span["end"] - span["start"])
        )

    both = F.sort_array(
        F.concat(matches(text, _TOKEN_PATTERN), matches(text, _TOKEN_PART_PATTERN))
    )
    tokens = let(
        both,
        lambda spans: F.filter(
            spans, lambda span, at: ~span.eqNullSafe(F.get(spans, at - 1))
        ),
    )
    results = F.transform(F.filter(tokens, is_mixed), tested)
    return _to_sortable_spans(
        apply_benjamini_hochberg(results, strictness.false_discovery_rate), RANDOM_KIND
    )


def _drop_covered_spans(ranked: Column) -> Column:
    def uncovered(reach: Column) -> Column:
        def adds(span: Column, at: Column) -> Column:
            is_covered = (
                F.coalesce(F.get(reach, at - 1), F.lit(0)) >= -span["minus_end"]
            )
            return (span["rank"] != SECRET_KINDS.index(RANDOM_KIND)) | ~is_covered

        return F.filter(ranked, adds)

    def named(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["rank"]]
        return F.struct(
            kind.alias("kind"),
            span["start"].alias("start"),
            (-span["minus_end"]).alias("end"),
        )

    ends = F.transform(ranked, lambda span: -span["minus_end"])
    return F.transform(let(running(ends, F.greatest), uncovered), named)
