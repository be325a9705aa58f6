"""Column expressions that test whether a token is uniformly random over an encoding's alphabet."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnflow.llm.expressions import let, total

# The alphabets of common encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Bins coarse enough that even a short token has sufficient counts for a chi-squared test.
_CHARACTER_BINS = (
    digits,
    "AEIOUaeiou",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "bcdfghjklmnpqrstvwxyz+/-_",
)

# Correlation between the runs and serial statistics for uniformly distributed symbols.
_CORRELATION = -0.75


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet containing every character of ``token``, or null if none does."""
    return F.coalesce(
        *(
            F.when(F.translate(token, alphabet, "") == "", alphabet)
            for alphabet in ENCODINGS.values()
        )
    )


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Compute four test statistics for a token of at least two characters.

    For a random token, ``cells`` is chi-squared with ``freedom`` degrees of freedom, and ``symbols``,
    ``runs`` and ``serial`` are standard normal.
    """
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet).cast("double")

    def count_chars(text: Column, chars: str) -> Column:
        return F.length(text) - F.length(F.translate(text, chars, ""))

    expected_counts = [
        length * count_chars(alphabet, chars) / alphabet_size
        for chars in _CHARACTER_BINS
    ]
    bin_terms = (
        F.try_divide((count_chars(token, chars) - expected) ** 2, expected)
        for chars, expected in zip(_CHARACTER_BINS, expected_counts)
    )
    chi_squared_terms = F.array_compact(F.array(*bin_terms))

    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda char: (length - F.length(F.replace(token, char))) ** 2,
    )
    frequency_z = _chi_squared_to_z_score(
        total(squared_counts) * alphabet_size / length - length, alphabet_size - 1
    )

    def build_statistics(centered: Column) -> Column:
        lag_products = F.transform(
            F.slice(centered, 2, F.size(centered) - 1),
            lambda value, i: value * centered[i],
        )
        return F.struct(
            total(chi_squared_terms).alias("cells"),
            (F.size(chi_squared_terms) - 1).alias("freedom"),
            frequency_z.alias("symbols"),
            (
                -total(F.transform(lag_products, lambda product: F.signum(product)))
                / F.sqrt(length - 1)
            ).alias("runs"),
            (
                total(lag_products) * 12 / (alphabet_size**2 - 1) / F.sqrt(length - 1)
            ).alias("serial"),
        )

    return let(
        F.transform(
            F.split(token, ""),
            lambda char: F.position(char, alphabet) - (alphabet_size + 1) / 2,
        ),
        build_statistics,
    )


def p_values(token: Column, effect_size: float) -> Column:
    """Return p-values under the ``random`` and ``ordinary`` text hypotheses, or nulls for an unknown encoding.

    The tests are combined into one chi-squared statistic. Ordinary text is assumed to shift it by
    ``effect_size`` squared per character, so longer tokens that pass give stronger evidence against ordinary text.
    """

    def combine_tests(stats: Column) -> Column:
        decorrelated_serial = (stats["serial"] - _CORRELATION * stats["runs"]) / (
            1 - _CORRELATION**2
        ) ** 0.5
        z_scores = (stats["symbols"], stats["runs"], decorrelated_serial)
        statistic = reduce(lambda acc, z: acc + z**2, z_scores, stats["cells"])
        dof = stats["freedom"] + len(z_scores)
        ordinary_mean = F.sqrt(F.length(token) * effect_size**2 + dof - 1)
        return F.struct(
            _normal_tail(_chi_squared_to_z_score(statistic, dof)).alias("random"),
            _normal_tail(ordinary_mean - F.sqrt(statistic)).alias("ordinary"),
        )

    return let(
        infer_alphabet(token),
        lambda alphabet: let(run_randomness_tests(token, alphabet), combine_tests),
    )


def apply_benjamini_hochberg(
    test_results: Column, false_discovery_rate: float
) -> Column:
    """Keep the structs whose ``p_value`` and ``weight`` are significant under weighted Benjamini-Hochberg.

    See Genovese, Roeder and Wasserman, "False Discovery Control with P-Value Weighting" (2006).
    """

    def filter_significant(items: Column) -> Column:
        def compute_threshold(total_weight: Column) -> Column:
            sorted_p_values = F.sort_array(
                F.transform(items, lambda item: item["p_value"] / item["weight"])
            )
            return F.array_max(
                F.filter(
                    sorted_p_values,
                    lambda weighted_p, i: weighted_p
                    <= (i + 1) * false_discovery_rate / total_weight,
                )
            )

        threshold = let(total(items["weight"]), compute_threshold)
        return let(
            threshold,
            lambda cutoff: F.filter(
                items, lambda item: item["p_value"] / item["weight"] <= cutoff
            ),
        )

    return let(test_results, filter_significant)


def _chi_squared_to_z_score(chi_squared: Column, dof: Column) -> Column:
    """Apply the Wilson-Hilferty cube-root transform."""
    return (F.cbrt(chi_squared / dof) - 1 + 2 / (9 * dof)) / F.sqrt(2 / (9 * dof))


def _normal_tail(z: Column) -> Column:
    """Return the standard normal upper-tail probability, using the logistic approximation of Bowling et al. (2009)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z**3))
