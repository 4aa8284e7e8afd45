"""Distinguish random tokens from names, paths and serial numbers using built-in Spark expressions.

Three classic randomness tests (Knuth, The Art of Computer Programming, 3.3) are run on each token in its inferred
encoding. Passing them is weak evidence for a short token, so the usual hypotheses are swapped: the null hypothesis
is that the token is structured like ordinary text, and the p-value is the probability that such a token would look
at least this random. Evidence therefore grows with token length, and rejecting the null flags the token as a secret.
"""

import re
import string
from functools import reduce
from math import pi, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    create_map,
    exp,
    floor,
    greatest,
    least,
    length,
    lit,
    log10,
    octet_length,
    position,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from billstrata.llm.columns import bind_once

# Alphabets in ascending order of size. Within an alphabet, each character class is contiguous.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.digits + string.ascii_uppercase + string.ascii_lowercase + "+/",
    "base64url": string.digits + string.ascii_uppercase + string.ascii_lowercase + "-_",
}

# Minimum structure assumed for ordinary tokens: the rate of equal character pairs relative to chance, and the
# correlation between adjacent characters (letters tend to follow letters, and digits follow digits).
_COINCIDENCE_TOLERANCE = 2.0
_CORRELATION_TOLERANCE = 0.2
# Correlation between the runs and serial correlation test scores for a uniform random sequence.
_ORDER_TESTS_CORRELATION = 0.75
# A token is treated as a non-random pattern if the absolute z-score of any test exceeds this value.
_PATTERN_DEVIATIONS = 4.0
# P-values are rounded up to log-scale bins: the number of bins per power of ten, and the maximum bin index.
_STEPS_PER_DECADE, _LAST_STEP = 20, 400


def infer_encoding(token: Column) -> Column:
    """Return the smallest encoding whose alphabet contains every character of the token, or null if none does."""
    matches = (
        when(token.rlike(rf"\A[{re.escape(alphabet)}]+\z"), name)
        for name, alphabet in ENCODINGS.items()
    )
    return coalesce(*matches)


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of the `chi_squared`, `runs` and `serial_correlation` statistics and their combined `p_value`."""
    alphabet = create_map(
        *(lit(value) for entry in ENCODINGS.items() for value in entry)
    )[encoding]
    digits = transform(split(token, ""), lambda char: position(char, alphabet) - 1)

    def add_p_value(statistics: Column) -> Column:
        p_value = _combined_p_value(
            statistics, length(token).cast("double"), length(alphabet).cast("double")
        )
        return statistics.withField("p_value", p_value)

    return bind_once(
        bind_once(
            digits, lambda values: _compute_test_statistics(token, alphabet, values)
        ),
        add_p_value,
    )


def compute_fdr_thresholds(
    tests_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Compute the Benjamini-Hochberg `threshold` per `stratum`, given one (`stratum`, `p_value`) row per test.

    P-values at or below the threshold are significant. They are counted in fixed bins, so only the histogram is
    sorted, and rounding up preserves the FDR guarantee. Strata with no significant p-values are omitted.
    """
    bin_index = least(floor(-log10("p_value") * _STEPS_PER_DECADE), lit(_LAST_STEP))
    histogram_df = tests_df.groupBy(
        "stratum", F.pow(10.0, -bin_index / _STEPS_PER_DECADE).alias("level")
    ).count()
    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(stratum_window.orderBy("level")) / F.sum(
        "count"
    ).over(stratum_window)
    significant_df = histogram_df.withColumn(
        "bar", false_discovery_rate * cumulative_fraction
    ).filter("level <= bar")
    return significant_df.groupBy("stratum").agg(F.max("level").alias("threshold"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _compute_test_statistics(token: Column, alphabet: Column, digits: Column) -> Column:
    n, base = size(digits), length(alphabet)
    counts = transform(
        split(alphabet, ""), lambda char: n - octet_length(replace(token, char))
    )
    chi_squared = _array_sum(
        transform(counts, lambda count: (count - n / base) ** 2)
    ) / (n / base)

    def build_statistics(centred: Column) -> Column:
        def sum_adjacent_pairs(pair_fn) -> Column:
            return _array_sum(
                zip_with(
                    F.slice(centred, 1, n - 1), F.slice(centred, 2, n - 1), pair_fn
                )
            )

        sum_of_squares = _array_sum(transform(centred, lambda value: value * value))
        return struct(
            chi_squared.alias("chi_squared"),
            (
                1
                + sum_adjacent_pairs(
                    lambda left, right: (left * right < 0).cast("double")
                )
            ).alias("runs"),
            (
                sum_adjacent_pairs(lambda left, right: left * right) / sum_of_squares
            ).alias("serial_correlation"),
        )

    # Every alphabet has an even size, so each character is strictly above or below the midpoint.
    centred = bind_once(
        (base - 1) / 2,
        lambda midpoint: transform(digits, lambda digit: digit - midpoint),
    )
    return bind_once(centred, build_statistics)


def _combined_p_value(statistics: Column, n: Column, base: Column) -> Column:
    """Combine the tests using Stouffer's method. A larger per-test z-score indicates more structure."""
    # Chi-squared is linear in the number of equal character pairs. That count is approximately Poisson even for tokens
    # shorter than their alphabet, where the chi-squared approximation fails. Its square root is approximately normal.
    equal_pairs = ((statistics["chi_squared"] + n) * n / base - n) / 2
    expected_pairs = n * (n - 1) / (2 * base)

    def pair_count_z_score(pair_count: Column) -> Column:
        return 2 * (F.sqrt(pair_count + 3 / 8) - F.sqrt(expected_pairs + 3 / 8))

    z_scores = [
        pair_count_z_score(equal_pairs),
        (n + 1 - 2 * statistics["runs"]) / F.sqrt(n - 1),
        statistics["serial_correlation"] * n / F.sqrt(n - 1),
    ]
    uniformity_z = (
        pair_count_z_score(_COINCIDENCE_TOLERANCE * expected_pairs) - z_scores[0]
    )
    order_z = (
        2 * _CORRELATION_TOLERANCE * F.sqrt(n - 1) - z_scores[1] - z_scores[2]
    ) / sqrt(2 + 2 * _ORDER_TESTS_CORRELATION)
    is_pattern = greatest(*map(F.abs, z_scores)) > _PATTERN_DEVIATIONS
    return when(is_pattern, 1.0).otherwise(
        bind_once((uniformity_z + order_z) / sqrt(2), normal_survival_function)
    )


def normal_survival_function(score: Column) -> Column:
    """Approximate P(Z > score) for a standard normal Z (Abramowitz and Stegun, 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(score))
    coefficients = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
    polynomial = reduce(
        lambda acc, coefficient: (acc + coefficient) * t,
        reversed(coefficients),
        lit(0.0),
    )
    tail = polynomial * exp(-score * score / 2) / sqrt(2 * pi)
    return when(score >= 0, tail).otherwise(1 - tail)
