"""Test secret span detection against a Python regex reference. All credentials here are synthetic."""

import random
import re
from itertools import pairwise
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit

from billstrata.llm.randomness import (
    ENCODINGS,
    compute_fdr_thresholds,
    infer_encoding,
    normal_survival_function,
    run_randomness_tests,
)
from tests.llm.corpus import make_documents_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NON_SECRET_TEXTS = [
    "internationalizations",
    "AbstractSingletonProxyFactoryBean",
    "convertUTF8StringToHTMLEntities",
    "/usr/local/lib/python3/site-packages",
    "release-2024-01-15-candidate2",
    "x86_64-unknown-linux-gnu",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "00000000000000000000000a",
    "a1a1a1a1a1a1a1a1a1a1a1a1a1",
    "INVOICE2024000000001234",
    "12345678901234567890123",
    "test_base64_encoding_roundtrip",
]


def find_expected_secret_spans(text):
    spans = [
        (*match.span(), "assign")
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return [
        (kind, start, end)
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    ]


def test_randomness_statistics_match_reference_formulas(spark):
    token = "3f9a0c27d1e84b65ffa01c"
    stats_df = make_documents_df(spark, [(1, token)]).select(
        run_randomness_tests(col("text"), infer_encoding(col("text")))
    )
    stats = stats_df.first()[0]
    centered = [int(digit, 16) - 7.5 for digit in token]
    expected_count = len(token) / 16
    counts = map(token.count, ENCODINGS["hex"])
    assert stats.chi_squared == pytest.approx(
        sum((count - expected_count) ** 2 / expected_count for count in counts)
    )
    assert stats.runs == 1 + sum(left * right < 0 for left, right in pairwise(centered))
    lag_product_sum = sum(left * right for left, right in pairwise(centered))
    assert stats.serial_correlation == pytest.approx(
        lag_product_sum / sum(value**2 for value in centered)
    )


def test_normal_survival_function(spark):
    z_scores = [-3.0, -0.5, 0.0, 1.0, 4.0]
    tail_probabilities = (
        spark.range(1)
        .select(*(normal_survival_function(lit(z)) for z in z_scores))
        .first()
    )
    assert list(tail_probabilities) == pytest.approx(
        [1 - NormalDist().cdf(z) for z in z_scores], abs=1e-7
    )


def test_thresholds_follow_benjamini_hochberg_within_each_stratum(spark):
    p_values = {"long": [0.0, 0.001, 0.029, 0.03, 0.9], "short": [0.03, *[0.5] * 20]}
    p_values_df = spark.createDataFrame(
        [(stratum, p) for stratum in p_values for p in p_values[stratum]],
        ["stratum", "p_value"],
    )
    thresholds = dict(compute_fdr_thresholds(p_values_df, 0.05).collect())
    assert list(thresholds) == ["long"] and 0.03 <= thresholds["long"] <= 0.05 * 4 / 5
