"""Test quality metrics against a pure Python reference implementation. All low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from billstrata.llm.quality import (
    BASE_POLICY,
    RULE_BITS,
    STANDARD_POLICY,
    STRICT_POLICY,
    apply_policy,
    build_quality_metrics,
    compute_rule_ablations,
)
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    split_words,
)

SINGLE_VIOLATION_TEXTS = {
    "too_few_words": f"{generate_text(1, 49)}.",
    "repeated_phrases": f"{generate_text(2, 20)} {generate_text(2, 20)} {generate_text(3, 39)}.",
    "too_many_words": f"{generate_text(4, 100_001)}.",
    "odd_word_length": " ".join(word * 4 for word in generate_text(5, 60).split())
    + ".",
    "many_symbols": f"{generate_text(6, 60)}#*$%&|<.",
    "repeated_lines": f"{generate_text(7, 60)}.\nMenu.\n{generate_text(8, 9)}.\nMenu.\n{generate_text(9, 9)}.\nMenu.",
    "few_letters": f"{generate_text(10, 60)} {' '.join(map(str, range(1000, 1020)))}.",
    "mostly_capitals": f"{generate_text(11, 60).upper()}.",
    "mostly_bullets": "\n".join(
        f" • {generate_text(seed, 12)}." for seed in range(20, 26)
    ),
    "many_ellipses": f"{generate_text(12, 30)}… \n{generate_text(13, 30)}.",
    "few_sentence_ends": generate_text(14, 60),
}
# Boundary cases: each text is exactly at a rule's threshold.
CLEAN_TEXTS = [
    f"{generate_text(1, 50)}.",
    f"{generate_text(2, 20)} {generate_text(2, 20)} {generate_text(3, 40)}.",
    f"{generate_text(6, 60)}#*$%&|.",
]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return build_quality_metrics(
        make_documents_df(
            spark,
            enumerate([*SINGLE_VIOLATION_TEXTS.values(), *CLEAN_TEXTS, "### !!!"]),
        )
    )


def test_word_and_repetition_metrics_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(400)]
    texts += [
        None,
        "a a a",
        "a a a a",
        "ha " * 150_000,
        f"{generate_text(1, 150_000)} {generate_text(1, 3)}",
    ]
    metrics_df = build_quality_metrics(
        make_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    rows = metrics_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert list(map(tuple, rows)) == list(map(compute_expected_metrics, texts))


def test_letter_and_line_punctuation_metrics_match_reference(spark):
    def compute_expected_counts(text):
        lines = [line.strip(" \t\v\f\r") for line in text.split("\n")]
        return (
            sum(not any(map(str.isalpha, word)) for word in split_words(text)),
            sum(map(str.isupper, text)),
            sum(line.startswith(("-", "•")) for line in lines),
            sum(line.endswith(("...", "…")) for line in lines),
            sum(line.endswith((".", "。")) for line in lines),
        )

    rng = random.Random(0)
    fragments = [*"aÉ𝐀7😀-•.。… \n\n\t\v\f\r\xa0", "..."]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    metrics_df = build_quality_metrics(
        make_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    metric_cols = (
        "n_letterless_words",
        "n_capitals",
        "n_bullet_lines",
        "n_ellipsis_lines",
        "n_sentence_lines",
    )
    assert list(map(tuple, metrics_df.select(*metric_cols).collect())) == list(
        map(compute_expected_counts, texts)
    )


def test_each_rule_violation_sets_only_its_bit(ledger):
    failure_bits = [row.failure_bits for row in ledger.orderBy("doc_id").collect()]
    assert failure_bits[:-1] == [
        *(RULE_BITS[name] for name in SINGLE_VIOLATION_TEXTS),
        *[0] * len(CLEAN_TEXTS),
    ]


def test_policies_filter_on_stored_failure_bits(ledger):
    kept_counts = [
        apply_policy(ledger, policy).filter("kept").count()
        for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
    ]
    assert kept_counts == [9 + len(CLEAN_TEXTS), 2 + len(CLEAN_TEXTS), len(CLEAN_TEXTS)]


def test_ablations_match_toggling_each_rule(ledger):
    rows = ledger.collect()
    policies = {
        policy.version: policy
        for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
    }
    ablations = compute_rule_ablations(ledger).collect()
    assert len(ablations) == len(policies) * len(RULE_BITS)
    for ablation in ablations:
        policy, bit = policies[ablation.policy_version], RULE_BITS[ablation.rule]
        toggled_mask = policy.mask ^ bit
        switched_rows = [
            row
            for row in rows
            if bool(row.failure_bits & policy.mask)
            != bool(row.failure_bits & toggled_mask)
        ]
        assert ablation.enforced == (ablation.rule in policy.rules)
        assert ablation.n_failing == sum(bool(row.failure_bits & bit) for row in rows)
        assert ablation.n_kept == sum(
            not row.failure_bits & policy.mask for row in rows
        )
        assert (ablation.n_switched, ablation.switched_words) == (
            len(switched_rows),
            sum(row.n_words for row in switched_rows),
        )


def test_null_and_blank_texts_fail_only_min_word_count(spark, tmp_path):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(None, None), (1, ""), (1, ""), (2, " \n")]),
        "words",
        "n_words",
        "kept",
    )
    build_quality_metrics(docs_df, str(tmp_path / "ledger"))
    stored_rows = apply_policy(spark.read.parquet(str(tmp_path / "ledger"))).collect()
    assert Counter((row.doc_id, row.failure_bits, row.kept) for row in stored_rows) == {
        (None, 1, False): 1,
        (1, 1, False): 2,
        (2, 1, False): 1,
    }


def test_handles_empty_input(spark):
    empty_df = build_quality_metrics(make_documents_df(spark, []))
    assert (
        not apply_policy(empty_df).collect()
        and not compute_rule_ablations(empty_df).collect()
    )
