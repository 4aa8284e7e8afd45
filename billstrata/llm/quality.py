"""Rule-based quality filtering: metrics are computed once, and policies and ablations reuse the stored bitmask.

The thresholds follow the published filters of Gopher (Rae et al. 2021) and FineWeb (Penedo et al. 2024).
Uses only built-in Spark expressions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    col,
    concat,
    concat_ws,
    count,
    endswith,
    expr,
    flatten,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
)

from billstrata.llm.columns import bind_once, text_or_empty
from billstrata.operators.checkpoints import checkpoint_to_parquet

# Failure condition for each rule. A rule's position is its bit in the stored `failure_bits`, so only append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "mostly_capitals": "100 * n_capitals > 40 * word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "few_sentence_ends": "100 * n_sentence_lines < 12 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}

_WHITESPACE = " \t\n\v\f\r"
# Line prefixes that mark a list item, and line suffixes that mark an ellipsis or the end of a sentence.
_BULLETS = ("-", "*", "•", "‣", "◦", "▪")
_ELLIPSES = ("...", "…")
_SENTENCE_ENDS = (".", "!", "?", "。", "！", "？", '"', "”")


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def rejects(self) -> Column:
        """Return a predicate that is true when a metrics row fails any of the policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask) != 0


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "repeated_lines",
        "few_letters",
        "mostly_capitals",
        "mostly_bullets",
        "many_ellipses",
    ),
)
STRICT_POLICY = QualityPolicy(
    3, (*STANDARD_POLICY.rules, "too_many_words", "few_sentence_ends")
)


def build_quality_metrics(docs: DataFrame, output_path: str | None = None) -> DataFrame:
    """Compute quality metrics over each full text and persist `doc_id`, the metrics and `failure_bits`.

    The result is written to `output_path`, which must not exist yet, or to the shared directory by default. Words
    are split on ASCII whitespace, and blank lines are ignored. A null text is treated as empty and fails only
    `too_few_words`. Rows are processed independently, so null ids and duplicate rows each get their own output row.
    """
    text = col("text")
    words = array_remove(split(text, f"[{_WHITESPACE}]+"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]"))
    tokenized = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {"words": words, "lines": lines}
    )
    tokenized = tokenized.withColumns(
        {
            "spaced": concat_ws(" ", lit(""), "words"),
            "bare_lines": transform(
                "lines", lambda line: btrim(line, lit(_WHITESPACE))
            ),
        }
    )
    raw_metrics = tokenized.select(
        "doc_id",
        *(
            value.cast("long").alias(name)
            for name, value in _build_metric_columns().items()
        ),
    )
    failure_bits = (
        expr(condition).cast("long") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    metrics = raw_metrics.withColumn(
        "failure_bits", reduce(lambda acc, bit: acc.bitwiseOR(bit), failure_bits)
    )
    if output_path is None:
        return checkpoint_to_parquet(metrics)
    metrics.write.parquet(output_path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(output_path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add a `kept` flag and the `policy_version` that produced it."""
    return metrics.withColumns(
        {"kept": ~policy.rejects(), "policy_version": lit(policy.version)}
    )


def compute_rule_ablations(
    metrics: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Compute the impact of each `rule` under each `policy_version`, from a single aggregation by failure bitmask.

    `n_failing` counts the documents that fail the rule, and `n_kept` those that pass the policy. Toggling the rule
    (off if `enforced`, otherwise on) would flip the result for `n_switched` documents with `switched_words` words.
    """
    counts_by_bitmask = metrics.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rule_pairs = (
        struct(
            lit(policy.version).alias("policy_version"),
            lit(name).alias("rule"),
            lit(policy.mask).cast("long").alias("mask"),
            lit(bit).cast("long").alias("bit"),
        )
        for policy in policies
        for name, bit in RULE_BITS.items()
    )
    flip_condition = "(failure_bits & (mask | bit)) = bit"
    return (
        counts_by_bitmask.select("*", inline(array(*policy_rule_pairs)))
        .groupBy("policy_version", "rule", expr("(mask & bit) != 0").alias("enforced"))
        .agg(
            expr("sum(if((failure_bits & bit) != 0, docs, 0))").alias("n_failing"),
            expr("sum(if((failure_bits & mask) = 0, docs, 0))").alias("n_kept"),
            expr(f"sum(if({flip_condition}, docs, 0))").alias("n_switched"),
            expr(f"sum(if({flip_condition}, words, 0))").alias("switched_words"),
        )
    )


def _build_metric_columns() -> dict[str, Column]:
    """Build metric expressions from `words`, `spaced` (a space before each word), `lines` and trimmed `bare_lines`."""

    def count_matches(pattern: str) -> Column:
        return regexp_count("spaced", lit(pattern))

    def count_matching_lines(
        predicate: Callable[[Column, Column], Column], markers: Sequence[str]
    ) -> Column:
        return size(
            F.filter(
                "bare_lines",
                lambda line: reduce(
                    or_, (predicate(line, lit(marker)) for marker in markers)
                ),
            )
        )

    return {
        "n_words": size("words"),
        "word_chars": length("spaced") - size("words"),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_letterless_words": count_matches(r" [^ \p{L}]++(?![^ ])"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_bullet_lines": count_matching_lines(startswith, _BULLETS),
        "n_ellipsis_lines": count_matching_lines(endswith, _ELLIPSES),
        "n_sentence_lines": count_matching_lines(endswith, _SENTENCE_ENDS),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent.

    Each trigram and its start offset are encoded as one string for sorting, since Spark compares structs much slower.
    """

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_trigram(index: Column) -> Column:
            return substring_index(sorted_trigrams[index], " ", 3)

        def get_word_positions(index: Column) -> Column:
            return bind_once(
                substring_index(sorted_trigrams[index], " ", -1).cast("int"),
                lambda start: sequence(start, start + 2),
            )

        duplicate_indices = F.filter(
            sequence(lit(1), size(sorted_trigrams) - 1),
            lambda i: get_trigram(i) == get_trigram(i - 1),
        )
        return size(
            array_distinct(
                flatten(
                    transform(
                        duplicate_indices,
                        lambda i: concat(
                            get_word_positions(i - 1), get_word_positions(i)
                        ),
                    )
                )
            )
        )

    def count_from_trigrams(trigrams: Column) -> Column:
        indexed_trigrams = transform(
            trigrams, lambda trigram, start: concat_ws(" ", trigram, start)
        )
        has_duplicates = size(array_distinct(trigrams)) < size(trigrams)
        return when(
            has_duplicates, bind_once(sort_array(indexed_trigrams), count_covered_words)
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - 3)
    trigrams = transform(
        starts,
        lambda i: concat(words[i], lit(" "), words[i + 1], lit(" "), words[i + 2]),
    )
    return when(size(words) > 3, bind_once(trigrams, count_from_trigrams)).otherwise(0)
