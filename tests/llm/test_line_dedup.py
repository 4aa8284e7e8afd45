"""Test line deduplication against a brute-force edit distance comparison of all line pairs."""

import random
from collections import Counter

import pytest

from billstrata.llm.line_dedup import drop_duplicate_lines
from tests.llm.corpus import (
    make_documents_df,
    preserves_input_columns,
    generate_text,
    add_conflicting_columns,
)


def is_within_edit_distance(left, right, max_edits):
    if max_edits < 0 or abs(len(left) - len(right)) > max_edits:
        return False
    first_mismatch = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if first_mismatch is None:
        return True
    return any(
        is_within_edit_distance(
            left[first_mismatch + a :], right[first_mismatch + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(rows, max_edits, min_length):
    seen, result = [], []
    for doc_id, text in sorted(rows):
        kept_lines, num_exact, num_near = [], 0, 0
        for line in text.split("\n"):
            stripped = line.strip(" \t\r")
            if stripped and stripped in seen:
                num_exact += 1
            elif any(
                min(len(stripped), len(other)) >= min_length
                and is_within_edit_distance(stripped, other, max_edits)
                for other in seen
            ):
                num_near += 1
            else:
                kept_lines.append(line)
            seen.append(stripped)
        result.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(kept_lines) + num_exact + num_near,
                num_exact,
                num_near,
            )
        )
    return Counter(result)


def run_line_dedup(spark, rows, *options):
    return Counter(
        map(
            tuple,
            drop_duplicate_lines(make_documents_df(spark, rows), *options).collect(),
        )
    )


def generate_mutated_corpus(seed):
    rng, alphabet = random.Random(seed), "ab é😀"
    base_lines = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 3, 5, 6, 7, 17, 18, 19, 24, 25, 36, 45, 70)
    ]

    def generate_line():
        text = rng.choice(base_lines)
        for _ in range(rng.randint(0, 4)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        return text

    return [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 12))))
        for doc_id in rng.sample(range(-50, 200), 70)
    ]


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_dedup_matches_brute_force(spark, edits):
    rows = generate_mutated_corpus(edits)
    assert run_line_dedup(spark, rows, edits, 5) == brute_force_line_dedup(
        rows, edits, 5
    )


def test_handles_skewed_lines_on_shuffle_path(spark, as_if_large):
    footers = [
        (1000 + page, f"Accept all cookies\nYou are on page {page:03} of this site")
        for page in range(300)
    ]
    rows = [*generate_mutated_corpus(7), *footers]
    assert run_line_dedup(spark, rows, 1, 5) == brute_force_line_dedup(rows, 1, 5)


def test_compares_long_lines_without_truncation(spark):
    line = generate_text(1, 20_000)
    separator = "-" * 30_000
    one_edit, two_edits = f"{line[:-9]}#{line[-9:]}", f"{line[:-20]}##{line[-18:]}"
    result = run_line_dedup(
        spark,
        [(1, f"{line}\n{separator}"), (2, f"{one_edit}\n{two_edits}\n{separator}-")],
    )
    assert result == {
        (1, f"{line}\n{separator}", 2, 0, 0): 1,
        (2, two_edits, 3, 0, 2): 1,
    }


def test_handles_nulls_blanks_and_duplicate_rows(spark):
    rows = [
        (None, "a\nnew"),
        (2, "a\n\n a\r\n\nb"),
        (2, "a\n\n a\r\n\nb"),
        (3, "b"),
        (4, None),
        (5, ""),
        (None, None),
    ]
    assert run_line_dedup(spark, rows) == {
        (2, "a\n\n\nb", 5, 1, 0): 2,
        (3, "", 1, 1, 0): 1,
        (4, None, 0, 0, 0): 1,
        (5, "", 1, 0, 0): 1,
        (None, "new", 2, 1, 0): 1,
        (None, None, 0, 0, 0): 1,
    }


def test_deduplicates_lines_across_texts_with_same_id(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(1, "shared\none"), (1, "shared\ntwo")]),
        "line",
        "place",
        "N_LINES",
    )
    result_df = drop_duplicate_lines(docs_df)
    assert sorted(
        line for row in result_df.collect() for line in row.text.split("\n")
    ) == ["one", "shared", "two"]
    assert preserves_input_columns(result_df) and result_df.first().n_lines == 2


def test_handles_empty_input(spark):
    assert not run_line_dedup(spark, [])
