"""Test the containment search against a brute-force comparison of all document and benchmark item pairs."""

import random
from collections import Counter

import pytest

from billstrata.llm.decontamination import (
    ContainmentConfig,
    find_benchmark_matches,
    flag_contamination,
)
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    preserves_input_columns,
    generate_text,
    make_shingles,
    add_conflicting_columns,
    split_words,
)


def make_text_shingles(text):
    words = ("".join(filter(str.isalnum, word.lower())) for word in split_words(text))
    return make_shingles(list(filter(None, words)), 5)


def brute_force_overlaps(rows, items, threshold):
    doc_shingles, item_shingles = (
        {key: make_text_shingles(text) for key, text in records}
        for records in (rows, items)
    )
    overlaps = (
        (
            doc_id,
            item_id,
            len(item_shingles[item_id] & doc_shingles[doc_id])
            / len(item_shingles[item_id]),
        )
        for doc_id in doc_shingles
        for item_id in item_shingles
    )
    return {overlap for overlap in overlaps if overlap[2] >= threshold}


@pytest.mark.parametrize(
    "search",
    [
        ContainmentConfig(),
        ContainmentConfig(threshold=0.4),
        ContainmentConfig(block_bytes=8000),
    ],
)
def test_search_matches_brute_force(spark, search):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, num_words))
        for item_id, num_words in enumerate(
            [5, 6, 9, 12, 19, 20, 35, 36, 60, 150, 700] * 3
        )
    ]
    rows = []
    for doc_id in range(300):
        words = replace_random_words(
            rng.choice(items)[1], doc_id, rng.choice([0, 0, 1, 2, 4])
        ).split()
        split_index = rng.choice([0, len(words) // 2])
        parts = [
            generate_text(1000 + doc_id, rng.choice([0, 7, 400])),
            *words[:split_index],
            generate_text(2000 + doc_id, 90),
            *words[split_index:],
        ]
        rows.append((doc_id, " ".join(parts)))
    matches_df = find_benchmark_matches(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, "item_id"),
        search,
    )
    expected = brute_force_overlaps(rows, items, search.threshold)
    assert (
        set(
            map(
                tuple,
                matches_df.select("doc.doc_id", "item_id", "containment").collect(),
            )
        )
        == expected
    )
    assert 80 < len(expected) < 300


def collect_contamination_flags(spark, rows, items, config=ContainmentConfig()):
    flagged_rows = flag_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, "item_id"),
        config,
    ).collect()
    return Counter(
        (row.doc_id, row.contaminated, tuple(row.item_ids), row.containment)
        for row in flagged_rows
    )


def test_detects_item_at_end_of_long_text(spark):
    item = generate_text(1, 14)
    filler = generate_text(2, 400_000)
    result = collect_contamination_flags(
        spark, [(1, f"{filler} {item}"), (2, filler)], [(7, item)]
    )
    assert result == {(1, True, (7,), 1.0): 1, (2, False, (), 0.0): 1}


def test_ignores_case_and_punctuation_and_threshold_is_inclusive(spark):
    words = generate_text(1, 14).split()
    rows = [
        (1, "!! | ".join(words).upper()),
        (2, " ".join(words[:12])),
        (3, " ".join(words[:11])),
    ]
    result = collect_contamination_flags(spark, rows, [(7, " ".join(words))])
    assert set(result) == {
        (1, True, (7,), 1.0),
        (2, True, (7,), 0.8),
        (3, False, (), 0.0),
    }


def test_handles_nulls_short_items_and_duplicate_rows(spark, as_if_large):
    item = generate_text(1, 20)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "Two words"),
        (None, generate_text(2, 9)),
    ]
    rows = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, item),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    assert collect_contamination_flags(
        spark, [*rows, (5, "two words more"), (6, generate_text(2, 9))], items
    ) == {
        (1, True, (1, 2), 1.0): 2,
        (None, True, (1, 2), 1.0): 1,
        (4, True, (6,), 1.0): 1,
        (6, True, (), 1.0): 1,
        **{(doc_id, False, (), 0.0): 1 for doc_id in (1, 2, 3, 5)},
    }


def test_aggregates_matched_items_across_blocks(spark):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(6)]
    one_item_text = items[0][1]
    two_item_text = f"{items[5][1]} {items[0][1]}"
    rows = [
        (1, two_item_text),
        (1, two_item_text),
        (1, "clean"),
        (2, items[5][1]),
        (None, one_item_text),
        (3, None),
    ]
    assert collect_contamination_flags(
        spark, rows, items, ContainmentConfig(block_bytes=300)
    ) == {
        (1, True, (0, 5), 1.0): 2,
        (2, True, (5,), 1.0): 1,
        (None, True, (0,), 1.0): 1,
        **{(doc_id, False, (), 0.0): 1 for doc_id in (1, 3)},
    }


def test_single_block_uses_one_udf_pass_and_no_shuffle(spark, as_if_large):
    flagged_df = flag_contamination(
        make_documents_df(spark, [(1, "clean")]),
        make_documents_df(spark, [(1, generate_text(1, 20))], "item_id"),
    )
    plan = (
        flagged_df.filter("NOT contaminated")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_inputs(spark):
    assert not collect_contamination_flags(spark, [], [(1, generate_text(1, 20))])
    assert collect_contamination_flags(spark, [(1, generate_text(1, 20))], []) == {
        (1, False, (), 0.0): 1
    }


def test_preserves_input_columns(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(1, generate_text(1, 20))]),
        "item_id",
        "contaminated",
        "matches",
    )
    flagged_df = flag_contamination(
        docs_df,
        add_conflicting_columns(
            make_documents_df(spark, [(1, generate_text(1, 20))], "item_id"), "doc_id"
        ),
    )
    assert (
        preserves_input_columns(flagged_df) and flagged_df.first().contaminated is True
    )
