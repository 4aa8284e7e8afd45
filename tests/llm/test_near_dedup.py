"""Test near-duplicate grouping against a brute-force comparison of all document pairs."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from billstrata.llm.minhash import OnePermutationHasher, choose_rows_per_band
from billstrata.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    prune_unlinkable_members,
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


def brute_force_duplicate_groups(rows, shingle_size, threshold_percent):
    shingles = {
        doc_id: make_shingles(
            split_words((text or "").encode().lower().decode()), shingle_size
        )
        for doc_id, text in rows
    }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_percent * len(shingles[left] | shingles[right]):
            min_group, max_group = sorted((group_ids[left], group_ids[right]))
            group_ids = {
                doc_id: min_group if group_id == max_group else group_id
                for doc_id, group_id in group_ids.items()
            }
    return {
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], doc_id == group_ids[doc_id])
        for doc_id in shingles
    }


def collect_duplicate_groups(spark, rows, config):
    return Counter(
        map(
            tuple,
            near_duplicate_groups(make_documents_df(spark, rows), config).collect(),
        )
    )


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, width, percent):
    texts = [
        replace_random_words(generate_text(base, 30 + 20 * base), seed, seed % 6)
        for base in range(12)
        for seed in range(12)
    ]
    chain = [generate_text(99, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    short_texts = [
        "one",
        "ONE",
        "one two",
        " one\ttwo\n",
        "two one",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "",
        " \n",
        None,
    ]
    rows = list(enumerate([*texts, *reversed(chain), *short_texts]))
    assert set(
        collect_duplicate_groups(spark, rows, SimilarityConfig(width, percent / 100))
    ) == brute_force_duplicate_groups(rows, width, percent)


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1, 22).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:19])), (3, " ".join(words[4:]))]
    assert set(collect_duplicate_groups(spark, rows, SimilarityConfig(3, 0.85))) == {
        (1, 20, 1, True),
        (2, 17, 1, False),
        (3, 16, 3, True),
    }


def test_splits_large_candidate_groups_without_losing_links(spark, as_if_large):
    # The shared passage is the centre of most LSH buckets but matches nothing; only the paired variants match each other.
    passage = generate_text(0, 100)
    paired_variants = [
        f"{passage} {generate_text(seed // 2, 20)} {generate_text(1000 + seed, 9)}"
        for seed in range(2, 80)
    ]
    edited_copies = [
        replace_random_words(generate_text(500, 120), seed, seed % 7)
        for seed in range(150)
    ]
    rows = list(
        enumerate(
            [
                passage,
                *paired_variants,
                *edited_copies,
                *[generate_text(500, 120)] * 100,
            ]
        )
    )
    config = SimilarityConfig(3, 0.85, bands=8, block_shingles=4000)
    assert set(
        collect_duplicate_groups(spark, rows, config)
    ) == brute_force_duplicate_groups(rows, 3, 85)


def collect_linkable_nodes(spark, rows, group_ids):
    members = [(0, node, 1, group_ids.get(node, node)) for node in dict(rows)]
    members = spark.createDataFrame(
        members, "centre long, node long, weight long, group long"
    )
    linkable_df = prune_unlinkable_members(
        members, make_documents_df(spark, rows, "node"), SimilarityConfig(3, 0.85)
    )
    return sorted(row.node for row in linkable_df.collect())


@pytest.mark.parametrize("own_words", [12, 40])
def test_prunes_texts_that_share_only_a_template(spark, own_words):
    rows = [
        (node, f"{generate_text(0, 100)} {generate_text(node // 2, own_words)}")
        for node in range(2, 60)
    ]
    assert (
        collect_linkable_nodes(spark, rows, {node: node - node % 2 for node, _ in rows})
        == []
    )


def test_pruning_keeps_node_if_any_of_its_texts_meets_threshold(spark, as_if_large):
    words = generate_text(1, 22).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:19])),
        (2, generate_text(2, 30)),
        (3, " ".join(words[:9] + ["x", "y"])),
    ]
    assert collect_linkable_nodes(spark, rows, {}) == [1, 2]


def test_finds_links_across_blocks_of_templated_texts(spark):
    template = generate_text(0, 200)
    pages = [
        f"{template} {generate_text(seed, 12 + seed % 30)}" for seed in range(1, 120)
    ]
    rows = list(
        enumerate(
            [
                f"{template} {generate_text(999, 60)}",
                *pages,
                *(f"{page} more" for page in pages[::7]),
            ]
        )
    )
    assert set(
        collect_duplicate_groups(
            spark, rows, SimilarityConfig(3, 0.85, bands=8, block_shingles=3000)
        )
    ) == brute_force_duplicate_groups(rows, 3, 85)


def test_compares_long_texts_without_truncation(spark):
    prefix = generate_text(1, 60_000)
    suffix = generate_text(3, 40_000)
    rows = [
        (1, f"{prefix} {generate_text(2, 40_000)}"),
        (2, f"{prefix} {suffix}"),
        (3, f"start {prefix} {suffix}"),
    ]
    assert {
        (row[0], row[2])
        for row in collect_duplicate_groups(spark, rows, SimilarityConfig())
    } == {(1, 1), (2, 2), (3, 2)}


def test_handles_null_ids_and_duplicate_rows(spark):
    text_a = generate_text(1, 10)
    text_b = generate_text(2, 10)
    rows = [
        (None, text_a),
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (7, text_b),
        (8, None),
        (8, None),
    ]
    assert collect_duplicate_groups(spark, rows, SimilarityConfig()) == {
        (None, 6, None, True): 2,
        (1, 6, 1, True): 2,
        (5, 6, 1, False): 2,
        (7, 6, 1, False): 1,
        (8, 0, 8, True): 2,
    }
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "node", "kept", "n_shingles"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        None: 2,
        1: 1,
        8: 1,
    }
    assert deduplicated_df.columns == docs_df.columns and preserves_input_columns(
        deduplicated_df
    )


def test_handles_empty_input(spark):
    assert not collect_duplicate_groups(spark, [], SimilarityConfig())


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    hasher = OnePermutationHasher(256)
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(200):
        union = rng.integers(0, 2**64, size, dtype=np.uint64)
        left = np.sort(union[: size * 3 // 4])
        right = np.sort(union[size // 4 :])
        estimates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.015)
    assert np.std(estimates) < 0.06


def test_maximizes_rows_per_band_within_false_negative_rate():
    rows_per_band = choose_rows_per_band(0.8, 48, 1e-6)
    assert (
        (1 - 0.8**rows_per_band) ** 48 <= 1e-6 < (1 - 0.8 ** (rows_per_band + 1)) ** 48
    )
    with pytest.raises(ValueError):
        choose_rows_per_band(0.1, 4, 1e-6)
