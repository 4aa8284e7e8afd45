"""Near-duplicate document clustering with MinHash LSH buckets and star-shaped candidate graphs.

1. Documents with identical shingle sets are linked up front, and only the smallest id goes on to the next step.
2. Each bucket member gets an edge to the bucket's smallest id, the *centre*, giving n - 1 edges instead of all pairs.
3. A centre's edges form a *star*, which is verified against the full shingle sets in blocks of bounded size. Members
   that do not match the centre are compared with each other, so a false-positive centre does not hide a link.
4. If a star spans several blocks and still has several groups, a single shingle count prunes the members with too
   many exclusive shingles to match another group, such as pages that only share a template. Of the remaining
   members, those outside the largest group are compared with all the others.
"""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from billstrata.llm.columns import expand_struct
from billstrata.llm.minhash import hashed_shingles, choose_rows_per_band, minhash_sketch
from billstrata.llm.shingles import shingle_set
from billstrata.operators.checkpoints import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from billstrata.operators.components import find_connected_components
from billstrata.operators.joins import (
    filter_by_keys,
    prevent_broadcast,
    inner_summary_join,
    summary_join,
)

# Fixed overhead, in shingles, added to each member's weight. This also bounds the number of rows per block.
_MEMBER_OVERHEAD = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents are linked if their sets of `shingle_words`-word shingles have at least this Jaccard `similarity`.
    A pair exactly at the threshold shares none of its `bands` buckets with probability about `miss_rate`; more
    similar pairs are missed far less often. A task compares about `block_shingles` shingles at a time, or twice
    that in the second pass over a star's remaining members.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 48
    miss_rate: float = 1e-6
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.bands, self.block_shingles) < 1
        ):
            raise ValueError(
                "similarity must lie in (0, 1], and the counts must be positive"
            )

    def reached[T: (Column, np.ndarray)](
        self, intersection_size: T, union_size: T
    ) -> T:
        """Check whether the given set sizes meet the Jaccard threshold, using integer arithmetic."""
        numerator, denominator = (
            Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()
        )
        return (intersection_size > 0) & (
            denominator * intersection_size >= numerator * union_size
        )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component, and `kept` is true for rows with that id. Words are
    split on ASCII whitespace, ASCII letters are lowercased, and texts of any length are compared in full. Texts that
    are null or have no words are never linked. Neither are rows with a null id, which are kept with a null
    `component_id`. Rows that share an id are treated as one document, which can be linked through any of its texts.
    """
    rows_per_band = choose_rows_per_band(
        config.similarity, config.bands, config.miss_rate
    )
    sketch_col = minhash_sketch(
        col("text"), config.shingle_words, config.bands, rows_per_band
    )
    texts = docs.select(col("doc_id").cast("long").alias("node"), "text")
    sketches = checkpoint(expand_struct(texts, sketch_col).drop("text"))

    valid_sketches = sketches.filter("node IS NOT NULL AND n_shingles > 0")
    shingle_sets = checkpoint(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("node").alias("node"),
            F.count("*").alias("holders"),
            (first("n_shingles") + _MEMBER_OVERHEAD).alias("weight"),
            first("buckets").alias("buckets"),
        )
    )
    representatives = shingle_sets.filter("holders > 1").select(
        "fingerprint", col("node").alias("neighbour")
    )
    exact_edges = inner_summary_join(
        valid_sketches.select("node", "fingerprint"),
        representatives,
        ["fingerprint"],
        "node",
    )
    roots = _find_component_roots(
        _build_bucket_stars(shingle_sets),
        exact_edges.filter("node > neighbour").drop("fingerprint"),
        texts,
        config,
    )
    return sketches.join(prevent_broadcast(roots), "node", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        coalesce("root", "node").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `near_duplicate_groups`, deduplicating rows with the same non-null id and text."""
    duplicate_ids = (
        near_duplicate_groups(docs, config).filter("NOT kept").select("doc_id")
    )
    retained_docs = docs.filter(isnotnull("doc_id")).join(
        prevent_broadcast(duplicate_ids), "doc_id", "left_anti"
    )
    return docs.filter(isnull("doc_id")).unionByName(
        retained_docs.dropDuplicates(["doc_id", "text"])
    )


def _build_bucket_stars(shingle_sets: DataFrame) -> DataFrame:
    """Return each `node` in a shared bucket with its `weight` and the bucket's `centre`. Centres have a self-edge."""
    members = shingle_sets.select("node", "weight", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.count("*").alias("size")
    )
    edges = inner_summary_join(
        members, buckets.filter("size > 1").drop("size"), ["bucket"], "node"
    )
    return checkpoint(edges.drop("bucket").distinct())


def _find_component_roots(
    stars: DataFrame, exact_edges: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each `node` to its `root`, the smallest id in its connected component. Roots themselves are omitted."""
    texts = checkpoint(
        filter_by_keys(texts, stars.select("node").distinct(), "text").distinct()
    )

    def verify_candidates(assignments: DataFrame) -> DataFrame:
        with_text = assignments.join(prevent_broadcast(texts), "node").select(
            "centre", "block", "group", col("text").cast("binary")
        )
        blocks = with_text.groupBy("centre", "block")
        return blocks.applyInArrow(
            lambda block: _link_block(block, config), "node long, neighbour long"
        )

    slice_counts = stars.groupBy("centre").agg(
        _slice_count(F.sum("weight"), config).alias("slices")
    )
    slice_counts, metrics = checkpoint_with_metrics(
        slice_counts, stars=F.count("*"), cut=count_if(col("slices") > 1)
    )
    members = summary_join(stars, slice_counts, ["centre"], "node", metrics["stars"])
    all_slices = sequence(lit(0), col("slices") - 1)
    assigned_slice = array(_assign_slice(col("slices")))
    block = explode(
        when(col("node") == col("centre"), all_slices).otherwise(assigned_slice)
    )
    assignments = members.select(
        "centre", "node", block.alias("block"), col("node").alias("group")
    )
    roots = find_connected_components(
        verify_candidates(assignments).unionByName(exact_edges)
    )
    if not metrics["cut"]:
        return roots

    unresolved = members.filter("slices > 1 AND node != centre").join(
        prevent_broadcast(roots), "node", "left"
    )
    unresolved = checkpoint(
        unresolved.select(
            "centre", "node", "weight", coalesce("root", "node").alias("group")
        )
    )
    unresolved, unresolved_count = checkpoint_with_count(
        _filter_multi_group_stars(unresolved)
    )
    if unresolved_count:
        unresolved, unresolved_count = checkpoint_with_count(
            prune_unlinkable_members(unresolved, texts, config)
        )
    if not unresolved_count:
        return roots
    new_edges, new_edge_count = checkpoint_with_count(
        verify_candidates(_assign_comparison_blocks(unresolved, config))
    )
    return (
        find_connected_components(new_edges.union(roots)) if new_edge_count else roots
    )


def _filter_multi_group_stars(members: DataFrame) -> DataFrame:
    """Keep the members of stars that contain more than one `group`."""
    return filter_by_keys(members, _find_multi_group_keys(members, "centre"), "node")


def _find_multi_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of `key` that occur in more than one `group`."""
    return (
        df.groupBy(key)
        .agg((F.min("group") < F.max("group")).alias("across"))
        .filter("across")
        .select(key)
    )


def prune_unlinkable_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop the star `members` that provably cannot match another `group` in their star.

    A shingle is *exclusive* (counted in `own`) if no other group contains it. For texts A and B in different groups,
    the intersection has at most A's non-exclusive shingles. The union has all of A's shingles plus B's exclusive
    ones, which number at least the star's minimum. Pruning on this Jaccard upper bound is linear in the number of
    shingles and never loses a link.
    """
    member_texts = (
        members.select("node", "group")
        .distinct()
        .join(prevent_broadcast(texts), "node")
    )
    text_key = struct("node", xxhash64("text")).alias("holder")
    shingles = hashed_shingles(col("text"), config.shingle_words).alias("shingles")
    shingle_sets = checkpoint(member_texts.select(text_key, "group", shingles))
    exploded = shingle_sets.select(
        "holder", "group", explode("shingles").alias("shingle")
    )
    shared_counts = (
        filter_by_keys(
            exploded.drop("group"),
            _find_multi_group_keys(exploded, "shingle"),
            "holder",
        )
        .groupBy("holder")
        .count()
    )
    counts = shingle_sets.select("holder", F.size("shingles").alias("size")).join(
        prevent_broadcast(shared_counts), "holder"
    )
    counts = counts.select(
        "holder.node", "size", (col("size") - col("count")).alias("own")
    )

    size = col("size").cast("long")
    exclusive_count = col("own")
    candidates = checkpoint(
        members.join(
            prevent_broadcast(
                counts.filter(config.reached(size - exclusive_count, size))
            ),
            "node",
        )
    )
    star_minima = candidates.groupBy("centre").agg(F.min("own").alias("least_own"))
    with_minima = summary_join(candidates, star_minima, ["centre"], "node")
    return (
        with_minima.filter(
            config.reached(size - exclusive_count, size + col("least_own"))
        )
        .select(*members.columns)
        .distinct()
    )


def _slice_count(weight: Column, config: SimilarityConfig) -> Column:
    return ceil(weight / config.block_shingles)


def _assign_slice(num_slices: Column) -> Column:
    return pmod(xxhash64("centre", "node"), num_slices)


def _assign_comparison_blocks(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign blocks so that each member outside its star's largest `group` (by weight) is compared with the others.

    A block is a pair of slices of the star. Slices of the largest group are never paired with each other, so a star
    of true duplicates adds no work here, regardless of its size.
    """
    group_weights = members.groupBy("centre", "group").agg(
        F.sum("weight").alias("weight")
    )
    slice_plans = group_weights.groupBy("centre").agg(
        F.max(struct("weight", "group"))["group"].alias("main"),
        _slice_count(F.max("weight"), config).alias("inner"),
        _slice_count(F.sum("weight") - F.max("weight"), config).alias("outer"),
    )
    with_plan = inner_summary_join(
        members, slice_plans.filter("outer > 0"), ["centre"], "node"
    )
    in_main_group = col("group") == col("main")
    inner_slices = col("inner")
    outer_slices = col("outer")
    assigned_slice = when(
        in_main_group, outer_slices + _assign_slice(inner_slices)
    ).otherwise(_assign_slice(outer_slices))
    partner_slices = sequence(
        lit(0),
        when(in_main_group, outer_slices).otherwise(outer_slices + inner_slices) - 1,
    )
    slice_pairs = (
        with_plan.withColumn("own", assigned_slice)
        .withColumn("other", explode(partner_slices))
        .filter("own != other")
    )
    return slice_pairs.withColumn(
        "block",
        least("own", "other") * (outer_slices + inner_slices)
        + greatest("own", "other"),
    )


def _link_block(block: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Merge the groups of similar texts in a block, and return an edge from each merged group to its smaller new id."""
    block = block.sort_by("group")
    shingle_ids = defaultdict(count().__next__)
    shingle_sets = [
        np.fromiter(
            map(
                shingle_ids.__getitem__,
                shingle_set(text.lower().split(), config.shingle_words),
            ),
            np.intp,
        )
        for text in block["text"].to_pylist()
    ]
    is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shared_counts = np.array(
        [np.count_nonzero(is_shared[shingles]) for shingles in shingle_sets]
    )

    def filter_similar(
        centre: int, candidates: np.ndarray, intersection_sizes: np.ndarray
    ) -> np.ndarray:
        return candidates[
            config.reached(
                intersection_sizes,
                sizes[centre] + sizes[candidates] - intersection_sizes,
            )
        ]

    original_groups = block["group"].to_numpy()
    groups = original_groups.copy()
    in_centre = np.zeros(len(shingle_ids), bool)
    for centre, shingles in enumerate(shingle_sets[:-1]):
        candidates = centre + np.flatnonzero(groups[centre:] != groups[centre])
        # Each text's shared shingle count bounds the intersection, which prunes most pairs without comparing them.
        candidates = filter_similar(
            centre,
            candidates,
            np.minimum(shared_counts[centre], shared_counts[candidates]),
        )
        if len(candidates):
            in_centre[shingles] = True
            matches = filter_similar(
                centre,
                candidates,
                np.array(
                    [
                        np.count_nonzero(in_centre[shingle_sets[candidate]])
                        for candidate in candidates
                    ]
                ),
            )
            in_centre[shingles] = False
            groups_to_merge = np.append(groups[matches], groups[centre])
            groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
    changed = groups != original_groups
    return pa.table({"node": original_groups[changed], "neighbour": groups[changed]})
