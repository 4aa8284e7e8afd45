"""Detect benchmark items in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero for a short item in a long document even when the item is
fully contained. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller 2016), partitioning by size bounds that loss. Items
with w to 2w - 1 shingles form a partition, and for that partition documents are sketched in windows of w shingles. If
a document contains a fraction t of an item, each of the item's MinHashes collides with a window's with probability at
least t / 2, regardless of document length or where the overlap occurs. A single collision produces a candidate pair,
and every candidate is verified against the exact shingles of the full document.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from billstrata.llm.batches import map_chunks, broadcast_object
from billstrata.llm.columns import document_key, unique_column_name, join_findings
from billstrata.llm.sharding import assign_shards
from billstrata.llm.shingles import (
    odd_multipliers,
    shingle_hashes,
    shingle_set,
    split_words,
)


@dataclass(frozen=True)
class ContainmentConfig:
    """Match criteria and tuning parameters for the containment search.

    A document matches an item if it contains at least a `threshold` fraction of the item's distinct
    `shingle_words`-word shingles. `miss_rate` is the upper bound on the false negative rate. Items are indexed and
    broadcast in blocks of about `block_bytes` of text, and each block requires one scan of the documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_bytes: int = 16 * 1024 * 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.block_bytes) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and the counts must be positive"
            )

    @property
    def permutations(self) -> int:
        return ceil(log(self.miss_rate) / log(1 - self.threshold / 2))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Add `contaminated`, the sorted matching `item_ids`, and their maximum `containment` (0 if there are none).

    See `find_benchmark_matches` for the matching rules. The last block of items is searched in the same scan that
    returns the rows, so a single-block benchmark needs no shuffle or second read of the documents. Matches from
    earlier blocks are joined in.
    """
    *earlier_blocks, last_block = _build_block_match_columns(benchmark, config)
    temp_col_name = unique_column_name(docs, "matches")
    matches = col(temp_col_name)
    matched_df = docs.withColumn(temp_col_name, last_block)
    if earlier_blocks:
        matches_agg = collect_set(struct("item_id", "containment")).alias("matches")
        earlier_matches_df = (
            _explode_block_matches(docs, earlier_blocks).groupBy("doc").agg(matches_agg)
        )
        matched_df = join_findings(
            matched_df,
            earlier_matches_df,
            lambda finding: {
                temp_col_name: concat(matches, coalesce(finding["matches"], array()))
            },
        )
    output_cols = {
        "contaminated": size(matches) > 0,
        "item_ids": sort_array(array_distinct(array_compact(matches["item_id"]))),
        "containment": coalesce(array_max(matches["containment"]), lit(0.0)),
    }
    return matched_df.withColumns(output_cols).drop(temp_col_name)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return `doc`, `item_id` and exact `containment` for each row of `docs` and each benchmark item it contains.

    `benchmark` must have an integer `item_id` and a `text` column. Text is tokenized on whitespace, lowercased and
    stripped to letters and digits, and is never truncated. Null texts and texts without words never match on either
    side, and an item shorter than one shingle only matches a document consisting of exactly its words. Items are
    deduplicated, and null ids are passed through.
    """
    return _explode_block_matches(docs, _build_block_match_columns(benchmark, config))


def _build_block_match_columns(
    benchmark: DataFrame, config: ContainmentConfig
) -> list[Column]:
    """Build one array column per block, listing the items found in a row's `text`. Always returns at least one."""

    def build_match_column(block: pa.Table) -> Column:
        get_index = broadcast_object(
            benchmark.sparkSession, BenchmarkIndex(block, config)
        )
        return map_chunks(
            col("text"),
            lambda: get_index().matches,
            "array<struct<item_id: long, containment: double>>",
        )

    return list(
        map(build_match_column, _iter_benchmark_blocks(benchmark, config.block_bytes))
    )


def _explode_block_matches(
    docs: DataFrame, block_matches: Sequence[Column]
) -> DataFrame:
    """Return one row per match. Each block gets its own scan so that a task loads only one index at a time."""
    block_dfs = (
        docs.select(document_key(), matches.alias("matches"))
        for matches in block_matches
    )
    return reduce(DataFrame.unionByName, block_dfs).select("doc", inline("matches"))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect the distinct items one block at a time. A block exceeds `block_bytes` by at most one item."""
    items_df = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    num_blocks = ceil(
        (items_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0) / block_bytes
    )
    if num_blocks <= 1:
        yield items_df.toArrow()
        return
    sharded_df = assign_shards(
        items_df.withColumn("doc_id", col("item_id")), num_blocks
    )
    for block_id in range(num_blocks):
        yield sharded_df.filter(col("shard") == block_id).select(
            *items_df.columns
        ).toArrow()


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


class BenchmarkIndex:
    """MinHash index over a block of benchmark items, sorted within each size partition and permutation."""

    def __init__(self, items: pa.Table, config: ContainmentConfig) -> None:
        self._search = config
        self._ids = items["item_id"].to_pylist()
        self._words = split_words(items["text"].combine_chunks(), _normalize_words)
        self._multipliers = odd_multipliers(config.permutations)
        shingles = shingle_hashes(self._words, config.shingle_words)
        items_by_level = defaultdict(list)
        for item_idx, hashes in enumerate(shingles):
            if len(hashes):
                items_by_level[len(np.unique(hashes)).bit_length() - 1].append(item_idx)
        self._partitions = {}
        for level, item_indices in items_by_level.items():
            minhashes = np.column_stack(
                [
                    np.outer(self._multipliers, shingles[item_idx]).min(axis=1)
                    for item_idx in item_indices
                ]
            )
            self._partitions[level] = (
                np.sort(minhashes, axis=1),
                np.array(item_indices)[minhashes.argsort(axis=1)],
            )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the matching items and their exact containment for each text."""
        words = split_words(texts, _normalize_words)
        shingle_size = self._search.shingle_words
        results = [[] for _ in range(len(texts))]
        for text_idx, item_indices in self._candidates(
            shingle_hashes(words, shingle_size)
        ).items():
            doc_shingles = shingle_set(words.of(text_idx), shingle_size)
            for item_idx in sorted(item_indices):
                item_shingles = shingle_set(self._words.of(item_idx), shingle_size)
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= self._search.threshold:
                    results[text_idx].append((self._ids[item_idx], containment))
        return pa.array(
            results,
            pa.list_(pa.struct({"item_id": pa.int64(), "containment": pa.float64()})),
        )

    def _candidates(self, shingles: list[np.ndarray]) -> dict[int, set[int]]:
        """Map each text index to the items that share a MinHash with one of its windows.

        Windows can span text boundaries; a MinHash is attributed to the text that contains its shingle.
        """
        end_offsets = np.cumsum([len(hashes) for hashes in shingles])
        max_level = max(self._partitions, default=0)
        flat_hashes = np.concatenate(shingles)
        flat_hashes = np.resize(
            flat_hashes, len(flat_hashes) + -len(flat_hashes) % 2**max_level
        )
        candidates = defaultdict(set)
        for permutation, multiplier in enumerate(self._multipliers):
            minhashes = permuted = flat_hashes * multiplier
            for level in range(max_level + 1):
                if level:
                    minhashes = np.minimum(minhashes[0::2], minhashes[1::2])
                if level not in self._partitions:
                    continue
                keys, item_indices = (
                    table[permutation] for table in self._partitions[level]
                )
                starts = keys.searchsorted(minhashes)
                hits = np.flatnonzero(keys.take(starts, mode="clip") == minhashes)
                positions = hits * 2**level + permuted.reshape(-1, 2**level)[
                    hits
                ].argmin(axis=1)
                text_indices = end_offsets.searchsorted(
                    positions % max(end_offsets[-1], 1), "right"
                )
                for text_idx, start, stop in zip(
                    text_indices.tolist(),
                    starts[hits],
                    keys.searchsorted(minhashes[hits], "right"),
                ):
                    candidates[text_idx].update(item_indices[start:stop].tolist())
        return candidates
