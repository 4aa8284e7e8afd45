"""Gap detection in integer sequences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_set,
    inline,
    lead,
    shiftright,
    size,
    sort_array,
)


def find_sequence_gaps(
    df: DataFrame, keys: Sequence[str], sequence_col: str, block_bits: int = 14
) -> DataFrame:
    """Return each gap between a group's existing sequence numbers as the range `first_missing` to `last_missing`.

    Each group is split into blocks of at most `2 ** block_bits` distinct numbers. Gaps within a block are found
    locally, and gaps between blocks by a window over one row per block.
    """
    blocks = df.groupBy(
        *keys, shiftright(sequence_col, block_bits).alias("_block")
    ).agg(sort_array(collect_set(sequence_col)).alias("_numbers"))
    numbers = col("_numbers")
    adjacent_pairs = arrays_zip(
        numbers.alias("_low"), F.slice(numbers, 2, size(numbers)).alias("_high")
    )
    within_blocks = blocks.select(*keys, inline(adjacent_pairs))

    bounds = blocks.select(
        *keys,
        "_block",
        array_min(numbers).alias("_first"),
        array_max(numbers).alias("_low")
    )
    between_blocks = bounds.select(
        *keys, "_low", lead("_first").over(Window.partitionBy(*keys).orderBy("_block"))
    )

    low, high = col("_low"), col("_high")
    gaps = within_blocks.union(between_blocks).filter(high > low + 1)
    return gaps.select(
        *keys, (low + 1).alias("first_missing"), (high - 1).alias("last_missing")
    )
