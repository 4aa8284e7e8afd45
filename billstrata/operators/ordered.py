"""Skew-safe window functions: row numbers, lag/lead and running sums over groups of any size.

A Spark window sends each group to a single task, which works for all but the largest groups. Those are instead
range-partitioned by group and sort order into consecutive slices. Windows are evaluated within each slice, then
combined with values from the other slices using a summary of at most two rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    floor,
    from_json,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from billstrata.operators.checkpoints import checkpoint
from billstrata.operators.joins import fits_broadcast, detect_hot_keys

# monotonically_increasing_id stores the partition id in its upper bits and the row index in this many lower bits.
_ROW_BITS = 33
# Number of rows sampled per range in `range_partition_id`.
_SAMPLES_PER_RANGE = 100


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding the zero-based partition id (`_slice`) and row index within it (`_place`).

    Partition bounds are sampled, so the checkpoint is needed for all downstream readers to see the same ones.
    """
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_place": row_index})
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    size: int | None = None,
) -> DataFrame:
    """Number all rows consecutively from `start` in the given order, which must have no ties.

    Each partition is offset by the total row count of the preceding ones. If `size` is known and well within the
    broadcast limit, a single partition is used, which avoids the sample, checkpoint and count.
    """
    if size is not None and fits_broadcast(df, 5 * size):
        single_partition = df.repartitionByRange(1, *order_by).sortWithinPartitions(
            *order_by
        )
        return single_partition.withColumn(
            output_col, monotonically_increasing_id() + start
        )
    partitioned = _range_partition(df, order_by)
    row_counts = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    row_number = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + _place"
    )
    return partitioned.withColumn(output_col, row_number).drop("_slice", "_place")


def range_partition_id(df: DataFrame, size: int, num_ranges: int) -> Column:
    """Return a zero-based partition id that splits `size` rows into roughly equal ranges, ordered by all columns.

    The bounds are literals, so any DataFrame with these columns is split at the same values. They come from a sample
    of fixed size per range, which affects only how balanced the ranges are.
    """
    row = struct(*df.columns)
    sample = df.sample(min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(size, 1)), seed=0)
    # Collect as JSON so that values Python's types cannot represent survive the round trip.
    as_json = transform(sort_array(collect_list(row)), lambda value: to_json(value))
    values = sample.agg(as_json).collect()[0][0]
    split_points = (
        [values[len(values) * index // num_ranges] for index in range(1, num_ranges)]
        if values
        else []
    )
    bounds = from_json(lit(f"[{','.join(split_points)}]"), ArrayType(df.schema))

    def binary_search_step(low: Column, step: Column) -> Column:
        return when(try_element_at(bounds, low + step) <= row, low + step).otherwise(
            low
        )

    steps = lit([1 << power for power in reversed(range(num_ranges.bit_length()))])
    # Make the result non-nullable, or a join on it would repeat the search in an inferred null filter.
    return coalesce(aggregate(steps, lit(0), binary_search_step), lit(0))


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be evaluated over a group split into slices.

    `scan` computes it from the other rows of a window. It runs over the rows of a slice, and again over the slices
    of a group, each aggregated to one value by `fold`. `merge` combines the within-slice result (`near`) with the
    cross-slice result (`far`).
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(near: Column, far: Column) -> Column:
    return coalesce(near, lit(0)) + coalesce(far, lit(0))


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(_preceding_frame(window))


def _sum_following(value: Column, window: WindowSpec) -> Column:
    # Subtract the running sum from the total: a frame starting at the next row would be recomputed for every row.
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(full_frame) - F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _first_in_slice(value: Column) -> Column:
    return min_by(value, "_place")


def row_number_in_group() -> WindowMeasure:
    """Return a measure for the row number within the group, starting at 1."""
    return WindowMeasure(
        lit(1), _sum_preceding, F.sum, lambda near, far: _null_safe_add(near, far) + 1
    )


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the group's preceding rows, or 0 if there are none."""
    return WindowMeasure(value, _sum_preceding, F.sum, _null_safe_add)


def sum_after(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the group's following rows, or 0 if there are none."""
    return WindowMeasure(coalesce(value, lit(0)), _sum_following, F.sum, _null_safe_add)


def last_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value among the group's preceding rows."""
    return WindowMeasure(
        value,
        lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda column: max_by(column, when(column.isNotNull(), col("_place"))),
        coalesce,
    )


def previous_row(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's columns as a struct (lag); null for a group's first row."""
    return last_non_null(struct(*columns))


def next_row(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the next row's columns as a struct (lead); null for a group's last row."""
    return WindowMeasure(
        struct(*columns),
        lambda row, window: lead(row).over(window),
        _first_in_slice,
        coalesce,
    )


def first_row_in_group(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the columns of the group's first row as a struct; null for that row itself."""
    return WindowMeasure(
        struct(*columns),
        lambda row, window: first(row).over(_preceding_frame(window)),
        _first_in_slice,
        lambda near, far: coalesce(far, near),
    )


def add_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted by `order_by`, which must have no ties.

    Regular groups need one shuffle, while hot keys are detected from a sample and split into slices. Sampling reads
    `df` an extra time and affects only partitioning.
    """
    hot_key_hashes = [row["_key_hash"] for row in detect_hot_keys(df, keys).collect()]
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    window_cols = {
        name: measure.merge(measure.scan(measure.value, group_window), lit(None))
        for name, measure in measures.items()
    }
    if not hot_key_hashes:
        return df.withColumns(window_cols)
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    return (
        df.filter(~is_hot)
        .withColumns(window_cols)
        .unionByName(
            _add_measures_by_slice(df.filter(is_hot), keys, order_by, measures)
        )
    )


def _add_measures_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    partitioned = _range_partition(df, [*keys, *order_by]).withColumn(
        "_group", struct(*keys)
    )

    # A group that spans slices owns the first row of one of them, so the slice count bounds both broadcasts.
    boundary_groups = partitioned.filter("_place = 0 AND _slice > 0").select("_group")
    slice_aggregates = (
        partitioned.join(broadcast(boundary_groups), "_group", "left_semi")
        .groupBy("_group", "_slice")
        .agg(
            *(
                measure.fold(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    across_slices = Window.partitionBy("_group").orderBy("_slice")
    far = struct(
        *(
            measure.scan(col(name), across_slices).alias(name)
            for name, measure in measures.items()
        )
    )
    cross_slice_df = slice_aggregates.select("_group", "_slice", far.alias("_far"))

    within_slice = Window.partitionBy("_group", "_slice").orderBy("_place")
    near = struct(
        *(
            measure.scan(measure.value, within_slice).alias(name)
            for name, measure in measures.items()
        )
    )
    joined = partitioned.withColumn("_near", near).join(
        broadcast(cross_slice_df), ["_group", "_slice"], "left"
    )
    merged_cols = (
        measure.merge(col("_near")[name], col("_far")[name]).alias(name)
        for name, measure in measures.items()
    )
    return joined.select(*df.columns, *merged_cols)


def add_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
    block_size: int = 4096,
    **sum_cols: str,
) -> DataFrame:
    """Add rolling sums over up to `window_size` preceding rows, and the number of those rows as `trailing_rows`.

    Each group is split into blocks of consecutive rows, and each block also gets a copy of its lookback rows.
    """
    block_size = max(block_size, window_size)
    row_number = col("_number")
    own_block = floor(row_number / block_size)
    last_block = floor((row_number + window_size) / block_size)
    blocks = add_window_measures(
        df, keys, order_by, _number=row_number_in_group()
    ).withColumn("_block", explode(sequence(own_block, last_block)))
    trailing_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_number")
        .rowsBetween(-window_size, -1)
    )
    sums = {
        name: F.sum(column).over(trailing_window) for name, column in sum_cols.items()
    }
    with_sums = blocks.withColumns(
        {**sums, "trailing_rows": least(row_number - 1, lit(window_size))}
    )
    return with_sums.filter(col("_block") == own_block).drop("_number", "_block")
