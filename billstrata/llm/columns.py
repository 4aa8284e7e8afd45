"""Helpers for building document keys and adding result columns to documents with arbitrary extra columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    transform,
    xxhash64,
)

from billstrata.operators.joins import prevent_broadcast, hint_join_by_size


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build the `doc` key, which distinguishes documents with duplicate or null ids. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("doc")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once where Catalyst would re-evaluate it for each array element."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    name = unique_column_name(df, "record")
    nested_df = df.withColumn(name, struct_col)
    return nested_df.withColumns(
        {field: col(name)[field] for field in nested_df.schema[name].dataType.names}
    ).drop(name)


def join_findings(
    docs_df: DataFrame,
    findings_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    size: int | None = None,
) -> DataFrame:
    """Left join findings to documents and set the columns returned by `derive_columns`.

    `derive_columns` receives the matching findings row as a struct, which is null if there is no match.
    `findings_df` must have one row per `doc`. It is broadcast only if `size` is given and small enough.
    """
    join_key = unique_column_name(docs_df, "doc")
    finding_col = unique_column_name(docs_df, "found")
    nested_df = findings_df.select(
        col("doc").alias(join_key),
        struct(*findings_df.drop("doc").columns).alias(finding_col),
    )
    right_df = (
        prevent_broadcast(nested_df)
        if size is None
        else hint_join_by_size(nested_df, size)
    )
    joined_df = docs_df.withColumn(join_key, document_key()).join(
        right_df, join_key, "left"
    )
    return joined_df.withColumns(dict(derive_columns(col(finding_col)))).drop(
        join_key, finding_col
    )
