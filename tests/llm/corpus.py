"""Synthetic test documents and pure Python reference implementations of word splitting and shingling."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Doc], id_col: str = "doc_id"
) -> DataFrame:
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def add_conflicting_columns(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns whose names collide with internal or output columns, plus one with a dotted name, all set to 'mine'."""
    default_cols = (
        "doc",
        "_doc",
        "_found",
        "_record",
        "_place",
        "_salt",
        "row",
        "odd.name",
    )
    return docs_df.select(
        "*", *(lit("mine").alias(name) for name in (*default_cols, *extra_cols))
    )


def preserves_input_columns(result_df: DataFrame) -> bool:
    distinct_df = result_df.select(
        "doc", "_doc", "_found", "_record", "_place", "_salt", "row", "`odd.name`"
    ).distinct()
    return [set(row) for row in distinct_df.collect()] == [{"mine"}]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words, almost all of them distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(words: list[str], shingle_size: int) -> set[tuple[str, ...]]:
    if len(words) < shingle_size:
        return {tuple(words)} if words else set()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(len(words) - shingle_size + 1)
    }
