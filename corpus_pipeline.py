"""Five-stage pipeline that turns raw documents into token IDs for training.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing `documents.parquet` and
`benchmark.parquet`. All stages but the last preserve the input columns, passing extra columns through unchanged.
Empty input produces empty output, and texts are never truncated.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from billstrata.llm.bpe import Vocabulary, encode_and_decode
from billstrata.llm.columns import text_or_empty
from billstrata.llm.decontamination import flag_contamination
from billstrata.llm.language import (
    UNDETERMINED,
    has_letter,
    identify_languages,
    train_language_model,
)
from billstrata.llm.line_dedup import drop_duplicate_lines
from billstrata.llm.near_dedup import drop_near_duplicates
from billstrata.llm.queries import read_table
from billstrata.operators.checkpoints import checkpoint_to_parquet
from billstrata.session import build_session

# Scores below this threshold mean that the predicted language or language family has no clear margin.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, and fill null `lang` labels with the prediction.

    The model is trained on the documents' own `lang` labels. Null texts and texts without letters are always
    dropped. If no document is labelled, there is no model and all other rows are kept. Each row is classified by
    its text alone, so duplicate rows and null IDs get no special handling.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    predictions_df = identify_languages(_pack_columns(docs), model)
    identified_df = predictions_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return _unpack_columns(identified_df, lang=coalesce("row.lang", "lang_pred"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, recompute `n_chars`, and drop documents left blank.

    Null and blank texts pass through unchanged. Null IDs sort last, and duplicate rows all get the same text.
    """
    deduplicated_df = drop_duplicate_lines(_pack_columns(docs))
    filtered_df = deduplicated_df.filter(
        (col("n_exact_repeats") + col("n_near_repeats") == 0) | col("text").rlike(r"\S")
    )
    return _unpack_columns(filtered_df, n_chars=length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by 80% overlap of five-word shingles and keep one row with the smallest ID per cluster.

    Rows with a null ID, a null text or no words are never clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains 80% of a benchmark item, regardless of ID. Null and empty texts are kept."""
    flagged_df = flag_contamination(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter("NOT contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the columns `token_ids`, `n_tokens` and `lossless` (whether the IDs decode back to the text).

    A null text has no tokens. Existing columns with these names are overwritten.
    """
    return _unpack_columns(
        encode_and_decode(_pack_columns(docs), Vocabulary.read()),
        token_ids=col("token_ids"),
        n_tokens=size("token_ids").cast("long"),
        lossless=col("decoded") == text_or_empty().cast("binary"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, packing the rest into the struct `row` to avoid collisions with operator output."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_columns(packed_df: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the packed columns, applying the current `text` and the given overrides."""
    row = col("row")
    for name, value in {"text": col("text"), **overrides}.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
