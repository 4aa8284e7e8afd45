"""Queries that run each operator on the tables in a folder and flatten the results for easy comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
)

from billstrata.llm.bpe import Vocabulary, encode_and_decode
from billstrata.llm.columns import text_or_empty
from billstrata.llm.decontamination import flag_contamination
from billstrata.llm.language import identify_languages, train_language_model
from billstrata.llm.licenses import licenses_by_document
from billstrata.llm.line_dedup import drop_duplicate_lines
from billstrata.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from billstrata.llm.quality import BASE_POLICY, apply_policy, build_quality_metrics
from billstrata.llm.sharding import assign_shards


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licences, comma-separated, and whether it contains only licence text."""
    licenses = licenses_by_document(read_table(spark, folder, "documents"))
    return licenses.select(
        "doc_id",
        size("license_ids").cast("long").alias("n_licenses"),
        array_join("license_ids", ",").alias("license_ids"),
        "is_license_text",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and comma-separated benchmark item ids."""
    flagged = flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    items = concat_ws(",", col("item_ids").cast("array<string>"))
    return flagged.select("doc_id", "contaminated", "containment", items.alias("items"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One fifth of the ids, plus null ids, are `held_out` from training."""
    fold = crc32(col("doc_id").cast("string")) % 5
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", coalesce(fold == 0, lit(True))
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return encode_and_decode(
        read_table(spark, folder, "documents"), Vocabulary.read()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within one edit of an earlier line, and return each document's text and removed line counts."""
    deduplicated = drop_duplicate_lines(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_exact_repeats", "n_near_repeats", "text"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards of nearly equal byte size.

    `law` is the balancing criterion. `grown_shard` is null because changing the shard count reshards the whole corpus.
    """
    return assign_shards(
        read_table(spark, folder, "documents").select("doc_id", "text"), 8
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=3, similarity=0.85),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality metrics, base and standard policy results, and failure bitmask."""
    return apply_policy(
        build_quality_metrics(read_table(spark, folder, "documents"))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        BASE_POLICY.rejects().alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )
