"""Test the corpus pipeline end to end, using synthetic documents that exercise every stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, length, lit

import corpus_pipeline
from billstrata.operators.checkpoints import checkpoint_to_parquet
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    preserves_input_columns,
    add_conflicting_columns,
)
from tests.llm.test_language import generate_sentence

FOOTER = "All of these pages end in the same line"
ITEM = generate_sentence("es", "item", 25)
ORIGINAL = generate_sentence("es", "original", 200)
EDGE_CASE_DOCS = {
    100: None,
    101: "12345 !!!",
    102: f"{generate_sentence('es', 102)}\n{FOOTER}",
    103: f"{generate_sentence('es', 103)}\n{FOOTER}s",
    104: ORIGINAL,
    105: ORIGINAL,
    106: replace_random_words(ORIGINAL, 0, 2),
    107: f"{generate_sentence('es', 107)} {ITEM}",
    108: generate_sentence("es", 108, 100_000),
    109: "",
    None: generate_sentence("es", "unnamed"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_rows = [
        (doc_id, generate_sentence("sv" if doc_id < 20 else "es", doc_id))
        for doc_id in range(40)
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, clean_rows[0], *EDGE_CASE_DOCS.items()]
    ).select(
        "*",
        expr("CASE WHEN doc_id < 20 THEN 'sv' WHEN doc_id < 40 THEN 'es' END").alias(
            "lang"
        ),
        lit(None).cast("string").alias("source"),
        length("text").cast("long").alias("n_chars"),
    )
    add_conflicting_columns(
        docs_df, "score", "n_lines", "contaminated", "kept"
    ).write.parquet(f"{data_dir}/documents.parquet")
    make_documents_df(spark, [(1, ITEM)], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, folder, encoding):
    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, checkpoint_to_parquet(
            stage(spark, docs_df, folder)
        )
        assert docs_df.dtypes[
            : len(input_df.columns)
        ] == input_df.dtypes and preserves_input_columns(docs_df)
        dropped_ids[name] = sorted(
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .collect()
        )
    assert dropped_ids == {
        "language_id": [100, 101, 109],
        "line_dedup": [105],
        "near_dedup": [0, 106],
        "decontamination": [107],
        "bpe_encoding": [],
    }
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert (
        rows_by_id[102].text == EDGE_CASE_DOCS[102]
        and rows_by_id[103].text == generate_sentence("es", 103)
        and rows_by_id[103].lang == "es"
    )
    for row in rows_by_id.values():
        assert row.token_ids == encoding.encode_ordinary(
            row.text
        ) and row.n_tokens == len(row.token_ids)
        assert (
            row.lossless
            and row.n_chars == len(row.text)
            and {row.score, row.n_lines, row.contaminated} == {"mine"}
        )


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").filter("lang IS NULL")
    assert (
        corpus_pipeline.keep_identified_languages(spark, docs_df, folder).count()
        == len(EDGE_CASE_DOCS) - 3
    )


def test_decontamination_leaves_clean_rows_unchanged(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    clean_df = checkpoint_to_parquet(
        corpus_pipeline.remove_benchmark_leaks(spark, docs_df, folder)
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert Counter(clean_df.collect()) == Counter(
        row for row in docs_df.collect() if row.doc_id != 107
    )


def test_downstream_stages_preserve_null_and_empty_texts(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").filter(
        "doc_id IN (100, 109)"
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, folder))
    assert {(row.text, row.n_tokens, row.lossless) for row in docs_df.collect()} == {
        (None, 0, True),
        ("", 0, True),
    }


def test_handles_empty_input(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").filter("false").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns[-3:] == [
        "token_ids",
        "n_tokens",
        "lossless",
    ]
