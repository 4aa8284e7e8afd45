"""Test the queries on the sample corpus against DuckDB SQL and pure Python reference implementations."""

from hashlib import sha256
from zlib import crc32

import duckdb
import pytest

from billstrata.llm import duckdb_sql, queries


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def database(folder):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(
        database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.balanced_shards, duckdb_sql.BALANCED_SHARDS_SQL),
        (queries.benchmark_contamination, duckdb_sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.deduplicated_lines, duckdb_sql.DEDUPLICATED_LINES_SQL),
        (queries.near_duplicates, duckdb_sql.NEAR_DUPLICATES_SQL),
        (queries.quality_verdicts, duckdb_sql.QUALITY_MEASUREMENTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_duckdb(spark, folder, database, query, sql):
    expected = database.sql(sql)
    assert sorted(
        map(tuple, query(spark, folder).select(expected.columns).collect())
    ) == sorted(expected.fetchall())


def test_shards_preserve_every_text(spark, folder, texts):
    checksums = {
        row.doc_id: row.text_crc32
        for row in queries.balanced_shards(spark, folder).collect()
    }
    assert checksums == {doc_id: crc32(text.encode()) for doc_id, text in texts.items()}


def test_token_digests_match_tiktoken(spark, folder, texts, encoding):
    token_ids_by_doc = {
        doc_id: encoding.encode_ordinary(text) for doc_id, text in texts.items()
    }
    expected = {
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(texts[doc_id]),
        )
        for doc_id, ids in token_ids_by_doc.items()
    }
    assert set(map(tuple, queries.bpe_round_trip(spark, folder).collect())) == expected


def test_license_scan_flags_exactly_the_documents_with_notices(spark, folder, texts):
    flagged_ids = {
        row.doc_id
        for row in queries.license_scan(spark, folder)
        .filter("n_licenses > 0")
        .collect()
    }
    notices = (
        "Licensed under",
        "This work is licensed under",
        "Released under",
        "All rights reserved.",
    )
    assert flagged_ids == {
        doc_id
        for doc_id, text in texts.items()
        if any(line.startswith(notices) for line in text.split("\n"))
    }
