"""Detect licences by the digest of their canonical text, using built-in Spark expressions.

Canonicalization follows the SPDX matching guidelines: case, whitespace, punctuation, comment and list markers,
copyright lines and equivalent spellings are ignored. Any other change in wording alters the digest, so a licence with
an added clause does not match the original.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    inline_outer,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from billstrata.llm.columns import bind_once, text_or_empty
from billstrata.llm.license_texts import build_license_catalogue
from billstrata.operators.joins import summary_join

# Maps spelling variants (as word stems) to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "non-": "non",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "sub-": "sub",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_NON_ALPHANUMERIC = r"[^\p{L}\p{N}\n]"
# Require a copyright symbol, year or placeholder to avoid matching a wrapped sentence that starts with "copyright".
_COPYRIGHT_PREFIX = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4})"
_COPYRIGHT_LINE = rf"{_NON_ALPHANUMERIC}*?{_COPYRIGHT_PREFIX}[^\n]*+(?:\n{_NON_ALPHANUMERIC}*+all rights reserved{_NON_ALPHANUMERIC}*+$)?"
_LIST_MARKER = rf"{_NON_ALPHANUMERIC}*+(?:\d{{1,2}}|[a-z])[.)][ \t]"


def canonicalize_text(text: Column) -> Column:
    """Canonicalize text, keeping letters, digits and newlines and collapsing runs of other characters to one space."""
    text = regexp_replace(
        lower(text), rf"(?md)^(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    for spelling, replacement in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(spelling), lit(replacement))
    return regexp_replace(text, rf"{_NON_ALPHANUMERIC}+", " ")


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from a directory with one `<license_id>.txt` file per licence, as in the SPDX licence list."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(path, wholetext=True).select(
        license_id.alias("license_id"), col("value").alias("text")
    )


def license_digests(catalogue: DataFrame) -> DataFrame:
    """Deduplicate a catalogue by `digest`, keeping the smallest `license_id`. The result is also a valid catalogue.

    A catalogue has one row per text variant: its `license_id`, and its `text` or its canonical form's binary `digest`.
    """
    digest_exprs = {
        "digest": col("digest"),
        "text": _compute_digest(canonicalize_text(col("text"))),
    }
    digest = coalesce(
        *(expr for name, expr in digest_exprs.items() if name in catalogue.columns)
    )
    digests_df = catalogue.select("license_id", digest.alias("digest"))
    return digests_df.groupBy("digest").agg(F.min("license_id").alias("license_id"))


def find_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return `doc_id`, `license_id`, `scope` and `number` for each document passage that matches the catalogue.

    The passages are the full `text` and, if there are several, each multi-line `paragraph` and each `line`, numbered
    from 0 within their scope. A passage must match a catalogue entry in full. `catalogue` uses the schema described
    in `license_digests` and defaults to `build_license_catalogue`. If several ids share a digest, the smallest is
    reported. Null and empty texts never match on either side, texts are never truncated, and each row of `docs` is
    matched independently.
    """
    return _match_passages_to_licenses(docs, catalogue).filter(isnotnull("license_id"))


def licenses_by_document(
    docs: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return one row per `doc_id` with the sorted `license_ids` found by `find_licenses`, and `is_license_text`.

    `is_license_text` is true if the full text matches a catalogue entry, in which case sample notices quoted within
    the licence are ignored. Rows with the same id, including a null id, are aggregated together.
    """
    full_text_ids = collect_set(when(col("scope") == "text", col("license_id")))
    is_license_text = size(full_text_ids) > 0
    license_ids = sort_array(
        when(is_license_text, full_text_ids).otherwise(collect_set("license_id"))
    )
    return (
        _match_passages_to_licenses(docs, catalogue)
        .filter((col("scope") == "text") | isnotnull("license_id"))
        .groupBy("doc_id")
        .agg(license_ids.alias("license_ids"), is_license_text.alias("is_license_text"))
    )


def _compute_digest(canonical_text: Column) -> Column:
    lines = array_remove(
        transform(split(canonical_text, "\n"), lambda line: trim(line)), ""
    )
    return bind_once(
        concat_ws(" ", lines), lambda words: when(words != "", unhex(sha2(words, 256)))
    )


def _match_passages_to_licenses(
    docs: DataFrame, catalogue: DataFrame | None
) -> DataFrame:
    """Split documents into passages and join them to the catalogue on digest. `license_id` is null if unmatched."""
    digests_df = license_digests(
        build_license_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )

    def hash_passages(scope: str, texts: Column) -> Column:
        scope_col = lit(scope).alias("scope")
        return transform(
            texts,
            lambda text, idx: struct(
                scope_col, idx.alias("number"), _compute_digest(text).alias("digest")
            ),
        )

    def keep_if_multiple(passages: Column) -> Column:
        return when(size(passages) > 1, passages).otherwise(array())

    def build_passages(text: Column) -> Column:
        paragraphs, lines = (
            bind_once(split(text, delimiter), keep_if_multiple)
            for delimiter in ("\n ?\n[ \n]*", "\n")
        )
        multiline_paragraphs = transform(
            paragraphs,
            lambda paragraph: when(
                btrim(paragraph, lit(" \n")).contains("\n"), paragraph
            ),
        )
        return concat(
            hash_passages("text", array(text)),
            hash_passages("paragraph", multiline_paragraphs),
            hash_passages("line", lines),
        )

    passages_df = docs.select(
        "doc_id",
        inline_outer(bind_once(canonicalize_text(text_or_empty()), build_passages)),
    )
    return summary_join(passages_df, digests_df, ["digest"], "doc_id").select(
        "doc_id", "license_id", "scope", "number"
    )
