"""Test license detection under formatting and wording changes. All copyright holders are fictional."""

import textwrap
from collections import Counter
from pathlib import Path

import pytest

from billstrata.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    FULL_TEXT_DIGESTS,
    LICENSE_TEXTS,
    iter_license_texts,
)
from billstrata.llm.licenses import (
    find_licenses,
    license_digests,
    licenses_by_document,
    read_catalogue,
)
from tests.llm.corpus import make_documents_df, generate_text, add_conflicting_columns

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def collect_license_results(spark, texts):
    rows = (
        licenses_by_document(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [(row.license_ids, row.is_license_text) for row in rows]


def test_each_license_text_matches_its_license_id(spark):
    license_ids, texts = zip(*iter_license_texts())
    full_matches_df = (
        find_licenses(make_documents_df(spark, enumerate(texts)))
        .filter("scope = 'text'")
        .orderBy("doc_id")
    )
    assert tuple(row.license_id for row in full_matches_df.collect()) == license_ids


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system ships no licence texts"
)
def test_matches_full_text_of_long_licenses_regardless_of_formatting(spark):
    def read_system_license(license_id):
        filename = (
            license_id.replace(".0-only", "")
            .replace("-only", "")
            .replace("-1.0-Perl", "")
        )
        return (SYSTEM_LICENSES / filename).read_text()

    texts = list(map(read_system_license, FULL_TEXT_DIGESTS))
    commented = [
        textwrap.indent(f"Copyright 2031 Example Ltd\n{text.upper()}", "# ")
        for text in texts
    ]
    terms_only = [
        "".join(text.partition("END OF TERMS AND CONDITIONS")[:2]) for text in texts
    ]
    assert (
        collect_license_results(spark, texts + commented + terms_only)
        == [([license_id], True) for license_id in FULL_TEXT_DIGESTS] * 3
    )
    assert not any(
        is_license_text
        for _, is_license_text in collect_license_results(
            spark, [f"{text}\nNot for sale." for text in texts]
        )
    )


def test_accepts_catalogue_of_texts_or_digests(spark, tmp_path):
    (tmp_path / "Kind-1.0.txt").write_text("Be kind.\n\nShare alike.\n")
    catalogue_df = read_catalogue(spark, str(tmp_path))
    docs_df = make_documents_df(spark, [(1, "BE KIND; share alike"), (2, "Be")])
    for lookup_df in (catalogue_df, license_digests(catalogue_df)):
        assert list(map(tuple, find_licenses(docs_df, lookup_df).collect())) == [
            (1, "Kind-1.0", "text", 0)
        ]


def test_ignores_formatting_differences(spark):
    commented = textwrap.indent(textwrap.fill(LICENSE_TEXTS["MIT"], 23), " * ")
    bsd = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace("HOLDER", "OWNER")
        .replace("\n", "\r\n")
    )
    texts = [
        f"The MIT Licence\n\nCopyright (c) 2031 Example Ltd\n{LICENSE_TEXTS['MIT'].upper()}",
        f"/*\n * © Someone Else\n{commented}\n */",
        LICENSE_TEXTS["MIT"]
        .replace('"', "“")
        .replace("sublicense", "sub-licence")
        .replace(" and ", " & "),
        f"Copyright 1999-2004, A. Nonymous\r\nAll rights reserved.\r\n{bsd}",
    ]
    assert collect_license_results(spark, texts) == [(["MIT"], True)] * 3 + [
        (["BSD-3-Clause"], True)
    ]


def test_does_not_match_modified_wording(spark):
    texts = [
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"),
        LICENSE_TEXTS["MIT"] + "The Software shall not be sold.",
        "This work is not licensed under the MIT License.",
        "Licensed under CC BY-NC 3.0.",
    ]
    assert collect_license_results(spark, texts) == [([], False)] * 4


def test_finds_notices_anywhere_in_long_text(spark):
    text = f"{generate_text(1, 300_000)}\n{LICENSE_TEXTS['MPL-2.0']}\nLicensed under CC BY-NC 4.0.\nMore prose.\nAll rights reserved."
    assert set(
        map(tuple, find_licenses(make_documents_df(spark, [(1, text)])).collect())
    ) == {
        (1, "MPL-2.0", "paragraph", 1),
        (1, "CC-BY-NC-4.0", "line", 5),
        (1, ALL_RIGHTS_RESERVED, "line", 7),
    }


def test_handles_custom_catalogue_with_ties_and_blanks(spark, as_if_large):
    entries = [
        ("b", "Do as you like."),
        ("a", "do as you LIKE"),
        ("blank", "--"),
        ("null", None),
        (None, "Unnamed"),
    ]
    catalogue_df = spark.createDataFrame(entries, "license_id string, text string")
    rows = [
        *[(1, "Do as you like!")] * 200,
        (None, "x\ndo as you like"),
        (2, None),
        (3, ""),
        (4, "unnamed"),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "digest", "scope", "license_id"
    )
    match_counts = Counter(map(tuple, find_licenses(docs_df, catalogue_df).collect()))
    assert match_counts == {(1, "a", "text", 0): 200, (None, "a", "line", 1): 1}
    license_ids_by_doc = {
        row.doc_id: row.license_ids
        for row in licenses_by_document(docs_df, catalogue_df).collect()
    }
    assert license_ids_by_doc == {1: ["a"], None: ["a"], 2: [], 3: [], 4: []}


def test_handles_empty_input(spark):
    assert not collect_license_results(spark, [])
