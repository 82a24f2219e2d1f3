"""License detection for texts and notices as they appear in files. Copyright holders are fictional."""

import textwrap
from pathlib import Path

from shelfwise.llm import license_texts, queries
from shelfwise.llm.license_texts import (
    APACHE_HEADER,
    BSD_3_CLAUSE,
    MIT,
    iter_known_licenses,
)
from shelfwise.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_IDS, documents, generate_text
from tests.support import rows, table


def test_ignores_formatting_copyright_lines_and_spelling_variants(spark):
    wrapped_mit = (
        textwrap.fill(MIT, 31).replace("sublicense", "sub-licence").replace('"', "”")
    )
    old_bsd = BSD_3_CLAUSE.replace("HOLDER OR", "OWNER OR").replace("\n1.", "\n  *")
    cases = [
        (
            f"MIT License\r\n\r\nCopyright (c) 2031 Quill\r\n\r\n{wrapped_mit}",
            ["MIT"],
            True,
        ),
        (
            f"© 1999 Quill\nAll rights reserved.\n\n{old_bsd.upper()}",
            ["BSD-3-Clause"],
            True,
        ),
        (
            textwrap.indent(APACHE_HEADER, "# ", bool) + "\n\nimport os",
            ["Apache-2.0"],
            False,
        ),
        (
            f"{generate_text(1, 30)}\nReleased under the MIT Licence!\n{generate_text(2, 30)}",
            ["MIT"],
            False,
        ),
        (
            "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;",
            ["GPL-2.0-or-later"],
            False,
        ),
        (MIT.replace("free of charge", "for a fee"), [], False),
        ("It is not released under the MIT License.", [], False),
    ]
    actual = scan_licenses(documents(spark, [text for text, *_ in cases]))
    actual = rows(actual, "doc_id", "licenses", "is_license_text")
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_each_known_variant_matches_only_its_own_license(spark):
    variants = list(iter_known_licenses())
    actual = rows(
        scan_licenses(documents(spark, [variant[2] for variant in variants])),
        "doc_id",
        "licenses",
    )
    assert [licenses for _, licenses in actual] == [
        [variant[0]] for variant in variants
    ]


def test_detects_long_licenses_by_full_text(spark):
    files = sorted(Path(__file__).with_name("license_files").iterdir())
    actual = scan_licenses(
        documents(spark, [file.read_text("utf-8") for file in files])
    )
    actual = rows(actual, "doc_id", "licenses", "is_license_text")
    assert [row[1:] for row in actual] == [([file.stem], True) for file in files]
    assert {file.stem for file in files} == {
        entry[0] for entry in license_texts.FULL_TEXT_DIGESTS
    }


def test_detects_embedded_bsd_and_isc_headers(spark):
    cases = [
        (license_texts.BSD_2_CLAUSE, ["BSD-2-Clause"]),
        (BSD_3_CLAUSE, ["BSD-3-Clause"]),
        (license_texts.ISC, ["ISC"]),
        (license_texts.ZERO_BSD, ["0BSD"]),
        (
            f"Redistribution and use:\n{BSD_3_CLAUSE}\n{license_texts.ISC}",
            ["BSD-3-Clause", "ISC"],
        ),
        # Synthetic negative cases: a modified license and an unterminated one.
        (BSD_3_CLAUSE.replace("must retain", "may drop"), []),
        ("Redistribution and use " + generate_text(3, 50_000), []),
    ]
    texts = [
        f"# Copyright 2031 Quill\n{textwrap.indent(text, '# ')}\nx = 1"
        for text, _ in cases
    ]
    actual = rows(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses", "is_license_text"
    )
    assert [row[1:] for row in actual] == [(licenses, False) for _, licenses in cases]


def test_selects_most_restrictive_category(spark):
    docs = documents(
        spark, ["Licensed under CC BY-NC 4.0.\nLicense: MIT\nLicense: MIT"]
    )
    assert rows(scan_licenses(docs), "licenses", "category") == [
        (["CC-BY-NC-4.0", "MIT"], "restricted")
    ]


def test_custom_catalog(spark):
    schema = "license string, category string, text string"
    catalog = table(
        spark, schema, [("Own", "permissive", "Do as you like."), ("None", "x", None)]
    )
    result_df = scan_licenses(
        documents(spark, ["do as\nYOU like", "License: MIT", ""]), catalog
    )
    assert rows(result_df, "doc_id", "licenses") == [(0, ["Own"]), (1, []), (2, [])]


def test_query_finds_exactly_the_documents_with_a_notice(spark, folders):
    docs = spark.read.parquet(f"{folders['small']}/documents.parquet")
    expected = rows(
        docs.filter("text RLIKE '(?i)licensed? |license[.]|rights reserved'"), "doc_id"
    )
    result_df = queries.document_licenses(spark, folders["small"])
    assert expected and rows(result_df.filter("licenses != ''"), "doc_id") == expected


def test_edge_case_rows_and_empty_input(odd, empty):
    actual = rows(scan_licenses(odd), "doc_id", "licenses", "category")
    assert actual == [(doc_id, [], None) for doc_id in EDGE_CASE_IDS]
    assert scan_licenses(empty).isEmpty()
