import pytest

from tests.compare import index_by_key
from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    read_rows,
)
from wakeline.llm import queries
from wakeline.llm.license_catalog import (
    CLOSING_SENTENCES,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from wakeline.llm.licenses import scan_licenses

# Sentences from the public BSD and MIT licenses. The copyright holders and all other notices are synthetic.
BSD_GRANT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = "1. Redistributions of source code must retain the above copyright notice, this list of conditions."
BSD_BINARY_CLAUSE = "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions."
BSD_ENDORSEMENT_CLAUSE = "3. Neither name may be used to endorse or promote products derived from this software."
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in the Software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""


def make_license_header(*sentences: str) -> str:
    return (
        "/* Copyright (c) Nobody. All rights reserved.\n * "
        + "\n * ".join(sentences)
        + " */"
    )


# Case name -> (text, expected licenses, most restrictive terms).
CASES = {
    "three clauses": (
        make_license_header(
            BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE, BSD_ENDORSEMENT_CLAUSE
        ),
        ["BSD-3-Clause"],
        "permissive",
    ),
    "two clauses": (
        make_license_header(
            BSD_GRANT, BSD_SOURCE_CLAUSE, "Some remark.", BSD_BINARY_CLAUSE
        ),
        ["BSD-2-Clause"],
        "permissive",
    ),
    "clauses out of order": (
        make_license_header(BSD_GRANT, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE),
        ["all-rights-reserved"],
        "proprietary",
    ),
    "comment marks": (MIT.replace("\n", "\r\n"), ["MIT"], "permissive"),
    "spelling": (
        "LICENCED under the Apache  Licence, v2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    "abbreviation": (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    "tag": ("// SPDX-License-Identifier: GPL-2.0\nint later;", ["GPL-2.0"], "copyleft"),
    "later versions": (
        "Released under GPLv3 or any later version.",
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    "lesser": (
        "Licensed under the GNU Lesser General Public License version 3.",
        ["LGPL-3.0"],
        "copyleft",
    ),
    "several": (
        f"Text available under CC BY-NC-SA 4.0.\n{MIT}\n{MIT}",
        ["CC-BY-NC-SA", "MIT"],
        "non_commercial",
    ),
    "denial": ("This is not licensed under the MIT License.", [], None),
    "mention": (
        "We compared the MIT License with a driving licence, and both were all right.",
        [],
        None,
    ),
    "at the very end": (
        "A right turn follows. " * 50_000 + "Released under CC0.",
        ["CC0-1.0"],
        "public_domain",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return index_by_key(
        scan_licenses(documents(spark, [(None, text) for text, *_ in CASES.values()])),
        "text",
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_licenses_from_ordered_sentences(scanned, case):
    text, *expected = CASES[case]
    assert [scanned[text].licenses, scanned[text].terms] == expected


def test_reports_known_sentences_that_match_no_license(scanned):
    row = scanned[CASES["clauses out of order"][0]]
    assert row.sentence_ids == ["RightsReserved", "BsdGrant", "BsdBinary", "BsdSource"]
    assert row.unmatched_ids == row.sentence_ids[1:]


def test_rules_reference_exactly_the_defined_sentence_patterns():
    referenced_ids = (
        " ".join([CLOSING_SENTENCES, *(rule.sentences for rule in RULES)])
        .replace("?", "")
        .split()
    )
    assert set(referenced_ids) == set(SENTENCE_PATTERNS)


def test_supports_custom_sentence_patterns_and_rules(spark):
    sentence_patterns = {"Share": "you may share", "Sell": "you may not sell"}
    rules = [
        LicenseRule("House", "non_commercial", "Share Sell"),
        LicenseRule("Open", "permissive", "Share"),
    ]
    docs_df = documents(
        spark,
        [
            (1, "You may share it. You may not sell it."),
            (2, "You may not sell! You may share."),
        ],
    )
    rows = (
        scan_licenses(docs_df, sentence_patterns, rules, ["may"])
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.unmatched_ids) for row in rows] == [
        (["House"], []),
        (["Open"], ["Sell"]),
    ]


def test_query_matches_substring_search(spark, sample_dir):
    notices = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "all-rights-reserved",
        "under CC BY-NC": "CC-BY-NC",
        "under the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    docs = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: {name for notice, name in notices.items() if notice in text}
        for doc_id, text in docs
    }
    assert set().union(*expected.values()) == set(notices.values())
    assert {
        row.doc_id: set(row.licenses)
        for row in queries.document_licenses(spark, sample_dir).collect()
    } == expected


def test_edge_case_rows_are_preserved_with_no_license(spark):
    docs_df = documents(spark, edge_case_documents())
    scanned_df = scan_licenses(docs_df.withColumn("licenses", docs_df.doc_id))
    assert_columns_preserved(scanned_df, docs_df)
    rows = scanned_df.select(
        "sentence_ids", "licenses", "terms", "unmatched_ids"
    ).collect()
    assert list(map(tuple, rows)) == [([], [], None, [])] * docs_df.count()
