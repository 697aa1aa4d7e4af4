"""Tests for license scanning on notices the classifier was not trained on."""

import textwrap
from collections import Counter

from depcensus.llm.licenses import fit_license_classifier, scan_licenses
from depcensus.llm.queries import license_scan
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, prose, read_texts

UNSEEN_LICENSE_TEXTS = {
    "Our tool ships under the MIT licence, enjoy.": ["MIT"],
    "THIS FILE IS COVERED BY THE APACHE LICENSE 2.0": ["Apache"],
    "Use is governed by the GNU Lesser General Public License v2.1.": ["LGPL"],
    "See the GNU General Public License for more details.": ["GPL"],
    "Photo by a friend, shared under CC BY-SA 3.0": ["CC-BY-SA"],
    "Copyright 2015 Example Ltd. All Rights Reserved.": ["proprietary"],
    "Code under the BSD 3-Clause License.\n\nText under CC BY-NC 4.0.": [
        "BSD",
        "CC-BY-NC",
    ],
    prose(1, 30_000).replace("\n", " ")
    + " Released under the Mozilla Public License.": ["MPL"],
    "Dual licensed under the MIT License or the Apache License, Version 2.0.": [
        "Apache",
        "MIT",
    ],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
    "Licensed under the Mozilla Public License, the GPL or the LGPL.": [
        "GPL",
        "LGPL",
        "MPL",
    ],
    "Copyright 2015 Example Ltd. All rights reserved. Licensed under the MIT License.": [
        "MIT",
        "proprietary",
    ],
    "Shared under a Creative Commons Attribution-NonCommercial license.": ["CC-BY-NC"],
    "Apache helicopters flew over MIT.": [],
    "Licensed under the Homemade Jam License.": [],
    "The public reserved all its rights.": [],
}


def test_finds_all_corpus_licenses_without_false_positives(spark, data_dir):
    phrases_by_family = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by-nc",
        "GPL": "general public license",
        "MIT": "mit license",
        "proprietary": "all rights reserved",
    }
    rows = collect_by_id(license_scan(spark, data_dir))
    assert {doc_id: row.licenses for doc_id, row in rows.items()} == {
        doc_id: [
            family
            for family, phrase in phrases_by_family.items()
            if phrase in text.lower()
        ]
        for doc_id, text in read_texts(data_dir).items()
    }
    assert (
        min(f.probability for row in rows.values() for f in row.findings if f.confirmed)
        > 0.9
    )


def test_handles_unseen_notices_and_edge_case_rows(documents):
    classifier = fit_license_classifier(documents([]))
    first, second, *_ = UNSEEN_LICENSE_TEXTS
    rows = [
        *enumerate(UNSEEN_LICENSE_TEXTS),
        (0, first),
        (0, second),
        (None, first),
        (None, second),
    ]
    rows += [(None, text) for text in EDGE_CASE_TEXTS]
    results = scan_licenses(documents(rows), classifier).collect()
    assert Counter((row.doc_id, *row.licenses) for row in results) == Counter(
        (doc_id, *UNSEEN_LICENSE_TEXTS.get(text, [])) for doc_id, text in rows
    )
    assert all(len(row.findings) == 1 for row in results if row.doc_id == 0)
    assert [
        f.paragraph for row in results if row.doc_id == 6 for f in row.findings
    ] == [0, 2]
    assert scan_licenses(documents([]), classifier).isEmpty()


def test_finds_notices_regardless_of_line_wrapping(documents):
    notices = {
        "You can modify it under the terms of the GNU General Public License.": ["GPL"],
        "Distributed under the terms of the GNU Lesser General Public License.": [
            "LGPL"
        ],
        "Permission is hereby granted, free of charge, to any person obtaining a copy.": [
            "MIT"
        ],
        "Shared under a Creative Commons Attribution-NonCommercial license.": [
            "CC-BY-NC"
        ],
    }
    cases = [
        (line_break.join(textwrap.wrap(notice, width)), families)
        for notice, families in notices.items()
        for width in range(16, 73, 4)
        for line_break in ("\n", "\r\n * ")
    ]
    docs_df = documents([(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    results = collect_by_id(
        scan_licenses(docs_df, fit_license_classifier(documents([])))
    )
    assert [
        (text, results[doc_id].licenses) for doc_id, (text, _) in enumerate(cases)
    ] == cases
