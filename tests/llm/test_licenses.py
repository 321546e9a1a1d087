"""Tests for license detection based on ordered sentence patterns."""

import pytest
from pyspark.sql.functions import array_join

from dealsieve.llm import queries
from dealsieve.llm.license_rules import NAMED_LICENSES, RULES, SENTENCE_PATTERNS
from dealsieve.llm.licenses import scan_licenses
from tests.helpers import read_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_tuples,
)

# The copyright holder is fictitious; the clauses come from the public license texts.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Inc. All rights reserved.\n\n"
BSD_PERMISSION = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE = (
    "1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = (
    "2. Redistributions in binary form must reproduce the above\n   copyright notice.\n"
)
BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.\n"""
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.\n"
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies.\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'

CASES = [
    (
        COPYRIGHT_NOTICE
        + BSD_PERMISSION
        + BSD_SOURCE
        + BSD_BINARY
        + BSD_ENDORSEMENT
        + WARRANTY_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        COPYRIGHT_NOTICE
        + BSD_PERMISSION
        + BSD_SOURCE
        + BSD_BINARY
        + WARRANTY_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (BSD_PERMISSION + BSD_BINARY + BSD_SOURCE, [], "none"),
    (
        BSD_PERMISSION + BSD_SOURCE + "You must also send us a cake.\n" + BSD_BINARY,
        [],
        "none",
    ),
    (
        (
            COPYRIGHT_NOTICE + MIT_PERMISSION + MIT_CONDITION + WARRANTY_DISCLAIMER
        ).replace("\n", "\n * "),
        ["MIT"],
        "permissive",
    ),
    (MIT_PERMISSION + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (
        COPYRIGHT_NOTICE
        + 'Licensed under the Apache License,\n# Version 2.0 (the "License").',
        ["Apache-2.0"],
        "permissive",
    ),
    ("RELEASED  UNDER THE MIT LICENCE", ["MIT"], "permissive"),
    ("Distributed under GPLv2.", ["GPL-2.0"], "copyleft"),
    ("// SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"], "copyleft"),
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"], "permissive"),
    (
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as"
        " published by the Free Software Foundation, either version 3 of the License, or any later version.",
        ["AGPL-3.0"],
        "copyleft",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Available under the Creative Commons Attribution-ShareAlike License 4.0",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    ("License: CC0", ["CC0-1.0"], "public-domain"),
    (
        "Released under the MIT License. Photos licensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "non-commercial",
    ),
    ("Released under the MIT License.\n" * 3, ["MIT"], "permissive"),
    (COPYRIGHT_NOTICE, ["All-Rights-Reserved"], "proprietary"),
    (f"{LONG_TEXT}\nReleased under the MIT License.", ["MIT"], "permissive"),
    ("Licensed under the Example Community License.", [], "unknown"),
    ("This is not licensed under the MIT License.", [], "none"),
    (
        "She compared the MIT License with the GPL v3. Her driving licence lay under the mat.",
        [],
        "none",
    ),
]


def test_detects_licenses_and_category_for_each_notice(spark):
    actual = sorted(
        scan_licenses(
            documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
        ).collect()
    )
    for row, (text, licenses, category) in zip(actual, CASES, strict=True):
        assert (row.licenses, row.license, row.category) == (
            licenses,
            [*licenses, category][0],
            category,
        ), text[-300:]
    assert actual[5].sentence_ids == ["mit-permission", "as-is"]


def test_prefilter_accepts_all_known_sentences_even_when_line_wrapped(spark):
    verbs = "Licensed Released Distributed Available Published Provided Shared Offered".split()
    grants = [f"{verb} under" for verb in (*verbs, "Modify it")]
    grants += [
        "This file is subject to the",
        "Governed by",
        "SPDX-License-Identifier:",
        "License:",
    ]
    examples = [
        (f"{grant} {name}.", f"grant:{name}")
        for grant in grants
        for name, _, _ in NAMED_LICENSES
    ] + [
        ("Copyright 2020", "copyright"),
        ("© 2020", "copyright"),
        ("All rights reserved.", "rights-reserved"),
        (MIT_PERMISSION, "mit-permission"),
        (MIT_CONDITION, "mit-condition"),
        (
            "Permission to use, copy, modify, and distribute this software for any purpose with or",
            "isc-permission",
        ),
        (BSD_PERMISSION, "bsd-permission"),
        (BSD_SOURCE, "bsd-source"),
        (BSD_BINARY, "bsd-binary"),
        (
            "No name may be used to endorse or promote products derived from this software.",
            "bsd-endorsement",
        ),
        (
            "This is free and unencumbered software released into the public domain.",
            "unencumbered",
        ),
        ('The software is provided "as is".', "as-is"),
        (
            "Distributed in the hope that it will be useful, but without any warranty.",
            "no-warranty",
        ),
    ]
    assert {name for _, name in examples} == set(SENTENCE_PATTERNS)
    cases = [
        (sep.join(text.split()), name)
        for text, name in examples
        for sep in (" ", "\n", "\r\n * ")
    ]
    result_df = scan_licenses(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    sentence_ids = dict(
        result_df.select("doc_id", array_join("sentence_ids", " ")).collect()
    )
    assert [
        text
        for doc_id, (text, name) in enumerate(cases)
        if sentence_ids[doc_id] != name
    ] == []


def test_detects_licenses_in_sample_documents(spark, sample_dir):
    license_by_notice = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
    }
    rows = read_rows(sample_dir, "documents")
    expected = [
        (
            row["doc_id"],
            [
                name
                for notice, name in license_by_notice.items()
                if notice in row["text"]
            ],
        )
        for row in rows
    ]
    assert collect_sorted_tuples(
        queries.document_licenses(spark, sample_dir), "doc_id", "licenses"
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_have_no_license(spark, rows):
    expected = [(doc_id, "none", "none", [], []) for doc_id, _ in rows]
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, rows)), "*"
    ) == sort_rows(expected)


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {
        sentence_id.removesuffix("?")
        for rule in RULES
        for sentence_id in rule.sentences.split()
    } == set(SENTENCE_PATTERNS)
