"""Test license detection on shortened notices embedded in synthetic texts."""

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import create_documents_df, prose, with_conflicting_columns
from tests.support import rows
from trafficlens.llm.license_rules import FAMILIES, RULES, SENTENCE_PATTERNS
from trafficlens.llm.licenses import (
    UNKNOWN_SENTENCE,
    find_known_sentences,
    match_rules,
    scan_licenses,
    strictest_family,
)

BSD = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 * Redistribution and use in source and
 * binary forms are permitted provided that:
 * 1. Redistributions of source code must retain this notice.
 * 2. Redistributions in binary form must reproduce it.
"""
ENDORSEMENT = " * 3. No name may be used to endorse or promote products.\n"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("Released under the MIT Licence.", "MIT"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (
            "Available under a Creative Commons Attribution-ShareAlike 3.0 License.",
            "CC-BY-SA-3.0",
        ),
        ("© 2021 Example. ALL RIGHTS RESERVED", "All-Rights-Reserved"),
        (
            "# SPDX-License-Identifier: LGPL-2.1+ OR BSD-3-Clause",
            "LGPL-2.1-or-later BSD-3-Clause",
        ),
        (
            "It is subject to the terms of the Mozilla Public License, v. 2.0.",
            "MPL-2.0",
        ),
        (
            "You can modify it under the terms of the GNU General Public License as published by the Free\n"
            "# Software Foundation; either version 2 of the License, or (at your option) any later version.",
            "GPL-2.0-or-later",
        ),
        (BSD, "BSD-2-Clause"),
        (BSD + ENDORSEMENT, "BSD-3-Clause"),
        (ENDORSEMENT + BSD, "BSD-2-Clause"),
        ("Released under the Frobnitz Community License.", "Unrecognised"),
        ("This is not licensed under the MIT License.", ""),
        (
            "A study published by MIT on the Apache helicopter and the driving license.",
            "",
        ),
    ],
)
def test_identifies_license_from_sentence_sequence(text, expected):
    findings = match_rules(
        list(find_known_sentences(f"{prose(0)}.\n{text}\n\n{prose(1)}")), RULES
    )
    assert " ".join(finding.name for finding in findings) == expected


def test_rules_reference_only_known_sentences_and_families():
    assert {step.rstrip("?") for rule in RULES for step in rule.sentences.split()} <= {
        *SENTENCE_PATTERNS,
        UNKNOWN_SENTENCE,
    }
    assert {rule.family for rule in RULES} == set(FAMILIES)


def test_handles_edge_case_rows(spark):
    dual_licensed_text = (
        "😀. Licensed under CC BY-NC 4.0. Released under the MIT License."
    )
    texts = [
        None,
        "",
        dual_licensed_text,
        dual_licensed_text,
        f"{prose(0, 100_000)}. All rights reserved.",
    ]
    actual = scan_licenses(with_conflicting_columns(create_documents_df(spark, texts)))
    actual = rows(
        actual.select(
            "doc_id", strictest_family(col("licenses")), "licenses", "sentence_ids"
        )
    )
    assert [row[1] for row in actual] == [
        None,
        None,
        "noncommercial",
        "noncommercial",
        "proprietary",
    ]
    assert actual[2][2:] == (
        [("CC-BY-NC-4.0", "noncommercial", 3, 31), ("MIT", "permissive", 32, 63)],
        ["UnderCc", "UnderMit"],
    )
    assert rows(scan_licenses(create_documents_df(spark, []))) == []
