"""Tests for license detection on real notices, and base phrase matching against a naive search."""

import re

from terrace.llm.license_rules import (
    ADDRESSES,
    BASE_PHRASES,
    DISCLAIMERS,
    EXACT_NAMES,
    MENTIONS,
    NAMES,
    WORDINGS,
)
from terrace.llm.licenses import find_licenses, rules
from tests.comparing import to_multiset
from tests.llm.corpus import documents, with_edge_case_rows

BSD_NOTICE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice. 2. Redistributions in binary form must reproduce the above
copyright notice in the documentation and/or other materials provided with the distribution. """
ENDORSEMENT_CLAUSE = (
    "3. Neither the name of the holder may be used to endorse or promote products."
)
PERMISSION_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted"""

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA, except the map: CC-BY": ["cc-by", "cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU General Public License, version 3": ["gpl-3.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    """under the terms of the GNU General Public License as published by the Free Software
    Foundation; either version 2 of the License, or (at your option) any later version""": [
        "gpl-2.0-or-later"
    ],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1-or-later"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2.0",
        "llvm-exception",
    ],
    "subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2.0"],
    f"{BSD_NOTICE} THIS SOFTWARE IS PROVIDED AS IS": ["bsd-2-clause"],
    f"{BSD_NOTICE} {ENDORSEMENT_CLAUSE}": ["bsd-3-clause"],
    f"{PERMISSION_GRANT}.": ["0bsd"],
    f"{PERMISSION_GRANT}, provided that the above copyright notice appear": ["isc"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Copyright (c) 2020. Tous droits réservés.": ["all-rights-reserved", "copyright"],
    "This is not licensed under the MIT License but the zlib license": ["zlib"],
    "the Boost Software License MIT students wrote": ["bsl-1.0"],
    "Software mit Lizenz; an Apache helicopter; accby; cc bye": [],
}

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_phrase_positions(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]


def test_has_at_least_300_unique_rules_each_with_a_keyword():
    assert len({rule.regex for rule in rules()}) == len(rules()) >= 300
    assert all(rule.keywords for rule in rules())


def test_keywords_appear_only_in_required_parts_of_patterns():
    tables = BASE_PHRASES, WORDINGS, ADDRESSES, EXACT_NAMES, NAMES, MENTIONS
    for pattern in (
        *DISCLAIMERS,
        *(pattern for table in tables for _, pattern in table),
    ):
        top_level = pattern
        while "(" in top_level:
            top_level = re.sub(r"\([^()]*\)", "", top_level)
        assert "|" not in top_level and top_level.count("<") == pattern.count(
            "<"
        ), pattern


def test_notices_get_most_specific_license_labels(spark):
    results = (
        find_licenses(documents(spark, list(enumerate(NOTICES))))
        .orderBy("doc_id")
        .collect()
    )
    assert {
        text: row.licenses for text, row in zip(NOTICES, results, strict=True)
    } == NOTICES
    assert all(bool(row.licenses) == (0 < row.confidence <= 1) for row in results)


def test_finds_all_occurrences_of_base_phrases(spark):
    edge_cases = ["cc cc by by_cc\nBY", "émit license mit\xa0license MİT license"]
    rows = with_edge_case_rows([*NOTICES, *edge_cases, "é😀 cc by " * 20_000])
    actual = (
        (
            row.doc_id,
            row.n_words,
            [(d.first_word, d.label) for d in row.detections if d.is_base],
        )
        for row in find_licenses(documents(spark, rows)).collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, *reference_phrase_positions(text)) for doc_id, text in rows
    )
