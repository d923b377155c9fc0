"""Tests for PII detection against reference regexes and redaction of known quasi-identifiers.

All addresses, numbers and names in this module are synthetic.
"""

import random
import re

from terrace.llm.personal_data import ENTITY_KINDS, sanitise
from tests.comparing import to_multiset
from tests.llm.corpus import (
    documents,
    generate_words,
    uses_python_udf,
    with_edge_case_rows,
)

CARD_NUMBER = "4111111111111111"
TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "25",
    "256",
    "0.1",
    "😀",
    "555 ",
    CARD_NUMBER,
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(d, 10)) for d in luhn_terms) % 10 == 0
    )


PII_PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
)


def entities(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in PII_PATTERNS
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_entities_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(1500)]
    rows = with_edge_case_rows(
        [*texts, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0" * 22 + "1.2.3.4"]
    )
    sanitised_df = sanitise(documents(spark, rows))
    assert not uses_python_udf(sanitised_df)
    assert to_multiset(
        (
            row.doc_id,
            [(s.kind, s.start, s.end) for s in row.spans if s.kind in ENTITY_KINDS],
        )
        for row in sanitised_df.collect()
    ) == to_multiset((doc_id, entities(text)) for doc_id, text in rows)


def test_masks_long_and_overlapping_matches(spark):
    cases = {
        "a" * 500_000 + " @": "a" * 500_000 + " @",
        "1 " * 250_000: "1 " * 250_000,
        "x@" + "a." * 100_000 + "z": "[EMAIL]",
        "😀 a@b.cc " * 20_000: "😀 [EMAIL] " * 20_000,
        f"\ufeff{CARD_NUMBER}@10.0.0.1\ufeff+1 (202) 555-0100": "\ufeff[EMAIL]\ufeff[PHONE]",
        None: "",
    }
    sanitised_df = sanitise(documents(spark, list(enumerate(cases)))).select(
        "doc_id", "sanitised"
    )
    assert to_multiset(sanitised_df) == to_multiset(enumerate(cases.values()))


def test_quasi_identifiers_are_generalised_or_removed(spark, as_if_large):
    filler = " ".join(["the"] * 12)
    background = [
        f"the quiet quilt, write or ask {' '.join(generate_words(n, 50))}"
        for n in range(200)
    ]
    cases = {
        f"ask Quillfeather ada@x.example Zyxmoor {filler} zyxmoor": f"ask qui* [EMAIL]  {filler} ",
        "write the Zyxmoor quillfeather, ADA@x.example": "write the  qui*, [EMAIL]",
        "ask Oncely bob@x.example": "ask Oncely [EMAIL]",
        "the quiet one": "the quiet one",
    }
    rows = list(enumerate([*cases, *["ask Oncely bob@x.example"] * 100, *background]))
    results = (
        sanitise(documents(spark, rows)).where("doc_id < 4").orderBy("doc_id").collect()
    )
    assert [row.sanitised for row in results] == list(cases.values())
    assert [(span.kind, span.start, span.end) for span in results[1].spans] == [
        ("email", 32, 45),
        ("generalised", 18, 30),
        ("removed", 10, 17),
    ]
