"""Tests for secret detection against reference regexes and randomness checks on generated tokens.

All keys, tokens and passwords in this module are synthetic.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from terrace.llm.randomness import ENCODINGS, run_randomness_tests
from terrace.llm.secret_scan import RANDOM, find_secrets
from tests.comparing import to_multiset
from tests.llm.corpus import documents, uses_python_udf, with_edge_case_rows

ASSIGNMENT_PATTERN = (
    r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
TEXT_FRAGMENTS = ["token", "API_KEY", "ſecret", "=", ": ", '"', " ", "\n", "😀"]
TEXT_FRAGMENTS += ["AKIA", "X7Q2ZK", "0a1b2c3d" * 2]
NAME_PARTS = "Abstract Proxy Factory Reader Utf8 Buffer Request Handler V2".split()


def reference_secret_spans(text):
    spans = [
        (match.start(), pattern_index, match.end(), kind)
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def random_tokens(count, length):
    rng = random.Random(length)
    alphabets = ["".join(encoding.classes) for encoding in ENCODINGS]
    return [
        "".join(rng.choices(alphabets[n % len(alphabets)], k=length))
        for n in range(count)
    ]


def classify_tokens(spark, tokens):
    tokens_df = documents(spark, list(enumerate(tokens)))
    return [
        row[0] for row in tokens_df.select(run_randomness_tests(col("text"))).collect()
    ]


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(400)]
    long_texts = [
        "é token=abcdefgh " * 20_000,
        "a" * 500_000,
        "token" + " " * 200_000 + "=",
    ]
    rows = with_edge_case_rows([*texts, "token: secret: abcdefghi", *long_texts])
    secrets_df = find_secrets(documents(spark, rows))
    assert not uses_python_udf(secrets_df)
    assert to_multiset(
        (row.doc_id, [tuple(span) for span in row.secrets if span.kind != RANDOM])
        for row in secrets_df.collect()
    ) == to_multiset((doc_id, reference_secret_spans(text)) for doc_id, text in rows)


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    p_values = [
        result.p_value for result in classify_tokens(spark, random_tokens(900, 200))
    ]
    assert np.quantile(p_values, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.06
    )


def test_patterned_tokens_fail_randomness_tests(spark):
    encoding_by_token = {
        "a0a00aa0aa00a0a0a00aa0aa00a0a0a0": "hex",
        "thequickbrownfoxjumpsoverthelazydogagain2019": "base36",
        "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnop": "base62",
    }
    *results, unknown_encoding_result = classify_tokens(
        spark, [*encoding_by_token, "a/path-with_both/kinds0fSigns"]
    )
    assert [result.encoding for result in results] == list(encoding_by_token.values())
    assert (
        all(result.p_value < 0.001 for result in results)
        and unknown_encoding_result is None
    )


def test_flags_random_tokens_but_not_identifiers(spark):
    rng = random.Random(2)
    identifiers = ["".join(rng.sample(NAME_PARTS, 6)) for _ in range(900)]
    keys = random_tokens(180, 32) + random_tokens(180, 64)
    rows = list(enumerate(f"é see {token} here" for token in keys + identifiers))
    secrets_df = find_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "inline(secrets)"
    )
    spans = secrets_df.where(col("kind") == RANDOM).collect()
    flagged = {rows[span.doc_id][1][span.start : span.end] for span in spans}
    assert len(flagged & set(keys)) >= 0.93 * len(keys)
    assert len(flagged - set(keys)) <= 0.05 * len(identifiers)
