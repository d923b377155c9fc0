"""Tests for the perfect hash, the digest index, and exact deduplication against naive grouping."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from terrace.llm.exact_duplicates import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from terrace.llm.perfect_hash import NO_SLOT, PerfectHash
from tests.comparing import to_multiset
from tests.llm.corpus import documents, with_edge_case_rows

TEXTS = ["a b", "ab", " a\tb\n", "a\xa0b", "A b", "😀 é", "😀é "]
ROWS = with_edge_case_rows(
    [*TEXTS, *(f"t{n % 150}" for n in range(400)), *["hot"] * 300]
)


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).digest()


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[digest(text)].append((-len(text or ""), doc_id is None, doc_id))
    return groups


def expected(query_rows, all_rows):
    groups = group_duplicates(all_rows)
    matches = (
        (doc_id, digest(text), groups[digest(text)]) for doc_id, text in query_rows
    )
    return to_multiset(
        (doc_id, min(group)[2], len(group), text_digest)
        for doc_id, text_digest, group in matches
    )


def verdicts(docs_df, history=None):
    return find_exact_duplicates(docs_df, history).select(
        "doc_id", "keep_id", "group_size", "digest"
    )


@pytest.mark.parametrize("count", [0, 1, 2, 20_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    keys[:, :3] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert all(
        NO_SLOT <= slot < count for slot in perfect_hash.slots(keys + np.uint64(1))
    )
    assert 8 * len(perfect_hash.bits) <= 4 * count + 64


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_finds_duplicate_groups_and_canonical_ids_with_skewed_data(spark, as_if_large):
    assert to_multiset(verdicts(documents(spark, ROWS))) == expected(ROWS, ROWS)


def test_finds_duplicates_against_incrementally_built_index(spark, tmp_path):
    first_batch = ROWS[0::3]
    second_batch = ROWS[1::3]
    latest_batch = ROWS[2::3]
    first_index = DigestIndex.build(documents(spark, first_batch), f"{tmp_path}/first")
    DigestIndex.build(documents(spark, second_batch), f"{tmp_path}/both", first_index)
    history = DigestIndex.open(spark, f"{tmp_path}/both")
    assert history.shards.selectExpr("sum(size(slots))").first()[0] == len(
        group_duplicates(first_batch + second_batch)
    )
    assert to_multiset(verdicts(documents(spark, latest_batch), history)) == expected(
        latest_batch, ROWS
    )


def test_drop_exact_duplicates_keeps_one_row_per_digest_and_all_columns(spark):
    rows = [*ROWS, (900, "twice"), (900, "twice"), (901, "c d"), (901, "cd ")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(
        (digest(row.text), row.doc_id) for row in deduplicated_df.collect()
    ) == to_multiset(
        (text_digest, min(group)[2])
        for text_digest, group in group_duplicates(rows).items()
    )
