"""Tests for word hashing, MinHash, alignment and near-duplicate clustering against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrace.llm import alignment, order_minhash
from terrace.llm.contests import SimilarityConfig
from terrace.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from terrace.llm.words import hash_words, shingles
from terrace.sources.filesystem import ScratchDirectory
from tests.comparing import to_multiset
from tests.llm.corpus import documents, generate_words, with_edge_case_rows

WORD_PATTERN = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\xbf\u2000-\u203f\u3000-\u303f]+")


def lcs_length(left, right):
    row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for symbol in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == symbol))
        )
    return row[-1]


def are_near_duplicates(left, right):
    def meets_threshold(matches):
        return 5 * matches >= 4 * (len(left) + len(right) - matches)

    overlap = (Counter(left) & Counter(right)).total()
    return meets_threshold(overlap) and meets_threshold(lcs_length(left, right))


def brute_force_clusters(rows):
    tokenized = [WORD_PATTERN.findall((text or "").lower()) for _, text in rows]
    shingle_hashes = [
        [hash(tuple(t[i : i + 5])) for i in range(max(len(t) - 4, 1))]
        for t in tokenized
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and are_near_duplicates(
            shingle_hashes[a], shingle_hashes[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), cluster in zip(rows, labels, strict=True):
        ids = [
            member
            for (member, _), label in zip(rows, labels, strict=True)
            if label == cluster
        ]
        yield doc_id, min(
            (member for member in ids if member is not None), default=None
        ), len(ids)


def generate_near_duplicates(seed, count, size):
    """Generate texts by lightly editing earlier ones, so that similarities span the threshold."""
    rng = random.Random(seed)
    copies = [generate_words(seed, size)]
    while len(copies) < count:
        words = list(rng.choice(copies))
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = generate_words(
                rng.random(), rng.randrange(2)
            )
        copies.append(words)
    return [" ".join(words) for words in copies]


def band_match_rate(left, right, bands=2000):
    labelled = order_minhash.labelled(shingles(hash_words(pa.array([left, right])), 5))
    left_sketch, right_sketch = order_minhash.sketch(labelled, 3, bands)
    return np.mean(left_sketch == right_sketch)


@settings(deadline=None, database=None)
@given(st.lists(st.text("abÉé9_ .\n’\xa0。😀", max_size=30), max_size=5))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = [WORD_PATTERN.findall(text.lower()) for text in texts]
    hashed = hash_words(pa.array(texts, pa.string()))
    assert hashed.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashed.values.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashed.values.tolist()))


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=25)] * 2, st.integers(0, 25))
def test_banded_lcs_is_exact_when_target_length_is_reachable(
    left, right, target_length
):
    expected = lcs_length(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_STRIP", 4)
        actual = alignment.banded_lcs_length(left, right, target_length)
    assert actual == expected if expected >= target_length else actual <= expected


def test_sketches_are_sensitive_to_edits_order_and_repetition():
    words = generate_words(1, 1000)
    text = " ".join(words)
    swapped = " ".join(words[500:] + words[:500])
    assert band_match_rate(text, " ".join(words[:800])) == pytest.approx(
        0.8**3, abs=0.05
    )
    assert band_match_rate(text, swapped) == pytest.approx(2 * 0.5**3, abs=0.05)
    assert band_match_rate(text, f"{text} {text}") == pytest.approx(0.5**3, abs=0.05)


def test_clusters_match_brute_force_with_small_tiles(spark, as_if_large):
    short = [
        " ".join(generate_words(3, size)) for size in (3, 4, 5, 8, 9, 12, 14, 22, 26)
    ]
    prefix = " ".join(generate_words(4, 60))
    with_prefix = [
        f"{prefix} {' '.join(generate_words(100 + n, 5 + n))}" for n in range(25)
    ]
    repetitive = ["la " * 100, "la " * 110, "la " * 200, "LA, " * 200]
    rows = with_edge_case_rows(
        [*generate_near_duplicates(5, 150, 90), *short, *with_prefix, *repetitive]
    )
    clusters_df = find_near_duplicates(
        documents(spark, rows), NearDuplicateConfig(tile_words=500)
    )
    assert to_multiset(
        clusters_df.select("doc_id", "class_id", "class_size")
    ) == to_multiset(brute_force_clusters(rows))


def test_large_cluster_requires_linear_work(spark, monkeypatch):
    original = generate_words(8, 200)
    rng = random.Random(8)
    tile_assignment_counts = []

    def make_edited_copy(num_edits):
        words = list(original)
        for pos in rng.sample(range(5, 195, 5), num_edits):
            words[pos] = str(rng.getrandbits(60))
        return " ".join(words)

    def with_blocks_spy(
        self, candidates_df, scratch, with_blocks=SimilarityConfig._with_blocks
    ):
        blocks_df, has_oversized_group = with_blocks(self, candidates_df, scratch)
        count_expr = (
            "sum(int(is_probe) * opponent_blocks + int(is_opponent) * probe_blocks)"
        )
        tile_assignment_counts.append(blocks_df.selectExpr(count_expr).first()[0] or 0)
        return blocks_df, has_oversized_group

    monkeypatch.setattr(SimilarityConfig, "_with_blocks", with_blocks_spy)
    rows = list(enumerate(map(make_edited_copy, [0, *[1, 6] * 1000])))
    clusters_df = find_near_duplicates(
        documents(spark, rows), NearDuplicateConfig(tile_words=4000)
    )
    assert to_multiset(clusters_df.select("class_size")) == {(1001,): 1001, (1,): 1000}
    hub_count, unpruned_count, remaining_count = tile_assignment_counts
    assert (
        hub_count + remaining_count
        < NearDuplicateConfig.bands * len(rows)
        < unpruned_count
    )


def test_candidates_of_single_hub_are_split_across_tiles(spark):
    candidates_df = spark.range(1601).selectExpr(
        "0 AS contest",
        "id AS node",
        "50 AS weight",
        "id = 0 AS is_probe",
        "id > 0 AS is_opponent",
    )
    with ScratchDirectory(spark) as scratch:
        blocks_df, _ = SimilarityConfig()._with_blocks(candidates_df, scratch)
        assert to_multiset(blocks_df.select("probe_blocks", "opponent_blocks")) == {
            (1, 100): 1601
        }


def test_keeps_one_row_per_cluster_and_compares_long_texts_in_full(spark):
    words = generate_words(6, 60_000)
    edited = [word if i % 400 else "changed" for i, word in enumerate(words)]
    texts = (
        words,
        edited,
        words[:40_000] + generate_words(7, 20_000),
        words[30_000:] + words[:30_000],
    )
    rows = list(enumerate(map(" ".join, texts)))
    docs_df = documents(spark, [*rows, rows[0]])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3]
