"""Tests for spaced-seed decontamination against a brute-force sliding-window comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from terrace.llm import decontamination
from terrace.llm.decontamination import (
    SEED_MASKS,
    MIN_ITEM_WORDS,
    MAX_SUBSTITUTIONS,
    WINDOW,
)
from tests.building import LARGE_INPUT_CONF, configured
from tests.comparing import to_multiset
from tests.llm.corpus import documents, generate_words, with_edge_case_rows

BENCHMARK_ITEMS = [
    generate_words(seed, size) for seed, size in enumerate((40, 25, 13, 12, 8, 7))
]


@pytest.fixture
def benchmark(spark):
    rows = [
        *enumerate(map(" ".join, BENCHMARK_ITEMS)),
        (0, " ".join(BENCHMARK_ITEMS[0])),
        (8, None),
        (None, ""),
    ]
    return spark.createDataFrame(rows, "item_id bigint, text string").coalesce(1)


def leak(seed):
    rng = random.Random(seed)
    words = rng.choice(BENCHMARK_ITEMS)[rng.choice((0, 0, 0, 1, 14)) :]
    substitution_rate = rng.choice((0, 0.1, 0.2, 0.3))
    words = ["other" if rng.random() < substitution_rate else word for word in words]
    return " ".join(
        generate_words(-seed, rng.randrange(3) * 9, 10**6)
        + words
        + ["end"] * (seed % 2)
    )


def reference_overlaps(text):
    words = np.array((text or "").split())
    item_ids = set()
    positions = []
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        width = min(len(item), WINDOW)
        if MIN_ITEM_WORDS <= width <= len(words):
            mismatches = sliding_window_view(words, width)[
                :, None
            ] != sliding_window_view(item, width)
            for start in np.flatnonzero(
                mismatches.sum(2).min(1) <= MAX_SUBSTITUTIONS * (width == WINDOW)
            ):
                item_ids.add(item_id)
                positions += [start, start + width - 1]
    return (
        bool(item_ids),
        sorted(item_ids),
        min(positions, default=None),
        max(positions, default=None),
    )


def test_seed_masks_tolerate_all_substitution_positions():
    seeds = [
        {shift + pos for pos, symbol in enumerate(mask) if symbol == "#"}
        for mask in SEED_MASKS
        for shift in range(WINDOW - len(mask) + 1)
    ]
    for substituted_positions in combinations(range(WINDOW), MAX_SUBSTITUTIONS):
        assert any(seed.isdisjoint(substituted_positions) for seed in seeds)


@pytest.mark.parametrize("max_comparisons", [32, 0], ids=["compared", "finely masked"])
@pytest.mark.parametrize("limits", [{}, LARGE_INPUT_CONF], ids=["broadcast", "salted"])
def test_overlaps_match_brute_force_reference(
    spark, benchmark, limits, max_comparisons
):
    long_text = " ".join(generate_words(99, 30_000) + BENCHMARK_ITEMS[1])
    rows = with_edge_case_rows(
        [*map(leak, range(1, 300)), long_text, *[" ".join(BENCHMARK_ITEMS[2])] * 600]
    )
    docs_df = documents(spark, rows)
    with configured(spark, limits):
        result_df = decontamination.find_contamination(
            docs_df, benchmark, max_comparisons
        )
        assert to_multiset(result_df.drop("locator")) == to_multiset(
            (doc_id, *reference_overlaps(text)) for doc_id, text in rows
        )


def make_shared_instruction_data(spark, count):
    """Build benchmark items with a shared instruction prefix and documents quoting all or part of it."""
    instruction = generate_words(50, 14)
    items = [
        instruction + [f"item{item_id}word{pos}" for pos in range(15)]
        for item_id in range(count)
    ]
    benchmark_df = documents(spark, list(enumerate(map(" ".join, items))))
    suffixes = [
        [f"own{doc_id}word{pos}" for pos in range(8)] for doc_id in range(count)
    ]
    texts = [
        items[7],
        *(
            instruction[3 + doc_id % 2 :] + suffixes[doc_id]
            for doc_id in range(1, count)
        ),
    ]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    expected_by_parity = (True, [0], 0, 12), (False, [], None, None)
    expected = [
        (0, True, [0, 7], 0, 28),
        *((doc_id, *expected_by_parity[doc_id % 2]) for doc_id in range(1, count)),
    ]
    return (
        docs_df,
        benchmark_df.withColumnRenamed("doc_id", "item_id"),
        to_multiset(expected),
    )


def test_shared_passage_is_attributed_to_lowest_item_id(spark):
    docs_df, benchmark_df, expected = make_shared_instruction_data(spark, 10)
    assert (
        to_multiset(
            decontamination.find_contamination(docs_df, benchmark_df).drop("locator")
        )
        == expected
    )


def test_shared_instruction_does_not_cause_join_explosion(spark, monkeypatch):
    docs_df, benchmark_df, expected = make_shared_instruction_data(spark, 1000)
    comparison_counts = []

    def count_and_verify(joined_df, original_verify=decontamination._verified):
        comparison_counts.append(joined_df.count())
        return original_verify(joined_df)

    monkeypatch.setattr(decontamination, "_verified", count_and_verify)
    assert (
        to_multiset(
            decontamination.find_contamination(docs_df, benchmark_df).drop("locator")
        )
        == expected
    )
    assert sum(comparison_counts) < 1000


def test_drop_contaminated_ignores_case_and_punctuation_and_keeps_clean_rows(
    spark, benchmark
):
    reformatted_item = ",\n".join(BENCHMARK_ITEMS[0]).upper()
    docs_df = documents(
        spark, [(1, reformatted_item), (2, "fine"), (2, "fine"), (1, None)]
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [(2, "fine"), (2, "fine"), (1, None)]
    )
