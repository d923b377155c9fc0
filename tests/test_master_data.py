"""Tests for models and data matching, using holdout labels and synthetic data with known errors."""

import random
from datetime import date, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, least

from terrace.functions.text import fold
from terrace.operators import learning
from terrace.operators.examples import build_match_examples
from terrace.operators.places import repair_places
from terrace.operators.spelling import find_corrections, with_signatures
from terrace.plans import models
from terrace.plans.master_data import REVIEW_COLUMNS, resolve_duplicates
from terrace.queries import master_data
from terrace.queries.common import MATCH_REVIEWS, read_cleaned_extract, load
from terrace.sources.filesystem import ScratchDirectory
from terrace.sources.inputs import read_table
from tests.building import customer, customers, make_df


def area_under_roc(rows):
    """Compute holdout ROC AUC as the fraction of positive-negative pairs ranked correctly."""
    positives = [
        score for _, label, is_holdout, score in rows if is_holdout and label is True
    ]
    negatives = [
        score for _, label, is_holdout, score in rows if is_holdout and label is False
    ]
    concordant_pairs = sum(
        (p > n) + (p == n) / 2 for p, n in product(positives, negatives)
    )
    return concordant_pairs / (len(positives) * len(negatives))


@pytest.mark.parametrize(
    ("query", "least_area"),
    [(master_data.duplicate_match_model, 0.93), (master_data.deactivation_model, 0.72)],
)
def test_models_meet_minimum_holdout_auc(spark, data_root, query, least_area):
    rows = query(spark, str(data_root / "sf0.1")).collect()
    assert all(0 <= score <= 1 for *_, score in rows)
    assert any(label is None for _, label, *_ in rows)
    assert len({row[0] for row in rows}) == len(rows)
    assert area_under_roc(rows) >= least_area


def test_match_scores_are_independent_of_pair_order_and_holdout_labels(
    spark, at, delivered_dir
):
    silver_df = read_cleaned_extract(spark, delivered_dir)
    reviews_df = load(spark, delivered_dir, MATCH_REVIEWS)
    is_holdout = least("left_customer_id", "right_customer_id") % 5 == 0
    flipped_df = reviews_df.withColumns(
        {
            "left_customer_id": col("right_customer_id"),
            "right_customer_id": col("left_customer_id"),
            "same_person": col("same_person") != is_holdout,
        }
    )
    baseline_run, flipped_run = (
        models.train_match_model(
            spark, silver_df, labels_df, at.path("models"), at.path("scores")
        )
        for labels_df in (reviews_df, flipped_df)
    )
    scores = dict(baseline_run.rows.select("review_id", "match_score").collect())
    assert dict(
        flipped_run.rows.select("review_id", "match_score").collect()
    ) == pytest.approx(scores)

    reported_auc = baseline_run.counts["area_under_roc"]
    assert reported_auc == pytest.approx(
        area_under_roc(baseline_run.rows.collect()), abs=0.002
    )
    assert (reported_auc,) in read_table(spark, at.path("models")).select(
        "area_under_roc"
    ).collect()
    saved_model = models.load_model(spark, at.path("models"), version=0)
    rescored_df = learning.score(
        saved_model,
        build_match_examples(silver_df, reviews_df, ScratchDirectory(spark)).rows,
        "score",
    )
    assert dict(rescored_df.select("review_id", "score").collect()) == scores


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_queries_return_all_expected_keys_for_edge_case_and_empty_tables(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    statuses = dict(
        read_cleaned_extract(spark, data_dir).select("customer_id", "status").collect()
    )
    reviews = load(spark, data_dir, MATCH_REVIEWS).collect()
    expected = {
        master_data.fuzzy_customer_resolution: list(statuses),
        master_data.place_name_repair: list(statuses),
        master_data.deactivation_model: [
            key for key in statuses if statuses[key] == "ACTIVE"
        ],
        master_data.duplicate_match_model: [
            r[0] for r in reviews if {*r[1:3]} <= {*statuses}
        ],
    }
    for query, keys in expected.items():
        assert sorted(row[0] for row in query(spark, data_dir).collect()) == sorted(
            keys
        )


def test_fold_normalizes_case_whitespace_and_accents(spark):
    texts = ["Zoé Møll", "ZOÉ  MØLL", "\tzoe moll ", " \t", None, "デ", "デ"]
    normalized_df = make_df(spark, [(text,) for text in texts], text="string").select(
        fold(col("text"))
    )
    assert [key for (key,) in normalized_df.collect()] == [
        *["zoe moll"] * 3,
        None,
        None,
        "テ",
        "テ",
    ]


def test_words_share_a_signature_iff_edit_distance_is_one(spark):
    def generate_single_edits(word):
        for pos in range(len(word) + 1):
            prefix, suffix = word[:pos], word[pos:]
            yield from (
                prefix + suffix[1:],
                prefix + suffix[1:2] + suffix[:1] + suffix[2:],
            )
            yield from (
                prefix + letter + rest
                for letter in "abé"
                for rest in (suffix, suffix[1:])
            )

    words = [
        "".join(letters)
        for length in (1, 2, 3, 4)
        for letters in product("abé", repeat=length)
    ]
    words_df = make_df(spark, [(word,) for word in words], word="string")
    signatures_df = (
        with_signatures(words_df).groupBy("word").agg(collect_list("signature"))
    )
    signatures = dict(signatures_df.collect())
    for left, right in combinations(words, 2):
        assert bool({*signatures[left]} & {*signatures[right]}) == (
            right in generate_single_edits(left)
        )


def test_detects_typos_and_pasted_text_in_words_of_any_length(spark):
    rng, expected = random.Random(4), {}
    for length in (39, 40, 41, 42, 81, 5000):
        word = "".join(
            rng.sample([chr(0x4E00 + offset) for offset in range(length)], length)
        )
        for pos in (0, length // 2 - 1, length // 2, length - 2):
            prefix, (first, second), suffix = (
                word[:pos],
                word[pos : pos + 2],
                word[pos + 2 :],
            )
            for typo in (second, f"x{second}", second + first, f"{first}x{second}"):
                expected[prefix + typo + suffix] = (word, "typo")
    name = "the royal and ancient borough of upper elm by the sea"
    expected[f"{name} {'and so on ' * 900}"] = (name, "pasted_text")
    counts = {word: 1 for word in expected} | {
        correction: 9 for correction, _ in expected.values()
    }
    vocabulary_df = make_df(spark, counts.items(), word="string", count="bigint")
    with ScratchDirectory(spark) as scratch:
        corrections = find_corrections(vocabulary_df, [], scratch).collect()
    assert {row.word: (row.meant, row.fault) for row in corrections} == expected


def test_resolution_matches_duplicates_with_common_names_among_unrelated_customers(
    spark, at
):
    rng = random.Random(6)

    def make_word():
        return "".join(rng.choices("bcdfghklmnprstvz", k=9))

    value_pools = {
        field: [make_word() for _ in range(8)]
        for field in ("first_name", "last_name", "city")
    }

    def make_customer(key):
        signup_date = date(2020, 1, 1) + timedelta(rng.randrange(2000))
        attributes = {field: rng.choice(pool) for field, pool in value_pools.items()}
        return customer(
            key,
            **attributes,
            email=f"{make_word()}@{make_word()}",
            signup_date=signup_date,
        )

    rows = [make_customer(key) for key in range(10_000, 16_000)]
    reviews = []
    for key in range(0, 180, 3):
        original = make_customer(key)
        shared_fields = {field: original[field] for field in value_pools}
        email_override = {"email": original["email"] + ".example"}
        rows += [
            original,
            make_customer(key + 1) | shared_fields | email_override,
            make_customer(key + 2) | shared_fields,
        ]
        reviews += [(key, key, key + 1, True), (key + 1, key, key + 2, False)] * (
            key < 60
        )
    reviews_df = make_df(spark, reviews, **REVIEW_COLUMNS)
    result = resolve_duplicates(
        spark, customers(spark, *rows), reviews_df, at.path("persons")
    )
    rows_by_id = {row.customer_id: row for row in result.rows.collect()}
    for key in range(0, 180, 3):
        assert (
            rows_by_id[key + 1].cluster_id
            == rows_by_id[key].cluster_id
            != rows_by_id[key + 2].cluster_id
        )
        assert rows_by_id[key + 2].is_undecided
    assert (
        sum(rows_by_id[key].cluster_size > 1 for key in range(10_000, 16_000))
        <= 0.02 * 6000
    )


def test_resolution_meets_minimum_holdout_precision_and_recall(spark, at, data_root):
    data_dir = str(data_root / "sf0.1")
    reviews_df = load(spark, data_dir, MATCH_REVIEWS)
    result = resolve_duplicates(
        spark, read_cleaned_extract(spark, data_dir), reviews_df, at.path("persons")
    )
    assert result.counts["precision"] >= 0.9 and result.counts["recall"] >= 0.65
    assert result.rows.agg(F.max("cluster_size")).first()[0] < 100


def test_resolution_clusters_synthetic_duplicates_without_false_matches(
    spark, at, as_if_large
):
    rng = random.Random(11)

    def make_word():
        return "".join(rng.choices("bcdfghklmnprstvz", k=9)).title()

    def make_customer(key):
        names = {"first_name": make_word(), "last_name": make_word()}
        return customer(
            key,
            **names,
            city=make_word(),
            email=f"{'.'.join(names.values())}@{make_word()}",
        )

    variants = {
        "typo": (
            True,
            lambda row: {"first_name": row["first_name"][1:], "last_name": make_word()},
        ),
        "moved": (
            True,
            lambda row: {"city": make_word(), "last_name": row["last_name"].upper()},
        ),
        "new email": (
            True,
            lambda row: {
                "email": f"b@{make_word()}",
                "last_name": row["last_name"] + "e",
            },
        ),
        "nameless": (
            True,
            lambda row: {"email": row["email"] + "x", "first_name": None},
        ),
        "married": (
            True,
            lambda row: {"email": row["email"] + "x", "last_name": make_word()},
        ),
        "housemate": (False, lambda row: {"first_name": make_word()}),
        "namesake": (
            False,
            lambda row: {"email": f"b@{make_word()}", "city": make_word()},
        ),
    }
    rows, reviews, expected = [], [], {}
    for pair_id, (repetition, (is_match, make_overrides)) in enumerate(
        product(range(12), variants.values())
    ):
        original = make_customer(10 * pair_id + 1)
        key = original["customer_id"]
        rows += [
            original,
            {**original, **make_overrides(original), "customer_id": key + 1},
        ]
        expected |= {key: key, key + 1: key if is_match else key + 1}
        if repetition < 8:
            reviews.append((pair_id, key + 1, key, is_match))
    duplicated_customer = make_customer(0)
    blank_fields = dict.fromkeys(("first_name", "last_name", "email", "city"), "")
    rows += [{**duplicated_customer, "customer_id": key} for key in range(5000, 5080)]
    rows += [customer(key, **blank_fields) for key in range(6000, 6010)]
    shared_contact = {"first_name": "Ada", "email": "desk@shop.example"}
    rows += [make_customer(key) | shared_contact for key in range(6010, 6030)]
    expected |= dict.fromkeys(range(5000, 5080), 5000) | {
        key: key for key in range(6000, 6030)
    }

    reviews_df = make_df(spark, reviews, **REVIEW_COLUMNS)
    result = resolve_duplicates(
        spark, customers(spark, *rows), reviews_df, at.path("persons")
    )
    resolved_rows = result.rows.collect()
    assert {row.customer_id: row.cluster_id for row in resolved_rows} == expected
    assert all(
        (row.matched_by is None) == (row.cluster_size == 1) for row in resolved_rows
    )


def test_repairs_place_names_only_when_unambiguous(spark, as_if_large):
    capital = ("Vale", "Northmark", "Élmstead")
    same_name_city = ("Vale", "Southwold", "Élmstead")
    port = ("Vale", "Norwold", "Port Oakmere")
    foreign_city = ("Isle", "Westreach", "Baywick")
    village = ("Vale", "Norwold", "Firdun")
    similar_village = ("Vale", "Norwold", "Fardun")
    ambiguous_north = ("Vale", "Northmark", "Twinholm")
    ambiguous_south = ("Vale", "Southwold", "Twinholm")
    valid_counts = {
        capital: 200,
        same_name_city: 20,
        port: 30,
        foreign_city: 30,
        village: 3,
        similar_village: 2,
    }
    valid_counts |= {
        ambiguous_north: 9,
        ambiguous_south: 9,
        ("Vale", "Norwold", "Port Oakmere, Upper"): 1,
    }
    pasted_text = "and so on " * 500
    expected_repairs = {
        ("VALE", "Northmark", "\tÉLMSTEAD"): (*capital, "spelling", None, "spelling"),
        ("Vale", "Northmark", "Élmsetad"): (*capital, None, None, "typo"),
        ("Vale", "Norwold", "Firdnu"): (*village, None, None, "typo"),
        ("Vale", "Norwold", "Port Oakmere " + pasted_text): (
            *port,
            None,
            None,
            "pasted_text",
        ),
        ("Vale", "NOR", "Port Oakmere"): (*port, None, "abbreviation", None),
        ("Vale", "SOU", "Yewvale"): (
            "Vale",
            "Southwold",
            "Yewvale",
            None,
            "abbreviation",
            None,
        ),
        ("Vale", "Nortmark", "Élmstead"): (*capital, None, "typo", None),
        ("Vale", None, "Élmstead"): (*capital, None, "filled", None),
        (None, "Westreach", "Baywick"): (*foreign_city, "filled", None, None),
        ("Vale", "Norwold", "Élmstead"): (*capital, None, "wrong_state", None),
        ("Vale", "Westreach", "Firdun"): (*village, None, "wrong_state", None),
        ("Vale", "Norwold", ""): ("Vale", "Norwold", None, None, None, "blank"),
        ("Vale", None, "Twinholm"): ("Vale", None, "Twinholm", None, None, None),
        ("Vale", None, None): ("Vale", None, None, None, None, None),
        (None, None, None): (None,) * 6,
    }
    places = [
        place for place, count in valid_counts.items() for _ in range(count)
    ] + list(expected_repairs)
    places_df = make_df(spark, places, country="string", state="string", city="string")
    with ScratchDirectory(spark) as scratch:
        repaired_rows = repair_places(places_df, scratch).collect()
    assert len(repaired_rows) == len(places)
    expected_unchanged = {place: (*place, None, None, None) for place in valid_counts}
    assert {
        row[:3]: row[3:] for row in repaired_rows
    } == expected_unchanged | expected_repairs
