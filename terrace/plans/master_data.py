"""Master data jobs that resolve duplicate accounts and correct misspelt place names in Silver."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit

from terrace.customers import CUSTOMERS
from terrace.operators import identity, resolution
from terrace.operators.components import (
    connected_components,
    build_star_edges,
    with_hubs,
)
from terrace.operators.gold import CUSTOMER_COUNT
from terrace.operators.places import LEVELS, repair_places
from terrace.plans.outcome import Outcome, finish
from terrace.sources.filesystem import ScratchDirectory
from terrace.sources.inputs import BatchInputs, Source, open_batch
from terrace.sources.versioned import Location, open_table

REVIEW_COLUMNS = {
    "review_id": "bigint",
    "left_customer_id": "bigint",
    "right_customer_id": "bigint",
    "same_person": "boolean",
}

_IDENTIFIER_COLUMNS = {"customer_id": "bigint", "email": "string"}


def publish_golden_records(
    spark: SparkSession,
    silver: Source,
    feeds: Sequence[Source],
    golden: Location,
    survivor_map: Location,
) -> Outcome:
    """Publish one golden record per account cluster, plus an account-to-survivor mapping.

    Accounts are linked by any email address they have ever used in ``feeds``, including
    transitively through accounts that are not in Silver.
    """
    table = open_table(spark, golden)
    with BatchInputs(spark) as inputs, ScratchDirectory(spark) as scratch:
        customers_df = inputs.rows(silver, CUSTOMERS.columns)
        identifier_dfs = (
            inputs.rows(feed, _IDENTIFIER_COLUMNS).select(*_IDENTIFIER_COLUMNS)
            for feed in feeds
        )
        emails_df = scratch.store(
            identity.get_customer_emails(reduce(DataFrame.unionByName, identifier_dfs))
        )
        components_df = identity.find_email_components(emails_df, scratch)
        golden_df = identity.select_golden_records(
            identity.assign_clusters(customers_df, components_df)
        )
        staged = table.stage(golden_df, keys=["cluster_id"])
        mapping_df = identity.survivor_map(
            customers_df.select("customer_id"), components_df, staged.rows
        )
        mapping_commit = open_table(spark, survivor_map).write(
            mapping_df, keys=CUSTOMERS.keys
        )
    commit = table.publish(staged)
    return finish(
        "publish_golden_records",
        table.read(commit.version),
        accounts=mapping_commit.row_count,
        golden_records=commit.row_count,
        **inputs.lost,
    )


def resolve_duplicates(
    spark: SparkSession, silver: Source, reviews: Source, clusters: Location
) -> Outcome:
    """Run entity resolution on Silver accounts using match rules learned from reviewed pairs.

    Each account gets a ``cluster_id``, a ``cluster_size`` and its best matching rule in
    ``matched_by``. ``is_undecided`` flags accounts that match another cluster on values too common
    to be conclusive. The rules are recorded in the commit, and the result includes the holdout
    evaluation metrics.
    """
    table = open_table(spark, clusters)
    with BatchInputs(spark) as inputs, ScratchDirectory(spark) as scratch:
        reviews_df = inputs.rows(reviews, REVIEW_COLUMNS)
        customers_df = inputs.rows(silver, CUSTOMERS.columns)
        accounts_df, account_count = scratch.store_counted(
            identity.normalize_accounts(customers_df)
        )
        match_keys_df = scratch.store(
            resolution.build_match_keys(accounts_df, account_count, scratch)
        )
        rules = resolution.learn_rules(match_keys_df, reviews_df)
        exploded_keys_df = resolution.explode_match_keys(match_keys_df, rules)
        matched_df = scratch.store(with_hubs(exploded_keys_df, "customer_id", "key"))
        rule_names = lit([rule.name for rule in rules]).cast("array<string>")
        best_rules_df = matched_df.groupBy("customer_id").agg(
            get(rule_names, F.min("rule_no")).alias("matched_by")
        )
        components_df = connected_components(
            build_star_edges(matched_df, "customer_id"), scratch
        )
        clusters_df = identity.assign_clusters(
            accounts_df.select("customer_id"), components_df
        )
        ambiguous_df = resolution.find_ambiguous_accounts(
            match_keys_df, rules, clusters_df, scratch
        )
        commit = table.write(
            clusters_df.join(best_rules_df, "customer_id", "left")
            .join(ambiguous_df, "customer_id", "left")
            .fillna({"is_undecided": False}),
            keys=CUSTOMERS.keys,
            details={
                "rules": {rule.name: [rule.confirmed, rule.refuted] for rule in rules}
            },
        )
        result_df = table.read(commit.version)
        holdout_metrics = resolution.evaluate_clusters(result_df, reviews_df)
    metrics = {
        "accounts": account_count,
        "undecided": result_df.where("is_undecided").count(),
    }
    return finish(
        "resolve_duplicates",
        result_df,
        **metrics,
        rules=len(rules),
        **holdout_metrics,
        **inputs.lost,
    )


def publish_repaired_places(
    spark: SparkSession, silver: Source, places: Location, place_counts: Location
) -> Outcome:
    """Publish each customer's original and corrected place, plus counts by corrected place."""
    table = open_table(spark, places)
    with open_batch(spark, silver, CUSTOMERS.columns) as (
        silver_df,
        cast_failures,
    ), ScratchDirectory(spark) as scratch:
        places_df = silver_df.select(*CUSTOMERS.keys, *LEVELS)
        commit = table.write(repair_places(places_df, scratch), keys=CUSTOMERS.keys)
    result_df = table.read(commit.version)
    counts_df = result_df.groupBy(*LEVELS).agg(count("*").alias(CUSTOMER_COUNT))
    counts_commit = open_table(spark, place_counts).write(counts_df)
    metrics = {"customers": commit.row_count, "places": counts_commit.row_count}
    return finish("publish_repaired_places", result_df, **metrics, **cast_failures)
