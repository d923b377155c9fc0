"""Master data queries: entity resolution, model scoring and place name repair."""

from pyspark.sql import DataFrame, SparkSession

from terrace.operators.identity import cluster_by_email
from terrace.plans import master_data, models
from terrace.queries.common import (
    AS_OF,
    CHANGES,
    EXTRACT,
    MATCH_REVIEWS,
    REFRESH,
    read_cleaned_extract,
    load,
    get_table_path,
    create_temp_warehouse,
)
from terrace.sources.filesystem import ScratchDirectory


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer ID to a cluster of IDs connected by shared email addresses."""
    extract, changes = (
        load(spark, data_dir, feed).select("customer_id", "email")
        for feed in (EXTRACT, CHANGES)
    )
    return cluster_by_email(extract.unionByName(changes), ScratchDirectory(spark))


def golden_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one golden record from Silver for each cluster of accounts linked by email."""
    warehouse = create_temp_warehouse(spark)
    feed_paths = [get_table_path(data_dir, feed) for feed in (EXTRACT, CHANGES)]
    output_paths = warehouse.path("golden"), warehouse.path("survivor_map")
    return master_data.publish_golden_records(
        spark, read_cleaned_extract(spark, data_dir), feed_paths, *output_paths
    ).rows


def fuzzy_customer_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each Silver customer to a cluster of accounts fuzzy-matched to the same person."""
    silver = read_cleaned_extract(spark, data_dir)
    reviews_path = get_table_path(data_dir, MATCH_REVIEWS)
    clusters_path = create_temp_warehouse(spark).path("persons")
    return master_data.resolve_duplicates(
        spark, silver, reviews_path, clusters_path
    ).rows


def place_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Silver customer's original and repaired country, state and city, with reasons."""
    warehouse = create_temp_warehouse(spark)
    output_paths = warehouse.path("places"), warehouse.path("place_counts")
    return master_data.publish_repaired_places(
        spark, read_cleaned_extract(spark, data_dir), *output_paths
    ).rows


def duplicate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict the match probability of each reviewed or unreviewed pair."""
    warehouse = create_temp_warehouse(spark)
    reviews_path = get_table_path(data_dir, MATCH_REVIEWS)
    output_paths = warehouse.path("models"), warehouse.path("scores")
    return models.train_match_model(
        spark, read_cleaned_extract(spark, data_dir), reviews_path, *output_paths
    ).rows


def deactivation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and score active customers' risk of deactivation by the next full extract."""
    warehouse = create_temp_warehouse(spark)
    silver = read_cleaned_extract(spark, data_dir)
    refresh_path = get_table_path(data_dir, REFRESH)
    output_paths = warehouse.path("models"), warehouse.path("scores")
    return models.train_deactivation_model(
        spark, silver, refresh_path, *output_paths, AS_OF
    ).rows
