"""Identity resolution: cluster accounts by shared email address and select golden records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract_all,
    struct,
    substring_index,
    trim,
    when,
)

from terrace.customers import CUSTOMERS, PLACEHOLDER_EMAIL
from terrace.functions.text import fold
from terrace.operators.components import (
    connected_components,
    build_star_edges,
    with_hubs,
)
from terrace.operators.skew import skew_join
from terrace.sources.filesystem import ScratchDirectory


def normalize_email(email: Column) -> Column:
    """Trim spaces and lowercase an email. Return null if it has no '@' or is the placeholder."""
    normalized = lower(trim(email))
    return when(email.contains("@"), nullif(normalized, lit(PLACEHOLDER_EMAIL)))


def email_domain(email: Column) -> Column:
    return substring_index(email, "@", -1)


def extract_local_part_words(email: Column) -> Column:
    """Extract runs of three or more letters before the '@', which are often the owner's names."""
    return regexp_extract_all(substring_index(email, "@", 1), lit(r"(\p{L}{3,})"))


def normalize_accounts(customers: DataFrame) -> DataFrame:
    """Return each account's signup date and normalized names, location, email and ``domain``."""
    text_columns = "first_name", "last_name", "city", "state", "email"
    normalized_columns = {name: fold(col(name)) for name in text_columns}
    return (
        customers.select("customer_id", "signup_date", *normalized_columns)
        .withColumns(normalized_columns)
        .withColumn("email", normalize_email(col("email")))
        .withColumn("domain", email_domain(col("email")))
    )


def assign_clusters(accounts: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``cluster_id`` and ``cluster_size``. Unlinked accounts form singleton clusters."""
    linked = components.withColumnRenamed("node", "customer_id")
    return accounts.join(linked, "customer_id", "left").select(
        *accounts.columns,
        coalesce("component", "customer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def get_customer_emails(df: DataFrame) -> DataFrame:
    """Return distinct pairs of ``customer_id`` and normalized email ``address``.

    The address is null for missing, invalid or placeholder emails.
    """
    keyed = df.where(col("customer_id").isNotNull())
    return keyed.select(
        "customer_id", normalize_email(col("email")).alias("address")
    ).distinct()


def find_email_components(emails: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Find connected components of accounts linked by shared email addresses.

    ``emails`` should be materialized by the caller.
    """
    email_links = with_hubs(
        emails.where("address IS NOT NULL"), "customer_id", "address"
    )
    return connected_components(build_star_edges(email_links, "customer_id"), scratch)


def cluster_by_email(df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Assign each customer in ``df`` to a cluster, identified by its smallest customer id."""
    emails = scratch.store(get_customer_emails(df))
    return assign_clusters(
        emails.select("customer_id").distinct(), find_email_components(emails, scratch)
    )


def select_golden_records(clustered: DataFrame) -> DataFrame:
    """Select the most recently updated account per cluster, breaking ties by smallest id."""
    sort_key = struct("updated_at", bitwise_not("customer_id"))
    per_cluster = clustered.groupBy("cluster_id").agg(
        max_by(struct(*CUSTOMERS.columns), sort_key).alias("survivor"),
        count("*").alias("account_count"),
        F.min("signup_date").alias("first_signup_date"),
    )
    return per_cluster.select(
        "cluster_id", "survivor.*", "account_count", "first_signup_date"
    )


def survivor_map(
    accounts: DataFrame, components: DataFrame, golden_records: DataFrame
) -> DataFrame:
    """Map each account to its ``survivor_id``. Only linked accounts need a golden record lookup."""
    survivors = golden_records.where(col("account_count") > 1).select(
        col("cluster_id").alias("component"), col("customer_id").alias("survivor_id")
    )
    id_mapping = skew_join(components, survivors, ["component"], "inner").select(
        col("node").alias("customer_id"), "survivor_id"
    )
    return accounts.join(id_mapping, "customer_id", "left").select(
        "customer_id", coalesce("survivor_id", "customer_id").alias("survivor_id")
    )
