"""Build labelled datasets from customers and reviewed pairs. No feature depends on an id."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    datediff,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
)

from terrace.customers import ACTIVE, INACTIVE
from terrace.functions.text import fold
from terrace.operators.identity import normalize_accounts, email_domain, normalize_email
from terrace.operators.learning import IS_HOLDOUT, held_out
from terrace.operators.skew import skew_join
from terrace.sources.filesystem import ScratchDirectory

SIDES = ("left", "right")

_MAX_TYPO_EDIT_DISTANCE = 2
_DAYS_PER_YEAR = 365.25

# Signup dates older than this are placeholders, such as 1970-01-01.
_MAX_ACCOUNT_AGE_YEARS = 10.0


@dataclass(frozen=True)
class LabelledDataset:
    """A dataset whose rows contain an id, the label, ``is_holdout`` and the feature columns."""

    rows: DataFrame
    features: list[str]
    label: str


def is_holdout_review() -> Column:
    """Flag holdout reviews, keeping reversed and duplicate pairs in the same split."""
    return held_out(least("left_customer_id", "right_customer_id"))


def join_customer_pairs(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join each review to both its customers, added as ``left`` and ``right`` structs."""
    customer_struct = struct(
        *(name for name in customers.columns if name != "customer_id")
    )
    pairs = reviews
    for side in SIDES:
        join_key = f"{side}_customer_id"
        lookup = customers.select(
            col("customer_id").alias(join_key), customer_struct.alias(side)
        )
        pairs = skew_join(pairs, lookup, [join_key], "inner", probe=reviews)
    return pairs


def _field_agreement_sql(field: str) -> str:
    left, right = (f"{side}.{field}" for side in SIDES)
    return f"""CASE
        WHEN {left} = {right} THEN 'same'
        WHEN {left} != {right} THEN 'other'
        ELSE 'missing'
    END"""


def _name_agreement_sql(field: str) -> str:
    """Return a SQL expression that classifies how closely two names match.

    Emails are also checked, since a missing or changed name may still appear in the address.
    """
    left, right = (f"{side}.{field}" for side in SIDES)

    def is_abbreviation(short: str, full: str) -> str:
        return f"{short} = substr({full}, 1, 1) || '.' OR startswith({full}, {short} || ' ')"

    is_in_email = f"contains(left.email, {right}) OR contains(right.email, {left})"
    return f"""CASE
        WHEN {left} = {right} THEN 'same'
        WHEN {is_abbreviation(left, right)} OR {is_abbreviation(right, left)} THEN 'shortened'
        WHEN levenshtein({left}, {right}, {_MAX_TYPO_EDIT_DISTANCE}) >= 0 THEN 'typo'
        WHEN {left} != {right} THEN if({is_in_email}, 'other but in address', 'other')
        ELSE if({is_in_email}, 'missing but in address', 'missing')
    END"""


def build_match_examples(
    silver: DataFrame, reviews: DataFrame, scratch: ScratchDirectory
) -> LabelledDataset:
    """Build symmetric field-agreement features for reviewed customer pairs.

    Feature crosses let the model distinguish true matches from household members (same address,
    different first names) and from people who share only a name.
    """
    reviewed_ids = reviews.select(
        explode(array(*(f"{side}_customer_id" for side in SIDES)))
    )
    reviewed_customers = silver.join(
        reviewed_ids.toDF("customer_id").distinct(), "customer_id"
    )
    normalized = scratch.store(normalize_accounts(reviewed_customers))
    base_features = {
        name: _name_agreement_sql(name) for name in ("first_name", "last_name")
    }
    base_features |= {
        name: _field_agreement_sql(name) for name in ("email", "domain", "city")
    }
    crosses = {
        "names": concat_ws("/", "first_name", "last_name"),
        "person": concat_ws("/", "first_name", "email"),
        "person_at_home": concat_ws("/", "first_name", "city", "domain"),
    }
    examples = join_customer_pairs(reviews, normalized).select(
        "review_id",
        "same_person",
        is_holdout_review().alias(IS_HOLDOUT),
        *(expr(f"{feature} AS {name}") for name, feature in base_features.items()),
    )
    return LabelledDataset(
        examples.withColumns(crosses), [*base_features, *crosses], "same_person"
    )


def build_deactivation_examples(
    silver: DataFrame, later_extract: DataFrame, as_of: date
) -> LabelledDataset:
    """Build features for active customers, labelled true if inactive in a later clean extract."""

    def years_since(date_col: Column) -> Column:
        years = F.round(datediff(lit(as_of), date_col.cast("date")) / _DAYS_PER_YEAR, 1)
        max_years = _MAX_ACCOUNT_AGE_YEARS
        return when(years < 0, 0.0).when(years > max_years, max_years).otherwise(years)

    features = {
        "account_years": years_since(col("signup_date")),
        "quiet_years": years_since(col("updated_at")),
        "has_signup_date": col("signup_date").isNotNull(),
        "email_domain": email_domain(normalize_email(col("email"))),
        "country": fold(col("country")),
    }
    label = col("status").eqNullSafe(INACTIVE).alias("became_inactive")
    active = silver.where(col("status") == ACTIVE)
    examples = active.join(
        later_extract.select("customer_id", label), "customer_id", "left"
    ).select(
        "customer_id",
        "became_inactive",
        held_out(col("customer_id")).alias(IS_HOLDOUT),
        *(feature.alias(name) for name, feature in features.items()),
    )
    return LabelledDataset(examples, list(features), "became_inactive")
