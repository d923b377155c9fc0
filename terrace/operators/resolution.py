"""Entity resolution without pairwise comparison, tolerant of typos, moves and email changes.

A match rule lists fields, such as first name and email. Each account gets a match key per rule,
and accounts that share a key are linked, so the cost is linear regardless of group size.
Fields use their canonical spelling. Names may also be extracted from the email address, which
often preserves a missing or former name. Two safeguards limit false matches:

* Value frequencies determine which keys are used. A common name in a large city matches by
  chance, so its key is refined with the state, email local part or signup date until it is
  rare. Accounts that share a frequent key but remain unlinked are marked as undecided.
* Reviewed pairs determine which rules are used. They reveal false matches that chance does not
  explain, such as household members sharing an email address.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    posexplode,
    substring_index,
)

from terrace.operators.examples import is_holdout_review, join_customer_pairs
from terrace.operators.identity import extract_local_part_words
from terrace.operators.skew import fits_broadcast, skew_join, broadcast_or_skew_join
from terrace.operators.spelling import find_canonical_spellings
from terrace.sources.filesystem import ScratchDirectory

_SPELL_CHECKED_FIELDS = ("first_name", "last_name", "city", "domain")

# Name variants. The email local parts ada.quill, quill_a and aquill all yield 'quill'. The first
# name comes from the email only if missing or an initial, since households share addresses.
_FIELD_VARIANTS = {
    "first_name": [
        "if(first_name NOT LIKE '_.', substring_index(first_name, ' ', 1), get(mailbox, 0))"
    ],
    "last_name": ["try_element_at(mailbox, -1)", "substr(get(mailbox, 0), 2)"],
}

CANDIDATE_RULES = {
    "email_and_first_name": ("email", "first_name"),
    "email_and_last_name": ("email", "last_name"),
    "email_alone": ("email",),
    "name_city_and_domain": ("first_name", "last_name", "city", "domain"),
    "name_and_city": ("first_name", "last_name", "city"),
    "name_and_domain": ("first_name", "last_name", "domain"),
    "name_alone": ("first_name", "last_name"),
}

# A rule's refined keys are evaluated as a separate rule.
_REFINED_SUFFIX = "_refined"
_RULE_NAMES = [*CANDIDATE_RULES, *(rule + _REFINED_SUFFIX for rule in CANDIDATE_RULES)]

# Minimum precision of a rule on the reviewed pairs not already linked by a better rule.
_MIN_PRECISION = 0.6

# A key is used only if its expected number of chance matches is at most this value.
_MAX_CHANCE_MATCHES = 0.02

# Fields used to refine a frequent key, each mapped to the fields it is strongly correlated with.
_REFINEMENT_FIELDS = {
    "state": ("city",),
    "mailbox_name": ("first_name", "last_name", "email"),
    "signup_date": (),
}


@dataclass(frozen=True)
class MatchRule:
    """A candidate rule, with label counts for the reviewed pairs that it was the first to link."""

    name: str
    confirmed: int
    refuted: int

    @property
    def precision(self) -> float:
        """Precision, Laplace-smoothed towards 0.5 so that a rule without evidence is rejected."""
        return (self.confirmed + 1) / (self.confirmed + self.refuted + 2)


def _with_value_frequencies(
    accounts: DataFrame, population: int, scratch: ScratchDirectory
) -> DataFrame:
    """Add the relative frequency of each account's email and refinement field values.

    Frequencies exclude the two accounts being compared. Emails are counted by distinct last name
    rather than by account, so a shop's address is weak evidence and a private one is conclusive.
    """
    count_exprs = dict.fromkeys(_REFINEMENT_FIELDS, count("*")) | {
        "email": count_distinct("last_name")
    }
    for field, count_expr in count_exprs.items():
        value_counts = (
            accounts.where(isnotnull(field))
            .groupBy(field)
            .agg(count_expr.alias("_count"))
        )
        frequent_values, size = scratch.store_sized(value_counts.where("_count > 2"))
        accounts = broadcast_or_skew_join(
            accounts, frequent_values, [field], size=size
        ).selectExpr(
            "* EXCEPT (_count)",
            f"coalesce(_count - 2, 0) / {population} AS {field}_share",
        )
        if not fits_broadcast(scratch.spark, size):
            accounts = scratch.store(accounts)
    return accounts


def _key(rule: str, extra_fields: Sequence[str] = ()) -> str:
    concat_sql = r" || '\n' || ".join(
        f"string({name})" for name in (*CANDIDATE_RULES[rule], *extra_fields)
    )
    return f"md5('{' '.join((rule, *extra_fields))} ' || {concat_sql})"


def _is_rare_sql(rule: str, extra_fields: Sequence[str], population: int) -> str:
    """Build a SQL predicate for whether a key is rare enough to match on.

    Fields are assumed independent, except that only the rarest of correlated fields counts.
    """
    shares = {name: f"{name}_share" for name in CANDIDATE_RULES[rule]}
    for field in extra_fields:
        correlated_shares = [
            shares.pop(name) for name in _REFINEMENT_FIELDS[field] if name in shares
        ]
        shares[field] = f"least({field}_share, {' * '.join(correlated_shares) or 1})"
    return f"{population} * {' * '.join(shares.values())} <= {_MAX_CHANCE_MATCHES}"


def _refined_keys_sql(rule: str, population: int) -> str:
    """Build SQL extending a frequent key with each minimal set of fields that makes it rare."""
    keys = []
    for size in range(1, len(_REFINEMENT_FIELDS) + 1):
        for extra_fields in combinations(_REFINEMENT_FIELDS, size):
            subsets = combinations(extra_fields, size - 1)
            subset_conditions = [
                f"NOT {_is_rare_sql(rule, subset, population)}" for subset in subsets
            ]
            is_minimal = " AND ".join(
                [_is_rare_sql(rule, extra_fields, population), *subset_conditions]
            )
            keys.append(f"if({is_minimal}, {_key(rule, extra_fields)}, NULL)")
    return f"array_compact(array({', '.join(keys)}))"


def build_match_keys(
    accounts: DataFrame, population: int, scratch: ScratchDirectory
) -> DataFrame:
    """Build an array of usable keys per rule from materialized ``normalize_accounts`` output.

    ``<rule>_common`` holds the rule's base key when it needed refinement. Each account has one
    row per combination of name variants: usually one, and at most six.
    """
    words = accounts.unpivot([], list(_SPELL_CHECKED_FIELDS), "clue", "word").where(
        "word IS NOT NULL"
    )
    vocabulary = words.groupBy("clue", "word").count()
    spellings, size = scratch.store_sized(
        find_canonical_spellings(vocabulary, ["clue"], scratch)
    )

    features = accounts.withColumn("mailbox", extract_local_part_words(col("email")))
    features = features.withColumn("mailbox_name", substring_index("email", "@", 1))
    features = _with_value_frequencies(features, population, scratch)
    for field in _SPELL_CHECKED_FIELDS:
        if not fits_broadcast(scratch.spark, size):
            features = scratch.store(features)
        variants_sql = f"array_distinct(array({', '.join([field, *_FIELD_VARIANTS.get(field, [])])}))"
        spelling_lookup = spellings.where(f"clue = '{field}'").selectExpr(
            "word", f"usual AS {field}", f"usual_count / {population} AS {field}_share"
        )
        exploded_df = features.selectExpr(
            f"* EXCEPT ({field})", f"posexplode({variants_sql}) AS (reading, word)"
        )
        joined_df = broadcast_or_skew_join(
            exploded_df, spelling_lookup, ["word"], size=size
        )
        features = joined_df.where(f"reading = 0 OR {field} IS NOT NULL").drop(
            "reading", "word"
        )

    def build_key_exprs(rule: str) -> list[str]:
        is_rare = _is_rare_sql(rule, (), population)
        return [
            f"array_compact(array(if({is_rare}, {_key(rule)}, NULL))) AS {rule}",
            f"if({is_rare}, NULL, {_key(rule)}) AS {rule}_common",
            f"{_refined_keys_sql(rule, population)} AS {rule}{_REFINED_SUFFIX}",
        ]

    return features.selectExpr(
        "customer_id", *(c for rule in CANDIDATE_RULES for c in build_key_exprs(rule))
    )


def learn_rules(match_keys: DataFrame, reviews: DataFrame) -> list[MatchRule]:
    """Select the candidate rules supported by the non-holdout reviews, best first.

    Rules are selected greedily, each scored only on pairs not linked by earlier rules. Spark
    counts pairs per combination of matching rules, so fourteen rules yield at most 16,384 rows.
    """
    training_reviews = reviews.where(isnotnull("same_person") & ~is_holdout_review())
    match_flags = (
        expr(f"any(arrays_overlap(left.{r}, right.{r})) AS {r}") for r in _RULE_NAMES
    )
    patterns = (
        join_customer_pairs(training_reviews, match_keys)
        .groupBy("review_id", "same_person")
        .agg(*match_flags)
        .groupBy(*_RULE_NAMES)
        .agg(
            expr("count_if(same_person) AS yes"),
            expr("count_if(NOT same_person) AS no"),
        )
        .collect()
    )

    def score_rule(rule: str) -> MatchRule:
        matches = [pattern for pattern in patterns if pattern[rule]]
        return MatchRule(rule, sum(p.yes for p in matches), sum(p.no for p in matches))

    rules = []
    while True:
        best_rule = max(map(score_rule, _RULE_NAMES), key=lambda rule: rule.precision)
        if best_rule.precision < _MIN_PRECISION:
            return rules
        rules.append(best_rule)
        patterns = [pattern for pattern in patterns if not pattern[best_rule.name]]


def explode_match_keys(match_keys: DataFrame, rules: Sequence[MatchRule]) -> DataFrame:
    """Return one row per account and match ``key`` for ``rules``, with the rule's ``rule_no``."""
    keys_by_rule = array(*(rule.name for rule in rules)).cast("array<array<string>>")
    exploded_df = match_keys.select(
        "customer_id", posexplode(keys_by_rule).alias("rule_no", "keys")
    )
    return exploded_df.select("customer_id", "rule_no", explode("keys").alias("key"))


def find_ambiguous_accounts(
    match_keys: DataFrame,
    rules: Sequence[MatchRule],
    clusters: DataFrame,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Find accounts that share a frequent key with another cluster under any of ``rules``."""
    key_columns = sorted(
        {f"{rule.name.removesuffix(_REFINED_SUFFIX)}_common" for rule in rules}
    )
    frequent_keys = array(*key_columns).cast("array<string>")
    account_keys = match_keys.select(
        "customer_id", explode(array_compact(frequent_keys)).alias("key")
    )
    clustered_df = scratch.store(account_keys.join(clusters, "customer_id"))
    key_flags = clustered_df.groupBy("key").agg(
        expr("min(cluster_id) != max(cluster_id) AS is_undecided")
    )
    ambiguous_df = skew_join(
        clustered_df, key_flags.where("is_undecided"), ["key"], "inner"
    )
    return ambiguous_df.select("customer_id", "is_undecided").distinct()


def evaluate_clusters(
    clusters: DataFrame, reviews: DataFrame
) -> dict[str, float | None]:
    """Evaluate clusters on holdout reviews, returning ``pairs``, ``precision`` and ``recall``."""
    holdout_reviews = reviews.where(isnotnull("same_person") & is_holdout_review())
    pairs = join_customer_pairs(
        holdout_reviews, clusters.select("customer_id", "cluster_id")
    )
    metrics = pairs.withColumn(
        "joined", expr("left.cluster_id = right.cluster_id")
    ).selectExpr(
        "count(*) AS pairs",
        "try_divide(count_if(joined AND same_person), count_if(joined)) AS precision",
        "try_divide(count_if(joined AND same_person), count_if(same_person)) AS recall",
    )
    return metrics.first().asDict()
