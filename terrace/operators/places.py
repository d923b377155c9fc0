"""Repair countries, states and cities using the most common customer values, without a gazetteer.

Corrections are derived from the distinct places and their customer counts. Each level is compared
by its normalized ``key``, and each key is then mapped to its most common properly cased spelling.
Values are left unchanged when the data is ambiguous.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    left,
    lit,
    lower,
    max_by,
    struct,
    upper,
    when,
)

from terrace.functions.text import fold, normalize_whitespace
from terrace.operators.skew import fits_broadcast, broadcast_or_skew_join
from terrace.operators.spelling import DOMINANCE_RATIO, find_corrections
from terrace.sources.filesystem import ScratchDirectory

LEVELS = ("country", "state", "city")

# A missing value is imputed if at least this share of the records agrees on it.
_MAJORITY_THRESHOLD = 0.75

# Treat a city's state as a data entry error, rather than another city with the same name,
# if the city's most common state is at least this many times as frequent.
_ENTRY_ERROR_RATIO = 50

_ABBREVIATION_LENGTHS = (2, 3, 4)


def _build_vocabulary(
    places: DataFrame, level: str, context_columns: list[str]
) -> DataFrame:
    non_null_df = places.where(col(f"{level}_key").isNotNull())
    word = col(f"{level}_key").alias("word")
    return non_null_df.groupBy(*context_columns, word).agg(
        F.sum("count").alias("count")
    )


def _build_state_lookup(places: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each state key to its correction, abbreviation flag and majority country."""
    states = _build_vocabulary(places, "state", [])
    prefixes = array(*(left("word", lit(length)) for length in _ABBREVIATION_LENGTHS))
    expansions = (
        states.select(explode(prefixes).alias("short"), "word", "count")
        .where(col("short") != col("word"))
        .groupBy(col("short").alias("word"))
        .agg(
            F.max("count").alias("longer_count"),
            when(F.count("*") == 1, F.max("word")).alias("only_longer"),
        )
    )
    countries = (
        _build_vocabulary(
            places.where(col("country_key").isNotNull()), "state", ["country_key"]
        )
        .groupBy("word")
        .agg(
            when(
                F.max("count") >= _MAJORITY_THRESHOLD * F.sum("count"),
                max_by("country_key", "count"),
            ).alias("usual_country")
        )
    )
    is_abbreviated = coalesce(
        col("longer_count") >= DOMINANCE_RATIO * col("count"), lit(False)
    )
    return (
        states.join(find_corrections(states, [], scratch), "word", "left")
        .join(expansions, "word", "left")
        .join(countries, "word", "left")
        .select(
            col("word").alias("state_key"),
            when(is_abbreviated, col("only_longer"))
            .otherwise(col("meant"))
            .alias("meant"),
            when(is_abbreviated, "abbreviation")
            .otherwise(col("fault"))
            .alias("state_fault"),
            is_abbreviated.alias("is_shortened"),
            "usual_country",
        )
    )


def _repair_states(places: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Resolve each place's state and country keys, using its city as supporting evidence."""
    state = col("state_key")
    country = col("country_key")
    count = col("count")
    state_lookup, size = scratch.store_sized(_build_state_lookup(places, scratch))
    enriched_df = broadcast_or_skew_join(
        places, state_lookup, ["state_key"], size=size
    ).withColumns(
        {
            "state_key": coalesce("meant", state),
            "country_key": coalesce(country, "usual_country"),
        }
    )
    # Each window partition holds the variants of one city name in one country:
    # about one row per state.
    city_window = Window.partitionBy("country_key", "city_key")
    is_evidence = col("city_key").isNotNull() & ~col("is_shortened")
    votes = F.sum(when(is_evidence, count))
    votes_df = enriched_df.withColumns(
        {
            "votes": votes.over(
                Window.partitionBy("country_key", "city_key", "state_key")
            ),
            "all_votes": votes.over(city_window),
        }
    ).withColumn("usual", F.max(struct("votes", "state_key")).over(city_window))

    top_state = col("usual.state_key")
    top_votes = col("usual.votes")
    is_country_mismatch = country != col("usual_country")
    is_entry_error = top_votes >= when(is_country_mismatch, 2).otherwise(
        _ENTRY_ERROR_RATIO
    ) * col("votes")
    use_top_state = (
        (state.isNull() & (top_votes >= _MAJORITY_THRESHOLD * col("all_votes")))
        | (col("is_shortened") & top_state.startswith(col("written.state_key")))
        | is_entry_error
    )
    return votes_df.select(
        "place",
        "written",
        "count",
        "country_key",
        when(use_top_state, top_state).otherwise(state).alias("state_key"),
        "city_key",
        when(is_entry_error, "wrong_state")
        .otherwise(col("state_fault"))
        .alias("state_fault"),
    )


def _repair_cities(places: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Correct city keys within each state, where similar names are rarely distinct cities."""
    with_region = places.withColumn("region", struct("country_key", "state_key"))
    corrections = find_corrections(
        _build_vocabulary(with_region, "city", ["region"]), ["region"], scratch
    )
    return (
        with_region.join(
            corrections.withColumnRenamed("word", "city_key"),
            ["region", "city_key"],
            "left",
        )
        .withColumns(
            {"city_key": coalesce("meant", "city_key"), "city_fault": col("fault")}
        )
        .drop("region", "meant", "fault")
    )


def _get_canonical_spellings(places: DataFrame) -> DataFrame:
    """Return the canonical spelling per level and key, ranked by mixed case, then frequency."""
    names = array(
        *(
            struct(
                lit(level).alias("level"),
                col(f"{level}_key").alias("key"),
                normalize_whitespace(col("place")[level]).alias("text"),
            )
            for level in LEVELS
        )
    )
    text = col("text")
    variants = places.select(inline(names), "count").where(col("key").isNotNull())
    sort_key = struct(
        ((text != upper(text)) & (text != lower(text))).alias("is_mixed_case"),
        "count",
        (-F.length(text)).alias("is_composed"),
        text,
    )
    best_variants = (
        variants.groupBy("level", "key", "text")
        .agg(F.sum("count").alias("count"))
        .groupBy("level", "key")
        .agg(F.max(sort_key).alias("best"))
    )
    proper_case_sql = "if(best.is_mixed_case, best.text, initcap(best.text)) AS proper"
    return best_variants.selectExpr("level", "key", proper_case_sql)


def _repair_type_sql(level: str, fault: str) -> str:
    return f"""CASE
        WHEN place.{level} <=> {level} THEN NULL
        WHEN {level} IS NULL THEN 'blank'
        WHEN written.{level}_key IS NULL THEN 'filled'
        WHEN written.{level}_key = {level}_key THEN 'spelling'
        ELSE {fault}
    END AS {level}_repair"""


def repair_places(df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Repair the ``country``, ``state`` and ``city`` columns. Scans ``df`` twice.

    For each level, ``raw_<level>`` holds the original value and ``<level>_repair`` holds the
    repair type: 'spelling' (case, spacing or accents), 'typo', 'pasted_text', 'abbreviation',
    'wrong_state', 'filled' (imputed), 'blank' (set to null), or null if unchanged.
    """
    with_place = df.withColumn("place", struct(*LEVELS))
    keys = {f"{level}_key": fold(col("place")[level]) for level in LEVELS}
    place_counts = with_place.groupBy("place").count().withColumns(keys)
    places = scratch.store(place_counts.withColumn("written", struct(*keys)))
    spellings, size = scratch.store_sized(_get_canonical_spellings(places))
    repaired_df = _repair_cities(
        scratch.store(_repair_states(places, scratch)), scratch
    )
    for level in LEVELS:
        if not fits_broadcast(scratch.spark, size):
            repaired_df = scratch.store(repaired_df)
        name_lookup = spellings.where(f"level = '{level}'")
        name_lookup = name_lookup.selectExpr(
            f"key AS {level}_key", f"proper AS {level}"
        )
        repaired_df = broadcast_or_skew_join(
            repaired_df, name_lookup, [f"{level}_key"], size=size
        )
    repair_type_exprs = map(
        _repair_type_sql, LEVELS, ("NULL", "state_fault", "city_fault")
    )
    repairs, size = scratch.store_sized(
        repaired_df.selectExpr("place", *LEVELS, *repair_type_exprs)
    )
    raw_df = with_place.withColumnsRenamed({level: f"raw_{level}" for level in LEVELS})
    return broadcast_or_skew_join(raw_df, repairs, ["place"], size=size).drop("place")
