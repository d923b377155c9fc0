"""Benchmark contamination detection, using spaced seeds to tolerate word substitutions.

A document overlaps a benchmark item if they share a window of 13 consecutive words (see ``words``)
with at most two substitutions. Items of 8 to 12 words must match exactly and in full. Shorter,
null and empty items are not evidence of leakage and never match.

A seed is a hash of the words selected by a mask. Document seeds are joined to benchmark seeds, and
each hit is verified by comparing the surrounding words. A bounded-size Bloom filter drops most
seeds before the join, so texts are not shuffled and the benchmark can be of any size.

A hot seed shared by many items, such as one from a common instruction, would produce a cross
product of those items and the documents containing it. Passages around hot seeds are instead joined
on finer masks, which skip only as many words as may be substituted. Both paths give the same result.
"""

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from terrace import settings
from terrace.llm.documents import filter_kept_documents, locator
from terrace.llm.ragged import RaggedArray, concat_ranges
from terrace.llm.tasks import apply_text_udf
from terrace.llm.words import hash_skipgrams, hash_words
from terrace.operators.skew import find_hot_keys, fits_broadcast, broadcast_or_skew_join
from terrace.sources.filesystem import ScratchDirectory

WINDOW = 13
MAX_SUBSTITUTIONS = 2
MIN_ITEM_WORDS = 8

# For any substitution positions, at least one mask fits in the window and avoids all of them.
SEED_MASKS = ("##-####", "##--#-###")

# A window containing a seed starts at most this many words before it.
_LEFT_CONTEXT_WORDS = WINDOW - min(map(len, SEED_MASKS))

_SEEDS_TYPE = "array<struct<seed:bigint, position:int, length:int, around:array<int>>>"
_OVERLAP_EXPRS = (
    "row_no",
    "item_id",
    f"bigint(position - {_LEFT_CONTEXT_WORDS} + start) AS first_word",
    f"bigint(position - {_LEFT_CONTEXT_WORDS} + start + width - 1) AS last_word",
)
_MAX_FILTER_CELLS = 1 << 22
_BIT_SHIFTS = (40, 46, 52, 58)

_SeedFilter = Callable[[np.ndarray], np.ndarray]


def _extract_seeds(spark: SparkSession, sieve: _SeedFilter) -> Column:
    """Extract each text's seeds, keeping only those at the indices returned by ``sieve``.

    Each seed includes its word ``position``, the text's ``length``, and its context words
    (``around``), zero-padded past either end of the text.
    """

    def extract(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        padded_words, starts = words.spaced(WINDOW)
        hits_by_mask = []
        for salt, mask in enumerate(SEED_MASKS):
            mask_offsets = [offset for offset, char in enumerate(mask) if char == "#"]
            valid_starts = concat_ranges(
                starts, np.maximum(words.lengths - len(mask) + 1, 0)
            )
            seeds = hash_skipgrams(padded_words, mask_offsets, salt).view(np.int64)[
                valid_starts
            ]
            hit_indices = sieve(seeds)
            hits_by_mask.append(
                np.stack((valid_starts[hit_indices], seeds[hit_indices]))
            )
        hits = np.hstack(hits_by_mask)
        positions, seeds = hits[:, np.argsort(hits[0])]
        by_text = RaggedArray(
            positions, np.searchsorted(positions, np.append(starts, len(padded_words)))
        )
        context = padded_words.view(np.int32)[
            positions[:, None] + np.arange(-_LEFT_CONTEXT_WORDS, WINDOW)
        ]
        fields = {
            "seed": seeds,
            "position": (positions - starts[by_text.owners]).astype(np.int32),
            "length": words.lengths[by_text.owners].astype(np.int32),
            "around": RaggedArray.of_rows(context).as_lists(),
        }
        return RaggedArray(
            pa.record_batch(fields).to_struct_array(), by_text.offsets
        ).as_lists()

    return apply_text_udf(spark, extract, _SEEDS_TYPE)


def _build_bloom_filter(seeds: DataFrame) -> _SeedFilter:
    """Build a Bloom filter of at most 32 MiB over ``seeds`` and return its lookup function."""
    num_cells = min(1 << (4 * seeds.count()).bit_length(), _MAX_FILTER_CELLS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_cells = (
        seeds.groupBy(expr(f"seed & {num_cells - 1}"))
        .agg(bit_or(expr(bitmask_sql)))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()

    def probe_filter(query_seeds: np.ndarray) -> np.ndarray:
        cell_bits = cells[query_seeds & (num_cells - 1)]
        indices = np.flatnonzero(cell_bits)
        for shift in _BIT_SHIFTS:
            indices = indices[
                (cell_bits[indices] >> ((query_seeds[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices

    return probe_filter


def _join_seeds(hits: DataFrame, benchmark_seeds: DataFrame, size: int) -> DataFrame:
    """Join on seed, broadcasting the benchmark if it fits and salting hot seeds otherwise."""
    if fits_broadcast(hits.sparkSession, size):
        return hits.join(broadcast(benchmark_seeds), "seed")
    hot_keys = find_hot_keys(hits, ["seed"])
    num_partitions = settings.SHUFFLE_PARTITIONS.of(hits.sparkSession)
    num_salts = (
        when(hot_keys.is_hot, num_partitions).otherwise(1) if hot_keys else lit(1)
    )
    return hits.withColumn("salt", pmod(F.hash("row_no", "position"), num_salts)).join(
        benchmark_seeds.withColumn("salt", explode(sequence(lit(0), num_salts - 1))),
        ["seed", "salt"],
    )


def _verified(joined: DataFrame) -> DataFrame:
    """Return the overlaps confirmed by comparing each hit's context with the benchmark's."""
    with_mismatches = joined.withColumns(
        {
            "allowed": expr(f"if(width < {WINDOW}, 0, {MAX_SUBSTITUTIONS})"),
            "faults": expr(
                f"zip_with(around, expected, (a, b) -> if(a = 0 OR b = 0, {WINDOW}, int(a != b)))"
            ),
        }
    )
    match_starts_sql = f"""filter(sequence(0, {_LEFT_CONTEXT_WORDS}), at ->
        aggregate(slice(faults, at + 1, width), 0, (total, fault) -> total + fault) <= allowed)"""
    return with_mismatches.withColumn(
        "start", explode(expr(match_starts_sql))
    ).selectExpr(*_OVERLAP_EXPRS)


def _extract_passages(seeds: DataFrame, context_col: str) -> DataFrame:
    """Explode each seed's context into every full ``width``-word ``passage`` and its ``start``."""
    with_starts = seeds.withColumn(
        "start", explode(sequence(lit(0), lit(_LEFT_CONTEXT_WORDS)))
    )
    passages = with_starts.withColumn(
        "passage", F.slice(context_col, col("start") + 1, col("width"))
    )
    return passages.where("NOT array_contains(passage, 0)")


def _with_fine_seeds(passages: DataFrame) -> DataFrame:
    """Emit one row per passage and ``fine_seed``. Passages match if and only if they share one.

    A fine seed is the XOR of the (position, word) hashes, excluding the ignored positions.
    """
    skip_combinations = lit(
        [
            list(positions)
            for positions in combinations(range(WINDOW), MAX_SUBSTITUTIONS)
        ]
    )
    ignored_xor_sql = " ^ ".join(
        f"terms[ignored[{i}]]" for i in range(MAX_SUBSTITUTIONS)
    )
    return (
        passages.selectExpr(
            "*", "transform(passage, (word, at) -> xxhash64(at, word)) AS terms"
        )
        .selectExpr(
            "*", "aggregate(terms, xxhash64(size(terms)), (a, b) -> a ^ b) AS whole"
        )
        .withColumn(
            "ignored",
            explode_outer(when(F.size("passage") == WINDOW, skip_combinations)),
        )
        .selectExpr(
            *passages.columns, f"whole ^ coalesce({ignored_xor_sql}, 0) AS fine_seed"
        )
    )


def _match_by_fine_seeds(
    hits: DataFrame, benchmark_seeds: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Find overlaps by joining on fine seeds, at a cost linear in hits plus benchmark size."""
    min_item_id = F.min("item_id").alias("item_id")
    widths = [row.width for row in benchmark_seeds.select("width").distinct().collect()]
    benchmark_passages = (
        _extract_passages(benchmark_seeds, "expected")
        .groupBy("passage")
        .agg(min_item_id)
    )
    benchmark_fine_seeds, size = scratch.store_sized(
        _with_fine_seeds(benchmark_passages).groupBy("fine_seed").agg(min_item_id)
    )
    doc_passages = _extract_passages(
        hits.withColumn("width", explode(lit(widths))), "around"
    )
    doc_passages = doc_passages.withColumn("wording", xxhash64("passage"))
    doc_fine_seeds = _with_fine_seeds(
        doc_passages.select("wording", "passage").distinct()
    ).drop("passage")
    matched = broadcast_or_skew_join(
        doc_fine_seeds, benchmark_fine_seeds, ["fine_seed"], "inner", size=size
    )
    leaked, size = scratch.store_sized(matched.groupBy("wording").agg(min_item_id))
    return broadcast_or_skew_join(
        doc_passages, leaked, ["wording"], "inner", size=size
    ).selectExpr(*_OVERLAP_EXPRS)


def _find_overlaps(
    hits: DataFrame,
    benchmark_seeds: DataFrame,
    size: int,
    max_comparisons: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return all overlaps, possibly with duplicates. ``size`` is the size of ``benchmark_seeds``."""
    hot_seeds, hot_seeds_size = scratch.store_sized(
        benchmark_seeds.groupBy("seed").count().where(col("count") > max_comparisons)
    )
    if not hot_seeds_size:
        return _verified(_join_seeds(hits, benchmark_seeds, size))

    def join_hot_seeds(seeds: DataFrame, how: str) -> DataFrame:
        return broadcast_or_skew_join(
            seeds, hot_seeds, ["seed"], how, size=hot_seeds_size
        )

    rare_overlaps = _verified(
        _join_seeds(
            join_hot_seeds(hits, "anti"), join_hot_seeds(benchmark_seeds, "anti"), size
        )
    )
    return rare_overlaps.union(
        _match_by_fine_seeds(
            join_hot_seeds(hits, "semi"),
            join_hot_seeds(benchmark_seeds, "semi"),
            scratch,
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, max_comparisons: int = 32
) -> DataFrame:
    """Flag each document as ``contaminated`` if it overlaps the benchmark (``item_id``, ``text``).

    ``item_ids`` contains the smallest matching item id for each overlapping passage.
    ``first_word`` and ``last_word`` span all overlaps, and are null if there are none.

    Args:
        max_comparisons: Seeds with more distinct benchmark contexts than this are treated as hot
            and matched with the finer masks. Does not affect results.
    """
    spark = docs.sparkSession
    scratch = ScratchDirectory(docs.sparkSession)
    all_seeds = _extract_seeds(spark, lambda seeds: np.arange(len(seeds)))
    benchmark_seeds, size = scratch.store_sized(
        benchmark.select(col("item_id").cast("bigint"), all_seeds.alias("seeds"))
        .select("item_id", inline("seeds"))
        .where(col("length") >= MIN_ITEM_WORDS)
        .groupBy(
            "seed",
            col("around").alias("expected"),
            least("length", lit(WINDOW)).alias("width"),
        )
        .agg(F.min("item_id").alias("item_id"))
    )
    candidate_seeds = _extract_seeds(spark, _build_bloom_filter(benchmark_seeds)).alias(
        "seeds"
    )
    doc_seeds = scratch.store(
        docs.select(locator(), candidate_seeds).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    hits = doc_seeds.select("row_no", inline("seeds"))
    overlaps = (
        _find_overlaps(hits, benchmark_seeds, size, max_comparisons, scratch)
        .groupBy("row_no", "first_word", "last_word")
        .agg(F.min("item_id").alias("item_id"))
        .groupBy("row_no")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
    )
    return doc_seeds.join(overlaps, "row_no", "left").select(
        "locator.doc_id",
        isnotnull("first_word").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "first_word",
        "last_word",
        "locator",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    keep_flags = find_contamination(docs, benchmark).withColumn(
        "kept", ~col("contaminated")
    )
    return filter_kept_documents(docs, keep_flags, once=False)
