"""Exact deduplication by digest lookup in a perfect hash index of previously seen documents.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
blank texts are all equal. The canonical row of a group has the most code points, with ties broken
by smallest id, nulls last. All rows with the canonical id and text are marked as kept, and
``drop_exact_duplicates`` retains one of them.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from terrace import settings
from terrace.llm.documents import filter_kept_documents, locator, text_or_empty
from terrace.llm.perfect_hash import NO_SLOT, PerfectHash
from terrace.llm.ragged import RaggedArray
from terrace.llm.tasks import configure_executors
from terrace.operators.skew import skew_join, broadcast_or_skew_join
from terrace.sources.filesystem import ScratchDirectory

_WHITE_SPACE = " \t\n\v\f\r"
_DIGESTS_PER_SHARD = 16_384
_MAX_LOOKUPS_PER_GROUP = 131_072

# The row with the smallest rank key is the canonical row of its duplicate group.
_RANK_KEY_TYPE = "struct<shortness:int, locator:struct<no_id:boolean, doc_id:bigint, text_hash:bigint>>"
_SLOT_TYPE = f"struct<digest:binary, winner:{_RANK_KEY_TYPE}, size:bigint>"
_SHARD_SCHEMA = f"shard int, shard_count int, level_sizes array<int>, bits binary, slots array<{_SLOT_TYPE}>"


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Reduce each document to its text ``digest`` and its rank key (``claim``)."""
    normalized_text = text_or_empty()
    for character in _WHITE_SPACE:
        normalized_text = replace(normalized_text, lit(character))
    rank_key = struct((-length(text_or_empty())).alias("shortness"), locator())
    return docs.select(
        unhex(sha2(normalized_text, 256)).alias("digest"), rank_key.alias("claim")
    )


def _group_by_digest(claims: DataFrame) -> DataFrame:
    return claims.groupBy("digest").agg(
        F.min("claim").alias("winner"), count("*").alias("size")
    )


def _shard_id(shard_count: int) -> Column:
    return pmod(xxhash64("digest"), lit(shard_count)).cast("int")


def _keys(digests: pa.Array) -> np.ndarray:
    return RaggedArray.of_binaries(digests, "<u8").values.reshape(-1, 4)


def _build_shard(groups: pa.Table) -> pa.Table:
    entries = (
        groups.select(["digest", "winner", "size"]).to_struct_array().combine_chunks()
    )
    keys = _keys(entries.field("digest"))
    perfect_hash = PerfectHash.build(keys)
    slots = entries.take(np.argsort(perfect_hash.slots(keys)))
    return pa.table(
        {
            "shard": groups["shard"][:1],
            "shard_count": groups["shard_count"][:1],
            "level_sizes": pa.array([perfect_hash.level_sizes], pa.list_(pa.int32())),
            "bits": [perfect_hash.bits],
            "slots": pa.ListArray.from_arrays([0, len(slots)], slots),
        }
    )


def _look_up_in_shard(claims: pa.Table, shard: pa.Table) -> pa.Table:
    digests = claims["digest"].combine_chunks()
    slots = shard["slots"].combine_chunks().flatten()
    slot_indices = np.full(len(claims), NO_SLOT)
    if len(shard):
        perfect_hash = PerfectHash(
            shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
        )
        slot_indices = perfect_hash.slots(_keys(digests))
    stored_digests = slots.field("digest").take(
        pa.array(slot_indices, mask=slot_indices == NO_SLOT)
    )
    is_member = (
        pc.equal(stored_digests, digests)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    matched_slots = slots.take(pa.array(slot_indices, mask=~is_member))
    return claims.select(["digest", "claim", "is_new"]).append_column(
        "slot", matched_slots
    )


@dataclass(frozen=True)
class DigestIndex:
    """Index of distinct historical texts, stored as Parquet with one row per bounded-size shard.

    A shard consists of a minimal perfect hash function and its slots. Each slot stores a text's
    full SHA-256 digest, the locator of its canonical row, and the number of rows with that text.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(location)
        first_shard = shards.select("shard_count").first()
        return cls(shards, first_shard.shard_count if first_shard else 1)

    @classmethod
    def build(
        cls, docs: DataFrame, location: str, previous_index: Self | None = None
    ) -> Self:
        """Build an index of ``docs`` at a new location, merging in ``previous_index`` if given."""
        groups = _group_by_digest(_compute_digests(docs))
        if previous_index:
            groups = groups.union(
                previous_index.shards.select(inline("slots"))
            ).groupBy("digest")
            groups = groups.agg(
                F.min("winner").alias("winner"), F.sum("size").alias("size")
            )
        return cls._of_groups(groups, location)

    @classmethod
    def _of_groups(cls, groups: DataFrame, location: str) -> Self:
        spark = groups.sparkSession
        configure_executors(spark)
        with ScratchDirectory(spark) as scratch:
            groups, group_count = scratch.store_counted(groups)
            shard_count = max(
                group_count // _DIGESTS_PER_SHARD + 1,
                settings.SHUFFLE_PARTITIONS.of(spark),
            )
            sharded = groups.withColumns(
                {"shard": _shard_id(shard_count), "shard_count": lit(shard_count)}
            )
            sharded.groupBy("shard").applyInArrow(
                _build_shard, _SHARD_SCHEMA
            ).write.parquet(location)
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(location), shard_count)

    def _look_up(self, claims: DataFrame, row_count: int) -> DataFrame:
        """Add the ``slot`` that exactly matches each row's digest, or null if there is none.

        ``claims`` must be materialized and have ``row_count`` rows. Lookups on a hot shard, such
        as one holding a heavily duplicated text, are salted into buckets (``lane``), and the shard
        is replicated to each bucket.
        """
        configure_executors(claims.sparkSession)
        bucket_size = min(2 * row_count // self.shard_count + 1, _MAX_LOOKUPS_PER_GROUP)
        claims = claims.withColumn("shard", _shard_id(self.shard_count))
        salt_counts, size = ScratchDirectory(claims.sparkSession).store_sized(
            claims.groupBy("shard").agg(ceil(count("*") / bucket_size).alias("lanes"))
        )
        salted_lookups = broadcast_or_skew_join(
            claims, salt_counts, ["shard"], "inner", size=size
        ).selectExpr(
            "shard",
            "pmod(xxhash64(row_no), lanes) AS lane",
            "digest",
            "claim",
            "is_new",
        )
        shard_replicas = broadcast_or_skew_join(
            self.shards, salt_counts, ["shard"], "inner", size=size
        ).selectExpr(
            "shard",
            "explode(sequence(0L, lanes - 1)) AS lane",
            "level_sizes",
            "bits",
            "slots",
        )
        cogrouped = salted_lookups.groupBy("shard", "lane").cogroup(
            shard_replicas.groupBy("shard", "lane")
        )
        output_schema = (
            f"digest binary, claim {_RANK_KEY_TYPE}, is_new boolean, slot {_SLOT_TYPE}"
        )
        return cogrouped.applyInArrow(_look_up_in_shard, output_schema)


def find_exact_duplicates(
    docs: DataFrame, history: DigestIndex | None = None
) -> DataFrame:
    """Return each document's ``keep_id``, ``group_size``, ``kept`` flag and ``digest``.

    Texts are read once and never shuffled. ``in_history`` is true if the text was in the index.

    Args:
        history: Index of previously seen documents, which count toward ``group_size`` and are
            eligible for ``keep_id``. If omitted, documents in the lower half of the id range are
            indexed as the history for the rest, which does not affect the duplicate groups.
    """
    scratch = ScratchDirectory(docs.sparkSession)
    with_row_ids = _compute_digests(docs).withColumn(
        "row_no", monotonically_increasing_id()
    )
    digests, row_count = scratch.store_counted(with_row_ids)
    is_new = lit(True)
    if history is None:
        id_col = col("claim.locator.doc_id")
        min_id, max_id = digests.agg(F.min(id_col), F.max(id_col)).first()
        is_new = coalesce(id_col > ((min_id or 0) + (max_id or 0)) // 2, is_new)
        history = DigestIndex._of_groups(
            _group_by_digest(digests.where(~is_new)), scratch.path("index")
        )
    lookup_results = scratch.store(
        history._look_up(digests.withColumn("is_new", is_new), row_count)
    )

    new_rows = lookup_results.where("is_new")
    matched_groups = _group_by_digest(new_rows.where("slot IS NOT NULL"))
    new_groups = _group_by_digest(new_rows.where("slot IS NULL")).where("size > 1")
    canonical_key = least("slot.winner", "winner", "claim")
    return skew_join(
        lookup_results, scratch.store(matched_groups.union(new_groups)), ["digest"]
    ).select(
        col("claim.locator.doc_id"),
        canonical_key["locator"]["doc_id"].alias("keep_id"),
        expr("greatest(nvl(slot.size, 0) + nvl(size, 0), 1) AS group_size"),
        (col("claim") == canonical_key).alias("kept"),
        "digest",
        isnotnull("slot").alias("in_history"),
        col("claim.locator"),
    )


def drop_exact_duplicates(
    docs: DataFrame, history: DigestIndex | None = None
) -> DataFrame:
    """Keep one canonical row per text, with all columns, or none if that row is in ``history``."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, history), once=True)
