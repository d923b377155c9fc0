"""Distributed pairwise text comparison within groups of any size.

Each input row assigns a ``node``, with its ``class`` and ``weight`` (shingle count), to a
comparison group (``contest``). Within a group, every probe (``is_probe``) is compared with every
candidate (``is_opponent``). Texts are shuffled into tiles of bounded size, and each tile emits
only the edges between matching classes, so the pairs are never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from terrace import settings
from terrace.llm.alignment import ProbeSet
from terrace.llm.order_minhash import labelled
from terrace.llm.ragged import RaggedArray
from terrace.llm.tasks import iter_text_slices
from terrace.llm.words import shingles
from terrace.operators.skew import broadcast_or_skew_join
from terrace.sources.filesystem import ScratchDirectory

# A small probe side is cheap to replicate, so use smaller candidate blocks for more parallelism.
_CANDIDATE_WORDS_PER_PROBE_WORD = 16

# Replicate each row to one tile per block of the opposite side.
_TILE_ASSIGNMENTS_SQL = """inline(concat(
    if(is_probe, transform(sequence(0L, opponent_blocks - 1), other -> named_struct(
        'tile', pmod(xxhash64(node), probe_blocks) * opponent_blocks + other, 'probes', true
    )), array()),
    if(is_opponent, transform(sequence(0L, probe_blocks - 1), other -> named_struct(
        'tile', other * opponent_blocks + pmod(xxhash64(node), opponent_blocks), 'probes', false
    )), array())
))"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters for deciding whether two texts are near duplicates.

    Attributes:
        tile_words: Approximate maximum word count per side of a tile. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_words: int = 200_000

    def links(
        self, members: DataFrame, sequences: DataFrame, scratch: ScratchDirectory
    ) -> DataFrame:
        """Return enough edges (``left``, ``right``) between classes to connect all similar members.

        Args:
            sequences: Materialized DataFrame with the hashed ``words`` of each ``node``.
        """
        with_blocks, has_large_group = self._with_blocks(members, scratch)
        if has_large_group:
            pruned = self._without_hopeless(scratch.store(with_blocks), sequences)
            with_blocks, _ = self._with_blocks(pruned.select(*members.columns), scratch)
        return (
            with_blocks.join(sequences, "node")
            .selectExpr("contest", "class", "words", _TILE_ASSIGNMENTS_SQL)
            .repartition(
                settings.SHUFFLE_PARTITIONS.of(scratch.spark), "contest", "tile"
            )
            .sortWithinPartitions("contest", "tile", desc("probes"))
            .mapInArrow(self._compare, "left bigint, right bigint")
        )

    def _with_blocks(
        self, members: DataFrame, scratch: ScratchDirectory
    ) -> tuple[DataFrame, bool]:
        """Add per-group block counts, dropping groups that lack probes or candidates.

        Also returns whether any group has more than one probe block.
        """

        def total_weight(side: str) -> Column:
            return F.sum(when(col(f"is_{side}"), col("weight")))

        max_block_size = lit(self.tile_words)
        candidate_block_size = least(
            max_block_size, _CANDIDATE_WORDS_PER_PROBE_WORD * total_weight("probe")
        )
        members = scratch.store(members)
        group_stats, size = scratch.store_sized(
            members.groupBy("contest")
            .agg(
                ceil(total_weight("probe") / max_block_size).alias("probe_blocks"),
                ceil(total_weight("opponent") / candidate_block_size).alias(
                    "opponent_blocks"
                ),
                F.min("weight").alias("lightest"),
            )
            .dropna()
        )
        with_blocks = broadcast_or_skew_join(
            members, group_stats, ["contest"], "inner", size=size
        )
        return with_blocks, not group_stats.where("probe_blocks > 1").isEmpty()

    def _without_hopeless(
        self, with_blocks: DataFrame, sequences: DataFrame
    ) -> DataFrame:
        """Prune texts in large groups whose similarity upper bound is below the threshold.

        A shingle unique to one text can never match. Heavily edited copies and texts that share
        only a passage have too many unique shingles, and would otherwise cost quadratic work.
        """

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes = batch["node"].to_numpy()
                for text_shingles in map(labelled, self._shingles(batch["words"])):
                    columns = nodes[text_shingles.owners], text_shingles.values.view(
                        np.int64
                    )
                    yield pa.record_batch(list(columns), ["node", "shingle"])
                    nodes = nodes[len(text_shingles) :]

        is_large_group = col("probe_blocks") > 1
        weight = col("weight")
        unique_counts = (
            sequences.join(with_blocks.where(is_large_group), "node", "semi")
            .mapInArrow(explode_shingles, "node bigint, shingle bigint")
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), count("*").alias("holders"))
            .where("holders = 1")
            .groupBy("node")
            .agg(count("*").alias("unshared"))
        )
        max_matches = weight - zeroifnull("unshared")
        max_similarity = max_matches / (
            weight + greatest("lightest", max_matches) - max_matches
        )
        is_prunable = is_large_group & (max_similarity < self.threshold - 1e-9)
        return with_blocks.join(unique_counts, "node", "left").where(~is_prunable)

    def _shingles(self, words: pa.Array) -> Iterator[RaggedArray]:
        for chunk in iter_text_slices(words):
            yield shingles(
                RaggedArray.of_binaries(chunk, np.uint32), self.shingle_words
            )

    def _seated(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            texts = (
                text
                for raw_shingles in self._shingles(batch["words"])
                for text in zip(raw_shingles, labelled(raw_shingles), strict=True)
            )
            for row, text in zip(
                batch.drop_columns("words").to_pylist(), texts, strict=True
            ):
                yield (row["contest"], row["tile"], row["probes"]), (
                    row["class"],
                    *text,
                )

    def _compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer each tile's probes, which must sort first, and stream candidates against them."""
        buffered_tile = None
        for (*tile, is_probe_side), rows in groupby(
            self._seated(batches), itemgetter(0)
        ):
            if is_probe_side:
                buffered_tile, probes = tile, ProbeSet(
                    [text for _, text in rows], self.threshold
                )
            elif tile == buffered_tile:
                edges = [
                    (text[0], probe_class)
                    for _, text in rows
                    for probe_class in probes.link(*text)
                ]
                if edges:
                    yield pa.record_batch(list(np.array(edges).T), ["left", "right"])
