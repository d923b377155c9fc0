"""Near-duplicate detection: Order MinHash finds candidates, banded shingle alignment verifies them.

Two texts are linked by an edge if they share a bucket and their similarity (see ``alignment``)
meets the threshold. A cluster (the ``class`` column) is a connected component of all such edges,
computed without expanding buckets into pairs or capping their size:

1. Documents with identical word sequences (see ``words``) are deduplicated to one representative.
2. Each bucket member is compared with the bucket's hub, which connects most of any large cluster.
3. If a bucket still spans multiple clusters, members outside its largest cluster are compared with
   all its members, in tiles of bounded size (see ``contests``).

A text shorter than one shingle only matches texts with identical words. All texts without words,
including null and empty ones, form a single cluster.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    xxhash64,
)

from terrace.llm import order_minhash
from terrace.llm.contests import SimilarityConfig
from terrace.llm.documents import filter_kept_documents, locator
from terrace.llm.tasks import apply_text_udf
from terrace.llm.words import hash_words, shingles
from terrace.operators.components import connected_components, with_hubs
from terrace.operators.skew import broadcast_or_skew_join
from terrace.sources.filesystem import ScratchDirectory

_EDGES_PER_TASK = 500_000


@dataclass(frozen=True)
class NearDuplicateConfig(SimilarityConfig):
    """Similarity and candidate generation settings for near-duplicate detection.

    Attributes:
        picks: Shingles per band. With the default ``bands``, the false negative rate for pairs at
            the default threshold is about 1 in 10,000.
    """

    picks: int = 6
    bands: int = 32


def _join_lookup_table(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Materialise a lookup table with unique keys and join it, choosing the strategy by size."""
    stored, size = ScratchDirectory(df.sparkSession).store_sized(lookup)
    return broadcast_or_skew_join(df, stored, [key], how, size=size)


def _compute_sketches(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        labelled = order_minhash.labelled(shingles(words, config.shingle_words))
        columns = {
            "wording": pa.array(map(xxhash.xxh3_128_digest, words), pa.binary()),
            "weight": pa.array(labelled.lengths),
            "buckets": order_minhash.sketch(
                labelled, config.picks, config.bands
            ).as_lists(),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "wording binary, weight bigint, buckets array<bigint>"
    sketches = docs.select(
        locator(),
        apply_text_udf(docs.sparkSession, sketch_batch, schema).alias("sketch"),
    )
    return sketches.select(
        "locator", "sketch.*", monotonically_increasing_id().alias("node")
    )


def _word_sequences(
    docs: DataFrame, nodes: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return the hashed ``words`` for each ``node``, looking up its text by ``locator``."""
    texts = _join_lookup_table(
        docs.select(locator(), "text"), nodes.select("node", "locator"), "locator"
    )
    words = apply_text_udf(
        docs.sparkSession, lambda texts: hash_words(texts).as_binaries(), "binary"
    )
    return scratch.store(
        texts.select("node", words.alias("words")).dropDuplicates(["node"])
    )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to root-to-node edges with union-find, preserving connectivity."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def flush_edges() -> pa.RecordBatch:
        nodes = list(parents)
        endpoints = np.array([list(map(find_root, nodes)), nodes], np.int64)
        parents.clear()
        return pa.record_batch(list(endpoints), ["left", "right"])

    for batch in batches:
        for edge in zip(*batch.to_pydict().values(), strict=True):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= _EDGES_PER_TASK:
            yield flush_edges()
    yield flush_edges()


def _build_cluster_merger(
    edges: DataFrame, scratch: ScratchDirectory
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that replaces each row's ``class`` with its connected component id.

    Contracting edges within each partition first saves most iterations of the distributed search.
    """
    edges, n_edges = scratch.store_counted(edges)
    contracted = edges.coalesce(n_edges // _EDGES_PER_TASK + 1).mapInArrow(
        _contract_local_edges, edges.schema
    )
    assignments = connected_components(contracted, scratch).selectExpr(
        "node AS class", "component"
    )
    components, size = scratch.store_sized(assignments)

    def merge_clusters(df: DataFrame) -> DataFrame:
        joined = broadcast_or_skew_join(df, components, ["class"], size=size)
        return joined.withColumn("class", coalesce("component", "class")).drop(
            "component"
        )

    return merge_clusters


def _build_hub_comparisons(members: DataFrame) -> DataFrame:
    """Build one comparison group per hub, pairing it with the members of all its buckets."""
    entries = members.selectExpr("hub AS contest", "node", "weight").distinct()
    return entries.selectExpr(
        "*",
        "node AS class",
        "node = contest AS is_probe",
        "node != contest AS is_opponent",
    )


def _build_non_hub_comparisons(members: DataFrame) -> DataFrame:
    """Build one comparison group per distinct set of non-hub members spanning multiple clusters."""
    multi_cluster_buckets = (
        members.groupBy("bucket", "class")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(xxhash64("node").cast("decimal(20)")).alias("lineup"),
        )
        .groupBy("bucket")
        .agg(
            count("*").alias("classes"),
            max_by("class", "weight").alias("largest"),
            F.sum("lineup").alias("lineup"),
        )
        .where("classes > 1")
        .dropDuplicates(["lineup"])
    )
    return _join_lookup_table(
        members, multi_cluster_buckets.select("bucket", "largest"), "bucket"
    ).selectExpr(
        "bucket AS contest",
        "node",
        "weight",
        "class",
        "class != largest AS is_probe",
        "true AS is_opponent",
    )


def find_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``class_id``, ``class_size`` and ``kept`` per document.

    Each cluster keeps the document with the smallest id (nulls last) and uses it as ``class_id``.
    """
    scratch = ScratchDirectory(docs.sparkSession)
    sketches = scratch.store(_compute_sketches(docs, config))
    unique_texts = scratch.store(
        sketches.groupBy("wording", "weight").agg(
            F.min("node").alias("node"),
            F.min("locator").alias("locator"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
    )
    with ScratchDirectory(docs.sparkSession) as tmp:
        entries = unique_texts.select(
            "node", "weight", explode("buckets").alias("bucket")
        )
        members = tmp.store(with_hubs(entries, "node", "bucket"))
        sequences = _word_sequences(
            docs, unique_texts.join(members, "node", "semi"), tmp
        )
        merge_by_hub = _build_cluster_merger(
            config.links(_build_hub_comparisons(members), sequences, tmp), tmp
        )
        non_hubs = merge_by_hub(
            members.where("node != hub").withColumn("class", col("node"))
        )
        non_hub_comparisons = _build_non_hub_comparisons(tmp.store(non_hubs))
        merge_remaining = _build_cluster_merger(
            config.links(non_hub_comparisons, sequences, tmp), tmp
        )
        singletons = unique_texts.selectExpr(
            "wording", "locator", "copies", "node AS class"
        )
        clustered = scratch.store(merge_remaining(tmp.store(merge_by_hub(singletons))))

    clusters = clustered.groupBy("class").agg(
        F.min("locator").alias("first"), F.sum("copies").alias("size")
    )
    cluster_lookup = _join_lookup_table(
        clustered.select("wording", "class"), clusters.where("size > 1"), "class"
    )
    representative = coalesce("first", "locator")
    return _join_lookup_table(
        sketches.select("wording", "locator"), cluster_lookup, "wording", "left"
    ).select(
        "locator.doc_id",
        representative["doc_id"].alias("class_id"),
        coalesce("size", lit(1)).alias("class_size"),
        (col("locator") == representative).alias("kept"),
        "locator",
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, config), once=True)
