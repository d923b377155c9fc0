"""Pretraining data pipeline: quality filter, exact and near dedup, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes only ``docs``; the ``sf_dir`` directory
supplies the labelled documents and the benchmark. All stages but the last filter rows and leave
every column unchanged. Null texts are treated as empty, ids may be null or duplicated, and empty
input produces empty output; see ``terrace.llm.documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from terrace.llm import bpe, queries
from terrace.llm.decontamination import drop_contaminated
from terrace.llm.exact_duplicates import drop_exact_duplicates
from terrace.llm.near_duplicates import drop_near_duplicates
from terrace.llm.quality import drop_low_quality
from terrace.queries.common import load
from terrace.sources.filesystem import ScratchDirectory


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Keep all if there are no training labels."""
    return drop_low_quality(docs, queries.train_default_quality_model(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, preferring the longest text, then the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, load(spark, sf_dir, queries.BENCHMARK))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, token count, and digests of the ids and decoded text."""
    return queries.with_token_digests(bpe.round_trip(docs, bpe.Tokenizer.from_file()))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    scratch = ScratchDirectory(spark)
    docs = load(spark, sf_dir, queries.DOCUMENTS)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
