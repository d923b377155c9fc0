"""Run each corpus operator over full Parquet tables in a directory, with one row per input row."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    lit,
    sha2,
    size,
    sort_array,
)

from terrace.llm import bpe, personal_data, quality, secret_scan, warc
from terrace.llm.boosting import GradientBoostedTrees
from terrace.llm.decontamination import find_contamination
from terrace.llm.documents import is_in_fold
from terrace.llm.exact_duplicates import find_exact_duplicates
from terrace.llm.language_model import score_documents, train_language_model
from terrace.llm.licenses import find_licenses
from terrace.llm.near_duplicates import find_near_duplicates
from terrace.llm.spans import count_spans_of_kind, format_spans
from terrace.queries.common import load
from terrace.sources.filesystem import ScratchDirectory

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
PAGES = "pages"

# Document folds held out when training the quality and language models.
QUALITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1

_CAPTURED_AT = datetime(2026, 9, 13)
_ARCHIVE_LAYOUT = warc.ArchiveLayout(shard_bytes=64 << 20, file_bytes=16 << 20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return the record metadata."""
    archive_path = ScratchDirectory(spark).path("archive")
    warc.write_archive(
        load(spark, data_dir, PAGES), archive_path, _CAPTURED_AT, _ARCHIVE_LAYOUT
    )
    return warc.read_archive(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Replace the decoded text in ``bpe.round_trip`` output with a token count and digests."""
    return encoded.selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "packed_ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        load(spark, data_dir, DOCUMENTS), bpe.Tokenizer.from_file()
    )
    return with_token_digests(encoded).drop("packed_ids")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the four base phrases occur in each document, and all detected licenses."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    base_detections = F.filter("detections", lambda detection: detection["is_base"])
    return find_licenses(load(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(concat(base_detections["label"], "licenses")).alias("labels"),
        col("confidence").alias("score"),
    )


def _span_report_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    base_spans = F.filter(spans, lambda span: span["kind"].isin(*base_kinds))
    return [
        *(count_spans_of_kind(spans, kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    scanned_docs = secret_scan.find_secrets(load(spark, data_dir, DOCUMENTS))
    return scanned_docs.select(
        "doc_id", *_span_report_columns(col("secrets"), secret_scan.KNOWN_KINDS)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans to sanitise, with counts and a digest of protected entities."""
    sanitised_docs = personal_data.sanitise(load(spark, data_dir, DOCUMENTS))
    return sanitised_docs.select(
        "doc_id", *_span_report_columns(col("spans"), personal_data.ENTITY_KINDS)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on four folds of the documents, and score all five."""
    docs = load(spark, data_dir, DOCUMENTS)
    held_out = is_in_fold(LANGUAGE_TEST_FOLD)
    model = train_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def train_default_quality_model(
    spark: SparkSession, data_dir: str
) -> GradientBoostedTrees:
    """Train the classifier on the labelled documents in ``data_dir``, excluding the test fold."""
    labels = load(spark, data_dir, LABELS).where(~is_in_fold(QUALITY_TEST_FOLD))
    return quality.train_quality_model(load(spark, data_dir, DOCUMENTS), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of a good label and whether it meets the threshold."""
    scored_docs = quality.score_quality(
        load(spark, data_dir, DOCUMENTS), train_default_quality_model(spark, data_dir)
    )
    return scored_docs.select(
        "doc_id",
        is_in_fold(QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched item count and word range."""
    contamination = find_contamination(
        load(spark, data_dir, DOCUMENTS), load(spark, data_dir, BENCHMARK)
    )
    return contamination.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(item_ids)) AS n_items",
        "first_word",
        "last_word",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its retained document."""
    return find_near_duplicates(load(spark, data_dir, DOCUMENTS)).drop("locator")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    return find_exact_duplicates(load(spark, data_dir, DOCUMENTS)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )
