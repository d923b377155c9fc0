"""Tests for the corpus queries and pipeline on populated and empty source tables."""

import hashlib
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from terrace.llm import queries, queries_sql
from terrace.queries.common import load, get_table_path
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpus import documents

TABLES = queries.DOCUMENTS, queries.LABELS, queries.BENCHMARK, queries.PAGES
QUERIES = (
    queries.archived_pages,
    queries.token_digests,
    queries.license_labels,
    queries.secret_spans,
    queries.language_model_scores,
    queries.personal_data_spans,
    queries.quality_scores,
    queries.benchmark_overlaps,
    queries.near_duplicate_classes,
    queries.exact_duplicate_groups,
    corpus_pipeline.run,
)


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def twice(spans):
    return sha256(spans), spans


# Query -> (input text, expected row, expected row for null text). Secrets and PII are synthetic.
HAND_COMPUTED_CASES = {
    queries.token_digests: (
        "Hello world",
        (2, sha256(struct.pack("<2I", 15496, 995)), sha256("Hello world")),
        (0, sha256(""), sha256("")),
    ),
    queries.license_labels: (
        "See: MIT license, or CC BY-NC. (cc by)",
        (9, 3, 1, 7, "cc-by,mit", "cc-by,cc-by-nc,mit", 0.9),
        (0, 0, None, None, "", "", 0.0),
    ),
    queries.secret_spans: (
        f"😀 AKIA{'X' * 12} Token = '{'a' * 32}'",
        (1, 1, 1, *twice("access:2:18,assign:19:60,hex:28:60")),
        (0, 0, 0, *twice("")),
    ),
    queries.personal_data_spans: (
        "😀 +1 202 555 0100, 10.0.0.1, a@b.example",
        (1, 1, 0, 1, *twice("email:29:40,ip:19:27,phone:2:17")),
        (0, 0, 0, 0, *twice("")),
    ),
}


def write_corpus(tmp_path, texts):
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, get_table_path(str(tmp_path), queries.DOCUMENTS))
    return str(tmp_path)


@pytest.mark.parametrize("query", HAND_COMPUTED_CASES, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, tmp_path, query):
    text, expected, expected_for_null = HAND_COMPUTED_CASES[query]
    assert to_multiset(
        query(spark, write_corpus(tmp_path, [text, None]))
    ) == to_multiset([(0, *expected), (1, *expected_for_null)])


def test_language_model_training_excludes_test_fold(spark, tmp_path):
    is_held_out = [zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in range(20)]
    data_dir = write_corpus(tmp_path, [f"Common own{doc_id}" for doc_id in range(20)])
    scored_df = queries.language_model_scores(spark, data_dir).drop(
        "base_score", "score", "perplexity"
    )
    train_token_count = 3 * is_held_out.count(False)
    assert to_multiset(scored_df) == to_multiset(
        (doc_id, held_out, 3, 3 - held_out, train_token_count)
        for doc_id, held_out in enumerate(is_held_out)
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, delivered_dir, tmp_path, query):
    for table in TABLES:
        schema = pq.read_schema(get_table_path(delivered_dir, table))
        pq.write_table(schema.empty_table(), get_table_path(str(tmp_path), table))
    assert query(spark, str(tmp_path)).collect() == []


def test_archived_pages_match_reference_sql(spark, delivered_dir):
    result_df = queries.archived_pages(spark, delivered_dir)
    assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGES, delivered_dir)


def test_exact_duplicates_match_reference_sql(spark, delivered_dir):
    result_df = queries.exact_duplicate_groups(spark, delivered_dir)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATE_GROUPS, delivered_dir)


def test_each_pipeline_stage_drops_expected_documents(spark, delivered_dir, tmp_path):
    overlaps_df = queries.benchmark_overlaps(spark, delivered_dir)
    clean_df = (
        load(spark, delivered_dir, queries.DOCUMENTS)
        .join(
            load(spark, delivered_dir, queries.LABELS).join(overlaps_df, "doc_id"),
            "doc_id",
        )
        .where("quality = 1 AND NOT contaminated AND length(text) > 2000")
    )
    first, second, third = (row.text for row in clean_df.orderBy("doc_id").take(3))
    benchmark_text = load(spark, delivered_dir, queries.BENCHMARK).first().text
    low_quality_text = "!! ".join(first.upper().split())
    rows = list(
        enumerate(
            [
                first,
                second,
                low_quality_text,
                first,
                f"{second} And more.",
                f"{third} {benchmark_text}",
            ]
        )
    )
    docs_df, ids_per_stage = documents(spark, rows), []
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, delivered_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_per_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_per_stage == [[0, 1, 3, 4, 5], [0, 1, 4, 5], [0, 1, 5], [0, 1], [0, 1]]
    assert all(4 * row.n_tokens == len(row.packed_ids) > 0 for row in docs_df.collect())
