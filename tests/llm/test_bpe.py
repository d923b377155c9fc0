"""Tests for byte-level BPE, using the tokenizers and tiktoken libraries as references."""

import base64
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from terrace.errors import TerraceError
from terrace.llm import bpe
from tests.comparing import to_multiset
from tests.llm.corpus import documents, generate_words, with_edge_case_rows

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(
    f"{TOKENIZER_DIR}/byte_bpe_50k.json"
)
TOKENIZER = bpe.Tokenizer.from_file()

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u3000",
    "a",
    "é",
    "1",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map("".join),
    max_size=4,
)

# Pre-tokenization regex for byte-level tokenizers; rank files do not include it.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def expected_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_texts(texts):
    return [ids.tolist() for ids in TOKENIZER.encode(pa.array(texts, pa.string()))]


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_token_ids_match_reference(texts):
    assert encode_texts(texts) == list(map(expected_ids, texts))


def test_unicode_character_classes_match_reference():
    characters = [
        chr(code) for code in range(0, 0x34000, 3) if not 0xD800 <= code < 0xE000
    ]
    text = "".join(f"{character}'s" for character in characters)
    assert encode_texts([text]) == [expected_ids(text)]


@pytest.mark.parametrize("size", [127, 128, 129, 50_000])
def test_long_word_merges_match_reference(size):
    texts = [
        "a" * size,
        "=" * size,
        " " * size,
        "".join(generate_words(1, size))[:size],
    ]
    assert encode_texts(texts) == list(map(expected_ids, texts))


def test_encode_decode_round_trip_preserves_text(spark):
    rows = with_edge_case_rows(
        ["It's  a test.\n\n", " ".join(generate_words(2, 200_000))]
    )
    docs_df = documents(spark, rows)
    ids_per_doc = [expected_ids(text) for _, text in rows]
    assert to_multiset(bpe.round_trip(docs_df, TOKENIZER)) == to_multiset(
        (doc_id, struct.pack(f"<{len(token_ids)}I", *token_ids), text or "")
        for (doc_id, text), token_ids in zip(rows, ids_per_doc, strict=True)
    )
    decoded_df = bpe.decode(bpe.encode(docs_df, TOKENIZER), TOKENIZER)
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decoding_invalid_sequences_matches_reference(spark):
    sequences = [expected_ids("😀")[:1], [50256, 220, 127], [99_999, 64], []]
    rows = [*enumerate(sequences), (8, None), (9, [None, -1, 64])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, token_ids array<int>"), TOKENIZER
    )
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in sequences
    ]
    assert to_multiset(decoded_df) == to_multiset(
        [*enumerate(expected), (8, ""), (9, "a")]
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def ranked(request):
    path = Path(TOKENIZER_DIR, f"{request.param}.tiktoken")
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Tokenizer.from_rank_file(str(path)), reference.encode_ordinary


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS)
def test_rank_file_token_ids_match_tiktoken(ranked, texts):
    tokenizer, reference_encode = ranked
    actual = tokenizer.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == list(map(reference_encode, texts))


def test_rank_file_tokenizer_encodes_and_decodes_documents(spark, ranked):
    tokenizer, reference_encode = ranked
    long_words = (
        "a" * 1000,
        "=" * 1000,
        "".join(generate_words(1, 2000)),
        "漢字かな" * 200,
    )
    rows = with_edge_case_rows(
        [
            "Größe, размер, حجم<|endoftext|>",
            " ".join(generate_words(2, 5000)),
            *long_words,
        ]
    )
    encoded_df = bpe.encode(documents(spark, rows), tokenizer)
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, reference_encode(text or "")) for doc_id, text in rows
    )
    assert to_multiset(bpe.decode(encoded_df, tokenizer)) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(TerraceError):
        bpe.Tokenizer.from_file(f"{TOKENIZER_DIR}/word_bpe_49k.json")
