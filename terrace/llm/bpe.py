"""Byte-level BPE encoding and decoding with a vocabulary loaded from a file.

Ids and decoded texts match the tokenizers library with special tokens neither added nor skipped,
or tiktoken when a rank file is used. Texts are encoded in full, without truncation or padding.
A special token's literal string in a text is encoded as that token, and a null or empty text
produces no tokens.
"""

import base64
import heapq
import json
import os
import re
import struct
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers.pre_tokenizers import ByteLevel

from terrace.errors import TerraceError
from terrace.llm.documents import doc_id
from terrace.llm.ragged import RaggedArray
from terrace.llm.tasks import apply_text_udf, configure_executors

# Byte-level pre-tokenizer pattern that splits text into words of letters, numbers or whitespace.
# Merges never cross a word boundary.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = list(b" \t\n\v\f\r\xc2\xe1\xe2\xe3")

# Bytes that a vocabulary stores as their Latin-1 character; the rest map to U+0100 and above.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_SURROGATE_START = 0xD800
_NO_MERGE = 2**31
_SHORT_WORD_BYTES = 128
_MAX_CACHED_CHUNK_LENGTH = 40
_MAX_CACHED_CHUNKS = 1 << 18
_DECODE_BATCH_ROWS = 256


@cache
def _compile_pretokenizer() -> re.Pattern:
    """Compile ``_PRETOKENIZER_TEMPLATE`` with the tokenizers library's character classes.

    Regex engines follow different versions of Unicode, and so disagree on newer letters.
    """
    pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    char_classes = {"L": "", "N": "", "S": " "}
    sample_chars = {"L": "a", "N": "1", "S": "\n"}
    for block_start in range(0, 0x110000, 0x800):
        block = "".join(map(chr, range(block_start, block_start + 0x800))).replace(
            " ", ""
        )
        for _, (start, end) in (
            pretokenize(block) if block_start != _SURROGATE_START else []
        ):
            for name, sample_char in sample_chars.items():
                if len(pretokenize(sample_char + block[start])) == 1:
                    char_classes[name] += f"{block[start]}-{block[end - 1]}"
    return re.compile(_PRETOKENIZER_TEMPLATE.format(**char_classes))


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before spaces that are guaranteed to start a word.

    Returns the dictionary-encoded chunks and the index of each text's first chunk.
    """
    utf8 = RaggedArray.of_binaries(texts)
    is_boundary = np.zeros(len(utf8.values) + 1, bool)
    is_boundary[:-2] = (utf8.values[:-1] == ord(" ")) & ~np.isin(
        utf8.values[1:], _WHITESPACE_LEAD_BYTES
    )
    is_boundary[utf8.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = RaggedArray(utf8.values, boundaries).as_binaries().view(pa.string())
    return chunks.dictionary_encode(), np.searchsorted(boundaries, utf8.offsets)


def _build_byte_decoder() -> dict[str, int]:
    non_printable = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    remapped = {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in _VISIBLE_BYTES} | remapped


def _validate_tokenizer_definition(definition: Mapping) -> None:
    model = definition["model"]
    pretokenizer = definition.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    if (
        (model.get("type"), pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition.get("normalizer")
        or pretokenizer.get("add_prefix_space")
        or not pretokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            any(map(token.get, token_options)) for token in definition["added_tokens"]
        )
        or any(" " in token["content"] for token in definition["added_tokens"])
    ):
        raise TerraceError("only plain byte-level BPE tokenizers are supported")


@dataclass(frozen=True)
class _WordEncoder:
    """Encodes one word as token ids.

    Attributes:
        ranks: The merge rank of each mergeable pair of ids.
        merged: The id that each merge produces, indexed by rank.
        whole_words: Words encoded as a single token, whether or not merges would produce it.
    """

    byte_ids: Sequence[int]
    ranks: Mapping[tuple[int, int], int]
    merged: Sequence[int]
    whole_words: Mapping[bytes, int]

    def __call__(self, word: str) -> list[int]:
        word_bytes = word.encode()
        if word_bytes in self.whole_words:
            return [self.whole_words[word_bytes]]
        tokens = [self.byte_ids[byte] for byte in word_bytes]
        is_short = len(tokens) <= _SHORT_WORD_BYTES
        return (
            self._merge_by_scanning(tokens) if is_short else self._merge_by_heap(tokens)
        )

    def _merge_by_scanning(self, tokens: list[int]) -> list[int]:
        """Repeatedly merge the leftmost lowest-ranked pair and update the adjacent pairs' ranks."""
        get_rank = self.ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            tokens[i] = self.merged[min_rank]
            del tokens[i + 1], ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank((tokens[i - 1], tokens[i]), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((tokens[i], tokens[i + 1]), _NO_MERGE)
        return tokens

    def _merge_by_heap(self, word: list[int]) -> list[int]:
        """Merge in the same order as scanning, but without its quadratic cost on long words."""
        tokens = [None, *word, None]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(i: int) -> int | None:
            return self.ranks.get((tokens[i], tokens[next_pos[i]]))

        heap = [
            (rank, i)
            for i in range(len(word))
            if (rank := get_pair_rank(i)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if get_pair_rank(i) != rank:
                continue
            tokens[i], tokens[next_pos[i]] = self.merged[rank], None
            next_pos[i] = next_pos[next_pos[i]]
            prev_pos[next_pos[i]] = i
            for neighbour in (prev_pos[i], i):
                if (rank := get_pair_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [token for token in tokens if token is not None]


class Tokenizer:
    """A BPE vocabulary and its merges. Sent to every task, and about the size of its file."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        encoder: _WordEncoder,
        special_tokens: Mapping[str, int],
    ):
        self._merge = encoder
        self._special = special_tokens
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})")
        self._word = _compile_pretokenizer()
        self._remembered: dict[str, bytes] = {}

        bytes_by_id = {token_id: token for token, token_id in ids.items()}
        bytes_by_id |= {
            token_id: text.encode() for text, token_id in special_tokens.items()
        }
        self._unknown = max(bytes_by_id) + 1
        self._spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in range(self._unknown + 1)],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load a ``tokenizer.json`` file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        _validate_tokenizer_definition(definition)
        vocab = definition["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        ]
        encoder = _WordEncoder(
            byte_ids=[
                vocab[character]
                for character in sorted(byte_decoder, key=byte_decoder.get)
            ],
            ranks={
                (vocab[left], vocab[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            merged=[vocab[left + right] for left, right in merges],
            whole_words={},
        )
        byte_vocab = {
            bytes(map(byte_decoder.get, text)): token_id
            for text, token_id in vocab.items()
        }
        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        return cls(byte_vocab, encoder, special_tokens)

    @classmethod
    def from_rank_file(cls, path: str) -> Self:
        """Load a ``.tiktoken`` file: each line has a base64 token and its rank, which is its id.

        Any pair whose concatenated bytes form a token can merge, and there are no special tokens.
        The file specifies no pre-tokenizer, so it must be intended for the standard byte-level
        pattern, ``_PRETOKENIZER_TEMPLATE``.
        """
        with open(path, "rb") as file:
            lines = filter(None, map(bytes.split, file))
            vocab = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoder = _WordEncoder(
            byte_ids=[vocab[bytes([byte])] for byte in range(256)],
            ranks={
                (vocab[token[:split]], vocab[token[split:]]): rank
                for token, rank in vocab.items()
                for split in range(1, len(token))
                if token[:split] in vocab and token[split:] in vocab
            },
            merged=range(max(vocab.values()) + 1),
            whole_words=vocab,
        )
        return cls(vocab, encoder, {})

    def _pack(self, chunk: str) -> bytes:
        ids = []
        for piece in self._around_special.split(chunk):
            if piece in self._special:
                ids.append(self._special[piece])
            else:
                ids.extend(
                    token
                    for word in self._word.findall(piece)
                    for token in self._merge(word)
                )
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            if len(self._remembered) >= _MAX_CACHED_CHUNKS:
                self._remembered.clear()
            self._remembered[chunk] = packed
        return packed

    def encode(self, texts: pa.Array) -> RaggedArray:
        chunks, chunk_offsets = _split_into_chunks(texts)
        get_cached = self._remembered.get
        packed = [
            get_cached(chunk) or self._pack(chunk)
            for chunk in chunks.dictionary.to_pylist()
        ]
        ids = RaggedArray.of_binaries(
            pa.array(packed, pa.large_binary()).take(chunks.indices), "<i4"
        )
        return RaggedArray(ids.values, ids.offsets[chunk_offsets])

    def decode(self, ids: RaggedArray) -> pa.Array:
        clamped_ids = np.minimum(ids.values.view(np.uint32), self._unknown)
        token_bytes = RaggedArray.of_binaries(self._spellings.take(clamped_ids))
        texts = RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets])
        return pa.array(
            [str(text.data, "utf-8", "replace") for text in texts], pa.string()
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize documents without a shuffle, returning ``doc_id`` and ``token_ids``."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts).as_lists()

    return docs.select(
        doc_id(),
        apply_text_udf(docs.sparkSession, encode_batch, "array<int>").alias(
            "token_ids"
        ),
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    configure_executors(encoded_df.sparkSession)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.string())]
        for start in range(0, len(id_lists), _DECODE_BATCH_ROWS):
            batch = id_lists[start : start + _DECODE_BATCH_ROWS]
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            ids = RaggedArray.of_lengths(
                batch.flatten().fill_null(-1).to_numpy(), lengths
            )
            texts.append(tokenizer.decode(ids))
        return pa.concat_arrays(texts)

    text = arrow_udf(decode_batch, "string")(col("token_ids").cast("array<int>"))
    return encoded_df.select(doc_id(), text.alias("text"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds the ids as little-endian 32-bit integers, the format training jobs read.
    """

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        columns = ids.as_binaries(), tokenizer.decode(ids)
        return pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    result = apply_text_udf(
        docs.sparkSession, round_trip_batch, "packed_ids binary, decoded string"
    )
    return docs.select(doc_id(), result.alias("both")).select("doc_id", "both.*")
