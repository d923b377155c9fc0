"""Language-agnostic character, word and line features for classifying text quality."""

import string

import numpy as np
import pyarrow as pa

from terrace.llm.ragged import RaggedArray
from terrace.llm.words import (
    hash_ranges,
    hash_words_with_lengths,
    find_byte_runs,
    shingles,
)

# Byte classes whose frequencies are measured. A byte belongs to the first class that lists it.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    string.whitespace.encode(),
    b".",
    b",;:",
    b"!?",
    b"|",
    b"'\"()-",
    b"<>{}[]=/\\",
    string.punctuation.encode(),
    bytes(range(0x80, 0x100)),
    bytes(range(0x80)),
)
_BYTE_TO_CLASS = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)]
).argmax(1)
_SENTENCE_ENDS = list(b".!?\"'")
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_SHORT_LINE_BYTES = 30
_NGRAM_SIZES = (2, 5)


def _mean(sequences: RaggedArray, values: np.ndarray) -> np.ndarray:
    return sequences.sums(values) / np.maximum(sequences.lengths, 1)


def _repetition_features(hashes: RaggedArray) -> list[np.ndarray]:
    """Return each sequence's duplicate ratio and the relative frequency of its most common value."""
    composite_keys = (hashes.owners << 32) | hashes.values.astype(np.uint32)
    unique_keys, counts = np.unique(composite_keys, return_counts=True)
    max_counts = np.zeros(len(hashes), np.int64)
    np.maximum.at(max_counts, unique_keys >> 32, counts)
    duplicate_counts = hashes.lengths - np.bincount(
        unique_keys >> 32, minlength=len(hashes)
    )
    return [
        count / np.maximum(hashes.lengths, 1)
        for count in (duplicate_counts, max_counts)
    ]


def _byte_features(text_bytes: RaggedArray) -> list[np.ndarray]:
    n_classes = len(_BYTE_CLASSES)
    bin_ids = text_bytes.owners * n_classes + _BYTE_TO_CLASS.take(text_bytes.values)
    counts = np.bincount(bin_ids, minlength=len(text_bytes) * n_classes).reshape(
        -1, n_classes
    )
    return [text_bytes.lengths, *(counts.T / np.maximum(text_bytes.lengths, 1))]


def _word_features(texts: pa.Array) -> list[np.ndarray]:
    words, word_lengths = hash_words_with_lengths(texts)
    repeats_previous = np.zeros(len(word_lengths) + 1, bool)
    repeats_previous[1:-1] = words.values[1:] == words.values[:-1]
    repeats_previous[words.offsets] = False
    return [
        words.lengths,
        _mean(words, word_lengths),
        _mean(words, word_lengths <= _SHORT_WORD_BYTES),
        _mean(words, word_lengths >= _LONG_WORD_BYTES),
        _mean(words, repeats_previous[:-1]),
        *_repetition_features(words),
        *(
            ratio
            for size in _NGRAM_SIZES
            for ratio in _repetition_features(shingles(words, size))
        ),
    ]


def _line_features(text_bytes: RaggedArray) -> list[np.ndarray]:
    lines, line_lengths = find_byte_runs(text_bytes, text_bytes.values != ord("\n"))
    return [
        lines.lengths,
        _mean(lines, line_lengths),
        _mean(lines, line_lengths <= _SHORT_LINE_BYTES),
        _mean(
            lines,
            np.isin(text_bytes.values[lines.values + line_lengths - 1], _SENTENCE_ENDS),
        ),
        *_repetition_features(
            RaggedArray(
                hash_ranges(text_bytes.values, lines.values, line_lengths),
                lines.offsets,
            )
        ),
    ]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of finite values per text, computed on the full text."""
    text_bytes = RaggedArray.of_binaries(texts)
    return np.column_stack(
        [
            *_byte_features(text_bytes),
            *_word_features(texts),
            *_line_features(text_bytes),
        ]
    )
