"""Tokenise text into sequences of word hashes for the text similarity operators.

A word is a lower-cased run of letters and digits in any script. Whitespace and punctuation, in
ASCII and in the Latin-1, general and CJK Unicode blocks, are treated as delimiters.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terrace.llm.ragged import RaggedArray, concat_ranges, local_indices

# 2**64 divided by the golden ratio.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, processed in 8-byte chunks."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    offsets = 8 * local_indices(chunk_counts)
    remaining = np.repeat(lengths, chunk_counts) - offsets
    chunks = (
        uint64_windows[np.repeat(starts, chunk_counts) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    chunk_hashes = mix64(chunks + remaining.view(np.uint64) * ODD_MULTIPLIER)
    return np.diff(
        np.cumsum(chunk_hashes)[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
    )


def find_byte_runs(
    text: RaggedArray, mask: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return start offsets in ``text.values`` and lengths of each text's runs of selected bytes."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[text.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return RaggedArray(starts, np.searchsorted(starts, text.offsets)), ends - starts


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    mask = _IS_WORD_BYTE.take(data)
    latin_1_starts = np.flatnonzero(data == 0xC2)
    mask[latin_1_starts[:, None] + np.arange(2)] = False
    three_byte_starts = np.flatnonzero((data | 1) == 0xE3)
    mask[
        three_byte_starts[data[three_byte_starts + 1] == 0x80][:, None] + np.arange(3)
    ] = False
    return mask


def hash_words_with_lengths(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's words as non-zero 32-bit hashes, along with their lengths in bytes."""
    text = RaggedArray.of_binaries(pc.utf8_lower(texts))
    starts, lengths = find_byte_runs(text, _word_byte_mask(text.values))
    hashes = hash_ranges(text.values, starts.values, lengths).astype(np.uint32)
    return RaggedArray(np.maximum(hashes, 1), starts.offsets), lengths


def hash_words(texts: pa.Array) -> RaggedArray:
    return hash_words_with_lengths(texts)[0]


def hash_skipgrams(
    words: np.ndarray, offsets: Sequence[int], salt: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of the words at the ascending ``offsets`` from each position."""
    count = len(words) - offsets[-1]
    hashes = np.full(count, salt, np.uint64)
    for offset in offsets:
        hashes *= ODD_MULTIPLIER
        hashes += words[offset : offset + count]
    return mix64(hashes)


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash every n-gram of ``size`` words, in text order. A shorter text yields one shingle."""
    padded, starts = words.spaced(size)
    counts = np.maximum(words.lengths - size + 1, 1)
    return RaggedArray.of_lengths(
        hash_skipgrams(padded, range(size))[concat_ranges(starts, counts)], counts
    )
