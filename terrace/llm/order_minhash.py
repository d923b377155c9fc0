"""Order MinHash: sketches that collide when texts share shingles in the same order.

Based on Marcais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(Bioinformatics 2019).
"""

import numpy as np

from terrace.llm.ragged import RaggedArray
from terrace.llm.words import ODD_MULTIPLIER, mix64

_POSITION_MASK = np.uint64(2**32 - 1)
_SELECTED_SENTINEL = np.uint64(2**64 - 1)
_SHORT_TEXT_SAMPLE_SIZE = 2


def labelled(shingles: RaggedArray) -> RaggedArray:
    """Make shingles unique within each text by hashing them with their occurrence index."""
    order = np.argsort(shingles.values, kind="stable")
    values = shingles.values[order]
    text_ids = shingles.owners[order]
    indices = np.arange(len(order))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (text_ids[1:] != text_ids[:-1])
    occurrences = np.empty(len(order), np.uint64)
    occurrences[order] = indices - np.maximum.accumulate(indices * is_first)
    return RaggedArray(mix64(shingles.values + occurrences), shingles.offsets)


def _hash_in_text_order(
    values: np.ndarray, selected: list[np.ndarray], salt: int
) -> np.ndarray:
    hashes = np.full(len(selected[0]), salt, np.uint64)
    for positions in np.sort(selected, axis=0):
        hashes = hashes * ODD_MULTIPLIER + values[positions]
    return hashes


def sketch(shingles: RaggedArray, band_size: int, n_bands: int) -> RaggedArray:
    """For each text and band, hash the ``band_size`` lowest-ranked shingles in text order.

    Texts that share a fraction s of their shingles collide in a band with a probability of about
    s ** band_size. The probability drops when nearly all shingles are selected, so short texts get
    a second hash per band, computed from fewer shingles.

    Args:
        shingles: Output of ``labelled``, with at least one shingle per text.
    """
    values = np.append(shingles.values, np.uint64(0))
    padding_position = np.uint64(len(shingles.values))
    positions = np.arange(len(values), dtype=np.uint64)
    hashes = np.empty((len(shingles), 2, n_bands), np.uint64)
    for band, multiplier in enumerate(
        mix64(np.arange(1, n_bands + 1, dtype=np.uint64)) | 1
    ):
        ranks = (values * multiplier) & ~_POSITION_MASK | positions
        ranks[-1], selected = _SELECTED_SENTINEL, []
        for _ in range(band_size):
            min_rank_positions = (
                np.minimum.reduceat(ranks, shingles.starts) & _POSITION_MASK
            )
            selected.append(np.minimum(min_rank_positions, padding_position))
            ranks[selected[-1]] = _SELECTED_SENTINEL
        hashes[:, 0, band] = _hash_in_text_order(values, selected, band + 1)
        hashes[:, 1, band] = _hash_in_text_order(
            values, selected[:_SHORT_TEXT_SAMPLE_SIZE], band + 1
        )
    is_used = np.ones((len(shingles), 2), bool)
    is_used[:, 1] = (shingles.lengths <= 3 * band_size) & (
        band_size > _SHORT_TEXT_SAMPLE_SIZE
    )
    return RaggedArray.of_lengths(
        hashes[is_used].ravel().view(np.int64), n_bands * is_used.sum(axis=1)
    )
