"""Deciding by banded alignment which texts are near duplicates, inside one task.

The similarity of texts with n and m shingles is L / (n + m - L), where L is the most shingles that
can be matched without crossing. It is their Jaccard similarity unless passages have been moved.
"""

import numpy as np

from terrace.llm.ragged import concat_ranges

_STRIP = 2048


def min_required_matches(total: np.ndarray, threshold: float) -> np.ndarray:
    """The fewest matches with which two texts of ``total`` shingles reach the threshold."""
    return np.ceil(total * threshold / (1 + threshold) - 1e-9).astype(np.int64)


def banded_lcs_length(left: list[int], right: list[int], aim: int) -> int:
    """The length of the longest common subsequence if that is at least ``aim``, else less.

    Only the diagonals that such an alignment can touch are computed. ``right`` is taken in strips,
    each with the bit-vector recurrence of Crochemore, Iliopoulos, Pinzon and Reid (2001).
    """
    carries, matches = [0] * len(left), 0
    for start in range(0, len(right), _STRIP):
        strip, places = right[start : start + _STRIP], {}
        for place, symbol in enumerate(strip):
            places[symbol] = places.get(symbol, 0) | 1 << place
        width = len(strip)
        unmatched = all_places = (1 << width) - 1
        first = start - (len(right) - aim)
        end = start + width + (len(left) - aim)
        for row in range(max(first, 0), min(end, len(left))):
            hits = unmatched & places.get(left[row], 0)
            if hits or carries[row]:
                total = unmatched + hits + carries[row]
                carries[row] = total >> width
                unmatched = (total | (unmatched ^ hits)) & all_places
        matches += width - unmatched.bit_count()
    return matches


class ProbeSet:
    """A bounded set of texts that others are compared with, one after another.

    Each text belongs to a class. Classes are merged as links are found, and texts that are in one
    class by then are not compared.
    """

    def __init__(
        self, texts: list[tuple[int, np.ndarray, np.ndarray]], threshold: float
    ):
        """Each text is its class, its shingles, and those labelled with their occurrence."""
        classes, self._shingles, labelled = zip(*texts, strict=True)
        self._classes = np.array(classes)
        self._threshold = threshold
        self._sizes = np.array([len(text) for text in labelled])
        values = np.concatenate(labelled)
        order = np.argsort(values)
        self._values = values[order]
        self._owners = np.repeat(np.arange(len(texts)), self._sizes)[order]
        self._probe_of_class = {name: probe for probe, name in enumerate(classes)}

    def _shared(self, labelled: np.ndarray) -> np.ndarray:
        """How many shingles each probe has in common with a text: a bound on their matches."""
        firsts = np.searchsorted(self._values, labelled)
        counts = np.searchsorted(self._values, labelled, "right") - firsts
        return np.bincount(
            self._owners[concat_ranges(firsts, counts)], minlength=len(self._sizes)
        )

    def link(self, name: int, shingles: np.ndarray, labelled: np.ndarray) -> list[int]:
        """The classes that a text of class ``name`` newly joins."""
        shared = self._shared(labelled)
        needed = min_required_matches(self._sizes + len(shingles), self._threshold)
        own = (
            self._classes[self._probe_of_class[name]]
            if name in self._probe_of_class
            else name
        )
        joined = []
        waiting = np.flatnonzero((shared >= needed) & (self._classes != own))
        while len(waiting):
            probe, waiting = waiting[0], waiting[1:]
            pair, least = (shingles.tolist(), self._shingles[probe].tolist()), int(
                needed[probe]
            )
            narrow_then_wide = dict.fromkeys((int(shared[probe]), least))
            if any(banded_lcs_length(*pair, aim) >= least for aim in narrow_then_wide):
                joined.append(int(self._classes[probe]))
                self._classes[self._classes == joined[-1]] = own
                self._probe_of_class[name] = probe
                waiting = waiting[self._classes[waiting] != own]
        return joined
