"""String predicates, normalization and blocking keys for fuzzy matching."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    flatten,
    greatest,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    upper,
    when,
    xxhash64,
)

from terrace.functions.arrays import let, prefix_hashes

_LETTER_WITH_STROKE = re.compile(r"LATIN SMALL LETTER ([A-Z]) WITH STROKE")
_FIRST_IDEOGRAPH = 0x3400


def is_blank(text: Column) -> Column:
    """Return true for empty or all-space text, and null for null. Tabs do not count as spaces."""
    return trim(text) == ""


def is_missing(text: Column) -> Column:
    """Return true for null, empty or all-space text."""
    return text.isNull() | is_blank(text)


def normalize_code(text: Column) -> Column:
    """Normalize a status or operation code by trimming spaces and uppercasing."""
    return upper(trim(text))


def normalize_whitespace(text: Column) -> Column:
    """Collapse runs of Unicode whitespace to one space and trim. Empty results become null."""
    return nullif(trim(regexp_replace(text, r"(?U)\s+", " ")), lit(""))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Build the ``translate`` arguments that strip accents, using the Unicode database."""
    mapping = {}
    for letter in map(chr, range(0x80, _FIRST_IDEOGRAPH)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if (
            marks
            and all(unicodedata.combining(mark) for mark in marks)
            and letter.isalpha()
        ):
            mapping[letter] = base
        elif stroke_match := _LETTER_WITH_STROKE.fullmatch(
            unicodedata.name(letter, "")
        ):
            mapping[letter] = stroke_match[1].lower()
    mapping = {
        letter: mapping.get(base, base)
        for letter, base in mapping.items()
        if not base.isupper()
    }
    marks = {
        mark for letter in mapping for mark in unicodedata.normalize("NFD", letter)[1:]
    }
    return "".join(mapping) + "".join(sorted(marks)), "".join(mapping.values())


def fold(text: Column) -> Column:
    """Build a match key by lowercasing, stripping accents and normalizing whitespace.

    Composed and decomposed accents produce the same key. Blank text becomes null.
    """
    lowered = lower(text)
    is_ascii = length(text) == octet_length(text)
    return normalize_whitespace(
        when(is_ascii, lowered).otherwise(translate(lowered, *_build_accent_mapping()))
    )


def edit_signatures(word: Column) -> Column:
    """Hash a word with each position masked in turn, in O(n log n) for n characters.

    Two different words share a signature if and only if they are one edit apart: a substitution,
    insertion, deletion or adjacent transposition. Similar words can therefore be found by grouping
    instead of pairwise comparison.
    """

    def build_signatures(parts: Column) -> Column:
        def hash_masks_at(prefix_hash: Column, pos: Column) -> Column:
            pair = array_join(sort_array(F.slice(parts["letters"], pos + 1, 2)), "")
            remaining = F.size(parts["letters"]) - pos
            suffixes = (
                parts["tails"][greatest(remaining - width, lit(0))]
                for width in range(3)
            )
            masks = zip((lit(""), lit(""), pair), suffixes, strict=True)
            return array(
                *(xxhash64(prefix_hash, mask, suffix) for mask, suffix in masks)
            )

        return flatten(transform(prefix_hashes(parts["letters"]), hash_masks_at))

    letters = split(word, "")
    suffix_hashes = prefix_hashes(reverse(letters))
    return let(
        struct(letters.alias("letters"), suffix_hashes.alias("tails")), build_signatures
    )


def prefix_suffix_hashes(word: Column) -> Column:
    """Return two prefix and two suffix hashes. Words one edit apart share at least one."""
    sizes = [((length(word) - margin) / 2).cast("int") for margin in (2, 3)]
    return array(
        *(xxhash64(affix(word, size)) for size in sizes for affix in (left, right))
    )
