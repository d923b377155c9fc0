"""Statistical tests of whether a token is encoded random data, as column expressions.

The tests are from Knuth, "The Art of Computer Programming", section 3.3.2. The null hypothesis
of each is that the symbols are drawn uniformly and independently from the encoding's alphabet.
"""

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    exp,
    greatest,
    instr,
    least,
    lit,
    log,
    replace,
    sequence,
    split,
    sqrt,
    struct,
    substring,
    when,
)

from terrace.functions.arrays import let

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes: digits, uppercase, lowercase or punctuation."""

    name: str
    classes: tuple[str, ...]

    def describe(self) -> Column:
        """Return the encoding as a struct, including the expected probabilities the tests use."""
        alphabet = "".join(self.classes)
        class_probs = [len(symbols) / len(alphabet) for symbols in self.classes]
        fields = {
            "name": self.name,
            "alphabet": alphabet,
            "class_of": [
                class_id
                for class_id, symbols in enumerate(self.classes)
                for _ in symbols
            ],
            "two_alike": sum(prob**2 for prob in class_probs),
            "three_alike": sum(prob**3 for prob in class_probs),
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))


# Ordered by increasing alphabet size. A token gets the first encoding containing all its symbols.
ENCODINGS = (
    Encoding("hex", (_DIGITS, "abcdef")),
    Encoding("hex", (_DIGITS, "ABCDEF")),
    Encoding("base32", ("234567", _UPPER)),
    Encoding("base32", ("234567", _LOWER)),
    Encoding("base36", (_DIGITS, _UPPER)),
    Encoding("base36", (_DIGITS, _LOWER)),
    Encoding("base62", (_DIGITS, _UPPER, _LOWER)),
    Encoding("base64", (_DIGITS, _UPPER, _LOWER, "+/")),
    Encoding("base64url", (_DIGITS, _UPPER, _LOWER, "-_")),
)


def _infer_encoding(token: Column) -> Column:
    case_expr = F
    for encoding in ENCODINGS:
        matches_alphabet = token.rlike(f"^[{re.escape(''.join(encoding.classes))}]++$")
        case_expr = case_expr.when(matches_alphabet, encoding.describe())
    return case_expr


def _sum_by(values: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + func(value))


def _upper_tail_p_value(z_score: Column) -> Column:
    """Approximate the standard normal upper tail to within 0.3% (Borjesson and Sundberg, 1979)."""

    def approximate_tail(z: Column) -> Column:
        abs_z = F.abs(z)
        density = exp(-abs_z * abs_z / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (0.661 * abs_z + 0.339 * sqrt(abs_z * abs_z + 5.51))
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, approximate_tail)


def _two_sided_p_value(z_score: Column) -> Column:
    return least(2 * _upper_tail_p_value(F.abs(z_score)), lit(1.0))


def _sum_adjacent_pairs(
    token: Column, encoding: Column, func: Callable[..., Column]
) -> Column:
    """Sum ``func`` over all pairs of adjacent symbols, passed as indices into the alphabet."""

    def sum_pairs(token_bytes: Column) -> Column:
        def alphabet_index(pos: Column) -> Column:
            return (
                instr(
                    encoding["alphabet"], substring(token_bytes, pos, 1).cast("string")
                )
                - 1
            )

        pair_starts = sequence(lit(1), F.length(token_bytes) - 1)
        return _sum_by(
            pair_starts, lambda pos: func(alphabet_index(pos), alphabet_index(pos + 1))
        )

    return let(token.cast("binary"), sum_pairs)


def uniformity(token: Column, encoding: Column) -> Column:
    """Return the chi-squared p-value of the symbol counts (Wilson-Hilferty approximation)."""
    length = F.length(token)
    alphabet_size = F.length(encoding["alphabet"])
    sum_squares = _sum_by(
        split(encoding["alphabet"], ""),
        lambda symbol: F.pow(length - F.length(replace(token, symbol)), 2),
    )
    chi_squared = sum_squares * alphabet_size / length - length
    variance = 2 / (9 * (alphabet_size - 1))
    return _upper_tail_p_value(
        (cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / sqrt(variance)
    )


def runs(token: Column, encoding: Column) -> Column:
    """Return the p-value of a runs test on character classes. Natural words have too few runs."""
    n_pairs = F.length(token) - 1
    p_same = encoding["two_alike"]
    class_ids = encoding["class_of"]
    transitions = _sum_adjacent_pairs(
        token, encoding, lambda a, b: (class_ids[a] != class_ids[b]).cast("int")
    )
    covariance = encoding["three_alike"] - p_same * p_same
    variance = n_pairs * p_same * (1 - p_same) + 2 * (n_pairs - 1) * covariance
    return _two_sided_p_value((transitions - n_pairs * (1 - p_same)) / sqrt(variance))


def serial_correlation(token: Column, encoding: Column) -> Column:
    """Return the p-value of the lag-1 autocorrelation, which is high for sequences like "1234"."""
    alphabet_size = F.length(encoding["alphabet"])
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    sum_products = _sum_adjacent_pairs(
        token, encoding, lambda a, b: (a - mean) * (b - mean)
    )
    return _two_sided_p_value(sum_products / variance / sqrt(F.length(token) - 1))


def _combine_p_values(p_values: Column) -> Column:
    """Combine exactly three p-values using Fisher's method.

    The result is the probability that a product of three uniform variables is at least as small.
    """
    product = aggregate(p_values, lit(1.0), lambda acc, p: acc * p)
    neg_log_product = -log(greatest(product, lit(1e-300)))
    return let(neg_log_product, lambda x: exp(-x) * (1 + x + x * x / 2))


def run_randomness_tests(token: Column) -> Column:
    """Return a token's ``encoding`` and the combined ``p_value`` of all three tests.

    The result is null if no encoding matches. The token must have at least two symbols.
    """

    def run_tests(encoding: Column) -> Column:
        p_values = (
            test(token, encoding) for test in (uniformity, runs, serial_correlation)
        )
        p_value = _combine_p_values(array(*p_values)).alias("p_value")
        return when(
            encoding.isNotNull(), struct(encoding["name"].alias("encoding"), p_value)
        )

    return let(_infer_encoding(token), run_tests)
