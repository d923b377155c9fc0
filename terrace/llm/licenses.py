"""Detect licenses named or quoted in text, using the ordered rules in ``license_rules``.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Overlapping
detections are resolved in two steps. First, a match contained in a longer one is suppressed, such
as "CC BY" in "CC BY-NC"; for identical spans, the earlier rule takes precedence. Then any
remaining match that overlaps a higher-priority one is also suppressed.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, sort_array, zeroifnull
from pyspark.sql.pandas.types import from_arrow_type

from terrace.llm import license_rules
from terrace.llm.documents import doc_id
from terrace.llm.tasks import apply_text_udf

_KEYWORD = re.compile(r"<(\w+)>")
_NON_ALNUM_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)

_DETECTION_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "label": pa.string(),
        "confidence": pa.float64(),
        "is_base": pa.bool_(),
        "is_suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


@dataclass(frozen=True)
class Rule:
    """A compiled detection rule. Its ``confidence`` is also its priority."""

    label: str | None
    confidence: float
    is_base: bool
    keywords: frozenset[bytes]
    regex: re.Pattern


class _Match(NamedTuple):
    first_word: int
    last_word: int
    rule: Rule

    def as_detection(self, is_suppressed: bool) -> tuple:
        first_word, last_word, rule = self
        return (
            first_word,
            last_word,
            rule.label,
            rule.confidence,
            rule.is_base,
            is_suppressed,
        )


@cache
def rules() -> tuple[Rule, ...]:
    """Return all compiled rules in priority order."""
    tiers = (
        (1.0, [(None, pattern) for pattern in license_rules.DISCLAIMERS]),
        (0.99, license_rules.WORDINGS),
        (0.95, license_rules.ADDRESSES),
        (0.9, license_rules.EXACT_NAMES),
        (0.7, license_rules.BASE_PHRASES),
        (0.7, license_rules.NAMES),
        (0.4, license_rules.MENTIONS),
    )
    return tuple(
        Rule(
            label,
            confidence,
            is_base=signatures is license_rules.BASE_PHRASES,
            keywords=frozenset(word.encode() for word in _KEYWORD.findall(pattern)),
            regex=re.compile(" (?:{})(?= )".format(_KEYWORD.sub(r"\1", pattern))),
        )
        for confidence, signatures in tiers
        for label, pattern in signatures
    )


@cache
def _rules_by_keyword() -> dict[bytes, list[int]]:
    rule_ids = defaultdict(list)
    for rule_id, rule in enumerate(rules()):
        for keyword in rule.keywords:
            rule_ids[keyword].append(rule_id)
    return dict(rule_ids)


def _get_candidate_rules(words: list[bytes]) -> list[Rule]:
    keyword_index = _rules_by_keyword()
    all_rules = rules()
    found_keywords = keyword_index.keys() & words
    rule_ids = sorted({i for keyword in found_keywords for i in keyword_index[keyword]})
    return [all_rules[i] for i in rule_ids if all_rules[i].keywords <= found_keywords]


def _find_matches(words: list[bytes], candidate_rules: list[Rule]) -> list[_Match]:
    """Return matches sorted by start position, then by descending length, then by rule order."""
    text = b" ".join([b"", *words, b""]).decode()
    spaces = np.flatnonzero(
        np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" ")
    )
    matches = [
        _Match(
            int(spaces.searchsorted(hit.start())),
            int(spaces.searchsorted(hit.end())) - 1,
            rule,
        )
        for rule in candidate_rules
        for hit in rule.regex.finditer(text)
    ]
    return sorted(matches, key=lambda match: (match.first_word, -match.last_word))


def _resolve_overlaps(matches: list[_Match]) -> set[_Match]:
    outermost = []
    for match in matches:
        if not outermost or match.last_word > outermost[-1].last_word:
            outermost.append(match)
    unsuppressed = set()
    confidence_by_position = defaultdict(float)
    for match in sorted(outermost, key=lambda match: -match.rule.confidence):
        span = range(match.first_word, match.last_word + 1)
        if all(
            confidence_by_position[position] <= match.rule.confidence
            for position in span
        ):
            unsuppressed.add(match)
            confidence_by_position.update(dict.fromkeys(span, match.rule.confidence))
    return unsuppressed


def _scan_text(text: bytes) -> tuple[int, list[tuple]]:
    words = text.lower().translate(_NON_ALNUM_TO_SPACE).split()
    candidate_rules = _get_candidate_rules(words)
    matches = _find_matches(words, candidate_rules) if candidate_rules else []
    unsuppressed = _resolve_overlaps(matches)
    labelled_matches = (match for match in matches if match.rule.label)
    return len(words), [
        match.as_detection(match not in unsuppressed) for match in labelled_matches
    ]


def _scan_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_scan_text, texts.cast(pa.large_binary()).to_pylist()), _SCAN_RESULT_TYPE
    )


def find_licenses(docs: DataFrame) -> DataFrame:
    """Return ``n_words``, ``detections`` and the unsuppressed ``licenses`` for each document.

    Suppressed detections are included and flagged. ``confidence`` is the maximum over unsuppressed
    detections, or 0 if there are none, as for null or empty text. Does not trigger a shuffle.
    """
    scan = apply_text_udf(
        docs.sparkSession,
        _scan_batch,
        from_arrow_type(_SCAN_RESULT_TYPE).simpleString(),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["is_suppressed"])
    return (
        docs.select(doc_id(), scan.alias("scan"))
        .select("doc_id", "scan.*")
        .withColumn("licenses", sort_array(array_distinct(unsuppressed["label"])))
        .withColumn("confidence", zeroifnull(array_max(unsuppressed["confidence"])))
    )
