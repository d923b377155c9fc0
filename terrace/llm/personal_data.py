"""Sanitising personal data, and the words that would give it away once it is gone.

Protected entities are email addresses, IP addresses, card numbers and phone numbers. A term near
one of them discloses it if their pointwise mutual information, estimated over the whole corpus,
comes close to the entity's own information content; after Sanchez and Batet, "C-sanitized: a
privacy model for document redaction and sanitization" (JASIST 2016). Such a term is generalised
to its first letters if those are harmless, and otherwise removed, throughout the document.

All work is done by built-in functions. Documents without a protected entity stay as they are.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    forall,
    format_string,
    inline,
    isnotnull,
    left,
    length,
    lit,
    log2,
    lower,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
)

from terrace.functions.arrays import let
from terrace.llm.documents import doc_id, text_or_empty
from terrace.llm.spans import (
    gaps_between,
    find_regex_spans,
    of_kind,
    replace_spans,
    sorted_by,
)
from terrace.operators.skew import skew_join, broadcast_or_skew_join
from terrace.sources.filesystem import ScratchDirectory

GENERALISED, REMOVED = "generalised", "removed"

_TERM = r"[\p{L}\p{M}\p{N}]+"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(length(_extract_digits(value)).between(13, 19), checksum % 10 == 0)


@dataclass(frozen=True)
class _EntityRecognizer:
    """A kind of entity: a ``clue`` that is cheap to look for, its pattern, check and identity.

    The patterns are written so that no text makes them backtrack far or overflow the stack.
    """

    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


_RECOGNIZERS = {
    "email": _EntityRecognizer(
        "@",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    "ip": _EntityRecognizer(
        ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address, lower
    ),
    "card": _EntityRecognizer(
        "", "[0-9](?:[ -]?[0-9]){12,}+", _is_card_number, _extract_digits
    ),
    "phone": _EntityRecognizer(
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        _extract_digits,
    ),
}
ENTITY_KINDS = tuple(_RECOGNIZERS)


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term counts as giving an entity away.

    Attributes:
        threshold: The share of an entity's information content that a term must not reach.
        context_terms: How many terms on either side of a mention stand together with it.
        min_contexts: In how many different contexts a term must have stood with the entity. A
            single meeting, however often it is copied, may be chance.
        stem_letters: How many letters a generalised term keeps.
    """

    threshold: float = 0.8
    context_terms: int = 10
    min_contexts: int = 2
    stem_letters: int = 3


def _extract_entities(text: Column) -> Column:
    """Spans with their ``value`` and ``kind``, by kind and then start."""

    def valid(shape: _EntityRecognizer) -> Column:
        spans = F.filter(
            find_regex_spans(text, shape.pattern),
            lambda span: shape.is_valid(span["value"]),
        )
        return when(text.contains(shape.clue), spans).otherwise(array())

    found = concat(
        *(of_kind(valid(shape), kind) for kind, shape in _RECOGNIZERS.items())
    )
    return when(text.rlike("[0-9@]"), found).otherwise(array())


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM), 0)


def _find_cooccurrences(affected: DataFrame, reach: int) -> DataFrame:
    """A row for each ``term`` in the ``context`` of a mention of an ``entity``."""

    def mention(span: Column, before: Column, after: Column) -> Column:
        identities = F
        for kind, shape in _RECOGNIZERS.items():
            identities = identities.when(
                span["kind"] == kind, shape.identity(span["value"])
            )
        near = concat(F.slice(reverse(before), 1, reach), F.slice(after, 1, reach))
        return struct(
            unhex(md5(concat(span["kind"], identities))).alias("entity"),
            transform(near, lambda term: lower(term)).alias("terms"),
        )

    def mentions(spans: Column) -> Column:
        return let(
            transform(gaps_between(col("text"), spans), _extract_terms),
            lambda gaps: transform(
                spans, lambda span, at: mention(span, gaps[at], gaps[at + 1])
            ),
        )

    in_order = sorted_by(col("entities"), lambda span: span["start"])
    return affected.select("row_no", inline(let(in_order, mentions))).select(
        "row_no",
        "entity",
        xxhash64("terms").alias("context"),
        explode("terms").alias("term"),
    )


def _term_counts(texts: DataFrame) -> DataFrame:
    spellings = texts.select(explode(_extract_terms(col("text"))).alias("spelling"))
    by_spelling = spellings.groupBy("spelling").count()
    return by_spelling.groupBy(lower("spelling").alias("term")).agg(
        F.sum("count").alias("uses")
    )


def _find_disclosing_terms(
    meetings: DataFrame, counts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Each ``term`` that discloses an ``entity``, and its ``replacement``: empty for removal."""
    all_terms = counts.agg(F.sum("uses")).first()[0] or 1
    stem = left("term", lit(policy.stem_letters))
    pairs = ScratchDirectory(meetings.sparkSession).store(
        meetings.groupBy("entity", "term")
        .agg(count("*").alias("together"), count_distinct("context").alias("contexts"))
        .withColumn("stem", stem)
    )
    margins = (
        (["entity"], pairs, "together", "near_entity"),
        (["entity", "stem"], pairs, "together", "stem_together"),
        (["term"], counts, "uses", "uses"),
        (["stem"], counts.withColumn("stem", stem), "uses", "stem_uses"),
    )
    supported = pairs.where(col("contexts") >= policy.min_contexts)
    for keys, rows, measure, name in margins:
        margin = rows.groupBy(*keys).agg(F.sum(measure).alias(name))
        supported = ScratchDirectory(meetings.sparkSession).store(
            skew_join(supported, margin, keys, "inner")
        )

    def discloses(together: str, uses: str) -> Column:
        chance = col("near_entity") / all_terms
        mutual_information = log2(col(together) / col(uses) / chance)
        return mutual_information >= policy.threshold * -log2(chance)

    is_hopeless = discloses("stem_together", "stem_uses") | (col("stem") == col("term"))
    replacement = when(is_hopeless, "").otherwise(concat("stem", lit("*")))
    revealing = supported.where(discloses("together", "uses"))
    return revealing.select("entity", "term", replacement.alias("replacement"))


def _spans_to_replace(text: Column, entities: Column, replacements: Column) -> Column:
    def replaced(span: Column, kind: Column, replacement: Column) -> Column:
        fields = {
            "start": span.start,
            "end": span.end,
            "kind": kind,
            "replacement": replacement,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def masked(span: Column) -> Column:
        return replaced(span, span.kind, format_string("[%s]", upper(span.kind)))

    def sanitised(span: Column) -> Column:
        return let(
            try_element_at(replacements, lower(span["value"])),
            lambda new: replaced(
                span, when(new == "", REMOVED).otherwise(GENERALISED), new
            ),
        )

    terms = transform(find_regex_spans(text, _TERM), sanitised)
    revealing = F.filter(terms, lambda term: term["replacement"].isNotNull())
    by_kind = when(
        replacements.isNotNull(), sorted_by(revealing, lambda span: span.kind)
    )
    return concat(transform(entities, masked), by_kind.otherwise(array()))


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """For each document: the ``sanitised`` text, and the ``spans`` of the original that changed.

    Spans are ordered by ``kind`` (``ENTITY_KINDS``, generalised, removed) and then by start.
    Entities of different kinds may overlap. A null text gives an empty one. Only documents with
    an entity are stored in between; of the others, only counts of terms are shuffled.
    """
    scratch = ScratchDirectory(docs.sparkSession)
    text = col("text")
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    # A generator, unlike a filter, is not rewritten into a second search of the text.
    searched = texts.withColumn("entities", explode(array(_extract_entities(text))))
    affected = scratch.store(
        searched.where("size(entities) > 0").withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    meetings = scratch.store(_find_cooccurrences(affected, policy.context_terms))
    disclosures = _find_disclosing_terms(
        meetings, scratch.store(_term_counts(texts)), policy
    )
    replacements, size = scratch.store_sized(
        skew_join(meetings, disclosures, ["entity", "term"], "inner")
        .groupBy("row_no", "term")
        .agg(F.min("replacement").alias("strictest"))
        .groupBy("row_no")
        .agg(expr("map_from_entries(collect_list((term, strictest))) AS replacements"))
    )
    spans = _spans_to_replace(text, col("entities"), col("replacements"))
    changed = (
        broadcast_or_skew_join(affected, replacements, ["row_no"], size=size)
        .withColumn("spans", spans)
        .select("doc_id", replace_spans(text, col("spans")).alias("sanitised"), "spans")
    )
    return changed.union(
        searched.where("size(entities) = 0").select("doc_id", text, array())
    )
