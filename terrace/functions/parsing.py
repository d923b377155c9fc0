"""Parse CSV lines into typed values without raising on malformed input.

Spark's CSV reader maps fields by position, and its casts accept padding and partial dates.
Ingestion needs to map fields by each file's own header and parse values strictly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    when,
)

# The types that profiling can infer. String is the fallback.
INFERRED_TYPES = ("string", "bigint", "date", "timestamp")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_AND_COMMA = rf"(?s)({_QUOTED}|[^,]*+),"

_INTEGER = r"[+-]?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = rf"{_DATE} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "date": _DATE,
    "timestamp": _TIMESTAMP,
    "timestamp_ntz": _TIMESTAMP,
}


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), regexp_replace(inner, r'\\(["\\])', "$1")).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, unescaped fields, preserving empty ones."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def parse_strict(text: Column, sql_type: str) -> Column:
    """Cast ``text`` to ``sql_type``, returning null unless it is strictly valid for that type."""
    value = text.try_cast(sql_type)
    pattern = _PATTERNS_BY_TYPE.get(sql_type)
    return when(text.rlike(rf"\A{pattern}\z"), value) if pattern else value


def is_type_mismatch(text: Column, sql_type: str) -> Column:
    """Return true if ``text`` is non-null but cannot be parsed as ``sql_type``."""
    return isnotnull(text) & isnull(parse_strict(text, sql_type))


def infer_type_index(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the type ``text`` parses as, or null for null."""
    index_of = INFERRED_TYPES.index
    return (
        when(F.ascii(text) > ord("9"), index_of("string"))
        .when(isnotnull(parse_strict(text, "bigint")), index_of("bigint"))
        .when(isnotnull(parse_strict(text, "date")), index_of("date"))
        .when(isnotnull(parse_strict(text, "timestamp_ntz")), index_of("timestamp"))
        .when(isnotnull(text), index_of("string"))
    )
