"""Reference SQL for the queries on the source CSV files."""

from terrace.queries.common_sql import COLUMN_NAMES, IS_VALID_ROW, SILVER

_NAMES = list(COLUMN_NAMES)

_PARSED_CTES = rf"""
    parsed AS MATERIALIZED (
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
            lambda field: nullif(
                if(field LIKE '"%"', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field),
                '')) AS fields
        FROM customer_csv WHERE trim(line_text, ' ') <> ''),
    headers AS (
        SELECT file_id, fields AS header,
               len(fields) = 10 AND list_has_all(fields, {_NAMES}) AS fits
        FROM parsed WHERE line_no = 1),
    records AS (FROM parsed JOIN headers USING (file_id) WHERE line_no > 1)"""


def _as_bigint(text: str) -> str:
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS BIGINT), NULL)"


def _as_time(text: str, fmt: str) -> str:
    parsed = f"try_strptime({text}, '{fmt}')"
    return f"if(strftime({parsed}, '{fmt}') = {text} AND year({parsed}) > 0, {parsed}, NULL)"


def _as_date(text: str) -> str:
    return f"{_as_time(text, '%Y-%m-%d')}::DATE"


def _as_timestamp(text: str) -> str:
    return _as_time(text, "%Y-%m-%d %H:%M:%S")


def _field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


_PARSERS = {
    "customer_id": _as_bigint,
    "signup_date": _as_date,
    "updated_at": _as_timestamp,
}
_TYPED_COLUMNS = ", ".join(
    f"{_PARSERS.get(name, str)(_field(name))} AS {name}" for name in COLUMN_NAMES
)
_IS_UNPARSEABLE = {
    name: f"({_field(name)} IS NOT NULL AND {parse(_field(name))} IS NULL)"
    for name, parse in _PARSERS.items()
}

INFERRED_SCHEMAS = f"""
    WITH {_PARSED_CTES},
    named AS (
        SELECT file_id, generate_subscripts(header, 1)::INT AS column_position,
               unnest(header) AS column_name
        FROM headers),
    cells AS (
        SELECT named.*, line_no, fields[column_position] AS cell
        FROM named LEFT JOIN records USING (file_id))
    SELECT file_id, column_position, column_name,
           CASE count(cell) WHEN 0 THEN 'string'
                WHEN count({_as_bigint("cell")}) THEN 'bigint'
                WHEN count({_as_date("cell")}) THEN 'date'
                WHEN count({_as_timestamp("cell")}) THEN 'timestamp'
                ELSE 'string' END AS inferred_type,
           count(line_no) AS row_count, count(line_no) - count(cell) AS null_count
    FROM cells GROUP BY file_id, column_position, column_name"""

BRONZE_ROWS = f"WITH {_PARSED_CTES} SELECT file_id, line_no, {_TYPED_COLUMNS} FROM records WHERE fits"

WIDENED_BRONZE_ROWS = f"""
    WITH {_PARSED_CTES}
    SELECT file_id, line_no, {_TYPED_COLUMNS}, {_field("loyalty_tier")} AS loyalty_tier
    FROM records WHERE list_contains(header, 'customer_id')"""

LINE_ERRORS = f"""
    WITH {_PARSED_CTES}
    FROM (
        SELECT file_id, line_no,
               unnest([if(len(fields) < 10, 'too_few_fields', NULL),
                       if(len(fields) > 10, 'too_many_fields', NULL),
                       {", ".join(f"if({condition}, 'bad_{name}', NULL)" for name, condition in _IS_UNPARSEABLE.items())}])
                   AS fault,
               line_text
        FROM records WHERE fits)
    WHERE fault IS NOT NULL"""

FILE_VALIDATION_RESULTS = f"""
    WITH {_PARSED_CTES},
    contents AS (
        SELECT file_id, count(*) AS row_count,
               {" + ".join(f"bool_or({condition})::INT" for condition in _IS_UNPARSEABLE.values())} AS mistyped
        FROM records GROUP BY file_id),
    files AS (
        SELECT *, coalesce(len(list_intersect(header, {_NAMES})), 0) AS known
        FROM (SELECT DISTINCT file_id FROM customer_csv)
        LEFT JOIN headers USING (file_id) LEFT JOIN contents USING (file_id))
    SELECT file_id, (10 - known)::INT AS missing_columns,
           (coalesce(len(header), 0) - known)::INT AS unexpected_columns,
           if(fits, coalesce(mistyped, 0), NULL) AS mistyped_columns,
           coalesce(mistyped_columns = 0, false) AS accepted,
           if(accepted, coalesce(row_count, 0), 0) AS rows_published
    FROM files"""

FILE_LOSSES_AND_OUTCOMES = f"""
    WITH {_PARSED_CTES},
    typed AS (
        SELECT file_id, line_no, {_TYPED_COLUMNS}, [{", ".join(_IS_UNPARSEABLE.values())}] AS lost
        FROM records WHERE fits),
    ranked AS (
        SELECT *, {IS_VALID_ROW} AS valid,
               row_number() OVER (PARTITION BY customer_id, valid ORDER BY
                                  updated_at DESC NULLS LAST, file_id DESC, line_no DESC) AS place
        FROM typed),
    fates AS (
        SELECT file_id, lost, list_bool_or(lost) AS has_loss,
               CASE WHEN NOT valid THEN 'rejected' WHEN place > 1 THEN 'superseded'
                    WHEN t.customer_id IS NULL THEN 'inserted'
                    WHEN s.updated_at > t.updated_at THEN 'updated' ELSE 'ignored' END AS fate
        FROM ranked s LEFT JOIN {SILVER} t ON t.customer_id = s.customer_id)
    SELECT file_id, coalesce(fits, false) AS accepted, count(fate) AS row_count,
           count(*) FILTER (lost[1]) AS lost_customer_ids,
           count(*) FILTER (lost[2]) AS lost_signup_dates, count(*) FILTER (lost[3]) AS lost_times,
           count(*) FILTER (fate = 'rejected') AS rejected_rows,
           count(*) FILTER (fate = 'superseded') AS superseded_rows,
           count(*) FILTER (fate = 'ignored') AS ignored_rows,
           count(*) FILTER (fate = 'inserted') AS inserted_rows,
           count(*) FILTER (fate = 'updated') AS updated_rows,
           count(*) FILTER (has_loss AND fate IN ('inserted', 'updated')) AS applied_with_loss,
           count(*) FILTER (has_loss) - applied_with_loss AS unapplied_with_loss
    FROM (SELECT DISTINCT file_id FROM customer_csv)
    LEFT JOIN headers USING (file_id) LEFT JOIN fates USING (file_id)
    GROUP BY file_id, fits"""
