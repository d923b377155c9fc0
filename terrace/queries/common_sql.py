"""Shared fragments and builders for the reference SQL."""

ATTRIBUTE_NAMES = (
    "first_name",
    "last_name",
    "email",
    "city",
    "state",
    "country",
    "signup_date",
    "status",
)
COLUMN_NAMES = ("customer_id", *ATTRIBUTE_NAMES, "updated_at")
ATTRIBUTES = ", ".join(ATTRIBUTE_NAMES)
COLUMNS = ", ".join(COLUMN_NAMES)

RUN_TIME = "TIMESTAMP '2026-09-13 00:00:00'"

STANDARDISED = """
    * REPLACE (
        trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
        trim(email, ' ') AS email, trim(city, ' ') AS city, trim(state, ' ') AS state,
        trim(country, ' ') AS country, upper(trim(status, ' ')) AS status)"""

IS_VALID_ROW = "customer_id IS NOT NULL AND email IS NOT NULL"
IS_VALID_CHANGE = """coalesce(
    customer_id IS NOT NULL AND upper(trim(operation, ' ')) IN ('I', 'U', 'D')
    AND (email IS NOT NULL OR upper(trim(operation, ' ')) = 'D'), false)"""

GOLD_COLUMNS = """
    customer_id, concat_ws(' ', first_name, last_name) AS full_name, email, city, state, country,
    signup_date, year(signup_date)::INT AS signup_year,
    (DATE '2026-09-13' - signup_date)::INT AS customer_age_in_days,
    status, coalesce(status = 'ACTIVE', false) AS is_active, updated_at"""


def of(alias: str, columns: tuple[str, ...] = COLUMN_NAMES) -> str:
    """Build a comma-separated list of columns qualified by a table alias."""
    return ", ".join(f"{alias}.{name}" for name in columns)


def any_column_differs(
    left: str, right: str, columns: tuple[str, ...] = COLUMN_NAMES
) -> str:
    return f"({' OR '.join(f'{left}.{name} IS DISTINCT FROM {right}.{name}' for name in columns)})"


def valid_rows(table: str) -> str:
    return f"(SELECT {STANDARDISED} FROM (FROM {table} WHERE {IS_VALID_ROW}))"


def valid_changes(table: str) -> str:
    return f"""(
        SELECT * REPLACE (upper(trim(operation, ' ')) AS operation)
        FROM (SELECT {STANDARDISED} FROM (FROM {table} WHERE {IS_VALID_CHANGE})))"""


def newest(relation: str, partition_by: str = "customer_id") -> str:
    return f"""(
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (
            PARTITION BY {partition_by} ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1)"""


def clean_and_deduplicate(table: str) -> str:
    return f"(SELECT {COLUMNS} FROM {newest(valid_rows(table))})"


def upsert_latest(target: str, batch: str) -> str:
    """Build SQL that keeps the latest row per customer, preferring the target row on a tie."""
    return f"""(
        SELECT {COLUMNS}
        FROM (SELECT *, 0 AS side FROM {target} UNION ALL SELECT *, 1 FROM {batch})
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, side) = 1)"""


def _select_source_or_target(condition: str) -> str:
    return ", ".join(
        f"if({condition}, s.{name}, t.{name}) AS {name}" for name in COLUMN_NAMES
    )


def merged(target: str, batch: str) -> str:
    """Build SQL that upserts a cleaned batch, updating only when the source row is newer."""
    return f"""(
        SELECT {_select_source_or_target("t.customer_id IS NULL OR s.updated_at > t.updated_at")}
        FROM {target} t FULL JOIN {batch} s ON s.customer_id = t.customer_id)"""


def apply_net_changes(target: str, net_changes: str, delete_holds: str = "true") -> str:
    """Build SQL that applies a CDC batch with one change per customer to the target."""
    upsert_condition = (
        "t.customer_id IS NULL OR (s.operation = 'U' AND s.updated_at > t.updated_at)"
    )
    return f"""(
        SELECT {_select_source_or_target(upsert_condition)}
        FROM {target} t FULL JOIN {net_changes} s ON s.customer_id = t.customer_id
        WHERE if(t.customer_id IS NULL, s.operation = 'I',
                 NOT coalesce(s.operation = 'D' AND {delete_holds}, false)))"""


def build_replay_ctes(changes: str, order_by: str) -> str:
    """Build CTEs that replay each customer's changes against Silver one at a time.

    ``steps`` numbers each customer's changes. ``states`` holds the row ``image`` after each
    step, or null if the customer does not exist at that point. ``final`` is the resulting table.
    """
    return f"""
        steps AS MATERIALIZED (
            SELECT *, struct_pack({COLUMNS}) AS image,
                   row_number() OVER (PARTITION BY customer_id ORDER BY {order_by}) AS step
            FROM {changes}),
        states AS (
            SELECT customer_id, 0::BIGINT AS step, image
            FROM (SELECT customer_id, struct_pack({COLUMNS}) AS image FROM {SILVER})
            FULL JOIN (SELECT DISTINCT customer_id FROM steps) USING (customer_id)
            UNION ALL
            SELECT s.customer_id, s.step,
                   CASE WHEN s.operation = 'D' THEN NULL
                        WHEN s.operation = 'I' AND t.image IS NULL THEN s.image
                        WHEN s.operation = 'U' AND s.updated_at > t.image.updated_at THEN s.image
                        ELSE t.image END
            FROM states t JOIN steps s ON s.customer_id = t.customer_id AND s.step = t.step + 1),
        final AS (
            SELECT unnest(image)
            FROM (FROM states QUALIFY step = max(step) OVER (PARTITION BY customer_id))
            WHERE image IS NOT NULL)"""


def union_silver_with_changes(changes: str) -> str:
    """Build SQL that unions Silver with valid changes. Higher precedence wins timestamp ties."""
    return f"""(
        SELECT {COLUMNS}, 'I' AS operation, 1::HUGEINT << 64 AS precedence FROM {SILVER}
        UNION ALL SELECT {COLUMNS}, operation, record_id FROM {changes})"""


def group_memberships(customers: str) -> str:
    """Build SQL that unpivots city, state and status into one row per customer and dimension."""
    return f"""(
        SELECT customer_id, unnest(['city', 'state', 'status']) AS dimension,
               unnest([city, state, status]) AS group_value
        FROM {customers})"""


def group_counts(customers: str) -> str:
    return f"""(
        SELECT dimension, group_value, count(*) AS customer_count
        FROM {group_memberships(customers)} GROUP BY ALL)"""


def run_quality_checks(relation: str, by: str = "") -> str:
    """Build SQL for the five quality checks on ``relation``, optionally grouped by column ``by``."""
    group_prefix = f"{by}," if by else ""
    return f"""(
        SELECT *, null_customer_ids + null_emails + duplicate_customer_ids + invalid_statuses
                  + null_signup_dates AS total_violations,
               if(total_violations = 0, 'PASSED', 'FAILED') AS dq_status
        FROM (
            SELECT {group_prefix} count(*) AS total_records,
                count(*) FILTER (customer_id IS NULL) AS null_customer_ids,
                count(*) FILTER (coalesce(trim(email, ' '), '') = '') AS null_emails,
                count(*) FILTER (copy_no = 2) AS duplicate_customer_ids,
                count(*) FILTER (upper(trim(status, ' ')) NOT IN ('ACTIVE', 'INACTIVE'))
                    AS invalid_statuses,
                count(*) FILTER (signup_date IS NULL) AS null_signup_dates
            FROM (SELECT *, row_number() OVER (PARTITION BY {group_prefix} customer_id) AS copy_no
                  FROM {relation})
            GROUP BY ALL))"""


SILVER = clean_and_deduplicate("customer_extract")
REFRESH = clean_and_deduplicate("customer_refresh")
CHANGES = valid_changes("customer_cdc")
NET_CHANGES = newest(CHANGES)
GOLD = f"(SELECT {GOLD_COLUMNS} FROM {SILVER})"

AFTER_INCREMENT = upsert_latest(SILVER, clean_and_deduplicate("customer_increment"))
AFTER_UPSERTS = merged(SILVER, clean_and_deduplicate("customer_upserts"))
AFTER_CHANGES = apply_net_changes(SILVER, NET_CHANGES)
AFTER_ALL_FEEDS = apply_net_changes(
    merged(AFTER_INCREMENT, clean_and_deduplicate("customer_upserts")), NET_CHANGES
)

SILVER_AND_CHANGES = union_silver_with_changes(CHANGES)
ORDER_BY_LATEST = "ORDER BY updated_at DESC NULLS LAST, precedence DESC"

ACTIONS = f"""(
    SELECT customer_id, operation,
           CASE WHEN operation IS NULL THEN 'KEEP'
                WHEN t.customer_id IS NULL THEN if(operation = 'I', 'INSERT', 'IGNORE')
                WHEN operation = 'D' THEN 'DELETE'
                WHEN operation = 'U' AND s.updated_at > t.updated_at THEN 'UPDATE'
                ELSE 'IGNORE' END AS action,
           CASE WHEN action <> 'IGNORE' THEN NULL
                WHEN t.customer_id IS NULL THEN 'absent'
                WHEN operation = 'I' THEN 'already_present'
                ELSE 'not_newer' END AS ignore_reason
    FROM {SILVER} t FULL JOIN {NET_CHANGES} s USING (customer_id))"""
