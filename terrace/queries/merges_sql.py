"""Reference SQL for the merge queries."""

from terrace.queries.common_sql import (
    ACTIONS,
    AFTER_CHANGES,
    AFTER_UPSERTS,
    ATTRIBUTE_NAMES,
    CHANGES,
    COLUMNS,
    SILVER_AND_CHANGES,
    ORDER_BY_LATEST,
    IS_VALID_CHANGE,
    IS_VALID_ROW,
    NET_CHANGES,
    REFRESH,
    SILVER,
    apply_net_changes,
    clean_and_deduplicate,
    any_column_differs,
    union_silver_with_changes,
    newest,
    of,
    build_replay_ctes,
    valid_changes,
)

SILVER_AFTER_UPSERTS = f"FROM {AFTER_UPSERTS}"

SILVER_AFTER_CHANGES = f"FROM {AFTER_CHANGES}"

CHANGE_ACTIONS = f"FROM {ACTIONS}"

MERGED_RAW_EXTRACT = f"""
    WITH s AS MATERIALIZED {clean_and_deduplicate("customer_increment")}
    SELECT {of("s")}, 'UPDATE' AS action
    FROM customer_extract t JOIN s ON s.customer_id = t.customer_id AND s.updated_at > t.updated_at
    UNION ALL
    SELECT {of("t")}, 'KEEP'
    FROM customer_extract t
    ANTI JOIN s ON s.customer_id = t.customer_id AND s.updated_at > t.updated_at
    UNION ALL
    SELECT {of("s")}, 'INSERT' FROM s ANTI JOIN customer_extract USING (customer_id)"""


def _nullify_blank_emails(table: str) -> str:
    return f"(SELECT * REPLACE (nullif(trim(email, ' '), '') AS email) FROM {table})"


SILVER_AFTER_STRICT_CHANGES = "FROM " + apply_net_changes(
    clean_and_deduplicate(_nullify_blank_emails("customer_extract")),
    newest(valid_changes(_nullify_blank_emails("customer_cdc"))),
    delete_holds="s.updated_at > t.updated_at",
)


def _soft_delete_sql(records_sql: str) -> str:
    return f"""
    WITH entries AS MATERIALIZED {records_sql}
    SELECT {of("w")}, top.operation = 'D' AS is_deleted,
           if(is_deleted, top.updated_at, NULL) AS deleted_at
    FROM (FROM entries WHERE operation <> 'D'
          QUALIFY row_number() OVER (PARTITION BY customer_id {ORDER_BY_LATEST}) = 1) w
    JOIN (FROM entries
          QUALIFY row_number() OVER (PARTITION BY customer_id {ORDER_BY_LATEST}) = 1) top
    USING (customer_id)"""


CUSTOMERS_WITH_SOFT_DELETES = _soft_delete_sql(SILVER_AND_CHANGES)

_FIRST_DAY = "(SELECT min(batch_date) FROM customer_cdc)"

CUSTOMERS_AFTER_SOFT_DELETE_MERGES = f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT customer_id, operation, struct_pack({COLUMNS}) AS image,
               row_number() OVER (PARTITION BY customer_id ORDER BY batch_date NULLS LAST) AS step
        FROM (FROM {newest(CHANGES, "customer_id, batch_date")} WHERE batch_date > {_FIRST_DAY}
              UNION ALL BY NAME SELECT *, 'IU' AS operation FROM {clean_and_deduplicate("customer_upserts")})),
    states AS (
        SELECT customer_id, 0::BIGINT AS step, image, coalesce(is_deleted, false) AS is_deleted,
               deleted_at
        FROM (SELECT *, struct_pack({COLUMNS}) AS image
              FROM ({_soft_delete_sql(union_silver_with_changes(f"(FROM {CHANGES} WHERE batch_date = {_FIRST_DAY})"))}))
        FULL JOIN (SELECT DISTINCT customer_id FROM steps) USING (customer_id)
        UNION ALL
        SELECT customer_id, step, if(writes, incoming, image), flags OR is_deleted AND NOT writes,
               CASE WHEN flags THEN incoming.updated_at WHEN NOT writes THEN deleted_at END
        FROM (SELECT t.* REPLACE (s.step AS step), s.image AS incoming,
                     operation = 'D' AND t.image IS NOT NULL AND NOT is_deleted AS flags,
                     coalesce(CASE
                         WHEN t.image IS NULL THEN 'I' IN operation
                         WHEN is_deleted THEN 'I' IN operation AND s.image.updated_at
                             > greatest(deleted_at, t.image.updated_at, '-infinity')
                         ELSE 'U' IN operation AND s.image.updated_at > t.image.updated_at
                     END, false) AS writes
              FROM states t JOIN steps s ON s.customer_id = t.customer_id AND s.step = t.step + 1))
    SELECT unnest(image), is_deleted, deleted_at
    FROM (FROM states QUALIFY step = max(step) OVER (PARTITION BY customer_id))
    WHERE image IS NOT NULL"""


def _apply_daily_batches(feed: str) -> str:
    daily_changes_sql = newest(valid_changes(feed), "customer_id, batch_date")
    return f"(WITH RECURSIVE {build_replay_ctes(daily_changes_sql, 'batch_date')} FROM final)"


_ON_TIME = """(
    FROM customer_cdc
    WHERE (batch_date = '2026-09-08' AND updated_at >= '2026-09-08 12:00:00') IS NOT TRUE)"""

CORRECTED_SILVER = f"""
    WITH a AS MATERIALIZED {_apply_daily_batches(_ON_TIME)},
    b AS MATERIALIZED {_apply_daily_batches("customer_cdc")}
    SELECT b.*, 'added' AS correction FROM b ANTI JOIN a USING (customer_id)
    UNION ALL SELECT a.*, 'removed' FROM a ANTI JOIN b USING (customer_id)
    UNION ALL SELECT {of("b")}, if({any_column_differs("a", "b")}, 'changed', 'none')
              FROM a JOIN b USING (customer_id)"""

REPLAYED_SILVER = f"""
    WITH RECURSIVE {build_replay_ctes(f"(SELECT DISTINCT * FROM {CHANGES})", "record_id")} FROM final"""

INVALID_CHANGES = f"""
    SELECT record_id, batch_date, customer_id, operation, email, updated_at,
           CASE WHEN customer_id IS NULL THEN 'null_customer_id'
                WHEN upper(trim(operation, ' ')) IN ('I', 'U', 'D') THEN 'null_email'
                ELSE 'bad_operation' END AS reason
    FROM customer_cdc WHERE NOT {IS_VALID_CHANGE}"""

NET_CHANGES_WITH_COUNTS = f"""
    SELECT record_id, {COLUMNS}, operation, change_count
    FROM {NET_CHANGES}
    JOIN (SELECT customer_id, count(DISTINCT record_id) AS change_count FROM {CHANGES} GROUP BY 1)
    USING (customer_id)"""

EXTRACT_DIFFERENCES = f"""
    WITH a AS MATERIALIZED {SILVER}, b AS MATERIALIZED {REFRESH}
    SELECT b.*, 'I' AS operation FROM b ANTI JOIN a USING (customer_id)
    UNION ALL SELECT a.*, 'D' FROM a ANTI JOIN b USING (customer_id)
    UNION ALL SELECT {of("b")}, 'U' FROM a JOIN b USING (customer_id)
              WHERE {any_column_differs("a", "b", ATTRIBUTE_NAMES)}"""

DAILY_MERGE_COUNTS = f"""
    WITH RECURSIVE {build_replay_ctes(newest(CHANGES, "customer_id, batch_date"), "batch_date")},
    effects AS (
        SELECT batch_date,
               CASE WHEN was.image IS NOT DISTINCT FROM now.image THEN 'none'
                    WHEN was.image IS NULL THEN 'in' WHEN now.image IS NULL THEN 'out'
                    ELSE 'changed' END AS effect
        FROM steps s
        JOIN states now ON now.customer_id = s.customer_id AND now.step = s.step
        JOIN states was ON was.customer_id = s.customer_id AND was.step = s.step - 1),
    days AS (
        SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS table_version, source_count,
               count(*) FILTER (effect = 'in') AS inserted,
               count(*) FILTER (effect = 'changed') AS updated,
               count(*) FILTER (effect = 'out') AS deleted,
               count(*) FILTER (effect = 'none') AS ignored
        FROM (SELECT batch_date, count(*) AS source_count FROM customer_cdc GROUP BY 1)
        LEFT JOIN effects USING (batch_date)
        GROUP BY batch_date, source_count)
    SELECT * EXCLUDE (size), size - inserted + deleted AS rows_before, size AS rows_after
    FROM (SELECT *, (SELECT count(*) FROM {SILVER})
                    + sum(inserted - deleted) OVER (ORDER BY batch_date)::BIGINT AS size
          FROM days)"""

# A row above the watermark is newer than every stored row, so a match is always an update
# unless the stored row's updated_at is null.
WATERMARK_PROGRESS = f"""
    WITH silver AS MATERIALIZED {SILVER},
    feed AS (SELECT *, {IS_VALID_ROW} AS valid FROM customer_upserts),
    marks AS (
        SELECT batch_date,
               greatest(first_mark, max(newest) OVER (
                   ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                   AS mark_before,
               greatest(mark_before, newest) AS mark_after
        FROM (SELECT batch_date, max(updated_at) FILTER (valid) AS newest,
                     (SELECT max(updated_at) FROM silver) AS first_mark
              FROM feed GROUP BY 1)),
    judged AS (
        SELECT *, valid AND updated_at IS NOT NULL AND coalesce(updated_at > mark_before, true)
                  AS taken
        FROM feed JOIN marks USING (batch_date)),
    effects AS (
        SELECT batch_date, count(*) FILTER (is_new) AS inserted,
               count(*) FILTER (NOT is_new AND NOT is_undated) AS updated
        FROM (SELECT batch_date, t.customer_id IS NOT NULL AND t.updated_at IS NULL AS is_undated,
                     t.customer_id IS NULL
                     AND batch_date = min(batch_date) OVER (PARTITION BY s.customer_id) AS is_new
              FROM (SELECT DISTINCT batch_date, customer_id FROM judged WHERE taken) s
              LEFT JOIN silver t ON t.customer_id = s.customer_id)
        GROUP BY 1)
    SELECT days.*, coalesce(e.inserted, 0) AS inserted, coalesce(e.updated, 0) AS updated,
           (SELECT count(*) FROM silver)
           + sum(coalesce(e.inserted, 0)) OVER (ORDER BY batch_date)::BIGINT AS rows_after
    FROM (SELECT batch_date, mark_before, mark_after, count(*) FILTER (NOT valid) AS rejected_rows,
                 count(*) FILTER (valid AND NOT taken) AS skipped_rows,
                 count(*) FILTER (taken) AS taken_rows
          FROM judged GROUP BY ALL) days
    LEFT JOIN effects e USING (batch_date)"""
