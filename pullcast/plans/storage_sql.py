"""DuckDB SQL reference queries for the storage jobs."""

from pullcast.plans.collect_sql import INGEST_PR_LIST, INGEST_PR_REVIEWS

SINK_CSV = """
SELECT * REPLACE (nullif(state, '') AS state, nullif(title, '') AS title,
                  nullif(user_login, '') AS user_login, nullif(body, '') AS body)
FROM pr_details
"""

UPSERT_PR_LIST = f"""
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER pr THEN 'updated' ELSE 'inserted' END AS outcome
FROM (
    SELECT *, true AS is_stored FROM pr_list
    UNION ALL SELECT *, false FROM ({INGEST_PR_LIST}) WHERE number IS NOT NULL
)
WINDOW pr AS (PARTITION BY project, number)
QUALIFY row_number() OVER (
    pr ORDER BY updated_at DESC NULLS LAST, is_stored DESC, state DESC NULLS LAST, title DESC NULLS LAST,
                user_login DESC NULLS LAST, body DESC NULLS LAST, created_at DESC NULLS LAST,
                closed_at DESC NULLS LAST, merged_at DESC NULLS LAST
) = 1
"""

APPEND_REVIEW_BATCHES = f"""
SELECT 'archive' AS batch, * FROM ({INGEST_PR_REVIEWS})
UNION ALL BY NAME SELECT 'stored' AS batch, * FROM pr_reviews
"""

RESTRICT_TO_LISTED_PRS = """
SELECT * FROM (
    SELECT 'pr_details' AS table_name, project, number, NULL::BIGINT AS review_id, user_login, updated_at AS event_at
    FROM pr_details
    UNION ALL SELECT 'pr_reviews', project, pr_number, id, user_login, submitted_at FROM pr_reviews
) SEMI JOIN pr_list USING (project, number)
"""


def _key_counts_sql(
    table: str, key: str, parent_table: str | None = None, foreign_key: str = "number"
) -> str:
    orphan_count_sql = f"""(
        SELECT count(*) FROM {table} child WHERE child.project = keys.project AND NOT EXISTS (
            SELECT 1 FROM {parent_table} known WHERE known.project = child.project AND known.number = child.{foreign_key}))"""
    return f"""
    SELECT '{table}' AS table_name, project, sum(copies)::BIGINT AS row_count,
           sum(if(key IS NULL, copies, 0))::BIGINT AS null_keys,
           count(key) FILTER (WHERE copies > 1) AS repeated_keys,
           count(key) FILTER (WHERE versions > 1) AS conflicting_keys,
           {orphan_count_sql if parent_table else "NULL::BIGINT"} AS orphan_rows
    FROM (
        SELECT project, {key} AS key, sum(copies) AS copies, count(*) AS versions
        FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) GROUP BY ALL
    ) keys GROUP BY project
    """


VALIDATE_PR_TABLES = "UNION ALL".join(
    [
        _key_counts_sql("pr_list", "number"),
        _key_counts_sql("pr_details", "number", "pr_list"),
        _key_counts_sql("pr_reviews", "id", "pr_list", "pr_number"),
        _key_counts_sql("contributors", "login"),
        _key_counts_sql("pr_info", "number"),
        _key_counts_sql("pr_features", "number", "pr_info"),
        _key_counts_sql("author_features", "number", "pr_info"),
        _key_counts_sql("pr_info_add_conversation", "number", "pr_info"),
        _key_counts_sql("pr_comment_info", "id", "pr_info", "belong_to_pr"),
    ]
)
