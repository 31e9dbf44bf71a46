"""DuckDB SQL equivalents of the ingestion jobs."""

from pullcast.plans.common_sql import select_list, utc


def _json_text(name: str) -> str:
    return f"(item ->> '$.{name}')"


def _json_bigint(name: str) -> str:
    return f"{_json_text(name)}::BIGINT"


def _json_timestamp(name: str) -> str:
    return utc(_json_text(name))


_PR_FIELDS = f"""
{select_list(["state", "title"], _json_text)}, {_json_text("user.login")} AS user_login, {_json_text("body")} AS body,
{select_list(["created_at", "updated_at", "closed_at", "merged_at"], _json_timestamp)}
"""

DETAIL_FIELDS = f"""
{_PR_FIELDS}, {_json_text("merged")}::BOOLEAN AS merged,
{select_list(["comments", "review_comments", "commits", "additions", "deletions", "changed_files"], _json_bigint)}
"""

_LAST_ATTEMPTS = """
SELECT *, if(status = 200 AND json_valid(body), body, NULL)::JSON AS item,
       count(DISTINCT response_id) OVER request AS attempts
FROM api_responses
WINDOW request AS (PARTITION BY project, endpoint, pr_number, page)
QUALIFY row_number() OVER (request ORDER BY response_id DESC) = 1
"""

_PAGES = f"""
SELECT *, min(page) FILTER (WHERE coalesce(len(items), 0) < 100) OVER listing AS stop_page
FROM (
    SELECT * EXCLUDE (item), if(json_type(item) = 'ARRAY', json_extract(item, '$[*]'), NULL) AS items
    FROM ({_LAST_ATTEMPTS}) WHERE endpoint IN ('pulls', 'files', 'reviews', 'contributors')
)
WINDOW listing AS (PARTITION BY project, endpoint, pr_number)
"""

EXPLODE_PAGES = f"""
SELECT project, endpoint, pr_number,
       row_number() OVER (PARTITION BY project, endpoint, pr_number ORDER BY page, place) AS item_rank, page,
       CASE endpoint WHEN 'pulls' THEN {_json_text("number")} WHEN 'files' THEN {_json_text("filename")}
                     WHEN 'reviews' THEN {_json_text("id")} ELSE {_json_text("login")} END AS item_key,
       item::VARCHAR AS item
FROM (
    SELECT project, endpoint, pr_number, page, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM ({_PAGES}) WHERE stop_page IS NULL OR page <= stop_page
)
"""

INGEST_PR_LIST = f"""
SELECT project, {_json_bigint("number")} AS number, {_PR_FIELDS} FROM ({EXPLODE_PAGES}) WHERE endpoint = 'pulls'
"""

_LISTED = f"(SELECT DISTINCT project, number AS pr_number FROM ({INGEST_PR_LIST}))"

INGEST_PR_DETAILS = f"""
SELECT project, pr_number AS number, {DETAIL_FIELDS}
FROM ({_LAST_ATTEMPTS}) JOIN {_LISTED} USING (project, pr_number)
WHERE endpoint = 'pull' AND page = 1 AND json_type(item) = 'OBJECT'
"""

INGEST_PR_FILES = f"""
SELECT project, pr_number, {select_list(["sha", "filename"], _json_text)},
       {select_list(["additions", "deletions", "changes"], _json_bigint)}, {_json_text("patch")} AS patch
FROM ({EXPLODE_PAGES}) JOIN {_LISTED} USING (project, pr_number) WHERE endpoint = 'files'
"""

INGEST_PR_REVIEWS = f"""
SELECT project, pr_number, {_json_bigint("id")} AS id, {_json_text("user.login")} AS user_login, {_json_text("body")} AS body,
       {_json_timestamp("submitted_at")} AS submitted_at
FROM ({EXPLODE_PAGES}) JOIN {_LISTED} USING (project, pr_number) WHERE endpoint = 'reviews'
"""

INGEST_CONTRIBUTORS = f"""
SELECT project, item_rank, {_json_text("login")} AS login, {_json_bigint("contributions")} AS contributions
FROM ({EXPLODE_PAGES}) WHERE endpoint = 'contributors' AND project IN (SELECT project FROM {_LISTED})
"""

INGEST_REPO_METADATA = f"""
SELECT project, {select_list(["description", "language"], _json_text)}, {select_list(["created_at", "updated_at", "pushed_at"], _json_timestamp)},
       {select_list(["size", "stargazers_count", "open_issues_count"], _json_bigint)}
FROM (
    SELECT project, arg_min(json_extract(item, '$.base.repo'), item_rank) AS item
    FROM ({EXPLODE_PAGES})
    WHERE endpoint = 'pulls' AND pr_number IS NULL AND json_type(item, '$.base.repo') = 'OBJECT'
    GROUP BY project
)
"""

_LISTINGS = f"""
SELECT project, endpoint, pr_number,
       coalesce(max(CASE WHEN items IS NOT NULL THEN 'complete' WHEN status != 200 THEN 'failed' ELSE 'unreadable' END)
                FILTER (WHERE page = stop_page), 'unfinished') AS outcome,
       stop_page,
       coalesce(sum(len(items)) FILTER (WHERE stop_page IS NULL OR page <= stop_page), 0)::BIGINT AS item_count,
       count(*) FILTER (WHERE page > stop_page) AS ignored_pages,
       (sum(attempts) - count(*))::BIGINT AS extra_attempts,
       max(page) AS last_page
FROM ({_PAGES}) GROUP BY project, endpoint, pr_number, stop_page
"""

CRAWL_LISTING_AUDIT = f"SELECT * EXCLUDE (last_page) FROM ({_LISTINGS})"

CRAWL_RESUME_PLAN = f"""
WITH listed AS {_LISTED},
needs AS (
    SELECT project, 'pulls' AS endpoint, NULL::BIGINT AS pr_number FROM api_responses
    UNION SELECT project, 'contributors', NULL FROM listed
    UNION SELECT project, unnest(['pull', 'files', 'reviews']), pr_number FROM listed WHERE pr_number IS NOT NULL
),
progress AS (
    SELECT project, endpoint, pr_number, coalesce(stop_page, last_page + 1) AS next_page, outcome FROM ({_LISTINGS})
    UNION ALL
    SELECT project, endpoint, pr_number, 1,
           CASE WHEN json_type(item) = 'OBJECT' THEN 'complete' WHEN status != 200 THEN 'failed' ELSE 'unreadable' END
    FROM ({_LAST_ATTEMPTS}) WHERE endpoint = 'pull' AND page = 1
)
SELECT needs.*, coalesce(next_page, 1) AS next_page, coalesce(outcome, 'missing') AS reason
FROM needs LEFT JOIN progress ON needs.project = progress.project AND needs.endpoint = progress.endpoint
                             AND needs.pr_number IS NOT DISTINCT FROM progress.pr_number
WHERE outcome IS DISTINCT FROM 'complete'
"""

INGEST_CRAWL_ARCHIVE = f"""
SELECT project, table_name, count(is_row) AS row_count,
       if(table_name = 'contributors', NULL, count(DISTINCT number)) AS pr_count
FROM (
    SELECT project, unnest(['pr_list', 'pr_details', 'pr_files', 'pr_reviews', 'contributors']) AS table_name
    FROM api_responses GROUP BY project
) LEFT JOIN (
    SELECT project, 'pr_list' AS table_name, number, true AS is_row FROM ({INGEST_PR_LIST})
    UNION ALL SELECT project, 'pr_details', number, true FROM ({INGEST_PR_DETAILS})
    UNION ALL SELECT project, 'pr_files', pr_number, true FROM ({INGEST_PR_FILES})
    UNION ALL SELECT project, 'pr_reviews', pr_number, true FROM ({INGEST_PR_REVIEWS})
    UNION ALL SELECT project, 'contributors', NULL, true FROM ({INGEST_CONTRIBUTORS})
) USING (project, table_name)
GROUP BY project, table_name
"""
