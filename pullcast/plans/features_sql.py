"""DuckDB SQL equivalents of the feature jobs."""

from pullcast.plans import collect_sql
from pullcast.plans.common_sql import select_list, hours_between, null_if_missing, utc


def _crawled_features_sql(
    pr_list: str, pr_details: str, pr_reviews: str, contributors: str
) -> str:
    return f"""
    WITH taken AS (
        SELECT *, avg((merged_at IS NOT NULL)::INT) OVER (PARTITION BY project, user_login) AS merge_proportion
        FROM {pr_list} WHERE state = 'closed' AND {null_if_missing("user_login")} IS NOT NULL
    ),
    lags AS (
        SELECT taken.project, number, max({hours_between("created_at", "submitted_at")}) AS last_comment_update
        FROM taken JOIN {pr_reviews} reviews ON reviews.project = taken.project AND pr_number = number GROUP BY ALL
    )
    SELECT pr.project, pr.number, length({null_if_missing("pr.title")}) AS title_length,
           coalesce(length({null_if_missing("pr.body")}), 0) AS body_length,
           pr.created_at, pr.updated_at, pr.merged_at, pr.closed_at, pr.merged_at IS NOT NULL AS merged,
           merge_proportion, {hours_between("pr.created_at", "pr.updated_at")} AS last_pr_update,
           additions, deletions, changed_files, coalesce(contributions, 0) AS contributions, last_comment_update
    FROM taken pr
    JOIN {pr_details} details USING (project, number)
    LEFT JOIN lags USING (project, number)
    LEFT JOIN {contributors} people ON people.project = pr.project AND people.login = pr.user_login
    """


def _curated_features_sql(join_type: str) -> str:
    return f"""
    SELECT project, number, created_at, updated_at, merged_at, closed_at, merged, additions, deletions,
           {hours_between("created_at", "updated_at")} AS last_pr_update,
           title_length, body_length, files_added, files_deleted, files_updated, changes_per_week, merge_proportion,
           {hours_between("created_at", "commented_at")} AS last_comment_update
    FROM pr_info_add_conversation
    {join_type} JOIN pr_features USING (project, number)
    {join_type} JOIN author_features USING (project, number)
    LEFT JOIN (
        SELECT project, belong_to_pr AS number, max({utc("updated_at")}) AS commented_at
        FROM pr_comment_info GROUP BY ALL
    ) USING (project, number)
    WHERE state = 'closed'
    """


CRAWLED_PR_FEATURES = _crawled_features_sql(
    "pr_list", "pr_details", "pr_reviews", "contributors"
)
CURATED_PR_FEATURES = _curated_features_sql("INNER")
CURATED_PR_FEATURES_LEFT = _curated_features_sql("LEFT")

ARCHIVE_TO_FEATURES = _crawled_features_sql(
    f"({collect_sql.INGEST_PR_LIST})",
    f"({collect_sql.INGEST_PR_DETAILS})",
    f"({collect_sql.INGEST_PR_REVIEWS})",
    f"({collect_sql.INGEST_CONTRIBUTORS})",
)

REPLACE_PROJECT_FEATURES = f"""
WITH recrawled AS ({ARCHIVE_TO_FEATURES})
SELECT * FROM recrawled
UNION ALL SELECT * FROM ({CRAWLED_PR_FEATURES}) WHERE project NOT IN (SELECT project FROM recrawled)
"""

WIDE_PR_TABLE = """
SELECT project, number, project_id, author_id, info.created_at, info.comments AS comments_x, commits,
       title_length, body_length, files_added, files_deleted, files_updated, changes_per_week, merge_proportion,
       state, updated_at, merged_at, closed_at, merged, conversation.comments AS comments_y, additions, deletions
FROM pr_info info
LEFT JOIN pr_features USING (project, number)
LEFT JOIN author_features USING (project, number)
LEFT JOIN pr_info_add_conversation conversation USING (project, number)
"""

NORMALIZE_TIMESTAMPS = f"""
SELECT * EXCLUDE (texts), texts - (created_at IS NOT NULL)::INT - (updated_at IS NOT NULL)::INT AS unreadable
FROM (
    SELECT id, project, belong_to_pr, (created_at IS NOT NULL)::INT + (updated_at IS NOT NULL)::INT AS texts,
           {select_list(["created_at", "updated_at"], utc)}
    FROM pr_comment_info
)
"""

AUTHOR_MERGE_RATE = """
SELECT project, user_login, count(*) AS closed_prs, count(merged_at) AS merged_prs,
       count(merged_at) / count(*) AS merge_proportion
FROM pr_list WHERE state = 'closed' AND user_login IS NOT NULL GROUP BY ALL
"""

PR_REVIEW_LAGS = f"""
SELECT pr.project, number, created_at, id AS review_id, review.user_login AS reviewer, submitted_at,
       {hours_between("created_at", "submitted_at")} AS lag_hours
FROM pr_list pr LEFT JOIN pr_reviews review ON review.project = pr.project AND pr_number = number
WHERE state = 'closed'
"""

_LATEST_LISTED_PRS = """
    SELECT *, coalesce(state = 'closed' AND closed_at >= created_at, false) AS finished FROM pr_list
    QUALIFY row_number() OVER (
        PARTITION BY project, number
        ORDER BY updated_at DESC NULLS LAST, state DESC NULLS LAST, title DESC NULLS LAST, user_login DESC NULLS LAST,
                 body DESC NULLS LAST, created_at DESC NULLS LAST, closed_at DESC NULLS LAST, merged_at DESC NULLS LAST
    ) = 1
"""

PR_HISTORY_FEATURES = f"""
WITH prs AS ({_LATEST_LISTED_PRS}),
pairs AS (
    SELECT pr.project, pr.number, pr.user_login, pr.created_at, older.user_login = pr.user_login AS own,
           older.finished AND older.closed_at < pr.created_at AS settled, older.merged_at IS NOT NULL AS merged,
           {hours_between("older.created_at", "older.closed_at")} AS hours_open
    FROM prs pr LEFT JOIN (FROM prs WHERE finished OR state = 'open') older
        ON older.project = pr.project AND older.created_at < pr.created_at
)
SELECT project, number, user_login, created_at, count(*) FILTER (WHERE NOT settled) AS open_backlog,
       if(user_login IS NULL, NULL, count(*) FILTER (WHERE own)) AS author_opened,
       if(user_login IS NULL, NULL, count(*) FILTER (WHERE own AND settled)) AS author_closed,
       avg(merged::INT) FILTER (WHERE own AND settled) AS author_merge_share,
       avg(hours_open) FILTER (WHERE own AND settled) AS author_mean_hours
FROM pairs GROUP BY project, number, user_login, created_at
"""

REVIEWER_HISTORY_FEATURES = f"""
WITH answers AS (
    SELECT pr.project, pr.number, review.user_login AS reviewer, pr.user_login AS author, state, finished, created_at,
           closed_at, count(DISTINCT id) AS review_count, min(submitted_at) AS first_review_at
    FROM ({_LATEST_LISTED_PRS}) pr JOIN pr_reviews review ON review.project = pr.project AND review.pr_number = pr.number
    WHERE review.user_login IS NOT NULL AND submitted_at IS NOT NULL
        AND review.user_login IS DISTINCT FROM pr.user_login
    GROUP BY ALL
)
SELECT own.project, own.number, own.reviewer, own.review_count, own.first_review_at,
       {hours_between("own.created_at", "own.first_review_at")} AS response_hours, count(older.number) AS earlier_prs,
       avg({hours_between("older.created_at", "older.first_review_at")}) AS earlier_mean_hours,
       if(own.author IS NULL, NULL, count(*) FILTER (WHERE older.author = own.author)) AS earlier_with_author,
       count(*) FILTER (WHERE older.state = 'open' OR older.finished AND older.closed_at >= own.first_review_at)
           AS open_load
FROM answers own LEFT JOIN answers older
    ON older.project = own.project AND older.reviewer = own.reviewer AND older.first_review_at < own.first_review_at
GROUP BY own.project, own.number, own.reviewer, own.review_count, own.first_review_at, own.created_at, own.author
"""

PR_FILE_FEATURES = f"""
WITH prs AS (
    SELECT project, number, min(created_at) AS created_at FROM ({collect_sql.INGEST_PR_LIST})
    WHERE number IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
),
files AS (
    SELECT prs.project, number, created_at, filename, coalesce(max(changes), 0) AS lines,
           regexp_extract(filename, '(?s)^(.*)/', 1) AS folder,
           translate(regexp_extract(filename, '[.]([^./]*)$', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS type
    FROM prs JOIN ({collect_sql.INGEST_PR_FILES}) item ON item.project = prs.project AND pr_number = number
    WHERE filename IS NOT NULL GROUP BY prs.project, number, created_at, filename
),
known AS (
    SELECT *, rank() OVER (PARTITION BY project, filename ORDER BY created_at) - 1 AS earlier,
           sum(lines) OVER (PARTITION BY project, number, type) AS type_lines
    FROM files
)
SELECT project, number, created_at, count(filename) AS file_count, coalesce(sum(lines), 0)::BIGINT AS changed_lines,
       count(DISTINCT folder) AS folder_count, count(DISTINCT type) AS type_count,
       first(type ORDER BY type_lines DESC, type) AS main_type, coalesce(sum(earlier), 0)::BIGINT AS earlier_changes,
       count(*) FILTER (WHERE earlier = 0) AS first_seen_files
FROM prs LEFT JOIN known USING (project, number, created_at) GROUP BY project, number, created_at
"""
