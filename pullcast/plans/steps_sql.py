"""DuckDB SQL equivalents of the individual pipeline steps."""

from pullcast.plans import datasets_sql
from pullcast.plans.collect_sql import EXPLODE_PAGES
from pullcast.plans.common_sql import (
    HAS_PROBABILITY,
    select_list,
    finite,
    hours_between,
    null_if_missing,
    utc,
)
from pullcast.plans.datasets_sql import TTC_FEATURES, TTC_ROWS, WIDE_TTC_FEATURES
from pullcast.plans.features_sql import (
    AUTHOR_MERGE_RATE,
    CURATED_PR_FEATURES,
    WIDE_PR_TABLE,
)


def _base_repo_field_sql(column: str) -> str:
    return f"(item ->> '$.base.repo.{column.removeprefix('base_repo_')}')"


_REPOSITORY_TIMESTAMP_COLUMNS = [
    "base_repo_created_at",
    "base_repo_updated_at",
    "base_repo_pushed_at",
]
_REPOSITORY_COUNT_COLUMNS = [
    "base_repo_size",
    "base_repo_stargazers_count",
    "base_repo_open_issues_count",
]

FLATTEN_JSON_FIELDS = f"""
SELECT project, item_key::BIGINT AS number, item ->> '$.user.login' AS user_login,
       {select_list(["base_repo_description", "base_repo_language"], _base_repo_field_sql)},
       {select_list(_REPOSITORY_TIMESTAMP_COLUMNS, lambda name: utc(_base_repo_field_sql(name)))},
       {select_list(_REPOSITORY_COUNT_COLUMNS, lambda name: _base_repo_field_sql(name) + "::BIGINT")}
FROM ({EXPLODE_PAGES}) WHERE endpoint = 'pulls'
"""

FILTER_CLOSED = """
SELECT project, number, user_login, created_at, updated_at, merged_at, closed_at, merged_at IS NOT NULL AS merged
FROM pr_list WHERE state = 'closed'
"""

TEXT_LENGTHS = f"""
SELECT project, number, length({null_if_missing("title")}) AS title_length,
       coalesce(length({null_if_missing("body")}), 0) AS body_length
FROM pr_list
"""

HOURS_BETWEEN = f"""
SELECT project, number, {hours_between("created_at", "updated_at")} AS last_pr_update,
       {hours_between("created_at", "closed_at")} AS ttc_hours
FROM pr_info_add_conversation
"""

JOIN_PR_ATTRIBUTES = """
SELECT project, number, pr_list.state, additions, deletions, changed_files
FROM pr_list JOIN pr_details USING (project, number)
"""

JOIN_CONTRIBUTIONS = """
SELECT pr.project, number, user_login, coalesce(contributions, 0) AS contributions
FROM pr_list pr LEFT JOIN contributors person ON person.project = pr.project AND login = user_login
"""

JOIN_BACK_AGGREGATE = f"""
SELECT project, number, user_login, closed_prs, merged_prs, merge_proportion
FROM pr_list JOIN ({AUTHOR_MERGE_RATE}) USING (project, user_login) WHERE state = 'closed'
"""

LAST_ACTIVITY_LAG = f"""
SELECT project, number, created_at, (
    SELECT max({hours_between("pr.created_at", utc("comment.updated_at"))}) FROM pr_comment_info comment
    WHERE comment.project = pr.project AND belong_to_pr = number
) AS last_comment_update
FROM pr_info_add_conversation pr
"""

SORT_BY_NUMBER = f"""
SELECT *, row_number() OVER (PARTITION BY project ORDER BY number) AS row_rank FROM ({CURATED_PR_FEATURES})
"""

RESOLVE_JOIN_SUFFIXES = f"SELECT * EXCLUDE (comments_y) RENAME (comments_x AS comments) FROM ({WIDE_PR_TABLE})"

FILTER_TTC_RANGE = f"""
SELECT project, number, created_at, closed_at, ttc_hours, log_ttc_hours
FROM ({datasets_sql.with_ttc_labels("FROM pr_info_add_conversation")})
"""

LOG_DURATIONS = f"""
SELECT project, number, ttc_hours, log_ttc_hours, last_pr_update, log_last_pr_update,
       last_comment_update, log_last_comment_update
FROM ({TTC_ROWS})
"""

SELECT_NUMERIC_FEATURES = f"""
SELECT project, number, {select_list([*WIDE_TTC_FEATURES[:-3], "merged", *WIDE_TTC_FEATURES[-3:]], finite)}
FROM ({WIDE_PR_TABLE})
"""

COLUMN_MEDIANS = f"""
SELECT feature, median(value) AS median_value
FROM (
    SELECT unnest({WIDE_TTC_FEATURES}) AS feature, unnest([{", ".join(map(finite, WIDE_TTC_FEATURES))}]) AS value
    FROM ({WIDE_PR_TABLE})
) WHERE value IS NOT NULL GROUP BY feature
"""

IMPUTE_MEDIAN = f"""
SELECT time_rank, project, number, split, ttc_hours, log_ttc_hours, {", ".join(TTC_FEATURES)}
FROM ({datasets_sql.filled(TTC_ROWS, TTC_FEATURES)})
"""

THRESHOLD_SCORES = f"""
SELECT model, project, number, merged, probability, (probability > 0.5)::INT AS predicted
FROM model_scores WHERE {HAS_PROBABILITY}
"""
