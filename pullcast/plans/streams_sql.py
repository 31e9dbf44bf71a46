"""DuckDB SQL reference queries for the final output tables of the streaming jobs."""

from pullcast.plans.collect_sql import DETAIL_FIELDS
from pullcast.plans.common_sql import (
    HAS_PROBABILITY,
    select_list,
    finite,
    hours_between,
)
from pullcast.plans.datasets_sql import MULTITASK_FEATURES, MULTITASK_ROWS, statistics
from pullcast.plans.networks_sql import scoring_sql

STREAM_INGEST_PR_DETAILS = f"""
SELECT project, pr_number AS number, {DETAIL_FIELDS}, response_id
FROM (SELECT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON AS item FROM api_responses)
WHERE endpoint = 'pull' AND pr_number IS NOT NULL AND status = 200 AND json_type(item) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY project, pr_number ORDER BY response_id DESC) = 1
"""

STREAM_LAST_REVIEW_LAG = f"""
SELECT pr.project, number, count(DISTINCT id) AS review_count, max(submitted_at) AS last_submitted_at,
       {hours_between("min(created_at)", "max(submitted_at)")} AS last_comment_update
FROM pr_list pr JOIN pr_reviews review ON review.project = pr.project AND pr_number = number
GROUP BY pr.project, number
"""

STREAM_AUTHOR_MERGE_RATE = """
SELECT project, user_login, count(DISTINCT number) AS closed_prs,
       count(DISTINCT number) FILTER (WHERE merged_at IS NOT NULL) AS merged_prs,
       merged_prs / closed_prs AS merge_proportion
FROM pr_list WHERE state = 'closed' AND user_login IS NOT NULL GROUP BY project, user_login
"""


def _preprocessed_feature_sql(name: str) -> str:
    scaled_value_sql = (
        f"(coalesce({finite(name)}, median_value) - train_mean) / train_scale"
    )
    return f"(SELECT {scaled_value_sql} FROM fitted WHERE feature = '{name}')"


_OPEN_PRS = f"""
WITH fitted AS MATERIALIZED ({statistics(MULTITASK_ROWS, MULTITASK_FEATURES)})
SELECT DISTINCT project, number, {select_list(MULTITASK_FEATURES, _preprocessed_feature_sql)}
FROM pr_info_add_conversation
LEFT JOIN pr_features USING (project, number) LEFT JOIN author_features USING (project, number)
WHERE state = 'open'
"""

STREAM_SCORE_OPEN_PRS = f"""
SELECT project, number, probability, predicted_log_ttc, predicted_hours FROM ({scoring_sql(_OPEN_PRS)})
"""

STREAM_MODEL_METRICS = f"""
SELECT model, scored_at::DATE AS score_date, count(*) AS row_count,
       avg((merged = (probability > 0.5))::INT) FILTER (WHERE {HAS_PROBABILITY}) AS accuracy,
       avg(abs(ttc_hours - (exp(predicted_log_ttc) - 1)))
           FILTER (WHERE isfinite(ttc_hours) AND ttc_hours >= 0 AND isfinite(predicted_log_ttc)) AS mae_hours
FROM model_scores GROUP BY model, score_date
"""
