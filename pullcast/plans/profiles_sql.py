"""DuckDB SQL equivalents of the exact (non-approximate) profiling jobs."""

from pullcast.plans import datasets_sql
from pullcast.plans.common_sql import finite, hours_between
from pullcast.plans.datasets_sql import (
    BY_PROJECT,
    WIDE_TTC_FEATURES,
    split,
    with_ttc_labels,
)
from pullcast.plans.evaluation_sql import histogram
from pullcast.plans.features_sql import (
    CRAWLED_PR_FEATURES,
    CURATED_PR_FEATURES,
    WIDE_PR_TABLE,
)

_HOURS_TO_CLOSE = hours_between("created_at", "closed_at")

_TTC_MEASURES = f"""
SELECT project, unnest(['ttc_hours', 'log_ttc_hours']) AS measure, unnest([ttc_hours, log_ttc_hours]) AS value
FROM ({with_ttc_labels("FROM pr_info_add_conversation", "'inf'::DOUBLE")})
"""

LATEST_PRS = """
SELECT project, row_number() OVER (PARTITION BY project ORDER BY created_at DESC, number DESC) AS newest_rank,
       number, created_at
FROM pr_list QUALIFY newest_rank <= 200
"""

TOP_CONTRIBUTORS = """
SELECT project,
       row_number() OVER (PARTITION BY project ORDER BY contributions DESC, login NULLS LAST) AS contributor_rank,
       login, contributions
FROM contributors QUALIFY contributor_rank <= 10
"""

DESCRIBE_TARGET = f"""
SELECT project, measure, count(*) AS row_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM ({_TTC_MEASURES}) GROUP BY ALL
"""

TTC_HISTOGRAM = histogram(_TTC_MEASURES, "measure", 50)

MISSING_VALUE_COUNTS = f"""
SELECT project, feature, count(*) - count(value) AS missing_count, count(*) AS row_count
FROM (
    SELECT project, unnest({WIDE_TTC_FEATURES}) AS feature,
           unnest([{", ".join(map(finite, WIDE_TTC_FEATURES))}]) AS value
    FROM ({datasets_sql.WIDE_TTC_ROWS})
) GROUP BY ALL HAVING missing_count > 0
"""

CLASS_BALANCE = f"""
SELECT *, max(class_share) OVER (PARTITION BY split) AS majority_baseline
FROM (
    SELECT split, merged, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY split) AS class_share
    FROM ({datasets_sql.CLASSIFICATION_DATASET}) GROUP BY split, merged
)
"""

SPLIT_SUMMARY = f"""
SELECT project, split, count(*) AS row_count, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM ({split(datasets_sql.MULTITASK_ROWS, BY_PROJECT)}) GROUP BY project, split
QUALIFY count(*) OVER ({BY_PROJECT}) = 2
"""

ROW_FUNNEL = f"""
SELECT project, loaded_rows, count(*) AS joined_rows, count({_HOURS_TO_CLOSE}) AS timed_rows,
       count(*) FILTER (WHERE closed_at >= created_at) AS nonnegative_rows,
       count(*) FILTER (WHERE closed_at BETWEEN created_at AND created_at + INTERVAL 1000 HOUR) AS capped_rows
FROM ({WIDE_PR_TABLE}) JOIN (SELECT project, count(*) AS loaded_rows FROM pr_info GROUP BY ALL) USING (project)
GROUP BY project, loaded_rows
"""

COMPARE_PROJECTS = f"""
SELECT origin, project, count(*) AS row_count, avg(merged::INT) AS merge_rate,
       count(last_comment_update) / count(*) AS activity_share,
       median({_HOURS_TO_CLOSE}) FILTER (WHERE {_HOURS_TO_CLOSE} BETWEEN 0 AND 1000) AS median_ttc_hours,
       median(additions::DOUBLE) AS median_additions
FROM (
    SELECT 'crawled' AS origin, * FROM ({CRAWLED_PR_FEATURES})
    UNION ALL BY NAME SELECT 'curated' AS origin, * FROM ({CURATED_PR_FEATURES})
) GROUP BY origin, project
"""
