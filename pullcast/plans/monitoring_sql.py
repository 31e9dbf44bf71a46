"""DuckDB SQL equivalents of the monitoring jobs."""

from pullcast.plans.common_sql import HAS_PROBABILITY, finite, hours_between
from pullcast.plans.datasets_sql import BY_PROJECT, MERGE_FEATURES, MERGE_ROWS, split

FEATURE_DRIFT = f"""
SELECT project, feature, count(train) AS train_values, count(test) AS test_values,
       count(*) FILTER (WHERE split = 'train') - train_values AS train_gaps,
       count(*) FILTER (WHERE split = 'test') - test_values AS test_gaps, max(gap) AS distance,
       distance > 1.628 * sqrt(1 / train_values + 1 / test_values) AS has_drifted
FROM (
    SELECT *, if(split = 'train', value, NULL) AS train, if(split = 'test', value, NULL) AS test,
           abs(count(train) OVER upwards / nullif(count(train) OVER whole, 0)
               - count(test) OVER upwards / nullif(count(test) OVER whole, 0)) AS gap
    FROM (
        SELECT project, split, unnest({MERGE_FEATURES}) AS feature,
               unnest([{", ".join(map(finite, MERGE_FEATURES))}]) AS value
        FROM ({split(MERGE_ROWS, BY_PROJECT)})
    ) WINDOW whole AS (PARTITION BY project, feature), upwards AS (PARTITION BY project, feature ORDER BY value)
) GROUP BY project, feature
"""

MERGE_CALIBRATION = f"""
SELECT *, sum(row_count * abs(mean_probability - merge_rate)) OVER own / sum(row_count) OVER own AS calibration_error
FROM (
    SELECT model, least(floor(probability * 10) + 1, 10)::INT AS bin, count(*) AS row_count,
           avg(probability) AS mean_probability, avg(merged::INT) AS merge_rate
    FROM model_scores WHERE merged IS NOT NULL AND {HAS_PROBABILITY} GROUP BY ALL
) WINDOW own AS (PARTITION BY model)
"""

OPEN_PR_SURVIVAL = f"""
WITH prs AS (
    SELECT *, coalesce(state = 'closed' AND closed_at >= created_at, false) AS has_closed
    FROM pr_list WHERE number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY project, number ORDER BY updated_at DESC, state DESC, created_at DESC, closed_at DESC
    ) = 1
), lifetimes AS (
    SELECT *, {hours_between("created_at", "if(has_closed, closed_at, last_seen_at)")} AS lifetime
    FROM (SELECT *, max(greatest(created_at, updated_at)) OVER ({BY_PROJECT}) AS last_seen_at FROM prs)
    WHERE (has_closed OR state = 'open') AND lifetime IS NOT NULL
), one_by_one AS (
    SELECT *, row_number() OVER ({BY_PROJECT} ORDER BY lifetime DESC, has_closed) AS at_risk FROM lifetimes
)
SELECT project, horizon_hours, count(*) AS pr_count,
       count(*) FILTER (WHERE has_closed AND lifetime <= horizon_hours) AS closed_count,
       count(*) FILTER (WHERE lifetime > horizon_hours) AS watched_longer,
       product(if(has_closed AND lifetime <= horizon_hours, 1 - 1 / at_risk, 1)) AS open_share
FROM (SELECT *, unnest([24, 168, 720, 8760])::DOUBLE AS horizon_hours FROM one_by_one) GROUP BY ALL
"""
