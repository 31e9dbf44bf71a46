"""DuckDB SQL equivalents of the evaluation jobs."""

from pullcast.plans.common_sql import HAS_PROBABILITY

_TTC_SCORES = """(
    SELECT *, exp(predicted_log_ttc) - 1 AS predicted_hours, ttc_hours - predicted_hours AS residual
    FROM model_scores WHERE isfinite(ttc_hours) AND ttc_hours >= 0 AND isfinite(predicted_log_ttc)
)"""

_MERGE_SCORES = f"""(
    SELECT *, merged::INT AS actual, (probability > 0.5)::INT AS predicted
    FROM model_scores WHERE merged IS NOT NULL AND {HAS_PROBABILITY}
)"""

_R2 = """
CASE WHEN count(*) = 1 THEN NULL
     WHEN min(ttc_hours) = max(ttc_hours) THEN bool_and(residual = 0)::DOUBLE
     ELSE 1 - avg(residual * residual) / var_pop(ttc_hours) END
"""

_CONFUSION_AGGREGATES = """
count(*) FILTER (WHERE NOT merged AND probability <= 0.5) AS tn,
count(*) FILTER (WHERE NOT merged AND probability > 0.5) AS fp,
count(*) FILTER (WHERE merged AND probability <= 0.5) AS fn,
count(*) FILTER (WHERE merged AND probability > 0.5) AS tp
"""

_CONFUSION_COUNTS = f"(SELECT model, project, count(*) AS row_count, {_CONFUSION_AGGREGATES} FROM {_MERGE_SCORES} GROUP BY ALL)"


def _precision_recall_f1(
    true_positives: str, false_positives: str, false_negatives: str
) -> str:
    return f"""
    coalesce({true_positives} / nullif({true_positives} + {false_positives}, 0), 0) AS precision_score,
    coalesce({true_positives} / nullif({true_positives} + {false_negatives}, 0), 0) AS recall_score,
    coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    """


def _threshold_sweep(group_cols: str) -> str:
    return f"""(
        SELECT {group_cols}, probability AS threshold, sum(actual) AS hits, sum(1 - actual) AS misses,
               row_number() OVER downwards AS place,
               sum(hits) OVER downwards AS true_positives, sum(misses) OVER downwards AS false_positives,
               true_positives / (true_positives + false_positives) AS precision_score,
               true_positives / nullif(sum(hits) OVER (PARTITION BY {group_cols}), 0) AS tpr,
               false_positives / nullif(sum(misses) OVER (PARTITION BY {group_cols}), 0) AS fpr,
               coalesce(lead(hits) OVER downwards = hits AND lead(misses) OVER downwards = misses, false) AS repeats
        FROM {_MERGE_SCORES} GROUP BY {group_cols}, probability
        WINDOW downwards AS (PARTITION BY {group_cols} ORDER BY probability DESC)
    )"""


def histogram(source: str, group_cols: str, bins: int) -> str:
    """Build a query that computes an equal-width histogram of the ``value`` column for each group."""
    return f"""
    WITH measured AS ({source}),
    ranges AS (
        SELECT {group_cols}, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
               max(value) + if(min(value) = max(value), 0.5, 0) AS high
        FROM measured GROUP BY ALL
    ),
    counts AS (
        SELECT {group_cols}, least(floor((value - low) / (high - low) * {bins}), {bins - 1}) AS bin, count(*) AS found
        FROM measured JOIN ranges USING ({group_cols}) GROUP BY ALL
    )
    SELECT {group_cols}, bin::INT AS bin, low + (high - low) * bin / {bins} AS bin_start,
           low + (high - low) * (bin + 1) / {bins} AS bin_end, coalesce(found, 0) AS row_count
    FROM (SELECT *, unnest(range({bins})) AS bin FROM ranges) LEFT JOIN counts USING ({group_cols}, bin)
    """


REGRESSION_METRICS = f"""
SELECT model, project, count(*) AS row_count, avg(abs(residual)) AS mae, mae / 24 AS mae_days,
       avg(residual * residual) AS mse, sqrt(mse) AS rmse, {_R2} AS r2
FROM {_TTC_SCORES} GROUP BY model, project
"""

METRICS_BY_TTC_RANGE = f"""
SELECT model,
       CASE WHEN ttc_hours < 24 THEN '0-24' WHEN ttc_hours < 168 THEN '24-168'
            WHEN ttc_hours < 720 THEN '168-720' ELSE '720+' END AS ttc_range,
       count(*) AS row_count, avg(abs(residual)) AS mae, {_R2} AS r2
FROM {_TTC_SCORES} GROUP BY model, ttc_range
"""

PREDICTION_RESIDUALS = f"""
SELECT model, project, number, ttc_hours, predicted_hours, residual, abs(residual) AS abs_error FROM {_TTC_SCORES}
"""

_SCORE_MEASURES = f"""
SELECT model, 'residual' AS measure, residual AS value FROM {_TTC_SCORES} WHERE isfinite(residual)
UNION ALL SELECT model, 'abs_error', abs(residual) FROM {_TTC_SCORES} WHERE isfinite(residual)
UNION ALL SELECT model, 'probability', probability FROM model_scores WHERE {HAS_PROBABILITY}
"""
PREDICTION_HISTOGRAMS = histogram(_SCORE_MEASURES, "model, measure", 30)

VALIDATION_LOSS = f"""
SELECT model, project, coalesce(ttc_rows, 0) AS ttc_rows, mse_loss, coalesce(merge_rows, 0) AS merge_rows, bce_loss,
       mse_loss + bce_loss AS total_loss
FROM (SELECT DISTINCT model, project FROM model_scores)
LEFT JOIN (
    SELECT model, project, count(*) AS ttc_rows, avg(pow(ln(1 + ttc_hours) - predicted_log_ttc, 2)) AS mse_loss
    FROM {_TTC_SCORES} GROUP BY ALL
) USING (model, project)
LEFT JOIN (
    SELECT model, project, count(*) AS merge_rows,
           avg(-ln(greatest(if(merged, probability, 1 - probability), exp(-100)))) AS bce_loss
    FROM {_MERGE_SCORES} GROUP BY ALL
) USING (model, project)
"""

MULTITASK_METRICS = f"""
SELECT model, if(metric IN ('mae', 'mse'), 'ttc', 'merge') AS task, metric, metric_value
FROM (
    SELECT model, {_precision_recall_f1("tp", "fp", "fn")},
           unnest(['tn', 'fp', 'fn', 'tp', 'accuracy', 'precision', 'recall', 'f1', 'mae', 'mse']) AS metric,
           unnest([tn, fp, fn, tp, (tn + tp) / size, precision_score, recall_score, f1_score, mae, mse]) AS metric_value
    FROM (
        SELECT model, count(*) AS size, {_CONFUSION_AGGREGATES}, avg(abs(residual)) AS mae, avg(residual * residual) AS mse
        FROM {_TTC_SCORES} WHERE merged IS NOT NULL AND {HAS_PROBABILITY} GROUP BY model
    )
)
"""

COMPARE_MODELS = f"""
SELECT *, row_number() OVER (PARTITION BY project, task ORDER BY if(task = 'ttc', score, -score), model)::INT
          AS model_rank
FROM (
    SELECT project, 'ttc' AS task, model, count(*) AS row_count, avg(abs(residual)) AS score,
           avg(abs(ttc_hours - mean_hours)) AS baseline
    FROM (SELECT *, avg(ttc_hours) OVER (PARTITION BY project, model) AS mean_hours FROM {_TTC_SCORES}) GROUP BY ALL
    UNION ALL
    SELECT project, 'merge', model, row_count, (tn + tp) / row_count, greatest(tp + fn, tn + fp) / row_count
    FROM {_CONFUSION_COUNTS}
)
"""

CONFUSION_MATRIX = f"""
SELECT model, project, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([tn, fp, fn, tp]) AS row_count
FROM {_CONFUSION_COUNTS}
"""

BINARY_METRICS = f"""
SELECT model, project, row_count, (tn + tp) / row_count AS accuracy, {_precision_recall_f1("tp", "fp", "fn")} FROM {_CONFUSION_COUNTS}
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model, project, 'merged' AS entry, {_precision_recall_f1("tp", "fp", "fn")}, tp + fn AS support,
           (tn + tp) / row_count AS accuracy FROM {_CONFUSION_COUNTS}
    UNION ALL
    SELECT model, project, 'not_merged', {_precision_recall_f1("tn", "fn", "fp")}, tn + fp, (tn + tp) / row_count
    FROM {_CONFUSION_COUNTS}
)
SELECT * FROM classes
UNION ALL
SELECT model, project, 'macro_avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT,
       accuracy
FROM classes GROUP BY model, project, accuracy
UNION ALL
SELECT model, project, 'weighted_avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT, accuracy
FROM classes GROUP BY model, project, accuracy
"""

ROC_CURVE = f"""
WITH sweep AS {_threshold_sweep("model")}
SELECT model, row_number() OVER (PARTITION BY model ORDER BY place) AS point_rank, threshold,
       false_positives::BIGINT AS false_positives, true_positives::BIGINT AS true_positives, fpr, tpr
FROM sweep WHERE place = 1 OR NOT repeats
UNION ALL SELECT model, 0, NULL, 0, 0, 0 * fpr, 0 * tpr FROM sweep WHERE place = 1
"""

ROC_AUC = f"""
SELECT model, project, sum(actual)::BIGINT AS positives, sum(1 - actual)::BIGINT AS negatives,
       (sum(actual * middle_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_area
FROM (
    SELECT *, rank() OVER (PARTITION BY model, project ORDER BY probability)
              + (count(*) OVER (PARTITION BY model, project, probability) - 1) / 2 AS middle_rank
    FROM {_MERGE_SCORES}
) GROUP BY model, project
"""

PRECISION_RECALL_CURVE = f"""
WITH sweep AS {_threshold_sweep("model")}
SELECT model, place AS point_rank, threshold, precision_score, tpr AS recall_score FROM sweep
UNION ALL SELECT model, 0, NULL, 1, 0 FROM sweep WHERE place = 1
"""

PRECISION_RECALL_AUC = f"""
SELECT model, project, sum(hits + misses)::BIGINT AS row_count, sum(hits)::BIGINT AS positives, sum(area) AS pr_area
FROM (
    SELECT *, (tpr - lag(tpr, 1, 0) OVER curve) * (precision_score + lag(precision_score, 1, 1) OVER curve) / 2 AS area
    FROM {_threshold_sweep("model, project")} WINDOW curve AS (PARTITION BY model, project ORDER BY place)
) GROUP BY model, project
"""

SCORE_DENSITY = f"""
WITH scores AS (SELECT model, probability FROM model_scores WHERE {HAS_PROBABILITY}),
grid AS (
    SELECT *, low + (high - low) * grid_index / 199 AS grid_value
    FROM (
        SELECT model, min(probability) AS low, max(probability) AS high,
               stddev_samp(probability) * pow(count(*), -0.2) AS bandwidth, unnest(range(200))::INT AS grid_index
        FROM scores GROUP BY model HAVING low < high
    )
)
SELECT model, grid_index, grid_value, bandwidth,
       avg(exp(-pow((grid_value - probability) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
FROM grid JOIN scores USING (model) GROUP BY model, grid_index, grid_value, bandwidth
"""

CHOOSE_MERGE_THRESHOLD = f"""
WITH cutoffs AS (
    SELECT model, list(scored_at ORDER BY scored_at)[(4 * count(*) + 4) // 5] AS cutoff_at
    FROM {_MERGE_SCORES} GROUP BY model
),
dated AS (SELECT *, scored_at > cutoff_at AS is_test FROM {_MERGE_SCORES} JOIN cutoffs USING (model)),
tried AS (
    SELECT model, probability AS threshold,
           2 * sum(actual) OVER down / (count(*) OVER down + sum(actual) OVER (PARTITION BY model)) AS tune_f1
    FROM dated WHERE NOT is_test WINDOW down AS (PARTITION BY model ORDER BY probability DESC)
),
best AS (FROM tried QUALIFY row_number() OVER (PARTITION BY model ORDER BY tune_f1 DESC, threshold DESC) = 1),
counts AS (
    SELECT model, cutoff_at, count(*) FILTER (WHERE NOT is_test) AS tune_rows,
           count(*) FILTER (WHERE is_test) AS test_rows, threshold, tune_f1,
           count(*) FILTER (WHERE is_test AND merged) AS positives,
           count(*) FILTER (WHERE is_test AND probability >= threshold) AS calls,
           count(*) FILTER (WHERE is_test AND probability >= threshold AND merged) AS hits,
           count(*) FILTER (WHERE is_test AND probability > 0.5) AS default_calls,
           count(*) FILTER (WHERE is_test AND probability > 0.5 AND merged) AS default_hits
    FROM dated JOIN best USING (model) GROUP BY ALL
)
SELECT model, cutoff_at, tune_rows, test_rows, threshold, tune_f1, hits / greatest(calls, 1) AS test_precision,
       hits / greatest(positives, 1) AS test_recall, 2 * hits / greatest(calls + positives, 1) AS test_f1,
       2 * default_hits / greatest(default_calls + positives, 1) AS default_f1
FROM counts
"""
