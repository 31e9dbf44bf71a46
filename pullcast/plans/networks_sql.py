"""DuckDB SQL for scoring with the saved multitask network."""

from pullcast.plans.datasets_sql import (
    MULTITASK_DATASET,
    MULTITASK_FEATURES,
    PER_PROJECT_DATASET,
)


def _layer(name: str, inputs: str, lower_bound: str = "0") -> str:
    units = f"(SELECT list([bias] || weights ORDER BY unit)::DOUBLE[][] FROM model_weights WHERE layer = '{name}')"
    return f"list_transform({units}, lambda unit: greatest({lower_bound}, unit[1] + list_dot_product(unit[2:], {inputs})))"


def scoring_sql(source: str) -> str:
    """Build a query that adds the network's predictions to ``source``, whose features must already be scaled."""
    query = f"SELECT *, [{', '.join(MULTITASK_FEATURES)}] AS hidden0 FROM ({source})"
    for depth in (1, 2, 3):
        query = f"SELECT *, {_layer(f'hidden{depth}', f'hidden{depth - 1}')} AS hidden{depth} FROM ({query})"
    merge_head, ttc_head = (
        _layer(head, "hidden0 || hidden3", "'-inf'::DOUBLE")
        for head in ("merge_head", "ttc_head")
    )
    return f"""
    SELECT *, (probability > 0.5)::INT AS predicted, exp(predicted_log_ttc) - 1 AS predicted_hours
    FROM (SELECT *, 1 / (1 + exp(-{merge_head}[1])) AS probability, {ttc_head}[1] AS predicted_log_ttc FROM ({query}))
    """


SCORE_SAVED_MODEL = f"""
SELECT time_rank, project, number, probability, predicted, predicted_log_ttc, predicted_hours
FROM ({scoring_sql(MULTITASK_DATASET)})
"""

CROSS_PROJECT_EVAL = f"""
SELECT project, count(*) AS test_rows,
       count(*) FILTER (WHERE merged = 0 AND predicted = 0) AS tn,
       count(*) FILTER (WHERE merged = 0 AND predicted = 1) AS fp,
       count(*) FILTER (WHERE merged = 1 AND predicted = 0) AS fn,
       count(*) FILTER (WHERE merged = 1 AND predicted = 1) AS tp,
       avg((merged = predicted)::INT) AS accuracy,
       avg(abs(ttc_hours - predicted_hours)) AS mae_hours, avg(pow(ttc_hours - predicted_hours, 2)) AS mse_hours
FROM ({scoring_sql(PER_PROJECT_DATASET)}) WHERE split = 'test' GROUP BY project
"""
