"""DuckDB SQL reference queries for the studies that do not train a model."""

from pullcast.plans.datasets_sql import (
    MERGE_ROWS,
    MULTITASK_ROWS,
    WIDE_MERGE_ROWS,
    WIDE_TTC_ROWS,
    split,
    with_ttc_labels,
)
from pullcast.plans.features_sql import CURATED_PR_FEATURES, WIDE_PR_TABLE

_MODELS_BY_DATASET_SQL = {
    WIDE_TTC_ROWS: ["ridge_ttc"],
    with_ttc_labels(WIDE_PR_TABLE): ["polynomial_ttc"],
    WIDE_MERGE_ROWS: ["logistic_merge"],
    MERGE_ROWS: [
        "logistic_merge_report",
        "forest_merge",
        "mlp_merge",
        "wide_deep_merge",
        "deep_cross_merge",
    ],
    with_ttc_labels(CURATED_PR_FEATURES): ["forest_ttc", "mlp_ttc"],
    with_ttc_labels(CURATED_PR_FEATURES, "'inf'::DOUBLE"): [
        "wide_deep_ttc",
        "deep_cross_ttc",
    ],
    MULTITASK_ROWS: ["multitask_wide_deep"],
}

MODEL_SPLIT_AUDIT = " UNION ALL ".join(f"""
    SELECT unnest({models}) AS model, * FROM (
        SELECT count(*) FILTER (WHERE is_train) AS train_rows, count(*) FILTER (WHERE NOT is_train) AS test_rows,
               min(created_at) FILTER (WHERE is_train) AS train_first_at,
               max(created_at) FILTER (WHERE is_train) AS train_last_at,
               min(created_at) FILTER (WHERE NOT is_train) AS test_first_at,
               max(created_at) FILTER (WHERE NOT is_train) AS test_last_at,
               count(*) - count(created_at) AS undated_rows,
               count(*) FILTER (WHERE is_train AND closed_at >= test_start) AS late_outcomes
        FROM (
            SELECT *, split = 'train' AS is_train, min(if(split = 'test', created_at, NULL)) OVER () AS test_start
            FROM ({split(dataset_sql)})
        )
    ) WHERE train_rows > 0
    """ for dataset_sql, models in _MODELS_BY_DATASET_SQL.items())
