"""DuckDB SQL equivalents of the dataset jobs."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pullcast.plans.common_sql import select_list, finite, hours_between
from pullcast.plans.features_sql import CURATED_PR_FEATURES, WIDE_PR_TABLE

_CONTENT_FEATURES = [
    "title_length",
    "body_length",
    "files_added",
    "files_deleted",
    "files_updated",
]
_CONTENT_FEATURES += ["changes_per_week", "merge_proportion"]
_TTC_LABELS = "ttc_hours, log_ttc_hours"
_MERGE_LABEL = "merged::INT AS merged"

MULTITASK_FEATURES = ["additions", "deletions", *_CONTENT_FEATURES]
MERGE_FEATURES = [
    "additions",
    "deletions",
    "last_pr_update",
    *_CONTENT_FEATURES,
    "last_comment_update",
]
TTC_FEATURES = [
    "merged",
    *MERGE_FEATURES,
    "log_last_pr_update",
    "log_last_comment_update",
]
WIDE_TTC_FEATURES = [
    "comments_x",
    "commits",
    *_CONTENT_FEATURES,
    "comments_y",
    "additions",
    "deletions",
]
WIDE_MERGE_FEATURES = [
    "comments",
    "commits",
    *_CONTENT_FEATURES,
    "additions",
    "deletions",
]


def with_ttc_labels(source: str, max_hours: str = "1000") -> str:
    return f"""
    SELECT *, {hours_between("created_at", "closed_at")} AS ttc_hours, ln(1 + ttc_hours) AS log_ttc_hours
    FROM ({source}) WHERE ttc_hours BETWEEN 0 AND {max_hours}
    """


def split(source: str, partition_clause: str = "") -> str:
    return f"""
    SELECT *, row_number() OVER ({partition_clause} ORDER BY created_at NULLS LAST, project, number) AS time_rank,
           if(time_rank * 5 <= count(*) OVER ({partition_clause}) * 4, 'train', 'test') AS split
    FROM ({source})
    """


def filled(source: str, features: Sequence[str], partition_clause: str = "") -> str:
    imputed_columns = select_list(
        features,
        lambda name: f"coalesce({finite(name)}, median({finite(name)}) OVER ({partition_clause}), 0)",
    )
    return f"SELECT * REPLACE ({imputed_columns}) FROM ({split(source, partition_clause)}) QUALIFY count(*) OVER ({partition_clause}) > 1"


def scaled(
    source: str, labels: str, features: Sequence[str], partition_clause: str = ""
) -> str:
    def standardize(name: str) -> str:
        mean, stddev, min_value, max_value = (
            f"{aggregate}({name}) FILTER (WHERE split = 'train') OVER ({partition_clause})"
            for aggregate in ("avg", "stddev_pop", "min", "max")
        )
        return f"({name} - {mean}) / if({min_value} = {max_value}, 1, {stddev})"

    key_columns = (
        "project, time_rank, number"
        if partition_clause
        else "time_rank, project, number"
    )
    return f"SELECT {key_columns}, split, {labels}, {select_list(features, standardize)} FROM ({source})"


def statistics(source: str, features: Sequence[str]) -> str:
    unpivot_select = f"SELECT split, unnest({list(features)}) AS feature, unnest([{', '.join(map(finite, features))}]) AS value"
    return f"""
    SELECT feature, count(split) - count(value) AS missing_count, coalesce(any_value(middle), 0) AS median_value,
           avg(train) AS train_mean, if(min(train) = max(train), 1, stddev_pop(train)) AS train_scale
    FROM (
        SELECT *, coalesce(median(value) OVER (PARTITION BY feature), 0) AS middle,
               if(split = 'train', coalesce(value, middle), NULL) AS train
        FROM ({unpivot_select} FROM ({split(source)}))
    ) RIGHT JOIN (SELECT unnest({list(features)}) AS feature) USING (feature) GROUP BY feature
    """


def _dataset_sql(
    source: str, labels: str, features: Sequence[str], partition_clause: str = ""
) -> str:
    return scaled(
        filled(source, features, partition_clause), labels, features, partition_clause
    )


TTC_ROWS = f"""
SELECT *, ln(if(last_pr_update > -1, 1 + last_pr_update, NULL)) AS log_last_pr_update,
       ln(if(last_comment_update > -1, 1 + last_comment_update, NULL)) AS log_last_comment_update
FROM ({with_ttc_labels(CURATED_PR_FEATURES)})
"""
MERGE_ROWS = f"SELECT * FROM ({CURATED_PR_FEATURES}) WHERE merged IS NOT NULL"
MULTITASK_ROWS = with_ttc_labels(MERGE_ROWS)
WIDE_TTC_ROWS = with_ttc_labels(WIDE_PR_TABLE, "'inf'::DOUBLE")
WIDE_MERGE_ROWS = f"""
SELECT *, comments_x AS comments FROM ({WIDE_PR_TABLE}) WHERE state = 'closed' AND merged IS NOT NULL
"""
BY_PROJECT = "PARTITION BY project"

CHRONOLOGICAL_SPLIT = f"SELECT project, time_rank, number, created_at, split FROM ({split('FROM pr_info', BY_PROJECT)})"
REGRESSION_DATASET = _dataset_sql(TTC_ROWS, _TTC_LABELS, TTC_FEATURES)
CLASSIFICATION_DATASET = _dataset_sql(MERGE_ROWS, _MERGE_LABEL, MERGE_FEATURES)
MULTITASK_DATASET = _dataset_sql(
    MULTITASK_ROWS, f"{_MERGE_LABEL}, {_TTC_LABELS}", MULTITASK_FEATURES
)
PER_PROJECT_DATASET = _dataset_sql(
    MULTITASK_ROWS, f"{_MERGE_LABEL}, {_TTC_LABELS}", MULTITASK_FEATURES, BY_PROJECT
)
WIDE_REGRESSION_DATASET = _dataset_sql(WIDE_TTC_ROWS, _TTC_LABELS, WIDE_TTC_FEATURES)
WIDE_REGRESSION_PER_PROJECT = _dataset_sql(
    WIDE_TTC_ROWS, _TTC_LABELS, WIDE_TTC_FEATURES, BY_PROJECT
)
WIDE_CLASSIFICATION_DATASET = _dataset_sql(
    WIDE_MERGE_ROWS, _MERGE_LABEL, WIDE_MERGE_FEATURES
)
WIDE_CLASSIFICATION_PER_PROJECT = _dataset_sql(
    WIDE_MERGE_ROWS, _MERGE_LABEL, WIDE_MERGE_FEATURES, BY_PROJECT
)
FEATURE_STATISTICS = statistics(TTC_ROWS, TTC_FEATURES)

_POLYNOMIAL_TERMS = {
    f"{a}__{b}": f"{a} * {b}"
    for a, b in combinations_with_replacement(WIDE_TTC_FEATURES, 2)
}
POLYNOMIAL_FEATURES = scaled(
    f"SELECT *, {select_list(_POLYNOMIAL_TERMS, _POLYNOMIAL_TERMS.get)} FROM ({filled(with_ttc_labels(WIDE_PR_TABLE), WIDE_TTC_FEATURES)})",
    _TTC_LABELS,
    [*WIDE_TTC_FEATURES, *_POLYNOMIAL_TERMS],
)

BALANCED_CLASS_WEIGHTS = f"""
SELECT time_rank, project, number, {_MERGE_LABEL},
       count(*) OVER () / (count(DISTINCT merged) OVER () * count(*) OVER (PARTITION BY merged)) AS weight
FROM ({split(MERGE_ROWS)}) WHERE split = 'train'
"""
