"""Decision threshold tuning for merge predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct

from pullcast.operators import metrics
from pullcast.operators.curves import threshold_sweep
from pullcast.operators.joins import join_group_summary
from pullcast.operators.ordering import with_running_totals

TUNING_PERCENT = 80


def choose_threshold(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select each group's threshold by maximizing F1 on the earlier scores, and evaluate it on the later ones.

    The tuning set is the oldest 80% by ``scored_at``, including ties at the cutoff. A probability at or above the
    threshold predicts a merge, and F1 ties go to the highest threshold. ``default_f1`` is the default rule's test F1.
    """
    valid_df = scores.filter(metrics.has_merge_score()).select(
        *by, "scored_at", "merged", "probability"
    )
    running_counts = with_running_totals(
        valid_df.groupBy(*by, "scored_at").count(), by, ["scored_at"], ["count"]
    )
    cutoff_candidates = running_counts.filter(
        f"100 * running_count >= {TUNING_PERCENT} * total_count"
    )
    with_cutoff = join_group_summary(
        valid_df,
        cutoff_candidates.groupBy(*by).agg(F.min("scored_at").alias("cutoff_at")),
        by,
    )
    is_test = col("scored_at") > col("cutoff_at")

    f1 = expr(
        "2 * running_positives / (running_positives + running_negatives + total_positives) AS tune_f1"
    )
    best = (
        threshold_sweep(with_cutoff.filter(~is_test), by)
        .groupBy(*by)
        .agg(F.max(struct(f1, "threshold")).alias("best"))
    )
    with_threshold = join_group_summary(with_cutoff, best.select(*by, "best.*"), by)

    def build_confusion_counts(prefix: str, predicted: Column) -> dict[str, Column]:
        merged = col("merged").cast("boolean")
        conditions = {
            "tp": merged & predicted,
            "fp": ~merged & predicted,
            "fn": merged & ~predicted,
        }
        return {
            f"{prefix}_{name}": count_if(is_test & condition)
            for name, condition in conditions.items()
        }

    tuned_aggs = build_confusion_counts(
        "chosen", col("probability") >= col("threshold")
    )
    default_aggs = build_confusion_counts("default", metrics.predicted_class() == 1)
    size_aggs = {"tune_rows": count_if(~is_test), "test_rows": count_if(is_test)}
    counts = with_threshold.groupBy(*by, "cutoff_at", "threshold", "tune_f1").agg(
        *metrics.alias_columns(size_aggs | tuned_aggs | default_aggs)
    )
    test_metrics = {
        f"test_{name.removesuffix('_score')}": value
        for name, value in metrics.precision_recall_f1(*tuned_aggs).items()
    }
    test_metrics["default_f1"] = metrics.precision_recall_f1(*default_aggs)["f1_score"]
    return counts.select(
        *by,
        "cutoff_at",
        *size_aggs,
        "threshold",
        "tune_f1",
        *metrics.alias_columns(test_metrics),
    )
