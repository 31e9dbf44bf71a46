"""Model monitoring: feature drift and probability calibration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, least, lit, try_divide

from pullcast.errors import OptionError
from pullcast.operators.metrics import has_merge_score
from pullcast.operators.ordering import with_running_totals
from pullcast.operators.preparation import (
    Dataset,
    feature_at_position,
    unpivot_features,
)

# Large-sample critical value of the two-sample Kolmogorov-Smirnov test at the 1% significance level.
KS_CRITICAL_VALUE = 1.628


def compute_drift(dataset: Dataset) -> DataFrame:
    """Compare the train and test distributions of each feature within each group.

    ``distance`` is the exact Kolmogorov-Smirnov statistic, and ``has_drifted`` is true if it is statistically
    significant. Both are null if either split has no values. Missing values are counted per split, not imputed.
    """
    keys = [*dataset.by, "position"]
    value_counts_df = (
        unpivot_features(dataset.rows, dataset.features, *dataset.by, "split")
        .groupBy(*keys, "value")
        .agg(
            *(
                expr(f"count_if(split = '{split}' AND value IS NOT NULL) AS {split}")
                for split in ("train", "test")
            ),
            *(
                expr(f"count_if(split = '{split}' AND value IS NULL) AS {split}_gaps")
                for split in ("train", "test")
            ),
        )
    )
    cdf_diff = F.abs(
        try_divide("running_train", "total_train")
        - try_divide("running_test", "total_test")
    )
    count_aliases = {
        "train": "train_values",
        "test": "test_values",
        "train_gaps": "train_gaps",
        "test_gaps": "test_gaps",
    }
    grouped_totals = with_running_totals(
        value_counts_df, keys, ["value"], ["train", "test"]
    ).groupBy(*keys)
    distances_df = grouped_totals.agg(
        *(F.sum(name).alias(alias) for name, alias in count_aliases.items()),
        F.max(cdf_diff).alias("distance"),
    )
    sample_size_factor = expr(
        "sqrt(try_divide(1, train_values) + try_divide(1, test_values))"
    )
    has_drifted = (col("distance") > KS_CRITICAL_VALUE * sample_size_factor).alias(
        "has_drifted"
    )
    feature = feature_at_position(dataset.features)
    return distances_df.select(
        *dataset.by, feature, *count_aliases.values(), "distance", has_drifted
    )


def compute_calibration(
    scores: DataFrame, by: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute the mean predicted probability and the actual merge rate in each non-empty, equal-width bin.

    Bins are numbered from 1 to ``num_bins``, and the last includes probability 1. ``calibration_error`` is the group's
    expected calibration error, repeated on each of its rows: the mean absolute difference between the two values,
    weighted by each bin's row count.
    """
    if num_bins < 1:
        raise OptionError(f"There must be at least one bin, not {num_bins}.")
    bin_number = (
        least(floor(col("probability") * num_bins) + 1, lit(num_bins))
        .cast("int")
        .alias("bin")
    )
    binned_df = (
        scores.filter(has_merge_score())
        .groupBy(*by, bin_number)
        .agg(
            count("*").alias("row_count"),
            avg("probability").alias("mean_probability"),
            avg(col("merged").cast("int")).alias("merge_rate"),
        )
    )
    group_window = Window.partitionBy(*by)
    weighted_error = expr("row_count * abs(mean_probability - merge_rate)")
    return binned_df.withColumn(
        "calibration_error",
        F.sum(weighted_error).over(group_window)
        / F.sum("row_count").over(group_window),
    )
