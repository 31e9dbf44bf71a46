"""Tests for time-to-close prediction intervals."""

import math

import numpy as np
import pytest

from pullcast.errors import OptionError
from pullcast.operators.intervals import (
    IntervalConfig,
    error_bounds,
    interval_coverage,
    with_intervals,
)

HOLDOUT_SCHEMA = "project string, log_ttc_hours double, predicted_log_ttc double"
PREDICTION_SCHEMA = "project string, predicted_log_ttc double"


def test_large_projects_use_per_project_quantiles_and_others_fall_back_to_pooled(spark):
    rng = np.random.default_rng(5)
    errors = {
        "": rng.normal(0, 0.1, 60).tolist(),
        "small/one": rng.normal(1, 2, 49).tolist(),
    }
    valid_rows = [
        (project, error, 0.0)
        for project, project_errors in errors.items()
        for error in project_errors
    ]
    invalid_rows = [("small/one", 1.0, value) for value in (None, math.nan, math.inf)]
    bounds = error_bounds(
        spark.createDataFrame(valid_rows + invalid_rows, HOLDOUT_SCHEMA),
        IntervalConfig(0.8, min_errors=50),
    )

    predictions = [
        ("", 3.0),
        ("", 0.01),
        ("small/one", 3.0),
        ("new/one", 4.0),
        ("new/one", None),
    ]
    actual = with_intervals(
        spark.createDataFrame(predictions, PREDICTION_SCHEMA), bounds
    ).collect()
    assert len(actual) == len(predictions)
    for project, predicted, *interval, is_pooled in actual:
        assert is_pooled == (project != "")
        if predicted is None:
            assert interval == [None, None]
        else:
            quantiles = np.quantile(
                errors[""] + errors["small/one"] * is_pooled, [0.1, 0.9]
            )
            assert interval == pytest.approx(
                np.expm1(predicted + quantiles).clip(0).tolist()
            )


def test_empty_holdout_preserves_rows_with_null_intervals(spark):
    bounds = error_bounds(spark.createDataFrame([], HOLDOUT_SCHEMA))
    intervals_df = with_intervals(
        spark.createDataFrame([("a/b", 1.0)], PREDICTION_SCHEMA), bounds
    )
    assert intervals_df.collect() == [("a/b", 1.0, None, None, True)]
    with pytest.raises(OptionError):
        IntervalConfig(coverage=1)


def test_coverage_uses_inclusive_bounds_and_skips_null_outcomes(spark):
    rows = [("a", hours, 1.0, 2.0) for hours in (1.0, 2.0, 0.5, None)] + [
        ("b", 9.0, 1.0, 2.0)
    ]
    intervals_df = spark.createDataFrame(
        rows, "project string, ttc_hours double, lower_hours double, upper_hours double"
    )
    expected = {
        ("a", 3, 2 / 3, 1 / 3, 0),
        ("b", 1, 0, 0, 1),
        (None, 4, 0.5, 0.25, 0.25),
    }
    assert set(interval_coverage(intervals_df).collect()) == expected
