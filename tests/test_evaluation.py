import math

import numpy as np
import pandas as pd
import pytest

from pullcast.operators import distributions, metrics
from pullcast.plans import evaluation
from pullcast.plans.common_sql import HAS_PROBABILITY
from tests import brute_force
from tests.comparing import run_sql


def make_merge_scores(spark, *pairs: tuple[float, int]):
    return spark.createDataFrame(pairs, "probability double, merged int")


def make_ttc_scores(spark, *pairs: tuple[float, float]):
    return spark.createDataFrame(pairs, "ttc_hours double, predicted_log_ttc double")


@pytest.mark.parametrize(
    "pairs, r2",
    [
        ([(5.0, 1.0)], None),
        ([(0.0, 0.0), (0.0, 0.0)], 1.0),
        ([(0.1, 1.0)] * 3, 0.0),
        ([(0.0, 0.0), (2.0, 0.0)], -1.0),
        ([(1.0, 800.0), (2.0, 1.0)], -math.inf),
    ],
)
def test_r_squared_edge_cases(spark, pairs, r2):
    assert metrics.regression_metrics(make_ttc_scores(spark, *pairs)).first().r2 == r2


def test_ranges_include_lower_bound_and_may_overlap(spark):
    scores_df = make_ttc_scores(spark, (24.0, 0.0), (168.0, 0.0), (720.0, 0.0))
    default_df = metrics.metrics_by_range(scores_df)
    assert {row[:2] for row in default_df.collect()} == {
        ("24-168", 1),
        ("168-720", 1),
        ("720+", 1),
    }
    overlapping_df = metrics.metrics_by_range(
        scores_df, ranges=[(0.5, 200), (100, math.inf)]
    )
    assert {row[:2] for row in overlapping_df.collect()} == {
        ("0.5-200", 2),
        ("100+", 2),
    }


def test_histogram_includes_max_in_last_bin_and_pads_constant_range(spark):
    rows = [
        ("spread", 0.0),
        ("spread", 10.0),
        ("spread", math.inf),
        ("flat", 3.0),
        ("none", None),
    ]
    histogram_df = distributions.histogram(
        spark.createDataFrame(rows, "name string, x double"), "x", ["name"], 5
    )
    bins = histogram_df.orderBy("name", "bin").collect()
    assert [row.row_count for row in bins] == [0, 0, 1, 0, 0] + [1, 0, 0, 0, 1]
    assert (bins[0].bin_start, bins[4].bin_end) == (2.5, 3.5)


def test_kernel_density_matches_direct_sum_including_far_tails(spark):
    values = np.append(np.random.default_rng(3).normal(0.1, 0.01, 5000), [0.9, 1.0])
    df = spark.createDataFrame(pd.DataFrame({"model": "m", "x": values}))
    actual = (
        distributions.kernel_density(df, "x", ["model"])
        .orderBy("grid_index")
        .toPandas()
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = (
        np.linspace(values.min(), values.max(), 200)[:, None] - values
    ) / bandwidth
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    np.testing.assert_allclose(actual.density, expected, rtol=1e-10, atol=1e-300)


def test_approx_roc_auc_is_close_to_exact_pairwise_auc(spark, folder):
    valid_scores = run_sql(
        folder, f"FROM model_scores WHERE merged IS NOT NULL AND {HAS_PROBABILITY}"
    ).to_pandas()
    expected = {
        model: (
            group.merged.sum(),
            (~group.merged).sum(),
            brute_force.roc_area(group.merged, group.probability),
        )
        for model, group in valid_scores.groupby("model")
    }
    actual = {
        row.model: row[1:] for row in evaluation.approx_roc_auc(spark, folder).collect()
    }
    assert actual == {
        model: pytest.approx(stats, abs=0.001) for model, stats in expected.items()
    }
