"""Tests for permutation feature importance on the test set."""

import numpy as np
import pytest
from pullcast.models.permutation import BASELINE_VARIANT, build_permuted_variants
from pullcast.operators.labelling import TaskConfig
from pullcast.plans import forests
from tests.comparing import assert_same_rows
from tests.test_forests import make_synthetic_dataset


@pytest.fixture(scope="module")
def dataset(spark):
    """Build a dataset where time to close depends on x plus random noise, and y is uninformative."""
    samples = np.random.default_rng(4).normal(size=(1000, 3)).tolist()
    rows = [("a/b", float(np.exp(2 + x + noise / 2)), x, y) for x, y, noise in samples]
    return make_synthetic_dataset(
        spark, rows, TaskConfig(predicts_merge=True, predicts_ttc=True)
    )


def test_each_variant_permutes_one_feature_across_test_set_regardless_of_partitioning(
    dataset, configure
):
    variants = build_permuted_variants(dataset, [], seed=1).toArrow()
    by_variant = dict(
        list(
            variants.to_pandas().set_index("time_rank").sort_index().groupby("variant")
        )
    )
    baseline = by_variant.pop(BASELINE_VARIANT)[list(dataset.features)]
    assert len(baseline) == 200 and len(variants["variant_id"].unique()) == 600
    for feature_index, feature in enumerate(dataset.features):
        permuted = by_variant[feature_index][list(dataset.features)]
        assert (
            sorted(permuted[feature]) == sorted(baseline[feature])
            and abs(permuted[feature].corr(baseline[feature])) < 0.25
        )
        assert permuted.drop(columns=feature).equals(baseline.drop(columns=feature))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        build_permuted_variants(dataset, [], seed=1), variants, tolerance=0
    )


@pytest.mark.parametrize("label", ["log_ttc_hours", "merged"])
def test_job_ranks_all_features_with_missing_values_and_duplicates(
    spark, odd_folder, label
):
    importances = forests.forest_permutation_importances(
        spark, odd_folder, label=label, trees=5
    ).toPandas()
    assert (
        len(importances) == importances.feature.nunique() > 5
        and importances.notna().all().all()
    )
    assert importances.sort_values("feature_rank").importance.is_monotonic_decreasing
