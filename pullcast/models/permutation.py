"""Permutation feature importance: the increase in test loss when a feature's values are permuted (Breiman 2001).

Impurity-based importance is measured on a tree's own training rows, so it rewards even noise features if they have
high cardinality. Permutation importance avoids this bias. A single permutation of the test rows is reused for every
feature, and all variants are scored in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, lit, sequence, xxhash64

from pullcast.functions.text import quoted
from pullcast.models.saved_forest import OUTPUTS, SavedForest
from pullcast.operators.ordering import with_rank
from pullcast.operators.preparation import Dataset
from pullcast.operators.splitting import get_test_rows
from pullcast.sources.literals import create_small_df
from pullcast.workspace import materialize

# The ``variant`` value for rows in which no feature is permuted.
BASELINE_VARIANT = -1

_SCHEMA = (
    "feature string, intact_loss double, shuffled_loss double, importance double, impurity_importance double,"
    " feature_rank int"
)


def build_permuted_variants(
    dataset: Dataset, keep_cols: Sequence[str], seed: int
) -> DataFrame:
    """Return each test row unchanged, plus one copy per feature with that feature permuted across the test rows.

    ``variant`` is the index of the permuted feature or ``BASELINE_VARIANT``, and ``variant_id`` is unique. Each row
    supplies its values to exactly one row, and the mapping depends only on ``seed`` and the time ranks.
    """
    features = list(map(quoted, dataset.features))
    test_df = get_test_rows(dataset.rows).select("time_rank", *keep_cols, *features)
    random_rank_df = with_rank(
        test_df, (), [xxhash64(lit(seed), "time_rank"), "time_rank"], "_drawn"
    )
    target_rank = col("_drawn") + dataset.size.train_rows
    permuted_df = random_rank_df.select(
        target_rank.alias("time_rank"), array(*features).alias("_given")
    )
    variant = explode(sequence(lit(BASELINE_VARIANT), lit(len(features) - 1))).alias(
        "variant"
    )
    variants_df = materialize(test_df.join(permuted_df, "time_rank")).select(
        "*", variant
    )
    feature_exprs = (
        f"if(variant = {i}, _given[{i}], {name}) AS {name}"
        for i, name in enumerate(features)
    )
    variant_id_expr = f"time_rank * {len(features) + 1} + variant AS variant_id"
    return variants_df.selectExpr(
        variant_id_expr, "time_rank", "variant", *keep_cols, *feature_exprs
    )


def permutation_importances(
    dataset: Dataset, forest: SavedForest, seed: int
) -> DataFrame:
    """Return each feature's test mean squared error before and after permutation, and the difference.

    For merge prediction, this error is the Brier score. Ties are broken by feature name. The result is empty if there
    are no test rows.
    """
    scored_df = forest.predict(
        build_permuted_variants(dataset, [forest.label], seed), "variant_id"
    )
    # Round so that floating-point nondeterminism in the distributed mean cannot affect the ranking.
    loss = F.round(avg((col(forest.label) - col(OUTPUTS[forest.label])) ** 2), 12)
    losses = dict(scored_df.groupBy("variant").agg(loss).collect())
    impurity_importances = dict(zip(forest.features, forest.shares()))
    baseline_loss = losses.pop(BASELINE_VARIANT, None)
    permuted_losses = {dataset.features[i]: value for i, value in losses.items()}
    ranked_features = enumerate(
        sorted(permuted_losses, key=lambda name: (-permuted_losses[name], name)), 1
    )
    rows = [
        (
            name,
            baseline_loss,
            permuted_losses[name],
            permuted_losses[name] - baseline_loss,
            impurity_importances[name],
            rank,
        )
        for rank, name in ranked_features
    ]
    return create_small_df(dataset.rows.sparkSession, rows, _SCHEMA)
