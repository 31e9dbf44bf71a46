"""MLlib gradient-boosted trees, with depth and tree count tuned on the most recent training rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pullcast.errors import ModelError, OptionError
from pullcast.models.blocks import assemble_values
from pullcast.models.forests import MLLIB_MAX_DEPTH, in_fixed_order
from pullcast.models.saved_network import load_statistics, save_statistics
from pullcast.operators.preparation import (
    Dataset,
    apply_statistics,
    require_both_classes,
)
from pullcast.operators.splitting import TRAIN_FRACTION, get_train_rows
from pullcast.session import run_concurrently
from pullcast.sources import files
from pullcast.sources.literals import create_small_df
from pullcast.sources.publishing import staged

_MODEL_CLASS_BY_LABEL = {
    "merged": GBTClassificationModel,
    "log_ttc_hours": GBTRegressionModel,
}
_CANDIDATE_SCHEMA = (
    "label string, depth int, trees int, validation_loss double, is_chosen boolean"
)


@dataclass(frozen=True)
class SearchSpace:
    """A hyperparameter grid over ``depths`` and ``tree_counts``. One fit per depth evaluates all tree counts."""

    depths: Sequence[int] = (2, 4)
    tree_counts: Sequence[int] = (10, 20, 40)
    step_size: float = 0.2
    bins: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        min_value = min(min(self.depths, default=0), min(self.tree_counts, default=0))
        if min_value < 1 or max(self.depths) > MLLIB_MAX_DEPTH:
            raise OptionError(
                f"Boosting needs depths from 1 to {MLLIB_MAX_DEPTH} and tree counts of at least 1."
            )


class Candidate(NamedTuple):
    """A grid search result. Sorts by validation loss, with ties broken by lower depth and then fewer trees."""

    validation_loss: float
    depth: int
    trees: int


def tune_and_save(
    dataset: Dataset, folder: str, search: SearchSpace = SearchSpace()
) -> DataFrame:
    """Tune, fit and save a ``merged`` classifier (log loss) and a ``log_ttc_hours`` regressor (squared error).

    Candidates are fitted on the older training rows and validated on the newer ones. The best candidate is then
    refitted on all training rows. Returns every candidate with its mean ``validation_loss``.
    """
    require_both_classes(dataset)
    spark = dataset.rows.sparkSession
    train_df = get_train_rows(dataset.filled)

    def tune_model(label: str, staging_dir: str) -> list[tuple]:
        candidates_by_depth = run_concurrently(
            spark,
            [
                partial(_evaluate_candidates, dataset, label, depth, search)
                for depth in search.depths
            ],
        )
        ranked = sorted(
            {
                candidate
                for candidates in candidates_by_depth
                for candidate in candidates
            }
        )
        ordered_df = in_fixed_order(train_df, dataset, label)
        _build_estimator(label, ranked[0].depth, ranked[0].trees, search).fit(
            ordered_df
        ).save(f"{staging_dir}/{label}")
        return [
            (label, depth, num_trees, loss, rank == 0)
            for rank, (loss, depth, num_trees) in enumerate(ranked)
        ]

    with staged(spark, folder) as staging_dir:
        results = run_concurrently(
            spark,
            [
                partial(tune_model, label, staging_dir)
                for label in _MODEL_CLASS_BY_LABEL
            ],
        )
        save_statistics(staging_dir, dataset.statistics)
    return create_small_df(
        spark,
        sorted(row for label_rows in results for row in label_rows),
        _CANDIDATE_SCHEMA,
    )


def with_gbt_predictions(
    df: DataFrame, folder: str, features: Sequence[str]
) -> DataFrame:
    """Add ``probability`` and ``predicted_log_ttc`` using the models in ``folder``. Expects unimputed features."""
    spark = df.sparkSession
    merge_model, ttc_model = run_concurrently(
        spark,
        [partial(_load_model, spark, folder, label) for label in _MODEL_CLASS_BY_LABEL],
    )
    features, statistics = load_statistics(spark, folder, features)
    imputed_df = apply_statistics(df, features, statistics, scale=False)
    scored_df = merge_model.transform(
        imputed_df.withColumn("features", array_to_vector(assemble_values(features)))
    )
    scored_df = ttc_model.transform(scored_df.drop("prediction"))
    merge_probability = vector_to_array(col("probability"))[1]
    return scored_df.select(
        *df.columns,
        merge_probability.alias("probability"),
        col("prediction").alias("predicted_log_ttc"),
    )


def _evaluate_candidates(
    dataset: Dataset, label: str, depth: int, search: SearchSpace
) -> list[Candidate]:
    is_older = col("time_rank") <= int(dataset.size.train_rows * TRAIN_FRACTION)
    train_df = get_train_rows(dataset.filled)
    fit_df, validation_df = (
        in_fixed_order(train_df.filter(condition), dataset, label)
        for condition in (is_older, ~is_older)
    )
    model = _build_estimator(label, depth, max(search.tree_counts), search).fit(fit_df)
    if label == "merged":
        # MLlib's log loss is twice the standard definition.
        losses = [loss / 2 for loss in model.evaluateEachIteration(validation_df)]
    else:
        losses = model.evaluateEachIteration(validation_df, "squared")
    # Round so that run-to-run floating-point noise in the distributed mean does not affect model selection.
    return [
        Candidate(round(losses[num_trees - 1], 12), depth, num_trees)
        for num_trees in search.tree_counts
    ]


def _build_estimator(
    label: str, depth: int, num_trees: int, search: SearchSpace
) -> GBTClassifier | GBTRegressor:
    estimator_class = GBTClassifier if label == "merged" else GBTRegressor
    return estimator_class(
        maxDepth=depth,
        maxIter=num_trees,
        stepSize=search.step_size,
        maxBins=search.bins,
        seed=search.seed,
    )


def _load_model(
    spark: SparkSession, folder: str, label: str
) -> GBTClassificationModel | GBTRegressionModel:
    if not files.exists(spark, f"{folder}/{label}"):
        raise ModelError(
            f"There is no saved model of {label} in {folder}; train one first."
        )
    return _MODEL_CLASS_BY_LABEL[label].load(f"{folder}/{label}")
