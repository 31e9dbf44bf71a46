"""Random forest jobs for time-to-close regression and merge classification."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import Literal, TypedDict, Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from pullcast.errors import JobError, ModelError
from pullcast.models import forests
from pullcast.models.forests import MERGE_FOREST, TTC_FOREST, Forest, ForestSettings
from pullcast.models.permutation import permutation_importances
from pullcast.models.saved_forest import SavedForest, load_forest
from pullcast.operators import curves, distributions, metrics
from pullcast.operators.features import build_open_pr_features
from pullcast.operators.intervals import (
    IntervalConfig,
    error_bounds,
    interval_coverage,
    with_intervals,
)
from pullcast.operators.joins import join_group_summary
from pullcast.operators.labelling import TTC_LABELS, TaskConfig
from pullcast.operators.preparation import Dataset
from pullcast.operators.splitting import get_test_rows, split_aggregates, get_train_rows
from pullcast.plans import model_reports
from pullcast.plans.inputs import (
    MULTITASK,
    MERGE_TASK,
    PER_PROJECT,
    TTC_TASK,
    FeatureSource,
    load_feature_dataset,
)
from pullcast.session import run_concurrently
from pullcast.sources.literals import create_small_df
from pullcast.sources.reports import Reports, write_reports
from pullcast.sources.schemas import PR_KEY, to_ddl
from pullcast.sources.tables import read_tables, replace_table
from pullcast.workspace import materialize, resolve_output_folder

REPORT_FEATURES = 15
MERGE_REPORT_FEATURES = 20
LABEL_BINS = 50
# Path of each label's saved forest, relative to the output folder.
SAVED_AS = {"log_ttc_hours": "ttc_forest", "merged": "merge_forest"}

_MERGE_FIGURES = (
    "accuracy",
    "precision_score",
    "recall_score",
    "f1_score",
    "roc_area",
    "pr_area",
    "majority_baseline",
)
_MERGE_REPORT = {
    **dict.fromkeys(["train_rows", "test_rows"], "bigint"),
    **{"max_depth": "int", "mean_leaves": "double", "train_accuracy": "double"},
    **dict.fromkeys(metrics.CONFUSION_CELLS, "bigint"),
    **dict.fromkeys(_MERGE_FIGURES, "double"),
}
_FORECAST = {
    **{"project": "string", "number": "bigint", "kind": "string", "merged": "int"},
    **dict.fromkeys(
        ["ttc_hours", "probability", "predicted_log_ttc", "predicted_hours"], "double"
    ),
}


class ForestOptions(TypedDict, total=False):
    """Options shared by the forest jobs: the training data, features to ``exclude``, and hyperparameters.

    A ``depth`` of 0 means unlimited depth, the default for time to close. ``block_rows`` limits memory use per task.
    """

    project: str | None
    source: FeatureSource
    exclude: Sequence[str]
    trees: int
    depth: int
    bins: int
    seed: int
    block_rows: int


def forest_ttc(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    **options: Unpack[ForestOptions],
) -> DataFrame:
    """Train and save a random forest on the feature table, and predict hours to close for the most recent rows."""
    (dataset, settings), output = _prepare_dataset_and_settings(
        spark, folder, TTC_TASK, **options
    ), resolve_output_folder(spark, output, "forest")
    forest = forests.fit_ttc_forest(
        dataset, settings, _model_path(output, "log_ttc_hours")
    )
    predictions = _materialize_predictions(dataset, forest)
    reports = {
        **model_reports.ttc_reports(predictions),
        **model_reports.residual_reports(predictions),
        **_forest_reports(dataset, forest, predictions),
        "out_of_bag_score": lambda: _out_of_bag_score(forest),
    }
    write_reports(spark, output, reports)
    return predictions


def forest_ttc_importances(
    spark: SparkSession, folder: str, **options: Unpack[ForestOptions]
) -> DataFrame:
    """Rank features by their squared error reduction in the ``forest_ttc`` model."""
    dataset, settings = _prepare_dataset_and_settings(
        spark, folder, TTC_TASK, **options
    )
    return forests.importances(
        dataset, forests.train_forest(dataset, "log_ttc_hours", settings)
    )


def forest_oob_score(
    spark: SparkSession,
    folder: str,
    *,
    model: str | None = None,
    **options: Unpack[ForestOptions],
) -> DataFrame:
    """Evaluate the ``forest_ttc`` model out of bag, scoring each training row with the trees not trained on it.

    If ``model`` points to that job's output folder, the saved forest is used and training is skipped.
    """
    dataset, settings = _prepare_dataset_and_settings(
        spark, folder, TTC_TASK, **options
    )
    saved_forest = _load_or_train(dataset, "log_ttc_hours", settings, model)
    forest = Forest(saved_forest.predict_out_of_bag(dataset), saved_forest.shares)
    return join_group_summary(
        _out_of_bag_predictions(forest), _out_of_bag_score(forest).select("oob_r2"), ()
    )


def forest_ttc_intervals(
    spark: SparkSession,
    folder: str,
    *,
    coverage: float = IntervalConfig.coverage,
    min_errors: int = IntervalConfig.min_errors,
    model: str | None = None,
    output: str | None = None,
    **options: Unpack[ForestOptions],
) -> DataFrame:
    """Return the ``forest_ttc`` predictions with prediction intervals, in hours, at the target ``coverage``.

    Intervals are calibrated on the out-of-bag errors of the training rows: per project if it has at least
    ``min_errors``, otherwise pooled across projects. The ``coverage`` report shows empirical coverage on the test set.
    If ``model`` points to either job's output folder, the saved forest is used and training is skipped.
    """
    interval_config = IntervalConfig(coverage, min_errors)
    output = resolve_output_folder(spark, output, "forest")
    dataset, settings = _prepare_dataset_and_settings(
        spark, folder, TTC_TASK, **options
    )
    predictions = _load_or_train(
        dataset, "log_ttc_hours", settings, model, output
    ).predict_out_of_bag(dataset)
    bounds = error_bounds(get_train_rows(predictions), interval_config)
    intervals_df = materialize(
        with_intervals(
            model_reports.select_predictions(get_test_rows(predictions), dataset),
            bounds,
        )
    )
    write_reports(
        spark,
        output,
        {
            "error_bounds": lambda: bounds,
            "coverage": partial(interval_coverage, intervals_df),
        },
    )
    return intervals_df


def forest_permutation_importances(
    spark: SparkSession,
    folder: str,
    *,
    label: Literal["log_ttc_hours", "merged"] = "log_ttc_hours",
    model: str | None = None,
    **options: Unpack[ForestOptions],
) -> DataFrame:
    """Rank features by permutation importance: the increase in test error for ``label`` when each is shuffled.

    If ``model`` points to an output folder with a saved forest for ``label``, training is skipped.
    """
    dataset, settings = _prepare_dataset_and_settings(
        spark, folder, MERGE_TASK if label == "merged" else TTC_TASK, **options
    )
    return permutation_importances(
        dataset, _load_or_train(dataset, label, settings, model), settings.seed
    )


def forest_ttc_report(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    **options: Unpack[ForestOptions],
) -> DataFrame:
    """Summarize the ``forest_ttc`` model in one row: train/test split, out-of-bag score and test metrics.

    The reports contain out-of-bag and test predictions, residuals, feature importances and an input data profile. If
    the training set is empty, the result is empty and no reports are written.
    """
    dataset, settings = _prepare_dataset_and_settings(
        spark, folder, TTC_TASK, **options
    )
    split_summary = dataset.rows.agg(*split_aggregates())
    if not dataset.size.train_rows:
        metric_types = {"oob_rows": "bigint"} | dict.fromkeys(
            ["oob_r2", *_test_metric_aggregates()], "double"
        )
        return split_summary.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in metric_types.items()}
        ).limit(0)
    output = resolve_output_folder(spark, output, "forest")
    forest = forests.fit_ttc_forest(
        dataset, settings, _model_path(output, "log_ttc_hours")
    )
    predictions = _materialize_predictions(dataset, forest)
    labels = dataset.rows.unpivot([], list(TTC_LABELS), "measure", "value")
    reports = {
        "missing_counts": lambda: dataset.statistics.select("feature", "missing_count"),
        "label_summary": lambda: distributions.describe(labels, "value", ["measure"]),
        "label_histograms": lambda: distributions.histogram(
            labels, "value", ["measure"], LABEL_BINS
        ),
        "out_of_bag_predictions": lambda: _out_of_bag_predictions(forest),
        "test_predictions": lambda: predictions,
        **model_reports.residual_reports(predictions),
        **_forest_reports(dataset, forest, predictions, REPORT_FEATURES),
    }
    write_reports(spark, output, reports)
    summary_with_oob = join_group_summary(split_summary, _out_of_bag_score(forest), ())
    return join_group_summary(
        summary_with_oob,
        predictions.agg(*metrics.alias_columns(_test_metric_aggregates())),
        (),
    )


def forest_merge(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    **options: Unpack[ForestOptions],
) -> DataFrame:
    """Train a class-balanced random forest on the feature table and predict merges for the newest pull requests."""
    dataset, settings = _prepare_dataset_and_settings(
        spark, folder, MERGE_TASK, **options
    )
    forest = forests.fit_merge_forest(dataset, settings)
    predictions = _materialize_predictions(dataset, forest)
    write_reports(
        spark,
        resolve_output_folder(spark, output, "forest"),
        _merge_reports(dataset, forest, predictions),
    )
    return predictions


def forest_merge_report(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    **options: Unpack[ForestOptions],
) -> DataFrame:
    """Summarize a fully grown, class-balanced merge forest in one row: tree size, training accuracy and test metrics.

    The reports contain test predictions, their distribution, per-class metrics and feature importances. If the training
    set is empty, the result is empty and no reports are written.
    """
    dataset, settings = _prepare_dataset_and_settings(
        spark, folder, MERGE_TASK, **{"depth": 0, "bins": TTC_FOREST.bins, **options}
    )
    if not dataset.size.train_rows:
        return create_small_df(spark, [], to_ddl(_MERGE_REPORT))
    output = resolve_output_folder(spark, output, "forest")
    saved_forest = forests.train_forest(
        dataset, "merged", settings, _model_path(output, "merged")
    )
    forest = Forest(saved_forest.predict(dataset.rows), saved_forest.shares)
    predictions = _materialize_predictions(dataset, forest)
    reports = {
        "test_predictions": lambda: predictions,
        **_merge_reports(dataset, forest, predictions, MERGE_REPORT_FEATURES),
    }
    write_reports(spark, output, reports)

    train_aggs = count("*").alias("train_rows"), avg(
        metrics.is_correct().cast("int")
    ).alias("train_accuracy")
    report = metrics.binary_metrics(predictions).withColumnRenamed(
        "row_count", "test_rows"
    )
    auc_df = curves.curve_areas(curves.threshold_sweep(predictions)).select(
        "roc_area", "pr_area"
    )
    for metrics_df in (
        get_train_rows(forest.answers).agg(*train_aggs),
        saved_forest.shape(),
        metrics.confusion_counts(predictions),
        auc_df,
    ):
        report = join_group_summary(report, metrics_df, ())
    return report.select(*_MERGE_REPORT)


def saved_forest_forecast(
    spark: SparkSession,
    folder: str,
    *,
    project: str | None = None,
    output: str | None = None,
    train: bool = True,
    predict: bool = True,
    trees: int = ForestSettings.trees,
    block_rows: int = ForestSettings.block_rows,
) -> DataFrame:
    """Train both forests once, and predict merges and hours to close for the test set and open pull requests.

    ``train`` saves the forests to ``output``. ``predict`` scores the curated tables with the forests saved there and
    writes the predictions to ``forest_forecast``. Test rows include their true labels. The result is empty if
    ``predict`` is false or if training is requested on an empty training set.
    """
    if not train and not predict:
        raise JobError(
            "There is nothing to do: switch on training, prediction or both."
        )
    if not train and output is None:
        raise ModelError(
            "To predict without training, name the output folder that holds the saved forests."
        )
    dataset, output = load_feature_dataset(
        spark, folder, MULTITASK, project
    ), resolve_output_folder(spark, output, "forest")
    forecast = create_small_df(spark, [], to_ddl(_FORECAST))
    has_forests = not train or dataset.size.train_rows > 0
    if train and has_forests:
        default_settings = {"log_ttc_hours": TTC_FOREST, "merged": MERGE_FOREST}
        settings = {
            label: replace(defaults, trees=trees, block_rows=block_rows)
            for label, defaults in default_settings.items()
        }
        train_fn = partial(forests.train_forest, dataset)
        run_concurrently(
            spark,
            [
                partial(train_fn, label, settings[label], _model_path(output, label))
                for label in settings
            ],
        )
    if not predict:
        return forecast
    if has_forests:
        saved_forests = [
            _load_saved_forest(dataset, output, label) for label in SAVED_AS
        ]
        forecast = _forecast(
            _get_rows_to_score(dataset, folder, project), saved_forests
        )
    return replace_table(forecast, output, "forest_forecast", project)


def forest_merge_importances(
    spark: SparkSession, folder: str, **options: Unpack[ForestOptions]
) -> DataFrame:
    """Rank features by their Gini impurity reduction in the ``forest_merge`` model."""
    dataset, settings = _prepare_dataset_and_settings(
        spark, folder, MERGE_TASK, **options
    )
    return forests.importances(dataset, forests.fit_merge_forest(dataset, settings))


def crawled_forest_per_project(
    spark: SparkSession, folder: str, **options: Unpack[ForestOptions]
) -> DataFrame:
    """Train one merge forest per crawled project, and compute its confusion matrix on the project's newest rows."""
    dataset, settings = _prepare_dataset_and_settings(
        spark, folder, MERGE_TASK, PER_PROJECT, **{"source": "crawled", **options}
    )
    predictions = forests.merge_answers_per_group(dataset, settings).withColumnRenamed(
        "answer", "probability"
    )
    return metrics.confusion_counts(predictions, ("project", "train_rows")).select(
        "project",
        "train_rows",
        expr("tn + fp + fn + tp AS test_rows"),
        *metrics.CONFUSION_CELLS,
        metrics.accuracy(),
    )


def _prepare_dataset_and_settings(
    spark: SparkSession,
    folder: str,
    recipe: TaskConfig,
    by: Sequence[str] = (),
    *,
    project: str | None = None,
    source: FeatureSource = "curated",
    exclude: Sequence[str] = (),
    **size: int,
) -> tuple[Dataset, ForestSettings]:
    depth_override = {"depth": None} if size.get("depth") == 0 else {}
    settings = replace(
        TTC_FOREST if recipe.predicts_ttc else MERGE_FOREST, **size | depth_override
    )
    return (
        load_feature_dataset(
            spark, folder, replace(recipe, exclude=exclude), project, source, by
        ),
        settings,
    )


def _model_path(output: str, label: str) -> str:
    return f"{output}/{SAVED_AS[label]}"


def _load_saved_forest(dataset: Dataset, output: str, label: str) -> SavedForest:
    return load_forest(
        dataset.rows.sparkSession, _model_path(output, label), label, dataset.features
    )


def _load_or_train(
    dataset: Dataset,
    label: str,
    settings: ForestSettings,
    model: str | None,
    output: str | None = None,
) -> SavedForest:
    if model is not None:
        return _load_saved_forest(dataset, model, label)
    return forests.train_forest(
        dataset, label, settings, output and _model_path(output, label)
    )


def _get_rows_to_score(dataset: Dataset, folder: str, project: str | None) -> DataFrame:
    """Return the deduplicated test and open pull requests, with a unique ID in the ``row`` column."""
    table_names = ("pr_info_add_conversation", "pr_features", "author_features")
    open_df = build_open_pr_features(
        **read_tables(dataset.rows.sparkSession, folder, table_names, project)
    )
    test_df = get_test_rows(dataset.rows).select(
        *PR_KEY, "merged", "ttc_hours", *dataset.features
    )
    test_df = test_df.dropDuplicates(list(PR_KEY))
    open_df = open_df.withColumn("kind", lit("open"))
    combined_df = test_df.withColumn("kind", lit("test")).unionByName(
        open_df, allowMissingColumns=True
    )
    return materialize(combined_df.withColumn("row", monotonically_increasing_id()))


def _forecast(rows: DataFrame, saved_forests: Sequence[SavedForest]) -> DataFrame:
    ttc_predictions, merge_predictions = run_concurrently(
        rows.sparkSession,
        [partial(forest.predict, rows, "row") for forest in saved_forests],
    )
    joined_df = ttc_predictions.join(
        merge_predictions.select("row", "probability"), "row"
    )
    return joined_df.withColumn("predicted_hours", metrics.predicted_hours()).select(
        *_FORECAST
    )


def _materialize_predictions(dataset: Dataset, forest: Forest) -> DataFrame:
    return materialize(
        model_reports.select_predictions(get_test_rows(forest.answers), dataset)
    )


def _out_of_bag_predictions(forest: Forest) -> DataFrame:
    return get_train_rows(forest.answers).selectExpr(
        "time_rank",
        "log_ttc_hours",
        "trees AS oob_trees",
        "predicted_log_ttc AS oob_prediction",
    )


def _out_of_bag_score(forest: Forest) -> DataFrame:
    r2 = expr(
        "1 - try_divide(avg(pow(log_ttc_hours - oob_prediction, 2)), var_pop(log_ttc_hours)) AS oob_r2"
    )
    return (
        _out_of_bag_predictions(forest)
        .filter("oob_trees > 0")
        .agg(count("*").alias("oob_rows"), r2)
    )


def _test_metric_aggregates() -> dict[str, Column]:
    error_aggs = metrics.error_aggregates()
    hours_aggs = {
        f"{name}_hours": error_aggs[name] for name in ("mae", "mse", "rmse", "r2")
    }
    return {"r2_log": metrics.log_r_squared(), **hours_aggs}


def _forest_reports(
    dataset: Dataset,
    forest: Forest,
    predictions: DataFrame,
    features: int = model_reports.TOP_FEATURES,
) -> Reports:
    return {
        **model_reports.split_reports(dataset),
        **model_reports.histogram_reports(predictions),
        "top_importances": lambda: forests.importances(dataset, forest).filter(
            col("feature_rank") <= features
        ),
    }


def _merge_reports(
    dataset: Dataset,
    forest: Forest,
    predictions: DataFrame,
    features: int = model_reports.TOP_FEATURES,
) -> Reports:
    measures = distributions.unpivot_score_measures(predictions)
    return {
        **model_reports.merge_reports(predictions),
        **_forest_reports(dataset, forest, predictions, features),
        "score_density": lambda: distributions.kernel_density(
            measures, "value", ["measure"]
        ),
    }
