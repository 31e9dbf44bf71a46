"""Ridge, least-squares and logistic regression on the scaled features of a dataset.

A fitted model is a DataFrame with one row per group: ``intercept`` and ``coefficients``, in feature order.
Models that may apply to unscaled features also include the training-set feature ``scales``.
Intercepts are never penalised, and penalties are added to the summed loss rather than the mean loss.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    expr,
    lit,
    posexplode,
    stddev_pop,
    struct,
    zip_with,
)

from pullcast.functions.text import quoted
from pullcast.models import blocks
from pullcast.models.blocks import (
    BLOCK_ROWS,
    State,
    assemble_values,
    build_keyed_table,
    serialize_values,
    to_matrix,
    deserialize_values,
)
from pullcast.operators.joins import join_group_summary
from pullcast.operators.preparation import (
    Dataset,
    require_both_classes,
    require_train_rows,
    with_balanced_weights,
)
from pullcast.operators.splitting import get_train_rows
from pullcast.sources.literals import create_small_df

_MODEL_SCHEMA = "intercept double, coefficients array<double>"
# Relative variation below this threshold is floating-point noise from constant or exactly collinear features.
_NOISE_TOLERANCE = 1e-11


def fit_ridge(dataset: Dataset, penalty: float) -> DataFrame:
    """Fit ridge regression on ``log_ttc_hours``, minimising squared error plus ``penalty`` times the squared L2 norm."""
    require_train_rows(dataset)
    train_df = _assemble_features(
        get_train_rows(dataset.scaled),
        dataset.features,
        col("log_ttc_hours").alias("label"),
    )
    # MLlib averages the loss and divides the penalty by the label's standard deviation; compensate for both.
    label_stddev = train_df.agg(stddev_pop("label")).first()[0]
    reg_param = penalty * label_stddev / dataset.size.train_rows
    model = LinearRegression(
        solver="normal", standardization=False, regParam=reg_param
    ).fit(train_df)
    return _model_to_df(train_df.sparkSession, model)


def fit_least_squares(
    dataset: Dataset,
    penalty: float = 0.0,
    degree_two: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Minimise the ``fit_ridge`` objective for every group in a single pass, tolerating collinear features.

    If the solution is not unique, the one with the minimum-norm scaled coefficients is returned. Each task reduces
    its rows to triangular QR factors, which merge associatively but avoid the precision loss of the normal equations
    (TSQR, Demmel et al. 2012). Only these factors are shuffled.

    With ``degree_two``, the model applies to the unscaled columns of ``with_polynomial_features``. The polynomial
    terms are computed inside the tasks and their scales are derived from the factor, so no extra pass is needed.
    """
    group_keys = list(dataset.by)
    block_keys = [*group_keys, "block"]
    train_df = get_train_rows(dataset.filled if degree_two else dataset.scaled).select(
        *group_keys,
        expr(f"(time_rank - 1) div {block_rows} AS block"),
        "log_ttc_hours",
        assemble_values(dataset.features),
    )
    left_idx, right_idx = np.triu_indices(len(dataset.features) if degree_two else 0)

    def factorize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = to_matrix(batch["values"])
            labels = batch["log_ttc_hours"].to_numpy()
            matrix = np.column_stack(
                [
                    np.ones(len(batch)),
                    values,
                    values[:, left_idx] * values[:, right_idx],
                    labels,
                ]
            )
            block_indices = list(
                batch.select(block_keys)
                .to_pandas()
                .groupby(block_keys, dropna=False)
                .indices.values()
            )
            factors = serialize_values(
                [_merge_qr_factors([matrix[indices]]) for indices in block_indices]
            )
            yield batch.select(block_keys).take(
                [indices[0] for indices in block_indices]
            ).append_column("summary", factors)

    def solve_group(factors: pa.Table) -> pa.Table:
        model = _solve(
            _merge_qr_factors(deserialize_values(factors["summary"])), penalty
        )
        return build_keyed_table(
            factors,
            group_keys,
            **{name: pa.array([value]) for name, value in model.items()},
        )

    factors = train_df.mapInArrow(
        factorize_blocks, blocks.build_schema(train_df, block_keys, "summary binary")
    )
    factors = blocks.combine_blocks(
        factors,
        group_keys,
        math.ceil(dataset.size.train_rows / block_rows),
        _merge_qr_factors,
    )
    return factors.groupBy(*group_keys).applyInArrow(
        solve_group,
        blocks.build_schema(
            train_df, group_keys, _MODEL_SCHEMA, "scales array<double>"
        ),
    )


def fit_logistic(dataset: Dataset, max_iterations: int) -> DataFrame:
    """Fit logistic regression on ``merged``, minimising class-balanced log loss plus half the squared L2 norm."""
    require_both_classes(dataset)
    weighted_df = with_balanced_weights(get_train_rows(dataset.scaled))
    train_df = _assemble_features(
        weighted_df, dataset.features, col("merged").alias("label"), col("weight")
    )
    estimator = LogisticRegression(
        weightCol="weight",
        standardization=False,
        regParam=1 / dataset.size.train_rows,
        maxIter=max_iterations,
        tol=1e-12,
    )
    return _model_to_df(train_df.sparkSession, estimator.fit(train_df))


def fit_logistic_per_group(
    dataset: Dataset, max_iterations: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Minimise the ``fit_logistic`` objective for every group whose training rows contain both classes."""
    group_keys = list(dataset.by)
    train_df = with_balanced_weights(get_train_rows(dataset.scaled), group_keys).where(
        "classes = 2"
    )
    columns = ["merged", "weight", *dataset.features]
    states_df = blocks.fit_groups(
        blocks.assign_blocks(train_df, block_rows),
        group_keys,
        columns,
        NewtonLogistic(max_iterations),
    )

    def extract_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            params = np.stack(
                [state["accepted"] for state in deserialize_values(batch["state"])]
            )
            model = {"intercept": params[:, 0], "coefficients": params[:, 1:].tolist()}
            yield pa.record_batch({**{key: batch[key] for key in group_keys}, **model})

    return states_df.mapInArrow(
        extract_models, blocks.build_schema(states_df, group_keys, _MODEL_SCHEMA)
    )


def with_linear_prediction(
    df: DataFrame, model: DataFrame, dataset: Dataset, output_col: str
) -> DataFrame:
    """Add the linear prediction as ``output_col``. Rows in groups without a model are dropped."""
    dot_product = " + ".join(
        f"{quoted(feature)} * coefficients[{i}]"
        for i, feature in enumerate(dataset.features)
    )
    joined_df = join_group_summary(df, model, dataset.by)
    return joined_df.withColumn(output_col, expr(f"intercept + {dot_product}")).drop(
        "coefficients"
    )


def with_merge_probability(
    df: DataFrame, model: DataFrame, dataset: Dataset
) -> DataFrame:
    """Add the merge ``probability`` predicted by a logistic model."""
    log_odds_df = with_linear_prediction(df, model, dataset, "log_odds")
    return log_odds_df.withColumn("probability", expr("1 / (1 + exp(-log_odds))"))


def top_coefficients(
    model: DataFrame, features: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` features, ranked by the absolute value of their standardised coefficients."""
    if "scales" in model.columns:
        model = model.withColumn(
            "coefficients",
            zip_with("coefficients", "scales", lambda coef, scale: coef * scale),
        )
    terms = zip_with(
        "coefficients",
        lit(list(features)),
        lambda coef, name: struct(
            (-F.abs(coef)).alias("order"), name.alias("feature"), coef.alias("value")
        ),
    )
    return model.select(
        posexplode(F.slice(array_sort(terms), 1, limit)).alias("place", "term")
    ).selectExpr(
        "place + 1 AS feature_rank",
        "term.feature",
        "term.value AS coefficient",
        "abs(term.value) AS abs_coefficient",
    )


@dataclass(frozen=True)
class NewtonLogistic:
    """Newton solver for logistic regression on blocks of label, weight and features.

    A step that increases the loss is halved (backtracking).
    """

    max_iterations: int

    def start(self, num_columns: int) -> State:
        initial_params = np.zeros(num_columns - 1)
        return {
            "trial": initial_params,
            "accepted": initial_params,
            "loss": np.inf,
            "iteration": 0,
        }

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        return (
            rows[:, 0],
            rows[:, 1],
            np.column_stack([np.ones(len(rows)), rows[:, 2:]]),
        )

    def summarize(self, state: State, block: tuple[np.ndarray, ...]) -> np.ndarray:
        """Return the block's loss, gradient and flattened Hessian at the trial point as a single vector."""
        label, weight, inputs = block
        log_odds = inputs @ state["trial"]
        softplus = np.logaddexp(0, log_odds)
        probability = np.exp(log_odds - softplus)
        hessian = (inputs.T * (weight * probability * (1 - probability))) @ inputs
        loss = weight @ (softplus - label * log_odds)
        return np.concatenate(
            [[loss], (weight * (probability - label)) @ inputs, hessian.ravel()]
        )

    def step(self, state: State, total: np.ndarray) -> tuple[State, bool]:
        trial = state["trial"]
        iteration = state["iteration"] + 1
        num_params = len(trial)
        penalty_mask = np.arange(num_params) > 0
        loss = total[0] + trial[1:] @ trial[1:] / 2
        reached_max_iter = iteration >= self.max_iterations
        if loss > state["loss"] * (1 + 1e-12):
            return {
                **state,
                "trial": (trial + state["accepted"]) / 2,
                "iteration": iteration,
            }, reached_max_iter
        gradient = total[1 : num_params + 1] + penalty_mask * trial
        newton_step = np.linalg.solve(
            total[num_params + 1 :].reshape(num_params, num_params)
            + np.diag(penalty_mask),
            gradient,
        )
        converged = bool(np.abs(newton_step).max() < 1e-7)
        accepted = trial - newton_step if converged else trial
        next_state = {
            "trial": trial - newton_step,
            "accepted": accepted,
            "loss": loss,
            "iteration": iteration,
        }
        return next_state, converged or reached_max_iter


def _merge_qr_factors(factors: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.vstack(factors), mode="r")


def _solve(r_factor: np.ndarray, penalty: float) -> dict[str, float | np.ndarray]:
    """Solve the ridge problem from the R factor of [1, features, label].

    The first row of the factor gives the column means, and the remaining rows describe the centred problem.
    """
    means = r_factor[0, 1:-1] / r_factor[0, 0]
    label_mean = r_factor[0, -1] / r_factor[0, 0]
    centred = r_factor[1:, 1:-1]
    labels = r_factor[1:, -1]
    scales = np.linalg.norm(centred, axis=0) / abs(r_factor[0, 0])
    has_variance = scales > _NOISE_TOLERANCE * np.abs(means)
    inv_scales = has_variance / np.where(has_variance, scales, 1)
    augmented = np.vstack(
        [centred * inv_scales, math.sqrt(penalty) * np.eye(len(scales))]
    )
    coefficients = (
        inv_scales
        * np.linalg.lstsq(
            augmented, np.pad(labels, (0, len(scales))), rcond=_NOISE_TOLERANCE
        )[0]
    )
    return {
        "intercept": label_mean - means @ coefficients,
        "coefficients": coefficients,
        "scales": scales,
    }


def _assemble_features(
    df: DataFrame, features: Sequence[str], *extra_cols: Column
) -> DataFrame:
    return df.select(
        array_to_vector(assemble_values(features)).alias("features"), *extra_cols
    )


def _model_to_df(
    spark: SparkSession, model: LinearRegressionModel | LogisticRegressionModel
) -> DataFrame:
    return create_small_df(
        spark, [(model.intercept, model.coefficients.toArray().tolist())], _MODEL_SCHEMA
    )
