"""Logistic regression on numeric features plus binary bag-of-words features from the training rows.

MLlib broadcasts the full coefficient vector to every task, so it is only used for small vocabularies. For larger
ones, the coefficients stay in a DataFrame that is joined to the words, and vector-free L-BFGS operates only on
dot products (Chen et al. 2014). Both solvers converge to the same minimum.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    exp,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    transform,
)

from pullcast.functions.text import quoted
from pullcast.operators.hot_keys import UNIQUE_KEY_SUMMARY
from pullcast.operators.joins import JoinSide, join_chain
from pullcast.operators.preparation import (
    Dataset,
    require_both_classes,
    with_balanced_weights,
)
from pullcast.operators.splitting import get_train_rows
from pullcast.sources.literals import create_small_df
from pullcast.workspace import materialize

MAX_MLLIB_VOCAB_SIZE = 2**18

# A term is a word, a numeric feature or the intercept.
_TERM_KEY = ("kind", "term")
_LBFGS_HISTORY_SIZE = 10
# The line search evaluates all of these step sizes in a single pass.
_STEP_SIZES = [4.0**-power for power in range(16)]
_TOLERANCE = 1e-8


def fit_with_words(dataset: Dataset, max_iterations: int) -> DataFrame:
    """Minimize the ``fit_logistic`` objective over the scaled features and the distinct ``words`` of each row.

    Returns each ``term`` with its ``kind`` (word, feature or intercept) and its ``coefficient``.
    """
    require_both_classes(dataset)
    train_df = with_balanced_weights(get_train_rows(dataset.scaled))
    vocab_size = train_df.select(explode("words")).distinct().count()
    if vocab_size > MAX_MLLIB_VOCAB_SIZE:
        return _fit_with_dataframes(train_df, dataset.features, max_iterations)
    return _fit_with_mllib(train_df, dataset, vocab_size, max_iterations)


def with_keyword_probability(
    df: DataFrame, model_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add the merge ``probability`` and the in-vocabulary word count, ``known_words``, to scaled rows."""
    terms_by_row = join_chain(
        [
            JoinSide(_explode_terms(df, features)),
            JoinSide(model_df, summary=UNIQUE_KEY_SUMMARY),
        ],
        _TERM_KEY,
    ).groupBy("time_rank")
    probability = expr("1 / (1 + exp(-sum(value * coefficient))) AS probability")
    return df.join(
        terms_by_row.agg(expr("count_if(kind = 'word') AS known_words"), probability),
        "time_rank",
    )


def _explode_terms(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each input row into one row per term, with the term's ``value``."""

    def make_term_struct(kind: str, term: Column, value: Column) -> Column:
        return struct(lit(kind).alias("kind"), term.alias("term"), value.alias("value"))

    feature_terms = [
        make_term_struct("feature", lit(name), col(quoted(name))) for name in features
    ]
    dense_terms = array(
        make_term_struct("intercept", lit(""), lit(1.0)), *feature_terms
    )
    word_terms = transform(
        "words", lambda word: make_term_struct("word", word, lit(1.0))
    )
    return df.select("time_rank", inline(concat(dense_terms, word_terms)))


def _fit_with_mllib(
    train_df: DataFrame, dataset: Dataset, vocab_size: int, max_iterations: int
) -> DataFrame:
    input_cols, terms = list(dataset.features), [
        ("feature", name) for name in dataset.features
    ]
    if vocab_size:
        vectorizer = CountVectorizer(
            inputCol="words", outputCol="present", vocabSize=vocab_size, binary=True
        ).fit(train_df)
        train_df = vectorizer.transform(train_df)
        input_cols = [*input_cols, "present"]
        terms += [("word", word) for word in vectorizer.vocabulary]
    features_col = col("vector").alias(
        "features", metadata={"ml_attr": {"num_attrs": len(terms)}}
    )
    assembled_df = (
        VectorAssembler(inputCols=input_cols, outputCol="vector")
        .transform(train_df)
        .select(features_col, "merged", "weight")
    )
    objective_params = {
        "labelCol": "merged",
        "weightCol": "weight",
        "regParam": 1 / dataset.size.train_rows,
    }
    model = LogisticRegression(
        standardization=False, maxIter=max_iterations, tol=1e-12, **objective_params
    ).fit(assembled_df)
    coefficient_rows = [
        (*term, value)
        for term, value in zip(terms, model.coefficients.toArray().tolist())
    ]
    schema = "kind string, term string, coefficient double"
    return create_small_df(
        train_df.sparkSession,
        [("intercept", "", model.intercept), *coefficient_rows],
        schema,
    )


def _fit_with_dataframes(
    train_df: DataFrame, features: Sequence[str], max_iterations: int
) -> DataFrame:
    """Fit the model with vector-free L-BFGS, keeping the optimizer state in a DataFrame.

    Each term stores its ``coefficient``, its gradient (``slope``) and its history (``past``), which alternates
    between coefficient updates and gradient differences.
    """
    term_values_df = materialize(_explode_terms(train_df, features))
    margins_df = materialize(
        train_df.selectExpr("time_rank", "merged", "weight", "0D AS margin")
    )
    terms_df = (
        term_values_df.select(*_TERM_KEY)
        .distinct()
        .selectExpr("*", "0D AS coefficient", "array_repeat(0D, 0) AS past")
    )
    terms_df = materialize(_with_gradient(terms_df, term_values_df, margins_df))
    initial_grad_norm_sq = None
    for iteration in range(max_iterations):
        gram_matrix = _dot_products(
            terms_df, 2 * min(iteration, _LBFGS_HISTORY_SIZE) + 1
        )
        initial_grad_norm_sq = initial_grad_norm_sq or gram_matrix[-1, -1]
        if gram_matrix[-1, -1] <= _TOLERANCE**2 * initial_grad_norm_sq:
            break
        basis = array_append("past", col("slope"))
        terms_df = terms_df.withColumn(
            "move",
            sum(
                basis[i] * weight
                for i, weight in enumerate(_lbfgs_direction(gram_matrix))
            ),
        )
        directions_df = join_chain(
            [
                JoinSide(term_values_df),
                JoinSide(
                    terms_df.select(*_TERM_KEY, "move"), summary=UNIQUE_KEY_SUMMARY
                ),
            ],
            _TERM_KEY,
        )
        margins_df = materialize(
            margins_df.join(
                directions_df.groupBy("time_rank").agg(
                    expr("sum(value * move) AS move")
                ),
                "time_rank",
            )
        )
        if not (step_size := _line_search(terms_df, margins_df)):
            break
        margins_df = margins_df.withColumn(
            "margin", col("margin") + step_size * col("move")
        ).drop("move")
        updated_df = terms_df.withColumns(
            {
                "coefficient": col("coefficient") + step_size * col("move"),
                "old": col("slope"),
            }
        )
        history = concat(
            "past", array(step_size * col("move"), col("slope") - col("old"))
        )
        history = F.slice(
            history,
            3 if iteration >= _LBFGS_HISTORY_SIZE else 1,
            2 * _LBFGS_HISTORY_SIZE,
        )
        terms_df = materialize(
            _with_gradient(updated_df, term_values_df, margins_df)
            .withColumn("past", history)
            .drop("move", "old")
        )
    return terms_df.select(*_TERM_KEY, "coefficient")


def _with_gradient(
    terms_df: DataFrame, term_values_df: DataFrame, margins_df: DataFrame
) -> DataFrame:
    residuals_df = margins_df.selectExpr(
        "time_rank", "weight * (1 / (1 + exp(-margin)) - merged) AS error"
    )
    loss_gradients_df = (
        term_values_df.join(residuals_df, "time_rank")
        .groupBy(*_TERM_KEY)
        .agg(expr("sum(value * error) AS pull"))
    )
    gradient = expr("pull + if(kind = 'intercept', 0, coefficient)")
    return (
        terms_df.join(loss_gradients_df, list(_TERM_KEY))
        .withColumn("slope", gradient)
        .drop("pull")
    )


def _dot_products(terms_df: DataFrame, basis_size: int) -> np.ndarray:
    pairs = list(combinations_with_replacement(range(basis_size), 2))
    basis_df = terms_df.selectExpr("array_append(past, slope) v")
    gram_matrix = np.zeros((basis_size, basis_size))
    for (i, j), value in zip(
        pairs, basis_df.selectExpr(*(f"sum(v[{a}] * v[{b}])" for a, b in pairs)).first()
    ):
        gram_matrix[i, j] = gram_matrix[j, i] = value
    return gram_matrix


def _lbfgs_direction(gram_matrix: np.ndarray) -> list[float]:
    """Run the L-BFGS two-loop recursion. Return the search direction as weights on the history vectors and gradient."""
    weights = -np.eye(len(gram_matrix))[-1]
    update_indices = range(0, len(gram_matrix) - 1, 2)
    alphas = {}
    for i in reversed(update_indices):
        alphas[i] = weights @ gram_matrix[i] / gram_matrix[i, i + 1]
        weights[i + 1] -= alphas[i]
    if update_indices:
        weights *= gram_matrix[-3, -2] / gram_matrix[-2, -2]
    for i in update_indices:
        weights[i] += alphas[i] - weights @ gram_matrix[i + 1] / gram_matrix[i, i + 1]
    return weights.tolist()


def _line_search(terms_df: DataFrame, margins_df: DataFrame) -> float:
    """Return the step size along the search direction (``move``) that lowers the objective most, or 0 if none does."""
    step_sizes = [0.0, *_STEP_SIZES]
    negated_margins = [
        (1 - 2 * col("merged")) * (col("margin") + step_size * col("move"))
        for step_size in step_sizes
    ]
    log_losses = (
        greatest(z, lit(0.0)) + log1p(exp(-F.abs(z))) for z in negated_margins
    )
    losses_df = margins_df.agg(*(F.sum(col("weight") * loss) for loss in log_losses))
    l2_penalties = (
        F.sum((col("coefficient") + step_size * col("move")) ** 2) / 2
        for step_size in step_sizes
    )
    return step_sizes[
        np.argmin(
            np.add(
                losses_df.first(),
                terms_df.filter("kind != 'intercept'").agg(*l2_penalties).first(),
            )
        )
    ]
