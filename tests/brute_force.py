"""Single-machine reference implementations of the models and their evaluation metrics."""

import numpy as np
import pandas as pd


def fit_least_squares(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit ridge regression via the normal equations, or minimum-norm least squares if ``penalty`` is zero."""
    means = features.mean(axis=0)
    centred = features - means
    targets = labels - labels.mean()
    if penalty:
        coefficients = np.linalg.solve(
            centred.T @ centred + penalty * np.eye(len(means)), centred.T @ targets
        )
    else:
        coefficients = np.linalg.pinv(centred, rcond=1e-12) @ targets
    return labels.mean() - means @ coefficients, coefficients


def fit_balanced_logistic(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit class-balanced logistic regression with an L2 penalty of ``0.5 * ||w||^2``, using damped Newton steps."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = len(labels) / (
        2 * np.where(labels == 1, labels.sum(), len(labels) - labels.sum())
    )
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    params = np.zeros(design.shape[1])
    for _ in range(200):
        probs = sigmoid(design @ params)
        gradient = design.T @ (weights * (probs - labels)) + penalty @ params
        params -= (
            np.linalg.solve(
                (design.T * weights * probs * (1 - probs)) @ design + penalty, gradient
            )
            / 4
        )
    return params[0], params[1:]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return float((np.sign(score_diffs).mean() + 1) / 2)


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    return float(
        1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()
    )


def rank_correlation(x: pd.Series, y: pd.Series) -> float:
    return float(x.rank().corr(y.rank()))


def fit_and_predict(
    train: pd.DataFrame, test: pd.DataFrame, features: list[str]
) -> tuple[np.ndarray, ...]:
    """Return ridge predictions and merge probabilities, fitting median imputation and scaling on ``train`` only."""
    x_train, x_test = (
        df[features].astype(float).replace([np.inf, -np.inf], np.nan)
        for df in (train, test)
    )
    x_train, x_test = (
        values.fillna(x_train.median().fillna(0)) for values in (x_train, x_test)
    )
    scales = x_train.std(ddof=0).where(x_train.nunique() > 1, 1)
    x_train, x_test = (
        ((values - x_train.mean()) / scales).to_numpy() for values in (x_train, x_test)
    )
    ridge = fit_least_squares(x_train, train.log_ttc_hours.to_numpy(), penalty=1)
    logistic = fit_balanced_logistic(x_train, train.merged.to_numpy(int))
    return ridge[0] + x_test @ ridge[1], sigmoid(logistic[0] + x_test @ logistic[1])
