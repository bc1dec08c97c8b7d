"""Sanity-check the features' predictive signal by measuring how well a linear model explains the quantity sold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallylake.functions.sql import named_columns

MIN_R2 = 0.5


@dataclass(frozen=True)
class LinearFit:
    """Result of a linear regression. ``r2`` is None if the target is constant."""

    training_rows: int
    intercept: float
    coefficients: list[float]
    r2: float | None

    @property
    def status(self) -> str:
        return "PASS" if self.r2 is not None and self.r2 > MIN_R2 else "WARN"


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> LinearFit:
    """Fit ordinary least squares with an intercept, using a single aggregation of means and covariances.

    Constant or collinear predictors get the minimum-norm solution, where Spark ML would use an iterative solver.
    """
    columns = [*predictors, target]
    covariances_sql = ", ".join(
        f"covar_pop({left}, {right})" for left in columns for right in columns
    )
    stats = df.agg(
        *named_columns(
            size="count(*)",
            means=f"array({', '.join(f'avg({name})' for name in columns)})",
            varies=f"array({', '.join(f'min({name}) < max({name})' for name in columns)})",
            covariances=f"array({covariances_sql})",
        )
    ).first()
    if not stats.size:
        return LinearFit(0, 0.0, [0.0] * len(predictors), None)
    covariance = np.reshape(stats.covariances, (len(columns), -1)) * np.outer(
        stats.varies, stats.varies
    )
    # Standardize the predictors so that large differences in scale are not mistaken for collinearity.
    scale = np.where(stats.varies, np.sqrt(covariance.diagonal()), 1.0)[:-1]
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    target_covariance = covariance[:-1, -1]
    coefficients = (
        np.linalg.lstsq(correlation, target_covariance / scale, rcond=1e-12)[0] / scale
    )
    r2 = (
        float(coefficients @ target_covariance / covariance[-1, -1])
        if stats.varies[-1]
        else None
    )
    return LinearFit(
        stats.size,
        float(stats.means[-1] - coefficients @ stats.means[:-1]),
        coefficients.tolist(),
        r2,
    )
