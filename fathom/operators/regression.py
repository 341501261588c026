"""Least-squares regression from sums of products, fitted without gathering rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.operators.summaries import cross_products


def finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every one of the columns is present and finite."""
    for c in columns:
        df = df.where(F.abs(F.col(c).cast("double")) < math.inf)  # false for NaN, unknown for NULL
    return df


@dataclass
class LinearModel:
    """target = mean + the weighted distances of the features from their centres."""

    target: str
    features: list[str]
    mean: float
    centres: list[float]
    weights: list[float]

    def predict(self) -> Column:
        value = F.lit(self.mean)
        for name, centre, weight in zip(self.features, self.centres, self.weights, strict=True):
            value = value + F.lit(weight) * (F.col(name).cast("double") - F.lit(centre))
        return value


def fit_linear(df: DataFrame, target: str, features: Sequence[str]) -> LinearModel | None:
    """The fit with the least squared error over rows of finite values; None without rows.

    Where features depend on each other, the smallest weights of all best fits are taken. One
    matrix with a row and a column for each feature reaches the driver.
    """
    features = list(features)
    sums = cross_products(df, [*features, target])
    if not sums.n[-1, -1]:
        return None
    scale = np.sqrt(np.diag(sums.spread)[:-1])
    used = scale > 0  # a constant feature tells nothing
    weights = np.zeros(len(features))
    if used.any():
        scale = scale[used]
        inner = sums.both[:-1, :-1][np.ix_(used, used)] / np.outer(scale, scale)
        outer = sums.both[:-1, -1][used] / scale
        found = np.linalg.lstsq(inner, outer, rcond=1e-12)[0]
        if found @ outer > 1e-12 * sums.spread[-1, -1]:  # less is what rounding leaves
            weights[used] = found / scale
    centres = np.diag(sums.mean)
    return LinearModel(target, features, float(centres[-1]), centres[:-1].tolist(), weights.tolist())


def model_errors(df: DataFrame, by: str, target: str, features: Sequence[str], train: Column) -> DataFrame:
    """Fit on the training rows, and compare the model with their mean on each value of `by`.

    Returns `by`, n, rmse and baseline_rmse. Rows with a missing or infinite value are left out.
    Without training rows both errors are NULL.
    """
    rows = finite_rows(df, [target, *features])
    model = fit_linear(rows.where(train), target, features)
    if model is None:
        return rows.groupBy(by).agg(F.count("*").alias("n")).selectExpr("*", "cast(null as double) as rmse", "cast(null as double) as baseline_rmse")
    y = F.col(target).cast("double")
    model_error, mean_error = (y - model.predict()) ** 2, (y - F.lit(model.mean)) ** 2
    return rows.groupBy(by).agg(F.count("*").alias("n"), F.sqrt(F.avg(model_error)).alias("rmse"), F.sqrt(F.avg(mean_error)).alias("baseline_rmse"))
