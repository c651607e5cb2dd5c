"""Multivariate outlier scoring using the Mahalanobis distance."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    sqrt,
)

from lakewright.operators.layout import with_column_evaluated_once

# Rows beyond this Mahalanobis distance are excluded from the second fit.
TRIM_DISTANCE = 5.0
# Standard deviation floor that keeps the covariance matrix invertible when a signal is nearly constant.
MIN_SPREAD = 0.05


def _fit_mean_and_precision(
    df: DataFrame, signals: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and inverse covariance in one aggregation, ignoring rows with missing signals."""
    pairs = list(combinations_with_replacement(range(len(signals)), 2))
    sums_sql = ", ".join(f"coalesce(sum({name}), 0D)" for name in signals)
    products_sql = ", ".join(
        f"coalesce(sum({signals[i]} * {signals[j]}), 0D)" for i, j in pairs
    )
    complete_df = df.dropna(subset=list(signals))
    count, sums, product_sums = complete_df.selectExpr(
        "count(*)", f"array({sums_sql})", f"array({products_sql})"
    ).first()

    mean = np.array(sums) / max(count, 1)
    covariance = np.zeros((len(signals), len(signals)))
    for (i, j), product_sum in zip(pairs, product_sums, strict=True):
        covariance[i, j] = covariance[j, i] = (
            product_sum / max(count, 1) - mean[i] * mean[j]
        )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return mean, eigenvectors / np.maximum(eigenvalues, MIN_SPREAD**2) @ eigenvectors.T


def _score_rows(
    df: DataFrame, signals: Sequence[str], mean: np.ndarray, precision: np.ndarray
) -> DataFrame:
    def weighted_sum(weights: np.ndarray) -> Column:
        return expr(
            " + ".join(
                f"_off_{name} * {weight}D"
                for name, weight in zip(signals, weights, strict=True)
            )
        )

    deviations = {
        f"_off_{name}": coalesce(col(name) - float(mean[i]), lit(0.0))
        for i, name in enumerate(signals)
    }
    weighted_deviations = {
        f"_pull_{name}": weighted_sum(precision[i]) for i, name in enumerate(signals)
    }
    distance = sqrt(
        F.abs(expr(" + ".join(f"_off_{name} * _pull_{name}" for name in signals)))
    )
    # Conditional z-scores: how many standard deviations each signal is from its expected value given the others.
    z_scores = array(
        *[
            F.abs(name) / float(np.sqrt(precision[i, i]))
            for i, name in enumerate(weighted_deviations)
        ]
    )
    main_signal = get(
        lit(list(signals)),
        array_position(z_scores, array_max(z_scores)).cast("int") - 1,
    )
    scored_df = with_column_evaluated_once(
        df.withColumns(deviations).withColumns(weighted_deviations),
        "anomaly_score",
        distance,
    )
    return scored_df.select(
        *df.columns, "anomaly_score", main_signal.alias("main_signal")
    )


def with_anomaly_score(df: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Add `anomaly_score`, the Mahalanobis distance over `signals`, and `main_signal`, the most anomalous of them.

    The distribution is fitted twice, the second time without the outliers of the first fit, so that extreme outliers
    don't mask smaller ones. Null signals are imputed with the mean. Only means and covariances are collected.
    """
    initial_scores = _score_rows(df, signals, *_fit_mean_and_precision(df, signals))
    return _score_rows(
        df,
        signals,
        *_fit_mean_and_precision(
            initial_scores.filter(col("anomaly_score") <= TRIM_DISTANCE), signals
        ),
    )
