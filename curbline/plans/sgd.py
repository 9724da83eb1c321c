"""Per-segment trend fitted by stochastic gradient descent.

The closed-form slope is exact for five points; this fit exists for
comparison with iterative regression.  Each segment's five (year, count)
points are visited one at a time in a fixed shuffled order per epoch and
the slope and intercept updated after each point with a decaying step.

Spark has no per-row iterative solver, so the loop runs in
``mapInPandas``: every Arrow batch fits all of its rows at once, one
vectorised numpy update per step, and the rows stay where Spark
partitioned them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from pyspark import cloudpickle

from curbline.functions import COUNT_COLUMNS
from curbline.plans.trend import segment_trend_report

# Ship this module's task code by value, so executors need numpy and pandas
# but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Point visiting orders, one per epoch in turn (positions 0-4 of the series).
VISIT_ORDERS = ((0, 3, 1, 4, 2), (4, 1, 3, 0, 2), (2, 0, 4, 1, 3), (3, 4, 0, 2, 1))


def sgd_fit(y: np.ndarray, epochs: int = 400, rate: float = 0.2, decay: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Slope and intercept of count on centred year for each row of ``y`` (rows x years)."""
    n = y.shape[1]
    x = np.arange(n, dtype=float) - (n - 1) / 2
    scale = max(float(np.max(np.abs(x))) ** 2, 1.0)
    w = np.zeros(y.shape[0])
    b = np.zeros(y.shape[0])
    for epoch in range(epochs):
        lr = rate / (1.0 + decay * epoch) / scale
        order = VISIT_ORDERS[epoch % len(VISIT_ORDERS)] if n == 5 else range(n)
        for i in order:
            err = w * x[i] + b - y[:, i]
            w -= lr * err * x[i]
            b -= lr * err
    return w, b


def _fit_batches(batches: Iterator[pd.DataFrame], epochs: int) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        w, b = sgd_fit(pdf[list(COUNT_COLUMNS)].to_numpy(dtype=float), epochs)
        yield pdf.assign(sgd_coef=w, sgd_intercept=b)


def segment_trend_sgd_from(report: DataFrame, epochs: int = 400) -> DataFrame:
    """Add the SGD slope and intercept next to the closed-form slope."""
    base = report.select("physical_id", *COUNT_COLUMNS, "ols_coef")
    schema = StructType(
        list(base.schema.fields) + [StructField("sgd_coef", DoubleType()), StructField("sgd_intercept", DoubleType())]
    )
    return base.mapInPandas(lambda it: _fit_batches(it, epochs), schema)


def segment_trend_sgd(spark: SparkSession, base: str) -> DataFrame:
    """The flagship report with an SGD-fitted slope per segment, in report order."""
    return segment_trend_sgd_from(segment_trend_report(spark, base)).orderBy("physical_id")
