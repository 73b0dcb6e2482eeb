"""Labelled rows for fitting classifiers, and the logistic fit they share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import written


def labelled_sample(labels: DataFrame, doc_id: str, label: str, rows: int) -> DataFrame:
    """At most `rows` documents with their 0/1 label, as (labelled, label).

    The pick follows a hash of the id. A document labelled more than once has
    the higher label; null ids and null labels are left out.
    """
    one_each = (
        labels.select(labels[doc_id].cast("long").alias("labelled"), labels[label].cast("int").alias("label"))
        .where("labelled IS NOT NULL AND label IS NOT NULL").groupBy("labelled").agg(F.max("label").alias("label"))
    )
    return written(one_each.orderBy(F.xxhash64(F.lit(11), "labelled"), "labelled").limit(rows), "labelled")


def logistic_fit(rows: np.ndarray, label: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a ridge logistic regression, the constant last, by Newton steps."""
    x = np.column_stack([rows, np.ones(len(rows))])
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    fit = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weight * (label - chance)) - penalty @ fit
        curve = (x * (weight * np.maximum(chance * (1 - chance), 1e-6))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        fit += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return fit
