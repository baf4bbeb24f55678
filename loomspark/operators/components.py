"""Principal components from one distributed pass over the rows."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def principal_components(df: DataFrame, columns: list[str], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means of ``columns``, the ``k`` orthogonal unit directions of greatest variance, and their shares of all variance.

    Only the covariance matrix reaches the driver.  Without any rows or variance, directions are the
    first axes and shares are 0.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row = df.agg(*[F.avg(c) for c in columns], *[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).first()
    values = np.array([0.0 if v is None else v for v in row])
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), v in zip(pairs, values[len(columns):]):
        covariance[i, j] = covariance[j, i] = v
    size, directions = np.linalg.eigh(covariance)
    total = max(covariance.trace(), 0.0)
    return values[:len(columns)], directions[:, ::-1][:, :k].T, np.maximum(size[::-1][:k], 0) / total if total else np.zeros(k)


def project(df: DataFrame, columns: list[str], means: np.ndarray, directions: np.ndarray, names: list[str]) -> DataFrame:
    """Add the coordinates of each row, centred by ``means``, along ``directions`` as ``names``."""
    along = lambda d: sum(((F.col(c) - float(m)) * float(w) for c, m, w in zip(columns, means, d)), F.lit(0.0))
    return df.withColumns({name: along(d) for name, d in zip(names, directions)})
