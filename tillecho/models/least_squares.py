"""Ordinary least squares on integer data.

Spark aggregates the rows into the sums for the normal equations. This small system is solved with exact
rational arithmetic, so singularity is detected without a numerical tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame


class Fit(NamedTuple):
    """A coefficient and its classical standard error per term, and the sum of squared residuals."""

    coefficients: list[float]
    std_errors: list[float]
    residual: Fraction


@dataclass(frozen=True)
class Moments:
    """Sums of pairwise column products (the Gram matrix), sufficient to regress any column on any others."""

    columns: list[str]
    n_rows: int
    sums: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> Moments:
        """Compute the moments in one pass. All values must be non-null integers or booleans."""
        columns = df.columns
        products = ", ".join(f"sum({a} * {b})" for a in columns for b in columns)
        decimal_df = df.select(*[df[name].cast("decimal(19,0)") for name in columns])
        n_rows, sums = decimal_df.selectExpr("count(*)", f"array({products})").first()
        return cls(
            columns,
            n_rows,
            np.array([Fraction(total or 0) for total in sums]).reshape(
                len(columns), -1
            ),
        )

    def fit(self, target: str, terms: Sequence[str]) -> Fit | None:
        """Regress `target` on `terms`. Return None if the system is singular or `n_rows <= len(terms)`."""
        x = [self.columns.index(name) for name in terms]
        y = self.columns.index(target)
        inverse = _invert(self.sums[np.ix_(x, x)]) if self.n_rows > len(terms) else None
        if inverse is None:
            return None
        coefficients = inverse @ self.sums[x, y]
        residual = self.sums[y, y] - coefficients @ self.sums[x, y]
        variances = inverse.diagonal() * residual / (self.n_rows - len(terms))
        return Fit(
            [float(value) for value in coefficients],
            [math.sqrt(value) for value in variances],
            residual,
        )


def _invert(gram: np.ndarray) -> np.ndarray | None:
    """Invert by Gauss-Jordan elimination, or return None. A Gram matrix is singular iff a diagonal pivot is 0."""
    k = len(gram)
    augmented = np.hstack([gram, np.identity(k, dtype=object)])
    for i in range(k):
        if augmented[i, i] == 0:
            return None
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, k:]
