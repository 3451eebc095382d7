"""Least-squares polynomial fits as aggregates.

A degree-1 or degree-2 fit needs only a handful of moment sums, so one
partial aggregate over any number of rows yields the normal equations.
The quadratic fit centres x first (the mean comes from a first pass), which
keeps the 3x3 system well conditioned, then solves it by Cramer's rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class PolyFit:
    """Coefficients of ``intercept + coef_x x + coef_x2 x^2`` (coef_x2 is None for a line)."""

    n: int
    intercept: float | None
    coef_x: float | None
    coef_x2: float | None

    def predict(self, x: Column) -> Column:
        if self.intercept is None:
            return F.lit(None).cast("double")
        out = F.lit(self.intercept) + F.lit(self.coef_x) * x
        if self.coef_x2 is not None:
            out = out + F.lit(self.coef_x2) * x * x
        return out


def fit_line(df: DataFrame, x: str, y: str) -> PolyFit:
    """Ordinary least-squares line; null coefficients below two rows or for constant x."""
    r = df.agg(F.count(F.lit(1)).alias("n"), F.regr_slope(F.col(y).cast("double"), F.col(x)).alias("b"),
               F.regr_intercept(F.col(y).cast("double"), F.col(x)).alias("a"),
               F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if r["n"] < 2 or r["lo"] == r["hi"] or r["b"] is None:
        return PolyFit(r["n"], None, None, None)
    return PolyFit(r["n"], float(r["a"]), float(r["b"]), None)


def fit_quadratic(df: DataFrame, x: str, y: str) -> PolyFit:
    """Least-squares quadratic; null coefficients with fewer than three distinct x values."""
    first = df.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("m"), F.min(x).alias("lo"),
                   F.max(x).alias("hi")).first()
    n = first["n"]
    if n < 3 or first["lo"] == first["hi"]:
        return PolyFit(n, None, None, None)
    m, lo, hi = float(first["m"]), first["lo"], first["hi"]
    u = F.col(x).cast("double") - F.lit(m)
    yy = F.col(y).cast("double")
    s = df.agg(F.sum(u).alias("s1"), F.sum(u * u).alias("s2"), F.sum(u * u * u).alias("s3"),
               F.sum(u * u * u * u).alias("s4"), F.sum(yy).alias("t0"), F.sum(u * yy).alias("t1"),
               F.sum(u * u * yy).alias("t2"),
               F.count_if((F.col(x) > F.lit(lo)) & (F.col(x) < F.lit(hi))).alias("inner")).first()
    if s["inner"] == 0:
        return PolyFit(n, None, None, None)
    s1, s2, s3, s4, t0, t1, t2 = (float(s[k]) for k in ("s1", "s2", "s3", "s4", "t0", "t1", "t2"))
    det = n * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    if det == 0:
        return PolyFit(n, None, None, None)
    a = (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)) / det
    b = (n * (t1 * s4 - s3 * t2) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)) / det
    c = (n * (s2 * t2 - t1 * s3) - s1 * (s1 * t2 - t1 * s2) + t0 * (s1 * s3 - s2 * s2)) / det
    return PolyFit(n, a - b * m + c * m * m, b - 2 * c * m, c)


def fit_polynomial(df: DataFrame, x: str, y: str, degree: int) -> PolyFit:
    if degree == 1:
        return fit_line(df, x, y)
    if degree == 2:
        return fit_quadratic(df, x, y)
    raise ValueError("degree must be 1 or 2")
