"""Interquartile-range (IQR) outlier fences.

A value is an outlier when it lies strictly below ``Q1 - 1.5 IQR`` or
strictly above ``Q3 + 1.5 IQR``; a missing value never is.  All fences are
fitted once on the unfiltered input, and a row is removed when it is an
outlier in any of the chosen columns (no repeated removal).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.numeric import as_double
from tabflow.operators.quantiles import approx_quantiles, exact_quantiles

IQR_FACTOR = 1.5


@dataclass(frozen=True)
class Fence:
    q1: float
    q3: float

    @property
    def iqr(self) -> float:
        return self.q3 - self.q1

    @property
    def lower(self) -> float:
        return self.q1 - IQR_FACTOR * self.iqr

    @property
    def upper(self) -> float:
        return self.q3 + IQR_FACTOR * self.iqr


def fit_fences(df: DataFrame, columns: list[str], **kw) -> dict[str, Fence | None]:
    """Fences from exact interpolated quartiles of each column."""
    qs = exact_quantiles(df, columns, [0.25, 0.75], **kw)
    return {c: (Fence(*v) if v[0] is not None else None) for c, v in qs.items()}


def fit_approx_fences(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> dict[str, Fence | None]:
    """Fences from one-pass approximate quartiles (rank error n / accuracy)."""
    qs = approx_quantiles(df, columns, [0.25, 0.75], accuracy)
    return {c: (Fence(*v) if v[0] is not None else None) for c, (_, v) in qs.items()}


def outlier_flag(value: str | Column, fence: Fence | None) -> Column:
    """True when the value is strictly outside the fence; never for a missing value."""
    if fence is None:
        return F.lit(False)
    x = as_double(value)
    return F.coalesce((x < F.lit(fence.lower)) | (x > F.lit(fence.upper)), F.lit(False))


def any_outlier(fences: dict[str, Fence | None]) -> Column:
    flag = F.lit(False)
    for c, fence in fences.items():
        flag = flag | outlier_flag(c, fence)
    return flag


def drop_outliers(df: DataFrame, fences: dict[str, Fence | None]) -> DataFrame:
    """Rows flagged in none of the fenced columns."""
    return df.where(~any_outlier(fences))


def iqr_report(df: DataFrame, fences: dict[str, Fence | None]) -> DataFrame:
    """Per column: quartiles, IQR and fences (2 decimals), outlier count, and
    the row counts before and after removal - one aggregate over the input."""
    cols = list(fences)
    exprs = [F.count("*").alias("rows_before"),
             F.count_if(~any_outlier(fences)).alias("rows_after")]
    exprs += [F.count_if(outlier_flag(c, fences[c])).alias(f"o{i}") for i, c in enumerate(cols)]

    def lit2(v):
        return F.round(F.lit(v).cast("double"), 2)

    rows = []
    for i, c in enumerate(cols):
        f = fences[c]
        vals = (f.q1, f.q3, f.iqr, f.lower, f.upper) if f else (None,) * 5
        rows.append(F.struct(
            F.lit(c).alias("column_name"), lit2(vals[0]).alias("q1"), lit2(vals[1]).alias("q3"),
            lit2(vals[2]).alias("iqr"), lit2(vals[3]).alias("lower"), lit2(vals[4]).alias("upper"),
            F.col(f"o{i}").cast("long").alias("outliers"),
            F.col("rows_before").cast("long").alias("rows_before"),
            F.col("rows_after").cast("long").alias("rows_after")))
    return df.agg(*exprs).select(F.inline(F.array(*rows)))
