"""Median imputation: fill numeric gaps with each column's median.

Fitting computes the medians in aggregates (exact by default, approximate
on request); applying them is a projection.  Columns come back as double so
a fractional median is never truncated into an integer column, and a column
without any value stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.numeric import as_double
from tabflow.operators.quantiles import approx_quantiles, exact_medians


def fit_medians(df: DataFrame, columns: list[str], **kw) -> dict[str, float | None]:
    """Exact median of each column's non-missing values."""
    return exact_medians(df, columns, **kw)


def fit_approx_medians(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """A value whose rank is within ``n / accuracy`` of ``n / 2`` per column."""
    return {c: q[0] for c, (_, q) in approx_quantiles(df, columns, [0.5], accuracy).items()}


def fill_missing(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace null and NaN in each column by its fill value, as double."""
    return df.withColumns({c: F.coalesce(as_double(c), F.lit(v).cast("double"))
                           for c, v in fills.items()})


def impute_report(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """column_name, filled (missing count), median (2 decimals) for columns with gaps.

    Computed from the input before imputation in one aggregate.
    """
    cols = list(fills)
    agg = df.agg(*[F.count_if(as_double(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("long").alias("filled"),
                              F.round(F.lit(fills[c]).cast("double"), 2).alias("median"))
                     for i, c in enumerate(cols)])
    return agg.select(F.inline(rows)).where(F.col("filled") > 0)
