"""Standardization: z = (x - mean) / population standard deviation.

Moments are fitted in one aggregate.  A constant column (deviation 0)
becomes 0 and nulls pass through.  The scoring service's frozen constants
live here too, so requests are scaled exactly as the deployed model expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.numeric import as_double

# Frozen scaling constants of the scoring service: field -> (mean, standard deviation).
FROZEN_STATS: dict[str, tuple[float, float]] = {
    "rating": (6.22938, 0.86751),
    "votes": (646.32763, 816.921),
    "runtime": (109.60243, 19.89296),
    "year": (2002.04256, 12.29971),
}


def fit_moments(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column's non-missing values."""
    exprs = []
    for i, c in enumerate(columns):
        x = as_double(c)
        exprs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*exprs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def zscore(value: str | Column, mean: float | None, sd: float | None) -> Column:
    x = as_double(value)
    if mean is None:
        return F.lit(None).cast("double")
    if not sd:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(sd)


def standardize(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    return df.withColumns({c: zscore(c, m, s) for c, (m, s) in stats.items()})


def scale_check(df: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, mean and sample std (4 decimals) of each scaled column."""
    exprs = []
    for i, c in enumerate(columns):
        x = as_double(c)
        exprs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.round(F.col(f"m{i}"), 4).alias("mean"),
                              F.round(F.col(f"s{i}"), 4).alias("std")) for i, c in enumerate(columns)])
    return df.agg(*exprs).select(F.inline(rows))


def drift_rows(df: DataFrame, features: list[str], frozen: dict[str, tuple[float, float]] = FROZEN_STATS,
               with_count: bool = False) -> DataFrame:
    """Per feature: fitted mean and population sd beside the frozen constants,
    the mean shift in frozen deviations and the ratio of deviations."""
    exprs = [F.count("*").alias("n")]
    for i, c in enumerate(features):
        x = as_double(c)
        exprs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    rows = []
    for i, c in enumerate(features):
        fm, fs = frozen[c]
        m, s = F.col(f"m{i}"), F.col(f"s{i}")
        fields = [F.lit(c).alias("feature")]
        if with_count:
            fields.append(F.col("n").cast("long").alias("requests"))
            fields += [m.alias("mean"), s.alias("sd")]
        fields += [F.lit(fm).alias("frozen_mean"), F.lit(fs).alias("frozen_sd")]
        if not with_count:
            fields += [m.alias("fitted_mean"), s.alias("fitted_sd")]
        fields += [((m - F.lit(fm)) / F.lit(fs)).alias("mean_shift"), (s / F.lit(fs)).alias("sd_ratio")]
        rows.append(F.struct(*fields))
    return df.agg(*exprs).select(F.inline(F.array(*rows)))
