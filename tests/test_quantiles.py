"""Exact quantiles against numpy, including the narrowing path; fences and medians."""

import numpy as np
import pandas as pd
import pytest

from tabflow.operators.impute import fill_missing, fit_medians
from tabflow.operators.outliers import fit_fences, outlier_flag
from tabflow.operators.quantiles import approx_quantiles, exact_quantiles
from tabflow.operators.scale import fit_moments, standardize


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(7)
    n = 5000
    heavy = np.where(rng.random(n) < 0.35, 3.0, rng.exponential(size=n))  # a third of rows share one value
    ints = rng.integers(0, 4, n).astype(float)
    ints[:50] = np.nan
    pdf = pd.DataFrame({"normal": rng.normal(size=n), "heavy": heavy, "ints": ints})
    return pdf, spark.createDataFrame(pdf).repartition(5)


@pytest.mark.parametrize("limit", [100_000, 40, 2])
def test_exact_quantiles_match_numpy(frame, limit):
    pdf, df = frame
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, list(pdf.columns), probs, collect_limit=limit, accuracy=50)
    for col in pdf.columns:
        expected = np.quantile(pdf[col].dropna().to_numpy(), probs)
        assert np.allclose(got[col], expected, rtol=0, atol=1e-12), col


def test_quantiles_independent_of_partitioning(frame):
    pdf, df = frame
    a = exact_quantiles(df.coalesce(1), ["heavy"], [0.25, 0.75], collect_limit=10, accuracy=20)
    b = exact_quantiles(df.repartition(13), ["heavy"], [0.25, 0.75], collect_limit=10, accuracy=20)
    assert a == b


def test_approx_quantiles_rank_error(frame):
    pdf, df = frame
    got = approx_quantiles(df, ["normal"], [0.25, 0.5, 0.75], accuracy=10_000)
    n, values = got["normal"]
    data = np.sort(pdf["normal"].to_numpy())
    for p, v in zip([0.25, 0.5, 0.75], values):
        rank = np.searchsorted(data, v) + 1
        assert abs(rank - p * n) <= 0.01 * n + 1


def test_fences_and_medians_on_small_examples(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    fence = fit_fences(df, ["x"])["x"]
    assert (fence.lower, fence.upper) == (-2.75, 9.25)
    flags = [r[0] for r in df.select(outlier_flag("x", fence)).collect()]
    assert flags == [False, False, False, True, False]
    edge = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 7)], "x double")
    f2 = fit_fences(edge, ["x"])["x"]
    assert f2.upper == 7.0
    assert not any(r[0] for r in edge.select(outlier_flag("x", f2)).collect())
    longs = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x bigint")
    filled = fill_missing(longs, fit_medians(longs, ["x"])).collect()
    assert filled[-1].x == 2.5


def test_standardize_population_sd(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "x double, c double")
    stats = fit_moments(df, ["x", "c"])
    assert stats["x"][0] == 4.0 and abs(stats["x"][1] - 3.5355339) < 1e-6
    out = standardize(df, stats).collect()
    assert [r.c for r in out] == [0.0] * 4
    assert abs(sum(r.x for r in out)) < 1e-12
