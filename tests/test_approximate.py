"""Approximate queries: every returned quantile is a column value within the stated rank error."""

import bisect
import math
import os

import duckdb
import pytest

from tabflow.plans import catalog, profiling, small_path

MEASURES = ["budget", "revenue", "runtime", "vote_average", "vote_count"]


def _values(path, table, column):
    rows = duckdb.sql(f"SELECT CAST({column} AS DOUBLE) FROM '{path}/{table}.parquet' "
                      f"WHERE {column} IS NOT NULL AND NOT isnan(CAST({column} AS DOUBLE))").fetchall()
    return sorted(r[0] for r in rows)


def _within_rank(values, v, target):
    n = len(values)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    return lo <= hi and (lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_rank_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r.column_name: r for r in profiling.approx_quartiles(spark, d).collect()}
    for c in MEASURES:
        values = _values(d, "film_catalog", c)
        r = got[c]
        assert r.n == len(values)
        assert r.q25 <= r.q50 <= r.q75
        for p, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            assert _within_rank(values, v, p * len(values)), (c, p, v)


def test_approx_median_impute(spark, sf_small):
    got = small_path.approx_median_impute(spark, sf_small).collect()
    raw = {r[0]: r for r in duckdb.sql(
        f"SELECT sample_id, budget, revenue, rating, votes, runtime, year FROM '{sf_small}/film_sample.parquet'"
    ).fetchall()}
    for i, c in enumerate(small_path.NUMERIC, start=1):
        values = _values(sf_small, "film_sample", c)
        fills = {r[c] for r in got if raw[r.sample_id][i] is None or (isinstance(raw[r.sample_id][i], float)
                                                                     and math.isnan(raw[r.sample_id][i]))}
        assert len(fills) <= 1
        for v in fills:
            assert _within_rank(values, v, len(values) / 2)


def test_approx_iqr_filter_keeps_prepared_shape(spark, sf_small):
    exact = catalog.prepare_catalog(spark, sf_small)
    approx = catalog.approx_iqr_filter(spark, sf_small)
    assert approx.columns == exact.columns
    n_exact, n_approx = exact.count(), approx.count()
    assert abs(n_exact - n_approx) <= 0.05 * n_exact


def test_approximate_path_fits_nothing_exactly(spark, sf_tiny, monkeypatch):
    def refuse(*args, **kw):
        raise AssertionError("exact statistics were fitted")
    monkeypatch.setattr(catalog, "fit_medians", refuse)
    monkeypatch.setattr(catalog, "fit_fences", refuse)
    assert catalog.approx_iqr_filter(spark, sf_tiny).count() > 0
