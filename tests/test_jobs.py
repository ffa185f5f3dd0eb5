"""Job entry points: reports, written tables and failures on missing columns."""

import os

import pytest

from tabflow.plans import catalog, small_path
from tabflow.sources.files import read_csv
from tabflow.sources.tables import MissingColumnsError


def test_prepare_catalog_job(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "prepared")
    with pytest.warns(UserWarning):
        reports = catalog.run_prepare_catalog(spark, sf_tiny, out)
    funnel = [r.rows for r in reports["funnel"].orderBy("step_no").collect()]
    written = read_csv(spark, out, None)
    assert written.columns[0] == "film_id" and written.columns[-1] == "label"
    assert written.count() == funnel[-1]
    assert sum(r["count"] for r in reports["classes"].collect()) == funnel[-1]
    assert {r.column_name for r in reports["outliers"].collect()} == {"roi", "budget", "revenue"}


def test_missing_required_columns_are_named(spark, sf_tiny):
    raw = catalog.load_catalog(spark, sf_tiny).drop("vote_count", "genres")
    with pytest.raises(MissingColumnsError) as err:
        catalog.prepare(raw)
    assert err.value.missing == ["vote_count", "genres"]


def test_small_path_jobs(spark, sf_small, tmp_path):
    first, second = str(tmp_path / "processed"), str(tmp_path / "final")
    reports = small_path.run_preprocess(spark, sf_small, first)
    assert {r.column_name for r in reports["imputed"].collect()} <= set(small_path.NUMERIC)
    assert sorted(r.label for r in reports["label_map"].collect()) == list(range(reports["label_map"].count()))
    scaled = small_path.run_scale(spark, sf_small, second)
    fences = {r.column_name: r for r in scaled["fences"].collect()}
    kept = read_csv(spark, second, None).count()
    assert all(r.rows_after == kept for r in fences.values())
    assert os.path.isdir(first)
    for r in scaled["scaling"].collect():
        assert abs(r.mean) < 1e-4
