"""Catalog path: stage counts and genre-by-class counts against DuckDB."""

import os

import pytest

from tabflow.plans import catalog
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_genre_class_counts_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip("no odd tables")
    df = catalog.genre_class_counts_after_cleaning(spark, d)
    assert_same_rows(df, catalog.GENRE_CLASS_COUNTS_SQL, d)


def test_funnel_never_grows(spark, sf_small):
    rows = catalog.catalog_filter_funnel(spark, sf_small).orderBy("step_no").collect()
    assert [r.step_no for r in rows] == [1, 2, 3, 4, 5, 6]
    counts = [r.rows for r in rows]
    assert counts == sorted(counts, reverse=True)
    total = catalog.genre_class_counts_after_cleaning(spark, sf_small).groupBy().sum("rows").first()[0]
    assert total == counts[-1]
