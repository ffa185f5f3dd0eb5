"""Physical plans: pruned scans, no Python steps, no shuffle in scoring."""

import contextlib
import io
import re

from tabflow.operators.models import BalancedClassifier, featurize, full_pipeline
from tabflow.plans import catalog, profiling, requests, training


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _python_nodes(plan: str) -> int:
    return len(re.findall(r"(ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas) \(", plan))


def test_catalog_plans_have_no_python_steps(spark, sf_small):
    for query in (catalog.genre_class_counts_after_cleaning, catalog.prepare_catalog, catalog.first_genre_query,
                  catalog.release_year_query, catalog.genre_vocabulary_drift):
        assert _python_nodes(_plan(query(spark, sf_small))) == 0, query.__name__


def test_request_plans_have_no_python_steps(spark, sf_small):
    for query in (requests.parse_request_body, requests.validate_first_error, requests.validate_all_errors):
        assert _python_nodes(_plan(query(spark, sf_small))) == 0, query.__name__


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(profiling.describe_numeric(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(re.findall(r"(\w+):", s)) <= {"budget", "revenue", "runtime", "vote_average",
                                                               "vote_count"} for s in schemas)
    plan = _plan(catalog.first_genre_query(spark, sf_small))
    assert re.findall(r"ReadSchema: struct<([^>]*)>", plan) == ["film_id:bigint,genres:string"]


def test_prepared_table_and_catalog_scoring_need_no_shuffle(spark, sf_small):
    # Statistics are fitted by separate aggregates; the prepared rows and their
    # scores are then a projection of the cached stage.
    assert "Exchange" not in _plan(catalog.prepare_catalog(spark, sf_small))
    prep = catalog.prepare_catalog_frame(spark, sf_small)
    rows = training.model_rows(prep)
    fitted = BalancedClassifier(family="Decision Tree", maxDepth=3, numFeatures=4 + len(prep.genres)).fit(
        featurize(rows, prep.genres))
    scored = _plan(full_pipeline(prep.genres, fitted).transform(rows))
    assert "Exchange" not in scored and _python_nodes(scored) == 0


def test_money_filter_is_pushed_to_the_scan(spark, sf_small):
    plan = _plan(profiling.budget_revenue_correlation(spark, sf_small))
    assert "GreaterThan(budget,0)" in plan and "GreaterThan(revenue,0)" in plan
