"""Features, scores and reports of the request log against plain Python over the raw bodies."""

import json
import os
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import numpy as np
import pytest
from tabflow.operators.models import BalancedClassifier
from tabflow.plans import requests as rq
from tests.test_requests import VOCAB, _expected

FROZEN = {"runtime": (109.60243, 19.89296), "rating": (6.22938, 0.86751), "votes": (646.32763, 816.921), "year": (2002.04256, 12.29971)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, data_root):
    """The folder, and every request with its verdict and, if valid, its values in feature order and its genre."""
    folder = os.path.join(data_root, request.param)
    rows = duckdb.sql("SELECT request_id, caller_id, CAST(timezone('UTC', received_at) AS DATE), content_type, body "
                      f"FROM '{folder}/score_requests.parquet'").fetchall()
    found = []
    for request_id, caller, day, content_type, body in rows:
        valid, kind, field = _expected(content_type, body)
        values = json.loads(body) if valid else {}
        found.append((request_id, caller, day, kind, field, body,
                      [float(values[f]) for f in FROZEN] if valid else None, values["genre"].strip() if valid else None))
    return folder, found


def _vector(numbers, genre):
    return [(x - mean) / sd for x, (mean, sd) in zip(numbers, FROZEN.values())] + [float(g == genre) for g in VOCAB]


def _half_up(share):
    return float(Decimal(share).quantize(Decimal("0.0001"), ROUND_HALF_UP))


def test_features(spark, log):
    folder, rows = log
    expected = sorted((r[0], _vector(*r[6:])) for r in rows if r[6])
    got = sorted((r.request_id, r.features) for r in rq.feature_vector(spark, folder).collect())
    assert [g[0] for g in got] == [e[0] for e in expected]
    np.testing.assert_allclose([g[1] for g in got], [e[1] for e in expected], rtol=1e-9, atol=1e-9)
    scaled = sorted((r.request_id, [r.runtime_z, r.rating_z, r.votes_z, r.year_z]) for r in rq.scale_frozen(spark, folder).collect())
    np.testing.assert_allclose([s[1] for s in scaled], [e[1][:4] for e in expected], rtol=1e-9, atol=1e-9)


def test_rejections(spark, log):
    folder, rows = log
    bad = [r for r in rows if not r[6]]
    got = rq.rejected_requests(spark, folder).select("request_id", "caller_id", "error_kind", "error_field", "body").collect()
    assert Counter(map(tuple, got)) == Counter((r[0], r[1], r[3], r[4], r[5]) for r in bad)
    days = {(r.received_date, r.error_kind): r.requests for r in rq.rejection_reason_counts(spark, folder).collect()}
    assert days == Counter((r[2], r[3]) for r in bad)
    callers = Counter(r[1] for r in rows)
    rejected = Counter(r[1] for r in bad)
    assert {r.caller_id: tuple(r)[1:] for r in rq.caller_rejection_rates(spark, folder).collect()} == {
        c: (n, rejected[c], _half_up(rejected[c] / n)) for c, n in callers.items()}


def test_drift(spark, log):
    folder, rows = log
    got = {r.feature: r for r in rq.request_feature_drift(spark, folder).collect()}
    assert set(got) == set(FROZEN)
    for i, (field, (frozen_mean, frozen_sd)) in enumerate(FROZEN.items()):
        values = [r[6][i] for r in rows if r[6]]
        mean, sd = statistics.fmean(values), statistics.pstdev(values)
        expected = (len(values), mean, sd, frozen_mean, frozen_sd, (mean - frozen_mean) / frozen_sd, sd / frozen_sd)
        assert tuple(got[field])[1:] == pytest.approx(expected, rel=1e-6, abs=1e-6)
