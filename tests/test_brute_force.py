"""Queries without a SQL statement, checked against direct Python computations
over the whole test tables."""

import json
import math
import os
import re

import duckdb
import numpy as np
import pytest

from tabflow.plans import profiling, requests

FIELDS = ["rating", "votes", "runtime", "year", "genre"]


def _is_json_media(ct):
    media = (ct or "").split(";")[0].strip().lower()
    return media == "application/json" or (media.startswith("application/") and media.endswith("+json"))


def _reject(name):
    raise ValueError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_request_body(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = duckdb.sql(f"SELECT request_id, content_type, body FROM '{d}/score_requests.parquet'").fetchall()
    expected = []
    for rid, ct, body in rows:
        if not _is_json_media(ct):
            expected.append((rid, "unsupported_media", None, None, None, None, None, None))
            continue
        try:
            data = json.loads(body, parse_constant=_reject, parse_float=str, parse_int=str)
        except ValueError:
            data = ValueError
        if data is ValueError or data is None:
            expected.append((rid, "bad_json", None, None, None, None, None, None))
        elif not isinstance(data, dict):
            expected.append((rid, "not_object", None, None, None, None, None, None))
        else:
            vals = []
            for f in FIELDS:
                v = data.get(f)
                if v is None:
                    vals.append(None)
                elif isinstance(v, bool):
                    vals.append("true" if v else "false")
                elif isinstance(v, str):
                    vals.append(v)
                else:  # lists and objects keep the numbers as written; Python kept them as text
                    vals.append(re.sub(r'"(-?[0-9][0-9.eE+-]*)"', r"\1", json.dumps(v, separators=(",", ":"), ensure_ascii=False)))
            expected.append((rid, "ok", *vals, tuple(f for f in FIELDS if f not in data)))
    got = {}
    for r in requests.parse_request_body(spark, d).collect():
        got.setdefault(r.request_id, []).append(
            (r.request_id, r.status, r.rating, r.votes, r.runtime, r.year, r.genre,
             tuple(r.absent) if r.absent is not None else None))
    exp = {}
    for e in expected:
        exp.setdefault(e[0], []).append(e)
    assert set(got) == set(exp)
    for rid in exp:
        for g, e in zip(sorted(got[rid], key=repr), sorted(exp[rid], key=repr)):
            assert g[:2] == e[:2], (g, e)
            assert g == e


_LEADING = re.compile(r"[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)")
_LEADING_INT = re.compile(r"[+-]?[0-9]+")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_all_errors(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = duckdb.sql(f"SELECT request_id, body FROM '{d}/score_requests.parquet' WHERE channel = 'form'").fetchall()
    expected = []
    for rid, body in rows:
        try:
            data = json.loads(body, parse_constant=_reject, parse_float=str, parse_int=str)
        except ValueError:
            data = None
        if not isinstance(data, dict):
            data = {}
        errors = []
        for f in FIELDS:
            v = data.get(f)
            if isinstance(v, bool):
                v = "true" if v else "false"
            elif v is not None and not isinstance(v, str):
                v = json.dumps(v)
            text = v.strip() if v is not None else None
            if not text:
                errors.append(f"{f}_required")
                continue
            if f == "year":
                m = _LEADING_INT.match(text)
                if m and not 1900 <= int(m.group(0)) <= 2100:
                    errors.append("year_range")
            elif f != "genre":
                m = _LEADING.match(text)
                if m:
                    x = float(m.group(0))
                    if f == "rating" and not 0 <= x <= 10:
                        errors.append("rating_range")
                    elif f in ("votes", "runtime") and x < 0:
                        errors.append(f"{f}_negative")
        expected.append((rid, not errors, tuple(errors)))
    got = [(r.request_id, r.valid, tuple(r.errors)) for r in requests.validate_all_errors(spark, d).collect()]
    assert sorted(got) == sorted(expected)


def test_profile_film_sample(spark, sf_small):
    pdf = duckdb.sql(f"SELECT * FROM '{sf_small}/film_sample.parquet'").df()
    got = {r.column_name: r for r in profiling.profile_film_sample(spark, sf_small).collect()}
    assert [got[c].position for c in pdf.columns] == list(range(1, len(pdf.columns) + 1))
    for c in pdf.columns:
        r = got[c]
        col = pdf[c]
        assert r.rows == len(pdf)
        assert r.missing == int(col.isna().sum())
        assert r.missing_pct == round(100 * r.missing / len(pdf) + 1e-12, 2)
        if col.dtype.kind in "if":
            v = col.dropna().astype(float).to_numpy()
            q = np.quantile(v, [0.25, 0.5, 0.75])
            for name, exp in [("mean", v.mean()), ("std", v.std(ddof=1)), ("min", v.min()), ("q1", q[0]),
                              ("median", q[1]), ("q3", q[2]), ("max", v.max())]:
                assert math.isclose(getattr(r, name), exp, abs_tol=0.0051), (c, name)
            assert r.distinct is None and r.top is None
        else:
            counts = col.dropna().value_counts()
            top = min(counts[counts == counts.max()].index)
            assert (r.distinct, r.top, r.top_freq) == (len(counts), top, int(counts.max()))
            assert r.mean is None


def test_caller_genre_mix(spark, sf_small):
    from collections import Counter

    from tests.test_requests import _expected
    rows = duckdb.sql(f"SELECT caller_id, content_type, body FROM '{sf_small}/score_requests.parquet'").fetchall()
    pairs = Counter()
    for caller, ct, body in rows:
        if _expected(ct, body)[0]:
            pairs[(caller, json.loads(body)["genre"].strip())] += 1
    totals = Counter()
    for (caller, _), n in pairs.items():
        totals[caller] += n
    expected = sorted((c, g, n, round(n / totals[c] + 1e-12, 4)) for (c, g), n in pairs.items())
    got = sorted(tuple(r) for r in requests.caller_genre_mix(spark, sf_small).collect())
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert all(abs(g[3] - e[3]) < 1e-9 for g, e in zip(got, expected))
