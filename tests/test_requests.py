"""Request parsing and validation: edge cases and a brute-force comparison.

All request bodies below are made up for the tests.
"""

import json
import math
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tabflow.functions.requests import form_errors, with_parsed_body
from tabflow.plans import requests as rq

VOCAB = ["Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama", "Family", "Fantasy",
         "Foreign", "History", "Horror", "Music", "Mystery", "Romance", "Science Fiction", "Thriller", "War",
         "Western"]

SCHEMA = ("request_id bigint, caller_id bigint, channel string, received_at timestamp, ingested_at timestamp, "
          "content_type string, body string")


def _frame(spark, rows):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    data = [(i, 1, ch, t, t, ct, body) for i, (ct, body, ch) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def _body(**kw):
    base = {"rating": 7, "votes": 10, "runtime": 100, "year": 2010, "genre": "Drama"}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


CASES = [
    ("application/json", _body(), True, None, None),
    ("Application/JSON; charset=utf-8", _body(), True, None, None),
    ("application/vnd.api+json", _body(), True, None, None),
    ("text/plain", _body(), False, "unsupported_media", None),
    (None, _body(), False, "unsupported_media", None),
    ("application/json", "null", False, "bad_json", None),
    ("application/json", "", False, "bad_json", None),
    ("application/json", '{"rating": 1} junk', False, "bad_json", None),
    ("application/json", '{"rating": NaN, "votes": 1, "runtime": 1, "year": 2000, "genre": "Drama"}', False,
     "bad_json", None),
    ("application/json", "[1, 2]", False, "missing_fields", "rating,votes,runtime,year,genre"),
    ("application/json", _body(votes=..., genre=...), False, "missing_fields", "votes,genre"),
    ("application/json", _body(rating=11, votes=-1), False, "out_of_range", "rating"),
    ("application/json", _body(rating=None), False, "not_a_number", "rating"),
    ("application/json", _body(rating=True), False, "not_a_number", "rating"),
    ("application/json", _body(rating="NaN"), False, "not_a_number", "rating"),
    ("application/json", _body(votes="1_000"), False, "not_a_number", "votes"),
    ("application/json", _body(votes="7,5"), False, "not_a_number", "votes"),
    ("application/json", _body(rating=" 7.5 "), True, None, None),
    ("application/json", _body(runtime=-1), False, "negative", "runtime"),
    ("application/json", _body(year=1899), False, "out_of_range", "year"),
    ("application/json", _body(year=1900), True, None, None),
    ("application/json", _body(year=2100.9), True, None, None),
    ("application/json", _body(year=2101), False, "out_of_range", "year"),
    ("application/json", _body(genre="  Drama  "), True, None, None),
    ("application/json", _body(genre="drama"), False, "invalid_genre", "genre"),
    ("application/json", _body(genre="Sci-Fi"), False, "invalid_genre", "genre"),
    ("application/json", _body(genre=None), False, "invalid_genre", "genre"),
]


def test_first_error_rules(spark):
    df = _frame(spark, [(ct, b, "api") for ct, b, *_ in CASES])
    got = {r.request_id: r for r in rq.validate(df, VOCAB).collect()}
    for i, (ct, body, valid, kind, field) in enumerate(CASES):
        r = got[i]
        assert (r.valid, r.error_kind, r.error_field) == (valid, kind, field), (body, r)
    assert got[21].year == 2100.9 and got[23].genre == "Drama"


PARSED = [
    ('{"rating": 6.60, "votes": 1e2, "runtime": "99", "year": true, "genre": [1,"a"], "x": 1}',
     ("ok", "6.60", "1e2", "99", "true", '[1,"a"]', [])),
    ('{"rating": null, "votes": 1}', ("ok", None, "1", None, None, None, ["runtime", "year", "genre"])),
    ('{"votes": 1, "votes": 2, "rating": {"a": 1}, "year": 3}', ("ok", '{"a":1}', "2", None, "3", None, ["runtime", "genre"])),
    ('{"rating": 6.5, "x": {"rating": 6.50}, "genre": [6.60, {"a": -0.0}], "votes": 1e400}', ("ok", "6.5", "1e400", None, None, '[6.60,{"a":-0.0}]', ["runtime", "year"])),
    ('{"x": {"rating": 6.50}, "rating": "6.5", "genre": "a \\"1.50\\" \\\\", "year": "\\u00911"}', ("ok", "6.5", None, None, "\x911", 'a "1.50" \\', ["votes", "runtime"])),
    ('{"rating": 1.0, "genre": "\x91"}', ("ok", "1.0", None, None, None, "\x91", ["votes", "runtime", "year"])),
    ("{}", ("ok", None, None, None, None, None, ["rating", "votes", "runtime", "year", "genre"])),
    *[(body, ("not_object", *[None] * 6)) for body in ('"text"', '""', "[1, 2]", " 7 ", "true", "[]", '[{"rating": 1}]')],
    *[(body, ("bad_json", *[None] * 6)) for body in (
        None, "", " null ", "{'rating': 1}", '{"rating": NaN}', '{"rating": 1} junk', '{}, "x": 1', '1, "x": 1', "{}{}",
        '{"rating": 1', '{}, "end": "x"} ', "01", '{"rating": 1,}', '{"rating": 01}', '{"rating": 1.}',
        '{"rating": +1}', '{"rating": -}', '{"rating": 1e}', '{1: 2}', '{"rating": 1 2}', '{"rating": 1-2}', '{"rating": .5}')],
]


def test_parsed_bodies(spark):
    df = with_parsed_body(_frame(spark, [("x", body, "api") for body, _ in PARSED]), F.lit("application/json"), "body")
    got = {r.request_id: tuple(r[1:]) for r in df.select("request_id", "_p.*").collect()}
    for i, (body, expected) in enumerate(PARSED):
        assert got[i] == expected, (body, got[i])


def test_form_errors(spark):
    rows = [("x", _body(rating=11, votes=-1), "form"), ("x", _body(rating="", year="2100.9"), "form"),
            ("x", "broken", "form"), ("x", _body(rating="12abc", year=" 1899"), "form"),
            ("x", _body().replace("7", "1e400").replace(" 10,", " -1e400,"), "form")]
    df = with_parsed_body(_frame(spark, rows), F.lit("application/json"), "body")
    got = {r.request_id: r.e for r in df.select("request_id", form_errors(F.col("_p")).alias("e")).collect()}
    assert got[0] == ["rating_range", "votes_negative"]
    assert got[1] == ["rating_required"]
    assert got[2] == [f"{f}_required" for f in ("rating", "votes", "runtime", "year", "genre")]
    assert got[3] == ["rating_range", "year_range"]
    assert got[4] == ["rating_range", "votes_negative"]


# ---------------------------------------------------------------- brute force

_NUMERAL = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def _expected(content_type, body):
    """A direct, row-at-a-time statement of the scoring service's rules."""
    media = (content_type or "").split(";")[0].strip().lower()
    if not (media == "application/json" or (media.startswith("application/") and media.endswith("+json"))):
        return False, "unsupported_media", None
    try:
        data = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False, "bad_json", None
    if data is None:
        return False, "bad_json", None
    fields = ["rating", "votes", "runtime", "year", "genre"]
    if not isinstance(data, dict):
        return False, "missing_fields", ",".join(fields)
    missing = [f for f in fields if f not in data]
    if missing:
        return False, "missing_fields", ",".join(missing)
    for f in fields[:4]:
        v = data[f]
        if isinstance(v, bool) or v is None:
            x = None
        elif isinstance(v, (int, float)):
            try:
                x = float(v)
            except OverflowError:
                x = None
        elif isinstance(v, str) and _NUMERAL.fullmatch(v):
            x = float(v)
        else:
            x = None
        if x is None or not math.isfinite(x):
            return False, "not_a_number", f
        if f in ("votes", "runtime") and x < 0:
            return False, "negative", f
        if f == "rating" and not 0 <= x <= 10:
            return False, "out_of_range", f
        if f == "year" and not 1900 <= math.trunc(x) <= 2100:
            return False, "out_of_range", f
    g = data["genre"]
    text = g if isinstance(g, str) else (None if g is None else json.dumps(g))
    if text is None or text.strip() not in VOCAB:
        return False, "invalid_genre", "genre"
    return True, None, None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = duckdb.sql(f"SELECT request_id, content_type, body FROM '{d}/score_requests.parquet'").fetchall()
    expected = sorted((rid, *_expected(ct, body)) for rid, ct, body in rows)
    got = sorted(tuple(r) for r in rq.validate_first_error(spark, d)
                 .select("request_id", "valid", "error_kind", "error_field").collect())
    assert len(got) == len(expected)
    diff = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diff, diff[:5]
