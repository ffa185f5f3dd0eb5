"""Scoring request parsing and validation rules.

A request body is meant to be a JSON object with ``rating``, ``votes``,
``runtime``, ``year`` and ``genre``.  Parsing must tell apart malformed
JSON, JSON ``null``, non-object JSON, absent keys and keys holding ``null``,
and must keep numbers as written (``json_body``).  The parse and every rule
after it are Spark expressions.

Rules of the scoring service (first error wins):

1. the content type, case ignored, is ``application/json`` or
   ``application/<something>+json``, parameters after ``;`` allowed;
2. the body is valid JSON and not ``null``;
3. it is an object holding all five keys (``null`` counts as present);
4. rating, votes, runtime, year in turn: a JSON number or a string holding
   a finite decimal numeral; votes and runtime not negative; rating within
   0..10; year, truncated toward zero, within 1900..2100;
5. the genre, stripped of outer white space, is a vocabulary genre.

The browser form's rules collect every error instead, work on the leading
number of each text, and do not check the genre vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.dates import strip_outer
from tabflow.functions.json_body import (
    FIELDS, NUMERIC_FIELDS, mark_for, numeric_value, parsed_body, read_body, whole_body, wrapped_body,
)

_LEADING_NUMBER = r"^[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
_LEADING_INTEGER = r"^[+-]?[0-9]+"


def json_media_type(content_type: str | Column) -> Column:
    """True for application/json or application/...+json, parameters allowed."""
    ct = F.col(content_type) if isinstance(content_type, str) else content_type
    media = F.lower(strip_outer(F.split(ct, ";", 2).getItem(0)))
    ok = (media == "application/json") | (media.startswith("application/") & media.endswith("+json"))
    return F.coalesce(ok, F.lit(False))


def bind(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row and stay computed.

    The columns come out of a one-row ``inline`` generator.  Filters on them
    cannot be pushed below it, so the optimizer never copies their defining
    expressions - here the JSON parse - into a pushed-down predicate, which
    would evaluate them a second time.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def with_parsed_body(df: DataFrame, content_type: str | Column, body: str | Column,
                     out: str = "_p") -> DataFrame:
    """Add the parse struct ``out``; status is unsupported_media for non-JSON content types."""
    b = F.col(body) if isinstance(body, str) else body
    df = bind(df, _mark=F.when(json_media_type(content_type), mark_for(b)), _media_ok=json_media_type(content_type))
    mark, wrapped, read = F.col("_mark"), F.col("_wrapped"), F.col("_read")
    df = bind(df, _wrapped=wrapped_body(b, mark))
    df = bind(df, _read=read_body(wrapped))
    df = bind(df, _whole=whole_body(read, wrapped, b, mark))
    parsed = parsed_body(read, F.col("_whole"), b, mark)
    unsupported = F.struct(F.lit("unsupported_media").alias("status"), *[F.lit(None).cast("string").alias(f) for f in FIELDS],
                           F.lit(None).cast("array<string>").alias("absent"))
    return bind(df, **{out: F.when(F.col("_media_ok"), parsed).otherwise(unsupported)})


def truncate_toward_zero(x: Column) -> Column:
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double")


def with_checked_fields(df: DataFrame, parsed: str = "_p") -> DataFrame:
    """Add the parsed values each rule needs, computed once per row.

    ``_st`` parse status, ``_missing`` the comma-separated absent keys (null
    when none), ``_<field>`` the finite numeric value of each numeric field
    and ``_genre`` the stripped genre text.
    """
    p = F.col(parsed)
    status = p["status"]
    absent = F.when(status == "not_object", F.lit(",".join(FIELDS))).when(
        F.size(p["absent"]) > 0, F.array_join(p["absent"], ","))
    return bind(df, _st=status, _missing=absent, **{f"_{f}": numeric_value(p[f]) for f in NUMERIC_FIELDS},
                _genre=strip_outer(p["genre"]))


def first_error(vocabulary: list[str]) -> Column:
    """The first failing rule as struct<error_kind, error_field>, null when valid.

    Reads the columns added by ``with_checked_fields``.
    """
    def err(kind: str, field: str | Column | None) -> Column:
        fld = field if isinstance(field, Column) else F.lit(field).cast("string")
        return F.struct(F.lit(kind).alias("error_kind"), fld.alias("error_field"))

    status = F.col("_st")
    rule = (F.when(status == "unsupported_media", err("unsupported_media", None))
            .when(status == "bad_json", err("bad_json", None))
            .when(F.col("_missing").isNotNull(), err("missing_fields", F.col("_missing"))))
    for f in NUMERIC_FIELDS:
        x = F.col(f"_{f}")
        rule = rule.when(x.isNull(), err("not_a_number", f))
        if f in ("votes", "runtime"):
            rule = rule.when(x < 0, err("negative", f))
        elif f == "rating":
            rule = rule.when((x < 0) | (x > 10), err("out_of_range", f))
        else:
            t = truncate_toward_zero(x)
            rule = rule.when((t < 1900) | (t > 2100), err("out_of_range", f))
    in_vocab = F.coalesce(F.col("_genre").isin(vocabulary), F.lit(False)) if vocabulary else F.lit(False)
    return rule.when(~in_vocab, err("invalid_genre", "genre"))


def form_errors(p: Column) -> Column:
    """Every browser-form error of a parsed body, in field order."""
    status = p["status"]
    is_obj = status == "ok"
    checks = []
    for f in FIELDS:
        text = F.when(is_obj, strip_outer(p[f]))
        missing = text.isNull() | (text == "")
        check = F.when(missing, F.lit(f"{f}_required"))
        if f in NUMERIC_FIELDS:
            if f == "year":
                lead = F.regexp_extract(text, _LEADING_INTEGER, 0)
            else:
                lead = F.regexp_extract(text, _LEADING_NUMBER, 0)
            x = F.when(lead != "", lead.try_cast("double"))
            if f == "rating":
                bad, name = (x < 0) | (x > 10), "rating_range"
            elif f == "year":
                bad, name = (x < 1900) | (x > 2100), "year_range"
            else:
                bad, name = x < 0, f"{f}_negative"
            check = check.when(F.coalesce(bad, F.lit(False)), F.lit(name))
        checks.append(check)
    return F.array_compact(F.array(*checks))
