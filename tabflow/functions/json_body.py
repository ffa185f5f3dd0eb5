"""Strict JSON parsing of request bodies with Spark's own reader.

The reader stops after the first complete value and ignores what follows, so a body is
parsed as one member of an object that ends in a mark: only if the mark comes out was
the body exactly one value.  A body such as ``{}, "x": 1`` would add members of its own,
so where that is possible the members are counted.

The reader would rewrite numbers (6.50 becomes 6.5, 1e400 Infinity).  They are therefore turned
into strings between two marks first, and the marks are taken off the values afterwards.  Only
numbers that JSON allows are turned; any other stops the turning and makes the body invalid.
The mark is a control character or, in a body that has it, the body's own MD5 digest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabflow.functions.dates import strip_outer

FIELDS = ["rating", "votes", "runtime", "year", "genre"]
NUMERIC_FIELDS = ["rating", "votes", "runtime", "year"]

_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SCHEMA = f"body struct<{','.join(f'{f}:string' for f in FIELDS)}>, end string"
_DECIMAL_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MEMBER_AFTER_OBJECT = r'\}\s*,\s*"'
# Strings and other text before a number; the number, unless it goes on or is a member's name.
_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?![0-9.eE+-]|\s*+:)')


_MARK, _ESCAPED_MARK = "\x91", r"\u0091"


def mark_for(body: Column) -> Column:
    """A text that the body does not hold."""
    return F.when(body.contains(_MARK) | body.contains(_ESCAPED_MARK), F.md5(body)).otherwise(F.lit(_MARK))


def wrapped_body(body: Column, mark: Column) -> Column:
    """The body, its numbers between marks, as a member of an object that ends in the mark."""
    quoted = F.concat(F.lit('$1"'), mark, F.lit("$2"), mark, F.lit('"'))
    return F.concat(F.lit('{"body":'), F.regexp_replace(body, F.lit(_NUMBER), quoted), F.lit(',"end":"'), mark, F.lit('"}'))


def read_body(wrapped: Column) -> Column:
    """The five fields and the end mark: struct<body struct<rating string, ...>, end string>."""
    return F.from_json(wrapped, _SCHEMA, _OPTIONS)


def whole_body(read: Column, wrapped: Column, body: Column, mark: Column) -> Column:
    """Whether the body was exactly one JSON value."""
    alone = ~(read["body"].isNull() | body.rlike(_MEMBER_AFTER_OBJECT)) | (F.size(F.json_object_keys(wrapped)) == 2)
    return F.coalesce((read["end"] == mark) & alone, F.lit(False))


def parsed_body(read: Column, whole: Column, body: Column, mark: Column) -> Column:
    """Status (bad_json, not_object, ok), the five field texts and the absent keys.

    A null body is bad JSON.  Of repeated keys the last one counts.  Fields are null when absent
    or JSON null; ``absent`` tells which.
    """
    members = read["body"]
    status = (F.when(~whole | body.rlike(r"^\s*null\s*$"), "bad_json")
              .when(members.isNull(), "not_object").otherwise("ok"))

    def value(field: str) -> Column:
        text, nothing = members[field], F.lit("")
        listed = F.replace(F.replace(text, F.concat(F.lit('"'), mark), nothing), F.concat(mark, F.lit('"')), nothing)
        return (F.when(~whole, None).when(text.startswith(mark), F.replace(text, mark, nothing))
                .when(text.contains(mark), listed).otherwise(text).alias(field))

    complete = F.array_size(F.array_compact(F.array(*[members[f] for f in FIELDS]))) == len(FIELDS)
    absent = F.array_except(F.array(*map(F.lit, FIELDS)), F.json_object_keys(body))
    absent = F.when(complete, F.array().cast("array<string>")).otherwise(absent)
    return F.struct(status.alias("status"), *[value(f) for f in FIELDS], F.when(status == "ok", absent).alias("absent"))


def numeric_value(text: Column) -> Column:
    """Finite value of a decimal numeral, outer white space allowed; null for any other text."""
    numeral = strip_outer(text)
    x = F.when(numeral.rlike(_DECIMAL_NUMERAL), numeral.try_cast("double"))
    return F.when(F.abs(x) < float("inf"), x)
