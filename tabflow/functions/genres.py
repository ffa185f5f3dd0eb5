"""Main genre of a film: the ``name`` of the first record of its genre list.

The list is stored as JSON text, sometimes with single-quoted strings.  The
whole text must parse as a non-empty list whose first element is a record
with a string ``name``; anything else (null, ``[]``, junk, truncated text,
Python-only literals such as ``None``, a bare record, a list of plain
strings, a missing or non-string name, text after the list) gives
``Unknown``.  Later elements and other members, repeated ones included, do not
matter.  Everything runs as JVM expressions: one parse of the text, one of its first record.

Jackson stops after the first complete value, so the text is parsed as a member of
an object that ends in a marker.  Text that could add members of its own is
accepted only if the object has exactly two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_GENRE = "Unknown"
_MARKER = "~end of list~"
_SCHEMA = "genres array<string>, end string"
_LIST = r"^\s*\["
_LIST_OF_RECORDS = r"^\s*\[\s*\{"
_MEMBER_AFTER_LIST = r"""\]\s*,\s*["']"""


def _read_list(text: Column, start: str) -> tuple[Column, Column]:
    """The elements of a genre list as texts, and whether the whole text is a list that starts so."""
    wrapped = F.concat(F.lit('{"genres":'), text, F.lit(f',"end":"{_MARKER}"}}'))
    read = F.from_json(wrapped, _SCHEMA, {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"})
    whole = (read["end"] == _MARKER) & text.rlike(start) & (~text.rlike(_MEMBER_AFTER_LIST) | (F.size(F.json_object_keys(wrapped)) == 2))
    return read["genres"], whole


def _name(record: Column) -> Column:
    """A record's ``name`` if that is a string, else null."""
    name = F.from_json(record, "name variant")["name"]
    return F.when(F.schema_of_variant(name) == "STRING", F.variant_get(name, "$", "string"))


def first_genre(genres: str | Column) -> Column:
    records, whole = _read_list(F.col(genres) if isinstance(genres, str) else genres, _LIST_OF_RECORDS)
    return F.coalesce(F.when(whole, _name(F.get(records, F.lit(0)))), F.lit(UNKNOWN_GENRE))


def genre_names(genres: str | Column) -> Column:
    """The different names of all records of a genre list, in code point order; empty for any other text."""
    records, whole = _read_list(F.col(genres) if isinstance(genres, str) else genres, _LIST)
    names = F.array_sort(F.array_distinct(F.array_compact(F.transform(records, _name))))
    return F.coalesce(F.when(whole, names), F.array().cast("array<string>"))
