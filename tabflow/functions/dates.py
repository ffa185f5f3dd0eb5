"""Release year from a textual date.

Accepted layouts, after trimming outer white space: ``YYYY-M-D``, ``YYYY-M``
and ``YYYY`` (four-digit year, one- or two-digit month and day).  The text
must name a real calendar date with a year of at least 1; anything else
(other layouts, words, month or day 0, 2011-02-30) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_LAYOUT = r"^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?$"
# Characters with the Unicode property White_Space.
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_outer(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def release_year(release_date: str | Column) -> Column:
    text = strip_outer(F.col(release_date) if isinstance(release_date, str) else release_date)
    matches = F.coalesce(text.rlike(_DATE_LAYOUT), F.lit(False))
    year = F.regexp_extract(text, _DATE_LAYOUT, 1)
    month = F.regexp_extract(text, _DATE_LAYOUT, 2)
    day = F.regexp_extract(text, _DATE_LAYOUT, 3)
    month = F.when(month == "", F.lit("1")).otherwise(month)
    day = F.when(day == "", F.lit("1")).otherwise(day)
    parsed = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d")
    y = F.year(parsed)
    return F.when(matches & parsed.isNotNull() & (y >= 1), y).cast("int")
