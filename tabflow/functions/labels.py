"""Return ratio, its success class and the fixed class codes.

The return ratio (ROI) is revenue divided by budget - a multiple, not a net
return.  Above 2 is a Hit, 1 to 2 inclusive at both ends is Average, below 1
is a Flop; a film without a positive budget has no ratio and is Unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed class codes shared by training, evaluation logs and scoring.
CLASS_NAMES = ["Average", "Flop", "Hit"]
CLASS_CODES = {name: code for code, name in enumerate(CLASS_NAMES)}
UNKNOWN = "Unknown"

HIT_ABOVE = 2.0
AVERAGE_FROM = 1.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def roi(budget: str | Column, revenue: str | Column) -> Column:
    """revenue / budget as a double when budget > 0 and revenue is known, else null."""
    b, r = _col(budget).cast("double"), _col(revenue).cast("double")
    return F.when((b > 0) & r.isNotNull(), r / b)


def roi_class(ratio: str | Column) -> Column:
    """Hit, Average, Flop, or Unknown for a missing ratio."""
    x = _col(ratio)
    return (F.when(x.isNull() | F.isnan(x), F.lit(UNKNOWN))
            .when(x > HIT_ABOVE, F.lit("Hit"))
            .when(x >= AVERAGE_FROM, F.lit("Average"))
            .otherwise(F.lit("Flop")))


def roi_code(ratio: str | Column) -> Column:
    """Fixed class code of a known ratio: 2 Hit, 0 Average, 1 Flop."""
    x = _col(ratio)
    return (F.when(x > HIT_ABOVE, F.lit(CLASS_CODES["Hit"]))
            .when(x >= AVERAGE_FROM, F.lit(CLASS_CODES["Average"]))
            .otherwise(F.lit(CLASS_CODES["Flop"]))).cast("int")


def decode_class(code: str | Column) -> Column:
    """Class name of a fixed code; any other code or null is Unknown."""
    c = _col(code)
    expr = F.when(c == 0, F.lit(CLASS_NAMES[0]))
    for i, name in enumerate(CLASS_NAMES[1:], start=1):
        expr = expr.when(c == i, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN))


def encode_class(name: str | Column) -> Column:
    """Fixed code of a class name; other names give null."""
    n = _col(name)
    expr = F.when(n == CLASS_NAMES[0], F.lit(0))
    for i, cname in enumerate(CLASS_NAMES[1:], start=1):
        expr = expr.when(n == cname, F.lit(i))
    return expr.cast("int")


def class_entry_name(code: str | Column) -> Column:
    """Report name of a class code: the class name, or the code's digits."""
    c = _col(code)
    return F.when(c.between(0, len(CLASS_NAMES) - 1), decode_class(c)).otherwise(c.cast("string"))
