"""Exact and approximate quantiles of whole columns.

Exact quantiles interpolate linearly at position ``(n - 1) p`` of the sorted
non-null values (NaN counts as missing), which needs the values at two
ranks.  Spark's ``percentile`` aggregate keeps every distinct value in one
buffer, so a nearly-unique column at scale would not fit in one task.
Instead each wanted rank is found by narrowing:

1. one aggregate counts the values of every column;
2. while a rank's candidate interval holds more than ``collect_limit``
   values, one ``percentile_approx`` aggregate brackets the rank inside the
   interval and one counting aggregate places the rank exactly against the
   bracket ends (which may settle it at once, e.g. on a heavily repeated
   value); each round shrinks the interval by about ``accuracy / 6``;
3. a final aggregate gathers the sorted values of each remaining interval,
   whose size was counted and is at most ``collect_limit``.

All steps are ordinary aggregates with partial (map-side) aggregation and
one-row results; only counts and bounded value lists reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.numeric import as_double

DEFAULT_COLLECT_LIMIT = 100_000
DEFAULT_ACCURACY = 10_000


@dataclass
class _Rank:
    col: str
    rank: int
    lo: float | None = None
    hi: float | None = None
    below: int = 0
    inside: int = 0
    value: float | None = None
    done: bool = False


def _inside(x: Column, lo: float | None, hi: float | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (x > F.lit(lo))
    if hi is not None:
        cond = cond & (x < F.lit(hi))
    return cond


def _numeric_frame(df: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[str, str]]:
    names = {c: f"_q{i}" for i, c in enumerate(columns)}
    return df.select(*[as_double(c).alias(names[c]) for c in columns]), names


def _narrow(base: DataFrame, names: dict[str, str], ranks: list[_Rank], accuracy: int) -> None:
    """One bracketing round for the ranks whose interval is still too large."""
    groups: dict[tuple, list[_Rank]] = {}
    for t in ranks:
        groups.setdefault((t.col, t.lo, t.hi), []).append(t)
    exprs, layout = [], []
    for gi, ((col, lo, hi), members) in enumerate(groups.items()):
        size = members[0].inside
        delta = 2.0 * size / accuracy + 1.0
        probs = []
        for t in members:
            local = t.rank - t.below
            probs += [min(1.0, max(0.0, (local - delta) / size)),
                      min(1.0, max(0.0, (local + delta) / size))]
        x = F.col(names[col])
        exprs.append(F.percentile_approx(F.when(_inside(x, lo, hi), x), probs, accuracy).alias(f"g{gi}"))
        layout.append(members)
    row = base.agg(*exprs).first()
    brackets = {}
    for gi, members in enumerate(layout):
        values = row[f"g{gi}"]
        for j, t in enumerate(members):
            brackets[id(t)] = (float(values[2 * j]), float(values[2 * j + 1]))

    points = sorted({(t.col, v) for t in ranks for v in brackets[id(t)]})
    count_exprs = []
    for k, (col, v) in enumerate(points):
        x = F.col(names[col])
        count_exprs += [F.count_if(x < F.lit(v)).alias(f"lt{k}"), F.count_if(x <= F.lit(v)).alias(f"le{k}")]
    counts = base.agg(*count_exprs).first()
    index = {p: k for k, p in enumerate(points)}

    for t in ranks:
        a, b = brackets[id(t)]
        ka, kb = index[(t.col, a)], index[(t.col, b)]
        lt_a, le_a = counts[f"lt{ka}"], counts[f"le{ka}"]
        lt_b, le_b = counts[f"lt{kb}"], counts[f"le{kb}"]
        r, upto_hi = t.rank, t.below + t.inside
        if lt_a <= r < le_a:
            t.value, t.done = a, True
        elif lt_b <= r < le_b:
            t.value, t.done = b, True
        elif le_a <= r < lt_b:
            t.lo, t.hi, t.below, t.inside = a, b, le_a, lt_b - le_a
        elif r < lt_a:
            t.hi, t.inside = a, lt_a - t.below
        else:
            t.lo, t.below, t.inside = b, le_b, upto_hi - le_b


def _gather(base: DataFrame, names: dict[str, str], ranks: list[_Rank]) -> None:
    """Settle ranks whose interval holds few enough values by sorting them."""
    groups: dict[tuple, list[_Rank]] = {}
    for t in ranks:
        groups.setdefault((t.col, t.lo, t.hi), []).append(t)
    exprs = []
    for gi, (col, lo, hi) in enumerate(groups):
        x = F.col(names[col])
        exprs.append(F.sort_array(F.collect_list(F.when(_inside(x, lo, hi), x))).alias(f"g{gi}"))
    row = base.agg(*exprs).first()
    for gi, members in enumerate(groups.values()):
        values = row[f"g{gi}"]
        for t in members:
            t.value, t.done = float(values[t.rank - t.below]), True


def column_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Non-missing values per column (NaN counts as missing)."""
    row = df.agg(*[F.count(as_double(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    return {c: int(row[f"n{i}"]) for i, c in enumerate(columns)}


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], *,
                    counts: dict[str, int] | None = None,
                    collect_limit: int = DEFAULT_COLLECT_LIMIT,
                    accuracy: int = DEFAULT_ACCURACY) -> dict[str, list[float | None]]:
    """Exact quantiles ``probs`` of each column, interpolated at ``(n - 1) p``.

    Returns ``{column: [value per prob]}``; values are None for a column
    without non-missing values.
    """
    columns = list(dict.fromkeys(columns))
    if not columns:
        return {}
    base, names = _numeric_frame(df, columns)
    counts = counts or column_counts(df, columns)
    wanted: dict[tuple[str, int], _Rank] = {}
    for col in columns:
        n = counts[col]
        if n == 0:
            continue
        for p in probs:
            h = (n - 1) * p
            low = int(math.floor(h))
            for r in {low, min(low + 1, n - 1)}:
                wanted.setdefault((col, r), _Rank(col, r, inside=n))
    ranks = list(wanted.values())
    while True:
        large = [t for t in ranks if not t.done and t.inside > collect_limit]
        if not large:
            break
        _narrow(base, names, large, accuracy)
    small = [t for t in ranks if not t.done]
    if small:
        _gather(base, names, small)

    result: dict[str, list[float | None]] = {}
    for col in columns:
        n = counts[col]
        out = []
        for p in probs:
            if n == 0:
                out.append(None)
                continue
            h = (n - 1) * p
            low = int(math.floor(h))
            frac = h - low
            v_lo = wanted[(col, low)].value
            v_hi = wanted[(col, min(low + 1, n - 1))].value
            out.append(v_lo if frac == 0 else v_lo + (v_hi - v_lo) * frac)
        result[col] = out
    return result


def exact_medians(df: DataFrame, columns: list[str], **kw) -> dict[str, float | None]:
    return {c: v[0] for c, v in exact_quantiles(df, columns, [0.5], **kw).items()}


def group_medians(df: DataFrame, groups: list[str], column: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """groups..., median: the exact median of ``column`` in every group, missing values left out.

    ``percentile_approx`` brackets the middle of each group.  Only values inside the bracket are
    told apart, each distinct one with its count; all smaller ones are a single count.  So the
    part of a group that must be put in order is about ``4 / accuracy`` of it.
    """
    values = df.select(*groups, as_double(column).alias("_x")).where(F.col("_x").isNotNull())
    near = 2.0 / accuracy
    middle = values.groupBy(*groups).agg(F.count("*").alias("_n"), F.percentile_approx("_x", [0.5 - near, 0.5 + near], accuracy).alias("_b"))
    middle = middle.withColumnsRenamed({g: f"_{i}" for i, g in enumerate(groups)})
    same = [F.col(g).eqNullSafe(F.col(f"_{i}")) for i, g in enumerate(groups)]
    inside = values.join(middle, same).where(F.col("_x") <= F.col("_b")[1])
    counts = inside.groupBy(*groups, "_n", F.when(F.col("_x") >= F.col("_b")[0], F.col("_x")).alias("_v")).agg(F.count("*").alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(*groups).orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("_upto", upto)
    at = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col("_v")))
    return ranked.groupBy(*groups).agg(((at(F.floor((F.col("_n") - 1) / 2)) + at(F.floor(F.col("_n") / 2))) / 2).alias("median"))


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = DEFAULT_ACCURACY) -> dict[str, tuple[int, list[float | None]]]:
    """Approximate quantiles in one pass: values whose rank lies within
    ``n / accuracy`` of ``p n``.  Returns ``{column: (n, [values])}``."""
    exprs = []
    for i, c in enumerate(columns):
        x = as_double(c)
        exprs += [F.count(x).alias(f"n{i}"), F.percentile_approx(x, list(probs), accuracy).alias(f"q{i}")]
    row = df.agg(*exprs).first()
    out = {}
    for i, c in enumerate(columns):
        n = int(row[f"n{i}"])
        values = row[f"q{i}"]
        out[c] = (n, [float(v) for v in values] if n and values is not None else [None] * len(probs))
    return out
