"""Column profiling: shape, missing values and summary statistics.

Reports are small DataFrames built by one or two aggregates over the input:
whole-table statistics use a single ``agg`` whose one-row result is turned
into report rows with ``inline``; per-value counts (distinct values and the
most frequent value) unpivot the text columns and group by (column, digest),
which aggregates map-side first, so a hot value does not land whole in one
task.  Quantiles are exact (see ``operators.quantiles``) unless asked for
approximately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabflow.functions.numeric import as_double, is_missing
from tabflow.operators.quantiles import approx_quantiles, exact_quantiles

#: How much of each value travels with its count, to find where the smallest of the most frequent starts.
HEAD_CHARS = 16


def _r2(c):
    return F.round(c, 2)


def schema_profile(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, rows, columns - one row per column."""
    fields = df.schema.fields
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"))
                     for i, f in enumerate(fields)])
    return (df.agg(F.count("*").alias("rows"))
            .select(F.inline(rows), F.col("rows").cast("long").alias("rows"),
                    F.lit(len(fields)).alias("columns")))


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The ``n`` first rows by ``order_by`` (a top-k, not a full sort)."""
    return df.orderBy(order_by).limit(n)


def missing_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``m<i>`` missing cells of the i-th column."""
    return df.agg(F.count("*").alias("rows"),
                  *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)])


def missing_report(df: DataFrame) -> DataFrame:
    """rank, position, column_name, missing, missing_pct; most missing first."""
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                              F.col(f"m{i}").cast("long").alias("missing"))
                     for i, c in enumerate(df.columns)])
    report = missing_counts(df).select("rows", F.inline(rows))
    pct = F.when(F.col("rows") > 0, _r2(100.0 * F.col("missing") / F.col("rows"))).otherwise(F.lit(0.0))
    rank = F.row_number().over(Window.orderBy(F.desc("missing"), F.asc("position")))
    return report.select(rank.cast("int").alias("rank"), "position", "column_name", "missing",
                         pct.alias("missing_pct"))


def missing_total(df: DataFrame) -> DataFrame:
    """missing_cells, total_cells and missing_pct over all cells."""
    n_cols = len(df.columns)
    summed = sum((F.col(f"m{i}") for i in range(n_cols)), F.lit(0))
    out = missing_counts(df).select(summed.cast("long").alias("missing_cells"),
                                    (F.col("rows") * n_cols).cast("long").alias("total_cells"))
    pct = F.when(F.col("total_cells") > 0,
                 _r2(100.0 * F.col("missing_cells") / F.col("total_cells"))).otherwise(F.lit(0.0))
    return out.select("missing_cells", "total_cells", pct.alias("missing_pct"))


def describe_numeric(df: DataFrame, columns: list[str], approximate: bool = False,
                     accuracy: int = 10_000) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max per column, 2 decimals."""
    probs = [0.25, 0.5, 0.75]
    if approximate:
        qs = {c: v for c, (_, v) in approx_quantiles(df, columns, probs, accuracy).items()}
    else:
        qs = exact_quantiles(df, columns, probs)
    exprs = []
    for i, c in enumerate(columns):
        x = as_double(c)
        exprs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"a{i}"), F.stddev_samp(x).alias(f"s{i}"),
                  F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    rows = []
    for i, c in enumerate(columns):
        q = [F.lit(v).cast("double") for v in qs[c]]
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("count"),
            _r2(F.col(f"a{i}")).alias("mean"), _r2(F.col(f"s{i}")).alias("std"),
            _r2(F.col(f"lo{i}")).alias("min"), _r2(q[0]).alias("q25"), _r2(q[1]).alias("q50"),
            _r2(q[2]).alias("q75"), _r2(F.col(f"hi{i}")).alias("max")))
    return df.agg(*exprs).select(F.inline(F.array(*rows)))


def describe_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, count, distinct, top (ties to the smallest value), freq.

    Values are counted by digest, so long texts are not shuffled.  Only the values that start
    like the winner are then counted by their whole text, which settles ties exactly.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    long = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
            .withColumn("head", F.substring("value", 1, HEAD_CHARS)))
    counts = (long.groupBy("column_name", F.unhex(F.sha2("value", 256)).alias("digest"))
              .agg(F.count("*").alias("cnt"), F.min("head").alias("head")))
    per_col = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("count"), F.count("*").alias("distinct"), F.max("cnt").alias("freq"),
        F.min(F.struct((-F.col("cnt")).alias("k"), "head"))["head"].alias("head"))
    # One row for each column, so both broadcasts stay small.
    close = (long.join(F.broadcast(per_col.select("column_name", "head")), ["column_name", "head"])
             .groupBy("column_name", "value").agg(F.count("*").alias("cnt")))
    top = close.groupBy("column_name").agg(
        F.min(F.struct((-F.col("cnt")).alias("k"), "value"))["value"].alias("top"))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "pos int, column_name string")
    return (names.join(F.broadcast(per_col), "column_name", "left").join(F.broadcast(top), "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"), "top",
                    F.coalesce("freq", F.lit(0)).cast("long").alias("freq")))


def profile_table(df: DataFrame, approximate: bool = False) -> DataFrame:
    """One row per column: type, missing share, numeric or categorical summary."""
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, NumericType)]
    text = [f.name for f in fields if isinstance(f.dataType, StringType)]
    num = describe_numeric(df, numeric, approximate=approximate) if numeric else None
    cat = describe_categorical(df, text) if text else None
    miss = missing_counts(df)
    base = miss.select(F.col("rows").cast("long").alias("rows"), F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"m{i}").cast("long").alias("missing"))
        for i, f in enumerate(fields)])))
    base = base.select("position", "column_name", "data_type", "rows",
                       (F.col("rows") - F.col("missing")).alias("non_null"), "missing",
                       F.when(F.col("rows") > 0, _r2(100.0 * F.col("missing") / F.col("rows")))
                       .otherwise(F.lit(0.0)).alias("missing_pct"))
    if num is not None:
        num = num.select("column_name", "mean", "std", "min", F.col("q25").alias("q1"),
                         F.col("q50").alias("median"), F.col("q75").alias("q3"), "max")
        base = base.join(F.broadcast(num), "column_name", "left")
    else:
        for c in ("mean", "std", "min", "q1", "median", "q3", "max"):
            base = base.withColumn(c, F.lit(None).cast("double"))
    if cat is not None:
        cat = cat.select("column_name", "distinct", "top", F.col("freq").alias("top_freq"))
        base = base.join(F.broadcast(cat), "column_name", "left")
    else:
        base = (base.withColumn("distinct", F.lit(None).cast("long")).withColumn("top", F.lit(None).cast("string"))
                .withColumn("top_freq", F.lit(None).cast("long")))
    return base.select("position", "column_name", "data_type", "rows", "non_null", "missing", "missing_pct",
                       "mean", "std", "min", "q1", "median", "q3", "max", "distinct", "top", "top_freq")


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """pairs and Pearson correlation over rows where both are known."""
    a, b = as_double(x), as_double(y)
    both = a.isNotNull() & b.isNotNull()
    out = df.agg(F.count_if(both).alias("pairs"), F.corr(F.when(both, a), F.when(both, b)).alias("r"))
    r = F.nanvl(F.col("r"), F.lit(None).cast("double"))
    return out.select(F.col("pairs").cast("long").alias("pairs"),
                      F.when(F.col("pairs") >= 2, r).alias("pearson"))


def ranked_counts(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """rank, value and count per value, largest first, ties by value."""
    counts = df.groupBy(column).agg(F.count("*").alias(count_name))
    rank = F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(column)))
    return counts.select(rank.cast("int").alias("rank"), column, count_name)
