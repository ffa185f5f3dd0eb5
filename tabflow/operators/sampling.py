"""Exact stratified sampling: seeded splits, cross-validation folds, class weights.

Every row gets a seeded 64-bit hash of its content; within its class, rows
are ranked by that hash.  A split puts the first ``t_c`` ranks of class c
in the test set; folds deal the ranks round-robin.  The result is
repeatable for a seed and independent of partitioning.

Ranking a class with one window would put a whole class in one task, and
one class may hold most rows.  Instead the hash's top bits cut each class
into buckets of bounded size: one small aggregate counts rows per (class,
bucket), cumulative counts give each bucket's offset, and a window over
(class, bucket) ranks rows inside a bucket only.

Quotas: with N rows, T = ceil(test_fraction N) test rows; class c gets
floor(T n_c / N), and the remaining seats go one each to the classes with
the largest remainders, ties to the lower class code.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

DEFAULT_SEED = 42
ROWS_PER_BUCKET = 100_000
MAX_BUCKET_BITS = 16


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class (bounded by the number of classes)."""
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count("*").alias("n")).collect()}


def _hash_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, MapType) and not f.name.startswith("_")]


def class_rank(df: DataFrame, label: str, seed: int, salt: str, counts: dict[int, int] | None = None,
               rows_per_bucket: int = ROWS_PER_BUCKET, rank_col: str = "_rank",
               keys: list[str] | None = None) -> DataFrame:
    """Add ``rank_col``: the 0-based rank of each row within its class by seeded hash.

    ``keys`` are the columns that identify a row (all but maps by default).  They must not hold
    values whose last digits depend on the partitioning, such as standardized numbers.
    """
    keys = keys or _hash_columns(df)
    counts = counts if counts is not None else class_counts(df, label)
    largest = max(counts.values(), default=0)
    bits = min(MAX_BUCKET_BITS, max(0, math.ceil(math.log2(max(1, largest / rows_per_bucket)))))
    h = F.xxhash64(F.lit(f"{seed}:{salt}"), *[F.col(c) for c in keys])
    order = F.shiftrightunsigned(h, 1)
    bucket = F.shiftrightunsigned(h, 64 - bits) if bits else F.lit(0).cast("long")
    hashed = df.withColumn("_order", order).withColumn("_bucket", bucket)

    if bits:
        sizes = (hashed.groupBy(label, "_bucket").agg(F.count("*").alias("n")).collect())
        per_class: dict = {}
        for r in sizes:
            per_class.setdefault(r[label], []).append((r["_bucket"], r["n"]))
        offsets = []
        for cls, items in per_class.items():
            running = 0
            for b, n in sorted(items):
                offsets.append((cls, b, running))
                running += n
        schema = f"{label} {df.schema[label].dataType.simpleString()}, _bucket bigint, _offset bigint"
        offset_df = df.sparkSession.createDataFrame(offsets, schema)
        hashed = hashed.join(F.broadcast(offset_df), [label, "_bucket"], "left")
    else:
        hashed = hashed.withColumn("_offset", F.lit(0).cast("long"))
    w = Window.partitionBy(label, "_bucket").orderBy("_order", *keys)
    ranked = hashed.withColumn(rank_col, F.row_number().over(w) - 1 + F.col("_offset"))
    return ranked.drop("_order", "_bucket", "_offset")


def split_quotas(counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, int]:
    """Test rows per class: floor shares plus largest remainders (ties to the lower code)."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    share = Fraction(test_fraction).limit_denominator(1_000_000)
    total = -(-n * share.numerator // share.denominator)
    quota = {c: (total * k) // n for c, k in counts.items()}
    left = total - sum(quota.values())
    remainders = sorted(counts, key=lambda c: (-((total * counts[c]) % n), c))
    for c in remainders[:left]:
        quota[c] += 1
    return quota


def _lookup(mapping: dict, key: Column, default=None) -> Column:
    if not mapping:
        return F.lit(default)
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(m, key), F.lit(default)) if default is not None else F.element_at(m, key)


def stratified_split(df: DataFrame, label: str = "label", test_fraction: float = 0.2, seed: int = DEFAULT_SEED,
                     rows_per_bucket: int = ROWS_PER_BUCKET, keys: list[str] | None = None) -> DataFrame:
    """Add ``split`` (train or test) with exact per-class test quotas."""
    counts = class_counts(df, label)
    quota = split_quotas(counts, test_fraction)
    ranked = class_rank(df, label, seed, "split", counts, rows_per_bucket, keys=keys)
    is_test = F.col("_rank") < _lookup(quota, F.col(label), 0)
    return ranked.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("_rank")


def stratified_folds(df: DataFrame, label: str = "label", folds: int = 5, seed: int = DEFAULT_SEED,
                     rows_per_bucket: int = ROWS_PER_BUCKET, keys: list[str] | None = None) -> DataFrame:
    """Add ``fold`` (0 .. folds-1): per class, fold sizes differ by at most one."""
    ranked = class_rank(df, label, seed, "fold", None, rows_per_bucket, keys=keys)
    return ranked.withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_rank")


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    """Row weight N / (k n_c) per class present; the weights of all rows sum to N."""
    present = {c: n for c, n in counts.items() if n > 0}
    total, k = sum(present.values()), len(present)
    return {c: total / (k * n) for c, n in present.items()}


def with_balanced_weight(df: DataFrame, label: str = "label", weight: str = "weight") -> DataFrame:
    """Add the class-balanced weight of each row, computed from ``df`` itself."""
    return df.withColumn(weight, _lookup(balanced_weights(class_counts(df, label)), F.col(label)).cast("double"))
