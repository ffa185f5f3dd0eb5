"""Categorical encoders.

* One-hot: one 0/1 indicator per vocabulary value, held in a map column
  so the schema does not depend on the data.  The vocabulary is the sorted
  distinct non-null values, one array in the plan whatever its size.
* Ordinal codes: each text's 0-based rank among the column's distinct texts
  by Unicode code point.  Ranks are computed without a single-partition
  sort: distinct values are range-partitioned into slices of bounded size,
  partition sizes give offsets, and each partition ranks its own slice.
* Label index: codes of the classes actually present, by sorted name.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import checkpoint_root

BROADCAST_CODES_LIMIT = 1_000_000
# Distinct values ranked per range partition; bounds each window's slice.
VALUES_PER_RANGE = 1_000_000


def vocabulary(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of ``column`` sorted by code point."""
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull()).distinct()
    return sorted(r["v"] for r in values.collect())


def indicator(value: str | Column, key: str) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v == F.lit(key), F.lit(False)).cast("int")


def one_hot_map(value: str | Column, vocab: list[str]) -> Column:
    """Map from each vocabulary value to 1 for the row's own value, else 0."""
    if not vocab:
        return F.create_map().cast("map<string,int>")
    keys = F.from_json(F.lit(json.dumps(vocab)), "array<string>")  # a constant, folded once
    v = F.col(value) if isinstance(value, str) else value
    return F.map_from_arrays(keys, F.transform(keys, lambda k: F.coalesce(k == v, F.lit(False)).cast("int")))


def ordinal_codes(df: DataFrame, column: str, partitions: int | None = None) -> tuple[DataFrame, int]:
    """Dimension table (value, code) of the dense code-point rank of each
    distinct value, and the number of distinct values."""
    checkpoint_root(df.sparkSession)
    distinct = df.select(F.col(column).alias("value")).distinct().checkpoint(eager=True)
    if partitions is None:
        base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
        partitions = max(base, math.ceil(distinct.count() / VALUES_PER_RANGE))
    ranged = (distinct.repartitionByRange(partitions, "value")
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = sorted((r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count("*").alias("n")).collect())
    offsets, total = {}, 0
    for part, n in sizes:
        offsets[part] = total
        total += n
    offset = F.element_at(F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]),
                          F.col("_part")) if offsets else F.lit(0)
    w = Window.partitionBy("_part").orderBy("value")
    codes = ranged.select("value", (F.row_number().over(w) - 1 + offset).cast("int").alias("code"))
    return codes, total


def ordinal_encode(df: DataFrame, columns: list[str], null_text: str = "nan") -> DataFrame:
    """Replace each text column by ``<column>_code``; a null is ranked as ``null_text``."""
    out = df
    for c in columns:
        text = F.coalesce(F.col(c).cast("string"), F.lit(null_text))
        out = out.withColumn(c, text)
        codes, n = ordinal_codes(out, c)
        codes = codes.withColumnsRenamed({"value": c, "code": f"{c}_code"})
        if n <= BROADCAST_CODES_LIMIT:
            codes = F.broadcast(codes)
        out = out.join(codes, on=c, how="left").drop(c)
    return out


def label_index(df: DataFrame, column: str) -> dict[str, int]:
    """0-based code of each class present, by sorted name (bounded by the class count)."""
    return {name: code for code, name in enumerate(vocabulary(df, column))}
