"""Stratified split, folds and weights: exact quotas, repeatability, bucketed ranks."""

import pytest
from pyspark.sql import functions as F

from tabflow.operators.sampling import (
    balanced_weights, class_counts, class_rank, split_quotas, stratified_folds, stratified_split,
)


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: a skewed class mix with repeated rows.
    data = [(i, 0 if i % 10 < 6 else (1 if i % 10 < 9 else 2), float(i % 17)) for i in range(3000)]
    data += data[:40]
    return spark.createDataFrame(data, "film_id bigint, label int, x double")


def test_quotas_largest_remainder():
    assert split_quotas({0: 2, 1: 3, 2: 5}) == {0: 0, 1: 1, 2: 1}
    q = split_quotas({0: 7, 1: 7, 2: 7})
    assert sum(q.values()) == 5 and q == {0: 2, 1: 2, 2: 1}


def test_split_counts_exact_and_repeatable(rows):
    counts = class_counts(rows)
    quotas = split_quotas(counts)
    a = stratified_split(rows)
    got = {r.label: r.n for r in a.where("split = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert got == {c: q for c, q in quotas.items() if q}
    assert a.count() == rows.count()
    b = stratified_split(rows.repartition(7))
    key = ["film_id", "label", "x", "split"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))


def test_bucketed_ranks_equal_single_bucket(rows):
    one = class_rank(rows, "label", 42, "t", rows_per_bucket=10**9).select("film_id", "x", "label", "_rank")
    many = class_rank(rows, "label", 42, "t", rows_per_bucket=50).select("film_id", "x", "label", "_rank")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    per_class = many.groupBy("label").agg(F.min("_rank").alias("lo"), F.max("_rank").alias("hi"),
                                          F.count("*").alias("n"), F.countDistinct("_rank").alias("d"))
    for r in per_class.collect():
        assert (r.lo, r.hi, r.d) == (0, r.n - 1, r.n)


def test_folds_balanced_within_class(rows):
    folds = stratified_folds(rows, rows_per_bucket=64)
    sizes = folds.groupBy("label", "fold").agg(F.count("*").alias("n")).collect()
    by_class = {}
    for r in sizes:
        by_class.setdefault(r.label, []).append(r.n)
    for label, ns in by_class.items():
        assert len(ns) == 5 and max(ns) - min(ns) <= 1


def test_balanced_weights_example():
    w = balanced_weights({0: 2, 1: 3, 2: 5})
    assert [round(w[c], 4) for c in (0, 1, 2)] == [1.6667, 1.1111, 0.6667]
    assert abs(sum(w[c] * n for c, n in {0: 2, 1: 3, 2: 5}.items()) - 10) < 1e-9


def test_a_large_class_is_ranked_by_several_tasks(spark):
    df = spark.range(250_000).select("id", F.lit(0).alias("label"))
    ranked = class_rank(df, "label", 42, "split").withColumn("part", F.shiftrightunsigned(F.xxhash64(F.lit("42:split"), "id", "label"), 62))
    found = ranked.groupBy("part").agg(F.min("_rank").alias("least"), F.max("_rank").alias("most"), F.count("*").alias("n")).orderBy("part").collect()
    assert sum(r.n for r in found) == 250_000 and len(found) == 4 and all(r.most - r.least + 1 == r.n for r in found)
    # Places of earlier buckets are joined on, so no task ranks the whole class.
    assert "Join" in ranked._jdf.queryExecution().optimizedPlan().toString() and ranked.agg(F.count_distinct("_rank")).first()[0] == 250_000
