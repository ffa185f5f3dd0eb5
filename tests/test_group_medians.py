"""Exact medians per group, also where approximate brackets are wide; the values are made up."""

import random
import statistics

from tabflow.operators.quantiles import group_medians


def test_group_medians_equal_sorted_middles(spark):
    rng = random.Random(4)
    groups = {None: [1.0], "one": [3.5], "two": [1.0, 2.0], "ties": [7.0] * 900 + [8.0] * 900, "even": [float(i) for i in range(10)],
              "large": [rng.lognormvariate(0, 2) for _ in range(30_001)], "steps": [float(rng.randint(0, 5)) for _ in range(4_000)]}
    rows = [(g, x) for g, values in groups.items() for x in values] + [("none", None), ("one", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    for accuracy in (10_000, 20):
        got = {r.g: r.median for r in group_medians(df, ["g"], "x", accuracy).collect()}
        assert got == {g: statistics.median(v) for g, v in groups.items()}
