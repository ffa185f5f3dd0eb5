"""Backtests against row counts and baselines computed with DuckDB, and on made-up films with a known pattern."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tabflow.plans import backtest
from tabflow.plans.catalog import CATALOG_STAGES_SQL
from tests.conftest import duck

FILMS = "label int, genre string, runtime double, rating double, votes double, year int, roi double, budget double, revenue double"


def fence(values):
    at = lambda q: (lambda p: values[int(p)] + (p % 1) * (values[min(int(p) + 1, len(values) - 1)] - values[int(p)]))(q * (len(values) - 1))
    q1, q3 = at(0.25), at(0.75)
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def test_rows_and_baseline_of_each_decade(spark, sf_small):
    films = duck(sf_small).execute(CATALOG_STAGES_SQL + "SELECT year, roi, budget, revenue FROM s5").fetchall()
    code = lambda roi: 2 if roi > 2 else 0 if roi >= 1 else 1
    expected = {}
    for decade in sorted({int(f[0]) // 10 * 10 for f in films})[1:]:
        earlier, test = [f for f in films if f[0] < decade], [f for f in films if decade <= f[0] < decade + 10]
        fences = [fence(sorted(f[c] for f in earlier)) for c in (1, 2, 3)]
        classes = Counter(code(f[1]) for f in earlier if all(lo <= v <= hi for v, (lo, hi) in zip(f[1:], fences)))
        usual = min(classes, key=lambda c: (-classes[c], c))
        expected[decade] = (sum(classes.values()), len(test), sum(code(f[1]) == usual for f in test) / len(test))
    got = {r.decade: (r.train_rows, r.test_rows, r.baseline_accuracy) for r in backtest.backtest_by_decade(spark, sf_small).collect()}
    assert got == expected


def test_a_decade_is_forecast_from_earlier_films_only(spark):
    # Made-up films whose class follows the rating; from 2000 on the relation is turned round.
    rng = random.Random(4)
    rows = []
    for i in range(300):
        year, label = 1980 + i % 30, rng.randrange(3)
        rating = (label if year < 2000 else 2 - label) + rng.gauss(0, 0.1)
        rows.append((label, "War" if year < 1990 else "Opera", None if i % 50 == 0 else 90.0, rating, 10.0, year, 1.0, 5.0, 5.0))
    found = backtest.backtest(spark.createDataFrame(rows, FILMS))
    assert [r[:3] for r in found] == [(1990, 100, 100), (2000, 200, 100)]
    assert found[0][3] > 0.9 and found[1][3] < 0.5


def test_history_that_decides_the_class_is_a_gain(spark):
    # Made-up directors: half of them only have Hits, the others only Flops; nothing else tells.
    rng = random.Random(5)
    rows = [(i, f"film {i}", rng.choice(["", "War"]), f"d{i % 20}", 100, 250 if i % 2 else 50, rng.random(), rng.random() * 9,
             90 + rng.randrange(20), 1990 + i // 20, "Hit") for i in range(400)]
    films = spark.createDataFrame(rows, "sample_id long, title string, genre string, director string, budget long, revenue long, "
                                        "rating double, votes double, runtime long, year long, status string")
    without, with_history = backtest.history_gain(films.repartition(3, F.rand(1)))
    assert without[:3] == ("without_director", 320, 80) and with_history[:3] == ("with_director", 320, 80)
    assert without[5] == 0 and with_history[5] == with_history[4] - without[4] > 0.2 and with_history[3] > 0.9
