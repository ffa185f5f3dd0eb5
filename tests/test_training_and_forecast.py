"""Training from a file to a saved model, forecasts with it, and what it relies on; all films are made up."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabflow.operators.models import BalancedClassifier, featurize, full_pipeline, load_model
from tabflow.plans import forecast, training, training_file

GENRES = ["Drama", "drama", "War"]


@pytest.fixture(scope="module")
def training_csv(tmp_path_factory):
    """Films whose class follows from rating and genre, with some noise."""
    rng = random.Random(8)
    path = tmp_path_factory.mktemp("train") / "films.csv"
    lines = ["film_id,budget,revenue,runtime,rating,votes,year,roi,genre_Drama,genre_drama,genre_War,label"]
    for i in range(360):
        label, genre = i % 3, rng.randrange(3)
        rating = label - 1 + rng.gauss(0, 0.15) + 0.2 * genre
        numbers = [rng.gauss(0, 1) for _ in range(3)]
        lines.append(f"{i},0,0,{numbers[0]},{rating},{numbers[1]},{numbers[2]},0,{int(genre == 0)},{int(genre == 1)},{int(genre == 2)},{label}")
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_train_compare_save(spark, training_csv, tmp_path):
    found = training_file.train_from_file(spark, training_csv, str(tmp_path / "model"))
    compared = found["comparison"].collect()
    assert [r.model for r in compared] == ["Logistic Regression", "Decision Tree", "Random Forest"]
    best = max(compared, key=lambda r: r.f1)
    winner = next(r for r in compared if r.selected)
    assert sum(r.selected for r in compared) == 1 and winner.f1 == best.f1 > 0.9
    grid = found["grid"].collect()
    assert Counter(r.model for r in grid) == {"Logistic Regression": 3, "Decision Tree": 3, "Random Forest": 4}
    for family in {r.model for r in grid}:
        scores = [r.mean_cv_f1 for r in grid if r.model == family]
        assert [r.best for r in grid if r.model == family].index(True) == scores.index(max(scores))
    confusion = {r.actual: (r.pred_0, r.pred_1, r.pred_2) for r in found["confusion"].collect()}
    assert {a: sum(c) for a, c in confusion.items()} == {0: 24, 1: 24, 2: 24}
    assert winner.accuracy == round(sum(confusion[a][a] for a in range(3)) / 72, 4)
    # The saved model gives the same counts on the same test rows.
    model, kept = load_model(spark, str(tmp_path / "model"))
    assert kept["model"] == winner.model and kept["features"] == ["runtime", "rating", "votes", "year", *[f"genre={g}" for g in GENRES]]
    from tabflow.operators.sampling import stratified_split
    rows, _ = training_file.training_rows(spark, training_csv)
    test = stratified_split(rows, "label", 0.2, 42, keys=["film_id", "runtime", "rating", "votes", "year", "genre", "label"]).where("split = 'test'")
    again = Counter((r.label, int(r.prediction)) for r in model.transform(test).select("label", "prediction").collect())
    assert again == Counter({(a, p): n for a, c in confusion.items() for p, n in enumerate(c) if n})


@pytest.fixture(scope="module")
def model(spark, training_csv):
    rows, genres = training_file.training_rows(spark, training_csv)
    return full_pipeline(genres, BalancedClassifier(family="Logistic Regression", numFeatures=7).fit(featurize(rows, genres)))


def test_forecasts_use_the_saved_statistics(spark, model):
    statistics = {"medians": {"runtime": 100.0, "rating": 6.0, "votes": 50.0},
                  "scaling": {"runtime": [100.0, 20.0], "rating": [6.0, 1.0], "votes": [60.0, 30.0], "year": [2000.0, 10.0], "roi": [1.0, 1.0]}}
    record = lambda name: f"[{{'id': 1, 'name': '{name}'}}]"
    films = [(1, "a", None, 5, 90.0, 7.5, 80.0, "2010-01-01", record("War")), (2, "b", 0, 5, None, float("nan"), None, "1990", record("drama")),
             (3, "c", 5, -1, 120.0, 4.0, 10.0, "2020-05-05", record("Opera")), (3, "c", 5, -1, 120.0, 4.0, 10.0, "2020-05-05", record("Opera")),
             (4, "known", 5, 5, 1.0, 1.0, 1.0, "2020-05-05", record("War")), (5, "undated", 0, 0, 1.0, 1.0, 1.0, "soon", record("War")),
             (6, "no genre", 0, 0, 1.0, 1.0, 1.0, "2020-05-05", "[]")]
    df = spark.createDataFrame(films, "film_id long, title string, budget long, revenue long, runtime double, vote_average double, "
                                      "vote_count double, release_date string, genres string")
    got = {r.film_id: r for r in forecast.forecast_films(df, model, statistics).collect()}
    assert forecast.forecast_films(df, model, statistics).count() == 4 and set(got) == {1, 2, 3}
    scaled = [(1, -0.5, 1.5, 20 / 30, 1.0, "War"), (2, 0.0, 0.0, -10 / 30, -1.0, "drama"), (3, 1.0, -2.0, -50 / 30, 2.0, "Opera")]
    direct = model.transform(spark.createDataFrame(scaled, "film_id long, runtime double, rating double, votes double, year double, genre string"))
    for r in direct.collect():
        assert got[r.film_id].prediction == ["Average", "Flop", "Hit"][int(r.prediction)]
        assert all(math.isclose(a, b, abs_tol=5.1e-5) for a, b in zip(got[r.film_id][4:], r.probability))


def test_exchange_uses_every_value_once_and_finds_what_matters(spark, training_csv, model):
    rows, _ = training_file.training_rows(spark, training_csv)
    keys = ["film_id"]
    mixed = forecast.with_exchanged(rows, forecast.IMPORTANCE_FEATURES, keys).collect()
    assert len(mixed) == 360
    for f in forecast.IMPORTANCE_FEATURES:
        assert Counter(r[f] for r in mixed) == Counter(r[f"other_{f}"] for r in mixed)
        assert sum(r[f] != r[f"other_{f}"] for r in mixed) > 150
    found = forecast.importance(rows, model, keys)
    assert found == forecast.importance(rows.repartition(7, F.rand(3)), model, keys)
    assert [r[0] for r in found] == [1, 2, 3, 4, 5] and found[0][1] == "rating" and found[0][4] > 0.4
    assert all(math.isclose(whole - after, drop) for _, _, whole, after, drop in found)


def test_changed_catalog_gets_its_own_model(spark, tmp_path):
    add = lambda n: spark.range(n).coalesce(1).write.mode("append").parquet(str(tmp_path / "film_catalog.parquet"))
    add(3)
    first = training.model_store(spark, str(tmp_path))
    assert training.model_store(spark, f"{tmp_path}/") == first
    add(3)
    assert training.model_store(spark, str(tmp_path)) != first
