"""Forests grown a level at a time: best splits, smaller forests within larger ones, one growth per fold."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.operators import models
from tabflow.operators.forest import best_splits, forest_candidates
from tabflow.operators.models import BalancedClassifier, featurize, grid_search

GENRES = ["Action", "Drama"]


@pytest.fixture(scope="module")
def films(spark):
    # Made-up films whose class follows from rating, except for every tenth.
    i = F.col("id")
    rows = spark.range(900).repartition(3, "id").select(
        (i % 3).cast("int").alias("label"), F.rand(1).alias("runtime"), (i % 3 + F.when(i % 10 == 0, 1).otherwise(0)).cast("double").alias("rating"),
        (i % 7).cast("double").alias("votes"), (i % 11).cast("double").alias("year"), F.lit("Drama").alias("genre"), (F.floor(i / 3) % 5).cast("int").alias("fold"))
    return featurize(rows, GENRES).select("features", "label", "fold").cache()


def forest(films, trees, depth=4):
    return BalancedClassifier(family="Random Forest", numTrees=trees, maxDepth=depth, numFeatures=6).fit(films)


def test_smaller_forest_is_the_start_of_a_larger_one(films):
    small, large = forest(films, 3), forest(films, 6)
    shown = lambda model: [t.toDebugString.split("\n", 1)[1] for t in model.trees]
    assert len(set(shown(large))) > 1 and shown(small) == shown(large)[:3]


def test_forest_finds_the_deciding_feature(films):
    model = forest(films, 20)
    assert model.numFeatures == 6 and model.numClasses == 3 and np.argmax(model.featureImportances.toArray()) == 1
    assert model.transform(films).where("prediction = label").count() >= 800


def test_best_split_has_the_least_gini_impurity():
    rng = np.random.default_rng(5)
    widths, weights, drawn = np.array([4, 2, 6]), np.array([1.0, 0.5, 2.0]), np.array([[0, 2], [1, 0]])
    parts = {(f, node): rng.integers(0, 9, (widths[drawn[node, f]], 3)) for f in range(2) for node in range(2)}
    for node in range(2):  # every feature splits the same rows
        parts[1, node][-1] += parts[0, node].sum(axis=0) + 50 - parts[1, node].sum(axis=0)
        parts[0, node][-1] += 50
    whole, feature, cut, gain, left = best_splits(np.concatenate([p.ravel() for p in parts.values()]), drawn, widths, weights)

    def impurity(rows):
        w = rows * weights
        return w.sum() - (w ** 2).sum() / w.sum() if w.sum() else 0.0

    for node in range(2):
        total = parts[0, node].sum(axis=0)
        options = {(drawn[node, f], c): impurity(parts[f, node][:c + 1].sum(axis=0)) + impurity(total - parts[f, node][:c + 1].sum(axis=0))
                   for f in range(2) for c in range(widths[drawn[node, f]] - 1)}
        assert (feature[node], cut[node]) == min(options, key=options.get) and (whole[node] == total).all()
        assert gain[node] == pytest.approx((impurity(total) - min(options.values())) / (total * weights).sum())


def test_grid_search_grows_one_forest_per_fold(films, monkeypatch):
    fits, fit = [], BalancedClassifier._fit

    def counted(self, dataset):
        fits.append((self.getOrDefault(self.numTrees), self.getOrDefault(self.maxDepth)))
        return fit(self, dataset)

    monkeypatch.setattr(models.BalancedClassifier, "_fit", counted)
    found, maps = grid_search(films, 6, "Random Forest")
    assert len(maps) == len(found.avgMetrics) == 4 and len(fits) == 6 and fits[:5] == [(200, 10)] * 5
    assert all(score > 0.8 for score in found.avgMetrics)


def test_candidates_read_off_grown_trees_predict_as_models_of_their_own(films):
    grown = BalancedClassifier(family="Random Forest", numTrees=7, maxDepth=5, numFeatures=6, asGrown=True).fit(films)
    settings = [(3, 2), (7, 2), (3, 5), (7, 5)]
    counts = lambda rows, *by: {tuple(r) for r in rows.groupBy(*by, "label", F.col("prediction").cast("int")).count().collect()}
    found = counts(forest_candidates(films, grown, settings), "candidate")
    own = {(i, *r) for i, (trees, depth) in enumerate(settings) for r in counts(forest(films, trees, depth).transform(films))}
    assert found == own and len({r[1:] for r in own}) > 9


def test_grid_search_makes_a_model_of_the_chosen_forest_only(films, monkeypatch):
    made, make = [], models.as_model
    monkeypatch.setattr(models, "as_model", lambda *args: made.append(args) or make(*args))
    found, _ = grid_search(films, 6, "Random Forest")
    assert len(made) == 1 and found.bestModel.numClasses == 3
