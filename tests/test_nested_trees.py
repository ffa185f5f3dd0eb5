"""One fitted tree or forest serves all smaller settings."""

import pytest
from pyspark.sql import functions as F

from tabflow.operators import models
from tabflow.operators.metrics import macro_f1
from tabflow.operators.models import BalancedClassifier, featurize, grid_search

GENRES = ["Action", "Drama"]


@pytest.fixture(scope="module")
def films(spark):
    # Made-up films whose class follows loosely from rating, votes and genre.
    i = F.col("id")
    noise = [(F.xxhash64(i, F.lit(n)) % 1000) / 1000 for n in range(5)]
    rows = spark.range(1500).select(
        (F.abs(F.xxhash64(i)) % 3).cast("int").alias("label"), noise[0].alias("runtime"), noise[1].alias("a"),
        noise[2].alias("b"), noise[3].alias("year"), F.when(noise[4] > 0, "Action").otherwise("Drama").alias("genre"),
        (i % 5).cast("int").alias("fold"))
    rows = rows.withColumn("rating", F.col("a") + F.col("label") * 0.5).withColumn("votes", F.col("b") - F.col("label") * 0.3)
    return featurize(rows, GENRES).select("features", "label", "fold").cache()


def test_grid_search_grows_trees_once_per_fold(films, monkeypatch):
    fits = []
    fit = BalancedClassifier._fit

    def counted(self, dataset):
        fits.append(self.getOrDefault(self.maxDepth))
        return fit(self, dataset)

    monkeypatch.setattr(models.BalancedClassifier, "_fit", counted)
    found, maps = grid_search(films, 6, "Decision Tree")
    assert len(maps) == len(found.avgMetrics) == 3 and len(fits) == 6 and fits[:5] == [10] * 5
    expected = []
    for fold in range(5):
        own = BalancedClassifier(family="Decision Tree", maxDepth=3, numFeatures=6).fit(films.where(F.col("fold") != fold))
        expected.append(macro_f1(own.transform(films.where(F.col("fold") == fold))))
    assert found.avgMetrics[0] == pytest.approx(sum(expected) / 5)
