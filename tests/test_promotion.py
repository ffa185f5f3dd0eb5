"""A retrained model replaces the one in use only if it is better; all films are made up."""

import json
import random

import pytest

from tabflow.operators.models import BalancedClassifier, featurize, full_pipeline, load_model, save_model
from tabflow.plans import promotion
from tabflow.sources.schemas import FILM_CATALOG

RATIO = {0: 1.5, 1: 0.5, 2: 3.0}


def films(spark, first, n, turned):
    """Films whose class follows the rating, or the other way round if ``turned``."""
    rng, rows = random.Random(first), []
    for i in range(first, first + n):
        label = i % 3
        rating = 2.0 + 2 * (2 - label if turned else label) + rng.gauss(0, 0.1)
        rows.append((i, "t", "en", "Released", 1000, int(1000 * RATIO[label]), 90.0 + rng.random(), rating, 50.0 + rng.random(),
                     str(1990 + i % 20), json.dumps([{"name": "War"}]), None))
    return spark.createDataFrame(rows, FILM_CATALOG)


def quick_version(spark, rows, store):
    """One small tree instead of the whole search."""
    ts = promotion.prepared_training_set(spark, promotion.prepare(rows))
    tree = BalancedClassifier(family="Decision Tree", numFeatures=ts.num_features).fit(featurize(ts.data, ts.genres))
    save_model(spark, full_pipeline(ts.genres, tree), store, {**ts.statistics, "prepared_rows": ts.data.count()})


@pytest.mark.parametrize("turned", [False, True])
def test_the_better_model_is_in_use(spark, tmp_path, monkeypatch, turned):
    monkeypatch.setattr(promotion, "train_version", quick_version)
    store = str(tmp_path / "model")
    quick_version(spark, films(spark, 0, 90, turned), store)
    saved, retrained = promotion.retrain(spark, store, films(spark, 0, 150, False), films(spark, 1000, 30, False)).collect()
    assert (saved.version, saved.prepared_rows, saved.test_rows) == ("saved", 90, 30)
    assert (retrained.version, retrained.prepared_rows, retrained.test_rows) == ("retrained", 150, 30)
    assert retrained.f1 == retrained.accuracy == 1.0 and (saved.f1 < 0.5 if turned else saved.f1 == 1.0)
    assert (saved.in_use, retrained.in_use) == (not turned, turned)
    assert load_model(spark, store)[1]["prepared_rows"] == (150 if turned else 90)
