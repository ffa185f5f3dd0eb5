"""Retraining on a grown catalog: the new model is put into use only if it beats the one in use.

Both are compared on films that neither has seen.  A model is kept with the medians, scaling and
genres that its films were prepared with, so scoring loads one consistent version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.impute import fill_missing
from tabflow.operators.metrics import group_metrics
from tabflow.operators.models import NUMERIC_FEATURES, load_model, save_model
from tabflow.operators.scale import standardize
from tabflow.plans.catalog import cleaned_stage, prepare, select_required
from tabflow.plans.training import prepared_training_set, select_and_save
from tabflow.session import fresh_path

REPORT = "version string, prepared_rows long, test_rows long, accuracy double, f1 double, in_use boolean"


def train_version(spark: SparkSession, films: DataFrame, store: str) -> None:
    """Prepare raw catalog rows, then tune, compare and save a model at ``store``."""
    ts = prepared_training_set(spark, prepare(films))
    ts.statistics["prepared_rows"] = ts.data.count()
    select_and_save(spark, ts, store)
    ts.data.unpersist()


def quality(spark: SparkSession, store: str, test: DataFrame) -> tuple[int, int, float, float]:
    """prepared_rows, test_rows, accuracy and macro F1 (4 decimals) of a stored model on cleaned films."""
    model, kept = load_model(spark, store)
    rows = test.select("label", "genre", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES])
    ready = standardize(fill_missing(rows, kept["medians"]), {c: kept["scaling"][c] for c in NUMERIC_FEATURES})
    scored = model.transform(ready).select("label", F.col("prediction").cast("int").alias("prediction"))
    m = group_metrics(scored, []).select("rows", F.round("accuracy", 4).alias("accuracy"), F.round("f1", 4).alias("f1")).first()
    return (kept["prepared_rows"], *(m or (0, 0.0, 0.0)))


def retrain(spark: SparkSession, store: str, films: DataFrame, test_films: DataFrame) -> DataFrame:
    """Train on ``films`` and replace the model at ``store`` if the new one has the higher macro F1 on ``test_films``.

    Returns one row per version, saved and retrained, with its quality and whether it is in use now.
    """
    candidate = fresh_path(spark, "retrained-model")
    train_version(spark, films, candidate)
    test = cleaned_stage(select_required(test_films))
    saved, retrained = quality(spark, store, test), quality(spark, candidate, test)
    better = retrained[-1] > saved[-1]
    if better:
        model, kept = load_model(spark, candidate)
        save_model(spark, model, store, kept)
    return spark.createDataFrame([("saved", *saved, not better), ("retrained", *retrained, better)], REPORT)
