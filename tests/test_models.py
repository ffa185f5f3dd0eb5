"""Classifiers: optimality of the weighted logistic objective, learning a separable
fixture, save/load, macro F1 evaluator and metric examples."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabflow.operators.metrics import MacroF1Evaluator, dense_confusion, group_metrics
from tabflow.operators.models import BalancedClassifier, featurize, full_pipeline, load_model, save_model

GENRES = ["Action", "Drama", "Western"]


@pytest.fixture(scope="module")
def separable(spark):
    # Made-up films whose class is decided by rating and genre.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        label = i % 3
        rating = float(label * 2 - 2 + rng.normal(scale=0.3))
        rows.append((i, label, float(rng.normal()), rating, float(rng.normal()), float(rng.normal()),
                     GENRES[label] if i % 5 else GENRES[(label + 1) % 3]))
    return spark.createDataFrame(rows, "film_id bigint, label int, runtime double, rating double, votes double, "
                                       "year double, genre string")


def test_weighted_logistic_regression_is_optimal(separable):
    data = separable.where(F.col("film_id") < 300).union(separable.where(F.col("label") == 0))
    feats = featurize(data, GENRES)
    c = 1.0
    model = BalancedClassifier(family="Logistic Regression", C=c, numFeatures=7).fit(feats)
    rows = feats.select(vector_to_array("features").alias("x"), "label").collect()
    x = np.array([r.x for r in rows])
    y = np.array([r.label for r in rows])
    counts = np.bincount(y, minlength=3)
    w = (len(y) / (3 * counts))[y]
    beta, b0 = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    z = x @ beta.T + b0
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.eye(3)[y]
    grad = c * ((p - onehot) * w[:, None]).T @ x + beta
    assert np.abs(grad).max() < 1e-3 * len(y)
    assert np.abs((c * ((p - onehot) * w[:, None]).sum(axis=0))).max() < 1e-3 * len(y)


@pytest.mark.parametrize("family,params", [("Decision Tree", {"maxDepth": 5}),
                                           ("Random Forest", {"numTrees": 20, "maxDepth": 5})])
def test_trees_learn_separable_fixture(separable, family, params):
    feats = featurize(separable, GENRES)
    fitted = BalancedClassifier(family=family, numFeatures=7, **params).fit(feats)
    pipe = full_pipeline(GENRES, fitted)
    scored = pipe.transform(separable)
    acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9
    sums = scored.select(F.aggregate(vector_to_array("probability"), F.lit(0.0), lambda a, b: a + b).alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in sums.collect())


def test_saved_pipeline_predicts_the_same(spark, separable, tmp_path):
    feats = featurize(separable, GENRES)
    fitted = BalancedClassifier(family="Decision Tree", maxDepth=4, numFeatures=7).fit(feats)
    pipe = full_pipeline(GENRES, fitted)
    path = str(tmp_path / "model")
    save_model(spark, pipe, path, {"genres": GENRES})
    loaded, meta = load_model(spark, path)
    assert meta == {"genres": GENRES}
    a = pipe.transform(separable).select("film_id", "prediction").collect()
    b = loaded.transform(separable).select("film_id", "prediction").collect()
    assert sorted(a) == sorted(b)


def test_metrics_example(spark):
    truth = [0, 0, 1, 1, 1, 2, 2, 2, 2, 2]
    pred = [0, 2, 1, 1, 2, 2, 2, 2, 2, 0]
    df = spark.createDataFrame(list(zip(truth, pred)), "label int, prediction int").withColumn("g", F.lit(1))
    m = group_metrics(df, ["g"]).first()
    assert (round(m.accuracy, 4), round(m.precision, 4), round(m.recall, 4), round(m.f1, 4)) == \
        (0.7, 0.7222, 0.6556, 0.6758)
    conf = {r.actual: (r.pred_0, r.pred_1, r.pred_2) for r in dense_confusion(df, ["g"], [0, 1, 2]).collect()}
    assert conf == {0: (1, 0, 1), 1: (0, 2, 1), 2: (1, 0, 4)}
    assert round(MacroF1Evaluator().evaluate(df), 4) == 0.6758


def test_report_keeps_classes_seen_only_as_predictions(spark):
    from tabflow.functions.labels import class_entry_name
    from tabflow.operators.metrics import classification_report
    df = spark.createDataFrame([(0, 0), (0, 2), (1, 1)], "label int, prediction int")
    rows = {r.entry: r for r in classification_report(df, [], class_entry_name).collect()}
    assert set(rows) == {"Average", "Flop", "Hit", "accuracy", "macro avg", "weighted avg"}
    assert (rows["Hit"].precision, rows["Hit"].recall, rows["Hit"].support) == (0.0, 0.0, 0)
    assert rows["macro avg"].recall == round((0.5 + 1 + 0) / 3, 4)


def test_model_quality_trend_over_runs(spark, tmp_path):
    import datetime as dt

    from tabflow.plans import evaluation
    # Made-up evaluation log: run 7 is logged before run 3.
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [(7, "Decision Tree", i, i % 3, i % 3, [0.2, 0.3, 0.5], t0) for i in range(6)]
    rows += [(3, "Decision Tree", i, i % 3, (i + 1) % 3 if i < 3 else i % 3, None, t1) for i in range(6)]
    spark.createDataFrame(rows, "run_id bigint, model_name string, film_id bigint, label int, prediction int, "
                                "probability array<double>, scored_at timestamp") \
        .write.parquet(str(tmp_path / "model_predictions.parquet"))
    got = {r.run_id: r for r in evaluation.model_quality_trend(spark, str(tmp_path)).collect()}
    assert (got[7].run_order, got[7].f1, got[7].change) == (1, 1.0, None)
    assert got[3].run_order == 2 and got[3].change == round(got[3].f1 - 1.0, 4) and got[3].f1 < 1.0


def test_training_rows_are_dealt_evenly(spark):
    from tabflow.plans.training import with_split_and_folds
    # Made-up films, nearly all of one class.
    rows = spark.range(4000).select(F.col("id").alias("film_id"), (F.col("id") % 100 == 0).cast("int").alias("label"))
    data = with_split_and_folds(spark, rows, ["film_id"])
    sizes = [r["count"] for r in data.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and len(sizes) >= spark.sparkContext.defaultParallelism and max(sizes) < 1.2 * min(sizes)
