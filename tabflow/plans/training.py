"""Training: split the prepared catalog, tune three classifiers, select and save one.

The prepared catalog (see ``plans.catalog``) gets a seeded, stratified
80/20 split and five stratified folds over its training rows.  That table
is dealt evenly over the cluster, checkpointed into the shared folder - cutting
the preparation lineage so a lost executor does not replay it - and kept in
memory for the many fits.

The winner is saved as one ``PipelineModel`` (featurizer with its genre
order, then the classifier) plus metadata with the feature names, class
list, scaling statistics and grid results.  Scoring jobs load it once.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.labels import CLASS_NAMES, class_entry_name
from tabflow.operators import metrics
from tabflow.operators.models import (
    FAMILIES, NUMERIC_FEATURES, BalancedClassifier, describe_params, featurize, full_pipeline, grid_search,
    load_model,
    probability_columns, save_model,
)
from tabflow.operators.sampling import (
    balanced_weights as class_weights, class_counts, stratified_folds, stratified_split,
)
from tabflow.plans.catalog import CATALOG_STAGES_SQL, ROW_KEY, PreparedCatalog, prepare_catalog_frame
from tabflow.session import checkpoint_root, work_path

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5
PARALLELISM = 4
ROWS_PER_TASK = 250_000


@dataclass
class TrainingSet:
    data: DataFrame  # film_id, label, runtime, rating, votes, year, genre, split, fold (train rows)
    genres: list[str]  # one feature each, in this order
    statistics: dict = field(default_factory=dict)  # medians and scaling that the rows were prepared with

    @property
    def train(self) -> DataFrame:
        return self.data.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.data.where(F.col("split") == "test")

    @property
    def num_features(self) -> int:
        return len(NUMERIC_FEATURES) + len(self.genres)


def model_rows(prep: PreparedCatalog) -> DataFrame:
    """Prepared rows in the classifier's input layout (no leakage columns)."""
    return prep.full.select("film_id", "label", *NUMERIC_FEATURES, "genre", ROW_KEY)


ROW_KEYS = [ROW_KEY, "film_id"]


def split_rows(prep: PreparedCatalog) -> DataFrame:
    return stratified_split(model_rows(prep), "label", TEST_FRACTION, SEED, keys=ROW_KEYS)


def spread(rows: DataFrame, count: int, keys: list[str]) -> DataFrame:
    """Rows in equal parts, one for each core at least, in an order that repeats.

    Ranking leaves rows in few, uneven parts, and every pass of every fit would last as long as the largest.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_TASK))
    return rows.repartition(parts).sortWithinPartitions(*keys)


def with_split_and_folds(spark: SparkSession, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with their split and, in the training split, their fold; checkpointed and cached for the many fits."""
    checkpoint_root(spark)
    split = stratified_split(rows, "label", TEST_FRACTION, SEED, keys=keys)
    train = stratified_folds(split.where(F.col("split") == "train"), "label", FOLDS, SEED, keys=keys)
    test = split.where(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
    data = spread(train.unionByName(test), rows.count(), keys)
    return data.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)


def training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return prepared_training_set(spark, prepare_catalog_frame(spark, data_dir))


def prepared_training_set(spark: SparkSession, prep: PreparedCatalog) -> TrainingSet:
    data = with_split_and_folds(spark, model_rows(prep), ROW_KEYS)
    prep.cleaned.unpersist()
    return TrainingSet(data, prep.genres, {"scaling": {k: list(v) for k, v in prep.moments.items()}, "medians": prep.medians})


# ---------------------------------------------------------------- sampling queries


def stratified_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 train/test split of the prepared catalog, class proportions kept."""
    return split_rows(prepare_catalog_frame(spark, data_dir)).select("film_id", "label", "split")


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and class, zeros included."""
    split = stratified_split_query(spark, data_dir)
    grid = spark.createDataFrame([(s, c) for s in ("train", "test") for c in range(len(CLASS_NAMES))],
                                 "split string, label int")
    counts = split.groupBy("split", "label").agg(F.count("*").alias("rows"))
    return (F.broadcast(grid).join(counts, ["split", "label"], "left")
            .select("split", "label", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def stratified_folds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled cross-validation folds over the training rows."""
    train = split_rows(prepare_catalog_frame(spark, data_dir)).where(F.col("split") == "train")
    return stratified_folds(train, "label", FOLDS, SEED, keys=[ROW_KEY, "film_id"]).select("film_id", "label", "fold")


def balanced_weights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced weights of the training rows."""
    train = split_rows(prepare_catalog_frame(spark, data_dir)).where(F.col("split") == "train")
    counts = class_counts(train, "label")
    weights = class_weights(counts)
    return spark.createDataFrame([(int(c), int(counts[c]), float(w)) for c, w in sorted(weights.items())],
                                 "label int, rows bigint, weight double")


# ---------------------------------------------------------------- single models


def _score_test(model, test: DataFrame, digits: int | None = None) -> DataFrame:
    scored = model.transform(test)
    return scored.select("film_id", "label", F.col("prediction").cast("int").alias("prediction"),
                         *probability_columns(scored, digits=digits))


def _fit_single(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    ts = training_set(spark, data_dir)
    est = BalancedClassifier(numFeatures=ts.num_features, seed=SEED, **params)
    fitted = est.fit(featurize(ts.train, ts.genres))
    return _score_test(full_pipeline(ts.genres, fitted), ts.test)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted multinomial logistic regression (C = 1) scored on the test split."""
    return _fit_single(spark, data_dir, family="Logistic Regression", C=1.0)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted Gini decision tree (depth 5) scored on the test split."""
    return _fit_single(spark, data_dir, family="Decision Tree", maxDepth=5)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted Gini random forest (100 trees, depth 10) scored on the test split."""
    return _fit_single(spark, data_dir, family="Random Forest", numTrees=100, maxDepth=10)


# ---------------------------------------------------------------- tuning and selection


@dataclass
class FamilyResult:
    family: str
    candidates: list[dict]
    scores: list[float]
    best_index: int
    model: object


def tune_families(ts: TrainingSet) -> list[FamilyResult]:
    """Cross-validate the three families concurrently over one cached, featurized training set."""
    train = featurize(ts.train.select(*NUMERIC_FEATURES, "genre", "label", "fold"), ts.genres)
    train = train.select("features", "label", "fold").persist(StorageLevel.MEMORY_AND_DISK)

    def tune(family: str) -> FamilyResult:
        cv_model, maps = grid_search(train, ts.num_features, family, FOLDS, PARALLELISM)
        described = [describe_params(m) for m in maps]
        scores = [float(s) for s in cv_model.avgMetrics]
        best = max(range(len(scores)), key=lambda i: (scores[i], -i))
        return FamilyResult(family, described, scores, best, cv_model.bestModel)

    with ThreadPoolExecutor(max_workers=len(FAMILIES)) as pool:
        results = list(pool.map(tune, FAMILIES))
    train.unpersist()
    return results


def grid_rows(results: list[FamilyResult]) -> list[tuple]:
    rows = []
    for r in results:
        for i, (params, score) in enumerate(zip(r.candidates, r.scores)):
            rows.append((r.family, params.get("c"), params.get("max_depth"), params.get("n_estimators"),
                         score, i == r.best_index))
    return rows


GRID_SCHEMA = "model string, c double, max_depth int, n_estimators int, mean_cv_f1 double, best boolean"


def grid_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold mean macro F1 of every candidate setting; best marked per family."""
    results = tune_families(training_set(spark, data_dir))
    return spark.createDataFrame(grid_rows(results), GRID_SCHEMA)


def model_store(spark: SparkSession, data_dir: str) -> str:
    """Where the model trained on ``data_dir``'s catalog is kept.

    The name follows from the path, size and time of every file of the table, be it one file or
    a folder, so a changed catalog gets a model of its own.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/film_catalog.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, listed = [], fs.listFiles(path, True)
    while listed.hasNext():
        file = listed.next()
        files.append(f"{file.getPath().toString()}|{file.getLen()}|{file.getModificationTime()}")
    return work_path(spark, "models", hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()[:16])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def train_and_select_run(spark: SparkSession, data_dir: str, store: str | None = None) -> dict:
    """Train on the prepared catalog; see ``select_and_save``."""
    return select_and_save(spark, training_set(spark, data_dir), store or model_store(spark, data_dir))


def select_and_save(spark: SparkSession, ts: TrainingSet, store: str) -> dict:
    """Tune, compare on the test split, save the winner; returns reports as DataFrames."""
    results = tune_families(ts)
    rows, scored = [], {}
    for r in results:
        pipeline = full_pipeline(ts.genres, r.model)
        scored[r.family] = _score_test(pipeline, ts.test).persist(StorageLevel.MEMORY_AND_DISK)
        names = ("accuracy", "precision", "recall", "f1")
        m = metrics.group_metrics(scored[r.family], []).select(*[F.round(c, 4).alias(c) for c in names]).first()
        rows.append([r.family, json.dumps(r.candidates[r.best_index], sort_keys=True), r.scores[r.best_index],
                     *[m[c] for c in names]])
    best = max(range(len(rows)), key=lambda i: (rows[i][6], -i))
    for i, row in enumerate(rows):
        row.append(i == best)
    winner = results[best]
    metadata = {
        "model": winner.family,
        "params": winner.candidates[winner.best_index],
        "features": NUMERIC_FEATURES + [f"genre={g}" for g in ts.genres],
        "genres": ts.genres,
        "classes": CLASS_NAMES,
        **ts.statistics,
        "grid": grid_rows(results),
        "comparison": [list(r) for r in rows],
    }
    save_model(spark, full_pipeline(ts.genres, winner.model), store, metadata)
    chosen = scored[winner.family]
    return {
        "comparison": spark.createDataFrame([tuple(r) for r in rows], COMPARISON_SCHEMA),
        "grid": spark.createDataFrame(grid_rows(results), GRID_SCHEMA),
        "confusion": metrics.dense_confusion(chosen, [], [0, 1, 2]),
        "report": metrics.classification_report(chosen, [], class_entry_name),
        "store": store,
    }


COMPARISON_SCHEMA = ("model string, params string, cv_f1 double, accuracy double, precision double, "
                     "recall double, f1 double, selected boolean")


def train_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune three class-weighted classifiers, compare them on the test split, save the winner."""
    return train_and_select_run(spark, data_dir)["comparison"]


def saved_model(spark: SparkSession, data_dir: str):
    """The model trained on this catalog, training and saving it first when absent."""
    store = model_store(spark, data_dir)
    if not _exists(spark, f"{store}/metadata"):
        train_and_select_run(spark, data_dir, store)
    return load_model(spark, store)


def score_catalog_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared catalog film scored with the saved model."""
    model, _ = saved_model(spark, data_dir)
    rows = model_rows(prepare_catalog_frame(spark, data_dir))
    scored = model.transform(rows)
    return scored.select("film_id", "label", F.col("prediction").cast("int").alias("prediction"),
                         *probability_columns(scored, digits=4))


def run_score_catalog_films(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Batch job: score every prepared film with the saved model and write the scores."""
    score_catalog_films(spark, data_dir).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# DuckDB statements of the split sizes and training weights, from the
# prepared catalog's class counts (test share 1/5, largest remainders).
_QUOTA_SQL = CATALOG_STAGES_SQL + """
, c AS (SELECT label, COUNT(*) AS n FROM s6 GROUP BY label),
t AS (SELECT SUM(n) AS total, (SUM(n) + 4) // 5 AS test_total FROM c),
f AS (SELECT c.label, c.n, (t.test_total * c.n) // t.total AS base, (t.test_total * c.n) % t.total AS rem FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk FROM f),
quota AS (
  SELECT label, n, base + CASE WHEN rk <= (SELECT test_total FROM t) - (SELECT SUM(base) FROM f) THEN 1 ELSE 0 END
         AS test
  FROM r)
"""

SPLIT_REPORT_SQL = _QUOTA_SQL + """
, grid AS (SELECT unnest(['train', 'train', 'train', 'test', 'test', 'test']) AS split, unnest([0, 1, 2, 0, 1, 2]) AS label)
SELECT g.split, g.label, CAST(coalesce(CASE WHEN g.split = 'test' THEN q.test ELSE q.n - q.test END, 0) AS BIGINT)
FROM grid g LEFT JOIN quota q USING (label)
"""

BALANCED_WEIGHTS_SQL = _QUOTA_SQL + """
, tr AS (SELECT label, n - test AS rows FROM quota WHERE n - test > 0)
SELECT CAST(label AS INT), CAST(rows AS BIGINT),
       (SELECT SUM(rows) FROM tr) / ((SELECT COUNT(*) FROM tr) * rows) AS weight
FROM tr
"""
