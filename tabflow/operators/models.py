"""Class-weighted classifiers, grid search and model persistence (MLlib).

* ``BalancedClassifier`` wraps MLlib's logistic regression and decision tree and
  the random forest of ``operators.forest``.  Each ``fit`` derives class-balanced row weights from the
  rows it is given (so every cross-validation fold gets its own) and, for
  logistic regression, ``regParam = 1 / (C * sum of weights)``: the L2
  objective ``C * sum(w * logloss) + |beta|^2 / 2`` written in MLlib's
  per-weight form, with standardization off.
* The model input is a small canonical frame - ``runtime``, ``rating``,
  ``votes``, ``year`` (already standardized) and ``genre`` - turned into
  a sparse feature vector by stages stored in the saved ``PipelineModel``,
  so training and scoring share one artifact with its feature order.
* Grid search scores every candidate by macro F1 over a precomputed fold
  column: logistic regressions each by a fit of its own, several folds at
  once, trees and forests by growing only the largest setting of each fold.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.tuning import CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.forest import as_model, forest_candidates, grow_forest
from tabflow.operators.metrics import group_metrics, macro_f1
from tabflow.operators.nested_trees import with_candidates
from tabflow.operators.sampling import DEFAULT_SEED, balanced_weights, class_counts

NUMERIC_FEATURES = ["runtime", "rating", "votes", "year"]
FAMILIES = ["Logistic Regression", "Decision Tree", "Random Forest"]
MAX_BINS = 256


def featurizer(genres: list[str], features_col: str = "features") -> list:
    """Stages turning the canonical model input into the feature vector.

    Feature order: runtime, rating, votes, year, then one indicator per
    genre in the given (code point) order; all are 0 for any other genre.
    """
    if not genres:
        return [VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol=features_col)]
    index = StringIndexerModel.from_labels(genres, inputCol="genre", outputCol="_genre_index", handleInvalid="keep")
    # The encoder takes the number of genres from the index column's description, not from rows.
    described = index.transform(SparkSession.active().createDataFrame([], "genre string"))
    flags = OneHotEncoder(inputCols=["_genre_index"], outputCols=["_genre_flags"], dropLast=True).fit(described)
    return [index, flags, VectorAssembler(inputCols=[*NUMERIC_FEATURES, "_genre_flags"], outputCol=features_col)]


class BalancedClassifier(Estimator):
    """A class-weighted classifier whose weights are derived inside ``fit``."""

    family = Param(Params._dummy(), "family", "model family", typeConverter=TypeConverters.toString)
    C = Param(Params._dummy(), "C", "inverse L2 strength", typeConverter=TypeConverters.toFloat)
    maxDepth = Param(Params._dummy(), "maxDepth", "maximum tree depth", typeConverter=TypeConverters.toInt)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed", typeConverter=TypeConverters.toInt)
    numFeatures = Param(Params._dummy(), "numFeatures", "feature count", typeConverter=TypeConverters.toInt)
    asGrown = Param(Params._dummy(), "asGrown", "give a forest's trees as they were grown, not MLlib's model", typeConverter=TypeConverters.toBoolean)

    def __init__(self, family: str = "Logistic Regression", C: float = 1.0, maxDepth: int = 5,
                 numTrees: int = 100, seed: int = DEFAULT_SEED, numFeatures: int = 4,
                 asGrown: bool = False):
        super().__init__()
        self._setDefault(family="Logistic Regression", C=1.0, maxDepth=5, numTrees=100, seed=DEFAULT_SEED,
                         numFeatures=4, asGrown=False)
        self._set(family=family, C=C, maxDepth=maxDepth, numTrees=numTrees, seed=seed, numFeatures=numFeatures,
                  asGrown=asGrown)

    def _inner(self, total_weight: float):
        family = self.getOrDefault(self.family)
        seed = self.getOrDefault(self.seed)
        if family == "Logistic Regression":
            return LogisticRegression(
                family="multinomial", elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-9,
                regParam=1.0 / (self.getOrDefault(self.C) * total_weight), weightCol="weight")
        return DecisionTreeClassifier(maxDepth=self.getOrDefault(self.maxDepth), impurity="gini",
                                      maxBins=MAX_BINS, seed=seed, weightCol="weight")

    def _fit(self, dataset: DataFrame):
        counts = class_counts(dataset, "label")
        weights = balanced_weights(counts)
        if self.getOrDefault(self.family) == "Random Forest":
            subset = max(1, math.floor(math.sqrt(self.getOrDefault(self.numFeatures))))
            depth, seed = self.getOrDefault(self.maxDepth), self.getOrDefault(self.seed)
            by_class = [weights.get(c, 0.0) for c in range(max(counts) + 1)]
            forest = grow_forest(dataset, by_class, self.getOrDefault(self.numTrees), depth, subset, seed)
            return forest if self.getOrDefault(self.asGrown) else as_model(dataset.sparkSession, forest, depth, subset, seed)
        m = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(v))])
        weighted = dataset.withColumn("weight", F.element_at(m, F.col("label")).cast("double"))
        total = float(sum(weights[c] * n for c, n in counts.items() if c in weights))
        return self._inner(total).fit(weighted)


def candidate_grid(est: BalancedClassifier, family: str) -> list[dict]:
    """Parameter maps of one family, in the order candidates are compared."""
    b = ParamGridBuilder()
    if family == "Logistic Regression":
        b = b.addGrid(est.C, [0.1, 1.0, 10.0])
    elif family == "Decision Tree":
        b = b.addGrid(est.maxDepth, [3, 5, 10])
    else:
        maps = []
        for depth in (5, 10):
            for trees in (100, 200):
                maps.append({est.maxDepth: depth, est.numTrees: trees})
        return [{est.family: family, **m} for m in maps]
    return [{est.family: family, **m} for m in b.build()]


def describe_params(params: dict) -> dict:
    """Reported parameters of one candidate's param map."""
    named = {p.name: v for p, v in params.items()}
    family = named["family"]
    if family == "Logistic Regression":
        return {"c": float(named["C"])}
    if family == "Decision Tree":
        return {"max_depth": int(named["maxDepth"])}
    return {"n_estimators": int(named["numTrees"]), "max_depth": int(named["maxDepth"])}


def featurize(df: DataFrame, genres: list[str]) -> DataFrame:
    """Apply the featurizer stages (adds ``features``)."""
    for stage in featurizer(genres):
        df = stage.transform(df)
    return df


def tree_scores(train: DataFrame, num_features: int, family: str, candidates: list[dict], folds: int, parallelism: int,
                fold_col: str) -> list[float]:
    """Mean macro F1 over the folds of every candidate of a tree family.

    For each fold only the deepest and largest setting is grown; the others are parts of it.
    """
    sizes = [(c.get("n_estimators", 1), c["max_depth"]) for c in candidates]
    largest = BalancedClassifier(family=family, numFeatures=num_features, numTrees=max(n for n, _ in sizes), maxDepth=max(d for _, d in sizes),
                                 asGrown=True)
    read = forest_candidates if family == "Random Forest" else with_candidates

    def fold_scores(fold: int) -> dict[int, float]:
        model = largest.fit(train.where(F.col(fold_col) != fold))
        predicted = read(train.where(F.col(fold_col) == fold), model, sizes)
        return {r["candidate"]: r["f1"] for r in group_metrics(predicted, ["candidate"]).collect()}

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        each = list(pool.map(fold_scores, range(folds)))
    return [sum(found.get(i, 0.0) for found in each) / folds for i in range(len(sizes))]


def separate_scores(train: DataFrame, est: BalancedClassifier, maps: list[dict], folds: int, parallelism: int, fold_col: str) -> list[float]:
    """Mean macro F1 over the folds of every candidate, each fitted by itself.

    A regression takes many short passes that leave most cores idle, so ``parallelism`` folds are fitted at once.
    """
    def score(fold: int, params: dict) -> float:
        model = est.fit(train.where(F.col(fold_col) != fold), params)
        return macro_f1(model.transform(train.where(F.col(fold_col) == fold)))

    with ThreadPoolExecutor(max_workers=parallelism * len(maps)) as pool:
        found = list(pool.map(score, *zip(*product(range(folds), maps))))
    return np.mean(np.reshape(found, (folds, len(maps))), axis=0).tolist()


def grid_search(train: DataFrame, num_features: int, family: str, folds: int = 5, parallelism: int = 4,
                fold_col: str = "fold"):
    """Cross-validate one family's candidates; returns (fitted CrossValidatorModel, param maps)."""
    est = BalancedClassifier(numFeatures=num_features)
    maps = candidate_grid(est, family)
    if family == "Logistic Regression":
        scores = separate_scores(train, est, maps, folds, parallelism, fold_col)
    else:
        scores = tree_scores(train, num_features, family, [describe_params(m) for m in maps], folds, parallelism, fold_col)
    best = max(range(len(maps)), key=lambda i: (scores[i], -i))
    return CrossValidatorModel(est.fit(train, maps[best]), avgMetrics=scores), maps


def probability_columns(df: DataFrame, prob_col: str = "probability", digits: int | None = None) -> list:
    arr = vector_to_array(F.col(prob_col))

    def p(i):
        v = F.coalesce(F.try_element_at(arr, F.lit(i + 1)), F.lit(0.0))
        return F.round(v, digits) if digits is not None else v

    return [p(0).alias("p_average"), p(1).alias("p_flop"), p(2).alias("p_hit")]


def full_pipeline(genres: list[str], fitted_classifier) -> PipelineModel:
    """The saved artifact: featurizer stages followed by the fitted classifier."""
    return PipelineModel(stages=[*featurizer(genres), fitted_classifier])


def save_model(spark: SparkSession, model: PipelineModel, path: str, metadata: dict) -> None:
    """Persist the pipeline and its metadata (features, classes, statistics)."""
    model.write().overwrite().save(f"{path}/pipeline")
    (spark.createDataFrame([(json.dumps(metadata),)], "metadata string").coalesce(1)
     .write.mode("overwrite").text(f"{path}/metadata"))


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Load a saved pipeline and its metadata; raises if absent."""
    model = PipelineModel.load(f"{path}/pipeline")
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    return model, meta
