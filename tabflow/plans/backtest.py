"""How well forecasts would have done: films of each decade, and what a director's history adds."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.encode import vocabulary
from tabflow.operators.impute import fill_missing, fit_medians
from tabflow.operators.metrics import group_metrics
from tabflow.operators.models import NUMERIC_FEATURES, BalancedClassifier, featurize, full_pipeline
from tabflow.operators.outliers import drop_outliers, fit_fences
from tabflow.operators.sampling import class_counts, stratified_split
from tabflow.operators.scale import fit_moments, standardize
from tabflow.plans.box_office import with_track_record
from tabflow.plans.catalog import FENCED, IMPUTED, cleaned_stage, load_catalog, select_required
from tabflow.plans.small_path import load_sample, preprocess, scale
from tabflow.plans.training import PARALLELISM, SEED, TEST_FRACTION
from tabflow.session import checkpoint_root

FOREST = {"family": "Random Forest", "numTrees": 100, "maxDepth": 10, "seed": SEED}
HISTORY_FEATURES = ["prior_films", "prior_hit_share"]


def _prepared(rows: DataFrame, medians: dict, moments: dict) -> DataFrame:
    return standardize(fill_missing(rows.select("label", "genre", *NUMERIC_FEATURES), medians), moments)


def learn(train: DataFrame) -> tuple[PipelineModel, dict, dict]:
    """A random forest with its genres, and the medians and scaling it needs, all from ``train``."""
    medians = fit_medians(train, IMPUTED)
    moments = fit_moments(fill_missing(train, medians), NUMERIC_FEATURES)
    genres = vocabulary(train, "genre")
    ready = featurize(_prepared(train, medians, moments), genres).select("features", "label")
    forest = BalancedClassifier(numFeatures=len(NUMERIC_FEATURES) + len(genres), **FOREST).fit(ready)
    return full_pipeline(genres, forest), medians, moments


def backtest(films: DataFrame) -> list[tuple]:
    """(decade, train_rows, test_rows, accuracy, f1, baseline_accuracy) of each decade but the first.

    ``films`` are cleaned catalog rows.  A decade's films are forecast by a model that has seen only
    films of earlier decades, without their outliers.
    """
    checkpoint_root(films.sparkSession)
    numbers = {c: F.col(c).cast("double") for c in (*NUMERIC_FEATURES, *FENCED)}
    films = films.select("label", "genre", *[v.alias(c) for c, v in numbers.items()], (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"))
    films = films.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    decades = sorted(r.decade for r in films.select("decade").distinct().collect())

    def one(decade: int) -> tuple:
        earlier, test = films.where(F.col("decade") < decade), films.where(F.col("decade") == decade)
        train = drop_outliers(earlier, fit_fences(earlier, FENCED))
        counts = class_counts(train)
        usual = min(counts, key=lambda c: (-counts[c], c))
        if len(counts) > 1:
            model, medians, moments = learn(train)
            scored = model.transform(_prepared(test, medians, moments)).select("label", F.col("prediction").cast("int").alias("prediction"))
        else:  # whoever has seen one class only forecasts that one
            scored = test.select("label", F.lit(usual).alias("prediction"))
        m = group_metrics(scored, []).first()
        right = test.where(F.col("label") == usual).count()
        return decade, sum(counts.values()), m["rows"], m["accuracy"], m["f1"], right / m["rows"]

    with ThreadPoolExecutor(PARALLELISM) as pool:
        found = list(pool.map(one, decades[1:]))
    films.unpersist()
    return found


def history_gain(films: DataFrame) -> list[tuple]:
    """(model, train_rows, test_rows, accuracy, f1, f1_gain) without and with the director's history.

    ``films`` is the small film table.  Both models learn from the same films and forecast the same.
    """
    checkpoint_root(films.sparkSession)
    pre = preprocess(films)
    # Repeated ids take the longest history.
    history = (with_track_record(films).groupBy("sample_id")
               .agg(F.max(F.struct("prior_films", F.coalesce("prior_hit_share", F.lit(0.0)).alias("prior_hit_share"))).alias("h"))
               .select("sample_id", "h.*"))
    # MLlib names an indicator after its genre and takes no empty name, which this table has.
    genre = F.concat(F.lit("="), F.get(F.map_keys(F.map_filter("genre_onehot", lambda _, v: v == 1)), F.lit(0)))
    known = scale(pre.frame).frame.where(F.col("label") != pre.label_map.get("Unknown", -1))
    rows = known.select("sample_id", "label", *NUMERIC_FEATURES, genre.alias("genre")).join(history, "sample_id")
    rows = stratified_split(rows, "label", TEST_FRACTION, SEED, keys=["sample_id"]).checkpoint(eager=True)
    ready = featurize(rows, [f"={g}" for g in pre.genres])
    with_history = VectorAssembler(inputCols=["features", *HISTORY_FEATURES], outputCol="more").transform(ready)
    found = []
    for name, features, extra in (("without_director", "features", 0), ("with_director", "more", len(HISTORY_FEATURES))):
        data = with_history.select("split", "label", F.col(features).alias("features"))
        train = data.where("split = 'train'")
        forest = BalancedClassifier(numFeatures=len(NUMERIC_FEATURES) + len(pre.genres) + extra, **FOREST).fit(train)
        m = group_metrics(forest.transform(data.where("split = 'test'")).select("label", F.col("prediction").cast("int").alias("prediction")), []).first()
        found.append((name, train.count(), m["rows"], m["accuracy"], m["f1"], m["f1"] - (found[0][4] if found else m["f1"])))
    return found


def backtest_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decade's films, forecast from the films before it."""
    films = cleaned_stage(select_required(load_catalog(spark, data_dir)))
    return spark.createDataFrame(backtest(films), "decade int, train_rows long, test_rows long, accuracy double, f1 double, baseline_accuracy double")


def director_history_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a director's earlier films and Hits improve the forecast."""
    return spark.createDataFrame(history_gain(load_sample(spark, data_dir)),
                                 "model string, train_rows long, test_rows long, accuracy double, f1 double, f1_gain double")
