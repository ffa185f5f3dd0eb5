"""Using the saved model on the catalog: forecasts of unlabelled films, and what the model relies on."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.dates import release_year
from tabflow.functions.genres import UNKNOWN_GENRE, first_genre
from tabflow.functions.labels import decode_class
from tabflow.functions.requests import bind
from tabflow.operators.impute import fill_missing
from tabflow.operators.metrics import group_metrics
from tabflow.operators.models import NUMERIC_FEATURES, probability_columns
from tabflow.operators.sampling import class_rank
from tabflow.operators.scale import standardize
from tabflow.plans.catalog import RENAMED, load_catalog, prepare_catalog_frame
from tabflow.plans.training import ROW_KEYS, SEED, saved_model, split_rows
from tabflow.session import checkpoint_root

IMPORTANCE_FEATURES = [*NUMERIC_FEATURES, "genre"]


def forecast_films(films: DataFrame, model: PipelineModel, statistics: dict) -> DataFrame:
    """Class and probabilities of the films whose budget or revenue is unknown.

    ``statistics`` are the medians and the scaling saved with the model; nothing is fitted here.
    Films without a main genre or a release year are left out.
    """
    unlabelled = ~F.coalesce((F.col("budget") > 0) & (F.col("revenue") > 0), F.lit(False))
    rows = films.where(unlabelled).withColumnsRenamed(RENAMED).select("film_id", "title", "runtime", "rating", "votes", "genres", "release_date")
    rows = bind(rows, genre=first_genre("genres"), year=release_year("release_date")).drop("genres", "release_date")
    rows = rows.where((F.col("genre") != UNKNOWN_GENRE) & F.col("year").isNotNull())
    scaling = {c: statistics["scaling"][c] for c in NUMERIC_FEATURES}
    scored = model.transform(standardize(fill_missing(rows, statistics["medians"]), scaling))
    return scored.select("film_id", "title", "genre", decode_class(F.col("prediction").cast("int")).alias("prediction"),
                         *probability_columns(scored, digits=4))


def with_exchanged(rows: DataFrame, features: list[str], keys: list[str], seed: int = SEED) -> DataFrame:
    """Add for each feature a column ``other_<feature>`` with the feature's values dealt anew among the rows.

    Every row has a place in one random order and, for each feature, in another; it gets the
    value of the row with the same place there.  Orders come from seeded hashes of ``keys``.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.withColumn("_all", F.lit(0))
    placed = class_rank(rows, "_all", seed, "place", keys=keys, rank_col="_place").checkpoint(eager=True)
    out = placed
    for f in features:
        dealt = class_rank(placed.drop("_place"), "_all", seed, f"deal {f}", keys=keys, rank_col="_place")
        out = out.join(dealt.select("_place", F.col(f).alias(f"other_{f}")), "_place")
    return out.drop("_place", "_all")


def importance(rows: DataFrame, model: PipelineModel, keys: list[str], features: list[str] = IMPORTANCE_FEATURES) -> list[tuple]:
    """(rank, feature, f1, shuffled_f1, f1_drop), the feature that the model relies on most first."""
    mixed = with_exchanged(rows, features, keys)
    variant = lambda name: F.struct(F.lit(name).alias("variant"), *[F.col(f"other_{f}" if f == name else f).alias(f) for f in features])
    each = mixed.select("label", F.inline(F.array(variant(""), *map(variant, features))))
    scored = model.transform(each).select("variant", "label", F.col("prediction").cast("int").alias("prediction"))
    f1 = {r["variant"]: r["f1"] for r in group_metrics(scored, ["variant"]).collect()}
    whole = f1.get("", 0.0)
    drops = sorted(features, key=lambda f: (f1.get(f, 0.0) - whole, features.index(f)))
    return [(i, f, whole, f1.get(f, 0.0), whole - f1.get(f, 0.0)) for i, f in enumerate(drops, start=1)]


def forecast_unlabelled_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit, Average or Flop for the films whose success cannot be computed."""
    model, statistics = saved_model(spark, data_dir)
    return forecast_films(load_catalog(spark, data_dir), model, statistics)


def run_forecast(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Batch job: write the forecasts to an output table."""
    forecast_unlabelled_films(spark, data_dir).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The macro F1 that the saved model loses on the test films when one input is exchanged among them."""
    model, _ = saved_model(spark, data_dir)
    test = split_rows(prepare_catalog_frame(spark, data_dir)).where(F.col("split") == "test").drop("split")
    return spark.createDataFrame(importance(test, model, ROW_KEYS), "rank int, feature string, f1 double, shuffled_f1 double, f1_drop double")
