"""Evaluation reports over the prediction log.

The log holds, per training run, every model's prediction for each test
film.  A group is one (run_id, model_name); every logged row counts,
repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.genres import UNKNOWN_GENRE, first_genre
from tabflow.functions.labels import CLASS_NAMES, class_entry_name, decode_class
from tabflow.operators import metrics
from tabflow.plans.catalog import CATALOG_STAGES_SQL, load_catalog
from tabflow.sources.schemas import MODEL_PREDICTIONS
from tabflow.sources.tables import read_table

GROUP = ["run_id", "model_name"]
# Model families in tie-breaking order; other names follow by code point.
MODEL_ORDER = ["Logistic Regression", "Decision Tree", "Random Forest"]


def load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions", MODEL_PREDICTIONS)


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.group_metrics(load_predictions(spark, data_dir), GROUP)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of correct predictions per model and run."""
    df = load_predictions(spark, data_dir)
    return df.groupBy(*GROUP).agg(
        F.count("*").alias("rows"),
        F.round(F.avg((F.col("label") == F.col("prediction")).cast("double")), 4).alias("accuracy"))


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean per-class precision, recall and F1 per model and run."""
    m = _metrics(spark, data_dir)
    return m.select(*GROUP, *[F.round(c, 4).alias(c) for c in ("precision", "recall", "f1")])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro precision, recall and F1 side by side per model and run."""
    m = _metrics(spark, data_dir)
    return m.select(*GROUP, *[F.round(c, 4).alias(c) for c in ("accuracy", "precision", "recall", "f1")])


def model_rank(name: str = "model_name"):
    """Sort key of model names: the fixed family order, then by code point."""
    c = F.col(name)
    order = F.when(c == MODEL_ORDER[0], F.lit(0))
    for i, m in enumerate(MODEL_ORDER[1:], start=1):
        order = order.when(c == m, F.lit(i))
    return F.struct(order.otherwise(F.lit(len(MODEL_ORDER))).alias("o"), c.alias("n"))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's winning model by rounded test macro F1, ties by family order."""
    m = _metrics(spark, data_dir).withColumn("f1", F.round("f1", 4))
    return metrics.pick_best(m, ["run_id"], "f1", model_rank()).select("run_id", "model_name", "f1")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 3 x 3 confusion counts per model and run, actual by predicted."""
    return metrics.dense_confusion(load_predictions(spark, data_dir), GROUP, [0, 1, 2])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and weighted rows."""
    return metrics.classification_report(load_predictions(spark, data_dir), GROUP, class_entry_name)


def model_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the macro F1 of each evaluation run in run order, with the change
    from the model's previous run.

    Runs are numbered by their earliest logged score (run_order 1 is the
    first).  The windows run over the small per-run and per-(run, model)
    tables only.
    """
    df = load_predictions(spark, data_dir)
    m = metrics.group_metrics(df, GROUP).select(*GROUP, F.round("f1", 4).alias("f1"))
    runs = df.groupBy("run_id").agg(F.min("scored_at").alias("run_at"))
    runs = runs.select("run_id", F.row_number().over(Window.orderBy("run_at", "run_id")).alias("run_order"))
    w = Window.partitionBy("model_name").orderBy("run_order")
    trend = m.join(runs, "run_id")
    return trend.select("model_name", "run_id", F.col("run_order").cast("int").alias("run_order"), "f1",
                        F.round(F.col("f1") - F.lag("f1").over(w), 4).alias("change"))


def film_genres(films: DataFrame) -> DataFrame:
    """One genre per film_id: the least known main genre of its catalog rows, null if none is known."""
    genre = first_genre("genres")
    return films.groupBy("film_id").agg(F.min(F.nullif(genre, F.lit(UNKNOWN_GENRE))).alias("genre"))


def model_quality_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, accuracy and macro F1 per run, model and main genre of the films.

    The catalog is reduced to one genre per film first, so exports of one film never multiply
    its predictions.
    """
    genres = film_genres(load_catalog(spark, data_dir))
    rows = load_predictions(spark, data_dir).join(genres, "film_id", "left").withColumn("genre", F.coalesce("genre", F.lit(UNKNOWN_GENRE)))
    return metrics.group_metrics(rows, [*GROUP, "genre"]).select(*GROUP, "genre", "rows", "accuracy", "f1")


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, model, class and tenth of probability: how often the class came true.

    Bins begin at the doubles 0.1, 0.2, ...; a probability of 1 is in the last one.
    """
    entry = F.posexplode(F.slice("probability", 1, len(CLASS_NAMES))).alias("code", "p")
    pairs = load_predictions(spark, data_dir).select(*GROUP, "label", entry).where("p >= 0 and p <= 1")
    bins = sum((F.col("p") >= F.lit(k / 10)).cast("int") for k in range(1, 10))
    return (pairs.groupBy(*GROUP, decode_class("code").alias("class"), bins.alias("bin"))
            .agg(F.count("*").alias("rows"), F.avg("p").alias("mean_probability"),
                 F.avg((F.col("label") == F.col("code")).cast("double")).alias("observed_share")))


def probability_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole percentages per class in display order Hit, Average, Flop."""
    df = load_predictions(spark, data_dir)

    def pct(code: int):
        p = F.try_element_at("probability", F.lit(code + 1))
        return F.round(F.coalesce(p, F.lit(0.0)) * 100.0, 0).cast("int")

    codes = {n: i for i, n in enumerate(CLASS_NAMES)}
    return df.select("run_id", "model_name", "film_id", pct(codes["Hit"]).alias("pct_hit"),
                     pct(codes["Average"]).alias("pct_average"), pct(codes["Flop"]).alias("pct_flop"))


def label_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class names of the logged true and predicted codes."""
    df = load_predictions(spark, data_dir)
    return df.select("run_id", "model_name", "film_id", decode_class("label").alias("label_name"),
                     decode_class("prediction").alias("prediction_name"))


_PER_CLASS_SQL = """
WITH c AS (
  SELECT run_id, model_name, label AS cls, 1 AS support, 0 AS predicted, CASE WHEN label = prediction THEN 1 ELSE 0 END AS tp
  FROM model_predictions
  UNION ALL SELECT run_id, model_name, prediction, 0, 1, 0 FROM model_predictions
), k AS (
  SELECT run_id, model_name, cls, SUM(support) AS support, SUM(predicted) AS predicted, SUM(tp) AS tp
  FROM c GROUP BY ALL
), m AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS p,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS r FROM k
), f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m)
"""

ACCURACY_SQL = """
SELECT run_id, model_name, CAST(COUNT(*) AS BIGINT) AS rows,
       round(avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END), 4) AS accuracy
FROM model_predictions GROUP BY ALL
"""

COMPARE_MODELS_SQL = _PER_CLASS_SQL + """
SELECT run_id, model_name, round(SUM(tp) / SUM(support), 4) AS accuracy, round(avg(p), 4) AS precision,
       round(avg(r), 4) AS recall, round(avg(f1), 4) AS f1
FROM f GROUP BY ALL
"""

MACRO_METRICS_SQL = _PER_CLASS_SQL + """
SELECT run_id, model_name, round(avg(p), 4) AS precision, round(avg(r), 4) AS recall, round(avg(f1), 4) AS f1
FROM f GROUP BY ALL
"""

BEST_MODEL_SQL = _PER_CLASS_SQL + """
, g AS (SELECT run_id, model_name, round(avg(f1), 4) AS f1 FROM f GROUP BY ALL)
SELECT run_id, model_name, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC,
       CASE model_name WHEN 'Logistic Regression' THEN 0 WHEN 'Decision Tree' THEN 1
                       WHEN 'Random Forest' THEN 2 ELSE 3 END, model_name COLLATE "C") AS rn FROM g)
WHERE rn = 1
"""

CONFUSION_MATRIX_SQL = """
SELECT run_id, model_name, a.actual,
       CAST(COUNT(*) FILTER (WHERE label = a.actual AND prediction = 0) AS BIGINT) AS pred_0,
       CAST(COUNT(*) FILTER (WHERE label = a.actual AND prediction = 1) AS BIGINT) AS pred_1,
       CAST(COUNT(*) FILTER (WHERE label = a.actual AND prediction = 2) AS BIGINT) AS pred_2
FROM model_predictions, (SELECT unnest([0, 1, 2]) AS actual) a
GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = _PER_CLASS_SQL + """
SELECT run_id, model_name,
       CASE cls WHEN 0 THEN 'Average' WHEN 1 THEN 'Flop' WHEN 2 THEN 'Hit' ELSE CAST(cls AS VARCHAR) END AS entry,
       round(p, 4) AS precision, round(r, 4) AS recall, round(f1, 4) AS f1, CAST(support AS BIGINT) AS support
FROM f
UNION ALL
SELECT run_id, model_name, 'accuracy', NULL, NULL, round(SUM(tp) / SUM(support), 4), CAST(SUM(support) AS BIGINT)
FROM f GROUP BY ALL
UNION ALL
SELECT run_id, model_name, 'macro avg', round(avg(p), 4), round(avg(r), 4), round(avg(f1), 4), CAST(SUM(support) AS BIGINT)
FROM f GROUP BY ALL
UNION ALL
SELECT run_id, model_name, 'weighted avg', round(SUM(p * support) / SUM(support), 4),
       round(SUM(r * support) / SUM(support), 4), round(SUM(f1 * support) / SUM(support), 4), CAST(SUM(support) AS BIGINT)
FROM f GROUP BY ALL
"""

PROBABILITY_PERCENT_SQL = """
SELECT run_id, model_name, film_id,
       CAST(round(coalesce(probability[3], 0.0) * 100) AS INT) AS pct_hit,
       CAST(round(coalesce(probability[1], 0.0) * 100) AS INT) AS pct_average,
       CAST(round(coalesce(probability[2], 0.0) * 100) AS INT) AS pct_flop
FROM model_predictions
"""

LABEL_CODE_SQL = """
SELECT run_id, model_name, film_id,
       CASE label WHEN 0 THEN 'Average' WHEN 1 THEN 'Flop' WHEN 2 THEN 'Hit' ELSE 'Unknown' END,
       CASE prediction WHEN 0 THEN 'Average' WHEN 1 THEN 'Flop' WHEN 2 THEN 'Hit' ELSE 'Unknown' END
FROM model_predictions
"""

MODEL_QUALITY_TREND_SQL = _PER_CLASS_SQL + """
, g AS (SELECT run_id, model_name, round(avg(f1), 4) AS f1 FROM f GROUP BY ALL),
r AS (SELECT run_id, CAST(row_number() OVER (ORDER BY min(scored_at), run_id) AS INT) AS run_order
      FROM model_predictions GROUP BY run_id)
SELECT model_name, run_id, run_order, f1,
       round(f1 - lag(f1) OVER (PARTITION BY model_name ORDER BY run_order), 4) AS change
FROM g JOIN r USING (run_id)
"""

MODEL_QUALITY_BY_GENRE_SQL = CATALOG_STAGES_SQL + """
, g AS (SELECT film_id, min(genre) FILTER (WHERE genre <> 'Unknown') AS genre FROM sel GROUP BY film_id),
p AS (SELECT run_id, model_name, coalesce(genre, 'Unknown') AS genre, label, prediction FROM model_predictions LEFT JOIN g USING (film_id)),
c AS (
  SELECT run_id, model_name, genre, code, COUNT(*) FILTER (WHERE label = code) AS support,
         COUNT(*) FILTER (WHERE prediction = code) AS predicted, COUNT(*) FILTER (WHERE label = code AND prediction = code) AS tp
  FROM p, (VALUES (0), (1), (2)) t(code) GROUP BY ALL)
SELECT run_id, model_name, genre, SUM(support)::BIGINT, SUM(tp) / SUM(support),
       avg(2 * tp / (support + predicted)) FILTER (WHERE support + predicted > 0)
FROM c GROUP BY ALL
"""

PROBABILITY_CALIBRATION_SQL = """
WITH pairs AS (
  SELECT run_id, model_name, label, code, probability[code + 1] AS p FROM model_predictions, (VALUES (0), (1), (2)) t(code)
), binned AS (
  SELECT *, (SELECT max(k) FROM range(10) r(k) WHERE k / 10 <= p) AS bin FROM pairs WHERE NOT isnan(p) AND p BETWEEN 0 AND 1)
SELECT run_id, model_name, ['Average', 'Flop', 'Hit'][code + 1], bin::INTEGER, COUNT(*), avg(p), avg((label = code)::INTEGER)
FROM binned GROUP BY ALL
"""
