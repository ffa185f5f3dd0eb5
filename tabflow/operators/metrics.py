"""Classification metrics from (label, prediction) pairs, per group.

Everything derives from one aggregate: confusion counts per group, label
and prediction.  That table has at most groups x classes^2 rows, so the
per-class and summary metrics that follow work on a small input whatever
the size of the scored table.

Conventions: the classes of a group are the codes appearing in it as label
or as prediction; any 0/0 is 0; macro averages are unweighted means over
those classes, weighted averages use the class support.
"""

from __future__ import annotations

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.numeric import safe_ratio


def confusion_counts(df: DataFrame, groups: list[str], label: str = "label",
                     prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """groups..., label, prediction, n (row count or weight sum)."""
    n = F.sum(weight).cast("double") if weight else F.count("*")
    return df.groupBy(*groups, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(n.alias("n"))


def per_class(conf: DataFrame, groups: list[str]) -> DataFrame:
    """groups..., cls, support, predicted, tp, precision, recall, f1."""
    both = F.array(
        F.struct(F.col("label").alias("cls"), F.col("n").alias("support"), F.lit(0).cast(conf.schema["n"].dataType)
                 .alias("predicted"), F.when(F.col("label") == F.col("prediction"), F.col("n"))
                 .otherwise(F.lit(0)).cast(conf.schema["n"].dataType).alias("tp")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast(conf.schema["n"].dataType).alias("support"),
                 F.col("n").alias("predicted"), F.lit(0).cast(conf.schema["n"].dataType).alias("tp")))
    stats = (conf.select(*groups, F.inline(both))
             .groupBy(*groups, "cls")
             .agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp")))
    p = safe_ratio(F.col("tp"), F.col("predicted"))
    r = safe_ratio(F.col("tp"), F.col("support"))
    stats = stats.withColumn("precision", p).withColumn("recall", r)
    f1 = safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return stats.withColumn("f1", f1)


def mean_of_classes(score: str) -> Column:
    """The mean of a score over the classes, added up from the least, so that equal results are equal to the last digit."""
    return F.try_divide(F.aggregate(F.array_sort(F.collect_list(score)), F.lit(0.0), lambda a, b: a + b), F.count(score))


def summary(classes: DataFrame, groups: list[str]) -> DataFrame:
    """groups..., rows, accuracy, precision, recall, f1 (macro), and support-weighted means."""
    total = F.sum("support")
    return classes.groupBy(*groups).agg(
        total.alias("rows"),
        safe_ratio(F.sum("tp"), total).alias("accuracy"),
        *[mean_of_classes(score).alias(score) for score in ("precision", "recall", "f1")],
        safe_ratio(F.sum(F.col("precision") * F.col("support")), total).alias("w_precision"),
        safe_ratio(F.sum(F.col("recall") * F.col("support")), total).alias("w_recall"),
        safe_ratio(F.sum(F.col("f1") * F.col("support")), total).alias("w_f1"))


def group_metrics(df: DataFrame, groups: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    return summary(per_class(confusion_counts(df, groups, label, prediction), groups), groups)


def dense_confusion(df: DataFrame, groups: list[str], codes: list[int], label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """groups..., actual, pred_<code>... with one row per group and code, zeros included."""
    exprs = [F.count_if((F.col(label) == a) & (F.col(prediction) == p)).alias(f"c{a}_{p}")
             for a in codes for p in codes]
    rows = F.array(*[F.struct(F.lit(a).alias("actual"),
                              *[F.col(f"c{a}_{p}").cast("long").alias(f"pred_{p}") for p in codes])
                     for a in codes])
    return df.groupBy(*groups).agg(*exprs).select(*groups, F.inline(rows))


def classification_report(df: DataFrame, groups: list[str], entry_name, label: str = "label",
                          prediction: str = "prediction", digits: int = 4) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro avg and
    weighted avg rows, per group.  ``entry_name`` maps a class column to its name."""
    classes = per_class(confusion_counts(df, groups, label, prediction), groups)
    totals = summary(classes, groups)

    def r(c):
        return F.round(c, digits)

    per = classes.select(
        *groups, entry_name(F.col("cls")).alias("entry"), r(F.col("precision")).alias("precision"),
        r(F.col("recall")).alias("recall"), r(F.col("f1")).alias("f1"), F.col("support").cast("long").alias("support"))
    none = F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("accuracy").alias("entry"), none.alias("precision"), none.alias("recall"),
                 r(F.col("accuracy")).alias("f1"), F.col("rows").cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("entry"), r(F.col("precision")).alias("precision"),
                 r(F.col("recall")).alias("recall"), r(F.col("f1")).alias("f1"),
                 F.col("rows").cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("entry"), r(F.col("w_precision")).alias("precision"),
                 r(F.col("w_recall")).alias("recall"), r(F.col("w_f1")).alias("f1"),
                 F.col("rows").cast("long").alias("support")))
    return per.unionByName(totals.select(*groups, F.inline(rows)))


def pick_best(metrics: DataFrame, partition: list[str], score: str, order: Column) -> DataFrame:
    """The highest ``score`` row per partition, ties broken by ``order`` ascending."""
    w = Window.partitionBy(*partition).orderBy(F.desc(score), order)
    return metrics.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def macro_f1(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Unrounded macro F1 of one scored DataFrame."""
    row = group_metrics(df, [], label, prediction).first()
    return float(row["f1"]) if row is not None else 0.0


class MacroF1Evaluator(Evaluator):
    """Macro F1 (mean of per-class F1 over classes seen in truth or prediction).

    MLlib's multiclass evaluator's ``f1`` is support-weighted; model selection
    here needs the unweighted mean.
    """

    labelCol = Param(Params._dummy(), "labelCol", "label column", typeConverter=TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column",
                          typeConverter=TypeConverters.toString)

    def __init__(self, labelCol: str = "label", predictionCol: str = "prediction"):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction")
        self._set(labelCol=labelCol, predictionCol=predictionCol)

    def _evaluate(self, dataset: DataFrame) -> float:
        return macro_f1(dataset, self.getOrDefault(self.labelCol), self.getOrDefault(self.predictionCol))

    def isLargerBetter(self) -> bool:
        return True
