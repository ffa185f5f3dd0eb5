"""The catalog path over files: raw CSV export, training CSV, model.

``import_catalog`` reads an export without losing text.  ``write_training_file`` prepares it and
writes a headed CSV with one column per genre, named exactly as in the catalog, so names may differ
only in case or white space.  ``train_from_file`` learns the features from that header and trains,
compares and saves the model; the catalog is not needed any more.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.models import NUMERIC_FEATURES
from tabflow.plans.catalog import SCALED, prepare
from tabflow.plans.training import TrainingSet, select_and_save, with_split_and_folds
from tabflow.sources.files import exact_column_names, read_export, read_numbers, write_csv
from tabflow.sources.schemas import FILM_CATALOG
from tabflow.sources.tables import MissingColumnsError

GENRE_PREFIX = "genre_"


def import_catalog(spark: SparkSession, csv_path: str) -> DataFrame:
    """A raw catalog export with the catalog's types; every text stays exact, missing spellings are null."""
    return read_export(spark, csv_path, FILM_CATALOG)


def file_summary(spark: SparkSession, path: str) -> DataFrame:
    """One row per column of a training file: position, column_name, rows, min, max, and ones of genre columns."""
    names, rows = read_numbers(spark, path)
    columns = [F.col(c) for c in rows.columns]
    stats = rows.agg(F.count("*").alias("rows"), F.array(*map(F.min, columns)).alias("least"), F.array(*map(F.max, columns)).alias("most"),
                     F.array(*[F.count_if(c == 1) for c in columns]).alias("ones"))
    named = F.from_json(F.lit(json.dumps(names)), "array<string>")
    each = stats.select("rows", F.posexplode(F.arrays_zip(named.alias("name"), "least", "most", "ones")).alias("place", "c"))
    return each.select((F.col("place") + 1).alias("position"), F.col("c.name").alias("column_name"), "rows",
                       F.col("c.least").alias("min"), F.col("c.most").alias("max"),
                       F.when(F.col("c.name").startswith(GENRE_PREFIX), F.col("c.ones")).alias("ones"))


def write_training_file(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Prepare a raw export and write the training CSV, replacing an earlier one; returns its summary.

    Columns: film_id, the standardized numbers, one 0/1 column per remaining genre in code point
    order, label.  Absent required columns are all named in the error.
    """
    prepared = prepare(import_catalog(spark, csv_path))
    with exact_column_names(spark):
        flags = [(F.col("genre") == F.lit(g)).cast("int").alias(GENRE_PREFIX + g) for g in prepared.genres]
        write_csv(prepared.full.select("film_id", *SCALED, *flags, "label"), output_path)
    return file_summary(spark, output_path)


def training_rows(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """A training file's rows in the classifier's input layout, and its genres in column order."""
    names, rows = read_numbers(spark, path)
    at = {name: F.col(c) for name, c in zip(names, rows.columns)}
    missing = [c for c in ("film_id", *NUMERIC_FEATURES, "label") if c not in at]
    if missing:
        raise MissingColumnsError(path, missing)
    genres = [n.removeprefix(GENRE_PREFIX) for n in names if n.startswith(GENRE_PREFIX)]
    flags = F.array(*[at[GENRE_PREFIX + g] for g in genres]) if genres else F.array().cast("array<double>")
    genre = F.get(F.from_json(F.lit(json.dumps(genres)), "array<string>"), F.array_position(flags, 1.0).cast("int") - 1)
    return rows.select(at["film_id"].cast("long").alias("film_id"), at["label"].cast("int").alias("label"),
                       *[at[c].alias(c) for c in NUMERIC_FEATURES], genre.alias("genre")), genres


def train_from_file(spark: SparkSession, path: str, store: str) -> dict:
    """Tune, compare and save the model from a training file.

    Returns the reports of ``select_and_save``: comparison, grid, confusion and report as
    DataFrames, and the store the winner was saved to with its feature order.
    """
    rows, genres = training_rows(spark, path)
    keys = ["film_id", *NUMERIC_FEATURES, "genre", "label"]
    return select_and_save(spark, TrainingSet(with_split_and_folds(spark, rows, keys), genres), store)
