"""Keeping a stored film catalog up to date with newer exports.

The table is a folder of versions.  A merge writes the next version and leaves the earlier ones, so
readers always find a complete table and a job that stops halfway changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.sources.schemas import FILM_CATALOG

COLUMNS = FILM_CATALOG.fieldNames()
_VERSION = "version-"


def version_numbers(spark: SparkSession, path: str) -> list[int]:
    """The complete versions of a stored table, oldest first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{_VERSION}*/_SUCCESS")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder)
    return sorted(int(f.getPath().getParent().getName().removeprefix(_VERSION)) for f in found or [])


def read_version(spark: SparkSession, path: str, number: int) -> DataFrame:
    return spark.read.parquet(f"{path}/{_VERSION}{number}")


def write_next(films: DataFrame, path: str) -> DataFrame:
    """Write ``films`` as the table's next version and read it back."""
    spark = films.sparkSession
    number = max(version_numbers(spark, path), default=0) + 1
    films.write.mode("overwrite").parquet(f"{path}/{_VERSION}{number}")
    return read_version(spark, path, number)


def one_per_film(films: DataFrame) -> DataFrame:
    """(film_id, film, alike): one row per film and whether all its rows are alike.

    Nulls are alike, and so are NaNs.  Repeated rows meet before the shuffle.
    """
    film = F.struct(*COLUMNS)
    return (films.groupBy("film_id").agg(F.min(film).alias("film"), F.max(film).alias("most"))
            .select("film_id", "film", F.col("film").eqNullSafe(F.col("most")).alias("alike")))


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def merge_export(spark: SparkSession, path: str, export: DataFrame, quarantine_path: str) -> DataFrame:
    """Merge an export into the stored table at ``path``; returns the new version.

    Its column ``change`` tells of each film whether it is new, changed, unchanged or kept (not in
    the export).  Films with differing rows in the export change nothing; all their export rows
    are written to a new table at ``quarantine_path``.
    """
    films = one_per_film(export)
    apart = films.where("not alike").select(F.col("film_id").alias("apart"))
    export.join(apart, _same("film_id", "apart"), "left_semi").select(*COLUMNS).write.parquet(quarantine_path)

    known = version_numbers(spark, path)
    before = read_version(spark, path, known[-1]) if known else spark.createDataFrame([], FILM_CATALOG)
    before = before.select(F.col("film_id").alias("stored_id"), F.struct(*COLUMNS).alias("stored"))
    after = films.where("alike").select("film_id", "film")
    merged = before.join(after, _same("stored_id", "film_id"), "full")
    change = (F.when(F.col("stored").isNull(), "new").when(F.col("film").isNull(), "kept")
              .when(_same("stored", "film"), "unchanged").otherwise("changed"))
    return write_next(merged.select(F.coalesce("film", "stored").alias("film"), change.alias("change")).select("film.*", "change"), path)
