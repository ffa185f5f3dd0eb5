"""CSV scan and sink, and Parquet hand-off between job stages.

Cells keep their text exactly: outer white space, line breaks and backslashes stay, quotes are
escaped by doubling, and an empty text (quoted) differs from a missing value (nothing).  Since a
cell may span lines, a file is read by one task; write large tables as many files.  A file
without columns is an error, like a missing file.

Raw exports spell missing values in many ways.  ``read_export`` reads all cells as text, then
takes those spellings as null, then converts to the declared types.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType, StructField, StructType

_CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1", "maxColumns": "1000000"}
# What an unquoted empty cell is read as before it becomes null; no stored text equals it.
_NOTHING = "\x00nothing"
# Cell texts that stand for a missing value in raw exports, exactly as spelled.
MISSING_SPELLINGS = ["", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
                     "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             infer_types: bool = True) -> DataFrame:
    """Read a headed CSV file or folder, with a declared schema, inferred types or as text."""
    reader = spark.read.options(**_CSV_OPTIONS).options(multiLine="true", nullValue=_NOTHING)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer_types).lower())
    try:
        df = reader.csv(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"cannot read CSV at {path}: {exc.getMessage()}") from exc
    if not df.columns:
        raise ValueError(f"CSV input at {path} has no columns")
    return df


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A raw headed CSV export with the types that ``schema`` declares for its columns.

    Columns that the schema does not name stay text, and absent ones stay absent.  A cell that is
    no missing value and does not fit its column's type is an error, not a null.
    """
    cells = read_csv(spark, path, infer_types=False)
    kinds = {f.name: f.dataType for f in schema.fields}
    return cells.select(*[F.when(~F.col(f"`{c}`").isin(MISSING_SPELLINGS), F.col(f"`{c}`")).cast(kinds.get(c, "string")).alias(c)
                          for c in cells.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV, replacing earlier output at ``path``.

    Map and array columns are written as JSON text.
    """
    nested = {c.name: F.to_json(c.name) for c in df.schema.fields if isinstance(c.dataType, (ArrayType, MapType, StructType))}
    (df.withColumns(nested) if nested else df).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


@contextmanager
def exact_column_names(spark: SparkSession):
    """Columns whose names differ only in case or white space are distinct within this block."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def read_numbers(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """The exact column names of a headed CSV table of numbers, and its rows as columns c0, c1, ..."""
    with exact_column_names(spark):
        names = read_csv(spark, path, infer_types=False).columns
    schema = StructType([StructField(f"c{i}", DoubleType()) for i in range(len(names))])
    return names, read_csv(spark, path, schema)


def features_then_label(df: DataFrame, label: str = "label", key: str | None = None) -> DataFrame:
    """Column order of written training tables: key, features, then the label."""
    rest = [c for c in df.columns if c not in (label, key)]
    head = [key] if key else []
    return df.select(*head, *rest, label)
