"""Reading the workload's Parquet tables.

``read_table`` checks the stored schema against the declared one before
reading, so a missing file, an empty schema or an absent column fails with
a message naming the problem instead of a null-filled column.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabflow.sources.schemas import TABLES


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns a job requires."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = list(missing)
        super().__init__(f"{table}: missing required columns: {', '.join(self.missing)}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """The schema stored in a Parquet file or folder (footer read only)."""
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException as exc:
        raise FileNotFoundError(f"cannot read table at {path}: {exc.getMessage()}") from exc
    if not schema.fields:
        raise ValueError(f"table at {path} has no columns")
    return schema


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Every declared column must be stored; extra stored columns are ignored.
    """
    schema = schema or TABLES[name]
    path = table_path(data_dir, name)
    stored = {f.name for f in stored_schema(spark, path).fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise MissingColumnsError(name, missing)
    return spark.read.schema(schema).parquet(path)
