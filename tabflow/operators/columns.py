"""Column selection helpers: by type, dropping, and the training-table layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

# Text columns the small path drops before encoding.
DEFAULT_DROPPED = ("title", "director")


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Names of the numeric (``kind="numeric"``) or text (``kind="string"``) columns."""
    wanted = {"numeric": NumericType, "string": StringType}[kind]
    return [f.name for f in df.schema.fields if isinstance(f.dataType, wanted)]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep only the numeric or only the text columns, in table order."""
    return df.select(*columns_of_kind(df, kind))


def drop_columns(df: DataFrame, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Drop the listed columns; absent names are ignored."""
    return df.drop(*(columns if columns is not None else DEFAULT_DROPPED))


def without_leakage(df: DataFrame, leakage: tuple[str, ...] = ("budget", "revenue", "roi")) -> DataFrame:
    """Drop the columns the label is derived from, so they can never become features."""
    return df.drop(*leakage)
