"""Reading the document table and other helpers that several text operators share."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.session import fresh_path

_RARE_SPACE = re.compile(r"[^\S \n]|\0")
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh table in the shared work folder and read back.

    This cuts the lineage in a way that survives lost executors and keeps a costly
    result from being computed again by each of its readers.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` with the columns ``names`` last and computed once for each row.

    They come out of a one-row generator, below which Spark pushes no filter; otherwise a
    filter on a column built in many steps would repeat every step in its condition.
    """
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(F.struct(*names))))


def character_count(text: Column, characters: str) -> Column:
    """How many characters of a text are among ``characters``."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return F.length(text) - F.length(rest)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; the folder defaults to the one TOKENIZER_DIR names.

    The files are a few megabytes, so their bytes travel to the tasks and executors
    need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def safe_pieces(text: str) -> list[str]:
    """Cut a text before every single space that stands between two other characters.

    No token of a byte-level BPE with the usual split pattern crosses such a place, so
    pieces can be tokenized apart and repeated pieces only once.
    """
    if _RARE_SPACE.search(text) or any(pair in text for pair in ("  ", " \n", "\n ")):
        return _SAFE_CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")
