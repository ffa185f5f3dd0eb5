"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir); its result is written as Parquet and read
again as the next one's ``docs``.  All stages but the last return the columns of
``documents``: doc_id, text, lang, source, n_chars.  Missing columns are taken as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import ngram_join, packing, quality_classifier, quality_rules, suffix_dedup
from tabflow.llm.corpus import documents, stored, tokenizer_file

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The documents with another text, and its length."""
    return docs.select("doc_id", text.alias("text"), "lang", "source").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove navigation, boilerplate and broken lines; drop documents the rules reject."""
    return _with_text(quality_rules.apply_rules(docs).where("kept"), F.col("clean_text"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a scorer, trained on this corpus without labels, finds bad."""
    score = quality_classifier.quality_score(F.col("text"), quality_classifier.fit(docs))
    return docs.select(*COLUMNS, score.alias("__score")).where(F.col("__score") >= quality_classifier.MIN_SCORE).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    Repeated rows of that id count once; documents without an id have no group and stay.
    """
    classes = ngram_join.near_duplicates(docs).where(F.col("doc_id") == F.col("class_id")).select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(classes, "doc_id", "left_semi")
    return named.select(*COLUMNS).dropDuplicates(["doc_id"]).union(docs.where(F.col("doc_id").isNull()).select(*COLUMNS))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that an earlier document has too; drop documents with nothing left.

    The document with the least id keeps them, so the corpus loses no passage altogether.  Where a cut divides a character, the rest of that character goes too.
    """
    cut = suffix_dedup.remove_repeated_strings(docs.select(*COLUMNS), keep_first=True)
    text = F.try_validate_utf8(F.col("kept_bytes").cast("string"))
    whole = F.coalesce(text, F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("�"), F.lit("")))
    return _with_text(cut, whole).where(F.length(F.trim("text")) > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 4096 tokens, similar documents next to each other."""
    return packing.pack(docs.select("doc_id", "text", "lang", "source"), tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", clean_lines),
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
