"""Line-first cleaning of documents with SQL functions only.

Every line is judged by itself: prose should end like a sentence, and navigation bars and
site boilerplate should go.  Failing lines are removed, and a document that loses too much
of its text, or that is nearly empty or repeats itself, is rejected.

A null text counts as empty and is rejected.  Equal rows get equal verdicts; other columns,
nulls among them, pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.corpus import character_count, documents, settled

SPACE = " \\t\\n\\x0B\\f\\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_KEPT_SHARE = 0.5

#: A line with this many separators and at most so many characters to each is navigation.
SEPARATORS = "|>»•·"
NAVIGATION_SEPARATORS = 3
NAVIGATION_CHARS = 30
#: One symbol to fewer characters than this is markup or noise.
CHARS_PER_SYMBOL = 10
#: Phrases of site furniture, lower case; they count in lines of at most FURNITURE_CHARS.
FURNITURE_CHARS = 200
BOILERPLATE = (r"(?:cookies? (?:policy|settings|preferences)|accept (?:all )?cookies|terms of (?:use|service)|privacy policy"
               r"|all rights reserved|enable javascript|javascript is disabled|sign up for our newsletter"
               r"|subscribe to our newsletter|click here to|skip to (?:main )?content|share on (?:facebook|twitter)|lorem ipsum)")
#: A sentence end, closing quotes and brackets allowed after it.
SENTENCE_END = r"[.!?…:;。！？]['\"”’»)\]]*$"
SHORT_LINE_WORDS = 4


def words(text: Column) -> Column:
    """The words of a text: its runs of characters other than ASCII white space."""
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")


def repeated_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def with_repeated_words(df: DataFrame, words_column: str, name: str, size: int = WINDOW_WORDS) -> DataFrame:
    """Add the words that lie in a window of ``size`` words found at least twice in the text.

    Window digests are sorted once as plain numbers.  Only texts in which two neighbours are
    equal - few in most corpora - go on to find the places of their repeated windows.
    """
    w, digests, again, places = (f"__{name}_{x}" for x in ("words", "digests", "again", "places"))

    def digest(i: Column) -> Column:
        return F.xxhash64(*[F.get(F.col(words_column), i + k) for k in range(size)])

    index = F.when(F.size(words_column) >= size, F.sequence(F.lit(0), F.size(words_column) - size))
    ordered = F.sort_array(digests)
    df = df.withColumn(digests, F.coalesce(F.transform(index, digest), F.array().cast("array<bigint>")))
    df = df.withColumn(w, ordered)
    df = df.withColumn(again, F.size(F.array_distinct(w)) < F.size(w))
    keyed = F.sort_array(F.transform(digests, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn(places, F.when(F.col(again), keyed))
    same = lambda i, j: F.coalesce(F.get(F.col(places), i)["h"] == F.get(F.col(places), j)["h"], F.lit(False))
    repeated = F.sort_array(F.transform(
        F.filter(F.transform(places, lambda x, i: F.struct(x["i"].alias("i"), (same(i, i - 1) | same(i, i + 1)).alias("hit"))),
                 lambda x: x["hit"]), lambda x: x["i"]))
    df = df.withColumn(places, repeated)
    covered = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
                          lambda a, i: F.struct((a["n"] + F.least(F.lit(size), i - a["last"])).alias("n"), i.alias("last")),
                          lambda a: a["n"])
    return df.withColumn(name, F.coalesce(covered, F.lit(0)).cast("long")).drop(w, digests, again, places)


def good_line(line: Column) -> Column:
    """Whether a line is worth keeping.

    Blank and very short lines (headings, list items) pass unless they are navigation,
    boilerplate or symbols; longer lines must also end like a sentence.
    """
    size, bars = F.length(line), character_count(line, SEPARATORS)
    navigation = (bars >= NAVIGATION_SEPARATORS) & (size <= NAVIGATION_CHARS * bars)
    noise = character_count(line, SYMBOLS) * CHARS_PER_SYMBOL > size
    furniture = (size <= FURNITURE_CHARS) & F.lower(line).rlike(BOILERPLATE)
    sentence = F.substring(F.rtrim(line), -5, 5).rlike(SENTENCE_END)
    short = ~line.rlike(rf"^\s*(?:\S+\s+){{{SHORT_LINE_WORDS}}}\S")
    return ~navigation & ~noise & ~furniture & (sentence | short)


def apply_rules(docs: DataFrame, text: str = "text", min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """Add the cleaned text, the measured counts and the verdict ``kept`` to each document.

    Adds clean_text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    and kept; columns of these names are replaced.
    """
    added = ("clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    df = docs.drop(*[c for c in added if c != text])
    body = F.coalesce(F.col(text), F.lit(""))
    df = (df.withColumn("__words", words(body))
          .withColumn("n_words", F.size("__words").cast("long"))
          .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
          .withColumn("n_symbols", character_count(body, SYMBOLS).cast("long"))
          .withColumn("n_dup_lines", repeated_line_count(body).cast("long")))
    df = with_repeated_words(df, "__words", "n_repeat_words").drop("__words")
    df = df.withColumn("clean_text", F.array_join(F.filter(F.split(body, "\n"), good_line), "\n"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost_little = F.length("clean_text") >= min_kept_share * F.length(body)
    return settled(df.withColumn("base_failed", failed).withColumn("kept", ~failed & lost_little),
                   [c for c in added if c != text])


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the measured counts and whether the rules keep it."""
    return apply_rules(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.length("clean_text").cast("long").alias("clean_chars"))
