"""How far the sources of a corpus differ in their words, by language.

Texts are cut by one ``bytes.translate``, which lowers ASCII letters and blanks all other ASCII
characters, and ``bytes.split``; a ``Counter`` per document gives its term frequencies.  They are
added up in the task and then by Spark, so what is shuffled is one row per source and term.

A language keeps the terms that enough of its documents have.  A source's share of a term is
smoothed and held as a whole number of billionths, so all sums are exact in any order.  Two
sources differ by the sum of the differences of their shares.  That sum runs over blocks of terms;
a block holds only the terms' counts and one row for each source, whose absent terms share one value.

Null text, language and source count as empty.  Repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.llm.corpus import documents, stored

MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Entries that a task adds up before it hands them on.
HELD_TERMS = 400_000
#: Shares (sources times terms) of one block.
BLOCK_CELLS = 4_000_000
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())
TERMS = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))
COUNTS = "lang string, source string, term string, n long, docs long"
SOURCE_DIVERGENCE_SQL = Path(__file__).with_name("source_divergence.sql").read_text()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by language and source; a null term stands for the source itself."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, docs_with, held = defaultdict(Counter), defaultdict(Counter), 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in seen.items():
                size, terms = len(found) + 1, list(found)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * size), pa.array([source] * size), pa.array([*terms, None], pa.binary()).cast(pa.string()),
                    pa.array([*found.values(), 0], pa.int64()), pa.array([*map(docs_with[lang, source].__getitem__, terms), 0], pa.int64()),
                ], names=["lang", "source", "term", "n", "docs"])
            seen.clear(), docs_with.clear()

        for batch in batches:
            for text, lang, source in zip(*(batch.column(c) for c in ("text", "lang", "source"))):
                words = Counter(text.as_py().encode().translate(TERMS).split())
                key = lang.as_py(), source.as_py()
                held -= len(seen[key])
                seen[key].update(words)
                docs_with[key].update(words.keys())
                held += len(seen[key])
                if held > HELD_TERMS:
                    yield from rows()
                    held = 0
        yield from rows()

    blank = [F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")]
    parts = docs.select(*blank).mapInArrow(counted, COUNTS)
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str) -> Column:
    """A smoothed share in billionths, rounded down, plus one: exact whole-number arithmetic."""
    return F.expr(f"1 + (1000000000BD * (CAST({count} AS DECIMAL(20, 0)) + 5)) div CAST({total} AS DECIMAL(20, 0))")


def block_distances(block: pa.Table) -> pa.Table:
    """For every two sources of a block, the sum over its terms of the difference of their shares.

    Rows without a term hold the share of the terms that a source lacks.
    """
    terms, sources = block["term"].combine_chunks(), block["source"].to_numpy()
    names, row = np.unique(sources, return_inverse=True)
    p = block["p"].to_numpy()
    profile = terms.is_null().to_numpy(zero_copy_only=False)
    column = terms.dictionary_encode().indices.fill_null(-1).to_numpy()
    rest = np.zeros(len(names), dtype=np.int64)
    rest[row[profile]] = p[profile]
    shares = np.repeat(rest[:, None], column.max(initial=-1) + 1, axis=1)
    shares[row[~profile], column[~profile]] = p[~profile]
    apart = np.stack([np.abs(shares - own).sum(axis=1) for own in shares])
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.array(np.repeat(block["lang"][0].as_py(), len(a)), pa.string()), "source": pa.array(names[a], pa.string()),
                     "item": pa.array(names[b], pa.string()), "value": apart[a, b]})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                      block_cells: int = BLOCK_CELLS) -> DataFrame:
    """lang, source, part, item, value, rank.

    Part ``pair`` ranks the other sources of the language by their distance from ``source``, part
    ``term`` the terms that ``source`` uses more than its language does (at most ``top_terms``).
    """
    counts = stored(term_counts(docs), "term-counts")
    term = Window.partitionBy("lang", "term")
    kept = counts.where("term is not null").select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("lang_docs"),
        (F.row_number().over(term.orderBy("source")) == 1).cast("long").alias("is_first"))
    kept = stored(kept.where(F.col("lang_docs") >= min_documents).drop("lang_docs"), "kept-terms")

    of_lang = kept.groupBy("lang").agg(F.sum("n").alias("lang_sum"), F.sum("is_first").alias("terms"))
    of_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("source_sum"))
    none = F.lit(0).cast("long")
    sources = (counts.where("term is null").select("lang", "source").join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
               .select("lang", "source", F.coalesce("terms", none).alias("terms"),
                       (F.coalesce("source_sum", none) + 5 * F.coalesce("terms", none)).alias("source_total"),
                       (F.coalesce("lang_sum", none) + 5 * F.coalesce("terms", none)).alias("lang_total"), none.alias("absent")))
    sources = stored(sources, "sources")
    shares = kept.join(sources, ["lang", "source"]).select("lang", "source", "term", share("n", "source_total").alias("p"), share("lang_n", "lang_total").alias("q"))

    # Blocks of terms grow in number, not in size.
    cells = sources.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    blocks = 1 + cells // block_cells
    rest = F.when(F.col("terms") > 0, share("absent", "greatest(source_total, 1)")).otherwise(none).alias("p")
    heads = sources.select("lang", "source", F.lit(None).cast("string").alias("term"), rest, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    dealt = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block")).unionByName(heads)
    pairs = dealt.groupBy("lang", "block").applyInArrow(block_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked("pair", pairs).union(ranked("term", terms).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source: its distance from each other source, and the terms it overuses most."""
    return source_divergence(documents(spark, data_dir))
