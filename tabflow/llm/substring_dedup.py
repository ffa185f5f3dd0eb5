"""Removing passages that an earlier document already has.

A word goes if it lies in a window of 50 words that also occurs in a document with a smaller
id.  Windows are judged on the input, so the order of removal does not matter.  Runs of
windows meet in the bucket of their minimizer (``windows``), where sorting ranks all their
windows exactly: word numbers are ranked in pairs of growing length, never by a hash.

Null texts have no words.  Documents without an id come after all others.  Of documents with
equal text the one with the least id keeps it; repeated rows with the same id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tabflow.llm.corpus import documents
from tabflow.llm.windows import CROWDED_RUNS, Units, covered_units, member_spans, repeated_windows

WINDOW_WORDS = 50
GRAM_WORDS = 16


def window_ranks(words: np.ndarray, size: int) -> np.ndarray:
    """A number for the ``size`` words from each place on, equal for equal words only.

    Ranks of n words and of the n words after them give ranks of 2n words, by sorting.
    Windows that reach past the end are cut off.
    """
    ranks, span = words.astype(np.int64), 1
    while span < size:
        step = min(span, size - span)
        pairs = (ranks[:-step] << 32) | ranks[step:]
        ranks, span = np.unique(pairs, return_inverse=True)[1].astype(np.int64), span + step
    return ranks


def earlier_windows(runs: pa.Table, size: int = WINDOW_WORDS) -> pa.Table:
    """Spans of the windows that a text with a smaller ``first`` has too."""
    rows = [p.split(b" ") for p in runs["packed"].to_pylist()]
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for row in rows for w in row])
    sizes = np.array([len(r) for r in rows])
    starts = np.cumsum(sizes) - sizes
    counts = runs["count"].to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    ranks = window_ranks(words, size)[starts[owner] + offset]
    members = runs["members"].combine_chunks()
    first = np.minimum.reduceat(members.flatten().field("first").to_numpy(), members.offsets.to_numpy()[:-1] - members.offsets[0].as_py())
    least = np.full(ranks.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, ranks, first[owner])
    return member_spans(runs, lambda window, first: least[ranks[window]] < first)


def remove_earlier_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = WINDOW_WORDS,
                            gram: int = GRAM_WORDS, crowded_runs: int = CROWDED_RUNS) -> DataFrame:
    """Each row of ``docs`` with n_words, n_removed and kept_text, its remaining words joined by one space."""
    units = Units(words=True, size=size, gram=gram)
    marked = repeated_windows(docs.drop("n_words", "n_removed", "kept_text"), text, key, units,
                              lambda runs: earlier_windows(runs, size), earlier=True, crowded_runs=crowded_runs)
    late = F.coalesce(F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)) > F.col("__first"), F.lit(False))
    marked = marked.withColumn("__late", late).drop("__first", "__copies")
    names = [c for c in marked.columns if c not in ("__late", "__spans")]
    schema = StructType([*[marked.schema[c] for c in names], StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept_text", StringType())])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            columns = (batch.column(c).to_pylist() for c in (text, "__late", "__spans"))
            for t, is_late, spans in zip(*columns):
                words = (t or "").encode().split()
                gone = np.full(len(words), len(words) >= size) if is_late else covered_units(spans, size, len(words))
                total.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array(total, pa.int64()),
                                              pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=schema.names)

    return marked.mapInArrow(cleaned, schema)


def document_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed because an earlier document has them, digest of the rest."""
    cleaned = remove_earlier_passages(documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
