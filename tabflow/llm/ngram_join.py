"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

1. Texts with the same set of n-grams form one class; only one text of each goes on.
2. MinHash signatures are cut into bands.  Their number and length follow from the
   similarity and the recall wanted.  Classes that share a band's hash are candidates.
3. Candidates are dealt into blocks of bounded size, neighbours together, and compared on their
   full n-gram sets where two blocks meet.  A class goes only to the meetings in which it has a
   candidate.  A meeting returns its members' numbers of links and which of them belong
   together, never its pairs.

Words are runs of characters between white space.  A text of fewer than n words has a single
n-gram, all its words.  Null texts and texts without words are like no other document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from tabflow.llm.components import connected_components
from tabflow.llm.corpus import documents, stored

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 256
#: Expected number of texts in a block, and of their characters together.
BLOCK_SETS = 200
BLOCK_CHARS = 8 << 20
COMPARED_COLUMNS = 20_000
CACHED_WORDS = 500_000


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows of a band) that find a pair of this similarity with the wanted probability.

    Longer bands bring fewer false candidates but need more of them; the longest that fit
    ``max_hashes`` are taken.
    """
    fitting = []
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= max_hashes:
            fitting.append((bands, rows))
    return fitting[-1]


class WordHashes(dict):
    """64-bit hash of each word seen."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little")
        return value


def ngram_set(text: str | None, words: WordHashes, n: int = NGRAM) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams."""
    hashes = np.array([words[w] for w in (text or "").split()], dtype=np.uint64)
    if not len(hashes):
        return hashes
    count = max(len(hashes) - n + 1, 1)
    out = np.zeros(count, dtype=np.uint64)
    for j in range(min(n, len(hashes))):
        out = (out ^ hashes[j:j + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(text: Column, bands: int, rows: int, n: int = NGRAM) -> Column:
    """Each text's n-gram set in short: its digest (null without words) and one hash per band."""
    def signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rng = np.random.default_rng(5)
        factors = rng.integers(1, 1 << 63, bands * rows, dtype=np.uint64) | np.uint64(1)
        words = WordHashes()
        kind = pa.struct([("set_id", pa.binary()), ("bands", pa.list_(pa.int64()))])
        for texts in batches:
            out = []
            for t in texts:
                grams = ngram_set(t.as_py(), words, n)
                if not len(grams):
                    out.append({"set_id": None, "bands": []})
                    continue
                least = np.array([(grams * f).min() for f in factors]).reshape(bands, rows)
                keys = np.arange(bands, dtype=np.uint64)
                for column in least.T:
                    keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
                    keys ^= keys >> np.uint64(31)
                out.append({"set_id": hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), "bands": keys.view(np.int64).tolist()})
            yield pa.array(out, kind)

    return arrow_udf(signatures, "set_id binary, bands array<long>", ArrowUDFType.SCALAR_ITER)(text)


def common_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set of ``a`` shares with each of ``b``, by products of 0/1 blocks."""
    both = a + b
    sizes = [len(s) for s in both]
    _, columns = np.unique(np.concatenate(both), return_inverse=True)
    row = np.repeat(np.arange(len(both)), sizes)
    order = np.argsort(columns, kind="stable")
    row, columns = row[order], columns[order]
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    for first in range(0, int(columns[-1]) + 1, COMPARED_COLUMNS):
        i, j = np.searchsorted(columns, [first, first + COMPARED_COLUMNS])
        held = np.zeros((len(both), min(COMPARED_COLUMNS, int(columns[-1]) + 1 - first)), dtype=np.float32)
        held[row[i:j], columns[i:j] - first] = 1
        out += held[:len(a)] @ held[len(a):].T
    return out


def compare_block(group: pd.DataFrame, similarity: float, n: int) -> pd.DataFrame:
    """Links in a meeting of two blocks: for each member its number of similar documents in the
    other block, and a member it is joined to (itself if it has no link).
    """
    words = WordHashes()
    left, right = group[group["side"] == 0], group[group["side"] == 1]
    own = len(right) == 0  # one block against itself
    a = [ngram_set(t, words, n) for t in left["text"]]
    b = a if own else [ngram_set(t, words, n) for t in right["text"]]
    if not a or not b:
        return pd.DataFrame({"set_id": [], "links": [], "joined": []})
    common = common_counts(a, b)
    union = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b])[None, :] - common
    linked = common >= similarity * union - 1e-9
    if own:
        np.fill_diagonal(linked, False)
        right = left
    weights = lambda side: side["members"].to_numpy()
    ids_a, ids_b = left["set_id"].to_numpy(), right["set_id"].to_numpy()
    rows = [pd.DataFrame({"set_id": ids_a, "links": linked @ weights(right), "joined": ids_a})]
    if not own:
        rows.append(pd.DataFrame({"set_id": ids_b, "links": linked.T @ weights(left), "joined": ids_b}))
    # A forest over the links: every member joins the first one met on the way from its tree's start.
    links = np.block([[np.zeros((len(a),) * 2, bool), linked], [linked.T, np.zeros((len(b),) * 2, bool)]]) if not own else linked
    ids = np.concatenate([ids_a, ids_b]) if not own else ids_a
    seen = np.zeros(len(ids), dtype=bool)
    for start in range(len(ids)):
        edge = np.zeros(len(ids), dtype=bool)
        edge[start] = not seen[start]
        while edge.any():
            seen |= edge
            edge = links[edge].any(axis=0) & ~seen
            if edge.any():
                rows.append(pd.DataFrame({"set_id": ids[edge], "links": 0, "joined": ids[start]}))
    return pd.concat(rows)


def meetings(sets: DataFrame, block_sets: int = BLOCK_SETS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(set_id, meetings) of the rows of ``sets`` (set_id, chars, bands) that share a band with another.

    A meeting (i, j, side) compares the sets of block i with those of block j.  Two sets with a
    common band meet exactly once.  A block holds sets whose neighbours have the same least band,
    so a long chain of texts, each like the next only, costs in proportion to its length.
    """
    bands = sets.select("set_id", "chars", F.explode("bands").alias("band"))
    # What is joined by band or label is written first, so that Spark can split a very common one over tasks.
    shared = stored(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "shared-bands")
    buckets = stored(bands.join(shared, "band"), "buckets")
    least = buckets.groupBy("set_id").agg(F.min("band").alias("label"))
    near = stored(buckets.join(least, "set_id").groupBy("band").agg(F.min("label").alias("label")), "band-labels")
    labels = stored(buckets.join(near, "band").groupBy("set_id").agg(F.min("label").alias("label"), F.max("chars").alias("chars")), "labels")
    parts = F.ceil(F.greatest(F.count("*") / block_sets, F.sum("chars") / block_chars))
    sized = stored(labels.groupBy("label").agg(parts.alias("parts")), "label-sizes")
    block = F.xxhash64("label", F.pmod(F.xxhash64("set_id"), F.col("parts")))
    blocks = stored(labels.join(sized, "label").select("set_id", block.alias("block")), "blocks")
    met = stored(buckets.join(blocks, "set_id").groupBy("band").agg(F.collect_set("block").alias("others")), "band-blocks")
    others = buckets.join(met, "band").groupBy("set_id").agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))
    return others.join(blocks, "set_id").select("set_id", F.transform("others", lambda other: F.struct(
        F.least("block", other).alias("i"), F.greatest("block", other).alias("j"),
        (F.col("block") > other).cast("int").alias("side"))).alias("meetings"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY,
                    n: int = NGRAM, recall: float = RECALL, block_sets: int = BLOCK_SETS) -> DataFrame:
    """One row per row of ``docs``: ``key``, class_id and n_links.

    ``class_id`` is the least key among the documents that hang together by links of at least
    this similarity, and ``n_links`` the number of other documents linked to this one.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = stored(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("h"), F.length(text).alias("chars"),
                                signature(F.col(text), bands, rows, n).alias("s")).select("key", "h", "chars", "s.*"), "signatures")
    sets = stored(signed.where(F.col("set_id").isNotNull()).groupBy("set_id")
                  .agg(F.count("*").alias("members"), F.min("key").alias("first"), F.min(F.struct("h", "key")).alias("one"),
                       F.max("chars").alias("chars"), F.min("bands").alias("bands")), "ngram-sets")

    # The text of one document of each candidate set, once for every meeting it takes part in.
    chosen = (sets.join(meetings(sets, block_sets), "set_id")
              .select("set_id", "members", "meetings", F.col("one.h").alias("h"), F.col("one.key").alias("key")))
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("h"), F.col(text).alias("text"))
    members = (texts.join(chosen, texts["h"].eqNullSafe(chosen["h"]) & texts["key"].eqNullSafe(chosen["key"]))
               .select("set_id", "members", "meetings", "text").dropDuplicates(["set_id"]))
    placed = members.select(F.inline("meetings"), "set_id", "members", "text")
    found = stored(placed.groupBy("i", "j").applyInPandas(
        lambda g: compare_block(g, similarity, n), "set_id binary, links long, joined binary"), "links")

    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("set_id").alias("a"), F.col("joined").alias("b")))
    firsts = sets.select("set_id", "members", "first")
    named = (firsts.join(links, "set_id", "left").join(classes, firsts["set_id"] == classes["node"], "left")
             .select("set_id", "members", "first", "links", F.coalesce("root", "set_id").alias("root")))
    class_ids = named.groupBy("root").agg(F.min("first").alias("class_id"))
    named = named.join(class_ids, "root").select("set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"))
    return signed.join(named, "set_id", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the class of near duplicates it belongs to and its number of links."""
    return near_duplicates(documents(spark, data_dir))
