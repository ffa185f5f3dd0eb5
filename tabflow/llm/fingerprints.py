"""Order MinHash fingerprints of documents with SQL functions only.

A fingerprint tells how alike two texts are in edit distance, not only in vocabulary.  The
text's k-mers of words are numbered by occurrence, so repeats count; their hashes fall into
slots, each slot keeps its smallest few, puts them back into text order and hashes the
tuple.  A slot that holds too few, as most do in a short text, takes the smallest of the
slots that follow.  Moving or editing passages changes tuples even where the set of k-mers stays.

Equal texts have equal fingerprints.  A null text counts as empty; texts without words
have the empty fingerprint, which is fully like itself and unlike any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.llm.corpus import documents

KMER_WORDS = 3
SLOTS = 64
TUPLE_SIZE = 2
#: Low bits of a packed k-mer that hold its place in the text, enough for the longest array;
#: the others hold its hash.
PLACE_BITS = 31


def _packed(digest: Column, place: Column) -> Column:
    """A hash's high bits and a place in the text as one non-negative number, cheap to sort."""
    high = F.shiftleft(F.shiftrightunsigned(digest, PLACE_BITS + 1), PLACE_BITS)
    return high.bitwiseOR(place.cast("long"))


def _digest(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1).cast("long"))


def with_fingerprint(df: DataFrame, text: str, name: str, slots: int = SLOTS, tuple_size: int = TUPLE_SIZE) -> DataFrame:
    """Add ``name``, an array of one number per filled slot, for the column ``text``.

    ``slots`` is a power of two.
    """
    w, kmers, chosen = (f"__{name}_{x}" for x in ("words", "kmers", "chosen"))
    slot_shift = 63 - PLACE_BITS - (slots - 1).bit_length()
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), lambda x: x != "")
    df = df.withColumn(w, words)
    index = F.when(F.size(w) > 0, F.sequence(F.lit(0), F.greatest(F.size(w) - KMER_WORDS, F.lit(0))))
    df = df.withColumn(kmers, F.sort_array(F.transform(
        index, lambda i: _packed(F.xxhash64(*[F.get(F.col(w), i + k) for k in range(KMER_WORDS)]), i))))

    # Number the occurrences of each k-mer: sorted, equal k-mers are neighbours in text order.
    at = lambda i: F.get(F.col(kmers), i)
    starts = F.filter(F.sequence(F.lit(0), F.size(kmers) - 1),
                      lambda i: (i == 0) | (_digest(at(i)) != _digest(at(i - 1))))
    repeats = F.size(F.array_distinct(F.transform(kmers, _digest))) < F.size(kmers)
    df = df.withColumn(chosen, F.when(repeats, starts))
    numbered = F.flatten(F.transform(F.col(chosen), lambda start, run: F.transform(
        F.sequence(start, F.coalesce(F.get(F.col(chosen), run + 1), F.size(kmers)) - 1),
        lambda i: _packed(F.xxhash64(_digest(at(i)), i - start), _place(at(i))))))
    single = F.transform(kmers, lambda x: _packed(F.xxhash64(_digest(x), F.lit(0)), _place(x)))
    df = df.withColumn(kmers, F.sort_array(F.when(F.col(chosen).isNotNull(), numbered).otherwise(single)))

    # The smallest few of each slot; slots are the leading bits, so they are contiguous.
    slot = lambda x: F.shiftright(x, slot_shift + PLACE_BITS)
    df = df.withColumn(chosen, F.filter(kmers, lambda x, i: (i < tuple_size) | (slot(at(i - tuple_size)) != slot(x))))
    pick = lambda i: F.get(F.col(chosen), i)
    heads = F.filter(F.transform(chosen, lambda x, i: F.when((i == 0) | (slot(pick(i - 1)) != slot(x)), i)),
                     lambda i: i.isNotNull())

    def signature(i: Column) -> Column:
        # What follows a slot's own are the next slots' smallest; after the last slot comes the first.
        ahead = F.sequence(i, i + F.least(F.size(chosen), F.lit(tuple_size)) - 1)
        members = F.transform(ahead, lambda j: pick(j % F.size(chosen)))
        in_order = F.sort_array(F.transform(members, lambda x: F.struct(_place(x).alias("p"), _digest(x).alias("h"))))
        return F.xxhash64(slot(pick(i)), F.transform(in_order, lambda x: x["h"]))

    none = F.array().cast("array<bigint>")
    return df.withColumn(name, F.coalesce(F.transform(heads, signature), none)).drop(w, kmers, chosen)


def likeness(a: Column, b: Column) -> Column:
    """The share of filled slots in which two fingerprints agree, from 0 to 1."""
    filled = F.greatest(F.size(a), F.size(b))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def with_next(df: DataFrame, key: str, columns: list[str], buckets: int | None = None) -> DataFrame:
    """Add ``next_<column>``: each row's value in the row that follows by descending ``key``.

    The last row is followed by the first, and rows with a null key come last.  Rows meet in
    ranges of the key; the first row of each range also goes to the range before it, so no
    task ever sees more than its range.  Rows of equal key are ordered by ``columns``.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key), F.lit(-(1 << 63)).cast("long"))
    keys = df.select(order.alias("k"))
    marks = keys.agg(F.percentile_approx("k", [i / buckets for i in range(1, buckets)] or [0.5], 10_000)).first()[0]
    marks = sorted(set(marks or []))
    bucket = F.lit(0)
    if marks:
        # A mark belongs to the range above it.
        bucket = F.size(F.filter(F.array(*map(F.lit, marks)), lambda m: m <= F.col("__order")))
    firsts = (keys.withColumnRenamed("k", "__order").groupBy(bucket.alias("b"))
              .agg(F.max("__order").alias("top")).orderBy(F.desc("b")).collect())
    guests = [(row["top"], firsts[i - 1]["b"]) for i, row in enumerate(firsts)]  # the first range's top goes to the last
    visits = F.array(*[F.when(F.col("__order") == top, F.lit(b)) for top, b in guests]) if guests else F.array(F.lit(0))
    homes = F.concat(F.array(F.struct(bucket.alias("b"), F.lit(False).alias("guest"))),
                     F.transform(F.filter(visits, lambda b: b.isNotNull()),
                                 lambda b: F.struct(b.alias("b"), F.lit(True).alias("guest"))))
    placed = df.withColumn("__order", order).withColumn("__home", F.explode(homes))
    line = Window.partitionBy("__home.b").orderBy("__home.guest", F.desc("__order"), *columns)
    ahead = placed.withColumns({f"next_{c}": F.lead(c).over(line) for c in columns})
    return ahead.where(~F.col("__home.guest")).drop("__order", "__home")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of its text with the second half replaced by the start
    of the next document, and how alike it is to the edited text and to the next document.
    """
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(with_fingerprint(docs, "text", "slots"), "doc_id", ["text", "slots"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 2)"), F.expr("left(next_text, int(length(text) div 2))"))
    pairs = pairs.withColumn("edited", F.when(half > 0, edited).otherwise(F.col("text")))
    pairs = with_fingerprint(pairs.drop("next_text"), "edited", "edited_slots")
    as_text = lambda c: F.array_join(F.transform(c, F.hex), "-")
    return pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        as_text("slots").alias("fingerprint"), as_text("edited_slots").alias("edited_fingerprint"),
                        likeness(F.col("slots"), F.col("edited_slots")).alias("near_edited"),
                        likeness(F.col("slots"), F.col("next_slots")).alias("near_next"))
