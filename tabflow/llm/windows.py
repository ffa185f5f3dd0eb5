"""Finding windows of text that occur more than once, without moving every window.

A window is a fixed number of consecutive units (words or bytes) of one text.  Its minimizer
is the gram with the least hash inside it; equal windows have equal minimizers at the same
place.  Consecutive windows with the same minimizer form a run, which travels as one packed
string to the bucket of that minimizer - and only if the minimizer occurs in another run too.

Texts that are exact copies take part once, and equal runs of one task's texts travel as one row
with the places they come from.  Runs of a minimizer that more than ``CROWDED_RUNS`` runs have are
cut once more, by the next least gram of each window, so their bucket is spread over many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from tabflow.llm.corpus import stored

CROWDED_RUNS = 20_000
BATCH_BYTES = 8 << 20
#: Packed runs that a task gathers before it hands them on.
HELD_BYTES = 32 << 20
#: Takes the place of a crowded minimizer's hash; it comes after all others.
LAST_GRAM = np.uint64((1 << 64) - 1)
_PLACE_BITS = 20
SEGMENT_DDL = "minimizer long, count int, core int, packed binary, members array<struct<digest:binary,first:long,start:int>>"
SEGMENT = pa.schema([("minimizer", pa.int64()), ("count", pa.int32()), ("core", pa.int32()), ("packed", pa.binary()), (
    "members", pa.list_(pa.struct([("digest", pa.binary()), ("first", pa.int64()), ("start", pa.int32())])))])
SPANS = "digest binary, first_window int, last_window int"


class GramHashes:
    """Rolling hashes of any stretch of a byte string, from one pass over it."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(0, 1 << 63, 256, dtype=np.uint64)
        self.base = np.uint64(int(rng.integers(0, 1 << 62)) * 2 + 1)
        self.inverse = np.uint64(pow(int(self.base), -1, 1 << 64))
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def of(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(data):
            size = 2 * len(data) + 1
            power = lambda x: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, x)]))
            self.powers, self.inverses = power(self.base), power(self.inverse)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[np.frombuffer(data, dtype=np.uint8)] * self.powers[:len(data)], out=sums[1:])
        out = (sums[ends] - sums[starts]) * self.inverses[starts]
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xD6E8FEB86659FD93)
        return out ^ (out >> np.uint64(32))


@dataclass(frozen=True)
class Units:
    """What a window is made of: ``size`` units, found by their grams of ``gram`` units."""

    words: bool
    size: int
    gram: int

    def split(self, text: str | None) -> tuple[bytes, np.ndarray]:
        """The bytes that windows are compared on and the place where each unit starts.

        The last place is one unit's separator past the end.
        """
        data = (text or "").encode()
        if not self.words:
            return data, np.arange(len(data) + 1)
        data = b" ".join(data.split())
        if not data:
            return data, np.zeros(1, dtype=np.int64)
        return data, np.concatenate([[0], np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1, [len(data) + 1]])

    def stretch(self, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Byte starts and ends of every ``size`` consecutive units."""
        n = max(len(places) - size, 0)
        return places[:n], places[size:size + n] - int(self.words)


def minimizer_runs(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimizer, first window, number of windows and minimizer's place of each run.

    A window covers ``width`` grams; of equal least grams the leftmost counts.
    """
    found = []
    total, block = len(hashes) - width + 1, (1 << _PLACE_BITS) - width
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    for first in range(0, max(total, 0), block):
        part = hashes[first:min(first + block, total) + width - 1]
        least = (part & ~mask) | np.arange(len(part), dtype=np.uint64)
        span = 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        n = len(part) - width + 1
        place = (np.minimum(least[:n], least[width - span:width - span + n]) & mask).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        found.append((part[place[starts]].view(np.int64), starts + first, np.diff(np.append(starts, n)), place[starts] + first))
    if not found:
        return (np.empty(0, np.int64),) * 4
    return tuple(np.concatenate(c) for c in zip(*found))


def repeated_windows(docs: DataFrame, text: str, key: str, units: Units,
                     compare: Callable[[pa.Table], pa.Table], earlier: bool,
                     crowded_runs: int = CROWDED_RUNS) -> DataFrame:
    """The rows of ``docs`` with the windows that occur elsewhere too.

    Adds ``__first`` (least key among equal texts), ``__copies`` (rows with this text) and
    ``__spans``, an array of (first_window, last_window) that holds for the copy with the least
    key.  ``compare`` gets whole buckets as a table of runs and returns such spans.  With
    ``earlier``, a window counts only if it occurs in a text whose ``first`` is smaller.
    """
    width = units.size - units.gram + 1

    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grams = GramHashes()
        for texts in batches:
            lists, columns = [0], []
            for t in texts:
                data, places = units.split(t.as_py())
                found = minimizer_runs(grams.of(data, *units.stretch(places, units.gram)), width)
                columns.append(found[:2])
                lists.append(lists[-1] + len(found[0]))
            both = [np.concatenate(c) if c else np.empty(0, np.int64) for c in zip(*columns)] or [np.empty(0, np.int64)] * 2
            kind = pa.StructArray.from_arrays([pa.array(both[0]), pa.array(both[1].astype(np.int32))], ["minimizer", "start"])
            yield pa.ListArray.from_arrays(np.array(lists, np.int32), kind)

    last = F.lit((1 << 63) - 1)
    digest = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    rows = docs.withColumn("__digest", digest).where(F.col("__digest").isNotNull())
    found = arrow_udf(runs, "array<struct<minimizer:long,start:int>>", ArrowUDFType.SCALAR_ITER)(F.col(text))
    texts = stored(rows.select(F.col("__digest").alias("digest"), F.coalesce(F.col(key).cast("long"), last).alias("key"), found.alias("runs"))
                   .groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("copies"), F.first("runs").alias("runs"))
                   .withColumn("text_id", F.monotonically_increasing_id()), "runs")

    each = texts.select("text_id", F.explode("runs").alias("r")).select("text_id", "r.*")
    # Counts are written first: only a join of two plain shuffles lets Spark split a very common minimizer.
    shared = stored(each.groupBy("minimizer").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    wanted = stored(each.join(shared, "minimizer").groupBy("text_id")
                    .agg(F.sort_array(F.collect_list(F.struct("start", (F.col("n") > crowded_runs).alias("crowded")))).alias("__wanted"))
                    .join(texts.select("text_id", F.col("digest").alias("__digest"), F.col("first").alias("__first")), "text_id").drop("text_id"), "wanted")

    # One row of each text that has runs worth comparing; windows are read off the text again.
    # The join on the digest alone can share its shuffle of the texts with the last join below.
    chosen = (rows.join(wanted, "__digest").where(F.coalesce(F.col(key).cast("long"), last) <= F.col("__first"))
              .select("__digest", "__first", "__wanted", F.col(text).alias("__text")))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed runs with their members; equal runs of a task's texts travel once."""
        grams, held, size = GramHashes(), {}, 0

        def segments() -> pa.RecordBatch:
            columns = zip(*[(*run, members) for run, members in held.items()])
            return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, SEGMENT)], schema=SEGMENT)

        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                data, places = units.split(row["__text"])
                hashes = grams.of(data, *units.stretch(places, units.gram))
                ends = places - int(units.words)
                for minimizer, start, count, core in chosen_runs(hashes, width, row["__wanted"]):
                    run = (minimizer, count, core - start, data[places[start]:ends[start + count + units.size - 1]])
                    size += 100 + len(run[3]) * (run not in held)
                    held.setdefault(run, []).append({"digest": row["__digest"], "first": row["__first"], "start": start})
                if size > HELD_BYTES:
                    yield segments()
                    held.clear()
                    size = 0
        if held:
            yield segments()

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hand whole buckets to ``compare``, several at a time."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) < BATCH_BYTES:
                continue
            table = pa.Table.from_batches(held)
            ids = table["minimizer"].to_numpy()
            cut = int(np.searchsorted(ids, ids[-1]))  # the last bucket may go on
            if cut:
                yield from compare(table.slice(0, cut)).to_batches()
                held = table.slice(cut).combine_chunks().to_batches()
        if held and sum(map(len, held)):
            yield from compare(pa.Table.from_batches(held)).to_batches()

    dealt = chosen.mapInArrow(packed, SEGMENT_DDL).repartition("minimizer").sortWithinPartitions("minimizer")
    spans = dealt.mapInArrow(buckets, SPANS)
    spans = spans.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("first_window", "last_window"))).alias("spans"))
    marks = texts.select("digest", "first", "copies").join(spans, "digest", "left")
    marks = marks.where("copies > 1 or spans is not null")
    marks = marks.withColumnsRenamed({c: f"__{c}" for c in marks.columns})
    return rows.join(marks, "__digest", "left").drop("__digest")


def chosen_runs(hashes: np.ndarray, width: int, wanted: list[dict]) -> Iterator[tuple[int, int, int, int]]:
    """Minimizer, first window, number of windows and minimizer's place of the wanted runs.

    A run of a crowded minimizer is cut anew by the least of the other grams in each window; equal
    windows agree on that gram too.
    """
    runs = minimizer_runs(hashes, width)
    for w, k in zip(wanted, np.searchsorted(runs[1], [w["start"] for w in wanted])):
        minimizer, start, count, core = (int(c[k]) for c in runs)
        if not w["crowded"]:
            yield minimizer, start, count, core
            continue
        part = hashes[start:start + count + width - 1].copy()
        part[part.view(np.int64) == minimizer] = LAST_GRAM
        for other, first, n, place in zip(*(c.tolist() for c in minimizer_runs(part, width))):
            yield minimizer if other == -1 else other, start + first, n, start + place


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in ddl.split(","))])


def spans_table(digests: list[bytes], first: np.ndarray, last: np.ndarray) -> pa.Table:
    """Spans in the form ``compare`` returns them."""
    return pa.Table.from_arrays([pa.array(digests, pa.binary()), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                                schema=_arrow(SPANS))


def member_spans(runs: pa.Table, flagged: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.Table:
    """Spans of the flagged windows of every member of every run.

    ``flagged`` gets the place of windows among all windows of ``runs`` and the members' ``first``.
    """
    lists = runs["members"].combine_chunks()
    sizes, members = np.diff(lists.offsets.to_numpy()), lists.flatten()
    count = runs["count"].to_numpy().astype(np.int64)
    begins = np.repeat(np.cumsum(count) - count, sizes)
    windows = np.repeat(count, sizes)
    owner = np.repeat(np.arange(len(members)), windows)
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    first, start = (members.field(c).to_numpy() for c in ("first", "start"))
    a, b = flag_spans(flagged(begins[owner] + offset, first[owner]), owner, offset)
    return spans_table(members.field("digest").take(pa.array(owner[a])).to_pylist(), start[owner[a]] + offset[a], start[owner[b]] + offset[b])


def flag_spans(flags: np.ndarray, owner: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the stretches of flagged windows that follow each other in one run."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner[at]) != 0)) + 1
    return at[np.concatenate([[0], cut])], at[np.concatenate([cut - 1, [len(at) - 1]])]


def covered_units(spans: list[dict] | None, size: int, total: int) -> np.ndarray:
    """Which of ``total`` units lie in a flagged window."""
    steps = np.zeros(total + 1, dtype=np.int64)
    for s in spans or []:
        steps[s["first_window"]] += 1
        steps[min(s["last_window"] + size, total)] -= 1
    return np.cumsum(steps[:-1]) > 0
