"""Removing byte strings that occur more than once, by the suffix order of many texts.

A byte goes if it lies in a string of 200 bytes that also starts anywhere else, in the same
document or another.  Runs of such strings meet in the bucket of their minimizer
(``windows``).  There the suffixes of all runs are sorted column by column: each round puts
one more symbol in front of every run, inserts the new suffixes into the collection's
Burrows-Wheeler transform and updates the common prefixes of neighbours.  The columns live in
files that a round reads and writes from end to end; they are a task's own scratch space, like
Spark's spill files, gone when the task ends and made again if it is repeated.

All strings of a bucket hold its minimizer, so the minimizer's bytes are a single symbol and
short flanks around it remain.  Null texts are empty.  Equal texts are removed whole if they
have 200 bytes; shorter texts stay as they are.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tabflow.llm.corpus import documents
from tabflow.llm.windows import CROWDED_RUNS, Units, covered_units, member_spans, repeated_windows

WINDOW_BYTES = 200
GRAM_BYTES = 128
BATCH_SYMBOLS = 200_000
#: Symbols below the bytes of a text, which are raised by FIRST_BYTE; UTF-8 has no byte above 0xF4.
END, CORE, FIRST_BYTE = 0, 1, 2


class Column:
    """One array of the suffix order, kept in a scratch file between rounds; it never shrinks."""

    def __init__(self, values: np.ndarray):
        self.file = tempfile.TemporaryFile(buffering=0)
        self.dtype = values.dtype
        self.write(values)

    def write(self, values: np.ndarray) -> None:
        self.size = len(values)
        self.file.seek(0)
        left = memoryview(values).cast("B")
        while left:
            left = left[self.file.write(left):]

    def read(self) -> np.ndarray:
        self.file.seek(0)
        return np.fromfile(self.file, dtype=self.dtype, count=self.size)


def inserted(old: np.ndarray, values: np.ndarray, places: np.ndarray, stays: np.ndarray) -> np.ndarray:
    """``old`` with ``values`` put in at ``places``; ``stays`` marks all other places."""
    out = np.empty(len(stays), dtype=old.dtype)
    out[stays] = old
    out[places] = values
    return out


def sorted_suffixes(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a collection in order, and how much each shares with the one before it.

    ``symbols`` holds the texts one after the other and ``ends`` where each ends.  Returns for
    every suffix the place in ``symbols`` where it starts (empty suffixes: where the text
    ends, plus the number of all symbols) and the length of the common prefix.
    """
    starts = np.concatenate([[0], ends[:-1]])
    total = len(symbols)
    before = lambda place, text: np.where(place > starts[text], symbols[np.maximum(place, 1) - 1], END)
    text, place = np.arange(len(ends)), ends.copy()  # of the suffixes inserted last, in order
    rank = np.arange(len(ends))
    transform = Column(before(place, text).astype(symbols.dtype))
    common = Column(np.zeros(len(ends), dtype=np.int32))
    origin = Column((place + total).astype(np.int32 if 2 * total < 1 << 31 else np.int64))
    while True:
        bwt, lcp = transform.read(), common.read()
        grows = bwt[rank] != END
        text, place, rank = text[grows], place[grows] - 1, rank[grows]
        if not len(rank):
            return origin.read(), lcp
        # A suffix with one more symbol follows all smaller symbols, and its own in the order of the rest.
        order = np.argsort(bwt, kind="stable")
        turn = np.empty(len(order), dtype=np.int64)
        turn[order] = np.arange(len(order))
        mine = turn[rank]
        new = mine + len(ends) - np.count_nonzero(bwt == END)
        symbol = bwt[rank]
        left, right = order[mine - 1], order[np.minimum(mine + 1, len(order) - 1)]
        has_left, has_right = (mine > 0) & (bwt[left] == symbol), (mine + 1 < len(order)) & (bwt[right] == symbol)
        padded = np.append(lcp, 0)
        # Suffixes with the same first symbol share one symbol more than their rests do.
        shared = lambda a, b: np.minimum.reduceat(padded, np.stack([a + 1, b + 1], 1).ravel())[::2] + 1
        with_left, with_right = np.zeros(len(rank), dtype=np.int32), np.zeros(len(rank), dtype=np.int32)
        if has_left.any():
            with_left[has_left] = shared(left[has_left], rank[has_left])
        if has_right.any():
            with_right[has_right] = shared(rank[has_right], right[has_right])
        by_place = np.argsort(new)
        text, place, rank = text[by_place], place[by_place], new[by_place]
        stays = np.ones(len(bwt) + len(rank), dtype=bool)
        stays[rank] = False
        transform.write(inserted(bwt, before(place, text), rank, stays))
        origin.write(inserted(origin.read(), place, rank, stays))
        lcp = inserted(lcp, with_left[by_place], rank, stays)
        follows = has_right[by_place]
        lcp[rank[follows] + 1] = with_right[by_place][follows]
        common.write(lcp)


def equal_strings(rows: list[np.ndarray], buckets: np.ndarray, length: int) -> np.ndarray:
    """For all symbols of all rows: a number that strings of ``length`` from there share if a bucket has them twice."""
    ends = np.cumsum([len(r) for r in rows])
    places, common = sorted_suffixes(np.concatenate(rows), ends)
    group = np.cumsum(common < length)  # neighbours that share the whole length
    real = np.flatnonzero(places < ends[-1])
    owner = np.searchsorted(ends, places[real], side="right")
    numbers = np.empty(ends[-1], dtype=np.int64)
    numbers[places[real]] = np.unique(group[real] * np.int64(buckets.max() + 1) + buckets[owner], return_inverse=True)[1]
    return numbers


def window_numbers(runs: pa.Table, size: int, gram: int) -> np.ndarray:
    """A number for every window of all runs, shared by equal windows of a bucket only."""
    minimizer, count, core = (runs[c].to_numpy() for c in ("minimizer", "count", "core"))
    bucket = np.cumsum(np.diff(minimizer, prepend=minimizer[:1]) != 0)
    # Equal runs have the same windows, so one of them is sorted.  A run never repeats a window itself.
    places: dict[tuple, int] = {}
    which = np.array([places.setdefault(row, len(places)) for row in zip(bucket.tolist(), core.tolist(), runs["packed"].to_pylist())])
    distinct = list(places)
    alone = np.bincount([b for b, _, _ in distinct], minlength=int(bucket[-1]) + 1) == 1
    windows = np.array([len(data) - size + 1 for _, _, data in distinct])
    starts = np.cumsum(windows) - windows
    numbers = np.arange(windows.sum())
    used = len(numbers)
    batch: list[int] = []

    def settle() -> None:
        nonlocal used
        if not batch:
            return
        rows = []
        for k in batch:
            _, c, data = distinct[k]
            text = np.frombuffer(data, dtype=np.uint8) + np.uint8(FIRST_BYTE)
            rows.append(np.concatenate([text[:c], np.array([CORE], np.uint8), text[c + gram:]]))
        found = equal_strings(rows, np.array([distinct[k][0] for k in batch]) - distinct[batch[0]][0], size - gram + 1) + used
        used = int(found.max()) + 1
        at = 0
        for k, row in zip(batch, rows):
            numbers[starts[k]:starts[k] + windows[k]] = found[at:at + windows[k]]
            at += len(row)
        batch.clear()

    symbols = 0
    for k, (b, _, data) in enumerate(distinct):
        if not alone[b]:
            batch.append(k)
            symbols += len(data) - gram + 1
        if symbols > BATCH_SYMBOLS and k + 1 < len(distinct) and distinct[k + 1][0] != b:
            settle()
            symbols = 0
    settle()
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.unique(numbers[np.repeat(starts[which], count) + offset], return_inverse=True)[1]


def repeated_bytes(runs: pa.Table, size: int = WINDOW_BYTES, gram: int = GRAM_BYTES, keep_first: bool = False) -> pa.Table:
    """Spans of the windows that occur more than once in these buckets or, with ``keep_first``, in an earlier text."""
    numbers, count = window_numbers(runs, size, gram), runs["count"].to_numpy()
    members = runs["members"].combine_chunks()
    ends = members.offsets.to_numpy()
    if keep_first:
        earliest = np.minimum.reduceat(members.flatten().field("first").to_numpy(), ends[:-1] - ends[0])
        least = np.full(numbers.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, numbers, np.repeat(earliest, count))
        return member_spans(runs, lambda window, first: least[numbers[window]] < first)
    times = np.bincount(numbers, weights=np.repeat(np.diff(ends), count))
    return member_spans(runs, lambda window, _: times[numbers[window]] > 1)


def remove_repeated_strings(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = WINDOW_BYTES,
                            gram: int = GRAM_BYTES, crowded_runs: int = CROWDED_RUNS, keep_first: bool = False) -> DataFrame:
    """Each row of ``docs`` with n_bytes, removed_spans (start and end bytes) and kept_bytes.

    The remaining bytes may cut a character in two, so they are binary.  With ``keep_first`` a
    string goes only where a row with a smaller key has it too, so the corpus loses no text
    altogether; rows without a key come last.
    """
    added = ("n_bytes", "removed_spans", "kept_bytes")
    marked = repeated_windows(docs.drop(*added), text, key, Units(words=False, size=size, gram=gram),
                              lambda runs: repeated_bytes(runs, size, gram, keep_first), earlier=keep_first, crowded_runs=crowded_runs)
    late = F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)) > F.col("__first")
    copied = F.coalesce(late if keep_first else F.col("__copies") > 1, F.lit(False))
    marked = marked.withColumn("__copied", copied).drop("__first", "__copies")
    names = [c for c in marked.columns if c not in ("__copied", "__spans")]
    schema = StructType([*[marked.schema[c] for c in names], StructField("n_bytes", LongType()),
                         StructField("removed_spans", ArrayType(ArrayType(LongType()))), StructField("kept_bytes", BinaryType())])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for t, copied, spans in zip(*(batch.column(c).to_pylist() for c in (text, "__copied", "__spans"))):
                data = np.frombuffer((t or "").encode(), dtype=np.uint8)
                gone = np.full(len(data), len(data) >= size) if copied else covered_units(spans, size, len(data))
                sizes.append(len(data))
                removed.append(np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist())
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array(sizes, pa.int64()),
                                              pa.array(removed, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())], names=schema.names)

    return marked.mapInArrow(cleaned, schema)


def document_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed because they repeat, removed spans, digest of the rest."""
    cleaned = remove_repeated_strings(documents(spark, data_dir).select("doc_id", "text"))
    lengths = F.transform("removed_spans", lambda s: s[1] - s[0])
    return cleaned.select("doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, n: a + n).alias("n_removed"),
                          F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
