"""Packing tokenized documents into training sequences, alike texts next to each other.

Each document's hashed vector is projected to a few dimensions and placed on a Hilbert
curve.  Range-sorting by the place on the curve brings similar documents together; each range
is then tokenized and cut into sequences of full length, in one pass.  What a range leaves
over is cut into sequences whose lengths are powers of two, so nothing is padded.

A null text counts as empty: such a document is its end token alone.  Equal texts share a
place on the curve and are ordered by id, so a large group of copies spreads over tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from tabflow.llm.corpus import documents, tokenizer_file

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
VECTOR_SIZE = 4096
DIMENSIONS = 3
BITS = 12
CACHED_WORDS = 600_000
ROWS_PER_SLICE = 500
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers (each below 2 ** bits).

    Skilling's method: undo the curve's rotations from the highest bit down, Gray-decode
    and interleave the bits.
    """
    x = cells.astype(np.int64).copy()
    dims = x.shape[1]
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(dims):
            low = q - 1
            flip = (x[:, i] & q) != 0
            swap = np.where(flip, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(flip, low, swap)
            x[:, i] ^= swap
    for i in range(1, dims):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), dtype=np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where((x[:, -1] & q) != 0, q - 1, 0)
    x ^= turn[:, None]
    key = np.zeros(len(x), dtype=np.int64)
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[:, i] >> b) & 1)
    return key


def text_vector(text: str | None) -> np.ndarray:
    """Square roots of a text's hashed byte-trigram counts."""
    data = np.frombuffer((text or "").encode() + b"\0\0", dtype=np.uint8).astype(np.uint32)
    grams = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - VECTOR_SIZE.bit_length() + 1)
    return np.sqrt(np.bincount(slots, minlength=VECTOR_SIZE))


def curve_place(text: Column) -> Column:
    """Where each text lies on the curve; similar texts are near each other."""
    def places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        axes = np.random.default_rng(11).normal(0, 1, (VECTOR_SIZE, DIMENSIONS))
        for texts in batches:
            at = np.zeros((len(texts), DIMENSIONS))
            for i, t in enumerate(texts):
                vector = text_vector(t.as_py())
                at[i] = vector @ axes / max(np.linalg.norm(vector), 1)
            yield pa.array(hilbert_key(((np.tanh(at) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)))

    return arrow_udf(places, "long", ArrowUDFType.SCALAR_ITER)(text)


class WordIds(dict):
    """Token ids (little-endian, 32-bit) of each word, by a vocabulary that ignores white space.

    Words of Latin letters go straight to the BPE model after the vocabulary's lower-casing
    and splitting; all others take the whole tokenizer.
    """

    SIMPLE = re.compile(r"[!-~\xa1-įı-ɏ]+")

    def __init__(self, vocabulary: bytes):
        import regex
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        #: The vocabulary's own split pattern.
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        # Characters that stand for the bytes of the simple range's encodings; ASCII stands for itself.
        self.symbols = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(0x21, 0x250)}
        # Many words differ only in case or in the punctuation around them.
        self.part = lru_cache(CACHED_WORDS // 2)(self.part)

    def part(self, part: str) -> bytes:
        """Ids of one match of the split pattern."""
        symbols = part if part.isascii() else part.translate(self.symbols)
        ids = [t.id for t in self.tokenizer.model.tokenize(symbols)]
        return pack_ids(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if self.SIMPLE.fullmatch(word) and "<|" not in word:
            out = b"".join(map(self.part, self.split(word.lower())))
        else:
            out = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[word] = out
        return out

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def power_lengths(n: int) -> Iterator[int]:
    """``n`` as a sum of falling powers of two."""
    while n:
        part = 1 << (n.bit_length() - 1)
        yield part
        n -= part


def pack(docs: DataFrame, vocabulary: bytes, text: str = "text", sequence_tokens: int = SEQUENCE_TOKENS,
         end_token: int = END_TOKEN, order: str = "doc_id") -> DataFrame:
    """Cut all documents into the pieces of full sequences.

    Returns a row per piece: the other columns of ``docs``, the piece's place (``start``) and
    ``length`` in its document's ids, the ids themselves as little-endian 32-bit numbers, the
    document's token count, and where the piece lies: ``sequence_id`` and ``offset``.
    Columns of ``docs`` with these names are dropped.
    """
    from pyspark.sql.types import StructType

    added = StructType.fromDDL(PIECES)
    kept = [f for f in docs.schema if f.name != text and f.name not in added.names]
    names = [f.name for f in kept]
    placed = docs.select(*names, F.col(text).alias("__text"), curve_place(F.col(text)).alias("__place"))
    by = ["__place", *([order] if order in names else []), F.xxhash64("__text")]
    lined = placed.repartitionByRange(*by).sortWithinPartitions(*by).select(*names, "__text", F.spark_partition_id().alias("__part"))
    end = np.array([end_token], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(vocabulary)
        waiting: list[tuple] = []  # pieces of the sequence that is being filled
        filled, sequence = 0, -1

        def table(rows: list[tuple], others: pa.Table) -> pa.RecordBatch:
            at, *columns = zip(*rows)
            taken = others.take(pa.array(at))
            arrays = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in taken.columns]
            made = [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(added.names, columns)]
            return pa.RecordBatch.from_arrays([*arrays, *made], names=[*names, *added.names])

        held = None  # the rows' other columns, as far as waiting pieces need them
        for batch in batches:
            if sequence < 0 and len(batch):
                sequence = batch.column("__part")[0].as_py() << 33
            for i in range(0, len(batch), ROWS_PER_SLICE):
                part = pa.Table.from_batches([batch.slice(i, ROWS_PER_SLICE)])
                others = part.select(names)
                first = 0
                if held is not None:
                    first, others = len(held), pa.concat_tables([held, others])
                done: list[tuple] = []
                for row, t in enumerate(part.column("__text").to_pylist(), first):
                    ids = words.encode(t) + end
                    total, start = len(ids) // 4, 0
                    while start < total:
                        take = min(sequence_tokens - filled, total - start)
                        waiting.append((row, start, take, ids[4 * start:4 * (start + take)], total, sequence, filled))
                        start, filled = start + take, filled + take
                        if filled == sequence_tokens:
                            done += waiting
                            waiting, filled, sequence = [], 0, sequence + 1
                if done:
                    yield table(done, others)
                held = others.take(pa.array([p[0] for p in waiting], pa.int64()))
                waiting = [(k, *p[1:]) for k, p in enumerate(waiting)]
        # The rest of the range: sequences whose lengths are powers of two.
        done, todo = [], waiting[::-1]
        for size in power_lengths(filled):
            filled = 0
            while filled < size:
                row, start, length, ids, total, _, _ = todo.pop()
                take = min(size - filled, length)
                done.append((row, start, take, ids[:4 * take], total, sequence, filled))
                filled += take
                if take < length:
                    todo.append((row, start + take, length - take, ids[4 * take:], total, 0, 0))
            sequence += 1
        if done:
            yield table(done, held)

    return lined.mapInArrow(pieces, StructType([*kept, *added]))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens: a row per piece with a checksum of its ids."""
    packed = pack(documents(spark, data_dir).select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
