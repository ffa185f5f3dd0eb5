"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

A task cuts its texts by the split pattern and encodes each distinct word once: a
recursive query contracts token pairs until none is left (``merge_words.sql``, and
``merge_long_words.sql`` for words that would take very many steps).  Decoding
joins token positions with the vocabulary and concatenates bytes in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from tabflow.llm.corpus import documents, safe_pieces, tokenizer_file

#: The split pattern the rank files are used with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MERGE_WORDS_SQL = Path(__file__).with_name("merge_words.sql").read_text()
MERGE_LONG_WORDS_SQL = Path(__file__).with_name("merge_long_words.sql").read_text()
DECODE_SQL = """
SELECT string_agg(text, '' ORDER BY pos) AS text
FROM token_positions JOIN vocabulary USING (id) GROUP BY doc ORDER BY doc
"""
WORDS_PER_QUERY = 25_000
LONG_WORD_BYTES = 64
#: Memory that remembered pieces may take in a worker, and what one takes beside its text and ids.
CACHED_BYTES, PIECE_BYTES = 128 << 20, 200
ROWS_PER_SLICE = 500


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 text and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that join to a token.

    ``safe`` says that no pair holding the merged token joins to one that ranks before it.
    """
    rows = np.array([(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                     for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks], dtype=np.int64).reshape(-1, 3)
    left, right, merged = rows.T
    unsafe = np.union1d(left[left >= merged], right[right >= merged])
    return pa.table({"l": left, "r": right, "merged": merged, "safe": ~np.isin(merged, unsafe)})


class ByteBpe:
    """Encoder and decoder of one worker process, with the pieces it has already encoded."""

    def __init__(self, vocabulary: bytes):
        import duckdb
        import regex

        ranks = read_ranks(vocabulary)
        self.split = regex.compile(PATTERN).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.pieces: dict[str, bytes] = {}
        self.held = 0
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        merges = merge_table(ranks)
        words = pa.table({"id": list(ranks.values()), "text": [t.decode("latin-1") for t in ranks]})
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merges")
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM words")
        del merges, words

    def encode_words(self, words: list[bytes], sql: str = MERGE_WORDS_SQL) -> list[bytes]:
        """Token ids (32-bit) of each word, taken as one match of the split pattern."""
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes) - sizes
        symbols = pa.table({
            "word": np.repeat(np.arange(len(words)), sizes),
            "pos": np.arange(sizes.sum()) - np.repeat(starts, sizes),
            "id": self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]})
        self.db.register("symbols", symbols)
        ids = self.db.execute(sql).to_arrow_table()["ids"].combine_chunks()
        self.db.unregister("symbols")
        data, ends = ids.flatten().to_numpy().tobytes(), (ids.offsets.to_numpy() * 4).tolist()
        base = ends[0]
        return [data[i - base:j - base] for i, j in zip(ends, ends[1:])]

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that have not been seen yet."""
        new = {p: self.split(p) for p in pieces if p not in self.pieces}
        words = {w: w.encode() for found in new.values() for w in found}
        ids: dict[str, bytes] = {}
        for long, sql in ((False, MERGE_WORDS_SQL), (True, MERGE_LONG_WORDS_SQL)):
            todo = [w for w, data in words.items() if (len(data) > LONG_WORD_BYTES) == long]
            for i in range(0, len(todo), WORDS_PER_QUERY):
                part = todo[i:i + WORDS_PER_QUERY]
                ids.update(zip(part, self.encode_words([words[w] for w in part], sql)))
        for p, found in new.items():
            self.pieces[p] = b"".join([ids[w] for w in found])
            self.held += PIECE_BYTES + len(p) + len(self.pieces[p])

    def encode(self, texts: list[str]) -> pa.ListArray:
        cut = [safe_pieces(t) for t in texts]
        if self.held > CACHED_BYTES:
            self.pieces.clear()
            self.held = 0
        self.learn({p for pieces in cut for p in pieces})
        rows = [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]
        offsets = np.cumsum([0, *map(len, rows)]) // 4
        return pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(rows), dtype=np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        sizes = np.diff(ids.offsets.to_numpy())
        flat = ids.flatten().to_numpy()
        filled = np.flatnonzero(sizes)
        token_positions = pa.table({"doc": np.repeat(np.arange(len(sizes)), sizes),
                                    "pos": np.arange(len(flat)), "id": flat.astype(np.int64)})
        self.db.register("token_positions", token_positions)
        texts = self.db.execute(DECODE_SQL).fetchall()
        self.db.unregister("token_positions")
        out = [b""] * len(sizes)
        for i, (text,) in zip(filled, texts):
            out[i] = text.encode("latin-1")
        return pa.array(out, pa.binary())


_CODERS: dict[bytes, ByteBpe] = {}


def _coder(vocabulary: bytes) -> ByteBpe:
    """One coder per worker process and vocabulary."""
    if vocabulary not in _CODERS:
        _CODERS[vocabulary] = ByteBpe(vocabulary)
    return _CODERS[vocabulary]


def encode(text: Column, vocabulary: bytes) -> Column:
    """Token ids (array<int>) of each text; a null text counts as empty and has no ids."""
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(vocabulary)
        for texts in batches:
            for i in range(0, len(texts), ROWS_PER_SLICE):
                yield coder.encode([t or "" for t in texts.slice(i, ROWS_PER_SLICE).to_pylist()])

    return arrow_udf(ids, "array<int>", ArrowUDFType.SCALAR_ITER)(text)


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that token ids stand for; null and empty lists give no bytes."""
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(vocabulary)
        for lists in batches:
            for i in range(0, len(lists), ROWS_PER_SLICE):
                part = lists.slice(i, ROWS_PER_SLICE)
                yield coder.decode(pa.array(part.to_pylist(), part.type) if part.null_count else part)

    return arrow_udf(texts, "binary", ArrowUDFType.SCALAR_ITER)(ids)


def encode_and_decode(text: Column, vocabulary: bytes) -> Column:
    """struct<ids array<int>, decoded binary> of each text, from one worker and one vocabulary in memory."""
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(vocabulary)
        for texts in batches:
            for i in range(0, len(texts), ROWS_PER_SLICE):
                ids = coder.encode([t or "" for t in texts.slice(i, ROWS_PER_SLICE).to_pylist()])
                yield pa.StructArray.from_arrays([ids, coder.decode(ids)], ["ids", "decoded"])

    return arrow_udf(coded, "struct<ids:array<int>,decoded:binary>", ArrowUDFType.SCALAR_ITER)(text)


def document_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: token count, digest of its ids (decimal, comma-separated) and of the decoded bytes."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = documents(spark, data_dir).select("doc_id", encode_and_decode(F.col("text"), vocabulary).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))
