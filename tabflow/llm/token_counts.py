"""Exact token counts of whole texts.

Texts are cut at places that no token crosses, and each distinct piece is encoded once
per worker, in batches of about equal bytes; only lengths leave the encoder.  A very long
text is many small pieces, so no batch depends on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.corpus import documents, safe_pieces, tokenizer_file

BATCH_BYTES = 1 << 18
CACHED_PIECES = 1_000_000
ROWS_PER_SLICE = 500
CONTEXT_TOKENS = 512


def byte_batches(pieces: list[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Consecutive pieces in batches of at most ``limit`` characters (or one longer piece)."""
    batch, size = [], 0
    for piece in pieces:
        if batch and size + len(piece) > limit:
            yield batch
            batch, size = [], 0
        batch.append(piece)
        size += len(piece)
    if batch:
        yield batch


class PieceLengths(dict):
    """Tokens per distinct piece, kept for the next texts and emptied when it grows too large."""

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def count(self, texts: list[str]) -> list[int]:
        cut = [safe_pieces(t) for t in texts]
        if len(self) > CACHED_PIECES:
            self.clear()
        new = [p for p in {p for pieces in cut for p in pieces} if p not in self]
        for batch in byte_batches(new):
            encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self.update(zip(batch, map(len, encoded)))
        return [sum(map(self.__getitem__, pieces)) for pieces in cut]


def token_count(text: Column, vocabulary: bytes) -> Column:
    """Tokens of each text by a ``tokenizers`` JSON vocabulary; null texts count as empty.

    No begin, end or padding tokens are added.  Special strings inside a text become
    their special token, as the library does by default.
    """
    from pyspark.sql.functions import ArrowUDFType, arrow_udf

    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(vocabulary)
        for texts in batches:
            for i in range(0, len(texts), ROWS_PER_SLICE):
                yield pa.array(counter.count([t or "" for t in texts.slice(i, ROWS_PER_SLICE).to_pylist()]), pa.int64())

    return arrow_udf(lengths, "long", ArrowUDFType.SCALAR_ITER)(text)


_COUNTERS: dict[bytes, PieceLengths] = {}


def _counter(vocabulary: bytes) -> PieceLengths:
    """One counter per worker process and vocabulary, so later tasks find its pieces."""
    if vocabulary not in _COUNTERS:
        _COUNTERS[vocabulary] = PieceLengths(vocabulary)
    return _COUNTERS[vocabulary]


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it exceeds a 512-token context."""
    docs = documents(spark, data_dir)
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(text, tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))
