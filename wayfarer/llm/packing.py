"""Packing tokenised examples into training sequences under several limits at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.text import slices
from wayfarer.llm.tokens import tokenizer_file, word_encoder
from wayfarer.session import ship_package
from wayfarer.sources.tables import read_table

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("loss_tokens", pa.int64())])
PIECES_DDL = ("doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, sequence_id BIGINT, "
              "offset BIGINT, loss_tokens BIGINT")


class Packer:
    """Fill sequences from a bounded pool of example rests.

    Every rest is a vector (tokens, segments, loss-bearing tokens). A sequence
    repeatedly takes the rest whose vector has the largest dot product with
    the capacity still free, both measured against the limits, so a rest that
    uses much of what is plentiful is preferred. Where none fits whole, the
    best one is cut to the free room.
    """

    def __init__(self, tokens: int, segments: int, loss: int, pool: int, first_id: int):
        self.limit = np.array([tokens, segments, loss], float)
        self.pool, self.sequence_id = pool, first_id
        self.rests: list[tuple] = []  # (doc_id, ids, context length, start)
        self.sizes = np.zeros((0, 3))
        self.waiting: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray, context: int) -> Iterator[tuple]:
        start = 0
        while len(ids) - start >= self.limit[0]:
            length = self.room(start, context, self.limit)
            yield self.piece(doc_id, ids, context, start, length, 0)
            self.sequence_id += 1
            start += length
        if start < len(ids):
            self.waiting.append((doc_id, ids, context, start))
        if len(self.waiting) >= self.pool:
            self.refill()
            while len(self.rests) > self.pool:
                yield from self.fill(self.limit)

    def finish(self) -> Iterator[tuple]:
        self.refill()
        while self.rests:
            # What is left at the very end goes to sequences of 512, 256, ...
            # tokens, which need no padding.
            left = int(self.sizes[:, 0].sum())
            yield from self.fill(np.minimum(self.limit, [1 << (left.bit_length() - 1), np.inf, np.inf]))

    def refill(self) -> None:
        self.rests += self.waiting
        new = [[len(ids) - start, 1, len(ids) - max(start, context)] for _, ids, context, start in self.waiting]
        self.sizes = np.vstack([self.sizes, np.array(new, float).reshape(-1, 3)])
        self.waiting = []

    @staticmethod
    def room(start: int, context: int, free: np.ndarray) -> int:
        """Tokens from ``start`` on that the free capacity takes."""
        return int(min(free[0], max(context - start, 0) + free[2]))

    def piece(self, doc_id, ids, context, start, length, offset) -> tuple:
        return (doc_id, start, length, ids[start:start + length].tobytes(), len(ids), self.sequence_id, offset,
                max(0, start + length - max(start, context)))

    def fill(self, limit: np.ndarray) -> Iterator[tuple]:
        free, offset = limit.copy(), 0
        while len(self.rests) and free[0] >= 1 and free[1] >= 1:
            score = self.sizes @ (free / self.limit**2)
            fits = (self.sizes <= free).all(axis=1)
            at = int(np.argmax(np.where(fits, score, -1.0) if fits.any() else score))
            doc_id, ids, context, start = self.rests[at]
            length = min(self.room(start, context, free), len(ids) - start)
            if length < 1:
                break
            piece = self.piece(doc_id, ids, context, start, length, offset)
            yield piece
            free -= [length, 1, piece[-1]]
            offset += length
            if start + length < len(ids):
                self.rests[at] = (doc_id, ids, context, start + length)
                self.sizes[at] -= [length, 0, piece[-1]]
            else:
                self.rests[at] = self.rests[-1]
                self.sizes[at] = self.sizes[-1]
                self.rests.pop()
                self.sizes = self.sizes[:-1]
        self.sequence_id += 1


def pack_examples(examples: DataFrame, tokenizer: str, end_id: int = 0, max_tokens: int = 1024,
                  max_segments: int = 256, max_loss_tokens: int | None = None, pool: int = 256) -> DataFrame:
    """Tokenise examples and pack them into sequences of at most ``max_tokens``.

    ``examples`` has ``doc_id`` and ``text``; an optional ``context`` column
    holds what the model reads before the text without being trained on it, as
    the prompt of an instruction. Every example gets ``end_id`` at its end. A
    sequence holds at most ``max_segments`` pieces and ``max_loss_tokens``
    trained tokens. Examples may be cut anywhere; every id lies in exactly one
    piece. Each task packs the rows it reads, so nothing is shuffled, and only
    its last few sequences are shorter than the limit.

    A null text or context counts as empty; repeated rows are packed each;
    other columns are ignored; an empty table gives no pieces. Returns one row
    per piece: its ids as little-endian unsigned 32-bit integers, its place in
    the example (``start``) and in the sequence (``offset``).
    """
    ship_package(examples.sparkSession)
    has_context = "context" in examples.columns
    loss = max_loss_tokens or max_tokens
    columns = ["doc_id", "text", *["context"] * has_context]

    def run(batches):
        encoder = word_encoder(tokenizer)
        packer = Packer(max_tokens, max_segments, loss, pool, TaskContext.get().partitionId() << 32)
        for part in slices(batches):
            texts = encoder.encode(part.column("text").to_pylist(), end_id)
            before = [0] * len(texts)
            if has_context:
                heads = [x[:-1] for x in encoder.encode(part.column("context").to_pylist(), end_id)]
                before = [len(x) for x in heads]
                texts = [np.concatenate(x) for x in zip(heads, texts)]
            rows = [p for x in zip(part.column("doc_id").to_pylist(), texts, before) for p in packer.add(*x)]
            yield table(rows)
        yield table(list(packer.finish()))

    def table(rows):
        columns = zip(*rows) if rows else [[]] * len(PIECES)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

    return examples.select(*columns).mapInArrow(run, PIECES_DDL)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack_examples(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "loss_tokens")
