"""Token-id files: Simple-8b coded ids of a corpus in document order.

A corpus is a folder with one file per range of doc_id and a ``manifest``
table. A file holds the words of its blocks, then an index: the documents' ids
and ends, and each block's first word, so that blocks decode independently and
each in a few array operations. The last 32 bytes give the index's sizes.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm import simple8b
from wayfarer.llm.text import slices, split_blobs
from wayfarer.llm.tokens import tokenizer_file, word_encoder
from wayfarer.session import run_folder, ship_package
from wayfarer.sources.tables import read_table

BLOCK_IDS = 1 << 16
MAGIC = 0x5338424944530001  # marks the end of a complete file


class IdFileWriter:
    """Write one file of documents' ids, block by block."""

    def __init__(self, sink):
        self.sink, self.rest, self.words = sink, np.zeros(0, np.uint32), 0
        self.doc_ids: list[int] = []
        self.sizes: list[int] = []
        self.blocks: list[int] = []

    def add(self, doc_ids: list[int], ids: list[np.ndarray]) -> None:
        self.doc_ids += doc_ids
        self.sizes += map(len, ids)
        self.rest = np.concatenate([self.rest, *ids])
        whole = len(self.rest) // BLOCK_IDS * BLOCK_IDS
        for at in range(0, whole, BLOCK_IDS):
            self.block(self.rest[at:at + BLOCK_IDS])
        self.rest = self.rest[whole:]

    def block(self, ids: np.ndarray) -> None:
        words = simple8b.encode(ids).astype("<u8")
        self.blocks.append(self.words)
        self.words += len(words)
        self.sink.write(words.tobytes())

    def close(self) -> int:
        if len(self.rest):
            self.block(self.rest)
        ends = np.cumsum(self.sizes, dtype="<i8")
        self.sink.write(np.array(self.doc_ids, "<i8").tobytes() + ends.tobytes() + np.array(self.blocks, "<i8").tobytes())
        self.sink.write(np.array([len(ends), len(self.blocks), self.words, MAGIC], "<u8").tobytes())
        return int(ends[-1]) if len(ends) else 0


def write_id_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` of all documents and write the ids in ascending doc_id order.

    ``end_id`` follows each document. A null text counts as empty, a null
    doc_id is refused, documents with equal ids stand side by side. Tasks write
    under a name of their own and then rename, so a repeated task replaces its
    file whole. ``path`` is a folder that all executors reach, on any file
    system that Arrow opens.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        encoder = word_encoder(tokenizer)
        store, folder = pafs.FileSystem.from_uri(path)
        name = f"part-{TaskContext.get().partitionId():06d}.ids"
        store.create_dir(folder, recursive=True)
        own = f"{folder}/.{name}-{uuid.uuid4().hex}"
        with store.open_output_stream(own) as sink:
            writer = IdFileWriter(sink)
            for part in slices(batches):
                writer.add(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist(), end_id))
            tokens = writer.close()
        if writer.doc_ids:
            store.move(own, f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "tokens": [tokens]})
        else:
            store.delete_file(own)

    ordered = (docs.select(F.coalesce("doc_id", F.raise_error("a document has no doc_id").cast("long")).alias("doc_id"),
                           "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(run, "file STRING, tokens BIGINT").write.parquet(f"{path}/manifest")


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token-id corpus: doc_id, ``start`` (ids before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers as bytes.
    """
    ship_package(spark)
    # One row per file: small, whatever the corpus holds.
    files = spark.read.parquet(f"{path}/manifest")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def run(batches):
        store, folder = pafs.FileSystem.from_uri(path)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{folder}/{row['file']}") as source:
                    yield from documents(source, row["first"])

    # One task for each file, whose number a writer's tasks have set.
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(run, "doc_id BIGINT, start BIGINT, ids BINARY")


def documents(source, first: int):
    """Arrow batches of one file's documents, decoded a few blocks at a time."""
    size = source.size()
    source.seek(size - 32)
    n_docs, n_blocks, n_words, magic = np.frombuffer(source.read(32), "<u8").tolist()
    if magic != MAGIC:
        raise ValueError("not a complete token-id file")
    source.seek(n_words * 8)
    index = np.frombuffer(source.read(), "<i8")
    doc_ids, ends, blocks = index[:n_docs], index[n_docs:2 * n_docs], index[2 * n_docs:2 * n_docs + n_blocks]
    limits = np.append(blocks, n_words)
    total = int(ends[-1])
    starts = np.append(0, ends[:-1])
    rest, done, doc = np.zeros(0, np.uint32), 0, 0
    source.seek(0)
    for b in range(n_blocks):
        words = np.frombuffer(source.read(int(limits[b + 1] - limits[b]) * 8), "<u8")
        ids = simple8b.decode(words, min(BLOCK_IDS, total - b * BLOCK_IDS)).astype("<u4")
        rest = np.concatenate([rest, ids])
        upto = int(np.searchsorted(ends, done + len(rest), side="right"))
        if upto > doc and (len(rest) > 16 * BLOCK_IDS or b == n_blocks - 1):
            used = int(ends[upto - 1]) - done
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids[doc:upto]), pa.array(starts[doc:upto] + first),
                 split_blobs(rest[:used], starts[doc:upto] - done)], names=["doc_id", "start", "ids"])
            rest, done, doc = rest[used:], done + used, upto


def documents_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to token-id files and list the documents read back from them."""
    path = run_folder(spark, "token_ids")
    write_id_files(read_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_id_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) DIV 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
