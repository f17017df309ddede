"""Removing passages that an earlier document already holds, by hashes of word windows.

Every run of ``window`` words is carried as one 64-bit hash. Runs are dealt into
groups by their first words: by one word where few runs begin with it, by three
or by the whole window where many do, so that each group fits in a task's
memory. Within a group the hashes are sorted, and of equal ones the smallest
document keeps the passage. Neighbouring windows join up to whole repeats when
they are cut from the text. Hashes are not compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wayfarer.llm.text import map_text, path_labels, slices, split_blobs, word_hashes, words_of
from wayfarer.session import ship_package
from wayfarer.sources.tables import read_table

WINDOW = 13
# Suffixes in one group, about 50 bytes each while its subtree is built.
GROUP_SUFFIXES = 2_000_000
# Words of the documents that are cut in one go.
BUCKET_SUFFIXES = 500_000
PREFIX_WORDS = (1, 3)
BUCKETS = 1 << 14


def suffixes(part: pa.RecordBatch, window: int):
    """Word hashes of a slice's documents end to end, and where a whole window starts.

    Documents without doc_id are left out; the others stand in order of it.
    """
    ids = part.column("doc_id").to_numpy(zero_copy_only=False)
    texts = part.column("text").to_pylist()
    if part.column("doc_id").null_count:
        known = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        ids, texts = ids[known].astype(np.int64), [t for t, k in zip(texts, known) if k]
    order = np.argsort(ids, kind="stable")
    hashes = [word_hashes(words_of(texts[i])) for i in order]
    sizes = np.array([len(h) for h in hashes], np.int64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())
    return (np.concatenate([np.zeros(0, np.uint64), *hashes]), np.repeat(ids[order], sizes),
            np.flatnonzero(left >= window))


def buckets(hashes: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    return (path_labels(hashes, words)[starts] >> np.uint64(50)).astype(np.int64)


def bucket_of(doc_id, buckets: int):
    """The bucket in which a document meets its repeats; for Spark columns and arrays alike."""
    if isinstance(doc_id, np.ndarray):
        return (doc_id ^ (doc_id >> 16)) % buckets
    return F.pmod(doc_id.bitwiseXOR(F.shiftright(doc_id, 16)), F.lit(buckets))


def prefix_groups(docs: DataFrame, window: int, group_suffixes: int):
    """Plan the groups from the number of suffixes behind every prefix, over all documents.

    Returns the number of suffixes and three arrays: for each bucket of one-word prefixes, its group or -1 where it is
    too large; then for the longer prefixes the first group and the number of
    groups that the whole window decides between.
    """
    def count(batches):
        totals = np.zeros((len(PREFIX_WORDS), BUCKETS), np.int64)
        for part in slices(batches):
            hashes, _, starts = suffixes(part, window)
            if len(starts):
                totals += [np.bincount(buckets(hashes, starts, w), minlength=BUCKETS) for w in PREFIX_WORDS]
        level, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_pydict({"level": level, "bucket": bucket, "n": totals[level, bucket]})

    totals = np.zeros((len(PREFIX_WORDS), BUCKETS), np.int64)
    counted = docs.mapInArrow(count, "level BIGINT, bucket BIGINT, n BIGINT").groupBy("level", "bucket").sum("n")
    for level, bucket, n in counted.collect():  # one number per bucket at most
        totals[level, bucket] = n
    short, long = totals
    small = np.where(short <= group_suffixes, short, 0)
    group = np.where(short <= group_suffixes, np.cumsum(small) // group_suffixes, -1)
    # Long prefixes: small ones share a group, large ones get several.
    ways = np.maximum(1, -(-long // group_suffixes))
    small = np.where(ways == 1, long, 0)
    shared = np.cumsum(small) // group_suffixes
    own = shared[-1] + 1 + np.cumsum(np.where(ways > 1, ways, 0)) - ways
    first = group.max() + 1 + np.where(ways == 1, shared, own)
    return int(short.sum()), group, first, ways


def repeated_labels(docs: DataFrame, window: int, group_suffixes: int) -> tuple[DataFrame, int]:
    """The labels of each document's windows that also start in a document with a smaller doc_id.

    They come in rows of many documents, one row for each group and bucket of
    documents, and with the number of buckets.
    """
    total, short, first, ways = prefix_groups(docs, window, group_suffixes)
    n_groups = int((first + ways).max())
    n_buckets = total // BUCKET_SUFFIXES | 1

    def send(part):
        hashes, ids, starts = suffixes(part, window)
        labels, ids = path_labels(hashes, window)[starts] if len(starts) else np.zeros(0, np.uint64), ids[starts]
        # Within the slice, only a label's first document still has to be
        # compared with others; later ones are known to repeat it.
        _, at, which = np.unique(labels, return_index=True, return_inverse=True)
        later = ids > ids[at][which]
        once = np.zeros(len(labels), bool)
        once[at] = True
        keep = np.flatnonzero(later | once)
        if not len(keep):
            return None
        labels, ids, later, starts = labels[keep], ids[keep], later[keep], starts[keep]
        group = short[buckets(hashes, starts, PREFIX_WORDS[0])]
        long = buckets(hashes, starts, PREFIX_WORDS[1])
        group = np.where(group < 0, first[long] + (labels % ways[long].astype(np.uint64)).astype(np.int64), group)
        group = np.where(later, -1 - ids % n_groups, group)
        order = np.argsort(group, kind="stable")
        group, labels, ids = group[order], labels[order], ids[order]
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        runs = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (group[1:] != group[:-1])))
        run_heads = np.searchsorted(runs, heads)
        return pa.RecordBatch.from_arrays(
            [pa.array(group[heads]), split_blobs(labels, heads), split_blobs(ids[runs], run_heads),
             split_blobs(np.diff(np.append(runs, len(ids))).astype(np.int32), run_heads)],
            names=["group", "labels", "doc_ids", "sizes"])

    def subtree(table: pa.Table) -> pa.Table:
        labels, ids, sizes = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
                              for c, kind in (("labels", np.uint64), ("doc_ids", np.int64), ("sizes", np.int32)))
        ids = np.repeat(ids, sizes)
        if table.column("group")[0].as_py() >= 0:
            order = np.lexsort((ids, labels))
            labels, ids = labels[order], ids[order]
            heads = np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))
            later = ids > np.repeat(ids[heads], np.diff(np.append(heads, len(ids))))
            labels, ids = labels[later], ids[later]
        bucket = bucket_of(ids, n_buckets)
        order = np.lexsort((ids, bucket))  # equal ids side by side also compress well
        labels, ids, bucket = labels[order], ids[order], bucket[order]
        heads = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(ids)])
        return pa.table({"bucket": bucket[heads], "labels": split_blobs(labels, heads), "doc_ids": split_blobs(ids, heads)})

    sent = map_text(docs, send, "group BIGINT, labels BINARY, doc_ids BINARY, sizes BINARY")
    return sent.groupBy("group").applyInArrow(subtree, "bucket BIGINT, labels BINARY, doc_ids BINARY"), n_buckets


def without(text: str | None, repeated: np.ndarray, window: int, keep_layout: bool):
    """The text without its repeated windows, its number of words and how many were cut."""
    words = words_of(text)
    gone = np.zeros(len(words) + 1, np.int64)
    if len(repeated) and len(words) >= window:
        hits = np.flatnonzero(np.isin(path_labels(word_hashes(words), window), repeated))
        np.add.at(gone, hits, 1)
        np.add.at(gone, hits + window, -1)
    gone = np.cumsum(gone)[:-1] > 0
    removed = int(gone.sum())
    if not removed:
        return (text if keep_layout else b" ".join(words).decode()), len(words), 0
    if not keep_layout:
        return b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode(), len(words), removed
    raw = text.encode()
    space = np.isin(np.frombuffer(raw, np.uint8), [9, 10, 11, 12, 13, 32])
    starts = np.append(np.flatnonzero(~space & np.append(True, space[:-1])), len(raw))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
    return b"".join(raw[starts[a]:starts[b]] for a, b in edges.reshape(-1, 2)).decode(), len(words), removed


def remove_repeats(docs: DataFrame, window: int = WINDOW, keep_layout: bool = True,
                   group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Cut out every passage of ``window`` or more words that a document with a smaller doc_id holds.

    Words are separated by ASCII white space and compared exactly. Documents
    are judged on the input, not on what is left of the others; repeats within
    one document stay. Returns the columns of ``docs`` with the shortened text
    (``keep_layout=False`` joins the kept words by single spaces), and
    ``n_words`` and ``n_removed``, which replace columns of those names.

    Null texts count as empty and stay null when the layout is kept. Rows
    without doc_id are returned whole and do not count as a source; rows with
    equal doc_id are not repeats of each other.
    """
    ship_package(docs.sparkSession)
    columns = [f for f in docs.schema.fields if f.name not in ("n_words", "n_removed")]
    names = [f.name for f in columns]
    schema = StructType([*columns, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    repeated, n_buckets = repeated_labels(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), window,
                                          group_suffixes)

    def cut(part: pa.Table, found: pa.Table) -> pa.Table:
        labels, ids = (np.frombuffer(b"".join(found.column(c).to_pylist()), kind)
                       for c, kind in (("labels", np.uint64), ("doc_ids", np.int64)))
        order = np.argsort(ids, kind="stable")
        labels, ids = labels[order], ids[order]
        own = np.array([i or 0 for i in part.column("doc_id").to_pylist()], np.int64)
        known = part.column("doc_id").is_valid().to_pylist()
        ends = zip(np.searchsorted(ids, own).tolist(), np.searchsorted(ids, own, side="right").tolist(), known)
        rows = [without(t, labels[a:b if k else a], window, keep_layout)
                for t, (a, b, k) in zip(part.column("text").to_pylist(), ends)]
        texts, words, removed = zip(*rows) if rows else ([], [], [])
        new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(words, pa.int64()),
               "n_removed": pa.array(removed, pa.int64())}
        return pa.table({n: new[n] if n in new else part.column(n) for n in schema.names})

    # Rows without doc_id have no repeats and go to any bucket.
    place = bucket_of(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")), n_buckets)
    return (docs.select(*names).groupBy(place.alias("bucket_of_document"))
            .cogroup(repeated.groupBy("bucket")).applyInArrow(cut, schema))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words earlier documents hold and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs, keep_layout=False).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
