"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.text import map_text
from wayfarer.session import materialize, ship_package
from wayfarer.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints in one search group; larger groups are split by further bits, up
# to MAX_SPLITS times. A group then shares 37 of the 64 bits.
GROUP_ROWS = 20_000
MAX_SPLITS = 3
# Pairs of fingerprint and index node examined at once in a task.
FRONTIER = 2_000_000
FAN_OUT = 8


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, lower-casing A-Z only."""
    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    spans = map(slice, starts[:len(found) - words + 1].tolist(), ends[words - 1:].tolist())
    hashes = [xxhash.xxh64_intdigest(joined[span], 42) for span in spans]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint (as a signed long) of every document's whole text."""
    def one(part):
        values = np.array([fingerprint(t, words) for t in part.column("text").to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values.view(np.int64))],
                                          names=["doc_id", "bits"])

    return map_text(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), one, "doc_id BIGINT, bits BIGINT")


def parts_of(mask: int, pieces: int) -> list[int]:
    """Split the bits outside ``mask`` into ``pieces`` and add each piece to it."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in piece) for piece in np.array_split(free, min(pieces, len(free)))]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def search_groups(nodes: DataFrame, max_bits: int, group_rows: int) -> DataFrame:
    """Put fingerprints into groups so that every close pair shares one.

    With ``max_bits`` differences at most, one of ``max_bits + 1`` equal parts
    of the bits agrees. A group that is still too large is split in the same
    way by its other bits; no pair is lost. Returns ``mask``, ``key`` (the
    bits that the group shares), ``bits`` and ``node``.
    """
    done, masks, splits = None, [0], 0
    rest = nodes.select(F.lit(0).cast("long").alias("mask"), "bits", "node")
    while True:
        splits += 1
        finer = {m: parts_of(m, max_bits + 1) for m in masks}
        masks = sorted({m for parts in finer.values() for m in parts})
        by_mask = F.create_map(*[x for m, parts in finer.items() for x in
                                 (F.lit(signed(m)), F.array(*[F.lit(signed(p)) for p in parts]))])
        rest = rest.select(F.explode(by_mask[F.col("mask")]).alias("mask"), "bits", "node")
        rest = rest.withColumn("key", F.col("mask").bitwiseAND(F.col("bits")))
        if splits < MAX_SPLITS:
            large = materialize(rest.groupBy("mask", "key").count().where(F.col("count") > group_rows).drop("count"))
        if splits == MAX_SPLITS or large.isEmpty():
            return rest if done is None else done.unionByName(rest)
        small = rest.join(large, ["mask", "key"], "left_anti")
        done = small if done is None else done.unionByName(small)
        rest = materialize(rest.join(large, ["mask", "key"], "left_semi"))


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the Gray code's order."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over fingerprints, one tree for each group.

    Fingerprints stand in Gray order, so neighbours share many bits. Up to
    ``FAN_OUT`` neighbours form a node, which keeps the bits that all of them
    share as a mask and a value; a node's children only add the bits that it
    lacks. A search adds up the differences from the root down and leaves a
    whole group out as soon as they exceed the limit.
    """

    def __init__(self, group: np.ndarray, bits: np.ndarray):
        n = len(bits)
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:n])
        self.sizes = np.diff(np.append(first, n))
        self.owner = np.repeat(np.arange(len(first)), self.sizes)
        full = np.uint64(2**64 - 1)
        # For each level from the leaves up: first row, mask, value and first child of each node.
        rows, group_of = np.arange(n), self.owner
        self.levels = [(rows, np.full(n, full), bits, None)]
        ones, some, width = bits, bits, 1
        place = rows - first[self.owner]
        while width < self.sizes.max(initial=0):
            width *= FAN_OUT
            head = np.flatnonzero(place[rows] % width == 0)
            ones, some = np.bitwise_and.reduceat(ones, head), np.bitwise_or.reduceat(some, head)
            rows, group_of = rows[head], group_of[head]
            mask = ones | ~some
            self.levels.append((rows, mask, ones & mask, np.append(head, len(self.levels[-1][0]))))

    def close_pairs(self, bits: np.ndarray, limit: int, label: np.ndarray):
        """Pairs of rows (i < j) of a group that differ in at most ``limit`` bits, in batches.

        ``label`` names the component of each row; the caller keeps it up to
        date between batches. Pairs within one component are left out, which
        keeps a dense cluster from costing the square of its size.
        """
        load = np.cumsum(self.sizes[self.owner])
        top_rows = self.levels[-1][0]
        root = np.searchsorted(top_rows, np.arange(len(bits)), side="right") - 1
        start = 0
        while start < len(bits):
            stop = max(start + 1, int(np.searchsorted(load, load[start] + FRONTIER)))
            query = np.arange(start, stop)
            node, apart, seen = root[query], np.zeros(len(query), np.int64), np.zeros(len(query), np.uint64)
            for level in range(len(self.levels) - 1, -1, -1):
                rows, mask, value, children = self.levels[level]
                fresh = mask[node] & ~seen
                apart = apart + np.bitwise_count((bits[query] ^ value[node]) & fresh)
                last = np.append(rows, len(bits))[node + 1] - 1
                low, high = (f.reduceat(label, rows) for f in (np.minimum, np.maximum))
                known = (low[node] == high[node]) & (low[node] == label[query])
                kept = (apart <= limit) & (last > query) & ~known
                query, node, apart, seen = query[kept], node[kept], apart[kept], mask[node[kept]]
                if level:
                    counts = children[node + 1] - children[node]
                    steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                    node = np.repeat(children[node], counts) + steps
                    query, apart, seen = (np.repeat(x, counts) for x in (query, apart, seen))
            yield query, node
            start = stop


def group_links(groups: DataFrame, max_bits: int) -> DataFrame:
    """Link each fingerprint's node to one close node of its group, keeping what is connected connected."""
    def link(key, bits, node):
        order = np.lexsort((gray_rank(bits), key))
        key, bits, node = key[order], bits[order], node[order]
        label = np.arange(len(bits))
        for a, b in GrayIndex(key, bits).close_pairs(bits, max_bits, label):
            while len(a):
                low = np.minimum(label[a], label[b])
                np.minimum.at(label, label[a], low)
                np.minimum.at(label, label[b], low)
                while (label[label] != label).any():
                    label[:] = label[label]
                apart = label[a] != label[b]
                a, b = a[apart], b[apart]
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], names=["a", "b"])

    def run(batches):
        # Rows arrive sorted by group; a group that goes on in the next batch waits for it.
        held = []
        for batch in batches:
            held.append(np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("group", "bits", "node")]))
            if sum(x.shape[1] for x in held) < 100_000:
                continue
            rows = np.concatenate(held, axis=1)
            cut = int(np.flatnonzero(rows[0] == rows[0, -1])[0])
            if cut:
                yield link(rows[0, :cut], rows[1, :cut].view(np.uint64), rows[2, :cut])
            held = [rows[:, cut:]]
        if held:
            rows = np.concatenate(held, axis=1)
            yield link(rows[0], np.ascontiguousarray(rows[1]).view(np.uint64), rows[2])

    # Two groups whose hashes agree are searched as one, which only costs time.
    sorted_groups = (groups.select(F.xxhash64("mask", "key").alias("group"), "bits", "node")
                     .repartition("group").sortWithinPartitions("group"))
    return sorted_groups.mapInArrow(run, "a BIGINT, b BIGINT")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    group_rows: int = GROUP_ROWS) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id that a chain of links reaches. A text without words
    has fingerprint zero, which is linked like any other; a null text counts
    as empty. Equal fingerprints are searched once. Repeated rows are returned
    each; a row without doc_id gets the component of the documents it equals,
    or null. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    found = materialize(fingerprints(docs, words))
    nodes = materialize(found.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"))
    links = group_links(search_groups(nodes, max_bits, group_rows), max_bits)
    roots = connected_components(links)
    labels = (nodes.join(roots, "node", "left")
              .select("bits", F.coalesce("component", "node").alias("component_id")))
    return found.join(labels, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
