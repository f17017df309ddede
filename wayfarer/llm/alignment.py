"""Which tokens of two tokenizers stand for the same bytes of a text.

The tokens of a text are rows of a 0/1 matrix whose columns are the text's
bytes. With such a matrix for either tokenizer, the product A·Bᵀ links every
token of A to the tokens of B that share bytes with it. Where tokens of both
end at one byte, the text can be cut without cutting a token; the pieces in
between are groups, and the product of the token-by-group matrices links the
tokens of one group.

Neither tokenizer merges across the start of a word, so a text's alignment is
that of its words, and each distinct word is aligned once per worker.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.text import slices, split_blobs
from wayfarer.llm.tokens import tokenizer_file, units
from wayfarer.session import run_folder, ship_package
from wayfarer.sources.tables import read_table

# Distinct words that a worker remembers, and bytes of text that it aligns at once.
KNOWN_WORDS = 400_000
SLICE_BYTES = 2 << 20
ENCODED_BYTES = 1 << 19


# Sparse 0/1 matrices ---------------------------------------------------------------------------

class Csr(NamedTuple):
    """Rows of a 0/1 matrix: row ``i`` has ones in the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``lengths[i]`` values, for each i in turn."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def blocks(ends: np.ndarray) -> Csr:
    """The matrix whose row ``i`` holds the columns from the end of row ``i - 1`` up to ``ends[i]``."""
    width = int(ends[-1]) if len(ends) else 0
    return Csr(np.concatenate([[0], ends]).astype(np.int64), np.arange(width), width)


def transpose(m: Csr) -> Csr:
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    order = np.argsort(m.columns, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(m.columns, minlength=m.width))])
    return Csr(starts, rows[order], len(m.starts) - 1)


def product(a: Csr, b: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of each entry of a·b that is not zero, in row order.

    Gustavson's scheme: a row of the product is the sum of the rows of ``b``
    that the row of ``a`` names.
    """
    rows = np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts))
    lengths = np.diff(b.starts)[a.columns]
    keys = np.repeat(rows, lengths) * b.width + b.columns[ranges(b.starts[a.columns], lengths)]
    if (keys[1:] < keys[:-1]).any():
        keys.sort()
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return *np.divmod(keys[new], max(b.width, 1)), np.diff(np.append(new, len(keys)))


class Alignment(NamedTuple):
    """Links between the tokens of two tokenizers, by their positions in the text."""

    overlaps: tuple[np.ndarray, np.ndarray, np.ndarray]  # token of A, token of B, bytes that they share
    grouped: tuple[np.ndarray, np.ndarray, np.ndarray]  # token of A, token of B, 1
    cuts: np.ndarray  # bytes at which tokens of both end


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """Align two token sequences of one text, given the byte at which each token ends."""
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    groups = [blocks(np.searchsorted(ends, cuts, side="right")) for ends in (a_ends, b_ends)]
    return Alignment(product(blocks(a_ends), transpose(blocks(b_ends))), product(transpose(groups[0]), groups[1]), cuts)


# Tokenizers ------------------------------------------------------------------------------------

def byte_symbols() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Printable characters of Latin-1 stand for themselves, the others follow
    from code point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level ``tokenizers`` file; ``pieces`` holds the bytes of each id."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        symbols, special = byte_symbols(), self.tokenizer.get_added_tokens_decoder()
        vocabulary = json.loads(self.tokenizer.to_str())["model"]["vocab"]
        self.pieces = [b""] * self.tokenizer.get_vocab_size()
        for token, i in vocabulary.items():
            if i not in special:
                self.pieces[i] = bytes(map(symbols.__getitem__, token))

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """A ``sentencepiece`` model that puts a space before each text; ``pieces`` holds the bytes of each id."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.pieces.append(bytes([int(piece[3:5], 16)]))
            elif self.model.is_control(i) or self.model.is_unknown(i):
                self.pieces.append(b"")
            else:
                self.pieces.append(piece.replace("▁", " ").encode())

    def encode(self, text: str) -> list[int]:
        """Ids of a text that begins with a space."""
        return self.model.encode(text[1:], num_threads=1)


def linkable_pairs(a: Sequence[bytes], b: Sequence[bytes]) -> np.ndarray:
    """All (id of A, id of B), as one number each, that can end at the same byte: one ends with the other.

    There are fewer of them than the two vocabularies have bytes, but for
    ids with equal bytes.
    """
    found = set()
    for first, second, swap in ((a, b, False), (b, a, True)):
        ids: dict[bytes, list[int]] = {}
        for i, piece in enumerate(second):
            if piece:
                ids.setdefault(piece, []).append(i)
        for i, piece in enumerate(first):
            for start in range(len(piece)):
                for j in ids.get(piece[start:], ()):
                    found.add(j << 32 | i if swap else i << 32 | j)
    return np.array(sorted(found), np.int64)


class WordAligner(dict):
    """Alignment of texts for two tokenizer files; maps each known word to its row in the tables below."""

    def __init__(self, a_path: str, b_path: str):
        super().__init__()
        self.a, self.b = ByteTokens(a_path), PieceTokens(b_path)
        self.sizes = [np.array(list(map(len, t.pieces))) for t in (self.a, self.b)]
        self.names = [list(map(str, range(len(t.pieces)))) for t in (self.a, self.b)]
        self.pairs = linkable_pairs(self.a.pieces, self.b.pieces)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.groups: list[str] = []
        # Per word: tokens of A and B, groups, pairs of tokens with common bytes and in one group.
        self.counts = [np.zeros((0, 5), np.int64)]
        self.links = [np.zeros(0, np.int32)]

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet, all in one text.

        A word that a tokenizer does not give back unchanged gets no tokens
        and -1 groups.
        """
        if not words:
            return
        # The tokenizers put their first space before a word that is not kept.
        text = "".join([" a", *words])
        raw = text.encode()
        ids = [t.encode(text) for t in (self.a, self.b)]
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        bounds = np.cumsum([2, *(len(w.encode()) for w in words)])
        exact = all(b"".join(map(t.pieces.__getitem__, i)) == raw for t, i in zip((self.a, self.b), ids))
        if not exact or not all(np.isin(bounds, e).all() for e in ends):
            if len(words) > 1:
                half = len(words) // 2
                self.learn(words[:half])
                self.learn(words[half:])
            else:
                self.add(words, [""], np.array([[0, 0, -1, 0, 0]]), np.zeros(0, np.int32))
            return
        self.store(words, bounds, ids, ends)

    def store(self, words, bounds, ids, ends) -> None:
        found = align(*ends)

        def per_word(byte_ends):
            return np.diff(np.searchsorted(byte_ends, bounds, side="right"))

        i, j, _ = found.overlaps
        together = ends[0][i] == ends[1][j]
        numbers = np.array(ids[0], np.int64)[i[together]] << 32 | np.array(ids[1], np.int64)[j[together]]
        inside = ends[0][i[together]] > bounds[0]
        counts = np.stack([per_word(ends[0]), per_word(ends[1]), per_word(found.cuts), per_word(ends[0][i]),
                           per_word(ends[0][found.grouped[0]])], axis=1)
        # The tokens of each group, as text; a group ends where its last token does.
        names = [[own[i] for i in tokens] for own, tokens in zip(self.names, ids)]
        at = [np.searchsorted(e, found.cuts, side="right").tolist() for e in ends]
        texts = [f"{','.join(names[0][a0:a1])}|{','.join(names[1][b0:b1])}"
                 for a0, a1, b0, b1 in zip([0, *at[0]], at[0], [0, *at[1]], at[1])]
        cut = np.searchsorted(found.cuts, bounds, side="right").tolist()
        self.add(words, [";".join(texts[g:h]) for g, h in zip(cut, cut[1:])], counts,
                 np.searchsorted(self.pairs, numbers[inside]).astype(np.int32))

    def add(self, words, groups, counts, links) -> None:
        self.update(zip(words, range(len(self), len(self) + len(words))))
        self.groups += groups
        self.counts.append(counts)
        self.links.append(links)

    def align_texts(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], pa.Array]:
        """Counts per text as in ``counts``, groups as text, and the numbers of the linked pairs."""
        if len(self) > KNOWN_WORDS:
            self.forget()
        found = [list(filter(None, units(" " + text))) if text else [] for text in texts]
        fresh = [word for word in dict.fromkeys(w for words in found for w in words) if word not in self]
        batch, size = [], 0
        for word in fresh:
            # White space at the end of a text would join the next word.
            if word[-1].isspace():
                self.learn([word])
                continue
            batch.append(word)
            size += len(word)
            if size > ENCODED_BYTES:
                self.learn(batch)
                batch, size = [], 0
        self.learn(batch)
        self.counts, self.links = [np.concatenate(self.counts)], [np.concatenate(self.links)]
        table, links = self.counts[0], self.links[0]
        rows = [list(map(self.__getitem__, words)) for words in found]
        for i, own in enumerate(rows):
            if own and (table[own, 2] < 0).any():
                rows[i] = []
        flat = np.array([r for own in rows for r in own], np.int64)
        ends = np.cumsum([0, *map(len, rows)])
        sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(table[flat], axis=0)])
        per_word = np.maximum(table[:, 2], 0)
        starts = np.cumsum(per_word) - per_word
        linked = links[ranges(starts[flat], per_word[flat])]
        return (np.diff(sums[ends], axis=0), [";".join(map(self.groups.__getitem__, own)) for own in rows],
                split_blobs(linked, sums[ends[:-1], 2]))


@functools.cache
def word_aligner(a_path: str, b_path: str) -> WordAligner:
    """The aligner of this worker process, kept between tasks."""
    return WordAligner(a_path, b_path)


# Operator --------------------------------------------------------------------------------------

COUNTS = ["n_a", "n_b", "n_groups", "n_overlaps", "n_grouped"]


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align the tokens of two tokenizer files over every document's whole text.

    Both tokenizers read a space and the text. ``groups`` lists the ids of A
    and B in each group, as in ``a1,a2|b1;a3|b2,b3``; ``links`` holds, for each
    pair of tokens that end together, the number of its id pair in
    ``linkable_pairs``, as 32-bit integers. ``n_overlaps`` counts the pairs that
    share bytes and ``n_grouped`` those in one group. A text that is null or
    empty, or that a tokenizer changes, has no tokens. Repeated rows and null
    ids stay, other columns are dropped.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        aligner = word_aligner(a_path, b_path)
        for part in slices(batches, limit=SLICE_BYTES):
            counts, groups, links = aligner.align_texts(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, counts.T.copy()), pa.array(groups, pa.string()),
                                              links], names=["doc_id", *COUNTS, "groups", "links"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id BIGINT, " + ", ".join(f"{c} BIGINT" for c in COUNTS) + ", groups STRING, links BINARY")


def pair_counts(aligned: DataFrame, pairs: int) -> np.ndarray:
    """How often each linkable pair is linked in all documents; ``pairs`` is their number."""
    def count(batches):
        total = np.zeros(pairs, np.int64)
        for batch in batches:
            for blob in batch.column("links"):
                total += np.bincount(np.frombuffer(blob.as_buffer(), np.int32), minlength=pairs)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["pair", "n"])

    # One row per pair at most: the vocabularies bound what reaches the driver.
    summed = aligned.select("links").mapInArrow(count, "pair BIGINT, n BIGINT").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(pairs, np.int64)
    total[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return total


def score_links(aligned: DataFrame, pairs: np.ndarray) -> DataFrame:
    """``aligned`` with how usual its links are in all documents, in place of the links.

    ``count_sum`` adds up, over a document's links, how often the pair is
    linked; ``n_best`` counts the links whose id of B is linked to no other id of A more often.
    """
    spark = aligned.sparkSession
    total, b_ids = pair_counts(aligned, len(pairs)), pairs & 0xFFFFFFFF
    highest = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b_ids, total)
    shared = spark.sparkContext.broadcast((total, total == highest[b_ids]))
    kept = [c for c in aligned.columns if c != "links"]

    def score(batches):
        total, best = shared.value
        for batch in batches:
            links = [np.frombuffer(blob.as_buffer(), np.int32) for blob in batch.column("links")]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array([len(own) for own in links], pa.int64()),
                 pa.array([int(best[own].sum()) for own in links], pa.int64()),
                 pa.array([int(total[own].sum()) for own in links], pa.int64())], names=[*kept, "n_links", "n_best", "count_sum"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(score, f"{types}, n_links BIGINT, n_best BIGINT, count_sum BIGINT")


def document_alignments(spark: SparkSession, root: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document."""
    a_path, b_path = a_path or tokenizer_file("byte_bpe_50k.json"), b_path or tokenizer_file("piece_bpe_32k.model")
    folder = run_folder(spark, "alignment")
    aligned = align_tokens(read_table(spark, root, "documents"), a_path, b_path)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned.select("doc_id", *COUNTS, digest, "links").write.option("compression", "zstd").parquet(folder)
    return score_links(spark.read.parquet(folder), linkable_pairs(ByteTokens(a_path).pieces, PieceTokens(b_path).pieces))
