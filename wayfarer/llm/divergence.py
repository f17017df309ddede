"""How far the sources of a language differ in their words.

Each source of a language is compared with every other source, and with the
language as a whole, by a chi-square divergence of smoothed word shares. The
table (source, source, word) is cut into cells, each of which a task computes
from the slices of the sources and words that it covers; the cells of two
sources are then added up. All arithmetic is on whole numbers, so results do
not depend on how the work was split.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.text import slices
from wayfarer.operators.relational import bounded_lookup
from wayfarer.session import run_folder, ship_package
from wayfarer.sources.tables import read_table

# A word is a run of letters A to Z and of characters beyond ASCII; only A to Z are lower-cased.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
MIN_DOCS = 3
SHARE_UNIT = 1_000_000_000
TOP_TERMS = 200

# Sources and words per cell, about: a cell holds its shares as one dense table.
GROUP_BLOCK = 32
TERM_BLOCK = 8192
# Distinct (source, word) pairs that a task counts before it hands them on.
COUNTED_TERMS = 400_000

GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each word per language and source.

    Null languages, sources and texts count as empty. Every source also has a
    row without term, so that sources without words are known.
    """
    ship_package(docs.sparkSession)

    def rows(counts, repeats):
        for (lang, source), terms in counts.items():
            again = repeats[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(terms) + 1)), pa.array([source] * (len(terms) + 1)),
                 pa.array([None, *terms], pa.binary()).cast(pa.string()), pa.array([0, *terms.values()], pa.int64()),
                 pa.array([0, *(n - again[term] for term, n in terms.items())], pa.int64())], names=[*GROUP, "term", "n", "docs"])

    def count(batches):
        # Most words occur once in a document, so only the other occurrences are counted apart.
        counts, repeats = defaultdict(Counter), defaultdict(Counter)
        for part in slices(batches):
            for lang, source, text in zip(*(part.column(c).to_pylist() for c in (*GROUP, "text"))):
                words = text.encode().translate(FOLDED).split()
                counts[lang, source].update(words)
                again = repeats[lang, source]
                for term, n in Counter(words).items():
                    if n > 1:
                        again[term] += n - 1
            if sum(map(len, counts.values())) > COUNTED_TERMS:
                yield from rows(counts, repeats)
                counts.clear()
                repeats.clear()
        yield from rows(counts, repeats)

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    counted = texts.mapInArrow(count, "lang STRING, source STRING, term STRING, n BIGINT, docs BIGINT")
    return counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def kept_terms(counts: DataFrame) -> DataFrame:
    """The counts of words that occur in ``MIN_DOCS`` documents of their language or more.

    ``lang_n`` is the word's count in the whole language, ``first`` marks one
    row of each word. Rows without term stay.
    """
    word = Window.partitionBy("lang", "term")
    kept = counts.select(*GROUP, "term", "n", F.sum("docs").over(word).alias("_docs"), F.sum("n").over(word).alias("lang_n"),
                         (F.row_number().over(word.orderBy("source")) == 1).alias("first"))
    return kept.where(F.col("term").isNull() | (F.col("_docs") >= MIN_DOCS)).drop("_docs")


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a word, in units of 1 / ``SHARE_UNIT``, and 1 at least."""
    scaled = (n + 1).cast("decimal(20,0)") * F.lit(SHARE_UNIT).cast("decimal(10,0)")
    whole = F.call_function("div", scaled, F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)"))
    return F.when(terms > 0, 1 + whole).otherwise(F.lit(1))


def with_shares(kept: DataFrame) -> DataFrame:
    """``kept`` with the share of each word in its source (``p``) and language (``q``).

    ``p0`` is the share of a word that the source lacks, ``terms`` the number
    of words kept for the language and ``sources`` that of its sources.
    """
    sources = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"), F.count_if(F.col("first") & F.col("term").isNotNull()).alias("_first"))
    langs = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("_first").alias("terms"), F.count("*").alias("sources"))
    known = sources.drop("_first").join(langs, "lang")
    shared = kept.join(bounded_lookup(known), GROUP)
    terms = F.col("terms")
    return shared.select(*GROUP, "term", "n", "terms", "sources", share(F.col("n"), F.col("total"), terms).alias("p"),
                         share(F.col("lang_n"), F.col("lang_total"), terms).alias("q"),
                         share(F.lit(0), F.col("total"), terms).alias("p0"))


def telling_terms(shared: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """The words that set a source apart from its language most, up to ``top``."""
    more = shared.where("term IS NOT NULL AND n > 0 AND p > q")
    best = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    scored = more.select(*GROUP, F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def block(column: str, size: Column, width: int) -> Column:
    """Which of the blocks of about ``width`` values a value falls into, of ``size`` values in all."""
    return F.pmod(F.xxhash64(column), F.ceil(size / width)).cast("int")


def dealt_to_cells(shared: DataFrame) -> DataFrame:
    """One row per word of a source and cell (``i``, ``j``, ``k``) that needs it.

    ``i`` <= ``j`` are blocks of sources and ``k`` is a block of words. A
    source's row without term goes to all cells of its block.
    """
    word_blocks = F.greatest(F.ceil(F.col("terms") / TERM_BLOCK), F.lit(1)).cast("int")
    placed = shared.select(*GROUP, "term", "p", "p0", "terms", block("source", F.col("sources"), GROUP_BLOCK).alias("b"),
                           F.ceil(F.col("sources") / GROUP_BLOCK).cast("int").alias("blocks"),
                           F.when(F.col("term").isNull(), F.sequence(F.lit(0), word_blocks - 1)).otherwise(
                               F.array(F.pmod(F.xxhash64("term"), word_blocks).cast("int"))).alias("ks"))
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *GROUP, "term", "p", "p0", "terms", "b", F.least("b", "other").alias("i"), F.greatest("b", "other").alias("j"),
        F.explode("ks").alias("k"))


def cell_divergences(cell: pa.Table) -> pa.Table:
    """Divergences of all pairs of sources in one cell, over the words that occur in it.

    ``covered`` counts these words; the others have the shares ``p0`` and
    ``q0`` in the two sources.
    """
    heads = cell.filter(cell["term"].is_null())
    names, blocks, p0 = heads["source"].to_pylist(), heads["b"].to_numpy(), heads["p0"].to_numpy()
    words = cell.filter(cell["term"].is_valid())
    codes = words["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(p0[:, None], len(codes.dictionary), axis=1)
    row = {name: i for i, name in enumerate(names)}
    shares[[row[s] for s in words["source"].to_pylist()], codes.indices.to_numpy()] = words["p"].to_numpy()
    i, j = cell["i"][0].as_py(), cell["j"][0].as_py()
    found = []
    for a, p in enumerate(shares):
        others = np.flatnonzero(blocks != blocks[a] if i != j else np.arange(len(names)) != a)
        q = shares[others]
        sums = ((p - q) ** 2 // q).sum(axis=1)
        found += [(names[a], names[b], int(v), int(p0[a]), int(p0[b])) for b, v in zip(others, sums)]
    source, item, value, own, other = zip(*found) if found else [()] * 5
    n = len(found)
    return pa.table({"lang": pa.array([cell["lang"][0].as_py()] * n, pa.string()), "source": pa.array(source, pa.string()),
                     "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64()),
                     "covered": pa.array([shares.shape[1]] * n, pa.int64()), "p0": pa.array(own, pa.int64()),
                     "q0": pa.array(other, pa.int64()), "terms": pa.array([cell["terms"][0].as_py()] * n, pa.int64())})


def source_divergences(shared: DataFrame) -> DataFrame:
    """Divergence of every source from each other source of its language, greatest first."""
    cells = dealt_to_cells(shared).groupBy("lang", "i", "j", "k").applyInArrow(
        cell_divergences, "lang STRING, source STRING, item STRING, value BIGINT, covered BIGINT, p0 BIGINT, q0 BIGINT, terms BIGINT")
    summed = cells.groupBy(*GROUP, "item", "p0", "q0", "terms").agg(F.sum("value").alias("value"), F.sum("covered").alias("covered"))
    rest = F.expr("(terms - covered) * ((p0 - q0) * (p0 - q0) div q0)")
    ranked = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return summed.select(*GROUP, "item", (F.col("value") + rest).alias("value")).withColumn("rank", F.row_number().over(ranked))


def audit_sources(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Divergences between sources (part ``pair``) and the words that set each source apart (part ``term``).

    Returns lang, source, part, item, value and rank. Null languages, sources
    and texts count as empty text; repeated rows count as documents of their
    own; other columns are ignored. A source without words is compared like
    any other, and a language with no kept word has only zeros.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "divergence")
    kept_terms(term_counts(docs)).write.parquet(folder)
    shared = with_shares(spark.read.parquet(folder))
    parts = {"pair": source_divergences(shared), "term": telling_terms(shared, top)}
    pairs, terms = [df.select(*GROUP, F.lit(name).alias("part"), "item", "value", "rank") for name, df in parts.items()]
    return pairs.unionByName(terms)


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which sources of the documents differ most, and by which words."""
    return audit_sources(read_table(spark, root, "documents"))
