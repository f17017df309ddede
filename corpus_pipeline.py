"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of the
input tables, and its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import decontamination, packing, repeats, simhash, tokens, toxicity
from wayfarer.session import materialize, run_folder
from wayfarer.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the toxicity classifier, learnt from the labelled ones, accepts."""
    model = toxicity.train(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest doc_id.

    Texts that share a doc_id are documents of their own, and documents without
    doc_id give way to others. Rows equal in doc_id and text stay once: the
    first by their other columns.
    """
    key = F.xxhash64("doc_id", "text")
    rows = docs.groupBy(key.alias("_key"), "doc_id").agg(F.count("*").alias("n"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    members = materialize(groups.select(F.col("doc_id").alias("_key"), "component_id").distinct().join(rows, "_key"))
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "_key")).alias("first")).select("first._key")
    left = docs.withColumn("_key", key).join(members.join(first, "_key", "left_anti").select("_key"), "_key", "left_anti")
    repeated = members.where("n > 1").select("_key")
    if repeated.isEmpty():
        return left.select(docs.columns)
    row = F.struct(*docs.columns)
    once = left.join(repeated, "_key", "left_semi").groupBy("_key").agg(F.min_by(row, F.to_json(row)).alias("row"))
    return left.join(repeated, "_key", "left_anti").select(docs.columns).unionByName(once.select("row.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes."""
    cut = repeats.remove_repeats(docs)
    return cut.where("n_removed = 0 OR n_removed < n_words").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024."""
    return packing.pack_examples(docs, tokens.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the packed pieces."""
    docs, folder = read_table(spark, root, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
