"""Recognising whole licence texts by a digest of their canonical form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.licence_texts import published_forms

# Spellings that do not change a licence, and the form used for the digest.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "sub licence": "sublicense", "copyright owner": "copyright holder", "copyright owners": "copyright holders",
    "organisation": "organization", "authorised": "authorized", "recognised": "recognized", "favour": "favor",
    "whilst": "while", "noninfringement": "non infringement", "merchantibility": "merchantability",
    "per cent": "percent", "acknowledgement": "acknowledgment", "behaviour": "behavior", "programme": "program",
}
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n©]*(?:(?:copyright|\(c\)|©)[^\n]*(?:\d{4}|\(c\)|©)[^\n]*|all rights reserved\.?[ \t\r]*)$"

# One without a year or sign. It is told from a wrapped sentence by its capital and the blank or copyright line after it.
BARE_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*Copyright:?[ \t]+(?!(?i:notice|holder|owner|licen[cs]e|law)s?\b)[^\n]*"
                       r"(?=\n[^\p{L}\p{N}\n]*(?:\n|\z|(?i:copyright|all rights reserved))|\n(?i:copyright|all rights reserved)|\z)")


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, equivalent spellings made one."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), BARE_COPYRIGHT_LINE, " ")
    plain = F.regexp_replace(plain, COPYRIGHT_LINE, " ")
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    return F.trim(reduce(lambda c, pair: F.replace(c, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")),
                         EQUIVALENT_SPELLINGS.items(), plain))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """The licence texts that come with the library, in their usual forms: ``licence`` and ``text``."""
    return spark.createDataFrame(published_forms(), "licence STRING, text STRING")


def match_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, canonical ``digest`` and ``licence`` of documents; licence is null for other texts.

    ``known`` has ``licence`` and ``text``. Only entire texts match. Of known
    texts with one digest the alphabetically first name is given. Null and
    empty texts, and texts of nothing but punctuation, are no licence; repeated rows are returned each.
    """
    names = (known.select(digest(F.col("text")).alias("digest"), "licence").where(F.col("digest") != F.sha2(F.lit(""), 256))
             .groupBy("digest").agg(F.min("licence").alias("licence")))
    return docs.select("doc_id", digest(F.col("text")).alias("digest")).join(names, "digest", "left").select(
        "doc_id", "digest", "licence")
