"""Quality rules: an ordered list of threshold conditions learnt from labelled text statistics."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.text import map_text, path_labels, word_hashes, words_of
from wayfarer.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks"]
# Labelled documents to learn from, at most; only their statistics reach the driver.
LABELLED_ROWS = 20_000

# A condition is (statistic, ">=" or "<", threshold); a rule is a list of them.
Condition = tuple[str, str, float]

# What rules may test: counts relative to the text's size, so that long and short texts compare.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one whole text; all zero for null.

    ``n_dup_lines`` are lines with a word that equal an earlier line;
    ``n_repeat_words`` are words inside three-word runs found twice or more.
    """
    text = text or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = 0
    if len(words) > 3:
        _, run, times = np.unique(path_labels(word_hashes(words), 3), return_inverse=True, return_counts=True)
        twice = times[run] > 1
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[i:i + len(twice)] |= twice
        repeated = int(covered.sum())
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=128)
    return (len(words), len(text) - int(raw[[ord(c) for c in SPACES]].sum()), int(raw[[ord(c) for c in SYMBOLS]].sum()),
            len(lines) - len(set(lines)), repeated, len(lines), int(raw[65:91].sum()), int(raw[48:58].sum()),
            int(raw[[ord(c) for c in "!?;:"]].sum()))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of every document's whole text."""
    def count(part):
        rows = np.array([text_counts(t) for t in part.column("text").to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, rows.T.copy())], names=["doc_id", *COUNTS])

    return map_text(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), count,
                    "doc_id BIGINT, " + ", ".join(f"{c} BIGINT" for c in COUNTS))


def base_failed() -> Column:
    """Too short, or more than half of the words lie in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def matches(rule: list[Condition], table: dict[str, np.ndarray]) -> np.ndarray:
    tests = [table[s] >= t if sign == ">=" else table[s] < t for s, sign, t in rule]
    return reduce(np.logical_and, tests, np.ones(len(next(iter(table.values()))), bool))


def grow(table: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the condition with the best information gain until only bad rows match."""
    rule: list[Condition] = []
    now = np.ones(len(bad), bool)
    while (now & ~bad).any() and len(rule) < 5:
        p, n = (now & bad).sum(), (now & ~bad).sum()
        best, choice = 0.0, None
        for name, column in table.items():
            for t in np.unique(np.quantile(column[now & bad], np.linspace(0, 1, 33))):
                for sign, hit in ((">=", now & (column >= t)), ("<", now & (column < t))):
                    p1, n1 = (hit & bad).sum(), (hit & ~bad).sum()
                    gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0.0
                    if gain > best + 1e-9:
                        best, choice = gain, (name, sign, float(t))
        if choice is None:
            break
        rule.append(choice)
        now &= matches([choice], table)
    return rule


def prune(rule: list[Condition], table: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Drop last conditions as long as the rule does no worse on rows it was not grown on."""
    def worth(r):
        hit = matches(r, table)
        return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())

    while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
        rule = rule[:-1]
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, max_rules: int = 12) -> list[list[Condition]]:
    """Sequential covering: learn a rule for bad rows, set aside what it matches, and go on.

    Each rule is grown on two thirds of the rows left and pruned on the
    others. Learning ends with the first rule of which less than
    ``precision`` of the matches are bad.
    """
    rules: list[list[Condition]] = []
    third = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), bool)
    while (left & bad & ~third).sum() >= 5 and len(rules) < max_rules:
        part = {k: v[left & ~third] for k, v in table.items()}
        rule = grow(part, bad[left & ~third])
        if not rule:
            break
        rule = prune(rule, {k: v[left & third] for k, v in table.items()}, bad[left & third])
        hit = matches(rule, table) & left
        if (hit & bad).sum() < precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def ratio(name: str) -> Column:
    part, whole = RATIOS[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def decision(rules: list[list[Condition]]) -> Column:
    """The rules as one ordered conditional: false where a rule matches, else true."""
    verdict = F
    for rule in rules:
        tests = [ratio(s) >= t if sign == ">=" else ratio(s) < t for s, sign, t in rule]
        verdict = verdict.when(reduce(Column.__and__, tests), F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> list[list[Condition]]:
    """Learn rules for low quality from ``labels`` (doc_id, ``quality`` 0 or 1; nulls are left out).

    Learns from at most ``max_rows`` labelled documents, chosen by a hash of
    doc_id, that pass the base checks. Without any there are no rules.
    """
    sample = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    known = text_statistics(texts).where(~base_failed()).join(F.broadcast(sample), "doc_id")
    rows = known.orderBy(F.xxhash64("doc_id"), "doc_id").select("quality", *[ratio(r).alias(r) for r in RATIOS]).toPandas()
    if not len(rows):
        return []
    return learn_rules({r: rows[r].to_numpy() for r in RATIOS}, rows["quality"].to_numpy() == 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, whether it fails the base checks, and whether the learnt rules keep it.

    A null text has no words and fails the base checks.
    """
    docs = read_table(spark, root, "documents")
    rules = quality_rules(docs, read_table(spark, root, "labels"))
    return text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & decision(rules)).alias("kept"))
