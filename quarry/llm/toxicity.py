"""Score texts for toxicity with a factorization machine over hashed terms.

Besides a weight for each term the machine learns a short vector for each, and
the products of vectors weigh pairs of terms. So an insult beside the mention
of a group can count for more than the two apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored

MAX_TRAINING_ROWS = 50_000
MAX_TERMS = 1024
MIN_DOCS = 5
FREQUENT_TERMS = 512
PAIR_DOCS = 20
PAIR_GAP = 8
THRESHOLD = 0.7


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text, without case and punctuation."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(found, lambda w: w != ""), lambda w: F.xxhash64(w)))


@dataclass
class TermRows:
    """The term numbers of many texts, one after the other, and the text that each belongs to."""

    terms: np.ndarray
    row: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, lists: pd.Series, index: dict[int, int]) -> TermRows:
        sizes = lists.map(len).to_numpy(np.int64)
        terms = np.fromiter((index[t] for found in lists for t in found), np.int64, sizes.sum())
        return cls(terms, np.repeat(np.arange(len(lists)), sizes), len(lists))


def sums(values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The sum of the values, or of each of their columns, that share a place."""
    return np.bincount(at, values, n) if values.ndim == 1 else np.stack([np.bincount(at, column, n) for column in values.T], 1)


@dataclass
class FactorizationMachine:
    """``bias``, a weight for each term and its vector."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, texts: TermRows) -> np.ndarray:
        """Log-odds of each text."""
        v = self.vectors[texts.terms]
        pairs = (sums(v, texts.row, texts.n_rows) ** 2).sum(1) - sums((v**2).sum(1), texts.row, texts.n_rows)
        return self.bias + sums(self.weights[texts.terms], texts.row, texts.n_rows) + 0.5 * pairs

    def score(self, texts: TermRows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(texts), -30, 30)))

    @classmethod
    def fit(cls, texts: TermRows, labels: np.ndarray, n_terms: int, size: int = 4, epochs: int = 300, rate: float = 0.1, decay: float = 1e-4) -> FactorizationMachine:
        """Full-batch AdaGrad on the logistic loss, both labels weighing the same."""
        m = cls(0.0, np.zeros(n_terms), np.random.default_rng(5).normal(0, 0.05, (n_terms, size)))
        share = np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 1 - 1e-6)
        each = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / max(len(labels), 1)
        seen = [1e-8, np.full(n_terms, 1e-8), np.full((n_terms, size), 1e-8)]
        for _ in range(epochs):
            error = (m.score(texts) - labels) * each
            v, by_term = m.vectors[texts.terms], error[texts.row]
            others = sums(v, texts.row, texts.n_rows)[texts.row] - v
            steps = [
                error.sum(),
                sums(by_term, texts.terms, n_terms) + decay * m.weights,
                sums(by_term[:, None] * others, texts.terms, n_terms) + decay * m.vectors,
            ]
            seen = [s + g**2 for s, g in zip(seen, steps, strict=True)]
            moves = [rate * g / np.sqrt(s) for s, g in zip(seen, steps, strict=True)]
            m.bias, m.weights, m.vectors = m.bias - moves[0], m.weights - moves[1], m.vectors - moves[2]
        return m


def label_gap(docs: np.ndarray, toxic_docs: np.ndarray, n: int, n_toxic: float) -> np.ndarray:
    """How far the shares of toxic and other texts lie apart, over the standard error."""
    share, other = docs / n, n - n_toxic
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / other))
    return np.abs(toxic_docs / n_toxic - (docs - toxic_docs) / other) / np.maximum(error, 1e-12)


def terms_telling_in_pairs(texts: TermRows, labels: np.ndarray, n_terms: int) -> np.ndarray:
    """The terms that tell the labels apart beside another term, and better than either does alone."""
    n_toxic = labels.sum()
    if not 0 < n_toxic < len(labels):
        return np.zeros(0, np.int64)
    docs, toxic_docs = np.zeros((2, n_terms, n_terms))
    for start in range(0, texts.n_rows, 4096):
        a, b = np.searchsorted(texts.row, [start, start + 4096])
        held = np.zeros((min(4096, texts.n_rows - start), n_terms), np.float32)
        held[texts.row[a:b] - start, texts.terms[a:b]] = 1
        docs += held.T @ held
        toxic = held[labels[start : start + 4096] == 1]
        toxic_docs += toxic.T @ toxic
    gap = label_gap(docs, toxic_docs, len(labels), n_toxic)
    alone = np.diag(gap)
    better = (docs >= PAIR_DOCS) & (gap >= PAIR_GAP) & (gap > np.maximum(alone[:, None], alone))
    return np.flatnonzero(better.any(1))


def frequent_terms(sample: DataFrame) -> list[int]:
    counts = sample.select(F.explode("terms").alias("term")).groupBy("term").count().where(F.col("count") >= PAIR_DOCS)
    return [r["term"] for r in counts.orderBy(F.desc("count"), "term").limit(FREQUENT_TERMS).collect()]


def telling_terms(sample: DataFrame) -> list[int]:
    """The terms whose share differs most between the labels, at most ``MAX_TERMS``.

    The measure is the difference of shares over its standard error; terms
    below 4 could differ by chance.
    """
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    if not 0 < n_toxic < n:
        return []
    counts = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs"), F.sum("toxic").alias("toxic_docs"))
    other = n - n_toxic
    share = F.col("docs") / n
    gap = F.abs(F.col("toxic_docs") / n_toxic - (F.col("docs") - F.col("toxic_docs")) / other)
    error = F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / other))
    best = counts.where(F.col("docs") >= MIN_DOCS).withColumn("gap", gap / F.greatest(error, F.lit(1e-12))).where("gap >= 4")
    return [r["term"] for r in best.orderBy(F.desc("gap"), "term").limit(MAX_TERMS).collect()]


def known_terms(chosen: list[int]) -> Column:
    return F.array(*map(F.lit, chosen)) if chosen else F.array().cast("array<bigint>")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[list[int], FactorizationMachine]:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id, toxic``) marks.

    Over ``MAX_TRAINING_ROWS`` labels, a fixed random part of them is used. Rows
    without a label are left out; without any, every text scores 0.5. The machine
    knows the terms that tell the labels apart, alone or beside another of the
    ``FREQUENT_TERMS`` most frequent.
    """
    chosen_labels = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen_labels), "doc_id")
    sample = stored(marked.select(F.col("toxic").cast("double").alias("toxic"), terms(F.col("text")).alias("terms")))

    def training_rows(wanted: list[int]) -> tuple[TermRows, np.ndarray]:
        train = sample.select("toxic", F.array_intersect("terms", known_terms(wanted)).alias("terms")).toPandas()
        return TermRows.of(train["terms"], {t: i for i, t in enumerate(wanted)}), train["toxic"].to_numpy(np.float64)

    frequent = frequent_terms(sample)
    paired = [frequent[i] for i in terms_telling_in_pairs(*training_rows(frequent), len(frequent))]
    chosen = list(dict.fromkeys(telling_terms(sample) + paired))
    texts, toxic = training_rows(chosen)
    return chosen, FactorizationMachine.fit(texts, toxic, len(chosen))


def score_toxicity(docs: DataFrame, chosen: list[int], machine: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 of every whole text; null and empty texts get the score of no terms."""
    index = {t: i for i, t in enumerate(chosen)}

    @F.pandas_udf("double")
    def score(found: pd.Series) -> pd.Series:
        return pd.Series(machine.score(TermRows.of(found, index)))

    return docs.select("doc_id", score(F.array_intersect(terms(F.col("text")), known_terms(chosen))).alias("score"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    chosen, machine = fit_toxicity(docs, labels.where(~held_out))
    scored = score_toxicity(docs, chosen, machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
