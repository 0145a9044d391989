"""Quality scores by the vote of similar labelled documents.

A document becomes a vector of how often it uses hashed character trigrams,
case and punctuation included, and repeats words.  A truncated singular value
decomposition of labelled documents, fitted on a bounded sample, turns these
counts into short latent vectors.  Every document is then compared with all
labelled vectors at once, and the most similar ones vote, weighted by cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.llm.text import held_out, labelled_texts, per_text, table, text_slices

# Predicted good from this score on.
GOOD_FROM = 0.7

BUCKETS = 2048
DIMENSIONS = 48
NEIGHBOURS = 25
SCORE = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])


@dataclass(frozen=True)
class VoteModel:
    """``base`` turns weighted counts less their ``mean`` into latent vectors; ``vectors`` are the labelled ones."""

    term_weights: np.ndarray
    mean: np.ndarray
    base: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def term_counts(texts: list[str]) -> np.ndarray:
    """Square roots of each text's shares of trigrams by bucket, and of repeated words last."""
    joined = np.frombuffer("\n".join(texts).encode("utf-8", "surrogatepass") + b"\n\n\n", np.uint8).astype(np.uint32)
    hashed = joined[:-2] * np.uint32(0x9E3779B1) + joined[1:-1] * np.uint32(0x85EBCA77) + joined[2:] * np.uint32(0xC2B2AE3D)
    hashed = ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(21)
    sizes = np.array([len(t.encode("utf-8", "surrogatepass")) + 1 for t in texts])
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * BUCKETS, sizes)
    counts = np.bincount(row + hashed[:len(row)], minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)
    repeats = np.zeros(len(texts))
    for i, text in enumerate(texts):
        found = text.split()
        repeats[i] = sum(map(eq, found, found[1:])) / max(len(found), 1)
    return np.sqrt(np.column_stack([counts / sizes[:, None], repeats])).astype(np.float32)


def latent(model: VoteModel, counts: np.ndarray) -> np.ndarray:
    """Unit latent vectors."""
    vectors = (counts * model.term_weights - model.mean) @ model.base
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def votes(model: VoteModel, vectors: np.ndarray, skip_own: bool = False) -> np.ndarray:
    """Each vector's share of good votes among its nearest labelled vectors.

    The sample holds as many good as bad documents, so votes count by how
    common their label really is.
    """
    if not len(model.labels):
        return np.full(len(vectors), model.prior)
    cosines = vectors @ model.vectors.T
    if skip_own:
        np.fill_diagonal(cosines, -1)
    k = min(NEIGHBOURS, len(model.labels) - skip_own)
    nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-6) ** 4
    label = model.labels[nearest]
    share = model.labels.mean()
    good, bad = model.prior / max(share, 1e-9), (1 - model.prior) / max(1 - share, 1e-9)
    weight = weight * np.where(label == 1, good, bad)
    return (weight * label).sum(1) / weight.sum(1)


def fit(examples: list[tuple[str, int]], prior: float, seed: int = 7) -> VoteModel:
    """Latent space and labelled vectors from (text, 1 if good else 0); ``prior`` is the share of good ones."""
    if not examples:
        none = np.zeros((0, DIMENSIONS), np.float32)
        return VoteModel(np.ones(BUCKETS + 1, np.float32), np.zeros(BUCKETS + 1, np.float32),
                         np.zeros((BUCKETS + 1, DIMENSIONS), np.float32), none, none[:, 0], prior)
    counts = np.concatenate([term_counts(part) for part in text_slices([text for text, _ in examples])])
    weights = np.log1p(len(counts) / (1 + (counts > 0).sum(0))).astype(np.float32)
    weighted = counts * weights
    mean = weighted.mean(0)
    weighted -= mean
    base = np.random.default_rng(seed).normal(size=(BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    for _ in range(6):
        base, _ = np.linalg.qr(weighted.T @ (weighted @ base))
    labels = np.array([label for _, label in examples], np.float32)
    model = VoteModel(weights, mean, base, np.zeros((0, DIMENSIONS)), labels, prior)
    return VoteModel(weights, mean, base, latent(model, counts), labels, prior)


def quality(spark: SparkSession, model: VoteModel, text: Column) -> Column:
    """``struct(score, predicted)`` of a text: its chance of being good, and 1 from ``GOOD_FROM`` on.

    NULL reads as the empty text, which is compared like any other.
    """
    shared = spark.sparkContext.broadcast(model)

    def score(texts: list[str]) -> list[np.ndarray]:
        chance = votes(shared.value, latent(shared.value, term_counts(texts))).astype(np.float64)
        return [chance, (chance >= GOOD_FROM).astype(np.int32)]

    return per_text(score, SCORE)(text)


def fit_on_labels(documents: DataFrame, labels: DataFrame, per_class: int = 1500,
                  max_chars: int = 20_000) -> VoteModel:
    """Fit on at most ``per_class`` good and as many bad documents, and on ``max_chars`` characters of a longer one."""
    prior = labels.where(F.col("quality").isin(0, 1)).agg(F.avg("quality")).first()[0]
    return fit(labelled_texts(documents, labels, "quality", per_class, max_chars), 0.5 if prior is None else prior)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; held-out ones are never learnt from."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_on_labels(documents, labels.where(~held_out(4, 2)))
    return documents.select("doc_id", held_out(4, 2).alias("held_out"),
                            quality(spark, model, F.col("text")).alias("result")) \
        .select("doc_id", "held_out", "result.*")
