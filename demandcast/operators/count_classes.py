"""Boosted trees that treat each monthly count as a class.

One booster per count tells its pairs from all others, and the count whose
booster is surest is the forecast.  All boosters grow side by side, level by
level.  For each level, every task sums slopes and curvatures of its own pairs
by count, node, feature and bin; one aggregation adds these sums up and picks
the best split of each node.  The pairs stay where they are, with the margins
they have reached, and only the chosen splits come to the driver.  A fitted
model is the table of the trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.operators.history import PAIR_KEYS
from demandcast.operators.tree_tables import Trees, leaves
from demandcast.storage import new_run_dir

TREES = "label double, tree int, feature array<int>, cut array<double>, value array<double>"

# Added to the curvature of each leaf, so that a few rows of a rare count cannot throw a booster off.
RIDGE = 1.0

# Pairs that a task holds, and rounds after which their margins are written, so that a lost task repeats few rounds.
ROWS_PER_TASK = 20_000
ROUNDS_KEPT = 10


@dataclass(frozen=True)
class ClassBoosting:
    """Settings of the count classifier: 100 rounds, trees of up to 32 leaves, 20 rows per leaf, 255 bins.

    ``max_rows`` bounds the rows learnt from.  Beyond it, pairs are picked by
    the hash of their keys and weighted by how many they stand for; of a
    rare count at least ``rows_per_count`` are kept, or all it has.
    """

    rounds: int = 100
    rate: float = 0.1
    depth: int = 5
    bins: int = 255
    rows_per_leaf: int = 20
    max_rows: int = 200_000
    rows_per_count: int = 1_000


def training_sample(training: DataFrame, params: ClassBoosting = ClassBoosting()) -> DataFrame:
    """The rows to learn from, with ``weight``; all of them, at weight 1, up to ``max_rows``."""
    counts = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    share = min(1.0, params.max_rows / max(sum(counts.values()), 1))
    shares = {label: min(1.0, max(share, params.rows_per_count / n)) for label, n in counts.items()}
    if all(s == 1 for s in shares.values()):
        return training.withColumn("weight", F.lit(1.0))
    kept = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("label"))
    place = F.pmod(F.xxhash64(*PAIR_KEYS), F.lit(1 << 30)) / float(1 << 30)
    return training.withColumn("weight", 1 / kept).where(place < kept)


def bin_cuts(rows: DataFrame, features: list[str], most: int) -> list[np.ndarray]:
    """Cuts between the values of each feature: between all of them, or at evenly spread ranks if they are many."""
    values = rows.select(F.posexplode(F.array(*[F.col(f).cast("double") for f in features])).alias("feature", "value"))
    of_feature = Window.partitionBy("feature")
    upwards = of_feature.orderBy("value")
    ranked = values.groupBy("feature", "value").count().select(
        "feature", "value", F.count("*").over(of_feature).alias("values"), F.row_number().over(upwards).alias("place"),
        ((F.sum("count").over(upwards) - F.col("count")) / F.sum("count").over(of_feature)).alias("below"))
    number = F.when(F.col("values") <= most, F.col("place")).otherwise(F.floor(F.col("below") * most))
    bins = ranked.groupBy("feature", number.alias("bin")).agg(F.min("value").alias("low"), F.max("value").alias("high")) \
        .orderBy("feature", "bin").toPandas()
    groups = [bins[bins["feature"] == i] for i in range(len(features))]
    return [(g["high"].to_numpy()[:-1] + g["low"].to_numpy()[1:]) / 2 for g in groups]


class Binned:
    """Bin numbers of a task's pairs by feature, without the entries of each feature's commonest bin.

    Most months of most pairs hold no sale, so few entries are left; sums of
    the commonest bin follow from those of the others.
    """

    def __init__(self, codes: np.ndarray, sizes: np.ndarray):
        self.codes, self.first, self.total = codes, np.cumsum(sizes) - sizes, int(sizes.sum())
        common = np.array([np.bincount(column).argmax() for column in codes])
        self.common = self.first + common
        at, self.rows = np.nonzero(codes != common[:, None])
        self.entries = self.first[at] + codes[at, self.rows]

    def sums(self, node: np.ndarray, nodes: int, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` for each node and bin."""
        sums = np.bincount(node[self.rows] * self.total + self.entries, values[self.rows], nodes * self.total)
        sums = sums.reshape(nodes, self.total)
        sums[:, self.common] = np.bincount(node, values, nodes)[:, None] - np.add.reduceat(sums, self.first, axis=1)
        return sums


def best_splits(sums: np.ndarray, sizes: np.ndarray, rows_per_leaf: int,
                ridge: float = RIDGE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and bin after which to split each node, and the steps of the two halves.

    ``sums`` holds slopes, curvatures and numbers of rows by node and bin.  A
    node that no split improves sends all its rows to the left.
    """
    first = np.cumsum(sizes) - sizes
    feature = np.repeat(np.arange(len(sizes)), sizes)
    running = np.cumsum(sums, axis=2)
    left = running - (running[:, :, first] - sums[:, :, first])[:, :, feature]
    whole = sums[:, :, :sizes[0]].sum(2, keepdims=True)
    right = whole - left
    # At least 1, so that a side without rows, whose sums may be a little off 0, gets no large step.
    divisor = lambda side: np.maximum(side[1] + ridge, 1)
    gain = sum(side[0] ** 2 / divisor(side) for side in (left, right)) - whole[0] ** 2 / divisor(whole)
    gain[np.minimum(left[2], right[2]) < rows_per_leaf] = 0
    best, nodes = gain.argmax(1), np.arange(gain.shape[0])
    splits = gain[nodes, best] > 1e-9
    left, right = (np.where(splits, side[:, nodes, best], other) for side, other in ((left, whole[:, :, 0]), (right, 0)))
    steps = np.stack([side[0] / divisor(side) for side in (left, right)], 1).ravel()
    return feature[best], np.where(splits, best - first[feature[best]], sizes.max()), steps


SHARE = "part int, codes binary, label binary, weight binary, margin binary"


def _shares(rows: DataFrame, features: list[str], cuts: list[np.ndarray], labels: np.ndarray, base: np.ndarray) -> DataFrame:
    """The rows in bins, as one record per task: codes, counts, weights and the margins of all boosters."""
    names = [*features, "label", "weight"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        columns = [column.to_numpy() for column in pa.Table.from_batches(held).columns]
        codes = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, columns)]).astype(np.uint8)
        label = np.searchsorted(labels, columns[-2]).astype(np.uint8)
        margin = np.repeat(base[:, None], len(label), 1)
        fields = [codes, label, columns[-1].astype(np.float64), margin]
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          *[pa.array([f.tobytes()], pa.binary()) for f in fields]],
                                         ["part", "codes", "label", "weight", "margin"])

    parts = -(-rows.count() // ROWS_PER_TASK)
    dealt = rows.repartition(parts, *PAIR_KEYS).sortWithinPartitions(*PAIR_KEYS)
    return dealt.select(*[F.col(name).cast("double").alias(name) for name in names]).mapInArrow(pack, SHARE)


def _unpacked(batches: Iterator[pa.RecordBatch], features: int, labels: int) -> Iterator[tuple]:
    for batch in batches:
        for part, codes, label, weight, margin in zip(*[column.to_pylist() for column in batch.columns]):
            yield (part, np.frombuffer(codes, np.uint8).reshape(features, -1), np.frombuffer(label, np.uint8),
                   np.frombuffer(weight), np.frombuffer(margin).reshape(labels, -1))


def _grow_level(shares: DataFrame, sizes: np.ndarray, labels: int, trees: list[tuple], level: int,
                rows_per_leaf: int) -> list[tuple]:
    """For each booster, the splits of one more level of its tree, and the steps behind them."""
    nodes = 1 << level

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, codes, label, weight, margin in _unpacked(batches, len(sizes), labels):
            binned, ones = Binned(codes, sizes), np.ones(len(label))
            for own, (features, cuts) in enumerate(trees):
                chance = 1 / (1 + np.exp(-margin[own]))
                node = leaves(codes, features, cuts).astype(np.int64)
                found = np.stack([binned.sums(node, nodes, values) for values in (
                    weight * ((label == own) - chance), weight * chance * (1 - chance), ones)])
                yield pa.RecordBatch.from_arrays([pa.array([own], pa.int32()), pa.array([part], pa.int32()),
                                                  pa.array([found.tobytes()], pa.binary())], ["own", "part", "sums"])

    def choose(key: tuple, rows: pa.Table) -> pa.Table:
        # Added in a fixed order, so that reruns round alike.
        total = sum(np.frombuffer(part) for part in rows.sort_by("part")["sums"].to_pylist())
        feature, cut, steps = best_splits(total.reshape(3, nodes, -1), sizes, rows_per_leaf)
        return pa.table({"own": pa.array([key[0].as_py()], pa.int32()), "feature": [feature.tolist()],
                         "cut": [cut.tolist()], "steps": [steps.tolist()]})

    found = shares.mapInArrow(sums, "own int, part int, sums binary").groupBy("own") \
        .applyInArrow(choose, "own int, feature array<long>, cut array<long>, steps array<double>").collect()
    return [(np.array(r["feature"]), np.array(r["cut"]), np.array(r["steps"])) for r in sorted(found, key=lambda r: r["own"])]


def _with_steps(shares: DataFrame, features: int, trees: list[tuple], steps: list[np.ndarray]) -> DataFrame:
    """The same rows with the steps of a finished tree added to each booster's margins."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, codes, label, weight, margin in _unpacked(batches, features, len(trees)):
            moved = np.stack([m + step[leaves(codes, *tree)] for m, tree, step in zip(margin, trees, steps)])
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *[
                pa.array([f.tobytes()], pa.binary()) for f in (codes, label, weight, moved)]],
                ["part", "codes", "label", "weight", "margin"])

    return shares.mapInArrow(add, SHARE)


@dataclass(frozen=True)
class CountClassifier:
    """A fitted classifier: the table of its trees and the features they look at."""

    trees: DataFrame
    features: list[str]

    def save(self, path: str) -> None:
        self.trees.write.parquet(path)

    def transform(self, frame: DataFrame) -> DataFrame:
        """``frame`` with ``prediction``, the likeliest of the counts seen in training."""
        trees = self.trees.orderBy("label", "tree").toPandas()
        labels, owner = np.unique(trees["label"], return_inverse=True)
        model = frame.sparkSession.sparkContext.broadcast(
            (labels, owner, Trees(*(np.stack(trees[c]) for c in ("feature", "cut", "value")), len(self.features))))

        @F.pandas_udf("double")
        def likeliest(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            labels, owner, trees = model.value
            for columns in batches:
                margins = np.zeros((len(labels), len(columns[0])))
                for own, output in zip(owner, trees.outputs([c.to_numpy(np.float64) for c in columns])):
                    margins[own] += output
                yield pd.Series(labels[margins.argmax(0)])

        return frame.withColumn("prediction", likeliest(*self.features))


def fit(training: DataFrame, features: list[str], params: ClassBoosting = ClassBoosting()) -> CountClassifier:
    """Fit one booster per count in ``training``, all side by side: one aggregation for each level of their trees."""
    if params.bins > 256:
        raise ValueError("at most 256 bins")
    spark = training.sparkSession
    folder = new_run_dir(spark, "count_classes")
    training_sample(training, params).select(*PAIR_KEYS, *features, "label", "weight").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    weights = {r["label"]: r["weight"] for r in rows.groupBy("label").agg(F.sum("weight").alias("weight")).collect()}
    if not weights:
        raise ValueError("no pair to learn from")
    labels = np.array(sorted(weights))
    rates = np.clip(np.array([weights[label] for label in labels]) / sum(weights.values()), 1e-9, 1 - 1e-9)
    base = np.log(rates / (1 - rates))
    cuts = bin_cuts(rows, features, params.bins)
    sizes = np.array([len(c) + 1 for c in cuts])
    shares = _shares(rows, features, cuts, labels, base).persist()
    before, model = None, []
    for tree in range(params.rounds):
        none = np.zeros(0, np.int64)
        trees = [(none, none)] * len(labels)
        for level in range(params.depth):
            found = _grow_level(shares, sizes, len(labels), trees, level, params.rows_per_leaf)
            trees = [(np.append(f, feature), np.append(c, cut)) for (f, c), (feature, cut, _) in zip(trees, found)]
            if before:
                before.unpersist()
        steps = [params.rate * step for _, _, step in found]
        for label, (feature, cut), step, start in zip(labels, trees, steps, base):
            model.append((float(label), tree, feature.tolist(),
                          [float(cuts[f][c]) if c < len(cuts[f]) else float("inf") for f, c in zip(feature, cut)],
                          (step + start if tree == 0 else step).tolist()))
        before, shares = shares, _with_steps(shares, len(features), trees, steps)
        if (tree + 1) % ROUNDS_KEPT == 0:
            shares.write.parquet(f"{folder}/margins-{tree}")
            shares = spark.read.parquet(f"{folder}/margins-{tree}")
        shares = shares.persist()
    before.unpersist()
    shares.unpersist()
    return CountClassifier(spark.createDataFrame(model, TREES).coalesce(1), features)


def load(spark: SparkSession, path: str, features: list[str]) -> CountClassifier:
    """A classifier saved earlier."""
    return CountClassifier(spark.read.parquet(path), features)
