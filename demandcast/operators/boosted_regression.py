"""Boosted regression trees for squared loss, grown in Spark.

Each task holds shares of the pairs as bin numbers with what the trees so far
leave unexplained.  For each level of a tree, the tasks sum their own pairs by
node, feature and bin; only these sums come to the driver, which adds them up
and picks the best split of each node.  Every level is thus one short job
without a shuffle, whatever the number of pairs.  The first job also sums by the
bins of every two features: whatever the first split is, the sums of its two
halves follow, so the second level needs no job.  Further down, only the smaller
half of each split node is summed: the sums of the other half are what is left
of the node's.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators.count_classes import best_splits, bin_cuts
from demandcast.operators.history import PAIR_KEYS
from demandcast.operators.tree_tables import Trees, leaves

TREES = "tree int, feature array<int>, cut array<double>, value array<double>"

# A share holds at least the first number of pairs; beyond PARTS shares, up to the second.
ROWS_PER_SHARE = 100_000
MOST_ROWS_PER_SHARE = 1_000_000
PARTS = 24

# Trees after which the tasks store what is left unexplained, and after which they do so from the labels, so that a
# lost task repeats few steps.
TREES_KEPT = 8
TREES_FROM_LABELS = 80

# Most pairs of bins that are summed for a second level without a job of its own.
BIN_PAIRS = 150_000


@dataclass(frozen=True)
class BoostingParams:
    """Settings of boosted regression trees."""

    max_iter: int
    step_size: float
    max_depth: int
    max_bins: int
    min_instances_per_node: int
    subsampling_rate: float = 1.0
    feature_subset: float = 1.0
    seed: int = 9

    def with_(self, **changes) -> "BoostingParams":
        return replace(self, **changes)


def node_sums(codes: np.ndarray, common: np.ndarray, node: np.ndarray, nodes: int, values: list[np.ndarray],
              picked: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of each of ``values`` by node and bin of the ``picked`` features.

    Most months of most pairs hold no sale, so only rows outside a feature's
    ``common`` bin are added up; the sum of that bin follows from the rest.
    """
    whole = np.stack([np.bincount(node, v, nodes) for v in values])
    found = []
    for feature in picked:
        rows = np.flatnonzero(codes[feature] != common[feature])
        place = node[rows].astype(np.int64) * sizes[feature] + codes[feature][rows]
        sums = np.stack([np.bincount(place, v[rows], nodes * sizes[feature]) for v in values])
        # Without any row, counts come as whole numbers, which would cut off the sum of the common bin.
        sums = sums.reshape(len(values), nodes, sizes[feature]).astype(np.float64)
        sums[:, :, common[feature]] = whole - sums.sum(2)
        found.append(sums)
    return np.concatenate(found, 2)


def joint_sums(codes: np.ndarray, common: np.ndarray, values: list[np.ndarray], picked: np.ndarray, sizes: np.ndarray,
               single: np.ndarray) -> np.ndarray:
    """Sums of each of ``values`` by the bins of every two ``picked`` features, one table after the other.

    ``single`` holds the sums by bin of one feature.  As in :func:`node_sums`, only rows outside both common bins are added up.
    """
    rows = [np.flatnonzero(codes[feature] != common[feature]) for feature in picked]
    of_feature = np.split(single, np.cumsum(sizes[picked])[:-1], 1)
    found = [np.zeros((len(values), 0))]
    for a, b in combinations(range(len(picked)), 2):
        one, two = picked[a], picked[b]
        fewer, other = (a, two) if len(rows[a]) <= len(rows[b]) else (b, one)
        both = rows[fewer][codes[other][rows[fewer]] != common[other]]
        place = codes[one][both].astype(np.int64) * sizes[two] + codes[two][both]
        sums = np.stack([np.bincount(place, v[both], sizes[one] * sizes[two]) for v in values])
        sums = sums.reshape(len(values), sizes[one], sizes[two]).astype(np.float64)
        sums[:, :, common[two]] = of_feature[a] - sums.sum(2)
        sums[:, common[one]] = 0
        sums[:, common[one]] = of_feature[b] - sums.sum(1)
        found.append(sums.reshape(len(values), -1))
    return np.concatenate(found, 1)


def first_halves(joint: np.ndarray, single: np.ndarray, sizes: np.ndarray, feature: int, cut: int) -> np.ndarray:
    """The sums by bin of both halves of all rows, split after bin ``cut`` of ``feature``, from those of :func:`joint_sums`."""
    left, start = [None] * len(sizes), 0
    for a, b in combinations(range(len(sizes)), 2):
        table = joint[:, start:start + sizes[a] * sizes[b]].reshape(len(joint), sizes[a], sizes[b])
        start += sizes[a] * sizes[b]
        if a == feature:
            left[b] = table[:, :cut + 1].sum(1)
        elif b == feature:
            left[a] = table[:, :, :cut + 1].sum(2)
    own = np.split(single, np.cumsum(sizes)[:-1], 1)[feature]
    left[feature] = np.where(np.arange(sizes[feature]) <= cut, own, 0)
    left = np.concatenate(left, 1)
    return np.stack([left, single - left], 1)


def smaller_halves(rows: np.ndarray, sizes: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For both halves of each node, whether it is the one with fewer rows; ``rows`` counts them by node and bin."""
    first = np.cumsum(sizes) - sizes
    marks = []
    for own, feature, cut in zip(rows, features, cuts):
        bins = own[first[feature]:first[feature] + sizes[feature]]
        left = bins[:cut + 1].sum() < bins[cut + 1:].sum()
        marks += [left, not left]
    return np.array(marks)


def halves(found: np.ndarray, whole: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """The sums of both halves of each node, from those of its ``counted`` half and of the ``whole`` node."""
    both = np.stack([found, whole - found], 2)
    both[:, ~counted[::2]] = both[:, ~counted[::2], ::-1]
    return both.reshape(len(found), -1, found.shape[2])


def _shares(training: DataFrame, features: list[str], cuts: list[np.ndarray], parts: int, base: float) -> RDD:
    """The shares, one record each: its number, the bins of its pairs, each feature's commonest bin, and label less ``base``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, labels = [], []
        for batch in batches:
            *columns, label = [column.to_numpy() for column in batch.columns]
            codes.append(np.stack([np.searchsorted(c, column) for c, column in zip(cuts, columns)]).astype(np.uint8))
            labels.append(label - base)
        if codes:
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(codes, 1).tobytes()], pa.binary()),
                                              pa.array([np.concatenate(labels).tobytes()], pa.binary())], ["codes", "left"])

    def unpack(part: int, rows: Iterator) -> Iterator[tuple]:
        for row in rows:
            codes = np.frombuffer(row["codes"], np.uint8).reshape(len(features), -1)
            common = np.array([np.bincount(column).argmax() for column in codes], np.uint8)
            yield part, codes, common, np.frombuffer(row["left"])

    dealt = training.repartition(parts, *PAIR_KEYS).sortWithinPartitions(*PAIR_KEYS)
    return (dealt.select(*[F.col(name).cast("double").alias(name) for name in [*features, "label"]])
            .mapInArrow(pack, "codes binary, left binary").rdd.mapPartitionsWithIndex(unpack))


def _unexplained(codes: np.ndarray, left: np.ndarray, trees: list[tuple]) -> np.ndarray:
    for features, cuts, steps in trees:
        left = left - steps.take(leaves(codes, features, cuts), mode="clip")
    return left


def _stored(shares: RDD, trees: list[tuple]) -> RDD:
    return shares.map(lambda share: (*share[:3], _unexplained(share[1], share[3], trees))) \
        .persist(StorageLevel.MEMORY_AND_DISK)


@dataclass(frozen=True)
class TreeRegressor:
    """A fitted regressor: the table of its trees and the features they look at."""

    trees: DataFrame
    features: list[str]

    def save(self, path: str) -> None:
        self.trees.write.parquet(path)

    def transform(self, frame: DataFrame) -> DataFrame:
        """``frame`` with ``prediction``."""
        trees = self.trees.orderBy("tree").toPandas()
        model = frame.sparkSession.sparkContext.broadcast(
            Trees(*(np.stack(trees[c]) for c in ("feature", "cut", "value")), len(self.features)))

        @F.pandas_udf("double")
        def predicted(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in batches:
                # Spark passes a single feature as it is.
                columns = columns if isinstance(columns, tuple) else (columns,)
                total = np.zeros(len(columns[0]))
                for output in model.value.outputs([c.to_numpy(np.float64) for c in columns]):
                    total += output
                yield pd.Series(total)

        return frame.withColumn("prediction", predicted(*self.features))


@dataclass(frozen=True)
class BoostedRegressor:
    """Learns ``label`` from ``features``, from every row it is given."""

    features: list[str]
    params: BoostingParams

    def fit(self, training: DataFrame) -> TreeRegressor:
        params, spark = self.params, training.sparkSession
        if params.max_bins > 256:
            raise ValueError("at most 256 bins")
        known = training.agg(F.count("label").alias("rows"), F.avg("label").alias("mean")).first()
        if not known["rows"]:
            raise ValueError("no pair to learn from")
        cuts = bin_cuts(training, self.features, params.max_bins)
        sizes = np.array([len(c) + 1 for c in cuts])
        parts = max(min(PARTS, -(-known["rows"] // ROWS_PER_SHARE)), -(-known["rows"] // MOST_ROWS_PER_SHARE))
        labels = _shares(training, self.features, cuts, parts, known["mean"])
        if parts <= PARTS:
            # Starting a task takes longer than summing a small share, so each core gets one task.  The shares, by which rows
            # are drawn, stay the same on every machine.
            labels = labels.coalesce(spark.sparkContext.defaultParallelism)
        labels = labels.persist(StorageLevel.MEMORY_AND_DISK)
        shares, before, recent, trees = labels, None, [], []
        for number in range(params.max_iter):
            if len(recent) == TREES_KEPT:
                before, shares = shares, _stored(labels, trees) if number % TREES_FROM_LABELS == 0 else _stored(shares, recent)
                recent = []
            trees.append(self._grow(shares, recent, number, sizes))
            recent.append(trees[-1])
            if before is not None and before is not labels:
                before.unpersist()
            before = None
        shares.unpersist()
        labels.unpersist()
        model = [(number, features.tolist(), [float(cuts[f][c]) if c < len(cuts[f]) else math.inf for f, c in zip(features, at)],
                  (steps + known["mean"] * (number == 0)).tolist()) for number, (features, at, steps) in enumerate(trees)]
        return TreeRegressor(spark.createDataFrame(model, TREES).coalesce(1), self.features)

    def _grow(self, shares: RDD, recent: list[tuple], number: int, sizes: np.ndarray) -> tuple:
        """One more tree: features and cuts of its nodes, and the steps of its leaves."""
        params = self.params
        picked = np.sort(np.random.default_rng((params.seed, number)).choice(
            len(sizes), math.ceil(params.feature_subset * len(sizes)), replace=False))
        features, cuts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        counted, total, joint = np.ones(1, bool), None, None
        bins = sizes[picked]
        paired = params.max_depth > 1 and (bins.sum() ** 2 - (bins ** 2).sum()) // 2 <= BIN_PAIRS
        for level in range(params.max_depth):
            def sums(share: tuple, features=features, cuts=cuts, counted=counted) -> tuple[int, np.ndarray]:
                # Python workers look for garbage after every task; loaded modules, which take most of that time, are left out.
                if not gc.get_freeze_count():
                    gc.freeze()
                part, codes, common, left = share
                rows = np.random.default_rng((params.seed, number, part)).random(len(left), np.float32) < params.subsampling_rate
                if len(features):
                    kept = np.flatnonzero(rows & counted[leaves(codes, features, cuts)])
                    codes, left, rows = codes.take(kept, 1), left[kept], rows[kept]
                values = [_unexplained(codes, left, recent) * rows, rows.astype(np.float64)]
                found = node_sums(codes, common, leaves(codes, features, cuts) // 2, (len(counted) + 1) // 2, values, picked, sizes)
                if len(features) or not paired:
                    return part, found, 0
                return part, found, joint_sums(codes, common, values, picked, sizes, found[:, 0])

            if level == 1 and paired:
                total = first_halves(joint, total[:, 0], bins, feature[0], cut[0])
            else:
                # Added in the order of the shares, so that reruns round alike.
                _, found, pairs = zip(*sorted(shares.map(sums).collect(), key=lambda share: share[0]))
                total = sum(found) if total is None else halves(sum(found), total, counted)
                joint = sum(pairs)
            feature, cut, steps = best_splits(np.stack([*total, total[1]]), bins, params.min_instances_per_node, 0)
            counted = smaller_halves(total[1], bins, feature, cut)
            features, cuts = np.append(features, picked[feature]), np.append(cuts, cut)
        return features, cuts, params.step_size * steps


def load(spark: SparkSession, path: str, features: list[str]) -> TreeRegressor:
    """A regressor saved earlier."""
    return TreeRegressor(spark.read.parquet(path), features)
