"""Ranked search for words over all documents, by an index with bounds for pairs of terms.

The index is a table of blocks of documents.  Each block holds, for each of its
terms, the documents and how often the term occurs in them.  For the pairs of
the commonest terms it also holds the documents that have both, and the most
that the two together add to any document's score.

A search first adds up the terms of greatest impact.  Once the terms left over
cannot lift a document without a score into the results, only documents that
have one are looked at further, and fewer with each term.  What the rest can
add at most is bounded term by term, or, where it is less, by the stored pairs:
two common terms seldom reach their highest impacts in the same document.  The
bounds only spare work; scores and ranks are exact.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.text import table
from demandcast.storage import new_run_dir

# Characters and documents of a block; one longer text makes a block of its own.
BLOCK_CHARS = 16_000_000
BLOCK_DOCS = 20_000

# The commonest terms, of which every two have a stored pair.
PAIRED_TERMS = 16

# Terms of the items searched for at once; more items take several passes.
TERMS_AT_ONCE = 200_000

BLOCK_SCHEMA = ("block long, term string, other string, n_docs int, joint long, docs array<int>, times array<int>, "
                "doc_ids array<long>, lengths array<int>")

# What a byte stands for: ASCII letters in lower case, digits and all beyond ASCII as they are, a space for the rest.
_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_BYTES).split()


def _lists(starts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values))


def _column(values: pa.Array | None, kind: pa.DataType, rows: int) -> pa.Array:
    return pa.nulls(rows, kind) if values is None else values


_KINDS = {"block": pa.int64(), "term": pa.string(), "other": pa.string(), "n_docs": pa.int32(), "joint": pa.int64(),
          "docs": pa.list_(pa.int32()), "times": pa.list_(pa.int32()), "doc_ids": pa.list_(pa.int64()),
          "lengths": pa.list_(pa.int32())}


def _rows(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    """Rows of the index; columns not given are NULL."""
    return pa.RecordBatch.from_arrays([_column(columns.get(name), kind, rows) for name, kind in _KINDS.items()],
                                      list(_KINDS))


class _Block:
    """Documents gathered in a task until they fill a block."""

    def __init__(self):
        self.numbers = defaultdict(count().__next__)
        self.ids, self.found, self.chars = [], [], 0

    def add(self, doc_id: int, text: str) -> None:
        found = terms(text)
        if found:
            self.ids.append(doc_id)
            self.found.append(np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found)))
            self.chars += len(text)

    def full(self) -> bool:
        return self.chars >= BLOCK_CHARS or len(self.ids) >= BLOCK_DOCS

    def rows(self, block: int) -> Iterator[pa.RecordBatch]:
        """The block's list of documents, then one row per term."""
        lengths = np.array([len(f) for f in self.found], np.int32)
        keys = np.concatenate(self.found) * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)
        keys, times = np.unique(keys, return_counts=True)
        starts = np.searchsorted(keys, np.arange(len(self.numbers) + 1) * len(lengths))
        yield _rows(1, block=pa.array([block]), n_docs=pa.array([len(lengths)], pa.int32()),
                    doc_ids=_lists(np.array([0, len(lengths)]), np.array(self.ids, np.int64)),
                    lengths=_lists(np.array([0, len(lengths)]), lengths))
        names = pa.array(list(self.numbers), pa.binary()).cast(pa.string())
        yield _rows(len(names), block=pa.array(np.full(len(names), block)), term=names,
                    n_docs=pa.array(np.diff(starts).astype(np.int32)),
                    docs=_lists(starts, (keys % len(lengths)).astype(np.int32)),
                    times=_lists(starts, times.astype(np.int32)))


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = count(TaskContext.get().partitionId() << 32)
    block = _Block()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            block.add(doc_id, text.as_py())
            if block.full():
                yield from block.rows(next(numbers))
                block = _Block()
    if block.ids:
        yield from block.rows(next(numbers))


@dataclass(frozen=True)
class Weights:
    """What scores rest on: the number of documents with a term, that of all their terms, and each term's weight."""

    documents: int
    occurrences: int
    terms: dict[str, int]

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """For each document, by how much its length dampens repeated terms."""
        return 10 + 90 * lengths.astype(np.int64) * self.documents // self.occurrences

    def impacts(self, term: str, times: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """What ``term`` adds to the score of documents in which it occurs ``times`` times."""
        times = times.astype(np.int64)
        return self.terms[term] * (1_000_000_000 * times // (1000 * times + 8 * norms))


@dataclass(frozen=True)
class Index:
    """A stored index: blocks with their terms, lists for pairs of terms, and the counts behind the weights."""

    blocks: DataFrame
    pairs: DataFrame
    documents: int
    occurrences: int

    def weights(self, asked: DataFrame) -> Weights:
        """The weights of the terms in the column ``term`` of ``asked``, as far as they occur."""
        found = self.blocks.select("term", "n_docs").join(F.broadcast(asked), "term") \
            .groupBy("term").agg(F.sum("n_docs").alias("n")).collect()
        return Weights(self.documents, self.occurrences, {
            r["term"]: math.floor(1000 * math.log((2 * self.documents + 2) / (2 * r["n"] + 1))) for r in found})


def _numbers(column: pa.ChunkedArray, row: int) -> np.ndarray:
    return column[row].values.to_numpy(zero_copy_only=False)


def _impacts(rows: pa.Table, weights: Weights) -> tuple[np.ndarray, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """A block's document ids, and for each of its terms the documents and the impacts."""
    names, others = rows["term"].to_pylist(), rows["other"].to_pylist()
    top = names.index(None)
    norms = weights.norms(_numbers(rows["lengths"], top))
    lists = {}
    for i, (name, other) in enumerate(zip(names, others)):
        if name in weights.terms and other is None:
            docs = _numbers(rows["docs"], i)
            lists[name] = docs, weights.impacts(name, _numbers(rows["times"], i), norms[docs])
    return _numbers(rows["doc_ids"], top), lists


def build_index(spark: SparkSession, documents: DataFrame, folder: str | None = None) -> Index:
    """Index the whole texts of ``documents``, by default in a new folder; ``folder`` must not exist yet.

    NULL and other texts without a term are in no result and no count, nor
    are rows whose ``doc_id`` is NULL.  A repeated ``doc_id`` stands for a
    document each time.  An empty table makes an empty index.
    """
    folder = folder or new_run_dir(spark, "lexical_index")
    documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(_to_blocks, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    lengths = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = blocks.where("term is null").agg(F.sum("n_docs"), F.sum(lengths)).first()
    index = Index(blocks, blocks.limit(0), totals[0] or 0, totals[1] or 0)
    common = blocks.where("term is not null").groupBy("term").agg(F.sum("n_docs").alias("n")) \
        .orderBy(F.desc("n"), "term").limit(PAIRED_TERMS).select("term")
    weights = index.weights(common)

    def pairs(key: tuple, rows: pa.Table) -> pa.Table:
        _, lists = _impacts(rows, weights)
        found = []
        for a, b in combinations(sorted(lists), 2):
            docs, at_a, at_b = np.intersect1d(lists[a][0], lists[b][0], assume_unique=True, return_indices=True)
            if len(docs):
                found.append((a, b, int((lists[a][1][at_a] + lists[b][1][at_b]).max()), docs))
        columns = {name: pa.array([f[i] for f in found], _KINDS[name]) for i, name in
                   enumerate(("term", "other", "joint", "docs"))}
        return pa.Table.from_batches([_rows(len(found), block=pa.array([key[0].as_py()] * len(found), pa.int64()), **columns)])

    blocks.where(F.col("term").isNull() | F.col("term").isin(list(weights.terms))) \
        .groupBy("block").applyInArrow(pairs, BLOCK_SCHEMA).write.parquet(f"{folder}/pairs")
    return Index(blocks, spark.read.parquet(f"{folder}/pairs"), index.documents, index.occurrences)


class _Bounds:
    """The most that the terms not yet added can still add, for a search that adds them in a given order."""

    def __init__(self, order: list[str], highest: dict[str, int], pairs: dict[tuple[str, str], tuple[int, np.ndarray]]):
        place = {term: i for i, term in enumerate(order)}
        # Pairs by what they spare, each term in one pair at most.
        spared = []
        for (a, b), (joint, docs) in pairs.items():
            if a in place and b in place:
                saving = highest[a] + highest[b] - max(joint, highest[a], highest[b])
                spared.append((saving, min(place[a], place[b]), a, b, joint, docs))
        used, self.pairs = set(), []
        for saving, first, a, b, joint, docs in sorted(spared, key=lambda s: s[:4], reverse=True):
            if saving > 0 and a not in used and b not in used:
                used |= {a, b}
                self.pairs.append((first, saving, highest[a] + highest[b] - max(highest[a], highest[b]), docs))
        single = np.array([highest[t] for t in order] + [0], np.int64)
        self.left = np.cumsum(single[::-1])[::-1]
        for first, saving, _, _ in self.pairs:
            self.left[:first + 1] -= saving

    def of(self, step: int, docs: np.ndarray, size: int) -> np.ndarray:
        """The bound from ``step`` on for each of ``docs``: less for those without both terms of a pair."""
        bound = np.full(len(docs), self.left[step])
        for first, saving, apart, both in self.pairs:
            if first >= step and apart > saving:
                held = np.zeros(size, bool)
                held[both] = True
                bound -= np.where(held[docs], 0, apart - saving)
        return bound


def best_documents(wanted: list[str], lists: dict[str, tuple[np.ndarray, np.ndarray]],
                   pairs: dict[tuple[str, str], tuple[int, np.ndarray]], ids: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of a block's ``k`` best documents, best first, and how many scores were looked up or added."""
    present = {t: int(lists[t][1].max()) for t in wanted if t in lists}
    order = sorted(present, key=lambda t: (-present[t], t))
    bounds = _Bounds(order, present, pairs)
    scores, floor, step, touched = np.zeros(len(ids), np.int64), 1, 0, 0
    # A document without a score yet may still come in as long as all that is left could lift it to the floor.
    while step < len(order) and bounds.left[step] >= floor:
        docs, impacts = lists[order[step]]
        scores[docs] += impacts
        touched += len(docs)
        step += 1
        # Before half of the impact is in, the floor is too low to end this.
        if len(ids) > k and bounds.left[step] < bounds.left[0] // 2:
            floor = max(1, int(np.partition(scores, -k)[-k]))
    docs = np.flatnonzero(scores)
    while step < len(order) and len(docs):
        if len(docs) > k:
            floor = max(floor, int(np.partition(scores[docs], -k)[-k]))
        docs = docs[scores[docs] + bounds.left[step] >= floor]
        docs = docs[scores[docs] + bounds.of(step, docs, len(ids)) >= floor]
        held, impacts = lists[order[step]]
        at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        scores[docs] += np.where(held[at] == docs, impacts[at], 0)
        touched += len(docs)
        step += 1
    docs = docs[scores[docs] > 0]
    if len(docs) > k:
        docs = docs[scores[docs] >= np.partition(scores[docs], -k)[-k]]
    docs = docs[np.lexsort((ids[docs], -scores[docs]))][:k]
    return ids[docs], scores[docs], touched


def search(spark: SparkSession, index: Index, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``k`` best documents, equal scores by ascending ``doc_id``.

    ``items`` holds ``item_id, text``; rows that share an ``item_id``, NULL
    included, are one item with the terms of all of them, each counted once.
    Items without a term that occurs have no result.  Only the index's rows
    for the terms asked for are read and moved, a block to a task.
    """
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (8 * TERMS_AT_ONCE)
    results = []
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        wanted = defaultdict(set)
        for row in part.toLocalIterator():
            wanted[row["item_id"]].update(t.decode("utf-8", "surrogatepass") for t in terms(row["text"]))
        names = spark.createDataFrame([(t,) for t in sorted(set().union(*wanted.values()))], "term string")
        weights = index.weights(names)
        shared = spark.sparkContext.broadcast((weights, {i: sorted(t & weights.terms.keys()) for i, t in wanted.items()}))

        def rank(rows: pa.Table) -> pa.Table:
            weights, wanted = shared.value
            ids, lists = _impacts(rows, weights)
            pairs = {(a, b): (joint, docs.values.to_numpy()) for a, b, joint, docs in zip(
                rows["term"].to_pylist(), rows["other"].to_pylist(), rows["joint"].to_pylist(), rows["docs"]) if b}
            found = [(item, *best_documents(names, lists, pairs, ids, k)[:2]) for item, names in wanted.items()]
            return pa.table({
                "item_id": pa.array([item for item, docs, _ in found for _ in docs], pa.int64()),
                "doc_id": np.concatenate([np.zeros(0, np.int64), *[docs for _, docs, _ in found]]),
                "score": np.concatenate([np.zeros(0, np.int64), *[scores for _, _, scores in found]])})

        lists = index.blocks.join(F.broadcast(names), "term", "left_semi").select(index.blocks.columns)
        results.append(lists.unionByName(index.blocks.where("term is null")).unionByName(index.pairs)
                       .groupBy("block").applyInArrow(rank, "item_id long, doc_id long, score long"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents under ``folder`` that best match each benchmark item."""
    return search(spark, build_index(spark, table(spark, folder, "documents")), table(spark, folder, "benchmark"))
