"""Approximate nearest neighbours by cosine, from balanced posting lists.

A sample of the vectors is clustered into lists of about equal size.  Each
vector goes to the list of its nearest centroid, and to others that are nearly
as near, so that neighbours across a border are still found together.  A graph
between the centroids finds these few without comparing all.  A query searches
the same graph.  It reads the lists whose centroids are within a ratio of the
nearest one's distance, so one in a dense part reads few and one between lists
reads many, and compares itself with all vectors there, in double precision.
The right ratio and the breadth of the graph search depend on how the vectors
lie, so they are measured: a sample of the queries is compared with every
vector, and both are set so that their true neighbours are found.

Equal vectors are indexed once, with as many of their smallest ids as an
answer can hold, which changes no answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.text import table
from demandcast.storage import new_run_dir

# Vectors that the clustering is fitted on, the size of a list it aims at, and the most lists.
SAMPLE = 20_000
LIST_SIZE = 250
MAX_LISTS = 8_192

GRAPH_LINKS = 16
BEAM = 48
# A vector is stored in lists whose centroid lies within so many times the nearest one's distance.
STORE_RATIO, STORE_LISTS = 1.05, 4
# The share of true neighbours that the lists read must hold for a sample of queries.
RECALL, RECALL_QUERIES = 0.97, 400
# Lists are compared in about so many pieces, or in more where one would hold over ``PIECE_SIZE`` vectors.
PIECES, PIECE_SIZE = 64, 50_000


def distances(cosines: np.ndarray) -> np.ndarray:
    """Distances of unit vectors with the given cosines."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


@dataclass(frozen=True)
class CentroidGraph:
    """Unit centroids, the nearest others of each, and where a search starts."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def nearest(self, vectors: np.ndarray, ratio: float, most: int | None = None, beam: int = BEAM,
                sizes: np.ndarray | None = None, least: int = 0) -> list[np.ndarray]:
        """The lists of each unit vector, nearest first, within ``ratio`` of the nearest distance.

        Given the ``sizes`` of the lists, further ones follow until they hold ``least`` vectors.
        """
        ids, cosines = self._search(vectors, beam)
        distance = distances(cosines)
        near = distance <= ratio * distance[:, :1] + 1e-6
        if sizes is not None:
            near |= np.cumsum(sizes[ids], 1) - sizes[ids] < least
        return [row[keep][:most] for row, keep in zip(ids, near & np.isfinite(cosines))]

    def _search(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search for all vectors side by side: open the best unopened centroid until none is left."""
        n, width = len(vectors), min(beam, len(self.centroids))
        rows = np.arange(n)[:, None]
        ids = np.tile(self.entries, (n, 1))
        seen = np.zeros((n, len(self.centroids)), bool)
        seen[:, self.entries] = True
        cosines = vectors @ self.centroids[self.entries].T
        opened = np.zeros(ids.shape, bool)
        while True:
            order = np.argsort(-cosines, axis=1, kind="stable")[:, :width]
            ids, cosines, opened = ids[rows, order], cosines[rows, order], opened[rows, order]
            closed = opened | ~np.isfinite(cosines)
            if closed.all():
                return ids, cosines
            best = closed.argmin(1)[:, None]
            done = closed.all(1)[:, None]
            opened[rows, best] = True
            found = self.links[ids[rows, best][:, 0]]
            new = np.einsum("nd,nkd->nk", vectors, self.centroids[found])
            new[seen[rows, found] | done] = -np.inf
            seen[rows, found] = True
            ids, cosines = np.hstack([ids, found]), np.hstack([cosines, new])
            opened = np.hstack([opened, np.zeros(found.shape, bool)])


def cluster(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 5) -> CentroidGraph:
    """Balanced k-means on unit vectors: full lists look farther away, so that others take what they can."""
    random = np.random.default_rng(seed)
    centroids = sample[random.permutation(len(sample))[:lists]].copy()
    penalty = np.zeros(len(centroids), np.float32)
    for _ in range(rounds):
        owner = np.concatenate([(part @ centroids.T - penalty).argmax(1)
                                for part in np.array_split(sample, 1 + len(sample) // 2000)])
        sizes = np.bincount(owner, minlength=len(centroids))
        penalty += 0.02 * (sizes * len(centroids) / len(sample) - 1).clip(-1, 2).astype(np.float32)
        order = np.argsort(owner, kind="stable")
        filled = np.flatnonzero(sizes)
        sums = np.add.reduceat(sample[order], np.searchsorted(owner[order], filled), axis=0)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids[filled] = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids[filled])
    near = centroids @ centroids.T
    np.fill_diagonal(near, -np.inf)
    links = np.argsort(-near, axis=1, kind="stable")[:, :GRAPH_LINKS]
    # Besides near ones each centroid links to a few at random, so that every part can be reached.
    links = np.hstack([links, random.integers(0, len(centroids), (len(centroids), 4))])
    return CentroidGraph(centroids, links, random.permutation(len(centroids))[:32])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, no non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that the squares of very large or small components stay finite.
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _in_lists(vectors: DataFrame, graph) -> DataFrame:
    """``key, vector, list``: each vector once for every list it is stored in."""
    def assign(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = graph.value.nearest(_unit(_matrix(part["vector"])).astype(np.float32), STORE_RATIO, STORE_LISTS)
                rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                yield pa.RecordBatch.from_arrays([part["key"].take(rows), part["vector"].take(rows),
                                                  pa.array(np.concatenate(found).astype(np.int32))], ["key", "vector", "list"])
    return vectors.select("key", "vector").mapInArrow(assign, "key long, vector array<double>, list int")


def _true_neighbours(distinct: DataFrame, keys: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """``query, key``: the ``k`` nearest other vectors of a few queries, each compared with every vector."""
    shared = distinct.sparkSession.sparkContext.broadcast((keys, queries))

    def closest(batches):
        own_keys, own = shared.value
        found, cosines = np.zeros((len(own), 0), np.int64), np.zeros((len(own), 0), np.float32)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                others = np.broadcast_to(part["key"].to_numpy(), (len(own), part.num_rows))
                new = own @ _unit(_matrix(part["vector"])).astype(np.float32).T
                new[others == own_keys[:, None]] = -np.inf
                found, cosines = np.hstack([found, others]), np.hstack([cosines, new])
                best = np.argpartition(-cosines, min(k, cosines.shape[1]) - 1, axis=1)[:, :k]
                found, cosines = np.take_along_axis(found, best, 1), np.take_along_axis(cosines, best, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own_keys, found.shape[1])), pa.array(found.ravel()),
                                          pa.array(cosines.ravel())], ["query", "key", "cosine"])
    near = Window.partitionBy("query").orderBy(F.desc("cosine"), "key")
    return distinct.select("key", "vector").mapInArrow(closest, "query long, key long, cosine float") \
        .where(F.col("cosine") > float("-inf")) \
        .withColumn("place", F.row_number().over(near)).where(F.col("place") <= k).select("query", "key")


def measured_reach(distinct: DataFrame, stored: DataFrame, graph: CentroidGraph, k: int) -> tuple[float, int]:
    """The distance ratio and the breadth of search with which a sample of queries finds ``RECALL`` of its neighbours."""
    sample = distinct.where("is_query").select("key", "vector").orderBy("key").limit(RECALL_QUERIES).toArrow()
    if not len(sample):
        return 1.0, BEAM
    keys, queries = sample["key"].to_numpy(), _unit(_matrix(sample["vector"])).astype(np.float32)
    held = stored.select("key", "list").join(F.broadcast(_true_neighbours(distinct, keys, queries, k)), "key").toPandas()
    if held.empty:
        return 1.0, BEAM
    away = distances(queries @ graph.centroids.T)
    query = np.searchsorted(keys, held["query"])
    held["ratio"] = away[query, held["list"]] / np.maximum(away[query].min(1), 1e-6)
    needed = np.sort(held.groupby(["query", "key"])["ratio"].min())
    # Half of the loss allowed is left to the search of the graph.
    ratio = float(needed[int(np.ceil((1 + RECALL) / 2 * len(needed))) - 1])
    beam = BEAM
    while True:
        read = np.zeros(away.shape, bool)
        for row, lists in zip(read, graph.nearest(queries, ratio, beam=beam)):
            row[lists] = True
        held["found"] = read[query, held["list"]]
        if held.groupby(["query", "key"])["found"].max().mean() >= RECALL or beam >= len(graph.centroids):
            return ratio, beam
        beam *= 2


def _asked(queries: DataFrame, graph, ratio: float, beam: int, least: int, sizes: np.ndarray, first_piece: np.ndarray,
           pieces: np.ndarray) -> DataFrame:
    """``key, vector, piece, lists``: each query once for every piece that holds some of the lists it reads."""
    def ask(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                near = graph.value.nearest(_unit(_matrix(part["vector"])).astype(np.float32), ratio, beam=beam,
                                           sizes=sizes, least=least)
                lists, reader = np.concatenate(near), np.repeat(np.arange(len(near)), [len(n) for n in near])
                times = pieces[lists]
                rows = np.repeat(reader, times)
                within = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
                lists = np.repeat(lists, times)
                piece = first_piece[lists] + within
                order = np.lexsort((piece, rows))
                rows, piece, lists = rows[order], piece[order], lists[order]
                starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(piece, prepend=-1))
                taken = pa.array(rows[starts])
                read = pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)).astype(np.int32)),
                                                pa.array(lists.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part["key"].take(taken), part["vector"].take(taken),
                                                  pa.array(piece[starts].astype(np.int32)), read],
                                                 ["key", "vector", "piece", "lists"])
    return queries.select("key", "vector").mapInArrow(ask, "key long, vector array<double>, piece int, lists array<int>")


def _compare(k: int):
    """The ``k`` nearest vectors of each query in those lists of one piece that it reads."""
    def compare(queries: pa.Table, stored: pa.Table) -> pa.Table:
        none = pa.table({"query": pa.array([], pa.int64()), "key": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(queries) or not len(stored):
            return none
        stored = stored.sort_by([("list", "ascending"), ("key", "ascending")])
        keys, vectors = stored["key"].to_numpy(), _unit(_matrix(stored["vector"]))
        distinct, same = np.unique(keys, return_inverse=True)
        lists, starts = np.unique(stored["list"].to_numpy(), return_index=True)
        # A few more than wanted, as the exact scores below may order near ties differently.
        most = k + 8
        found = [none]
        for begin in range(0, len(queries), 500):
            part = queries.slice(begin, 500).combine_chunks()
            own, read = _unit(_matrix(part["vector"])), part["lists"].combine_chunks()
            readers = np.repeat(np.arange(len(part)), read.value_lengths().to_numpy())
            read = read.flatten().to_numpy()
            rows, places, cosines = [], [], []
            for name, start, end in zip(lists, starts, np.append(starts[1:], len(keys))):
                reader = readers[read == name]
                near = own[reader] @ vectors[start:end].T
                best = np.argpartition(-near, min(most, end - start) - 1, axis=1)[:, :most]
                rows.append(np.repeat(reader, best.shape[1]))
                places.append(start + best.ravel())
                cosines.append(np.take_along_axis(near, best, 1).ravel())
            rows, places, cosines = map(np.concatenate, (rows, places, cosines))
            # A vector in several lists counts once.
            once = np.unique(rows * len(distinct) + same[places], return_index=True)[1]
            once = once[np.lexsort((-cosines[once], rows[once]))]
            rows, places = rows[once], places[once]
            kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < most
            rows, places = rows[kept], places[kept]
            found.append(pa.table({"query": part["key"].to_numpy()[rows], "key": keys[places],
                                   "score": np.einsum("nd,nd->n", own[rows], vectors[places])}))
        return pa.concat_tables(found)
    return compare


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows found for each row that is a query.

    ``vectors`` holds ``vec_id, embedding``.  Ties go to the smaller
    ``vec_id``.  A row delivered twice counts once.  Vectors without a
    direction take no part, nor do those of another length than most have
    (the shorter one, if two are as common).
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "nearest")
    vector = F.col("embedding").cast("array<double>")
    vectors.where(F.col("vec_id").isNotNull()).select("vec_id", is_query.alias("is_query"), vector.alias("vector")) \
        .where(usable(F.col("vector"))).withColumn("key", F.xxhash64("vector")).withColumn("length", F.size("vector")) \
        .write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    usual = rows.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.col("length") == (usual["length"] if usual else 0))
    rank = F.dense_rank().over(Window.partitionBy("key").orderBy("vec_id"))
    ids = rows.select("key", "vec_id").withColumn("place", rank).where(F.col("place") <= k + 1).drop("place").distinct()
    rows.groupBy("key").agg(F.first("vector").alias("vector"), F.max("is_query").alias("is_query")) \
        .write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    sample = distinct.select("vector").orderBy("key").limit(SAMPLE).toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = int(np.clip(distinct.count() // LIST_SIZE, 1, min(MAX_LISTS, len(sample))))
    graph = spark.sparkContext.broadcast(cluster(_unit(_matrix(sample["vector"])).astype(np.float32), lists))

    _in_lists(distinct, graph).write.parquet(f"{folder}/lists")
    stored = spark.read.parquet(f"{folder}/lists")
    sizes = np.zeros(lists, np.int64)
    for row in stored.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    piece_size = int(np.clip(sizes.sum() // PIECES, LIST_SIZE, PIECE_SIZE))
    # Short lists share a piece; one longer than a piece is dealt over several.
    first_piece, pieces = (np.cumsum(sizes) - sizes) // piece_size, -(-sizes // piece_size)
    ratio, beam = measured_reach(distinct, stored, graph.value, k)
    # Lists enough for a full answer, the query itself and its copies in other lists counted off.
    asked = _asked(distinct.where("is_query"), graph, ratio, beam, STORE_LISTS * (k + 1), sizes, first_piece, pieces)
    of_list = spark.createDataFrame([(i, int(f), int(p)) for i, (f, p) in enumerate(zip(first_piece, pieces)) if p],
                                    "list int, first int, pieces int")
    piece = F.col("first") + F.pmod(F.xxhash64("key"), F.col("pieces")).cast("int")
    stored = stored.join(F.broadcast(of_list), "list").select("list", piece.alias("piece"), "key", "vector")
    pairs = asked.groupBy("piece").cogroup(stored.groupBy("piece")) \
        .applyInArrow(_compare(k + 1), "query long, key long, score double")
    # A vector in several lists is found several times, with the same score.
    best = pairs.groupBy("query", "key").agg(F.max("score").alias("score"))
    found = best.join(ids, "key").withColumnRenamed("vec_id", "found_id")
    near = Window.partitionBy("query").orderBy(F.desc("score"), "found_id")
    found = found.withColumn("place", F.row_number().over(near)).where(F.col("place") <= k + 1).select("query", "found_id", "score")
    queries = rows.where("is_query").select("vec_id", "key").distinct()
    answers = queries.join(found, queries["key"] == found["query"]).where("found_id <> vec_id")
    order = Window.partitionBy("vec_id").orderBy(F.desc("score"), "found_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select(F.col("vec_id").alias("query_id"), "rank", F.col("found_id").alias("vec_id"), "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every embedding whose id is divisible by 50."""
    return search(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
