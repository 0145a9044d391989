"""Exact copies of texts, found without moving the texts that occur once.

Two passes over the hashes of all texts do the work.  The first fills Bloom
filters: each hash sets a few positions, and positions set twice go into a
second filter.  The second pass asks that filter about every text.  Those it
does not know occur once and stay where they are.  Only the others, the copies
and about one in a hundred of the rest, are shuffled and grouped.

Texts are equal if they agree after all ASCII white space is deleted.  NULL
counts as the empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.joins import hot_keys, split_hot_join
from demandcast.llm.text import table
from demandcast.storage import new_run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Positions that each hash sets, and positions of the filter for each row.
HASHES = 3
POSITIONS_PER_ROW = 12

# Positions that one task merges.
SEGMENT = 1 << 20

# Rows that one filter serves, which takes 100 MB then; a larger table gets a filter for each slice of its hashes.
SLICE_ROWS = 1 << 26


def positions(hashes: np.ndarray, size: int) -> np.ndarray:
    """The places of each hash in a filter of ``size`` positions, a row for each of ``HASHES`` functions."""
    bits = hashes.view(np.uint64)
    low, high = bits & np.uint64(0xFFFFFFFF), bits >> np.uint64(32) | np.uint64(1)
    return np.stack([(low + np.uint64(i) * high) % np.uint64(size) for i in range(HASHES)]).astype(np.int64)


def filter_size(rows: int) -> int:
    """Positions of a filter for ``rows`` rows, in whole segments."""
    return SEGMENT * max(1, -(-rows * POSITIONS_PER_ROW // SEGMENT))


def repeated_positions(hashes: DataFrame, size: int) -> np.ndarray:
    """Bits of the positions that the column ``hash`` sets twice or more.

    Each task sends the positions it has seen, marked if it saw them twice;
    each segment of the filter is merged in a task of its own.
    """
    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch.column(0).to_numpy(zero_copy_only=False) for batch in batches]
        places, times = np.unique(positions(np.concatenate(held or [np.zeros(0, np.int64)]), size), return_counts=True)
        segments, starts = np.unique(places // SEGMENT, return_index=True)
        codes = pa.array((places % SEGMENT * 2 + (times > 1)).astype(np.int32))
        offsets = pa.array(np.append(starts, len(places)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(segments), pa.ListArray.from_arrays(offsets, codes)],
                                         ["segment", "codes"])

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        codes = rows["codes"].combine_chunks().flatten().to_numpy()
        times = np.bincount(codes >> 1, 1 + (codes & 1), SEGMENT)
        return pa.table({"segment": [key[0].as_py()], "bits": [np.packbits(times > 1).tobytes()]})

    merged = hashes.mapInArrow(seen, "segment long, codes array<int>") \
        .groupBy("segment").applyInArrow(merge, "segment long, bits binary")
    bits = np.zeros(size // 8, np.uint8)
    for row in merged.toLocalIterator():
        start = row["segment"] * SEGMENT // 8
        bits[start:start + SEGMENT // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def possibly_repeated(hashes: DataFrame, rows: int) -> Column:
    """Whether the column ``hash`` may hold a value of ``hashes`` that occurs there twice; never wrong in saying no."""
    size = filter_size(rows)
    shared = hashes.sparkSession.sparkContext.broadcast(repeated_positions(hashes, size))

    @F.arrow_udf("boolean")
    def known(values: pa.Array) -> pa.Array:
        places = positions(values.to_numpy(zero_copy_only=False), size)
        return pa.array((shared.value[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).all(0))

    return known(F.col("hash"))


def _marked(spark: SparkSession, documents: DataFrame, carried: Column) -> DataFrame:
    """``carried, digest, keep_id, group_size, kept`` for each row of ``documents``."""
    folder = new_run_dir(spark, "exact_dedup")
    text = F.coalesce("text", F.lit(""))
    documents.select(carried.alias("carried"), "doc_id", F.length(text).alias("length"),
                     F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("digest"),
                     F.monotonically_increasing_id().alias("place")) \
        .withColumn("hash", F.xxhash64("digest")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    count = rows.count()
    slices = max(1, -(-count // SLICE_ROWS))
    once = []
    for number in range(slices):
        part = rows if slices == 1 else rows.where(F.pmod(F.xxhash64("hash"), F.lit(slices)) == number)
        repeated = possibly_repeated(part.select("hash"), -(-count // slices))
        part.where(repeated).write.mode("append").parquet(f"{folder}/repeated")
        once.append(part.where(~repeated))
    repeated = spark.read.parquet(f"{folder}/repeated")
    # The longest original stays, then the smallest doc_id, then the first of equal rows.
    best = F.min(F.struct((-F.col("length")).alias("length"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "place"))
    repeated.groupBy("digest").agg(F.count("*").alias("group_size"), best.alias("best")) \
        .select("digest", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.place").alias("keep_place")) \
        .write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    # At most a thousand groups hold more than a thousandth of all rows.
    hot = hot_keys(groups, ["digest"], "group_size", max(1_000, count // 1_000))
    result = split_hot_join(repeated, groups, ["digest"], "inner", hot, "place") \
        .select("carried", "digest", "keep_id", "group_size", (F.col("place") == F.col("keep_place")).alias("kept"))
    for part in once:
        result = result.unionByName(part.select("carried", "digest", F.col("doc_id").alias("keep_id"),
                                                F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")))
    return result


def group_exact_copies(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``documents``.

    Of equal texts, the row with the most code points in its original text
    stays, then the one with the smallest ``doc_id`` (NULL last); of rows that
    agree in both, one.  ``keep_id`` is the ``doc_id`` of the row that stays,
    and ``text_sha256`` the digest of the text without white space.  An empty
    table gives no rows; further columns do not matter.
    """
    return _marked(spark, documents, F.col("doc_id")).select(
        F.col("carried").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_exact_copies(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that stay by the rule of :func:`group_exact_copies`, all columns as they were."""
    return _marked(spark, documents, F.struct("*")).where("kept").select("carried.*")


def mark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document under ``folder`` with the group of exact copies it belongs to."""
    return group_exact_copies(spark, table(spark, folder, "documents"))
