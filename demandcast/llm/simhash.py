"""Near-duplicates by SimHash fingerprints.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word
shingles, so similar texts differ in few bits.  Documents whose fingerprints
differ in at most ``max_bits`` bits are linked, and linked ones form a group.

Only distinct fingerprints are compared.  Of ``max_bits + 2`` stretches of
bits, two fingerprints within reach share at least two whole ones, so only
those that do meet in a task.  There, a table of each fingerprint's distances
to many reference fingerprints discards most pairs: distances to the same
reference differ by no more than the two fingerprints do.  What the table
leaves is verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.functions.joins import hot_keys, split_hot_join
from demandcast.llm.components import connected_components
from demandcast.llm.text import per_text, table, words
from demandcast.storage import new_run_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Fingerprints that are compared in one task, and those of one stretch of bits that stay together in it.
TASK_ROWS = 200_000
BUCKET_ROWS = 20_000

# Buckets of up to so many fingerprints are compared pair by pair.
SMALL_BUCKET = 16

REFERENCES = np.random.default_rng(64).integers(0, 2**64, 24, dtype=np.uint64)
_SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's lower-cased words; 0 without a word."""
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found).lower()
    size = min(shingle_words, len(found))
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(found) - size + 1]
    ends = ends[size - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        shingles = map(joined.__getitem__, map(slice, starts[part].tolist(), ends[part].tolist()))
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``struct(bits)``: the fingerprint as a signed 64-bit number; NULL counts as the empty text."""
    def apply(texts: list[str]) -> list[np.ndarray]:
        return [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)]
    return per_text(apply, T.StructType([T.StructField("bits", T.LongType())]))(text)


def _distances(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits[:, None] ^ REFERENCES)


def _near(left: np.ndarray, right: np.ndarray, bits: np.ndarray, table_: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the pairs of places are within reach: by the distance table first, then bit by bit."""
    for column in table_.T:
        fits = np.abs(column[left].astype(np.int8) - column[right].astype(np.int8)) <= max_bits
        left, right = left[fits], right[fits]
        if not len(left):
            break
    near = np.bitwise_count(bits[left] ^ bits[right]) <= max_bits
    return np.stack([left[near], right[near]], 1)


def _large_bucket(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect whatever is within reach in one bucket, though not all of them.

    Fingerprints near one of the bucket's own references hang together
    already, and so do those of references whose surroundings overlap.  Of
    the largest set that hangs together no two need comparing, so only the
    others are compared with all, and each links to any such set once.
    """
    n = len(bits)
    own = np.unique(np.linspace(0, n - 1, 64).astype(int))
    near = np.bitwise_count(bits[own][:, None] ^ bits) <= max_bits
    found = [np.stack([own[np.nonzero(near)[0]], np.nonzero(near)[1]], 1)]
    touch = near.astype(np.float32) @ near.T.astype(np.float32) > 0
    sets = np.arange(len(own))
    for _ in own:
        sets = np.where(touch, sets, len(own)).min(1)
    held = near.any(0)
    member = np.where(held, sets[near.argmax(0)], len(own) + np.arange(n))
    largest = np.bincount(member[held]).argmax()
    others = np.flatnonzero(member != largest)
    distances = _distances(bits)
    first = distances.T[:4].astype(np.int8)
    for at in range(0, len(others), 64):
        some = others[at:at + 64]
        fits = member[some][:, None] != member
        for column in first:
            fits &= np.abs(column[some][:, None] - column) <= max_bits
        left, right = np.nonzero(fits)
        pairs = _near(some[left], right, bits, distances, max_bits)
        _, once = np.unique(pairs[:, 0] * (n + len(own)) + member[pairs[:, 1]], return_index=True)
        found.append(pairs[once])
    return np.concatenate(found)


def links_in_buckets(buckets: np.ndarray, bits: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Pairs of fingerprints that link all within ``max_bits`` of each other in the same bucket."""
    order = np.argsort(buckets, kind="stable")
    buckets, bits = buckets[order], bits[order]
    starts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    sizes = np.diff(np.append(starts, len(buckets)))
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    distances = _distances(bits)
    found = [np.zeros((0, 2), np.int64)]
    for apart in range(1, min(SMALL_BUCKET, sizes.max())):
        left = np.flatnonzero((buckets[apart:] == buckets[:-apart]) & small[apart:])
        found.append(_near(left, left + apart, bits, distances, max_bits))
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        found.append(start + _large_bucket(bits[start:start + size], max_bits))
    pairs = np.concatenate(found)
    return np.sort(bits[pairs[pairs[:, 0] != pairs[:, 1]]].view(np.int64), axis=1)


def _stretches(bits: Column, max_bits: int) -> list[Column]:
    """For each two of ``max_bits + 2`` stretches of a fingerprint, a number for what they hold."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:])]
    signed = [int(np.uint64(m + n).astype(np.int64)) for m, n in combinations(masks, 2)]
    return [F.xxhash64(bits.bitwiseAND(F.lit(mask)), F.lit(i)) for i, mask in enumerate(signed)]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints ``bits`` within ``max_bits`` of each other.

    ``distinct`` is a stored table of distinct fingerprints.  A bucket of more
    than ``BUCKET_ROWS`` is cut into pieces of which every two meet in a task.
    """
    keyed = distinct.select("bits", F.explode(F.array(*_stretches(F.col("bits"), max_bits))).alias("bucket"))
    tasks = 1 + distinct.count() * len(_stretches(F.col("bits"), max_bits)) // TASK_ROWS
    crowded = keyed.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS) \
        .select("bucket", F.ceil(F.col("count") / BUCKET_ROWS).alias("pieces"))
    if not crowded.isEmpty():
        piece = F.pmod(F.xxhash64("bits"), F.col("pieces"))
        keyed = keyed.join(crowded, "bucket", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1))) \
            .withColumn("piece", piece).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))) \
            .select("bits", F.when(F.col("pieces") == 1, F.col("bucket")).otherwise(
                F.xxhash64("bucket", F.least("piece", "other"), F.greatest("piece", "other"))).alias("bucket"))

    def links(rows: pa.Table) -> pa.Table:
        pairs = links_in_buckets(rows["bucket"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return keyed.withColumn("task", F.pmod(F.xxhash64("bucket"), F.lit(tasks))) \
        .groupBy("task").applyInArrow(links, "a long, b long")


def _groups(spark: SparkSession, documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, text_hash, bits, component_id, component_bits`` for each row.

    Both joins that name groups split hot keys: a fingerprint may belong to
    very many rows, and a group may have very many fingerprints.
    """
    folder = new_run_dir(spark, "simhash")
    documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(F.col("text"), shingle_words).alias("f"),
                     F.monotonically_increasing_id().alias("place")) \
        .select("doc_id", "text_hash", "f.bits", "place").write.parquet(f"{folder}/fingerprints")
    rows = spark.read.parquet(f"{folder}/fingerprints")
    rows.groupBy("bits").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    # At most a thousand keys hold more than a thousandth of all rows.
    most = max(1_000, rows.count() // 1_000)
    members = connected_components(near_links(distinct, max_bits)).withColumnsRenamed(
        {"node": "bits", "component": "component_bits"})
    distinct.join(members, "bits", "left").withColumn("component_bits", F.coalesce("component_bits", "bits")) \
        .write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")
    named.groupBy("component_bits").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members")) \
        .write.parquet(f"{folder}/smallest")
    smallest = spark.read.parquet(f"{folder}/smallest")
    split_hot_join(named.select("bits", "rows", "component_bits"), smallest.drop("members"), ["component_bits"], "inner",
                   hot_keys(smallest, ["component_bits"], "members", most), "bits").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    return split_hot_join(rows, groups.drop("rows"), ["bits"], "inner", hot_keys(groups, ["bits"], "rows", most), "place")


def group_near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, bits, component_id`` for each row; ``component_id`` is the smallest ``doc_id`` of its group.

    Texts without a word have fingerprint 0 and link like any other.
    """
    return _groups(spark, documents, shingle_words, max_bits).select("doc_id", "bits", "component_id")


def keep_one_per_group(spark: SparkSession, documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """Of each group of near-duplicates, one row with the smallest ``doc_id``, all columns as they were."""
    kept = (_groups(spark, documents, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("component_bits").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept"))
            .select(F.col("kept.doc_id").alias("_kept_id"), F.col("kept.text_hash").alias("_kept_hash")).distinct())
    return (documents.withColumn("_text_hash", F.xxhash64("text"))
            .join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_hash") == F.col("_kept_hash")))
            .dropDuplicates(["_kept_id", "_kept_hash"]).select(*documents.columns))


def label_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document; the fingerprint in 16 hexadecimal digits."""
    found = group_near_duplicates(spark, table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
