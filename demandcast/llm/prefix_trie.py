"""The tree of openings that conversations share.

Conversations that begin with the same turns need these turns only once, say in
a cache of computed prompts or when packing them for training.  The tree has a
node for each distinct sequence of first turns, from the root, which has none,
to whole conversations.

It is built from its deepest level upwards.  On each level the conversations
that end there join the nodes that have come up from below; equal sequences
merge into one node, which passes its totals on; then every node loses its last
turn and moves up a level.  So copies are carried as one from where they end,
and a level is one aggregation with a partial one before it, however many
conversations share a node.  Levels on which nothing merges, as in a few very
long conversations, are passed in strides, twice as many at once each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.joins import hot_keys, split_hot_join
from demandcast.storage import new_run_dir

# Bytes by which a path grows with each turn: a digest of role and text, and the bytes of all texts up to here.
TURN_BYTES = 16 + 8

TOTALS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]

# Ids joined into one piece of text before they are hashed.
IDS_AT_ONCE = 100_000


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, depth`` for each conversation, where ``path`` strings its turns' codes together."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    coded = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.substring(F.sha2(F.concat(F.sha2(role, 256), text), 256), 1, 32).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    so_far = F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    code = F.struct(F.row_number().over(order).alias("place"),
                    F.concat("digest", F.lpad(F.hex(so_far), 16, "0")).alias("code"))
    found = coded.select("conv_id", code.alias("turn")).groupBy("conv_id") \
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select("conv_id").distinct()
        found = ids.join(found, "conv_id", "full").withColumn("turns", F.coalesce("turns", F.array()))
    return found.select("conv_id", F.unhex(F.array_join("turns.code", "")).alias("path"),
                        F.size("turns").alias("depth"))


def _first(turns: Column | int) -> Column:
    """The path of the first ``turns`` turns."""
    return F.substring("path", F.lit(1), F.lit(TURN_BYTES) * turns)


def _bytes(after: Column | int, to: Column | int) -> Column:
    """Bytes of the texts of a path's turns number ``after + 1`` to ``to``."""
    def so_far(turns: Column | int) -> Column:
        held = F.conv(F.hex(F.substring("path", F.lit(TURN_BYTES) * turns - 7, F.lit(8))), 16, 10).cast("long")
        return F.when(F.lit(turns) > 0, held).otherwise(0)
    return so_far(to) - so_far(after)


def _ends_as_nodes(ended: DataFrame) -> DataFrame:
    """Conversations of which no other one is a continuation, as nodes."""
    depth = F.col("depth")
    return ended.select("path", "depth", "conv_id", "n_convs", F.lit(0).cast("long").alias("n_children"),
                        F.lit(1).cast("long").alias("n_leaves"),
                        ((F.col("n_convs") - 1) * _bytes(depth - 1, depth)).alias("saved_bytes"))


def _merged(rising: DataFrame, ended: DataFrame, level: int) -> DataFrame:
    """The nodes of a level: what rises to it and the conversations that end on it, merged."""
    spared = F.col("n_convs") - 1
    risen = rising.select(_first(level).alias("path"), "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves",
                          (F.col("saved_bytes") + spared * _bytes(level, F.col("depth") - 1)).alias("saved_bytes"))
    ending = ended.where(F.col("depth") == level).select("path", "conv_id", "n_convs", *[F.lit(0).alias(c) for c in TOTALS[1:]])
    return risen.unionByName(ending).groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in TOTALS], F.count("*").alias("parts")) \
        .withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))) \
        .withColumn("saved_bytes", F.col("saved_bytes") + spared * _bytes(level - 1, level))


def _passed(rising: DataFrame, level: int) -> DataFrame:
    """The nodes between ``level`` and those that rise to it, each with one child and the conversations of that."""
    depth, at = F.col("depth"), F.col("at")
    return rising.where(depth > level + 1).withColumn("at", F.explode(F.sequence(F.lit(level + 1), depth - 1))).select(
        at.alias("depth"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves",
        (F.col("saved_bytes") + (F.col("n_convs") - 1) * _bytes(at - 1, depth - 1)).alias("saved_bytes"),
        F.when(at == level + 1, _first(level)).alias("above"))


def _peel(spark: SparkSession, ended: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """All nodes, merged from the deepest level upwards: those with a ``path``, and those passed in a stride.

    ``ended`` holds the distinct conversations.  ``above`` is the path of the
    node above, unless that was passed in a stride and so has the same members.
    """
    depth = F.col("depth")
    level, stride = (ended.agg(F.max("depth")).first()[0] or 0) + 1, 1
    nodes, levels = _ends_as_nodes(ended).limit(0), []
    _passed(nodes, 0).write.parquet(f"{folder}/passed")
    while level:
        above = max(level - stride, 0)
        rising = nodes.unionByName(_ends_as_nodes(ended.where((depth > above) & (depth < level))))
        if level - above > 1:
            if rising.select(_first(above + 1)).distinct().count() < rising.count():
                stride = (level - above) // 2
                continue
            _passed(rising, above).write.mode("append").parquet(f"{folder}/passed")
        _merged(rising, ended, above).write.parquet(f"{folder}/merged/depth={above}")
        stored = spark.read.parquet(f"{folder}/merged/depth={above}")
        stride = 1 if (stored.agg(F.max("parts")).first()[0] or 0) > 1 else 2 * (level - above)
        nodes = stored.withColumn("depth", F.lit(above)).select("path", "depth", "conv_id", *TOTALS)
        level = above
        levels.append(level)
    merged = spark.read.parquet(f"{folder}/merged").select("path", "depth", "conv_id", *TOTALS)
    found = merged.unionByName(_ends_as_nodes(ended.where(~depth.isin(levels))))
    return (found.withColumn("above", F.when((depth - 1).isin(levels), _first(depth - 1))),
            spark.read.parquet(f"{folder}/passed"))


def _ends(ended: DataFrame) -> DataFrame:
    """``path, ends_sha256``: the digest of the ids of the conversations that end at a node, ascending, comma-joined.

    Sorted ids are first strung together wherever they lie, a stretch of a
    node's ids per task, and the resulting few texts are then hashed in turn.
    So a node at which very many conversations end is not sorted in one task.
    """
    def string(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, IDS_AT_ONCE):
                part = batch.slice(at, IDS_AT_ONCE)
                rows = []
                for path, run in groupby(zip(part["path"].to_pylist(), part["conv_id"].to_pylist()), lambda r: r[0]):
                    ids = [i for _, i in run]
                    rows.append((path, ids[0], ",".join(map(str, ids))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.string()))],
                    ["path", "first_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for path, ids in zip(batch["path"].to_pylist(), batch["ids"].to_pylist()):
                if path == current:
                    state.update(b",")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = path, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["path", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], ["path", "ends_sha256"])

    return (ended.select("path", "conv_id").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .mapInArrow(string, "path binary, first_id long, ids string")
            .repartition("path").sortWithinPartitions("path", "first_id")
            .mapInArrow(digest, "path binary, ends_sha256 string"))


def prefix_tree(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of openings.

    ``turns`` holds ``conv_id, turn, role, text``.  Turns follow their number,
    NULL first; those of one number follow each other in a fixed order, and
    repeated rows are repeated turns.  A NULL role or text counts as empty, and
    turns of no conversation are left out.  ``conversations`` may name further
    conversations by ``conv_id``, which have no turn.  Other columns do not
    matter, and no conversation makes no node.

    A node is known by ``conv_id``, its smallest member, and ``depth``: its
    turns are the first ``depth`` ones of that conversation.  Besides, it has
    ``parent_conv_id`` (NULL for the root); ``n_convs``, the conversations that
    begin with it; ``n_children``; ``n_leaves`` below it, or 1; ``saved_bytes``,
    the bytes of text that sharing saves in it and below it; and
    ``ends_sha256``, a digest of the ids of those that end in it.
    """
    folder = new_run_dir(spark, "prefix_tree")
    paths(turns, conversations).write.parquet(f"{folder}/paths")
    told = spark.read.parquet(f"{folder}/paths")
    # By depth, so that each level reads its own files only.
    told.groupBy("path", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")) \
        .repartitionByRange("depth", "conv_id").write.parquet(f"{folder}/ended")
    nodes, passed = _peel(spark, spark.read.parquet(f"{folder}/ended"), folder)
    nodes = nodes.join(_ends(told), "path", "left")
    parents = nodes.where("n_children > 0").select(
        F.col("path").alias("above"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"), "n_children")
    nodes = nodes.drop("path").unionByName(passed, allowMissingColumns=True)
    hot = hot_keys(parents, ["above", "depth"], "n_children", max(1_000, nodes.count() // 1_000))
    placed = split_hot_join(nodes, parents.drop("n_children"), ["above", "depth"], "left", hot, "conv_id")
    return placed.select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"), *TOTALS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
