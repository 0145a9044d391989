"""Mixing sources to target weights, in words.

Each source gets a budget of words.  Whole passes over the source come first;
what is left of the budget is filled with some of its documents.  Documents of
equal length are interchangeable for that, so it is enough to decide how many
of each length to take: a subset-sum problem over a count by length.  Which
ones are taken is then settled by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.text import WORD, table
from demandcast.storage import new_run_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2
SEED = 11

# Columns that the mix needs and adds, named so as not to clash with those of a corpus.
SIZE, SOURCE_SIZE, TARGET, COPIES = "_mix_size", "_mix_source_size", "_mix_target", "_mix_copies"

# Words of a budget that are filled exactly: few first, as that mostly suffices, and more where it misses the budget.
EXACT_WORDS = (20_000, 2_000_000)

# Documents of one source and length are ranked in so many parts, so that no task gets them all.
PARTS = 64


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def budgets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            max_passes: int = MAX_PASSES) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, NULL last, weigh ``weights``, repeating, and
    share ``share`` times all words.  None gets more than ``max_passes`` times
    its own words; what it leaves is shared out among the others.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    size = np.array([sizes[name] for name in names], float)
    weight = np.resize(np.array(weights, float), len(names))
    target, open_ = np.zeros(len(names)), np.ones(len(names), bool)
    while open_.any():
        left = share * size.sum() - target[~open_].sum()
        target[open_] = weight[open_] * max(left, 0) / weight[open_].sum()
        over = open_ & (target > max_passes * size)
        if not over.any():
            break
        target[over] = max_passes * size[over]
        open_ &= ~over
    return dict(zip(names, target.tolist()))


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words add up to ``budget``, or just below.

    A budget within the larger of ``EXACT_WORDS`` gets the best sum there is.
    """
    if budget >= lengths @ counts:
        return counts.copy()
    for exact in EXACT_WORDS:
        taken = _fill(lengths, counts, budget, exact)
        if lengths @ taken == budget:
            break
    return taken


def _fill(lengths: np.ndarray, counts: np.ndarray, budget: int, exact: int) -> np.ndarray:
    """Fill all but ``exact`` words by shares and whole documents, the rest by dynamic programming.

    The same share of every length is taken first.  If that leaves too much,
    as with few documents of each length, long ones follow, so that short ones
    are left for the sums that have to be reached.
    """
    taken = np.floor(counts * max(budget - exact, 0) / max(int(lengths @ counts), 1)).astype(np.int64)
    left = budget - int(lengths @ taken)
    for i in np.argsort(-lengths):
        if left <= exact:
            break
        more = min(int(counts[i] - taken[i]), (left - exact // 2) // max(int(lengths[i]), 1))
        taken[i] += more
        left -= more * int(lengths[i])
    # first[s]: the bundle with which the sum s was first reached, so that the way back uses each bundle once.
    first = np.full(left + 1, -1, np.int32)
    first[0] = np.iinfo(np.int32).max
    bundles, highest = [], 0
    for i in np.argsort(lengths):
        free, size = int(counts[i] - taken[i]), 1
        while free > 0 and 0 < lengths[i] <= left and first[left] < 0:
            size = min(size, free)
            step = size * int(lengths[i])
            if step <= left:
                highest = min(highest + step, left)
                new = np.flatnonzero((first[step:highest + 1] < 0) & (first[:highest + 1 - step] >= 0)) + step
                first[new] = len(bundles)
                bundles.append((i, size))
            free -= size
            size *= 2
    at = int(np.flatnonzero(first >= 0).max())
    while at:
        i, size = bundles[first[at]]
        taken[i] += size
        at -= size * int(lengths[i])
    return taken


def _by_source(targets: dict[str | None, float]):
    """A function from one source's count by length to its whole passes and the documents taken once more."""
    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        name = rows["_mix_source"].iloc[0]
        target = targets[None if pd.isna(name) else name]
        total = int((rows["_mix_length"] * rows["n"]).sum())
        passes = int(target // total) if total else 0
        extra = fill(rows["_mix_length"].to_numpy(), rows["n"].to_numpy(), round(target - passes * total))
        return pd.DataFrame({"plan_source": rows["_mix_source"], "plan_length": rows["_mix_length"], "_mix_passes": passes, "extra": extra})
    return choose


def mix(documents: DataFrame, sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        max_passes: int = MAX_PASSES, seed: int = SEED) -> DataFrame:
    """Add how often the mix takes each row, with its source's size and target, to ``documents``.

    ``documents`` holds ``doc_id``, ``source`` and ``SIZE``, the words of each
    row, and may carry more.  ``sizes`` is a stored table of these three
    columns for the same rows, which is read several times.  The columns
    added are ``SOURCE_SIZE``, ``TARGET`` and ``COPIES``.  One number per
    source reaches the driver.
    """
    spark = documents.sparkSession
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS))
    totals = {row["source"]: row["n"] for row in sizes.groupBy("source").agg(F.sum(SIZE).alias("n")).collect()}
    targets = budgets(totals, weights, share, max_passes)
    counted = sizes.groupBy(F.col("source").alias("_mix_source"), F.col(SIZE).alias("_mix_length"), part.alias("_mix_part")) \
        .agg(F.count("*").alias("n"))
    plan = counted.groupBy("_mix_source", "_mix_length").agg(F.sum("n").alias("n")).groupBy("_mix_source") \
        .applyInPandas(_by_source(targets), "plan_source string, plan_length long, _mix_passes int, extra long")
    before = F.sum("n").over(Window.partitionBy("_mix_source", "_mix_length").orderBy("_mix_part")) - F.col("n")
    quotas = counted.withColumn("before", before) \
        .join(plan, F.col("_mix_source").eqNullSafe(F.col("plan_source")) & (F.col("_mix_length") == F.col("plan_length"))) \
        .select("_mix_source", "_mix_length", "_mix_part", "_mix_passes", (F.col("extra") - F.col("before")).alias("_mix_quota"))
    by_source = spark.createDataFrame([(name, int(totals[name]), targets[name]) for name in targets],
                                      f"_mix_of string, {SOURCE_SIZE} long, {TARGET} double")
    order = Window.partitionBy("source", SIZE, "_mix_in").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    return (documents.withColumn("_mix_in", part).withColumn("_mix_rank", F.row_number().over(order))
            .join(quotas, F.col("source").eqNullSafe(F.col("_mix_source")) & (F.col(SIZE) == F.col("_mix_length"))
                  & (F.col("_mix_in") == F.col("_mix_part")))
            .join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("_mix_of")))
            .select(*documents.columns, SOURCE_SIZE, TARGET,
                    (F.col("_mix_passes") + (F.col("_mix_rank") <= F.col("_mix_quota")).cast("int")).alias(COPIES)))


def store_sizes(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """A stored table of ``doc_id``, ``source`` and ``SIZE``."""
    path = new_run_dir(spark, "mixing")
    documents.select("doc_id", "source", word_count(F.col("text")).alias(SIZE)).write.parquet(path)
    return spark.read.parquet(path)


def repeat_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Each document row as often as the mix takes it; rows without a word are left out."""
    sized = documents.withColumn(SIZE, word_count(F.col("text")))
    return mix(sized, store_sizes(spark, documents)).where(F.col(SIZE) > 0) \
        .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), F.col(COPIES)))) \
        .select(*documents.columns)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document, all in words."""
    sizes = store_sizes(spark, table(spark, folder, "documents"))
    return mix(sizes, sizes).select("doc_id", F.col(SIZE).alias("size"), F.col(SOURCE_SIZE).alias("source_size"),
                                    F.col(TARGET).alias("target"), (F.col(COPIES) * F.col(SIZE)).alias("taken"))
