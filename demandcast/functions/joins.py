"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor.  Larger
# lookups fall back to a shuffle join that adaptive execution may still turn
# into a broadcast, or split when a key is skewed.
BROADCAST_ROW_LIMIT = 1_000_000


# Largest lookup in bytes, as its values take up.
BROADCAST_BYTE_LIMIT = 100 << 20


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``df`` is within both limits, by one aggregate that counts partially in each partition."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType.typeName() == "string"]
    size = sum(texts, F.lit(8 * len(df.columns))).cast("long")
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes")).first()
    return found["rows"] <= max_rows and (found["bytes"] or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it is within the broadcast limits, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def translate(df: DataFrame, column: str, dictionary: DataFrame, output: str | None = None,
              max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Replace whole values of ``column`` by the dictionary value of the same key.

    Matching is exact (case-sensitive, no trimming); values without a key pass
    through, and each value is translated once, never chained.  The result is
    written to ``output`` (``column`` by default).  Dictionary keys must be unique.
    """
    output = output or column
    lookup = bounded_broadcast(
        dictionary.select(F.col("key").alias("_dict_key"), F.col("value").alias("_dict_value")), max_rows)
    joined = df.join(lookup, df[column] == lookup["_dict_key"], "left")
    return (joined.withColumn(output, F.coalesce(F.col("_dict_value"), F.col(column)))
            .drop("_dict_key", "_dict_value"))


# Rows of one key that one task joins; keys holding more are split.
ROWS_PER_SPLIT = 2_000_000


def hot_keys(counts: DataFrame, keys: list[str], count_column: str,
             rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Keys holding more than ``rows_per_split`` rows, with the number of splits each needs.

    At most ``total rows / rows_per_split`` keys qualify, so the result is
    small enough to broadcast whatever the data size.
    """
    return counts.filter(F.col(count_column) > rows_per_split).select(
        *keys, F.ceil(F.col(count_column) / F.lit(rows_per_split)).cast("int").alias("_splits"))


def split_hot_join(big: DataFrame, small: DataFrame, keys: list[str], how: str, hot: DataFrame,
                   split_by: str) -> DataFrame:
    """Equi-join in which the ``big`` rows of each hot key are dealt over its splits.

    A hot key's ``big`` rows get a split number from a hash of ``split_by``;
    its ``small`` row is copied once per split; the join runs on the keys
    plus the split number.  Rows with a NULL key match nothing and are dealt
    over all tasks.  Other keys use split 0 and one copy, so the
    result equals the plain join, while no task receives more than about
    ``ROWS_PER_SPLIT`` rows of one key.
    """
    hot = F.broadcast(hot)
    splits, place = F.col("_splits"), F.xxhash64(F.col(split_by))
    no_key = reduce(or_, [F.col(k).isNull() for k in keys])
    spread = (big.join(hot, keys, "left")
              .withColumn("_split", F.when(no_key, F.pmod(place, F.lit(1 << 20)).cast("int"))
                          .when(splits.isNull(), F.lit(0)).otherwise(F.pmod(place, splits).cast("int")))
              .drop("_splits"))
    copies = (small.join(hot, keys, "left")
              .withColumn("_split", F.explode(F.sequence(F.lit(0), F.coalesce(splits, F.lit(1)) - 1)))
              .drop("_splits"))
    return spread.join(copies, keys + ["_split"], how).drop("_split")


def skew_safe_join(big: DataFrame, small: DataFrame, keys: list[str], how: str, split_by: str,
                   key_counts: DataFrame | None = None, count_column: str = "lines",
                   rows_per_split: int = ROWS_PER_SPLIT, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a large table to a lookup without letting one hot key swamp a task.

    A lookup within the broadcast limit is broadcast.  Otherwise hot keys,
    taken from ``key_counts`` (or counted on ``big``), are split across
    tasks by :func:`split_hot_join`.
    """
    if fits_broadcast(small, max_broadcast_rows):
        return big.join(F.broadcast(small), keys, how)
    if key_counts is None:
        key_counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_column))
    return split_hot_join(big, small, keys, how, hot_keys(key_counts, keys, count_column, rows_per_split), split_by)
