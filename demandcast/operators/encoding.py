"""Label encoding of text attributes with saved code books.

A code book lists, per attribute, each distinct non-null value met on the
pairs with its 0-based rank in code-point order (Spark compares strings by
their UTF-8 bytes, which orders them by code point).  Books are computed
once, stored beside the model, and applied by a join, so training and
scoring always share codes; a value missing from the book, or NULL, gets -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.joins import bounded_broadcast

ENCODED_ATTRIBUTES = ["big_category", "city"]
UNKNOWN_CODE = -1


def build_vocabulary(df: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Code books ``attribute, value, code, pairs`` of the attributes of ``df``'s rows.

    The distinct values are aggregated first (map-side partial counts), so
    the ranking window only sees one row per value: its size is bounded by
    the number of distinct values of a dimension attribute, not by the data.
    """
    attributes = attributes or ENCODED_ATTRIBUTES
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])))
    counts = (stacked.filter(F.col("value").isNotNull())
              .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("pairs")))
    rank = Window.partitionBy("attribute").orderBy("value")
    return counts.select("attribute", "value", (F.row_number().over(rank) - 1).cast("int").alias("code"), "pairs")


def apply_vocabulary(df: DataFrame, vocabulary: DataFrame, attributes: list[str] | None = None,
                     suffix: str = "_code") -> DataFrame:
    """``df`` with ``<attribute><suffix>`` codes looked up in ``vocabulary``; unknown or NULL gives -1."""
    attributes = attributes or ENCODED_ATTRIBUTES
    out = df
    for a in attributes:
        book = bounded_broadcast(vocabulary.filter(F.col("attribute") == a).select(
            F.col("value").alias(f"_{a}_value"), F.col("code").alias(f"_{a}_code")))
        out = out.join(book, out[a].cast("string") == book[f"_{a}_value"], "left")
        out = out.withColumn(a + suffix, F.coalesce(F.col(f"_{a}_code"), F.lit(UNKNOWN_CODE)).cast("int")) \
            .drop(f"_{a}_value", f"_{a}_code")
    return out
