"""Monthly unit totals rolled up by city, category, sub-category and shop.

Roll-ups start from the (shop, item, month) totals, which are already
de-duplicated and pre-aggregated, so attribute joins and the final grouping
run at pair-month grain.  Each input row is a distinct pair in its month, so
counting rows counts distinct pairs exactly, without a distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.joins import bounded_broadcast


def rollup(totals: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, date_block_num, item_cnt_month, pairs, lines`` from (shop, item, month) totals."""
    return totals.groupBy(*keys, "date_block_num").agg(
        F.sum("item_cnt_month").alias("item_cnt_month"), F.count(F.lit(1)).alias("pairs"),
        F.sum("lines").alias("lines"))


def with_lookup(totals: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Totals with the columns of ``lookup`` joined on ``key``; unknown keys give NULL."""
    return totals.join(bounded_broadcast(lookup), key, "left")


def active_pairs(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per month: exact line count and a HyperLogLog estimate of distinct selling pairs."""
    return lines.groupBy("date_block_num").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(F.struct("shop_id", "item_id"), relative_error).alias("pairs"))
