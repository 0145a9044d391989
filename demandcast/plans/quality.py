"""Data-quality reports over the raw tables, run before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import history as hist
from demandcast.operators import quality
from demandcast.sources.tables import read_retail_tables


def dimension_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every key value that repeats in a dimension, request or dictionary table."""
    t = read_retail_tables(spark, folder)
    return quality.all_repeated_keys({
        "goods": (t.goods, "item_id"), "item_categories": (t.item_categories, "item_category_id"),
        "shops": (t.shops, "shop_id"), "forecast_requests": (t.requests, "ID"),
        "category_names": (t.category_names, "key"), "city_names": (t.city_names, "key"),
        "subcategory_names": (t.subcategory_names, "key")})


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct line that cannot be used as it is, with the first reason that applies."""
    t = read_retail_tables(spark, folder)
    return quality.quarantine(hist.distinct_lines(t.sales), t.shops, t.goods, t.item_categories)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered in more than one row, with their number of copies."""
    return quality.repeated_lines(read_retail_tables(spark, folder).sales)


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines recorded after their month had closed, with whole days late."""
    return quality.late_lines(hist.valid_lines(read_retail_tables(spark, folder).sales))


# Reference SQL (DuckDB).
_KEYS = [("goods", "item_id"), ("item_categories", "item_category_id"), ("shops", "shop_id"),
         ("forecast_requests", "ID"), ("category_names", "key"), ("city_names", "key"),
         ("subcategory_names", "key")]

DIMENSION_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", CAST({k} AS VARCHAR) AS key, CAST(COUNT(*) AS BIGINT) AS copies "
    f"FROM {t} GROUP BY {k} HAVING COUNT(*) > 1" for t, k in _KEYS)

SALES_QUARANTINE_SQL = """WITH lines AS (SELECT DISTINCT * FROM sales_train),
items AS (
  SELECT g.item_id, bool_or(c.item_category_id IS NOT NULL) AS cat_known
  FROM goods g LEFT JOIN (SELECT DISTINCT item_category_id FROM item_categories) c USING (item_category_id)
  GROUP BY g.item_id),
r AS (
  SELECT l.line_id, CASE
    WHEN l.shop_id IS NULL OR l.item_id IS NULL OR l.date_block_num IS NULL THEN 'null_key'
    WHEN l.date_block_num < 0 OR l.date_block_num > 33 THEN 'period_out_of_range'
    WHEN NOT EXISTS (SELECT 1 FROM shops s WHERE s.shop_id = l.shop_id) THEN 'unknown_shop'
    WHEN i.item_id IS NULL THEN 'unknown_item'
    WHEN NOT i.cat_known THEN 'unknown_category'
    WHEN l.item_cnt_day IS NULL THEN 'null_quantity' END AS reason
  FROM lines l LEFT JOIN items i ON i.item_id = l.item_id)
SELECT line_id, reason FROM r WHERE reason IS NOT NULL"""

REPEATED_LINES_SQL = """SELECT line_id, CAST(COUNT(*) AS BIGINT) AS copies FROM sales_train
GROUP BY line_id HAVING COUNT(*) > 1"""

LATE_LINES_SQL = f"""WITH {hist.VALID_LINES_CTE},
c AS (SELECT line_id, date_block_num, loaded_at,
  make_timestamp(2013 + (date_block_num + 1) // 12, (date_block_num + 1) % 12 + 1, 1, 0, 0, 0) AS closed
  FROM lines)
SELECT line_id, date_block_num, loaded_at, CAST(date_diff('day', closed, loaded_at) AS INTEGER) AS days_late
FROM c WHERE loaded_at >= closed"""
