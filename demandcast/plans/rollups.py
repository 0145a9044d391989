"""Roll-up reports of monthly units by city, category, sub-category and shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import dimensions as dims
from demandcast.operators import history as hist
from demandcast.operators import rollups
from demandcast.plans.dimensions import CITY_EXPR, PREFIX_EXPR, SUB_EXPR
from demandcast.sources.tables import read_retail_tables


def _totals(t):
    return hist.monthly_totals(hist.valid_lines(t.sales))


def monthly_totals_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Units per corrected city and month, over all shops of the city."""
    t = read_retail_tables(spark, folder)
    totals = rollups.with_lookup(_totals(t), dims.prepare_shops(t.shops), "shop_id")
    return rollups.rollup(totals, ["city"])


def monthly_totals_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Units per translated top-level category and month."""
    t = read_retail_tables(spark, folder)
    items = dims.prepare_items(t.goods, t.item_categories, t.category_names).select("item_id", "big_category")
    return rollups.rollup(rollups.with_lookup(_totals(t), items, "item_id"), ["big_category"])


def monthly_totals_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Units per translated second-level category and month."""
    t = read_retail_tables(spark, folder)
    items = dims.item_sub_categories(t.goods, t.item_categories, t.subcategory_names)
    return rollups.rollup(rollups.with_lookup(_totals(t), items, "item_id"), ["sub_category_en"])


def shop_category_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Units per shop, translated top-level category and month."""
    t = read_retail_tables(spark, folder)
    items = dims.prepare_items(t.goods, t.item_categories, t.category_names).select("item_id", "big_category")
    return rollups.rollup(rollups.with_lookup(_totals(t), items, "item_id"), ["shop_id", "big_category"])


def active_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the exact number of lines and an estimate of distinct selling pairs."""
    return rollups.active_pairs(hist.valid_lines(read_retail_tables(spark, folder).sales))


# Reference SQL (DuckDB).
_TOTALS = f"""{hist.VALID_LINES_CTE},
totals AS (SELECT shop_id, item_id, date_block_num, COALESCE(SUM(item_cnt_day), 0) AS cnt, COUNT(*) AS n
  FROM lines GROUP BY shop_id, item_id, date_block_num),
cats AS (
  SELECT item_category_id, COALESCE(d.value, p.prefix) AS big_category
  FROM (SELECT item_category_id, {PREFIX_EXPR} AS prefix FROM item_categories) p
  LEFT JOIN category_names d ON d.key = p.prefix),
subs AS (
  SELECT item_category_id, COALESCE(d.value, p.sub) AS sub_category_en
  FROM (SELECT item_category_id, {SUB_EXPR} AS sub FROM item_categories) p
  LEFT JOIN subcategory_names d ON d.key = p.sub),
items AS (SELECT g.item_id, c.big_category, s.sub_category_en FROM goods g
  JOIN cats c USING (item_category_id) JOIN subs s USING (item_category_id)),
shop_city AS (SELECT shop_id, {CITY_EXPR} AS city FROM shops)"""

_AGG = ("CAST(SUM(cnt) AS DOUBLE) AS item_cnt_month, CAST(COUNT(*) AS BIGINT) AS pairs, "
        "CAST(SUM(n) AS BIGINT) AS lines")

MONTHLY_TOTALS_BY_CITY_SQL = f"""WITH {_TOTALS}
SELECT s.city, t.date_block_num, {_AGG}
FROM totals t LEFT JOIN shop_city s USING (shop_id) GROUP BY s.city, t.date_block_num"""

MONTHLY_TOTALS_BY_CATEGORY_SQL = f"""WITH {_TOTALS}
SELECT i.big_category, t.date_block_num, {_AGG}
FROM totals t LEFT JOIN items i USING (item_id) GROUP BY i.big_category, t.date_block_num"""

MONTHLY_TOTALS_BY_SUBCATEGORY_SQL = f"""WITH {_TOTALS}
SELECT i.sub_category_en, t.date_block_num, {_AGG}
FROM totals t LEFT JOIN items i USING (item_id) GROUP BY i.sub_category_en, t.date_block_num"""

SHOP_CATEGORY_MONTHLY_TOTALS_SQL = f"""WITH {_TOTALS}
SELECT t.shop_id, i.big_category, t.date_block_num, {_AGG}
FROM totals t LEFT JOIN items i USING (item_id) GROUP BY t.shop_id, i.big_category, t.date_block_num"""
