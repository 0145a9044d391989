"""Jobs over the dimension tables: cleaned names, translations and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions import text
from demandcast.functions.text import EDGE_WHITESPACE
from demandcast.operators import dimensions as dims
from demandcast.sources.tables import read_retail_tables


def category_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level category text of every category name."""
    t = read_retail_tables(spark, folder)
    return dims.category_prefixes(t.item_categories)


def first_token(spark: SparkSession, folder: str) -> DataFrame:
    """City token of every shop name: the text before its first space."""
    shops = read_retail_tables(spark, folder).shops
    return shops.select("shop_id", "shop_name", text.first_token("shop_name").alias("first_token"))


def dictionary_translate(spark: SparkSession, folder: str) -> DataFrame:
    """Category prefixes translated through the category dictionary."""
    t = read_retail_tables(spark, folder)
    return dims.translated_prefixes(t.item_categories, t.category_names)


def correct_values(spark: SparkSession, folder: str) -> DataFrame:
    """City tokens with the known misspelling corrected, and whether each was."""
    t = read_retail_tables(spark, folder)
    return dims.shop_cities(t.shops)


def prepare_shops(spark: SparkSession, folder: str) -> DataFrame:
    """Shop lookup: shop id and corrected city."""
    return dims.prepare_shops(read_retail_tables(spark, folder).shops)


def translate_city(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected city tokens translated through the city dictionary."""
    t = read_retail_tables(spark, folder)
    return dims.translate_city(t.shops, t.city_names)


def sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Second-level category text of every category, translated."""
    t = read_retail_tables(spark, folder)
    return dims.sub_categories(t.item_categories, t.subcategory_names)


def prepare_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category dimension with its translated top-level category."""
    t = read_retail_tables(spark, folder)
    return dims.prepare_categories(t.item_categories, t.category_names)


def join_item_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Goods with their category names; goods of unknown categories are dropped."""
    t = read_retail_tables(spark, folder)
    return dims.join_item_categories(t.goods, t.item_categories)


def prepare_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item lookup: item id, category id and translated top-level category."""
    t = read_retail_tables(spark, folder)
    return dims.prepare_items(t.goods, t.item_categories, t.category_names)


# Reference SQL (DuckDB) for the jobs above.
def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '{EDGE_WHITESPACE}', '', 'g')"


PREFIX_EXPR = _strip_sql("split_part(item_category_name, '-', 1)")
SUB_EXPR = _strip_sql(
    "CASE WHEN strpos(item_category_name, '-') > 0 THEN split_part(item_category_name, '-', 2) "
      "ELSE item_category_name END")
CITY_EXPR = ("CASE WHEN split_part(shop_name, ' ', 1) = '!Якутск' THEN 'Якутск' "
             "ELSE split_part(shop_name, ' ', 1) END")

CATEGORY_PREFIX_SQL = f"""SELECT item_category_id, item_category_name, {PREFIX_EXPR} AS prefix
FROM item_categories"""

FIRST_TOKEN_SQL = """SELECT shop_id, shop_name, split_part(shop_name, ' ', 1) AS first_token FROM shops"""

DICTIONARY_TRANSLATE_SQL = f"""WITH p AS (SELECT item_category_id, {PREFIX_EXPR} AS prefix FROM item_categories)
SELECT p.item_category_id, p.prefix, COALESCE(d.value, p.prefix) AS big_category
FROM p LEFT JOIN category_names d ON d.key = p.prefix"""

CORRECT_VALUES_SQL = f"""SELECT shop_id, split_part(shop_name, ' ', 1) AS first_token, {CITY_EXPR} AS city,
  COALESCE(split_part(shop_name, ' ', 1) <> {CITY_EXPR}, false) AS corrected
FROM shops"""

PREPARE_SHOPS_SQL = f"""SELECT shop_id, {CITY_EXPR} AS city FROM shops"""

TRANSLATE_CITY_SQL = f"""WITH s AS ({PREPARE_SHOPS_SQL})
SELECT s.shop_id, s.city, COALESCE(d.value, s.city) AS city_en
FROM s LEFT JOIN city_names d ON d.key = s.city"""

SUB_CATEGORY_SQL = f"""WITH s AS (SELECT item_category_id, {SUB_EXPR} AS sub_category FROM item_categories)
SELECT s.item_category_id, s.sub_category, COALESCE(d.value, s.sub_category) AS sub_category_en
FROM s LEFT JOIN subcategory_names d ON d.key = s.sub_category"""

PREPARE_CATEGORIES_SQL = f"""WITH p AS (
  SELECT item_category_id, item_category_name, {PREFIX_EXPR} AS prefix FROM item_categories)
SELECT p.item_category_id, p.item_category_name, COALESCE(d.value, p.prefix) AS big_category
FROM p LEFT JOIN category_names d ON d.key = p.prefix"""

JOIN_ITEM_CATEGORIES_SQL = """SELECT g.item_id, g.item_name, g.item_category_id, c.item_category_name
FROM goods g JOIN item_categories c ON c.item_category_id = g.item_category_id"""

PREPARE_ITEMS_SQL = f"""WITH c AS ({PREPARE_CATEGORIES_SQL})
SELECT g.item_id, g.item_category_id, c.big_category
FROM goods g JOIN c ON c.item_category_id = g.item_category_id"""
