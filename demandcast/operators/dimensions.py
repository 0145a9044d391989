"""Shop, category and item lookups, cleaned and translated.

The dimension tables are small next to the sales lines, but goods grows with
the data, so every join here goes through a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions import text
from demandcast.functions.joins import bounded_broadcast, translate


def category_prefixes(item_categories: DataFrame) -> DataFrame:
    """``item_category_id, item_category_name, prefix``: the top-level category text."""
    return item_categories.select("item_category_id", "item_category_name",
                                  text.category_prefix("item_category_name").alias("prefix"))


def translated_prefixes(item_categories: DataFrame, category_names: DataFrame) -> DataFrame:
    """``item_category_id, prefix, big_category``: prefixes translated once through the dictionary."""
    prefixes = category_prefixes(item_categories)
    out = translate(prefixes, "prefix", category_names, output="big_category")
    return out.select("item_category_id", "prefix", "big_category")


def prepare_categories(item_categories: DataFrame, category_names: DataFrame) -> DataFrame:
    """Category dimension with its translated top-level category ``big_category``."""
    prefixes = category_prefixes(item_categories)
    out = translate(prefixes, "prefix", category_names, output="big_category")
    return out.select("item_category_id", "item_category_name", "big_category")


def sub_categories(item_categories: DataFrame, subcategory_names: DataFrame) -> DataFrame:
    """``item_category_id, sub_category, sub_category_en``: the second-level category text."""
    subs = item_categories.select("item_category_id",
                                  text.sub_category("item_category_name").alias("sub_category"))
    out = translate(subs, "sub_category", subcategory_names, output="sub_category_en")
    return out.select("item_category_id", "sub_category", "sub_category_en")


def join_item_categories(goods: DataFrame, item_categories: DataFrame) -> DataFrame:
    """Goods with their category names; goods of an unknown category are dropped."""
    cats = bounded_broadcast(item_categories.select("item_category_id", "item_category_name"))
    return goods.join(cats, "item_category_id", "inner").select(
        "item_id", "item_name", "item_category_id", "item_category_name")


def prepare_items(goods: DataFrame, item_categories: DataFrame, category_names: DataFrame) -> DataFrame:
    """Item lookup ``item_id, item_category_id, big_category``; unknown categories drop the item."""
    cats = bounded_broadcast(prepare_categories(item_categories, category_names)
                             .select("item_category_id", "big_category"))
    return goods.select("item_id", "item_category_id").join(cats, "item_category_id", "inner").select(
        "item_id", "item_category_id", "big_category")


def item_sub_categories(goods: DataFrame, item_categories: DataFrame,
                        subcategory_names: DataFrame) -> DataFrame:
    """``item_id, sub_category_en`` for goods whose category is known."""
    subs = bounded_broadcast(sub_categories(item_categories, subcategory_names)
                             .select("item_category_id", "sub_category_en"))
    return goods.select("item_id", "item_category_id").join(subs, "item_category_id", "inner").select(
        "item_id", "sub_category_en")


def shop_cities(shops: DataFrame, corrections: dict[str, str] | None = None) -> DataFrame:
    """``shop_id, first_token, city, corrected``: the city token before and after correction."""
    token = text.first_token("shop_name")
    city = text.correct_values(token, corrections)
    return shops.select("shop_id", token.alias("first_token"), city.alias("city"),
                        F.coalesce(token != city, F.lit(False)).alias("corrected"))


def prepare_shops(shops: DataFrame, corrections: dict[str, str] | None = None) -> DataFrame:
    """Shop lookup ``shop_id, city`` with the known city typo corrected."""
    return shop_cities(shops, corrections).select("shop_id", "city")


def translate_city(shops: DataFrame, city_names: DataFrame) -> DataFrame:
    """``shop_id, city, city_en``: corrected city tokens translated once."""
    return translate(prepare_shops(shops), "city", city_names, output="city_en").select(
        "shop_id", "city", "city_en")
