"""Jobs over the sales lines: monthly totals, the per-pair history and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_HISTORY, month_column
from demandcast.functions.joins import skew_safe_join
from demandcast.operators import enrich
from demandcast.operators import history as hist
from demandcast.plans.dimensions import CITY_EXPR, PREFIX_EXPR
from demandcast.sources.tables import read_retail_tables
from demandcast.storage import new_run_dir

MONTHS = [month_column(m) for m in DEFAULT_HISTORY.months]


def _stored(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """``df`` written under a new run folder and read back.

    Used where several steps read one result: the distinct lines, which are
    grouped and then joined to their pairs, and the pair table, whose size
    check, hot-pair list and join would else run the aggregation three times.
    """
    path = new_run_dir(spark, job) + "/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return hist.valid_lines(read_retail_tables(spark, folder).sales)


def _stored_lines(spark: SparkSession, folder: str, job: str) -> DataFrame:
    return _stored(spark, f"{job}_lines", _lines(spark, folder).select(*hist.LINE_COLUMNS))


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Signed units and line count per shop, item and month."""
    return hist.monthly_totals(_lines(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean price of each shop and item beside the units sold."""
    return hist.monthly_prices(_lines(spark, folder))


def shop_item_first_sale(spark: SparkSession, folder: str) -> DataFrame:
    """First and last month in which each shop sold each item."""
    return hist.selling_months(_lines(spark, folder))


def clip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals beside their values clamped to [0, 20]."""
    return hist.clip_totals(hist.monthly_totals(_lines(spark, folder)))


def monthly_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per observed pair with its 34 signed monthly totals."""
    return hist.monthly_pivot(_lines(spark, folder))


def monthly_counts_clipped(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each item each shop sold in each month, capped to [0, 20]."""
    return hist.clip_history(hist.monthly_pivot(_lines(spark, folder)))


def monthly_history_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per observed pair and month, zero-filled, raw and clipped."""
    return hist.history_long(hist.monthly_pivot(_lines(spark, folder)))


def attach_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid line with the full monthly history of its pair.

    Pairs holding very many lines are split across tasks (their history row
    is copied to each split), so a hot pair cannot swamp one task.
    """
    lines = _stored_lines(spark, folder, "attach_history")
    wide = _stored(spark, "attach_history", hist.monthly_pivot(lines, with_lines=True))
    joined = skew_safe_join(lines, wide.drop("lines"), hist.PAIR_KEYS, "left",
                            split_by="line_id", key_counts=wide.select(*hist.PAIR_KEYS, "lines"))
    return joined.select(*hist.LINE_COLUMNS, *MONTHS)


def shop_monthly_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly unit totals per shop, one column per month."""
    return hist.shop_monthly_pivot(_lines(spark, folder))


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct line, valid or not, with item category, translated category and city.

    Items with very many lines are found on the table as it is, copies of lines included: that needs one column and no
    second removal of copies.
    """
    t = read_retail_tables(spark, folder)
    items, shops = enrich.lookups(t.goods, t.item_categories, t.shops, t.category_names)
    return enrich.attach_attributes(hist.distinct_lines(t.sales), items, shops, split_by="line_id",
                                    item_counts=t.sales.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines")))


def _pair_attributes(spark: SparkSession, folder: str, pairs: DataFrame) -> DataFrame:
    t = read_retail_tables(spark, folder)
    items, shops = enrich.lookups(t.goods, t.item_categories, t.shops, t.category_names)
    return enrich.attach_attributes(pairs, items, shops)


def sales_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines with their pair's attributes and 34 signed monthly totals.

    Attributes depend on the pair only, so they are joined to the pair table
    first and the lines meet one enriched pair table in a single join.
    """
    lines = _stored_lines(spark, folder, "sales_with_history")
    pairs = _stored(spark, "sales_with_history",
                    _pair_attributes(spark, folder, hist.monthly_pivot(lines, with_lines=True)))
    joined = skew_safe_join(lines, pairs.drop("lines"), hist.PAIR_KEYS, "left",
                            split_by="line_id", key_counts=pairs.select(*hist.PAIR_KEYS, "lines"))
    return joined.select(*hist.LINE_COLUMNS, *enrich.ATTRIBUTES, *MONTHS)


def dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair, its enriched line with the smallest line id and the pair's history."""
    pairs = hist.first_line_per_pair(_lines(spark, folder), cfg=DEFAULT_HISTORY)
    return _pair_attributes(spark, folder, pairs).select(*hist.LINE_COLUMNS, *enrich.ATTRIBUTES, *MONTHS)


# Reference SQL (DuckDB) for the enrichment jobs.
_ENRICH_CTES = """cats AS (
  SELECT item_category_id, COALESCE(d.value, p.prefix) AS big_category
  FROM (SELECT item_category_id, {prefix} AS prefix FROM item_categories) p
  LEFT JOIN category_names d ON d.key = p.prefix),
items AS (SELECT g.item_id, g.item_category_id, c.big_category FROM goods g JOIN cats c USING (item_category_id)),
shop_city AS (SELECT shop_id, {city} AS city FROM shops)"""


def _enrich_ctes() -> str:
    return _ENRICH_CTES.replace("{prefix}", PREFIX_EXPR).replace("{city}", CITY_EXPR)


_MONTH_SELECT = ", ".join(f"p.{m}" for m in MONTHS)

ENRICH_SALES_SQL = f"""WITH {_enrich_ctes()},
lines AS (SELECT DISTINCT * FROM sales_train)
SELECT l.line_id, l.date, l.date_block_num, l.shop_id, l.item_id, l.item_price, l.item_cnt_day, l.loaded_at,
  i.item_category_id, i.big_category, s.city
FROM lines l LEFT JOIN items i ON i.item_id = l.item_id LEFT JOIN shop_city s ON s.shop_id = l.shop_id"""

SALES_WITH_HISTORY_SQL = f"""WITH {_enrich_ctes()}, {hist.VALID_LINES_CTE},
p AS ({hist.MONTHLY_PIVOT_SQL})
SELECT l.line_id, l.date, l.date_block_num, l.shop_id, l.item_id, l.item_price, l.item_cnt_day,
  i.item_category_id, i.big_category, s.city, {_MONTH_SELECT}
FROM lines l JOIN p ON p.shop_id = l.shop_id AND p.item_id = l.item_id
LEFT JOIN items i ON i.item_id = l.item_id LEFT JOIN shop_city s ON s.shop_id = l.shop_id"""

DEDUPE_KEEP_FIRST_SQL = f"""WITH swh AS ({SALES_WITH_HISTORY_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY shop_id, item_id ORDER BY line_id) AS rn FROM swh)
WHERE rn = 1"""
