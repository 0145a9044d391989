"""Data-quality checks: repeated keys, unusable lines, repeated and late deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_HISTORY, HistoryConfig
from demandcast.functions.joins import bounded_broadcast, skew_safe_join


def repeated_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """``table, key, copies`` for each key value held by more than one row (NULL included)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(table).alias("table"), F.col(key).cast("string").alias("key"), "copies"))


def all_repeated_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated keys of several tables, given as ``name -> (df, key column)``."""
    return reduce(DataFrame.unionByName, [repeated_keys(df, key, name) for name, (df, key) in tables.items()])


def require_unique_keys(tables: dict[str, tuple[DataFrame, str]]) -> None:
    """Raise ``ValueError`` naming the repeats when a key column is not unique.

    One job checks every table; it reads the keys only.
    """
    found = all_repeated_keys(tables).take(10)
    if found:
        listed = ", ".join(f"{r['table']}.{tables[r['table']][1]}={r['key']} x{r['copies']}" for r in found)
        raise ValueError(f"dimension keys repeat, so joins would multiply rows: {listed}")


def repeated_lines(sales: DataFrame) -> DataFrame:
    """``line_id, copies`` for each line delivered in more than one row."""
    return (sales.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def month_start(month: str | F.Column, cfg: HistoryConfig = DEFAULT_HISTORY) -> F.Column:
    """Midnight of the first day of a month index, as a timestamp without time zone."""
    m = F.col(month) if isinstance(month, str) else month
    return F.make_timestamp_ntz(F.lit(cfg.base_year) + F.floor(m / 12), F.pmod(m, F.lit(12)) + 1,
                                F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def late_lines(lines: DataFrame, cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """Lines recorded at or after the start of the month after theirs, with whole days late."""
    close = month_start(F.col("date_block_num") + 1, cfg)
    return (lines.filter(F.col("loaded_at") >= close)
            .select("line_id", "date_block_num", "loaded_at",
                    F.datediff(F.to_date("loaded_at"), F.to_date(close)).cast("int").alias("days_late")))


QUARANTINE_REASONS = ["null_key", "period_out_of_range", "unknown_shop", "unknown_item",
                      "unknown_category", "null_quantity"]


def quarantine(lines: DataFrame, shops: DataFrame, goods: DataFrame, item_categories: DataFrame,
               cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """``line_id, reason`` for each distinct line with a problem, giving the first that applies."""
    known_shops = bounded_broadcast(shops.select("shop_id").distinct().withColumn("_shop_known", F.lit(True)))
    cats = bounded_broadcast(item_categories.select("item_category_id").distinct()
                             .withColumn("_cat_known", F.lit(True)))
    items = (goods.select("item_id", "item_category_id").join(cats, "item_category_id", "left")
             .groupBy("item_id").agg(F.max(F.coalesce("_cat_known", F.lit(False))).alias("_cat_known"))
             .withColumn("_item_known", F.lit(True)))
    out = skew_safe_join(lines.select("line_id", "shop_id", "item_id", "date_block_num", "item_cnt_day")
                         .join(known_shops, "shop_id", "left"), items, ["item_id"], "left", split_by="line_id")
    month = F.col("date_block_num")
    reason = (F.when(F.col("shop_id").isNull() | F.col("item_id").isNull() | month.isNull(), "null_key")
              .when((month < cfg.first_month) | (month > cfg.last_month), "period_out_of_range")
              .when(F.col("_shop_known").isNull(), "unknown_shop")
              .when(F.col("_item_known").isNull(), "unknown_item")
              .when(~F.col("_cat_known"), "unknown_category")
              .when(F.col("item_cnt_day").isNull(), "null_quantity"))
    return out.select("line_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
