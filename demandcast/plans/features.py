"""Jobs from raw tables to encoded pair tables, model frames and stub forecasts.

The stub forecast repeats each pair's last clipped month.  It needs no model,
so the whole path from raw tables to a submission can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_HISTORY, HistoryConfig, lag_column, month_column
from demandcast.operators import dimensions as dims
from demandcast.operators import encoding, enrich
from demandcast.operators import features as feat
from demandcast.operators import forecast as fc
from demandcast.operators import history as hist
from demandcast.operators import quality
from demandcast.plans.dimensions import CITY_EXPR, PREFIX_EXPR
from demandcast.sources import csv
from demandcast.sources.tables import RetailTables, read_retail_tables
from demandcast.storage import new_run_dir

MONTHS = [month_column(m) for m in DEFAULT_HISTORY.months]
LAGS = [lag_column(k) for k in range(1, 34)]


def checked_tables(spark: SparkSession, folder: str, with_cities: bool = False) -> RetailTables:
    """The retail tables, after failing clearly if a dimension key repeats; ``with_cities`` checks city names too."""
    t = read_retail_tables(spark, folder)
    quality.require_unique_keys({"goods": (t.goods, "item_id"),
                                 "item_categories": (t.item_categories, "item_category_id"),
                                 "shops": (t.shops, "shop_id"),
                                 "category_names": (t.category_names, "key"),
                                 **({"city_names": (t.city_names, "key")} if with_cities else {})})
    return t


def _lookups(t: RetailTables):
    return enrich.lookups(t.goods, t.item_categories, t.shops, t.category_names)


def _pair_attributes(t: RetailTables, cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    items, shops = _lookups(t)
    wide = hist.monthly_pivot(hist.valid_lines(t.sales, cfg), cfg, with_first_month=True)
    return enrich.attach_attributes(wide, items, shops)


def _stored_attributes(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The pair attributes, stored: code books and codes both read them, and so do the size checks of the books."""
    path = new_run_dir(spark, job)
    _pair_attributes(read_retail_tables(spark, folder)).select(*hist.PAIR_KEYS, *enrich.ATTRIBUTES, "first_month") \
        .write.parquet(path)
    return spark.read.parquet(path)


def build_pair_table(spark: SparkSession, t: RetailTables, cfg: HistoryConfig = DEFAULT_HISTORY,
                     vocabulary: DataFrame | None = None, job: str = "pair_table",
                     books_filter: F.Column | None = None, translated_cities: bool = False,
                     lines: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the pair attributes, the code books and the encoded pair table; return the last two.

    The sales lines are read once, into the attribute table; books and codes
    are then computed at pair grain.  Writing cuts the lineage: model
    fitting iterates over stored tables, and a lost executor re-reads files
    instead of re-running the history.  ``books_filter`` restricts the pairs
    the books are learnt from; all pairs are encoded.  With
    ``translated_cities`` the city codes rank the translated names.
    ``lines`` takes the place of the lines in ``sales_train``.
    """
    items, shops = _lookups(t)
    if translated_cities:
        shops = dims.translate_city(t.shops, t.city_names).select("shop_id", F.col("city_en").alias("city"))
    run = new_run_dir(spark, job)
    feat.pair_attributes(hist.valid_lines(t.sales if lines is None else lines, cfg), items, shops, cfg).write.parquet(f"{run}/attributes")
    attrs = spark.read.parquet(f"{run}/attributes")
    if vocabulary is None:
        source = attrs if books_filter is None else attrs.filter(books_filter)
        encoding.build_vocabulary(source).write.parquet(f"{run}/code_books")
        vocabulary = spark.read.parquet(f"{run}/code_books")
    feat.encode_pairs(attrs, vocabulary, cfg).write.parquet(f"{run}/pairs")
    return spark.read.parquet(f"{run}/pairs"), vocabulary


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with their category and city text and the codes of both."""
    attrs = _stored_attributes(spark, folder, "label_encode")
    coded = encoding.apply_vocabulary(attrs, encoding.build_vocabulary(attrs))
    return coded.select(*hist.PAIR_KEYS, "big_category", "city", "big_category_code", "city_code")


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The code books of the label encoding: attribute, value, code and number of pairs."""
    return encoding.build_vocabulary(_pair_attributes(read_retail_tables(spark, folder)))


def apply_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs encoded with the books of the pairs seen before the last month."""
    attrs = _stored_attributes(spark, folder, "apply_vocabulary")
    cutoff = DEFAULT_HISTORY.last_month - 1
    books = encoding.build_vocabulary(attrs.filter(F.col("first_month") <= cutoff))
    coded = encoding.apply_vocabulary(attrs, books)
    return coded.select(*hist.PAIR_KEYS, "big_category", "city", "big_category_code", "city_code")


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """One encoded, clipped row per observed pair, written as a table and read back."""
    pairs, _ = build_pair_table(spark, checked_tables(spark, folder), job="feature_table")
    return pairs.select(*hist.PAIR_KEYS, *feat.FEATURE_ATTRIBUTES, *MONTHS)


def preprocess_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pair with text attributes and signed, unclipped monthly totals."""
    attrs = _pair_attributes(checked_tables(spark, folder))
    return attrs.select(*hist.PAIR_KEYS, *enrich.ATTRIBUTES, *MONTHS)


def training_frame(spark: SparkSession, folder: str) -> DataFrame:
    """36 features per pair from months 0..32 and the clipped month-33 total as label."""
    pairs, _ = build_pair_table(spark, checked_tables(spark, folder), job="training_frame")
    return feat.training_frame(pairs)


def scoring_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The training features moved one month on, to forecast month 34."""
    pairs, _ = build_pair_table(spark, checked_tables(spark, folder), job="scoring_frame")
    return feat.scoring_frame(pairs)


def training_population_no_leak(spark: SparkSession, folder: str) -> DataFrame:
    """The training frame without pairs whose only lines fall in the label month."""
    pairs, _ = build_pair_table(spark, checked_tables(spark, folder), job="training_no_leak")
    kept = pairs.filter(F.col("first_month") < DEFAULT_HISTORY.last_month)
    return feat.training_frame(kept)


def _stub_forecasts(spark: SparkSession, t: RetailTables, job: str) -> DataFrame:
    pairs, _ = build_pair_table(spark, t, job=job)
    return feat.scoring_frame(pairs).withColumn("item_cnt_month", F.col(lag_column(1)))


def answer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every request answered with its pair's stub forecast, or 0 without history.

    The stub forecast is the clipped total of the last month, so only that
    month's lines are read; a pair without any there is forecast 0 as well.
    """
    t = checked_tables(spark, folder)
    return fc.answer_requests(t.requests, month_totals(t.sales, DEFAULT_HISTORY.last_month), value="item_cnt_clipped")


def month_totals(sales: DataFrame, month: int) -> DataFrame:
    """What each pair with a valid line in ``month`` sold in it, as ``item_cnt_clipped`` too."""
    return hist.clip_totals(hist.monthly_totals(hist.valid_lines(sales, HistoryConfig(month, month))))


def attach_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring rows beside the stub forecast of their own pair, joined by key."""
    t = checked_tables(spark, folder)
    scored = _stub_forecasts(spark, t, "attach_predictions")
    frame = scored.drop("item_cnt_month")
    return fc.attach_predictions(frame, scored.select(*hist.PAIR_KEYS, "item_cnt_month"))


def stub_forecast_submission(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Raw tables to a CSV submission repeating each pair's last clipped month, written to ``output`` and read back."""
    return written_answers(spark, answer_requests(spark, folder), output, "stub_submission")


def written_answers(spark: SparkSession, answers: DataFrame, output: str | None, job: str) -> DataFrame:
    """``answers`` written as a submission to ``output``, by default a new folder of ``job``, and read back."""
    output = output or new_run_dir(spark, job)
    csv.write_submission(answers, output)
    return csv.read_submission(spark, output)


def request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For each request: is its shop known, its item known, and how many lines has its pair."""
    t = read_retail_tables(spark, folder)
    shops = t.shops.select("shop_id").distinct().withColumn("shop_known", F.lit(True))
    items = t.goods.select("item_id").distinct().withColumn("item_known", F.lit(True))
    lines = hist.valid_lines(t.sales).groupBy(*hist.PAIR_KEYS).agg(F.count(F.lit(1)).alias("lines"))
    out = (t.requests.join(shops, "shop_id", "left").join(items, "item_id", "left")
           .join(lines, hist.PAIR_KEYS, "left"))
    n = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    return out.select("ID", "shop_id", "item_id",
                      F.coalesce("shop_known", F.lit(False)).alias("shop_known"),
                      F.coalesce("item_known", F.lit(False)).alias("item_known"),
                      n.alias("lines"), (n > 0).alias("has_history"))


def forecast_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the stub (last month repeated) and the zero forecast on a held-out last month."""
    cfg = DEFAULT_HISTORY
    wide = hist.clip_history(hist.monthly_pivot(hist.valid_lines(read_retail_tables(spark, folder).sales)))
    actual, stub = F.col(month_column(cfg.last_month)), F.col(month_column(cfg.last_month - 1))
    return wide.agg(F.count(F.lit(1)).alias("pairs"), F.avg(actual).alias("mean_actual"),
                    fc.rmse(stub - actual).alias("rmse_stub"), fc.rmse(actual).alias("rmse_zero"))


# Reference SQL (DuckDB).
def _clip_sql(x: str) -> str:
    return f"CASE WHEN {x} < 0 THEN 0.0 WHEN {x} > 20 THEN 20.0 ELSE {x} END"


_MONTH_SUMS = ",\n  ".join(
    f"CAST(COALESCE(SUM(CASE WHEN date_block_num = {m} THEN item_cnt_day END), 0) AS DOUBLE) AS {month_column(m)}"
    for m in DEFAULT_HISTORY.months)

ATTRS_CTES = f"""{hist.VALID_LINES_CTE},
cats AS (
  SELECT item_category_id, COALESCE(d.value, p.prefix) AS big_category
  FROM (SELECT item_category_id, {PREFIX_EXPR} AS prefix FROM item_categories) p
  LEFT JOIN category_names d ON d.key = p.prefix),
items AS (SELECT g.item_id, g.item_category_id, c.big_category FROM goods g JOIN cats c USING (item_category_id)),
shop_city AS (SELECT shop_id, {CITY_EXPR} AS city FROM shops),
wide AS (SELECT shop_id, item_id, MIN(date_block_num) AS first_month,
  {_MONTH_SUMS}
  FROM lines GROUP BY shop_id, item_id),
attrs AS (
  SELECT w.*, i.item_category_id, i.big_category, s.city
  FROM wide w LEFT JOIN items i ON i.item_id = w.item_id LEFT JOIN shop_city s ON s.shop_id = w.shop_id)"""


def _books_sql(where: str = "TRUE") -> str:
    return f"""bc AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, n FROM (
  SELECT big_category AS v, COUNT(*) AS n FROM attrs WHERE big_category IS NOT NULL AND {where} GROUP BY 1)),
cc AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code, n FROM (
  SELECT city AS v, COUNT(*) AS n FROM attrs WHERE city IS NOT NULL AND {where} GROUP BY 1)),
coded AS (
  SELECT a.*, CAST(COALESCE(bc.code, -1) AS INTEGER) AS big_category_code,
    CAST(COALESCE(cc.code, -1) AS INTEGER) AS city_code
  FROM attrs a LEFT JOIN bc ON bc.v = a.big_category LEFT JOIN cc ON cc.v = a.city)"""


LABEL_ENCODE_SQL = f"""WITH {ATTRS_CTES}, {_books_sql()}
SELECT shop_id, item_id, big_category, city, big_category_code, city_code FROM coded"""

CATEGORY_VOCABULARY_SQL = f"""WITH {ATTRS_CTES}, {_books_sql()}
SELECT 'big_category' AS attribute, v AS value, code, CAST(n AS BIGINT) AS pairs FROM bc
UNION ALL SELECT 'city', v, code, CAST(n AS BIGINT) FROM cc"""

APPLY_VOCABULARY_SQL = f"""WITH {ATTRS_CTES}, {_books_sql("first_month <= 32")}
SELECT shop_id, item_id, big_category, city, big_category_code, city_code FROM coded"""

_FEATURES_CTE = "features AS (SELECT shop_id, item_id, first_month, " \
    "CAST(COALESCE(item_category_id, -1) AS INTEGER) AS item_category_id, " \
    "big_category_code AS big_category, city_code AS city,\n  " + ",\n  ".join(
        f"{_clip_sql(month_column(m))} AS {month_column(m)}" for m in DEFAULT_HISTORY.months) + "\n  FROM coded)"

FEATURE_TABLE_SQL = f"""WITH {ATTRS_CTES}, {_books_sql()}, {_FEATURES_CTE}
SELECT shop_id, item_id, item_category_id, big_category, city, {", ".join(MONTHS)} FROM features"""

PREPROCESS_FEATURES_SQL = f"""WITH {ATTRS_CTES}
SELECT shop_id, item_id, item_category_id, big_category, city, {", ".join(MONTHS)} FROM attrs"""

_TRAIN_COLUMNS = ", ".join(f"{month_column(33 - k)} AS {lag_column(k)}" for k in range(1, 34))
_SCORE_COLUMNS = ", ".join(f"{month_column(34 - k)} AS {lag_column(k)}" for k in range(1, 34))

TRAINING_FRAME_SQL = f"""WITH {ATTRS_CTES}, {_books_sql()}, {_FEATURES_CTE}
SELECT shop_id, item_id, item_category_id, big_category, city, {_TRAIN_COLUMNS}, item_cnt_month_33 AS label
FROM features"""

SCORING_FRAME_SQL = f"""WITH {ATTRS_CTES}, {_books_sql()}, {_FEATURES_CTE}
SELECT shop_id, item_id, item_category_id, big_category, city, {_SCORE_COLUMNS} FROM features"""

TRAINING_NO_LEAK_SQL = f"""WITH {ATTRS_CTES}, {_books_sql()}, {_FEATURES_CTE}
SELECT shop_id, item_id, item_category_id, big_category, city, {_TRAIN_COLUMNS}, item_cnt_month_33 AS label
FROM features WHERE first_month < 33"""

ANSWER_REQUESTS_SQL = f"""WITH {hist.VALID_LINES_CTE},
stub AS (
  SELECT shop_id, item_id, {_clip_sql("COALESCE(SUM(CASE WHEN date_block_num = 33 THEN item_cnt_day END), 0)")}
    AS forecast
  FROM lines GROUP BY shop_id, item_id)
SELECT r.ID, CAST(COALESCE(s.forecast, 0) AS DOUBLE) AS item_cnt_month
FROM forecast_requests r LEFT JOIN stub s ON s.shop_id = r.shop_id AND s.item_id = r.item_id"""

ATTACH_PREDICTIONS_SQL = f"""WITH {ATTRS_CTES}, {_books_sql()}, {_FEATURES_CTE}
SELECT shop_id, item_id, item_category_id, big_category, city, {_SCORE_COLUMNS}, item_cnt_month_33 AS item_cnt_month
FROM features"""

REQUEST_COVERAGE_SQL = f"""WITH {hist.VALID_LINES_CTE},
n AS (SELECT shop_id, item_id, COUNT(*) AS lines FROM lines GROUP BY shop_id, item_id)
SELECT r.ID, r.shop_id, r.item_id,
  EXISTS (SELECT 1 FROM shops s WHERE s.shop_id = r.shop_id) AS shop_known,
  EXISTS (SELECT 1 FROM goods g WHERE g.item_id = r.item_id) AS item_known,
  CAST(COALESCE(n.lines, 0) AS BIGINT) AS lines, COALESCE(n.lines, 0) > 0 AS has_history
FROM forecast_requests r LEFT JOIN n ON n.shop_id = r.shop_id AND n.item_id = r.item_id"""

FORECAST_RMSE_SQL = f"""WITH {hist.VALID_LINES_CTE},
w AS (
  SELECT {_clip_sql("COALESCE(SUM(CASE WHEN date_block_num = 33 THEN item_cnt_day END), 0)")} AS actual,
         {_clip_sql("COALESCE(SUM(CASE WHEN date_block_num = 32 THEN item_cnt_day END), 0)")} AS stub
  FROM lines GROUP BY shop_id, item_id)
SELECT CAST(COUNT(*) AS BIGINT) AS pairs, AVG(actual) AS mean_actual,
  SQRT(AVG((stub - actual) * (stub - actual))) AS rmse_stub, SQRT(AVG(actual * actual)) AS rmse_zero
FROM w"""
