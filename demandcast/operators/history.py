"""Monthly sales history per (shop, item): totals, the wide pivot and its long form.

A *line* is one ``line_id``: repeated deliveries of a line are identical rows
and count once.  A *valid* line has a shop, an item and a month inside the
history.  Large tables of lines are dealt out by pair once, so that copies are
removed and pairs summed in the same tasks.  If one pair has too many lines for
that, lines are dealt out by ``line_id`` (uniform, so no hot pair can skew it);
later aggregations are then partial on the map side, and the pair reaches its
reducer as one pre-aggregated row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_HISTORY, HistoryConfig, month_column
from demandcast.functions.text import clip

PAIR_KEYS = ["shop_id", "item_id"]
LINE_COLUMNS = ["line_id", "date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day"]

# Lines, copies included, that one task compares when copies are removed.
LINES_PER_TASK = 500_000

# Lines of one pair that may meet in a task, and groups of pairs whose lines are counted to find out.
LINES_PER_PAIR = 5_000_000
PAIR_GROUPS = 65_536


def is_valid_line(cfg: HistoryConfig = DEFAULT_HISTORY):
    """Predicate of lines that count: known shop, item and month inside the history."""
    month = F.col("date_block_num")
    return (F.col("shop_id").isNotNull() & F.col("item_id").isNotNull() & month.isNotNull()
            & (month >= cfg.first_month) & (month <= cfg.last_month))


def distinct_lines(sales: DataFrame) -> DataFrame:
    """One row per ``line_id``; copies of a line are identical, so any copy serves.

    A task that removes copies remembers all of its lines.  Large tables are
    therefore dealt over as many tasks as their number of lines asks for, so
    that the memory of one does not grow with the table.
    """
    return _without_copies(sales, sales.count(), ["line_id"])


def _without_copies(sales: DataFrame, lines: int, dealt_by: list[str]) -> DataFrame:
    if lines > LINES_PER_TASK:
        tasks = max(-(-lines // LINES_PER_TASK), sales.sparkSession.sparkContext.defaultParallelism)
        sales = sales.repartition(tasks, *dealt_by)
    return sales.dropDuplicates(list(dict.fromkeys(["line_id", *dealt_by])))


def valid_lines(sales: DataFrame, cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """One row per valid line.  The filter runs before the shuffle and reaches the Parquet scan.

    Copies share their shop and item, so large tables are dealt out by pair.
    Sums by pair then need no second shuffle, and a task holds no more pairs
    than lines, whatever the table's size.  A pair with too many lines for
    one task has them dealt out by ``line_id`` instead, with all others.
    """
    valid = sales.filter(is_valid_line(cfg))
    # No pair has more lines than its group.
    groups = valid.groupBy(F.pmod(F.hash(*PAIR_KEYS), F.lit(PAIR_GROUPS))).count()
    found = groups.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("lines"), F.max("count").alias("most")).first()
    by_pair = found["lines"] > LINES_PER_TASK and found["most"] <= LINES_PER_PAIR
    return _without_copies(valid, found["lines"], PAIR_KEYS if by_pair else ["line_id"])


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Signed sum of daily quantities per (shop, item, month) with the number of lines.

    A NULL quantity adds nothing; a group of NULL quantities totals 0.
    """
    return lines.groupBy(*PAIR_KEYS, "date_block_num").agg(
        F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("item_cnt_month"),
        F.count(F.lit(1)).alias("lines"))


def monthly_prices(lines: DataFrame) -> DataFrame:
    """Plain mean price of the lines of each (shop, item, month), whatever their quantity, beside the units.

    NULL prices are left out; a group without any other has a NULL mean.
    """
    return lines.groupBy(*PAIR_KEYS, "date_block_num").agg(
        F.avg("item_price").alias("mean_item_price"),
        F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("item_cnt_month"))


def selling_months(lines: DataFrame) -> DataFrame:
    """First and last month in which each pair had a line of more than 0 units; NULL if it never had one."""
    sold = F.when(F.col("item_cnt_day") > 0, F.col("date_block_num"))
    return lines.groupBy(*PAIR_KEYS).agg(F.min(sold).alias("first_month"), F.max(sold).alias("last_month"))


def clip_totals(totals: DataFrame, cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """Monthly totals with ``item_cnt_clipped``, clamped after summing."""
    return totals.select(*PAIR_KEYS, "date_block_num", "item_cnt_month",
                         clip("item_cnt_month", cfg.clip_low, cfg.clip_high).alias("item_cnt_clipped"))


def month_sums(cfg: HistoryConfig = DEFAULT_HISTORY):
    """One conditional-sum aggregate per month; gaps become 0."""
    month = F.col("date_block_num")
    return [F.coalesce(F.sum(F.when(month == m, F.col("item_cnt_day"))), F.lit(0.0)).alias(month_column(m))
            for m in cfg.months]


def monthly_pivot(lines: DataFrame, cfg: HistoryConfig = DEFAULT_HISTORY, *,
                  with_lines: bool = False, with_first_month: bool = False) -> DataFrame:
    """One row per pair with a valid line, one column per month of ``cfg``.

    Written as conditional sums in a single aggregation: one shuffle on the
    pair keys, with map-side partial sums.  Every month column is present
    even when no line falls into it.  ``with_lines`` adds the pair's line
    count and ``with_first_month`` its earliest month.
    """
    extra = []
    if with_lines:
        extra.append(F.count(F.lit(1)).alias("lines"))
    if with_first_month:
        extra.append(F.min("date_block_num").alias("first_month"))
    return lines.groupBy(*PAIR_KEYS).agg(*month_sums(cfg), *extra)


def clip_history(wide: DataFrame, cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """Every month column clamped to the clip range; other columns unchanged."""
    return wide.withColumns({month_column(m): clip(month_column(m), cfg.clip_low, cfg.clip_high)
                             for m in cfg.months})


def history_long(wide: DataFrame, cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """The wide history unpivoted to one row per pair and month, raw and clipped.

    A narrow ``inline`` of an array of structs: no shuffle.
    """
    rows = F.array(*[F.struct(F.lit(m).alias("date_block_num"), F.col(month_column(m)).alias("item_cnt_month"))
                     for m in cfg.months])
    long = wide.select(*PAIR_KEYS, F.inline(rows))
    return long.withColumn("item_cnt_clipped", clip("item_cnt_month", cfg.clip_low, cfg.clip_high))


def attach_history(lines: DataFrame, wide: DataFrame, cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """Each line with the month columns of its pair (a left equi-join on the pair keys)."""
    months = [month_column(m) for m in cfg.months]
    return lines.join(wide.select(*PAIR_KEYS, *months), PAIR_KEYS, "left")


def shop_monthly_pivot(lines: DataFrame, cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """One row per shop with a valid line: its line count and one total per month."""
    return lines.groupBy("shop_id").agg(F.count(F.lit(1)).alias("lines"), *month_sums(cfg))


def first_line_per_pair(lines: DataFrame, columns: list[str] | None = None,
                        cfg: HistoryConfig | None = None) -> DataFrame:
    """For each pair, the columns of its line with the smallest ``line_id``; with ``cfg``, its monthly totals too.

    A ``min`` over structs led by ``line_id``: it aggregates partially on the
    map side, so a hot pair never gathers its lines in one task (a window
    with ``row_number`` would).
    """
    columns = columns or [c for c in LINE_COLUMNS if c not in PAIR_KEYS]
    if columns[0] != "line_id":
        columns = ["line_id"] + [c for c in columns if c != "line_id"]
    first = lines.groupBy(*PAIR_KEYS).agg(F.min(F.struct(*columns)).alias("_first"), *(month_sums(cfg) if cfg else []))
    return first.select(*PAIR_KEYS, *[F.col("_first")[c].alias(c) for c in columns],
                        *[month_column(m) for m in (cfg.months if cfg else [])])


def _month_list(expr: str, cfg: HistoryConfig = DEFAULT_HISTORY) -> str:
    return ",\n  ".join(expr.format(m=m, name=month_column(m)) for m in cfg.months)


# Reference SQL (DuckDB) for the operators above, over the raw tables.
VALID_LINES_CTE = """lines AS (
  SELECT DISTINCT * FROM sales_train
  WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND date_block_num IS NOT NULL
    AND date_block_num BETWEEN 0 AND 33)"""

MONTHLY_TOTALS_SQL = f"""WITH {VALID_LINES_CTE}
SELECT shop_id, item_id, date_block_num,
  CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS item_cnt_month,
  CAST(COUNT(*) AS BIGINT) AS lines
FROM lines GROUP BY shop_id, item_id, date_block_num"""

MONTHLY_PRICES_SQL = f"""WITH {VALID_LINES_CTE}
SELECT shop_id, item_id, date_block_num, AVG(item_price) AS mean_item_price,
  CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS item_cnt_month
FROM lines GROUP BY shop_id, item_id, date_block_num"""

SELLING_MONTHS_SQL = f"""WITH {VALID_LINES_CTE}
SELECT shop_id, item_id, MIN(date_block_num) FILTER (item_cnt_day > 0) AS first_month,
  MAX(date_block_num) FILTER (item_cnt_day > 0) AS last_month
FROM lines GROUP BY shop_id, item_id"""

CLIPPED_MONTHLY_TOTALS_SQL = f"""WITH {VALID_LINES_CTE},
totals AS (
  SELECT shop_id, item_id, date_block_num, CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS item_cnt_month
  FROM lines GROUP BY shop_id, item_id, date_block_num)
SELECT shop_id, item_id, date_block_num, item_cnt_month,
  CASE WHEN item_cnt_month < 0 THEN 0.0 WHEN item_cnt_month > 20 THEN 20.0 ELSE item_cnt_month END
    AS item_cnt_clipped
FROM totals"""

MONTHLY_PIVOT_SQL = f"""WITH {VALID_LINES_CTE}
SELECT shop_id, item_id,
  {_month_list("CAST(COALESCE(SUM(CASE WHEN date_block_num = {m} THEN item_cnt_day END), 0) AS DOUBLE) AS {name}")}
FROM lines GROUP BY shop_id, item_id"""

CLIPPED_MONTHLY_PIVOT_SQL = f"""WITH wide AS ({MONTHLY_PIVOT_SQL})
SELECT shop_id, item_id,
  {_month_list("CASE WHEN {name} < 0 THEN 0.0 WHEN {name} > 20 THEN 20.0 ELSE {name} END AS {name}")}
FROM wide"""

HISTORY_LONG_SQL = f"""WITH {VALID_LINES_CTE},
pairs AS (SELECT DISTINCT shop_id, item_id FROM lines),
months AS (SELECT CAST(range AS INTEGER) AS date_block_num FROM range(0, 34)),
totals AS (
  SELECT shop_id, item_id, date_block_num, COALESCE(SUM(item_cnt_day), 0) AS total
  FROM lines GROUP BY shop_id, item_id, date_block_num)
SELECT p.shop_id, p.item_id, m.date_block_num,
  CAST(COALESCE(t.total, 0) AS DOUBLE) AS item_cnt_month,
  CAST(CASE WHEN COALESCE(t.total, 0) < 0 THEN 0 WHEN COALESCE(t.total, 0) > 20 THEN 20
       ELSE COALESCE(t.total, 0) END AS DOUBLE) AS item_cnt_clipped
FROM pairs p CROSS JOIN months m
LEFT JOIN totals t ON t.shop_id = p.shop_id AND t.item_id = p.item_id AND t.date_block_num = m.date_block_num"""

ATTACH_HISTORY_SQL = f"""WITH {VALID_LINES_CTE},
wide AS ({MONTHLY_PIVOT_SQL})
SELECT l.line_id, l.date, l.date_block_num, l.shop_id, l.item_id, l.item_price, l.item_cnt_day,
  {_month_list("p.{name}")}
FROM lines l JOIN wide p ON p.shop_id = l.shop_id AND p.item_id = l.item_id"""

SHOP_MONTHLY_PIVOT_SQL = f"""WITH {VALID_LINES_CTE}
SELECT shop_id, CAST(COUNT(*) AS BIGINT) AS lines,
  {_month_list("CAST(COALESCE(SUM(CASE WHEN date_block_num = {m} THEN item_cnt_day END), 0) AS DOUBLE) AS {name}")}
FROM lines GROUP BY shop_id"""
