"""Physical plans: built-in expressions only, no cartesian products, one shuffle per grouping."""

import re

import pytest

from demandcast.operators import enrich
from demandcast.operators import history as hist
from demandcast.plans import dimensions, features, history, quality, rollups


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


JOBS = [history.monthly_counts_clipped, history.sales_with_history, history.dedupe_keep_first,
        history.enrich_sales, features.label_encode, features.request_coverage, quality.sales_quarantine,
        rollups.monthly_totals_by_category, dimensions.prepare_items]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian_product(spark, sf001, no_aqe, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_pivot_shuffles_lines_once_then_pairs_once(spark, sf001, no_aqe):
    plan = _plan(history.monthly_counts_clipped(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Exchange hashpartitioning(line_id" in plan
    assert "PushedFilters: [IsNotNull(shop_id), IsNotNull(item_id), IsNotNull(date_block_num)" in plan
    assert "ReadSchema: struct<line_id:bigint,date_block_num:int,shop_id:bigint,item_id:bigint,item_cnt_day:double>" \
        in plan


def test_small_lookups_are_broadcast(spark, sf001, no_aqe):
    plan = _plan(history.enrich_sales(spark, sf001))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 2


@pytest.mark.parametrize("job", [history.attach_history, history.sales_with_history, history.dedupe_keep_first])
def test_lines_are_told_apart_once(spark, sf001, no_aqe, monkeypatch, job):
    written = []
    store = history._stored
    monkeypatch.setattr(history, "_stored", lambda spark, name, df: written.append(_plan(df)) or store(spark, name, df))
    plans = [_plan(job(spark, sf001)), *written]
    assert sum(plan.count("Exchange hashpartitioning(line_id") for plan in plans) == 1


def test_codes_come_from_stored_attributes(spark, sf001, no_aqe):
    assert "sales_train" not in _plan(features.label_encode(spark, sf001))


def test_requests_read_the_last_month_only(spark, sf001, no_aqe):
    assert re.search(r"date_block_num#\d+ >= 33", _plan(features.answer_requests(spark, sf001)))


def test_more_lines_are_told_apart_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(hist, "LINES_PER_TASK", 100)
    sales = spark.range(2_000).selectExpr("id % 1500 AS line_id", "id % 1500 % 7 AS item_id")
    unique = hist.distinct_lines(sales)
    assert unique.rdd.getNumPartitions() == 20
    assert unique.count() == 1_500 == unique.select("line_id").distinct().count()


def test_pairs_of_large_tables_are_summed_where_copies_are_removed(spark, monkeypatch, no_aqe):
    sales = spark.range(2_000).selectExpr("id % 1500 AS line_id", "id % 1500 % 7 AS shop_id", "id % 1500 % 90 AS item_id",
                                          "int(id % 1500 % 4) AS date_block_num", "double(id % 1500 % 5) AS item_cnt_day")
    want = sorted(hist.monthly_totals(hist.valid_lines(sales)).collect())
    monkeypatch.setattr(hist, "LINES_PER_TASK", 100)
    totals = hist.monthly_totals(hist.valid_lines(sales))
    assert _plan(totals).count("Exchange hashpartitioning") == 1 and totals.rdd.getNumPartitions() == 20
    assert sorted(totals.collect()) == want

    # A pair with too many lines for one task.
    monkeypatch.setattr(hist, "LINES_PER_PAIR", 2)
    totals = hist.monthly_totals(hist.valid_lines(sales))
    assert "Exchange hashpartitioning(line_id" in _plan(totals)
    assert sorted(totals.collect()) == want


def test_more_items_are_joined_in_more_tasks(spark, monkeypatch, no_aqe):
    pairs = spark.range(600).selectExpr("id % 3 AS shop_id", "id AS item_id")
    items = spark.range(500).selectExpr("id AS item_id", "int(id % 9) AS item_category_id", "string(id % 9) AS big_category")
    shops = spark.createDataFrame([(0, "A"), (1, "B")], "shop_id long, city string")
    want = sorted(enrich.attach_attributes(pairs, items, shops).collect(), key=lambda r: r["item_id"])
    monkeypatch.setattr(enrich, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(enrich, "ITEMS_PER_TASK", 50)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = enrich.attach_attributes(pairs, items, shops)
        assert "REPARTITION_BY_NUM" in _plan(joined) and joined.rdd.getNumPartitions() == 10
        assert sorted(joined.collect(), key=lambda r: r["item_id"]) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
