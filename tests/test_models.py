"""Model invariants on a planted signal: the models learn the one-month shift."""

import pytest
from pyspark.sql import functions as F

from demandcast import schemas
from demandcast.config import HistoryConfig
from demandcast.operators import count_classes, enrich, features as feat, history as hist, models
from demandcast.operators import quality
from demandcast.operators.count_classes import ClassBoosting

CFG = HistoryConfig(first_month=0, last_month=33)


@pytest.fixture(scope="module")
def planted(spark):
    # 10 shops x 100 items x months 0..34, quantity alternating with the month.
    lines = (spark.range(10).withColumnRenamed("id", "shop_id")
             .crossJoin(spark.range(100).withColumnRenamed("id", "item_id"))
             .crossJoin(spark.range(35).withColumnRenamed("id", "m"))
             .select(F.monotonically_increasing_id().alias("line_id"), F.lit("01.01.2013").alias("date"),
                     F.col("m").cast("int").alias("date_block_num"), "shop_id", "item_id",
                     F.lit(1.0).alias("item_price"),
                     ((F.col("shop_id") + F.col("item_id")) % 5 + 6 * ((F.col("m") + F.col("item_id")) % 2))
                     .cast("double").alias("item_cnt_day"),
                     F.lit(None).cast("timestamp_ntz").alias("loaded_at")))
    goods = spark.createDataFrame([(i, "x", 0) for i in range(100)], schemas.GOODS)
    cats = spark.createDataFrame([(0, "A - B")], schemas.ITEM_CATEGORIES)
    shops = spark.createDataFrame([(s, f"City{s} X") for s in range(10)], schemas.SHOPS)
    names = spark.createDataFrame([], schemas.DICTIONARY)
    items, shop_lookup = enrich.lookups(goods, cats, shops, names)
    pairs, _ = feat.pair_table(hist.valid_lines(lines, CFG), items, shop_lookup, CFG)
    pairs = pairs.cache()
    actual = hist.clip_history(hist.monthly_pivot(hist.valid_lines(lines, HistoryConfig(0, 34)),
                                                  HistoryConfig(0, 34)), HistoryConfig(0, 34))
    return pairs, actual.select(*hist.PAIR_KEYS, F.col("item_cnt_month_34").alias("actual"))


def _rmse(pred, actual):
    joined = pred.join(actual, hist.PAIR_KEYS)
    return joined.select(F.sqrt(F.avg((F.col("prediction") - F.col("actual")) ** 2))).first()[0]


def test_regressor_learns_shift(planted):
    pairs, actual = planted
    names = feat.feature_names(33)
    params = models.REGRESSOR.with_(max_iter=10, step_size=0.5)
    model = models.fit(models.regressor_pipeline(names, params), feat.training_frame(pairs, CFG))
    pred = models.predict(model, feat.scoring_frame(pairs, CFG))
    assert pred.count() == 1000
    assert _rmse(pred, actual) < 2.0
    again = models.predict(models.fit(models.regressor_pipeline(names, params), feat.training_frame(pairs, CFG)),
                           feat.scoring_frame(pairs, CFG))
    assert sorted(pred.collect()) == sorted(again.collect())


def test_forest_predicts_seen_labels(planted):
    pairs, actual = planted
    training = feat.training_frame(pairs, CFG)
    model = models.fit(models.forest_pipeline(feat.feature_names(33), training), training)
    pred = models.predict(model, feat.scoring_frame(pairs, CFG))
    seen = {r[0] for r in training.select("label").distinct().collect()}
    assert {r[0] for r in pred.select("prediction").distinct().collect()} <= seen
    assert _rmse(pred, actual) < 2.0


def test_boosted_classifier_predicts_seen_labels(planted):
    pairs, actual = planted
    training = feat.training_frame(pairs, CFG)
    model = count_classes.fit(training, feat.feature_names(33), ClassBoosting(rounds=10, depth=3))
    pred = models.predict(model, feat.scoring_frame(pairs, CFG))
    seen = {r[0] for r in training.select("label").distinct().collect()}
    assert {r[0] for r in pred.select("prediction").distinct().collect()} <= seen
    assert _rmse(pred, actual) < 2.0


def test_repeated_dimension_key_stops_the_job(spark):
    goods = spark.createDataFrame([(1, "a", 0), (1, "b", 0)], schemas.GOODS)
    with pytest.raises(ValueError, match="goods.item_id=1"):
        quality.require_unique_keys({"goods": (goods, "item_id")})
