"""Scoring of submissions, and the model jobs with small settings."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast import schemas
from demandcast.operators import boosted_regression, count_classes, forecast as fc, models as trees, tree_tables
from demandcast.operators.count_classes import ClassBoosting
from demandcast.plans import models
from demandcast.sources.tables import read_retail_tables

REQUESTS = [(1, 5, 6), (2, 5, 6), (3, 7, 8)]
SMALL = trees.REGRESSOR.with_(max_iter=3, step_size=0.5)


@pytest.mark.parametrize("answers,fault", [
    ([(1, 0.0), (2, 0.0)], "missing: 1"), ([(1, 0.0), (2, 0.0), (3, 0.0), (3, 0.0)], "repeated: 1"),
    ([(1, 0.0), (2, 0.0), (3, 0.0), (4, 0.0)], "unknown: 1"), ([(1, None), (2, math.nan), (3, math.inf)], "number: 3")])
def test_faulty_submission_is_not_scored(spark, answers, fault):
    with pytest.raises(ValueError, match=fault):
        fc.check_submission(spark.createDataFrame(answers, schemas.SUBMISSION),
                            spark.createDataFrame(REQUESTS, schemas.REQUESTS))


def test_score_counts_each_request(spark):
    answers = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 0.0)], schemas.SUBMISSION)
    actuals = spark.createDataFrame([(1, 3.0), (2, 3.0), (3, 0.0)], schemas.SUBMISSION)
    fc.check_submission(answers, spark.createDataFrame(REQUESTS, schemas.REQUESTS))
    row = fc.score_answers(answers, actuals).first()
    assert (row["requests"], row["mean_actual"]) == (3, 2.0)
    assert row["rmse"] == pytest.approx(math.sqrt(8 / 3)) and row["rmse_zero"] == pytest.approx(math.sqrt(6))


def test_sample_keeps_every_count_and_its_weight(spark):
    rows = spark.range(20_000).select(F.lit(1).alias("shop_id"), F.col("id").alias("item_id"),
                                      F.when(F.col("id") < 30, 20.0).otherwise(0.0).alias("label"))
    params = ClassBoosting(max_rows=2_000, rows_per_count=50)
    got = {r["label"]: r for r in count_classes.training_sample(rows, params).groupBy("label")
           .agg(F.count("*").alias("n"), F.sum("weight").alias("stands_for")).collect()}
    assert got[20.0]["n"] == got[20.0]["stands_for"] == 30
    assert 1_700 < got[0.0]["n"] < 2_300 and got[0.0]["stands_for"] == pytest.approx(19_970, rel=0.1)


def test_best_split_equals_trying_all():
    random = np.random.default_rng(3)
    sizes = np.array([4, 9, 1])
    codes = np.stack([random.integers(0, n, 300) for n in sizes]).astype(np.uint8)
    node, slope, curve = random.integers(0, 2, 300), random.normal(size=300), random.random(300)
    slope += (codes[1] > 4) * (node == 1)
    binned = count_classes.Binned(codes, sizes)
    sums = np.stack([binned.sums(node, 2, values) for values in (slope, curve, np.ones(300))])
    features, cuts, steps = count_classes.best_splits(sums, sizes, 20)
    for n in (0, 1):
        tried = {}
        for feature, size in enumerate(sizes):
            for cut in range(size):
                sides = [(node == n) & (codes[feature] <= cut), (node == n) & (codes[feature] > cut)]
                if min(map(np.sum, sides)) >= 20:
                    tried[feature, cut] = (sum(slope[x].sum() ** 2 / (curve[x].sum() + 1) for x in sides),
                                           *[slope[x].sum() / (curve[x].sum() + 1) for x in sides])
        best = max(tried, key=lambda k: tried[k][0])
        assert (features[n], cuts[n]) == best and steps[2 * n:2 * n + 2] == pytest.approx(tried[best][1:])


def test_cuts_lie_between_values(spark):
    rows = spark.range(1000).selectExpr("id % 3 as few", "id * 1.5 as many", "7 as one")
    few, many, one = count_classes.bin_cuts(rows, ["few", "many", "one"], 10)
    assert few.tolist() == [0.5, 1.5] and one.tolist() == []
    shares = np.diff(np.searchsorted(np.arange(1000) * 1.5, [0, *many, 1500]))
    assert len(many) == 9 and shares.min() >= 99 and shares.max() <= 101


def test_count_classifier_learns_and_ignores_partitioning(spark, monkeypatch):
    monkeypatch.setattr(count_classes, "ROWS_PER_TASK", 700)
    monkeypatch.setattr(count_classes, "ROUNDS_KEPT", 2)
    rows = spark.range(2000).selectExpr("id % 10 as shop_id", "id as item_id", "cast(id % 7 as double) as lag_1",
                                        "cast(id % 4 as double) as lag_2")
    rows = rows.selectExpr("*", "if(lag_1 > 4, 20D, if(lag_2 > 1, 3D, 0D)) as label")
    fits = [count_classes.fit(rows.repartition(n), ["lag_1", "lag_2"], ClassBoosting(rounds=5, depth=2)) for n in (1, 5)]
    first, second = (m.trees.orderBy("label", "tree").collect() for m in fits)
    assert first == second and len(first) == 15
    assert fits[0].transform(rows).where("prediction != label").count() == 0


def test_forecast_answers_each_request_and_ignores_partitioning(spark, sf001):
    def run(kind, params):
        return {r["ID"]: r["item_cnt_month"] for r in models.forecast(
            spark, sf001, kind, tempfile.mkdtemp(prefix="forecast-test-"), leak_free=True, translated_cities=True,
            params=params).collect()}
    requests = read_retail_tables(spark, sf001).requests
    for kind, params in (("regressor", SMALL), ("classifier", ClassBoosting(rounds=3))):
        answers = run(kind, params)
        assert len(answers) == requests.count() and all(map(math.isfinite, answers.values()))
    training = spark.range(3_000).select(
        (F.col("id") % 10).alias("shop_id"), F.col("id").alias("item_id"), (F.col("id") % 7).cast("double").alias("lag_1"),
        (F.col("id") % 5).cast("double").alias("label"))
    fits = [trees.regressor_pipeline(["lag_1"], SMALL).fit(models.arranged(training.repartition(n))) for n in (2, 9)]
    first, second = (sorted(trees.predict(m, training).collect()) for m in fits)
    assert first == second


def test_backtest_forecasts_unseen_pairs_as_zero(spark, sf001, monkeypatch):
    monkeypatch.setattr(trees, "REGRESSOR", SMALL)
    tables = read_retail_tables(spark, sf001)
    scored = models.backtest_pairs(spark, tables, 33).cache()
    seen = tables.sales.where("date_block_num < 33").select("shop_id", "item_id").distinct()
    fresh = scored.join(seen, ["shop_id", "item_id"], "left_anti")
    assert fresh.count() and fresh.where("forecast != 0").count() == 0
    by_city = models.forecast_error_by_city(spark, sf001).agg(F.sum("pairs")).first()[0]
    assert by_city == models.forecast_error_by_category(spark, sf001).agg(F.sum("pairs")).first()[0] == scored.count()


def test_roll_forward_uses_the_published_model(spark, sf001, monkeypatch):
    monkeypatch.setattr(trees, "REGRESSOR", SMALL)
    with pytest.raises(FileNotFoundError, match="no model"):
        models.roll_forward_forecast(spark, sf001, "not yet")
    name = models.publish_regressor(spark, sf001, "monthly")
    monkeypatch.setattr(trees, "regressor_pipeline", None)  # any fit would fail now
    first, again = ({r["ID"]: (r["item_cnt_month"], r["item_cnt_month_34"]) for r in
                     models.roll_forward_forecast(spark, sf001, name).collect()} for _ in range(2))
    assert first == again
    tables = read_retail_tables(spark, sf001)
    sold = tables.november_sales.where("date_block_num = 34").dropDuplicates(["line_id"]) \
        .groupBy("shop_id", "item_id").agg(F.sum("item_cnt_day").alias("sold"))
    known = tables.sales.where("date_block_num is not null").select("shop_id", "item_id") \
        .unionByName(sold.select("shop_id", "item_id")).distinct().withColumn("known", F.lit(True))
    asked = tables.requests.join(sold, ["shop_id", "item_id"], "left").join(known, ["shop_id", "item_id"], "left").collect()
    assert len(asked) == len(first)
    for r in asked:
        assert first[r["ID"]][1] == min(max(r["sold"] or 0, 0), 20)
        assert (first[r["ID"]][0] != 0) == bool(r["known"])


def test_candidate_backtest_agrees_with_the_plain_one(spark, sf001, monkeypatch):
    monkeypatch.setattr(trees, "REGRESSOR", SMALL)
    found = {r["feature_set"]: r for r in models.feature_candidate_backtest(spark, sf001).collect()}
    plain = models.forecast_backtest_regression(spark, sf001).first()
    assert set(found) == {"base", "price", "age"} and {r["pairs"] for r in found.values()} == {plain["pairs"]}
    assert found["base"]["rmse_model"] == pytest.approx(plain["rmse_model"])
    assert all(math.isfinite(r["rmse_model"]) for r in found.values())


def test_leaves_equal_a_walk_from_node_to_node():
    random = np.random.default_rng(5)
    codes = random.integers(0, 9, (4, tree_tables.BLOCK + 500)).astype(np.uint8)
    for depth in (1, 2, 3, 5):
        features, cuts = random.integers(0, 4, 2 ** depth - 1), random.choice([1, 4, 7, 256], 2 ** depth - 1)
        node = np.zeros(codes.shape[1], int)
        for _ in range(depth):
            node = 2 * node + 1 + (codes[features[node], np.arange(len(node))] > cuts[node])
        assert (tree_tables.leaves(codes, features, cuts) == node - len(features)).all()


def test_regressor_grows_each_level_in_one_stage(spark):
    rows = spark.range(2_000).selectExpr("id % 10 as shop_id", "id as item_id", "cast(id % 7 as double) as lag_1",
                                         "cast(id % 4 as double) as lag_2")
    rows = rows.selectExpr("*", "if(lag_1 > 4, 20D, if(lag_2 > 1, 3D, 0D)) as label").cache()
    params = trees.REGRESSOR.with_(step_size=0.5, feature_subset=1.0)
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for count in (10, 30):
        spark.sparkContext.setJobGroup(f"fit-{count}", "")
        model = trees.regressor_pipeline(["lag_1", "lag_2"], params.with_(max_iter=count)).fit(rows)
        jobs.append(len(tracker.getJobIdsForGroup(f"fit-{count}")))
    # The first two levels share a job.  Spark reports the last jobs a little late.
    assert abs(jobs[1] - jobs[0] - 20 * (params.max_depth - 1)) <= 5
    assert model.transform(rows).where("abs(prediction - label) > 0.01").count() == 0


def test_sums_of_the_smaller_halves_give_those_of_all_nodes():
    random, sizes = np.random.default_rng(4), np.array([5, 3])
    codes = np.stack([random.integers(0, size, 400) for size in sizes]).astype(np.uint8)
    values, common = [random.normal(size=400), np.ones(400)], np.zeros(2, np.uint8)
    whole = boosted_regression.node_sums(codes, common, np.zeros(400, np.uint8), 1, values, np.arange(2), sizes)
    for feature, cut in ((0, 0), (0, 3), (1, 1), (1, 3)):  # the last cut leaves one half empty
        node = (codes[feature] > cut).astype(np.uint8)
        counted = boosted_regression.smaller_halves(whole[1], sizes, np.array([feature]), np.array([cut]))
        assert counted[node].sum() == min(node.sum(), 400 - node.sum())
        rows = np.flatnonzero(counted[node])
        found = boosted_regression.node_sums(codes[:, rows], common, node[rows] // 2, 1, [v[rows] for v in values],
                                             np.arange(2), sizes)
        want = boosted_regression.node_sums(codes, common, node, 2, values, np.arange(2), sizes)
        np.testing.assert_allclose(boosted_regression.halves(found, whole, counted), want, atol=1e-9)


def test_first_two_levels_of_a_tree_take_one_job(spark, monkeypatch):
    rng = np.random.default_rng(5)
    sizes = np.array([4, 6, 3])
    codes = np.stack([np.where(rng.random(900) < 0.6, 1, rng.integers(0, size, 900)) for size in sizes]).astype(np.uint8)
    left = codes[0] * 2.0 - (codes[1] > 3) * codes[2] + rng.normal(0, 0.1, 900)
    common = np.array([np.bincount(column).argmax() for column in codes], np.uint8)
    shares = spark.sparkContext.parallelize([(part, codes[:, part::3], common, left[part::3]) for part in range(3)], 3)
    params = boosted_regression.BoostingParams(max_iter=1, step_size=1.0, max_depth=3, max_bins=6, min_instances_per_node=5)
    regressor = boosted_regression.BoostedRegressor(["a", "b", "c"], params)

    def grown(group):
        spark.sparkContext.setJobGroup(group, group)
        try:
            tree = regressor._grow(shares, [], 0, sizes)
            return tree, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    tree, jobs = grown("joint levels")
    assert jobs == 2
    # With more bins than may be paired, each level has its own job and finds the same tree.
    monkeypatch.setattr(boosted_regression, "BIN_PAIRS", 0)
    by_level, jobs = grown("single levels")
    assert jobs == 3
    for found, want in zip(tree, by_level):
        np.testing.assert_allclose(found, want, atol=1e-9)
