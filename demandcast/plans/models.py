"""Model jobs: fitting, predicting, answering requests and backtesting.

A fitted model is stored with the code books of its pair table under a key
made of the signatures of both and the model settings.  Jobs that
train on the same data with the same settings load it instead of fitting
again, so fit, predict and forecast share one model, and scoring always uses
the codes the model was trained with.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_HISTORY, HistoryConfig, lag_column, month_column
from demandcast.functions.joins import bounded_broadcast
from demandcast.operators import boosted_regression, candidates, count_classes
from demandcast.operators import dimensions as dims
from demandcast.operators import features as feat
from demandcast.operators import forecast as fc
from demandcast.operators import history as hist
from demandcast.operators import models
from demandcast.operators.boosted_regression import TreeRegressor
from demandcast.operators.count_classes import ClassBoosting
from demandcast.plans.features import build_pair_table, checked_tables, month_totals, written_answers
from demandcast.sources import csv
from demandcast.sources.tables import RetailTables, read_retail_tables
from demandcast.storage import exists, new_run_dir, work_root


# Bumped whenever the layout of stored models or the order of training rows changes, so stale ones are never loaded.
MODEL_FORMAT = 6

# Training rows of one partition.
ROWS_PER_PARTITION = 30_000


def table_signature(df: DataFrame) -> str:
    """Row count and an order-independent hash sum of every row: equal tables give equal signatures."""
    row = df.select(F.xxhash64(*df.columns).cast("decimal(38,0)").alias("h")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("h").alias("s")).first()
    return f"{row['n']}-{row['s']}"


def arranged(training: DataFrame) -> DataFrame:
    """Training rows dealt over partitions by pair and sorted, in as many as their number asks for.

    Rows are sampled partition by partition, so their arrangement shapes
    the model.  This one depends on the rows alone, not on the machine.
    """
    partitions = max(1, -(-training.count() // ROWS_PER_PARTITION))
    return training.repartition(partitions, *hist.PAIR_KEYS).sortWithinPartitions(*hist.PAIR_KEYS)


def fitted_model(spark: SparkSession, training: DataFrame, books: DataFrame, kind: str, pipeline_settings: dict,
                 fit, load=PipelineModel.load):
    """The model of this training data, code books and settings with its books: loaded, or fitted and stored.

    Errors while loading are raised.
    """
    key = hashlib.sha1(json.dumps({"format": MODEL_FORMAT, "kind": kind, "settings": pipeline_settings,
                                   "data": table_signature(training), "books": table_signature(books)},
                                  sort_keys=True).encode()).hexdigest()
    shelf = f"{work_root(spark)}/models/{kind}-{key}"
    if not exists(spark, f"{shelf}/published/_SUCCESS"):
        train = arranged(training).cache()
        _save(spark, fit(train), books, shelf)
        train.unpersist()
    return _load(spark, shelf, load)


def _save(spark: SparkSession, model, books: DataFrame, shelf: str) -> None:
    """Store a model with its code books on ``shelf``.

    Both go into one new folder, whose name is published only once they are
    complete.  A save that stopped midway is thus never read.
    """
    folder = f"{shelf}/{uuid.uuid4().hex}"
    model.save(f"{folder}/pipeline")
    books.write.parquet(f"{folder}/code_books")
    spark.createDataFrame([(folder, time.time_ns())], "folder string, at long").coalesce(1) \
        .write.mode("append").parquet(f"{shelf}/published")


def _load(spark: SparkSession, shelf: str, load=PipelineModel.load):
    """The model last stored on ``shelf``, and its code books."""
    folder = spark.read.parquet(f"{shelf}/published").agg(F.max_by("folder", "at")).first()[0]
    return load(f"{folder}/pipeline"), spark.read.parquet(f"{folder}/code_books")


def _regressor(spark, training: DataFrame, books: DataFrame, n_lags: int, params: models.BoostingParams,
               added: tuple[str, ...] = ()):
    names = [*feat.feature_names(n_lags), *added]
    return fitted_model(spark, training, books, "gbt_regressor", {"features": names, **asdict(params)},
                        lambda train: models.regressor_pipeline(names, params).fit(train),
                        lambda path: boosted_regression.load(spark, path, names))


def _classifier(spark, training: DataFrame, books: DataFrame, n_lags: int, params: ClassBoosting):
    names = feat.feature_names(n_lags)
    return fitted_model(spark, training, books, "count_classifier", {"features": names, **asdict(params)},
                        lambda train: count_classes.fit(train, names, params),
                        lambda path: count_classes.load(spark, path, names))


def _forest(spark, training: DataFrame, books: DataFrame, n_lags: int, trees: int = models.FOREST_TREES):
    names = feat.feature_names(n_lags)
    return fitted_model(spark, training, books, "forest_classifier", {"features": names, "trees": trees},
                        lambda train: models.forest_pipeline(names, train, trees).fit(train))


KINDS = {"regressor": _regressor, "classifier": _classifier, "forest": _forest}


def _model_and_frames(spark: SparkSession, t: RetailTables, kind: str, cfg: HistoryConfig = DEFAULT_HISTORY,
                      params: models.BoostingParams | ClassBoosting | None = None, leak_free: bool = False,
                      translated_cities: bool = False):
    pairs, books = build_pair_table(spark, t, cfg, job=f"{kind}_pairs", translated_cities=translated_cities)
    known = pairs.where(F.col("first_month") < cfg.last_month) if leak_free else pairs
    training, scoring = feat.training_frame(known, cfg), feat.scoring_frame(pairs, cfg)
    n_lags = cfg.last_month - cfg.first_month
    if kind == "forest":
        model, _ = _forest(spark, training, books, n_lags)
    else:
        default = models.REGRESSOR if kind == "regressor" else ClassBoosting()
        model, _ = KINDS[kind](spark, training, books, n_lags, params or default)
    return model, training, scoring


def fit_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted regression trees fitted on the training frame; in-sample predictions per pair."""
    model, training, _ = _model_and_frames(spark, checked_tables(spark, folder), "regressor")
    return models.predict(model, training)


def fit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees with each clipped count a class; in-sample predicted counts per pair."""
    model, training, _ = _model_and_frames(spark, checked_tables(spark, folder), "classifier")
    return models.predict(model, training)


def fit_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A random forest over the count classes; in-sample predicted counts per pair."""
    model, training, _ = _model_and_frames(spark, checked_tables(spark, folder), "forest")
    return models.predict(model, training)


def predict_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Real-valued month-34 forecast for every pair from the fitted regressor."""
    model, _, scoring = _model_and_frames(spark, checked_tables(spark, folder), "regressor")
    return models.predict(model, scoring)


def predict_class(spark: SparkSession, folder: str) -> DataFrame:
    """Most likely month-34 count for every pair from the fitted classifier."""
    model, _, scoring = _model_and_frames(spark, checked_tables(spark, folder), "classifier")
    return models.predict(model, scoring)


def forecast(spark: SparkSession, folder: str, kind: str, output: str | None = None, leak_free: bool = False,
             translated_cities: bool = False, params: models.BoostingParams | ClassBoosting | None = None) -> DataFrame:
    """Raw tables to a month-34 submission, written to ``output`` (by default a new folder) and read back.

    ``leak_free`` leaves pairs first seen in the label month out of the fit;
    ``translated_cities`` ranks cities by their translated names.
    """
    t = checked_tables(spark, folder, with_cities=translated_cities)
    model, _, scoring = _model_and_frames(spark, t, kind, params=params, leak_free=leak_free,
                                          translated_cities=translated_cities)
    answers = fc.answer_requests(t.requests, models.predict(model, scoring), value="prediction")
    return written_answers(spark, answers, output, f"forecast_{kind}")


def forecast_regression(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Raw tables to a written month-34 submission from the boosted regressor."""
    return forecast(spark, folder, "regressor", output)


def forecast_classification(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Raw tables to a written month-34 submission from the boosted classifier."""
    return forecast(spark, folder, "classifier", output)


def forecast_leak_free(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """As :func:`forecast_regression`, with a leak-free fit and translated cities."""
    return forecast(spark, folder, "regressor", output, leak_free=True, translated_cities=True)


def publish_regressor(spark: SparkSession, folder: str, name: str = "regressor") -> str:
    """Fit the regressor of :func:`fit_regressor`, or find it fitted, and publish it with its code books as ``name``.

    Monthly runs load it by this name, without its training data.  A later
    model published under the name takes its place; earlier ones stay stored.
    """
    cfg = DEFAULT_HISTORY
    pairs, books = build_pair_table(spark, checked_tables(spark, folder), job="publish_pairs")
    model, books = _regressor(spark, feat.training_frame(pairs), books, cfg.last_month - cfg.first_month, models.REGRESSOR)
    _save(spark, model, books, _shelf_of(spark, name))
    return name


def _shelf_of(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/models/named/{name}"


def published_model(spark: SparkSession, name: str) -> tuple[TreeRegressor, DataFrame]:
    """The model last published as ``name`` and its code books; fails clearly if there is none."""
    if not exists(spark, f"{_shelf_of(spark, name)}/published/_SUCCESS"):
        raise FileNotFoundError(f"no model has been published as {name!r}; publish_regressor does that")
    names = feat.feature_names(DEFAULT_HISTORY.last_month - DEFAULT_HISTORY.first_month)
    return _load(spark, _shelf_of(spark, name), lambda path: boosted_regression.load(spark, path, names))


def roll_forward_forecast(spark: SparkSession, folder: str, name: str = "regressor") -> DataFrame:
    """``ID, item_cnt_month, item_cnt_month_34``: requests answered for the month after November, without a fit.

    The history of each pair gains November's lines, each counted once however
    often it was delivered or this job ran, since the history is made from the
    lines anew.  The model published as ``name`` then gets the same features as
    in training, two months on.  Its code books stay as they are, so a category
    or city it never saw has code -1.
    """
    model, books = published_model(spark, name)
    t = checked_tables(spark, folder)
    cfg = DEFAULT_HISTORY.up_to(DEFAULT_HISTORY.last_month + 1)
    lines = t.sales.where(hist.is_valid_line()).unionByName(
        t.november_sales.where(hist.is_valid_line(HistoryConfig(cfg.last_month, cfg.last_month))))
    pairs, _ = build_pair_table(spark, t, cfg, vocabulary=books, job="roll_forward", lines=lines)
    n_lags = DEFAULT_HISTORY.last_month - DEFAULT_HISTORY.first_month
    frame = feat.supervised_frame(pairs, cfg.last_month + 1, n_lags, with_label=False)
    forecasts = model.transform(frame).select(*hist.PAIR_KEYS, "prediction", F.col(lag_column(1)).alias("november"))
    return t.requests.join(forecasts, hist.PAIR_KEYS, "left").fillna(0.0, ["prediction", "november"]).select(
        "ID", F.col("prediction").alias("item_cnt_month"), F.col("november").alias(month_column(cfg.last_month)))


def _november_actuals(t: RetailTables) -> DataFrame:
    """``ID, item_cnt_month``: what each request's pair sold in the month after the history, clipped."""
    return fc.answer_requests(t.requests, month_totals(t.november_sales, DEFAULT_HISTORY.last_month + 1),
                              value="item_cnt_clipped")


def score_submission(spark: SparkSession, folder: str, submission: str) -> DataFrame:
    """Check the submission written to ``submission`` and score it against November's sales.

    Fails, without a score, if an ID is missing, repeated or unknown, or a value is no finite number.
    """
    t = read_retail_tables(spark, folder)
    answers = csv.read_submission(spark, submission)
    fc.check_submission(answers, t.requests)
    return fc.score_answers(answers, _november_actuals(t))


def backtest_pairs(spark: SparkSession, t: RetailTables, target_month: int, kind: str = "regressor",
                   cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """Per evaluated pair: the model forecast, the stub forecast and the actual of ``target_month``.

    Pairs, codes and training use months before the target only; pairs first
    seen in the target month are forecast 0, as unseen requests are.
    """
    seen = cfg.up_to(target_month - 1)
    model, _, scoring = _model_and_frames(spark, t, kind, seen)
    return _against_actuals(t, models.predict(model, scoring), target_month, cfg)


def _against_actuals(t: RetailTables, predictions: DataFrame, target_month: int, cfg: HistoryConfig) -> DataFrame:
    """Every pair with a line up to ``target_month``: its prediction, or 0, the stub forecast and the actual."""
    upto = cfg.up_to(target_month)
    evaluated = hist.clip_history(hist.monthly_pivot(hist.valid_lines(t.sales, upto), upto), upto)
    return evaluated.join(predictions, hist.PAIR_KEYS, "left").select(
        *hist.PAIR_KEYS, F.coalesce(F.col("prediction"), F.lit(0.0)).alias("forecast"),
        F.col(month_column(target_month - 1)).alias("stub"), F.col(month_column(target_month)).alias("actual"))


def _scores(scored: DataFrame) -> list:
    return [F.count(F.lit(1)).alias("pairs"), fc.rmse(F.col("forecast") - F.col("actual")).alias("rmse_model"),
            fc.rmse(F.col("stub") - F.col("actual")).alias("rmse_stub"), fc.rmse(F.col("actual")).alias("rmse_zero")]


def backtest(spark: SparkSession, t: RetailTables, target_month: int, kind: str = "regressor",
             cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """One row: RMSE of the model, the stub and the zero forecast on held-out ``target_month``."""
    scored = backtest_pairs(spark, t, target_month, kind, cfg)
    return scored.agg(F.lit(target_month).cast("int").alias("target_month"), *_scores(scored))


def forecast_error_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out month-33 RMSE of the regressor, stub and zero forecasts per translated top-level category.

    Shows where the model helps and where it does no better than repeating
    last month; pairs of unknown items or categories form the NULL group.
    """
    t = read_retail_tables(spark, folder)
    scored = backtest_pairs(spark, t, DEFAULT_HISTORY.last_month, "regressor")
    items = dims.prepare_items(t.goods, t.item_categories, t.category_names).select("item_id", "big_category")
    return scored.join(bounded_broadcast(items), "item_id", "left").groupBy("big_category").agg(*_scores(scored))


def forecast_error_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out month-33 RMSE of the regressor, stub and zero forecasts per corrected city.

    Pairs of shops missing from the shop table form the NULL group.
    """
    t = read_retail_tables(spark, folder)
    scored = backtest_pairs(spark, t, DEFAULT_HISTORY.last_month, "regressor")
    shops = dims.prepare_shops(t.shops)
    return scored.join(bounded_broadcast(shops), "shop_id", "left").groupBy("city").agg(*_scores(scored))


def forecast_backtest_regression(spark: SparkSession, folder: str) -> DataFrame:
    """The regressor scored on held-out month 33 beside the stub and zero forecasts."""
    return backtest(spark, read_retail_tables(spark, folder), DEFAULT_HISTORY.last_month, "regressor")


def forecast_backtest_classification(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier scored on held-out month 33 beside the stub and zero forecasts."""
    return backtest(spark, read_retail_tables(spark, folder), DEFAULT_HISTORY.last_month, "classifier")


def forecast_backtest_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward backtest of the regressor for target months 31, 32 and 33."""
    t = read_retail_tables(spark, folder)
    last = DEFAULT_HISTORY.last_month
    # Each fit is a chain of small jobs, so several side by side keep the executors busy.
    with ThreadPoolExecutor(3) as pool:
        results = list(pool.map(lambda month: backtest(spark, t, month, "regressor"), (last - 2, last - 1, last)))
    return results[0].unionByName(results[1]).unionByName(results[2])


def feature_candidate_backtest(spark: SparkSession, folder: str, target_month: int = DEFAULT_HISTORY.last_month,
                               params: models.BoostingParams | None = None) -> DataFrame:
    """``feature_set, pairs, rmse_model``: whether price or trading age would lower the error on a held-out month.

    Each set of :data:`demandcast.operators.candidates.CANDIDATES` is added to
    the features of the regressor, which is fitted anew and scored on the same
    pairs as in :func:`forecast_backtest_regression`.  For training and for
    scoring alike, the added values are those known before the month in question.
    """
    t = read_retail_tables(spark, folder)
    seen = DEFAULT_HISTORY.up_to(target_month - 1)
    pairs, books = build_pair_table(spark, t, seen, job="candidate_pairs")
    training, scoring = feat.training_frame(pairs, seen), feat.scoring_frame(pairs, seen)
    stored = new_run_dir(spark, "candidate_values")
    candidates.monthly_facts(hist.valid_lines(t.sales, seen)).write.parquet(f"{stored}/months")
    for part, month in (("training", seen.last_month), ("scoring", target_month)):
        candidates.known_before(spark.read.parquet(f"{stored}/months"), month).write.parquet(f"{stored}/{part}")

    def score(name: str) -> DataFrame:
        added = candidates.CANDIDATES[name]
        frames = [candidates.attach(frame, spark.read.parquet(f"{stored}/{part}"), added)
                  for part, frame in (("training", training), ("scoring", scoring))]
        model, _ = _regressor(spark, frames[0], books, seen.last_month - seen.first_month, params or models.REGRESSOR, added)
        scored = _against_actuals(t, models.predict(model, frames[1]), target_month, DEFAULT_HISTORY)
        return scored.agg(*_scores(scored)).select(F.lit(name).alias("feature_set"), "pairs", "rmse_model")

    with ThreadPoolExecutor(len(candidates.CANDIDATES)) as pool:
        return reduce(DataFrame.unionByName, pool.map(score, candidates.CANDIDATES))


# Published competition scores (lower is better) of forecasts made with these
# two model settings: the boosted regressor and the boosted multiclass classifier.
PUBLISHED_SCORES = {"regressor": 1.02423, "classifier": 1.8625}


def published_score_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Published competition scores of the two model settings beside the error of their forecasts here.

    The forecasts of both are scored on the request list against November's
    sales, which no fit sees.  The competition's own data differs, so the
    published scores are for orientation.
    """
    actuals = _november_actuals(read_retail_tables(spark, folder))
    rows = [fc.score_answers(forecast(spark, folder, kind), actuals).select(
        F.lit(kind).alias("model"), F.lit(score).alias("published_score"), "requests", "rmse", "rmse_zero")
        for kind, score in PUBLISHED_SCORES.items()]
    return rows[0].unionByName(rows[1])
