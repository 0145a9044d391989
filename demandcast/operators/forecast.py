"""Turning per-pair forecasts into answers to forecast requests, and scoring them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.history import PAIR_KEYS


def answer_requests(requests: DataFrame, forecasts: DataFrame, value: str = "item_cnt_month") -> DataFrame:
    """One row ``ID, item_cnt_month`` per request; pairs without a forecast get exactly 0.

    A pair requested under several IDs is answered under each.  The join is
    on the pair keys, never on row position.
    """
    per_pair = forecasts.select(*PAIR_KEYS, F.col(value).alias("_forecast"))
    return (requests.join(per_pair, PAIR_KEYS, "left")
            .select("ID", F.coalesce(F.col("_forecast").cast("double"), F.lit(0.0)).alias("item_cnt_month")))


def attach_predictions(frame: DataFrame, predictions: DataFrame, value: str = "item_cnt_month") -> DataFrame:
    """Each frame row with the prediction of its own pair, matched by key."""
    return frame.join(predictions.select(*PAIR_KEYS, F.col(value).alias("item_cnt_month")), PAIR_KEYS, "left")


def rmse(error: F.Column) -> F.Column:
    """Square root of the mean squared error, as an aggregate."""
    return F.sqrt(F.avg(error * error))


def check_submission(submission: DataFrame, requests: DataFrame) -> None:
    """Fail unless ``submission`` answers every requested ID once, no other, and with a finite number."""
    value = F.col("item_cnt_month")
    usable = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    answers = submission.groupBy("ID").agg(F.count(F.lit(1)).alias("answers"),
                                           F.count_if(~usable).alias("unusable"))
    asked = requests.select(F.col("ID").alias("asked"))
    joined = asked.join(answers, F.col("asked").eqNullSafe(F.col("ID")), "full")
    faults = joined.agg(F.count_if(F.col("answers").isNull()).alias("missing"),
                        F.count_if(F.col("asked").isNull()).alias("unknown"),
                        F.count_if(F.col("answers") > 1).alias("repeated"),
                        F.count_if(F.col("unusable") > 0).alias("without a finite number")).first().asDict()
    if any(faults.values()):
        raise ValueError("submission not scored; IDs " + ", ".join(f"{k}: {n}" for k, n in faults.items() if n))


def score_answers(answers: DataFrame, actuals: DataFrame) -> DataFrame:
    """One row over all requests: their number, mean actual, and the RMSE of the answers and of zeros."""
    actual = F.col("actual")
    return answers.join(actuals.select("ID", F.col("item_cnt_month").alias("actual")), "ID").agg(
        F.count(F.lit(1)).alias("requests"), F.avg(actual).alias("mean_actual"),
        rmse(F.col("item_cnt_month") - actual).alias("rmse"), rmse(actual).alias("rmse_zero"))
