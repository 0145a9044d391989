"""From monthly history to model frames.

The *pair table* holds one row per observed (shop, item): item category,
encoded top-level category and city, and the clipped monthly totals.  A
supervised frame reads it by slot: ``lag_k`` is the clipped total ``k``
months before the target month, so a model fitted on target month ``t``
scores target month ``t + 1`` with the same slots moved one month on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_HISTORY, HistoryConfig, lag_column, month_column
from demandcast.operators import encoding, enrich
from demandcast.operators import history as hist

FEATURE_ATTRIBUTES = ["item_category_id", "big_category", "city"]


def pair_attributes(lines: DataFrame, items: DataFrame, shops: DataFrame,
                    cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """Pivoted history (signed, unclipped) with ``first_month`` and the text attributes of each pair."""
    wide = hist.monthly_pivot(lines, cfg, with_first_month=True)
    return enrich.attach_attributes(wide, items, shops)


def encode_pairs(attrs: DataFrame, books: DataFrame, cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """The pair table: attributes encoded with ``books`` (-1 when unknown) and months clipped."""
    coded = encoding.apply_vocabulary(attrs, books)
    return hist.clip_history(coded, cfg).select(
        *hist.PAIR_KEYS,
        F.coalesce("item_category_id", F.lit(encoding.UNKNOWN_CODE)).cast("int").alias("item_category_id"),
        F.col("big_category_code").alias("big_category"), F.col("city_code").alias("city"),
        *[month_column(m) for m in cfg.months], "first_month")


def pair_table(lines: DataFrame, items: DataFrame, shops: DataFrame, cfg: HistoryConfig = DEFAULT_HISTORY,
               vocabulary: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Encoded, clipped pair table and the code books it used.

    Without ``vocabulary`` the books are built from these pairs.  The table
    keeps ``first_month``, the pair's earliest month with a line.
    """
    attrs = pair_attributes(lines, items, shops, cfg)
    books = encoding.build_vocabulary(attrs) if vocabulary is None else vocabulary
    return encode_pairs(attrs, books, cfg), books


def supervised_frame(pairs: DataFrame, target_month: int, n_lags: int, with_label: bool) -> DataFrame:
    """Keys, the attribute features, ``lag_1..lag_n`` (months ``target-1..target-n``) and the label."""
    lags = [F.col(month_column(target_month - k)).alias(lag_column(k)) for k in range(1, n_lags + 1)]
    label = [F.col(month_column(target_month)).alias("label")] if with_label else []
    return pairs.select(*hist.PAIR_KEYS, *FEATURE_ATTRIBUTES, *lags, *label)


def training_frame(pairs: DataFrame, cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """Label is the last month of ``cfg``; lags are all months before it."""
    return supervised_frame(pairs, cfg.last_month, cfg.last_month - cfg.first_month, with_label=True)


def scoring_frame(pairs: DataFrame, cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """The training slots moved one month on, forecasting the month after ``cfg``."""
    return supervised_frame(pairs, cfg.last_month + 1, cfg.last_month - cfg.first_month, with_label=False)


def feature_names(n_lags: int) -> list[str]:
    return FEATURE_ATTRIBUTES + [lag_column(k) for k in range(1, n_lags + 1)]
