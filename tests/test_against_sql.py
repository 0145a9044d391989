"""Jobs compared with their reference SQL in DuckDB over the same Parquet tables."""

import pytest

from demandcast.operators import history as hist_sql
from demandcast.plans import dimensions, features, history, quality, rollups
from tests.oracle import assert_same_rows

CASES = [
    (dimensions.category_prefix, dimensions.CATEGORY_PREFIX_SQL),
    (dimensions.first_token, dimensions.FIRST_TOKEN_SQL),
    (dimensions.dictionary_translate, dimensions.DICTIONARY_TRANSLATE_SQL),
    (dimensions.correct_values, dimensions.CORRECT_VALUES_SQL),
    (dimensions.prepare_shops, dimensions.PREPARE_SHOPS_SQL),
    (dimensions.translate_city, dimensions.TRANSLATE_CITY_SQL),
    (dimensions.sub_category, dimensions.SUB_CATEGORY_SQL),
    (dimensions.prepare_categories, dimensions.PREPARE_CATEGORIES_SQL),
    (dimensions.join_item_categories, dimensions.JOIN_ITEM_CATEGORIES_SQL),
    (dimensions.prepare_items, dimensions.PREPARE_ITEMS_SQL),
    (history.monthly_totals, hist_sql.MONTHLY_TOTALS_SQL),
    (history.price_history, hist_sql.MONTHLY_PRICES_SQL),
    (history.shop_item_first_sale, hist_sql.SELLING_MONTHS_SQL),
    (history.clip_counts, hist_sql.CLIPPED_MONTHLY_TOTALS_SQL),
    (history.monthly_pivot, hist_sql.MONTHLY_PIVOT_SQL),
    (history.monthly_counts_clipped, hist_sql.CLIPPED_MONTHLY_PIVOT_SQL),
    (history.monthly_history_long, hist_sql.HISTORY_LONG_SQL),
    (history.attach_history, hist_sql.ATTACH_HISTORY_SQL),
    (history.shop_monthly_pivot, hist_sql.SHOP_MONTHLY_PIVOT_SQL),
    (history.enrich_sales, history.ENRICH_SALES_SQL),
    (history.sales_with_history, history.SALES_WITH_HISTORY_SQL),
    (history.dedupe_keep_first, history.DEDUPE_KEEP_FIRST_SQL),
    (features.label_encode, features.LABEL_ENCODE_SQL),
    (features.category_vocabulary, features.CATEGORY_VOCABULARY_SQL),
    (features.apply_vocabulary, features.APPLY_VOCABULARY_SQL),
    (features.feature_table, features.FEATURE_TABLE_SQL),
    (features.preprocess_features, features.PREPROCESS_FEATURES_SQL),
    (features.training_frame, features.TRAINING_FRAME_SQL),
    (features.scoring_frame, features.SCORING_FRAME_SQL),
    (features.training_population_no_leak, features.TRAINING_NO_LEAK_SQL),
    (features.answer_requests, features.ANSWER_REQUESTS_SQL),
    (features.attach_predictions, features.ATTACH_PREDICTIONS_SQL),
    (features.stub_forecast_submission, features.ANSWER_REQUESTS_SQL),
    (features.request_coverage, features.REQUEST_COVERAGE_SQL),
    (features.forecast_rmse, features.FORECAST_RMSE_SQL),
    (quality.dimension_key_check, quality.DIMENSION_KEY_CHECK_SQL),
    (quality.sales_quarantine, quality.SALES_QUARANTINE_SQL),
    (quality.repeated_lines, quality.REPEATED_LINES_SQL),
    (quality.late_lines, quality.LATE_LINES_SQL),
    (rollups.monthly_totals_by_city, rollups.MONTHLY_TOTALS_BY_CITY_SQL),
    (rollups.monthly_totals_by_category, rollups.MONTHLY_TOTALS_BY_CATEGORY_SQL),
    (rollups.monthly_totals_by_subcategory, rollups.MONTHLY_TOTALS_BY_SUBCATEGORY_SQL),
    (rollups.shop_category_monthly_totals, rollups.SHOP_CATEGORY_MONTHLY_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", [
    (history.monthly_pivot, hist_sql.MONTHLY_PIVOT_SQL),
    (history.sales_with_history, history.SALES_WITH_HISTORY_SQL),
    (history.price_history, hist_sql.MONTHLY_PRICES_SQL),
    (history.shop_item_first_sale, hist_sql.SELLING_MONTHS_SQL),
    (quality.sales_quarantine, quality.SALES_QUARANTINE_SQL),
    (quality.dimension_key_check, quality.DIMENSION_KEY_CHECK_SQL),
    (rollups.monthly_totals_by_category, rollups.MONTHLY_TOTALS_BY_CATEGORY_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_active_pairs_within_five_percent(spark, sf01):
    import duckdb
    import os
    got = {r["date_block_num"]: (r["lines"], r["pairs"]) for r in rollups.active_pairs_approx(spark, sf01).collect()}
    path = os.path.join(sf01, "sales_train.parquet")
    exact = duckdb.sql(f"""SELECT date_block_num, COUNT(DISTINCT line_id), COUNT(DISTINCT (shop_id, item_id))
        FROM '{path}' WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND date_block_num BETWEEN 0 AND 33
        GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for month, lines, pairs in exact:
        assert got[month][0] == lines
        assert abs(got[month][1] - pairs) <= 0.05 * pairs
