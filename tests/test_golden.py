"""The whole feature path on hand-made tables with known answers."""

from pyspark.sql import functions as F

from demandcast.operators import encoding, enrich, features as feat, forecast as fc, history as hist
from tests.fixtures import FOUR_MONTHS, frames

MONTHS = [f"item_cnt_month_{m}" for m in range(4)]


def _pairs(spark):
    f = frames(spark)
    items, shops = enrich.lookups(f["goods"], f["item_categories"], f["shops"], f["category_names"])
    lines = hist.valid_lines(f["sales"], FOUR_MONTHS)
    return f, feat.pair_table(lines, items, shops, FOUR_MONTHS)


def test_pair_table_matches_expected_rows(spark):
    _, (table, _) = _pairs(spark)
    got = sorted(tuple(r) for r in table.select("shop_id", "item_id", *feat.FEATURE_ATTRIBUTES, *MONTHS).collect())
    assert got == [
        (0, 10, 0, 2, 2, 5.0, 18.0, 0.0, 1.0),
        (1, 11, 1, 3, 2, 0.0, 0.0, 0.0, 0.0),
        (2, 12, 2, 0, 0, 0.0, 0.0, 0.0, 8.0),
        (3, 13, 3, 1, 1, 20.0, 0.0, 0.0, 0.0),
        (3, 14, 4, 4, 1, 0.0, 0.0, 0.0, 0.0),
    ]


def test_code_books_follow_code_point_order(spark):
    _, (_, books) = _pairs(spark)
    got = {(r["attribute"], r["value"]): r["code"] for r in books.collect()}
    assert got == {
        ("big_category", "carpets"): 0, ("big_category", "fitting"): 1, ("big_category", "tableware"): 2,
        ("big_category", "tableware_xl"): 3, ("big_category", "Разное"): 4,
        ("city", "СПб"): 0, ("city", "Самара"): 1, ("city", "Якутск"): 2,
    }


def test_stub_submission(spark):
    f, (table, _) = _pairs(spark)
    scoring = feat.scoring_frame(table, FOUR_MONTHS).withColumn("item_cnt_month", F.col("lag_1"))
    got = sorted(tuple(r) for r in fc.answer_requests(f["requests"], scoring).collect())
    assert got == [(0, 1.0), (1, 8.0), (2, 0.0), (3, 0.0)]


def test_frames_shift_by_one_month(spark):
    _, (table, _) = _pairs(spark)
    train = feat.training_frame(table, FOUR_MONTHS).filter("shop_id = 0 AND item_id = 10").first()
    score = feat.scoring_frame(table, FOUR_MONTHS).filter("shop_id = 0 AND item_id = 10").first()
    names = feat.feature_names(3)
    assert [train[n] for n in names] == [0, 2, 2, 0.0, 18.0, 5.0]
    assert train["label"] == 1.0
    assert [score[n] for n in names] == [0, 2, 2, 1.0, 0.0, 18.0]


def test_keep_first_uses_line_order_not_date(spark):
    f = frames(spark)
    first = hist.first_line_per_pair(hist.valid_lines(f["sales"], FOUR_MONTHS))
    assert sorted(r["line_id"] for r in first.collect()) == [0, 5, 6, 8, 10]


def test_unknown_item_and_shop_get_minus_one(spark):
    f = frames(spark)
    from demandcast import schemas
    extra = spark.createDataFrame([(20, "01.01.2013", 0, 9, 15, 1.0, 1.0, None)], schemas.SALES)
    items, shops = enrich.lookups(f["goods"], f["item_categories"], f["shops"], f["category_names"])
    lines = hist.valid_lines(f["sales"].unionByName(extra), FOUR_MONTHS)
    table, _ = feat.pair_table(lines, items, shops, FOUR_MONTHS)
    row = table.filter("shop_id = 9").first()
    assert (row["item_category_id"], row["big_category"], row["city"]) == (-1, -1, -1)


def test_vocabulary_reused_for_new_values(spark):
    f = frames(spark)
    items, shops = enrich.lookups(f["goods"], f["item_categories"], f["shops"], f["category_names"])
    attrs = feat.pair_attributes(hist.valid_lines(f["sales"], FOUR_MONTHS), items, shops, FOUR_MONTHS)
    books = encoding.build_vocabulary(attrs.filter("first_month <= 2"))
    coded = {(r["shop_id"], r["item_id"]): r["city_code"] for r in encoding.apply_vocabulary(attrs, books).collect()}
    # Shop 2 (СПб) sells only in month 3, so its city is unknown to the earlier books.
    assert coded[(2, 12)] == -1
    assert coded[(0, 10)] == coded[(1, 11)]
