"""Laws of the history operators on generated lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandcast import schemas
from demandcast.config import HistoryConfig
from demandcast.operators import history as hist

CFG = HistoryConfig(first_month=0, last_month=5)
MONTHS = [f"item_cnt_month_{m}" for m in CFG.months]

line = st.tuples(st.integers(0, 3), st.integers(0, 4), st.one_of(st.none(), st.integers(-1, 7)),
                 st.one_of(st.none(), st.integers(-6, 40)))


def _sales(spark, rows, copies):
    data = []
    for i, (shop, item, month, qty) in enumerate(rows):
        row = (i, "01.01.2013", month, shop, item, 1.0, None if qty is None else float(qty), None)
        data.extend([row] * (2 if i in copies else 1))
    return spark.createDataFrame(data, schemas.SALES)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(line, min_size=1, max_size=40), copies=st.sets(st.integers(0, 39)))
def test_pivot_laws(spark, rows, copies):
    sales = _sales(spark, rows, copies)
    wide = hist.monthly_pivot(hist.valid_lines(sales, CFG), CFG)
    total = wide.select(sum(F.col(m) for m in MONTHS).alias("t")).agg(F.sum("t")).first()[0] or 0.0
    expected = sum(q for _, _, m, q in rows if m is not None and 0 <= m <= 5 and q is not None)
    assert total == expected
    pairs = {(s, i) for s, i, m, _ in rows if m is not None and 0 <= m <= 5}
    assert wide.count() == len(pairs)
    clipped = hist.clip_history(wide, CFG)
    assert sorted(clipped.collect()) == sorted(hist.clip_history(clipped, CFG).collect())
    spread = hist.monthly_pivot(hist.valid_lines(sales.repartition(7), CFG), CFG)
    assert sorted(spread.collect()) == sorted(wide.collect())
    long = hist.history_long(wide, CFG)
    assert long.count() == 6 * len(pairs)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(line, min_size=1, max_size=30))
def test_keep_first_is_smallest_line_id(spark, rows):
    sales = _sales(spark, rows, set())
    first = {(r["shop_id"], r["item_id"]): r["line_id"]
             for r in hist.first_line_per_pair(hist.valid_lines(sales, CFG)).collect()}
    expected = {}
    for i, (s, it, m, _) in enumerate(rows):
        if m is not None and 0 <= m <= 5:
            expected.setdefault((s, it), i)
    assert first == expected
