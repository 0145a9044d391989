"""Streaming totals and the stored history: restarts, copies across batches, late lines."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from demandcast import schemas
from demandcast.config import HistoryConfig
from demandcast.operators import history as hist
from demandcast.storage import exists
from demandcast.streaming import totals
from demandcast.streaming.history_store import HistoryStore

CFG = HistoryConfig(first_month=0, last_month=33)


def _rows():
    # Sales lines made up for the tests.
    t = dt.datetime
    return [
        (1, "02.01.2013", 0, 1, 10, 5.0, 2.0, t(2013, 1, 2)),
        (2, "03.01.2013", 0, 1, 10, 5.0, 3.0, t(2013, 2, 7, 23, 59)),   # recorded in the grace week
        (3, "04.01.2013", 0, 1, 10, 5.0, 4.0, t(2013, 2, 8)),           # recorded after the close
        (4, "05.02.2013", 1, 1, 11, 5.0, -1.0, t(2013, 2, 5)),
        (5, "06.02.2013", 1, 2, 11, 5.0, None, t(2013, 2, 6)),
        (6, "07.02.2013", None, 2, 11, 5.0, 9.0, t(2013, 2, 7)),        # no month: ignored
        (7, "08.03.2013", 2, 2, 12, 5.0, 7.0, t(2013, 6, 1)),           # very late
    ]


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.SALES).coalesce(1).write.parquet(f"{folder}/part{i}")


def _batch_totals(spark, rows):
    return sorted(tuple(r) for r in hist.monthly_totals(
        hist.valid_lines(spark.createDataFrame(rows, schemas.SALES), CFG)).collect())


def test_totals_survive_restart_and_copies_across_batches(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    rows = _rows()
    # The copy of line 1 arrives in a later batch, after a restart.
    first, second = rows[:4], rows[4:] + [rows[0]]
    _write_batches(spark, f"{root}/src", [first])
    totals.maintain_monthly_totals(spark, f"{root}/src/*", f"{root}/store", max_files_per_trigger=1)
    _write_batches(spark, f"{root}/src2", [second])
    spark.createDataFrame(second, schemas.SALES).coalesce(1).write.parquet(f"{root}/src/part9")
    got = totals.maintain_monthly_totals(spark, f"{root}/src/*", f"{root}/store", max_files_per_trigger=1)
    assert sorted(tuple(r) for r in got.select(*totals.TOTAL_KEYS, "item_cnt_month", "lines").collect()) \
        == _batch_totals(spark, rows)
    again = totals.maintain_monthly_totals(spark, f"{root}/src/*", f"{root}/store")
    assert sorted(again.collect()) == sorted(got.collect())


def test_closed_month_totals_drop_late_lines_to_side_output(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    rows = _rows()
    _write_batches(spark, f"{root}/src", [rows[4:], rows[:4]])
    counted, late = totals.maintain_closed_month_totals(spark, f"{root}/src/*", f"{root}/store",
                                                        max_files_per_trigger=1)
    on_time = [r for r in rows if r[0] not in (3, 7)]
    assert sorted(tuple(r) for r in counted.collect()) == _batch_totals(spark, on_time)
    assert sorted(r["line_id"] for r in late.collect()) == [3, 7]


def test_pivot_stream_equals_batch_pivot(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    rows = _rows()
    _write_batches(spark, f"{root}/src", [rows[:3], rows[3:], rows[:2]])
    got = totals.maintain_monthly_pivot(spark, f"{root}/src/*", f"{root}/store", max_files_per_trigger=1)
    want = hist.monthly_pivot(hist.valid_lines(spark.createDataFrame(rows, schemas.SALES), CFG), CFG)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_history_store_merges_once(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    rows = _rows()
    sales = spark.createDataFrame(rows + [rows[0]], schemas.SALES)
    cut = F.col("loaded_at") < F.lit("2013-02-06").cast("timestamp_ntz")
    store = HistoryStore(spark, f"{root}/h", CFG)
    store.merge(sales.filter(cut))
    merged = store.merge(sales.filter(~cut))
    want = hist.monthly_pivot(hist.valid_lines(sales, CFG), CFG)
    assert sorted(merged.collect()) == sorted(want.select(*merged.columns).collect())
    version = store.version()
    again = store.merge(sales)
    assert sorted(again.collect()) == sorted(merged.collect())
    assert store.version() == version


def test_history_store_rerun_after_stopped_merge(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    rows = _rows()
    sales = spark.createDataFrame(rows, schemas.SALES)
    store = HistoryStore(spark, f"{root}/h", CFG)
    store.merge(sales.filter("line_id <= 3"))
    # A merge that stopped after writing its folders but before its commit marker.
    sales.filter("line_id > 3").select("line_id", "shop_id", "item_id", "item_cnt_day", "date_block_num") \
        .write.partitionBy("date_block_num").parquet(f"{root}/h/merged_lines/merge=2-stopped")
    store.history().write.parquet(f"{root}/h/history/2-stopped/bucket=0")
    assert store.version() == 1
    merged = store.merge(sales.filter("line_id > 3"))
    want = hist.monthly_pivot(hist.valid_lines(sales, CFG), CFG)
    assert sorted(merged.collect()) == sorted(want.select(*merged.columns).collect())
    assert store.version() == 2


def test_small_delivery_rewrites_only_its_buckets(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    # One line for each of 60 made-up pairs; the second delivery adds a line to one old pair.
    t = dt.datetime(2013, 1, 2)
    rows = [(n, "02.01.2013", 0, n % 4, n, 5.0, 1.0, t) for n in range(60)]
    late = [(100, "02.02.2013", 1, 3, 7, 5.0, 2.0, t), rows[7]]
    store = HistoryStore(spark, f"{root}/h", CFG, bucket_count=8)
    store.merge(spark.createDataFrame(rows, schemas.SALES))
    before = store.bucket_folders()
    merged = store.merge(spark.createDataFrame(late, schemas.SALES))
    after = store.bucket_folders()
    assert len(before) == 8 and sum(before[b] != after[b] for b in after) == 1
    want = hist.monthly_pivot(hist.valid_lines(spark.createDataFrame(rows + late, schemas.SALES), CFG), CFG)
    assert sorted(merged.collect()) == sorted(want.select(*merged.columns).collect())


def test_history_store_without_valid_lines_stays_empty(spark):
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="store-test-") + "/h", CFG)
    assert store.merge(spark.createDataFrame([], schemas.SALES)).count() == 0
    assert store.version() == 0
    assert store.merge(spark.createDataFrame(_rows(), schemas.SALES)).count() == 4


def test_current_totals_are_read_from_a_snapshot_and_the_log_after_it(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    rows = _rows()
    many = [(100 + n, "02.01.2013", 0, 5, n, 5.0, 1.0, dt.datetime(2013, 1, 2)) for n in range(20)]
    deliveries = [rows[:4] + many, rows[4:], rows[:1] + [(9, "05.01.2013", 0, 1, 10, 5.0, 1.0, dt.datetime(2013, 1, 5))]]
    snapshots = []
    for n, delivery in enumerate(deliveries):
        spark.createDataFrame(delivery, schemas.SALES).coalesce(1).write.parquet(f"{root}/src/part{n}")
        got = totals.maintain_monthly_totals(spark, f"{root}/src/*", f"{root}/store")
        snapshots.append(totals.last_snapshot(spark, f"{root}/store"))
        so_far = [row for part in deliveries[:n + 1] for row in part]
        assert sorted(tuple(r) for r in got.collect()) == _batch_totals(spark, so_far)
    # The later deliveries changed few of the keys, so they stay in the log.
    assert snapshots[0] != totals.START and len(set(snapshots)) == 1
    # A snapshot that a stopped run left incomplete is not read.
    got.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{root}/store/snapshots/99-stopped")
    assert totals.last_snapshot(spark, f"{root}/store") == snapshots[0]


def test_streams_keep_no_state_of_lines_and_skip_stopped_attempts(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    rows = _rows()
    _write_batches(spark, f"{root}/src", [rows[:4], rows[3:] + rows[:1]])
    totals.maintain_monthly_totals(spark, f"{root}/src/*", f"{root}/store", max_files_per_trigger=1)
    # Ids lie in files by month, each once, and the stream itself holds none.
    assert not exists(spark, f"{root}/store/_checkpoint/state")
    ids = spark.read.parquet(f"{root}/store/lines")
    assert sorted(r["line_id"] for r in ids.collect()) == [1, 2, 3, 4, 5, 7]
    # The first attempt at the next batch wrote its lines and half of its sums before it stopped.
    snapshot = totals.last_snapshot(spark, f"{root}/store")
    late = (8, "08.03.2013", 2, 2, 12, 5.0, 1.0, dt.datetime(2013, 3, 8))
    arriving = spark.createDataFrame([late], schemas.SALES).coalesce(1)
    arriving.write.partitionBy("date_block_num").parquet(f"{root}/store/lines/batch=2-stopped")
    hist.monthly_totals(arriving).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{root}/store/changes/{snapshot}/2-stopped")
    arriving.write.parquet(f"{root}/src/part9")
    got = totals.maintain_monthly_totals(spark, f"{root}/src/*", f"{root}/store", max_files_per_trigger=1)
    assert sorted(tuple(r) for r in got.collect()) == _batch_totals(spark, rows + [late])
