"""Edge cases of the text, clip and translation expressions."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast import schemas
from demandcast.functions import text
from demandcast.functions.joins import translate


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", T.StringType())]))


def test_category_prefix(spark):
    df = _one_col(spark, [" Видео\t- X", "Фигурки - Б/у - Архив", "- Без раздела",
                          "Сертификаты (Видео, Аудио)", None])
    got = [r[0] for r in df.select(text.category_prefix("x")).collect()]
    assert got == ["Видео", "Фигурки", "", "Сертификаты (Видео, Аудио)", None]


def test_sub_category(spark):
    df = _one_col(spark, ["Видео - Blu-ray 3D", "X - 4K-диск", "Гарантия", "Игрушки  -  4K-диск ", None])
    got = [r[0] for r in df.select(text.sub_category("x")).collect()]
    assert got == ["Blu", "4K", "Гарантия", "4K", None]


def test_first_token_splits_on_space_only(spark):
    df = _one_col(spark, [" x y", "Интернет-магазин X", "СПб ТК", "Брегов", None])
    got = [r[0] for r in df.select(text.first_token("x")).collect()]
    assert got == ["", "Интернет-магазин", "СПб ТК", "Брегов", None]


def test_correction_is_exact_and_idempotent(spark):
    df = _one_col(spark, ["!Якутск", "!Лесоград", "!ЯкутскX", "Якутск"])
    once = df.select(text.correct_values("x").alias("x"))
    twice = once.select(text.correct_values("x").alias("x"))
    assert [r[0] for r in once.collect()] == ["Якутск", "!Лесоград", "!ЯкутскX", "Якутск"]
    assert once.collect() == twice.collect()


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (20.0,), (21.0,), (None,)], "x double")
    assert [r[0] for r in df.select(text.clip("x", 0.0, 20.0)).collect()] == [0.0, 0.0, 20.0, 20.0, None]


def test_translate_once_exact(spark):
    d = spark.createDataFrame([("a", "b"), ("b", "c"), ("", "blank"), ("Видео", "video")], schemas.DICTIONARY)
    df = _one_col(spark, ["a", "b", "ab", None, "", "видео"]).withColumn("i", F.monotonically_increasing_id())
    got = [r["x"] for r in translate(df, "x", d).orderBy("i").collect()]
    assert got == ["b", "c", "ab", None, "blank", "видео"]


def test_bounded_broadcast_falls_back_beyond_limit(spark):
    from demandcast.functions.joins import bounded_broadcast
    big = spark.range(50).withColumnRenamed("id", "k")
    facts = spark.range(200).withColumn("k", F.col("id") % 50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hinted = facts.join(bounded_broadcast(big, max_rows=100), "k")
        plain = facts.join(bounded_broadcast(big, max_rows=10), "k")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
        assert hinted.count() == plain.count() == 200
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_split_hot_join_equals_plain_join(spark):
    from demandcast.functions.joins import hot_keys, split_hot_join
    # One key holds most rows, as a best-selling item would; key 7 has no lookup row, NULL never matches.
    keys = [0] * 300 + [1] * 20 + [2] * 5 + [7] * 3 + [None] * 2
    big = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "line_id long, k long")
    small = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c"), (3, "d")], "k long, v string")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    hot = hot_keys(counts, ["k"], "n", rows_per_split=50)
    assert {r["k"]: r["_splits"] for r in hot.collect()} == {0: 6}
    got = split_hot_join(big, small, ["k"], "left", hot, "line_id")
    want = big.join(small, "k", "left")
    assert sorted(got.select("line_id", "k", "v").collect()) == sorted(want.select("line_id", "k", "v").collect())


def test_skew_safe_join_split_path_on_real_lines(spark, sf001):
    from demandcast.functions.joins import skew_safe_join
    from demandcast.operators import history as hist
    from demandcast.sources.tables import read_retail_tables
    lines = hist.valid_lines(read_retail_tables(spark, sf001).sales).select(*hist.LINE_COLUMNS)
    wide = hist.monthly_pivot(lines, with_lines=True)
    split = skew_safe_join(lines, wide.drop("lines"), hist.PAIR_KEYS, "left", split_by="line_id",
                           key_counts=wide.select(*hist.PAIR_KEYS, "lines"), rows_per_split=3,
                           max_broadcast_rows=0)
    plain = lines.join(wide.drop("lines"), hist.PAIR_KEYS, "left")
    assert sorted(split.select(*plain.columns).collect()) == sorted(plain.collect())


def test_shuffle_partitions_follow_input_size():
    from demandcast.session import cluster_conf, shuffle_partitions_for
    assert shuffle_partitions_for(10 * 1024 ** 2) == 200
    assert shuffle_partitions_for(1024 ** 4) == 8192
    assert shuffle_partitions_for(100 * 1024 ** 5) == 200_000
    assert cluster_conf(1024 ** 4)["spark.sql.shuffle.partitions"] == "8192"
