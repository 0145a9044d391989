"""A stored per-pair monthly history that new deliveries of sales lines are merged into.

The history lies in buckets, by a hash of shop and item.  A merge rewrites only
the buckets whose pairs the delivery sells.  Layout under the store folder:

* ``history/<merge>/bucket=<b>``: the wide history of bucket ``b`` after that merge;
* ``merged_lines/merge=<merge>/date_block_num=<m>``: the lines that the merge added (id, keys, quantity);
* ``commits/version=<n>``: a one-row marker naming merge ``n`` and the buckets it rewrote.

A bucket's current history is that of the last committed merge that rewrote
it.  A merge writes its folders first and its marker last, so what a stopped
merge leaves is never read, and rerunning it gives the same table.  The
committed ``merged_lines`` form the ledger: a line id in it is never added
again, so merging a delivery twice leaves the history unchanged, and copies
of a line split across deliveries count once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.config import DEFAULT_HISTORY, HistoryConfig, month_column
from demandcast.functions.joins import BROADCAST_ROW_LIMIT
from demandcast.operators import history as hist
from demandcast.storage import exists

LEDGER = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()), T.StructField("item_cnt_day", T.DoubleType()),
    T.StructField("merge", T.StringType()), T.StructField("date_block_num", T.IntegerType()),
])
COMMIT = T.StructType([
    T.StructField("merge", T.StringType()), T.StructField("lines_added", T.LongType()),
    T.StructField("bucket_count", T.IntegerType()), T.StructField("buckets", T.ArrayType(T.IntegerType())),
])
LINE_KEY = ["line_id", "date_block_num"]

# Rows of a store's first delivery for each bucket it gets, and the fewest buckets of a store.
ROWS_PER_BUCKET = 20_000_000
FEWEST_BUCKETS = 16


class HistoryStore:
    """Wide history at ``path``, built and extended by :meth:`merge`.

    ``bucket_count`` is fixed by the first merge; by default it follows from
    the size of the first delivery.  One merge at a time may run on a store.
    """

    def __init__(self, spark: SparkSession, path: str, cfg: HistoryConfig = DEFAULT_HISTORY,
                 bucket_count: int | None = None):
        self.spark, self.path, self.cfg, self.bucket_count = spark, path.rstrip("/"), cfg, bucket_count
        self.months = [month_column(m) for m in cfg.months]

    def _commits(self) -> list:
        if not exists(self.spark, f"{self.path}/commits/_SUCCESS"):
            return []
        schema = T.StructType([*COMMIT.fields, T.StructField("version", T.IntegerType())])
        return self.spark.read.schema(schema).parquet(f"{self.path}/commits").orderBy("version").collect()

    def version(self) -> int:
        commits = self._commits()
        return commits[-1]["version"] if commits else 0

    def bucket_folders(self) -> dict[int, str]:
        """The folder that holds each bucket's current history."""
        return self._folders(self._commits())

    def _folders(self, commits: list) -> dict[int, str]:
        return {b: f"{self.path}/history/{c['merge']}/bucket={b}" for c in commits for b in c["buckets"]}

    def history(self) -> DataFrame:
        """The committed history table (empty before the first merge)."""
        return self._read_history(list(self.bucket_folders().values()))

    def _read_history(self, folders: list[str]) -> DataFrame:
        schema = T.StructType([T.StructField(k, T.LongType()) for k in hist.PAIR_KEYS]
                              + [T.StructField(m, T.DoubleType()) for m in self.months])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _lines_of(self, merges: list[str]) -> DataFrame:
        return self.spark.read.schema(LEDGER).parquet(f"{self.path}/merged_lines").filter(F.col("merge").isin(merges))

    def _unmerged(self, lines: DataFrame, commits: list) -> DataFrame:
        """``lines`` without those in the ledger.

        Copies of a line share its month, so only the delivery's months are
        read.  The ids of a small delivery go to the ledger's files, which
        then need no shuffle.
        """
        sizes = {r["date_block_num"]: r["count"] for r in lines.groupBy("date_block_num").count().collect()}
        seen = (self._lines_of([c["merge"] for c in commits])
                .filter(F.col("date_block_num").isin(list(sizes))).select(*LINE_KEY))
        if sum(sizes.values()) <= BROADCAST_ROW_LIMIT:
            seen = seen.join(F.broadcast(lines.select(*LINE_KEY)), LINE_KEY, "left_semi")
        return lines.join(seen, LINE_KEY, "left_anti")

    def merge(self, delivery: DataFrame) -> DataFrame:
        """Add the valid lines of ``delivery`` not merged before; return the committed history."""
        commits = self._commits()
        lines = hist.valid_lines(delivery, self.cfg).select(*LINE_KEY, *hist.PAIR_KEYS, "item_cnt_day")
        if commits:
            lines, bucket_count = self._unmerged(lines, commits), commits[0]["bucket_count"]
        else:
            bucket_count = self.bucket_count or max(FEWEST_BUCKETS, -(-delivery.count() // ROWS_PER_BUCKET))
        version = len(commits) + 1
        merge = f"{version}-{uuid.uuid4().hex}"
        # Rebalancing gives each month files of a good size, however many tasks or lines it has.
        (lines.hint("rebalance", F.col("date_block_num"))
         .write.partitionBy("date_block_num").parquet(f"{self.path}/merged_lines/merge={merge}"))
        new = self._lines_of([merge])
        touched = {r["bucket"]: r["count"] for r in new.groupBy(_bucket(bucket_count)).count().collect()}
        if touched:
            folders = self._folders(commits)
            stored = self._read_history([folders[b] for b in sorted(touched) if b in folders])
            # The lines are summed before they meet the stored rows, so a pair with very many lines is one row by then.
            # Spark deals rows by the same hash as the buckets, so each task writes one bucket.
            merged = (stored.unionByName(hist.monthly_pivot(new, self.cfg)).repartition(bucket_count, *hist.PAIR_KEYS)
                      .groupBy(*hist.PAIR_KEYS).agg(*[F.sum(m).alias(m) for m in self.months]))
            merged.withColumn("bucket", _bucket(bucket_count)) \
                .write.partitionBy("bucket").parquet(f"{self.path}/history/{merge}")
            marker = self.spark.createDataFrame(
                [(merge, sum(touched.values()), bucket_count, sorted(touched))], COMMIT)
            marker.withColumn("version", F.lit(version)) \
                .write.mode("append").partitionBy("version").parquet(f"{self.path}/commits")
        return self.history()


def _bucket(count: int) -> Column:
    return F.pmod(F.hash(*hist.PAIR_KEYS), F.lit(count)).alias("bucket")
