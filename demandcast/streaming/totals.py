"""Structured Streaming jobs that maintain monthly totals from arriving sales lines.

The stream hands each micro-batch to ``foreachBatch``.  A line counts once
across the whole stream, however far apart its copies arrive: the ids of all
earlier batches are stored by month, and a batch is joined to those of its own
months.  Ids thus lie in files, not in the memory of a state store.  The lines
that are new are summed, and the sums are appended to a change log.  The
current table adds up the logged sums of each key.

Every attempt at a batch writes to folders of its own, and readers take one
complete attempt of each batch.  A batch replayed after a restart finds the
same new lines, as it looks at earlier batches only, so a stop and restart from
the checkpoint gives the same final table and counts no line twice.

When the log has as many rows as the last snapshot of the table, a run ends by
taking a new snapshot, and later batches start a new log.  Readers take the
last complete snapshot and the log after it, so reading costs about the
table's size, however many batches there were.  Layout under the store folder:

* ``lines/batch=<batch>-<id>/date_block_num=<m>``: the lines that a batch added;
* ``late_lines/<batch>-<id>``: those of them recorded after their month had closed, if months close;
* ``snapshots/<batch>-<id>``: the table after a batch;
* ``changes/<snapshot>/<batch>-<id>``: the sums of the lines a batch added, by the snapshot they follow.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast import schemas
from demandcast.config import DEFAULT_HISTORY, HistoryConfig, month_column
from demandcast.functions.joins import BROADCAST_ROW_LIMIT
from demandcast.operators import history as hist
from demandcast.operators.quality import month_start
from demandcast.storage import SUCCESS, exists, visible_names

TOTAL_KEYS = ["shop_id", "item_id", "date_block_num"]
TOTALS = ["item_cnt_month", "lines"]
COUNTED = ["line_id", "date_block_num", "shop_id", "item_id", "item_cnt_day"]


def read_sales_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines arriving as Parquet files in the folder ``path``, with the declared schema."""
    reader = spark.readStream.schema(schemas.SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def month_close(cfg: HistoryConfig = DEFAULT_HISTORY, grace_days: int = 7) -> F.Column:
    """Instant a month closes: midnight ``grace_days`` days after the first day of the next month."""
    return month_start(F.col("date_block_num") + 1, cfg) + F.make_interval(days=F.lit(grace_days))


# Names the log that precedes the first snapshot.
START = "start"


def last_snapshot(spark: SparkSession, store: str) -> str:
    """Name of the last complete snapshot, ``START`` without one."""
    return max(_complete(spark, f"{store}/snapshots"), key=_batch_of, default=START)


def _batch_of(name: str) -> int:
    return -1 if name == START else int(name.split("-")[0])


def _complete(spark: SparkSession, folder: str) -> list[str]:
    """One complete output of each batch in ``folder``."""
    found = {_batch_of(name): name for name in visible_names(spark, folder) if exists(spark, f"{folder}/{name}/{SUCCESS}")}
    return [found[batch] for batch in sorted(found)]


def new_lines(lines: DataFrame, store: str, batch_id: int) -> DataFrame:
    """One row per line of batch ``batch_id`` that came in no earlier one.

    Copies of a line share its month, so only the ids of the batch's months are read.
    """
    spark = lines.sparkSession
    unique = hist.distinct_lines(lines)
    if not visible_names(spark, f"{store}/lines"):
        return unique
    sizes = {r["date_block_num"]: r["count"] for r in lines.groupBy("date_block_num").count().collect()}
    # An attempt that stopped midway holds lines of its own batch only, so those of all earlier batches may be read.
    seen = (spark.read.schema("line_id long, batch string, date_block_num int").parquet(f"{store}/lines")
            .where(~F.col("batch").startswith(f"{batch_id}-") & F.col("date_block_num").isin(list(sizes))).select("line_id"))
    if sum(sizes.values()) <= BROADCAST_ROW_LIMIT:
        seen = seen.join(F.broadcast(lines.select("line_id")), "line_id", "left_semi")
    return unique.join(seen, "line_id", "left_anti")


def run_stream(lines: DataFrame, store: str, name: str, sums: Callable[[DataFrame], DataFrame],
               late: F.Column | None = None) -> None:
    """Run the stream ``lines`` over everything available now, logging the ``sums`` of new lines under ``store``.

    Lines for which ``late`` holds are left out of the sums and written to ``late_lines``.
    """
    changes = f"{store}/changes/{last_snapshot(lines.sparkSession, store)}"
    columns = COUNTED if late is None else schemas.SALES.fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{batch_id}-{uuid.uuid4().hex}"
        # Rebalancing gives each month files of a good size, however many tasks or lines the batch has.
        (new_lines(batch.select(*columns), store, batch_id).hint("rebalance", F.col("date_block_num"))
         .write.partitionBy("date_block_num").parquet(f"{store}/lines/batch={attempt}"))
        added = batch.sparkSession.read.schema(schemas.SALES).parquet(f"{store}/lines/batch={attempt}").select(*columns)
        if late is not None:
            added.where(late).write.parquet(f"{store}/late_lines/{attempt}")
            added = added.where(~late)
        sums(added).write.parquet(f"{changes}/{attempt}")

    query = (lines.writeStream.queryName(name).option("checkpointLocation", f"{store}/_checkpoint")
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()


def current_table(spark: SparkSession, store: str, keys: list[str], values: list[str]) -> DataFrame:
    """The logged sums of every key added up: the table as of the latest finished batch."""
    snapshot = last_snapshot(spark, store)
    changes = [f"{store}/changes/{snapshot}/{name}" for name in _complete(spark, f"{store}/changes/{snapshot}")]
    if snapshot != START:
        table = f"{store}/snapshots/{snapshot}"
        if not changes:
            return spark.read.parquet(table)
        changes.append(table)
    return spark.read.parquet(*changes).groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def compact(spark: SparkSession, store: str, keys: list[str], values: list[str]) -> None:
    """Take a snapshot if the log since the last one has at least as many rows as that one.

    All snapshots together thus cost no more than a few times what the log
    did.  Call it between runs of the stream, never during one.
    """
    snapshot = last_snapshot(spark, store)
    log = _complete(spark, f"{store}/changes/{snapshot}")
    if not log:
        return
    rows = spark.read.parquet(*[f"{store}/changes/{snapshot}/{name}" for name in log]).count()
    if snapshot == START or rows >= spark.read.parquet(f"{store}/snapshots/{snapshot}").count():
        current_table(spark, store, keys, values) \
            .write.parquet(f"{store}/snapshots/{_batch_of(log[-1])}-{uuid.uuid4().hex}")


def _maintain(spark: SparkSession, source: str, store: str, name: str, keys: list[str], values: list[str],
              sums: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None, cfg: HistoryConfig,
              late: F.Column | None = None) -> DataFrame:
    lines = read_sales_stream(spark, source, max_files_per_trigger).where(hist.is_valid_line(cfg))
    run_stream(lines, store, name, sums, late)
    compact(spark, store, keys, values)
    return current_table(spark, store, keys, values)


def maintain_monthly_totals(spark: SparkSession, source: str, store: str,
                            max_files_per_trigger: int | None = None,
                            cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """Process the lines available under ``source`` and return the current monthly totals."""
    return _maintain(spark, source, store, "monthly_totals", TOTAL_KEYS, TOTALS, hist.monthly_totals,
                     max_files_per_trigger, cfg)


def maintain_monthly_pivot(spark: SparkSession, source: str, store: str,
                           max_files_per_trigger: int | None = None,
                           cfg: HistoryConfig = DEFAULT_HISTORY) -> DataFrame:
    """Process the lines available under ``source`` and return the current wide history."""
    return _maintain(spark, source, store, "monthly_pivot", hist.PAIR_KEYS, [month_column(m) for m in cfg.months],
                     lambda lines: hist.monthly_pivot(lines, cfg), max_files_per_trigger, cfg)


def maintain_closed_month_totals(spark: SparkSession, source: str, store: str,
                                 max_files_per_trigger: int | None = None, grace_days: int = 7,
                                 cfg: HistoryConfig = DEFAULT_HISTORY) -> tuple[DataFrame, DataFrame]:
    """Monthly totals counting only lines recorded before their month closed.

    A month closes ``grace_days`` after it ends.  The cut-off is a property
    of each line (its month and its ``loaded_at``), so the result does not
    depend on arrival order.  Lines recorded later go to a side output at
    ``store/late_lines``.  Returns the totals and the side output.
    """
    late = F.col("loaded_at") >= month_close(cfg, grace_days)
    totals = _maintain(spark, source, store, "closed_month_totals", TOTAL_KEYS, TOTALS, hist.monthly_totals,
                       max_files_per_trigger, cfg, late)
    folders = [f"{store}/late_lines/{name}" for name in _complete(spark, f"{store}/late_lines")]
    return totals, spark.read.schema(schemas.SALES).parquet(*folders) if folders else spark.createDataFrame([], schemas.SALES)
