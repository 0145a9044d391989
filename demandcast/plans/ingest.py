"""Entry job: load the raw CSV inputs with declared schemas, validate and store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandcast import schemas
from demandcast.operators import quality
from demandcast.sources import csv
from demandcast.storage import publish, require_complete, staging_dir

# Tables whose text fields may hold quoted line breaks.
TEXT_TABLES = {"goods", "item_categories", "shops"}
RAW_TABLES = ["sales_train", "goods", "item_categories", "shops", "forecast_requests"]

REPORT = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_stored", T.LongType()),
    T.StructField("rejected", T.LongType()),
])


def ingest(spark: SparkSession, inputs: dict[str, str], store: str) -> DataFrame:
    """Read each ``name -> csv path`` with its schema, check keys, store Parquet tables under ``store``.

    ``store/<name>`` holds the table and ``store/rejected/<name>`` the raw text
    of its malformed records; a rerun, after a stop too, replaces both whole.
    Each input is parsed and written once, split by record status.  Repeated
    keys in the dimension and request tables stop the job before anything is
    stored.  Returns one report row per table: rows read, rows stored and
    rows rejected.
    """
    staged = staging_dir(store)
    scans = {name: csv.scan(spark, path, schemas.INPUTS[name], f"{staged}/{name}", multiline=name in TEXT_TABLES)
             for name, path in inputs.items()}
    quality.require_unique_keys({name: (scan.rows, schemas.UNIQUE_KEYS[name])
                                 for name, scan in scans.items() if name in schemas.UNIQUE_KEYS})
    for name in scans:
        publish(spark, csv.status_folder(f"{staged}/{name}", csv.STORED), f"{store}/{name}")
        publish(spark, csv.status_folder(f"{staged}/{name}", csv.REJECTED), f"{store}/rejected/{name}")
    return spark.createDataFrame([(name, scan.stored_count + scan.rejected_count, scan.stored_count, scan.rejected_count)
                                  for name, scan in scans.items()], REPORT)


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table stored by :func:`ingest`, with its declared columns."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(require_complete(spark, f"{store}/{name}"))
