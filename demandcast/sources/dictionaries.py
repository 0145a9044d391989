"""Flat JSON dictionaries (one object of string to string) read as key and value rows.

The object is parsed as a ``map<string,string>``, so keys stay data: keys with
dots, keys differing only in case and the empty key are separate rows, and
none becomes a column name or a path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_dictionary(spark: SparkSession, path: str, name: str) -> DataFrame:
    """``dictionary, key, value`` rows of the JSON object file(s) at ``path``."""
    text = spark.read.text(path, wholetext=True)
    entries = text.select(F.explode(F.from_json("value", "map<string,string>")).alias("key", "value"))
    return entries.select(F.lit(name).alias("dictionary"), "key", "value")


def read_json_dictionaries(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Several dictionaries, given as ``name -> path``, in one table."""
    return reduce(DataFrame.unionByName, [read_json_dictionary(spark, p, n) for n, p in paths.items()])
