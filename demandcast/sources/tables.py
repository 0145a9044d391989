"""Reading the retail tables stored as Parquet under one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from demandcast import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` and check it against the declared schema of ``name``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return schemas.require_columns(df, schemas.INPUTS[name], name)


class RetailTables:
    """The inputs of the forecast jobs under one folder, each read and checked on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def sales(self) -> DataFrame:
        return self._read("sales_train")

    @cached_property
    def november_sales(self) -> DataFrame:
        return self._read("november_sales")

    @cached_property
    def goods(self) -> DataFrame:
        return self._read("goods")

    @cached_property
    def item_categories(self) -> DataFrame:
        return self._read("item_categories")

    @cached_property
    def shops(self) -> DataFrame:
        return self._read("shops")

    @cached_property
    def requests(self) -> DataFrame:
        return self._read("forecast_requests")

    @cached_property
    def category_names(self) -> DataFrame:
        return self._read("category_names")

    @cached_property
    def city_names(self) -> DataFrame:
        return self._read("city_names")

    @cached_property
    def subcategory_names(self) -> DataFrame:
        return self._read("subcategory_names")


def read_retail_tables(spark: SparkSession, folder: str) -> RetailTables:
    """The retail inputs found under ``folder``."""
    return RetailTables(spark, folder)
