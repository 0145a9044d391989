"""Declared schemas of the raw inputs and the submission.

Inputs are never typed by inference: readers apply these schemas, and
:func:`require_columns` rejects a table whose columns are missing or carry
types that cannot be read as declared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

SALES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("date_block_num", T.IntegerType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item_price", T.DoubleType()),
    T.StructField("item_cnt_day", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

GOODS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_category_id", T.IntegerType()),
])

ITEM_CATEGORIES = T.StructType([
    T.StructField("item_category_id", T.IntegerType()),
    T.StructField("item_category_name", T.StringType()),
])

SHOPS = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("shop_name", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
])

DICTIONARY = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

SUBMISSION = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("item_cnt_month", T.DoubleType()),
])

# Table name -> declared schema, for the tables a forecast job reads.
INPUTS = {
    "sales_train": SALES,
    "november_sales": SALES,
    "goods": GOODS,
    "item_categories": ITEM_CATEGORIES,
    "shops": SHOPS,
    "forecast_requests": REQUESTS,
    "category_names": DICTIONARY,
    "city_names": DICTIONARY,
    "subcategory_names": DICTIONARY,
}

# Key column that must be unique in each dimension-like table.
UNIQUE_KEYS = {
    "goods": "item_id",
    "item_categories": "item_category_id",
    "shops": "shop_id",
    "forecast_requests": "ID",
    "category_names": "key",
    "city_names": "key",
    "subcategory_names": "key",
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def _readable_as(actual: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.StringType):
        return isinstance(actual, T.StringType)
    if isinstance(wanted, (T.IntegerType, T.LongType)):
        return isinstance(actual, _INTEGRAL)
    if isinstance(wanted, T.DoubleType):
        return isinstance(actual, _NUMERIC)
    if isinstance(wanted, (T.TimestampNTZType, T.TimestampType)):
        return isinstance(actual, (T.TimestampNTZType, T.TimestampType, T.DateType))
    return actual == wanted


def require_columns(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` holds every field of ``schema`` with a usable type; return it cast and ordered."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {table!r} lacks required columns {missing}; it has {sorted(present)}")
    wrong = [f"{f.name}: {present[f.name].simpleString()} (wanted {f.dataType.simpleString()})"
             for f in schema.fields if not _readable_as(present[f.name], f.dataType)]
    if wrong:
        raise TypeError(f"table {table!r} has columns of unusable types: {', '.join(wrong)}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
