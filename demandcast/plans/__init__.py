"""Jobs of (spark, folder): each reads the retail tables under ``folder`` and returns a DataFrame.

``folder`` holds one Parquet file per table (``sales_train.parquet`` and so on).
"""
