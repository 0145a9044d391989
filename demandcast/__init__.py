"""Spark-native retail demand forecasting.

The package turns daily shop sales lines into monthly per-(shop, item)
histories, encodes shop and category attributes, frames them for supervised
learning, fits Spark MLlib models and answers forecast requests.  Every step
is a ``DataFrame -> DataFrame`` function that Catalyst can optimise; the jobs
in :mod:`demandcast.plans` chain them from raw tables to a submission.
"""

from demandcast.config import HistoryConfig, DEFAULT_HISTORY

__all__ = ["HistoryConfig", "DEFAULT_HISTORY"]
