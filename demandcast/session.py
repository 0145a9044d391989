"""Spark session settings that the operators are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and splits
# skewed partitions at run time, and the RocksDB state store keeps large
# streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Target size of one shuffle partition, and the bounds on their number.
PARTITION_BYTES = 128 * 1024 * 1024
MIN_PARTITIONS = 200
MAX_PARTITIONS = 200_000


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Shuffle partitions for an input of ``input_bytes``: about one per ``partition_bytes``.

    The count is an upper bound that keeps every reducer within executor
    memory at the largest shuffle (the line de-duplication moves about the
    projected input once); adaptive execution coalesces partitions for the
    smaller, pre-aggregated shuffles that follow.
    """
    wanted = -(-int(input_bytes) // int(partition_bytes))
    return max(MIN_PARTITIONS, min(MAX_PARTITIONS, wanted))


def cluster_conf(input_bytes: int) -> dict[str, str]:
    """Settings for a cluster session reading ``input_bytes`` of sales lines."""
    return {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes))}


def local_session(cores: int = 8, shuffle_partitions: int = 8, driver_memory: str = "8g",
                  app_name: str = "demandcast", extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the recommended settings, for tests and single-node runs."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
