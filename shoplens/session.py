"""Session settings the jobs are written for: UTC session time, AQE, no UI."""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int = 8, shuffle_partitions: int | None = None, app: str = "shoplens", extra_conf: dict | None = None
) -> SparkSession:
    """A local session for single-machine runs and tests; clusters pass their own settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**JOB_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
