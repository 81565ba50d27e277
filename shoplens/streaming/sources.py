"""Stream sources of the ad-click topic, all yielding the ``ads_log`` schema.

In production the topic is read from Kafka; a folder of landed Parquet
files (or a single landed file) serves as a replayable source elsewhere.
Both record offsets in the query checkpoint, so a restarted query resumes
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.schemas import ADS_LOG


def _is_folder(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def ads_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed ``ads_log`` Parquet files (a folder or one file) read as a stream with a declared schema.

    The stream file source lists folders, so a single file is read through its
    folder with a file-name filter.  The file system says which of the two the
    path is: a table that Spark wrote is a folder, whatever its name ends in.
    """
    reader = spark.readStream.schema(ADS_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_folder(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def ads_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic read from Kafka, mapped to ``log_offset, partition_id, arrival_ts, value``.

    Needs the Kafka connector on the classpath.  Offsets are tracked in the
    query checkpoint, not committed to the broker.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("offset").alias("log_offset"),
        F.col("partition").cast("int").alias("partition_id"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )
