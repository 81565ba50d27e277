"""Readers for the Parquet tables of a data folder (one ``NAME.parquet`` each)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.sources.schemas import TABLES


CATALOG_PREFIX = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so scans prune columns and push filters.

    ``data_dir`` is a folder of ``NAME.parquet`` files, or ``catalog:<database>``
    for tables registered in the session catalog (a Hive metastore, say); a
    catalog table must carry the declared columns.
    """
    schema = TABLES[name]
    if data_dir.startswith(CATALOG_PREFIX):
        database = data_dir[len(CATALOG_PREFIX):]
        table = spark.table(f"{database}.{name}")
        return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table that a job keeps; before its first run it reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_visit_action")


def outlet_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outlet_visit_action")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_info")


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_info")


def ads_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ads_log")


def task_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_conditions")
