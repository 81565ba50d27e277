"""Small DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import table_path
from shoplens.sources.workspace import settled


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def attach(docs: DataFrame, facts: DataFrame, key: str = "doc_id", build_hash: bool = True) -> DataFrame:
    """Left join facts to docs by key; the facts' other columns come last, each named `_fact_NAME`.

    The prefix keeps them apart from whatever columns docs has.  Documents are
    not sorted for the join: the facts, which hold no texts, are hashed.
    """
    facts = facts.select(*[F.col(c).alias(f"_fact_{c}") for c in facts.columns])
    if build_hash:
        facts = facts.hint("shuffle_hash")
    return docs.join(facts, F.expr(f"{key} = _fact_{key}"), "left").drop(f"_fact_{key}")
