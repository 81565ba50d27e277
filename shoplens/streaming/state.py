"""Parquet state tables written once per micro-batch.

Every micro-batch writes its rows into its own ``epoch`` partition with a
dynamic partition overwrite.  Re-running an epoch (after a failed commit or a
restart) replaces exactly what that epoch wrote before, so the tables never
count a batch twice; readers of earlier state filter ``epoch < current``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

EPOCH = "epoch"


def with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])


def write_epoch(df: DataFrame, path: str, epoch: int, *folders: str) -> None:
    """Replace the rows this epoch wrote before (if any) with ``df``; ``folders`` are columns to split the table by first."""
    (
        df.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders, EPOCH)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows of all epochs; a table no epoch has written yet reads as empty."""
    return _read(spark, path, schema, [f"{path}/{EPOCH}=*"])


def read_folders(spark: SparkSession, path: str, schema: T.StructType, names: list[str]) -> DataFrame:
    """The rows of all epochs in some folders of a table that is split by more than the epoch."""
    found = [f"{path}/{name}/{EPOCH}=*" for name in names if _folders(spark, f"{path}/{name}/{EPOCH}=*")]
    return _read(spark, path, schema, found) if found else spark.createDataFrame([], with_epoch(schema))


def _read(spark: SparkSession, path: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    """Only ``epoch=*`` folders are listed: an epoch that wrote no rows may leave
    a schema-only file at the table root, which belongs to no epoch.
    """
    try:
        return spark.read.schema(with_epoch(schema)).option("basePath", path).parquet(*folders)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], with_epoch(schema))


def latest_per_key(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The row of the largest epoch for each key (a keyed table kept as per-epoch upserts)."""
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(EPOCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def of_groups(rows: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose group has some row in ``changed``."""
    return rows.join(changed.select(*keys).distinct(), keys, "left_semi")


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders on the table's file system whose paths match a glob pattern."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target)
    return [f.getPath().toString() for f in found or []]


class CounterTable:
    """Running counts kept as per-epoch deltas plus periodic snapshots by day.

    ``deltas`` holds what each epoch added, in one folder per period of
    ``compact_every`` epochs.  The last epoch of a period writes the totals of
    the days that the period touched to ``snapshots`` (partitions ``day`` and
    ``upto``).  A reader needs each day's last snapshot and the deltas of the
    current period, so neither listing nor reading grows with the history.
    A replayed epoch writes the same snapshots again.

    Folding never changes what a reader gets: a snapshot is used only from the
    first epoch after the one that wrote it, and the deltas folded into it are
    no longer read from then on.  ``last_batch``, if the schema has it, keeps
    each key's largest value.
    """

    def __init__(self, root: str, schema: T.StructType, keys: list[str], compact_every: int = 50):
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.compact_every = compact_every
        self.values = {name: total for name, total in (("click_count", F.sum), ("last_batch", F.max)) if name in schema.fieldNames()}

    @property
    def deltas_path(self) -> str:
        return f"{self.root}/deltas"

    @property
    def snapshots_path(self) -> str:
        return f"{self.root}/snapshots"

    def snapshot_before(self, epoch: int) -> int | None:
        """The last snapshot written by an epoch before ``epoch``, if any."""
        upto = (epoch // self.compact_every) * self.compact_every - 1
        return upto if upto >= 0 else None

    def period_path(self, epoch: int) -> str:
        return f"{self.deltas_path}/period={epoch // self.compact_every}"

    def write_delta(self, df: DataFrame, epoch: int) -> None:
        write_epoch(df, self.period_path(epoch), epoch)

    def delta(self, spark: SparkSession, epoch: int) -> DataFrame:
        """What one epoch added."""
        return read_table(spark, self.period_path(epoch), self.schema).where(F.col(EPOCH) == epoch)

    def _snapshot(self, spark: SparkSession, upto: int, days: list[str] | None) -> DataFrame:
        """Each day's last totals written by epoch ``upto`` or before."""
        names = ["*"] if days is None else [d or "__HIVE_DEFAULT_PARTITION__" for d in days]
        last: dict[str, tuple[int, str]] = {}
        for name in names:
            for folder in _folders(spark, f"{self.snapshots_path}/day={name}/upto=*"):
                day, _, written = folder.rpartition("/upto=")
                if int(written) <= upto:
                    last[day] = max(last.get(day, (-1, "")), (int(written), folder))
        if not last:
            return spark.createDataFrame([], self.schema)
        folders = [folder for _, folder in last.values()]
        return spark.read.schema(self.schema).option("basePath", self.snapshots_path).parquet(*folders)

    def _totals(self, spark: SparkSession, epoch: int, through: int, days: list[str] | None) -> DataFrame:
        """The snapshots that ``epoch`` finds plus the deltas of its period, through epoch ``through``."""
        rows = read_table(spark, self.period_path(epoch), self.schema).where(F.col(EPOCH) <= through)
        if days is not None:
            rows = rows.where(F.coalesce("day", F.lit("")).isin([d or "" for d in days]))
        rows = rows.select(*self.keys, *self.values)
        upto = self.snapshot_before(epoch)
        if upto is not None:
            rows = rows.unionByName(self._snapshot(spark, upto, days).select(*self.keys, *self.values))
        return rows.groupBy(*self.keys).agg(*[total(name).cast("bigint").alias(name) for name, total in self.values.items()])

    def totals_before(self, spark: SparkSession, epoch: int, days: list[str] | None = None) -> DataFrame:
        """Totals per key over all epochs before ``epoch``, optionally only for ``days``."""
        return self._totals(spark, epoch, epoch - 1, days)

    def totals_through(self, spark: SparkSession, epoch: int, days: list[str] | None = None) -> DataFrame:
        """Totals per key over all epochs up to and including ``epoch``."""
        return self._totals(spark, epoch, epoch, days)

    def maybe_compact(self, spark: SparkSession, epoch: int) -> None:
        """At the last epoch of each period, write the totals of the days it touched as snapshots."""
        if (epoch + 1) % self.compact_every:
            return
        touched = read_table(spark, self.period_path(epoch), self.schema).select("day").distinct()
        days = [r.day for r in touched.collect()]
        (
            self._totals(spark, epoch, epoch, days)
            .withColumn("upto", F.lit(epoch).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "upto")
            .parquet(self.snapshots_path)
        )

    def totals(self, spark: SparkSession, last_epoch: int | None) -> DataFrame:
        """Totals over every epoch up to ``last_epoch`` (all of them when None)."""
        if last_epoch is None:
            written = [int(f.rpartition("=")[2]) for f in _folders(spark, f"{self.deltas_path}/period=*/{EPOCH}=*")]
            if not written:
                return spark.createDataFrame([], self.schema)
            last_epoch = max(written)
        return self.totals_through(spark, last_epoch)
