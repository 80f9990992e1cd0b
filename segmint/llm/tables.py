"""Small helpers for steps that hand tables on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.session import fresh_dir

# A table of ids up to this size (about 32 MB) is broadcast; a larger one is joined by a shuffle.
BROADCAST_IDS = 2_000_000


def staged(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write an intermediate table to the shared folder and go on from there.

    The shuffle files behind it are of no more use.  Spark drops them once the
    JVM has collected their handles.  Right after a write these are still held,
    so that is asked for here before the next write, for all earlier ones.
    """
    path = folder or fresh_dir(df.sparkSession, name)
    df.sparkSession.sparkContext._jvm.System.gc()
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Steps:
    """Intermediate tables of one job, each kept only until the last step that reads it has ended."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str, last_use_of: tuple[str, ...] = ()) -> DataFrame:
        """Write a table as :func:`staged` does, then remove the tables that were needed for it last."""
        folder = self.folders[name] = fresh_dir(self.spark, name)
        table = staged(df, name, folder)
        for old in last_use_of:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folders.pop(old))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return table


def if_small(ids: DataFrame) -> DataFrame:
    """Ask for a broadcast of a table of ids, but only below BROADCAST_IDS rows."""
    return F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids
