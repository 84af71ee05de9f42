"""Access to the input tables of a catalog folder (one Parquet dataset each)."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

#: Tasks per core that even out splits of different sizes.
WAVES = 4


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Give CPU-heavy per-row work (XML parsing) every core of the cluster.

    A scan of few, large files yields fewer splits than there are cores; its
    rows are then hash-partitioned on ``keys`` (cheap, small columns).  So are those
    of a few splits per core: compressed XML can differ much in size when read, and
    the largest split would keep one core busy long after the others.  Inputs with
    more splits are returned as they are, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= WAVES * cores:
        return df
    want = cores if splits < cores else WAVES * cores
    return df.repartition(want, *keys) if keys else df.repartition(want)
