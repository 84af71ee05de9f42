"""Session helpers: the shared work folder every job writes under."""

import posixpath
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the setting is absent on a local master, a private folder is set, as
    a single-machine session has no shared storage to name.  On a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="scriptorium-checkpoint-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under the checkpoint folder."""
    return posixpath.join(checkpoint_dir(spark), "work", f"{job}-{uuid.uuid4().hex[:12]}")


def build(app: str = "scriptorium", master: str | None = None) -> SparkSession:
    """A session with the settings these jobs assume (UTC, AQE, no UI)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def materialize(df):
    """Write ``df`` as a Parquet table in a new folder of the shared checkpoint
    folder and return the table read back.

    This cuts the lineage (a lost executor does not recompute the plan above
    it, unlike a local checkpoint), and later reads prune columns.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staged(df):
    """``df`` as :func:`materialize` returns it, for one ``with`` block; the folder
    written for it is removed afterwards.  Finish every action on it inside."""
    spark = df.sparkSession
    path = work_dir(spark, "stage")
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
