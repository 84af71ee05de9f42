"""Per-day harvest counters over landed responses, kept current by a stream.

Every new response becomes one narrow row of counters in a table keyed by the
response (source, chain, page_seq, fetched_at); a batch appends only keys not
yet in the table, in one write, so replays and copies are counted once.  The
daily report is an aggregate of that table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..sources import landed
from ..sources.tables import spread
from .ingest import _trigger, landed_stream

KEY = ["source", "chain", "page_seq", "fetched_at"]
COUNTERS = ["responses", "ok_pages", "throttled", "failed", "records", "deleted_records", "error_pages"]
_ROW_SCHEMA = (
    "source string, chain string, page_seq bigint, fetched_at timestamp, day date, "
    + ", ".join(f"{c} bigint" for c in COUNTERS)
)


def utc_day(ts):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def response_counters(pages: DataFrame, source: str) -> DataFrame:
    """One row of counters per distinct landed response."""
    page = landed.parse(F.col("xml"), schemas.STATUS_PAGE)
    p = pages.select(*landed.PAGE_KEY, "http_status", "xml", F.explode(F.array(page)).alias("page"))
    ok = (F.col("http_status") == 200) & F.col("xml").isNotNull() & F.col("page._corrupt_record").isNull()
    recs = F.coalesce(F.col("page.ListRecords.record"), F.array().cast("array<struct<header:struct<_status:string>>>"))
    n_deleted = F.size(F.filter(recs, lambda r: r.getField("header").getField("_status") == "deleted"))
    has_error = F.coalesce(F.size(F.col("page.error")) > 0, F.lit(False))
    out = p.select(
        F.lit(source).alias("source"),
        *landed.PAGE_KEY,
        utc_day(F.col("fetched_at")).alias("day"),
        F.lit(1).cast("bigint").alias("responses"),
        ok.cast("bigint").alias("ok_pages"),
        (F.col("http_status") == 503).cast("bigint").alias("throttled"),
        ((F.col("http_status") != 200) & (F.col("http_status") != 503)).cast("bigint").alias("failed"),
        F.when(ok, F.size(recs)).otherwise(0).cast("bigint").alias("records"),
        F.when(ok, n_deleted).otherwise(0).cast("bigint").alias("deleted_records"),
        (ok & has_error).cast("bigint").alias("error_pages"),
    )
    return out.dropDuplicates(KEY)


SOURCES = ("inspire", "arxiv")


def _read_one(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_ROW_SCHEMA).parquet(path)
    except Exception as exc:  # nothing counted yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], _ROW_SCHEMA)


def read_counters(spark: SparkSession, path: str, sources=SOURCES) -> DataFrame:
    """The counter rows of every source (one folder per source stream)."""
    frames = [_read_one(spark, f"{path.rstrip('/')}/{s}") for s in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def daily_report(counters: DataFrame) -> DataFrame:
    """One row per (source, day) with the summed counters."""
    return counters.groupBy("source", "day").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])


def stream_monitor(
    spark: SparkSession,
    landings: dict[str, str],
    counters_path: str,
    checkpoint: str,
    once: bool = True,
    interval: str = "60 seconds",
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """One stream per source (``{source: landing}``) appending new response
    counters to ``counters_path/<source>``; checkpoints live under
    ``checkpoint``.  Each stream writes its own folder, so concurrent batches
    of the two streams never share a commit."""
    queries = []
    for source, landing in landings.items():

        def batch(df: DataFrame, batch_id: int, source=source) -> None:
            rows = response_counters(spread(df, *landed.PAGE_KEY), source)
            target = f"{counters_path.rstrip('/')}/{source}"
            seen = _read_one(spark, target).select(*KEY)
            rows.join(seen, KEY, "left_anti").write.mode("append").parquet(target)

        w = landed_stream(spark, landing, max_files).writeStream.foreachBatch(batch).option(
            "checkpointLocation", f"{checkpoint.rstrip('/')}/{source}"
        )
        queries.append(_trigger(w, once, interval).queryName(f"{source}-harvest-monitor").start())
    return queries
