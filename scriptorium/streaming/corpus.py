"""Streams of the PDF corpus: process listed chunks, bundle closed months.

Both are ``foreachBatch`` jobs whose state lives in tables beside the output
(the run ledger, the seen ledger lines and the bundle receipts), so a
replayed batch records and bundles nothing twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import corpus as CO
from ..session import materialize
from ..sources import archives as AR
from ..sources import listing as LS
from .ingest import _trigger

LISTING_SCHEMA = "listed_at timestamp, line_no bigint, line string"
LEDGER_SCHEMA = "seq bigint, chunk_url string"
RECEIPTS = "receipts"
RECEIPT_DDL = f"{AR.BUNDLE_DDL}, n_staged bigint"
SEEN_LEDGER = "ledger_seen"
SEEN_LISTING = "listing_seen"


def _read(spark, path, schema):
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # an empty table
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def stream_pdf_corpus(
    spark: SparkSession,
    listing_landing: str,
    prior_ledger: DataFrame,
    archives: DataFrame,
    catalog_ids: DataFrame,
    dest_root: str,
    checkpoint: str,
    category: str = CO.DEFAULT_CATEGORY,
    once: bool = True,
    interval: str = "60 seconds",
    max_files: int | None = None,
) -> StreamingQuery:
    """Run the corpus sync after each batch of new listing lines, against the
    ledger as it stands (``prior_ledger`` plus the rows this run appended beside
    its published files).

    All listing lines seen so far are kept in ``dest_root/listing_seen``, so a
    chunk that was missing, unreadable or not fully written is tried again in
    every later batch.
    """
    seen_path = f"{dest_root.rstrip('/')}/{SEEN_LISTING}"
    r = spark.readStream.schema(LISTING_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    lines = r.parquet(listing_landing)

    def batch(df: DataFrame, batch_id: int) -> None:
        known = _read(spark, seen_path, LISTING_SCHEMA).select("listed_at", "line_no")
        new = df.dropDuplicates(["listed_at", "line_no"]).join(known, ["listed_at", "line_no"], "left_anti")
        new.select("listed_at", "line_no", "line").write.mode("append").parquet(seen_path)
        manifest = LS.chunk_manifest(_read(spark, seen_path, LISTING_SCHEMA))
        ledger = prior_ledger.select("seq", "chunk_url").unionByName(
            CO.read_run_ledger(spark, dest_root).select("seq", "chunk_url")
        )
        CO.sync(manifest, ledger, archives, catalog_ids, dest_root, category)

    w = lines.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return _trigger(w, once, interval).queryName("pdf-corpus").start()


def stream_month_bundles(
    spark: SparkSession,
    ledger_landing: str,
    routed: DataFrame,
    archives: DataFrame,
    mirror_listing: DataFrame,
    dest: str,
    state_root: str,
    checkpoint: str,
    once: bool = True,
    interval: str = "60 seconds",
    max_files: int | None = None,
) -> StreamingQuery:
    """After each batch of ledger lines, bundle every month that the whole
    ledger seen so far closes and that the mirror holds no bundle of.

    ``routed``: route decisions of the staged files; ``archives``: where they are.
    Receipts are appended to ``state_root/receipts`` with the number of staged
    files they cover.  A month with more of them than its last receipt, because
    it came up again in the ledger, gets a complete new bundle at the same path.
    """
    seen_path = f"{state_root.rstrip('/')}/{SEEN_LEDGER}"
    receipts_path = f"{state_root.rstrip('/')}/{RECEIPTS}"
    r = spark.readStream.schema(LEDGER_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    lines = r.parquet(ledger_landing)

    def batch(df: DataFrame, batch_id: int) -> None:
        known = _read(spark, seen_path, LEDGER_SCHEMA)
        df.select("seq", "chunk_url").join(known.select("seq"), "seq", "left_anti").write.mode("append").parquet(seen_path)
        ledger = _read(spark, seen_path, LEDGER_SCHEMA)
        if ledger.limit(1).count() == 0:
            return
        done = _read(spark, receipts_path, RECEIPT_DDL).groupBy("group_id").agg(F.max("n_staged").alias("n_done"))
        staged = CO.staged_files(routed, ledger).where(F.col("member").endswith(".pdf"))
        counts = staged.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_staged"))
        due = CO.months_to_bundle(CO.closed_groups(ledger), staged, CO.bundled_months(mirror_listing)).join(counts, "group_id")
        due = materialize(
            due.join(done, "group_id", "left").where("n_done is null or n_staged > n_done").select("group_id", "n_staged")
        )
        if due.isEmpty():
            return
        bundles = CO.bundle(archives, staged, due, dest, replace=True).join(due, "group_id")
        bundles.write.mode("append").parquet(receipts_path)

    w = lines.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return _trigger(w, once, interval).queryName("month-bundles").start()


def read_receipts(spark: SparkSession, state_root: str) -> DataFrame:
    """One receipt per month, that of its latest bundle."""
    rows = _read(spark, f"{state_root.rstrip('/')}/{RECEIPTS}", RECEIPT_DDL)
    latest = rows.groupBy("group_id").agg(F.max_by(F.struct("path", "n_files"), "n_staged").alias("r"))
    return latest.select("group_id", "r.path", "r.n_files")
