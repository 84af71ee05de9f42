"""Harvest bookkeeping jobs over the landed responses of both sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import datestamp_day
from ..operators import arxiv as AX
from ..operators import history as H
from ..operators import responses as R
from ..session import work_dir
from ..sources.tables import read_table
from .common import arxiv_pages, arxiv_stored, inspire_classified, inspire_pages, inspire_stored

_EXPLODED = [
    "source", "chain", "page_seq", "fetched_at", "pos", "identifier", "datestamp", "deleted", "paper_id",
]


def _records(spark: SparkSession, root: str) -> DataFrame:
    return R.explode_inspire(inspire_pages(spark, root)).unionByName(
        R.explode_arxiv(arxiv_pages(spark, root))
    )


def explode_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed record of both sources, with header and paper id."""
    return R.distinct_records(_records(spark, root)).select(*_EXPLODED)


def record_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered more than once, with delete notices and datestamp span."""
    return R.record_redeliveries(_records(spark, root))


def page_status(spark: SparkSession, root: str) -> DataFrame:
    """Record count, token, end of chain and OAI error of each list response."""
    return R.page_status(inspire_pages(spark, root), "inspire").unionByName(
        R.page_status(arxiv_pages(spark, root), "arxiv")
    )


def invalid_responses(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine report: responses without a usable payload, with the reason.

    The report is written as a quarantine table (under ``quarantine_path``,
    else a new folder of the checkpoint folder) and returned as read back.
    """
    report = R.invalid_responses(inspire_pages(spark, root), "inspire").unionByName(
        R.invalid_responses(arxiv_pages(spark, root), "arxiv")
    )
    path = quarantine_path or work_dir(spark, "quarantine")
    report.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _status(spark: SparkSession, root: str) -> DataFrame:
    return R.page_status(inspire_pages(spark, root), "inspire", with_url=True).unionByName(
        R.page_status(arxiv_pages(spark, root), "arxiv", with_url=True)
    )


def resume_points(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: finished, or where and how to resume it."""
    return R.resume_points(_status(spark, root))


def next_harvest_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests of the next harvest: unfinished chains go on from their saved
    token or window, and a source without any starts at its next start date."""
    unanswered = R.unanswered_chains(read_table(spark, root, "inspire_pages"), "inspire").unionByName(
        R.unanswered_chains(read_table(spark, root, "arxiv_pages"), "arxiv")
    )
    requests = R.next_requests(
        R.chain_ends(_status(spark, root)),
        unanswered,
        read_table(spark, root, "harvest_sources"),
        harvest_start_dates(spark, root),
    )
    return requests.drop("first_seq")


def chain_coverage_gaps(spark: SparkSession, root: str, today: str = "2025-12-31") -> DataFrame:
    """Ranges of datestamp days up to ``today`` that no finished window covers."""
    return R.uncovered_days(R.chain_ends(_status(spark, root)), read_table(spark, root, "harvest_sources"), today)


def balanced_harvest_windows(spark: SparkSession, root: str, n_windows: int = 20) -> DataFrame:
    """Date windows of about equally many records per source, for a full harvest in
    parallel."""
    return R.balanced_windows(_records(spark, root), read_table(spark, root, "harvest_sources"), n_windows)


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Which content of each delivered paper was current from when to when."""
    arxiv = AX.classify(AX.list_records(arxiv_pages(spark, root)))
    return H.versions(H.inspire_deliveries(inspire_classified(spark, root)).unionByName(H.arxiv_deliveries(arxiv)))


def announcement_listing(spark: SparkSession, root: str) -> DataFrame:
    """New, cross-listed and replaced papers per day and arXiv category."""
    return H.announcements(AX.classify(AX.list_records(arxiv_pages(spark, root))))


def records_by_set(
    spark: SparkSession, root: str, sets: tuple[str, ...] = ("physics:hep-th", "physics:hep-ph", "INSPIRE:HEP")
) -> DataFrame:
    """Records of each OAI set in their latest delivered state."""
    return R.latest_by_set(_records(spark, root), list(sets))


def load_set_aside_counts(spark: SparkSession, root: str, cutoff: str = "2025-06-01T00:00:00Z") -> DataFrame:
    """Responses that a first load (pages fetched before ``cutoff``) and a second
    one (the rest) set aside, by source and reason."""
    skipped = R.invalid_responses(inspire_pages(spark, root), "inspire", verb="ListRecords").unionByName(
        R.invalid_responses(arxiv_pages(spark, root), "arxiv", verb="ListRecords")
    )
    run = F.when(F.col("fetched_at") < F.to_timestamp(F.lit(cutoff)), 1).otherwise(2)
    return skipped.groupBy(run.alias("run"), "source", "reason").agg(F.count(F.lit(1)).alias("n_responses"))


def harvest_start_dates(spark: SparkSession, root: str) -> DataFrame:
    """Next inclusive from-date per source: the day of the greatest stored
    datestamp, or the source's earliest datestamp when nothing is stored."""
    marks = (
        inspire_stored(spark, root)
        .select(F.lit("inspire").alias("source"), "datestamp")
        .unionByName(arxiv_stored(spark, root).select(F.lit("arxiv").alias("source"), "datestamp"))
        .groupBy("source")
        .agg(F.max("datestamp").alias("latest"))
    )
    sources = read_table(spark, root, "harvest_sources").select("source", "earliest_datestamp")
    j = sources.join(marks, "source", "left")
    return j.select(
        "source", F.coalesce(datestamp_day(F.col("latest")), F.col("earliest_datestamp")).alias("start_date")
    )
