"""INSPIRE catalog jobs: loads, the dry-run report and the child tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..operators import inspire as IN
from ..operators.loads import load_inspire, split_by_fetch_time
from ..session import work_dir
from .common import inspire_classified, inspire_pages, inspire_stored


def inspire_catalog_load(spark: SparkSession, root: str, catalog_path: str | None = None) -> DataFrame:
    """Load every landed MARCXML ListRecords page into a catalog folder and
    return the stored ``inspire_papers`` rows.

    Papers, authors and references are written together as nested rows; a
    rerun over the same pages appends nothing.
    """
    catalog = C.Catalog(spark, catalog_path or work_dir(spark, "inspire-catalog"))
    load_inspire(catalog, inspire_pages(spark, root))
    return C.inspire_papers(catalog.stored(C.INSPIRE))


def inspire_incremental_load(
    spark: SparkSession,
    root: str,
    cutoff: str = "2025-06-01T00:00:00Z",
    catalog_path: str | None = None,
) -> DataFrame:
    """A first run over pages fetched before ``cutoff``, then a later run over
    the rest against the stored catalog; returns the papers after both."""
    catalog = C.Catalog(spark, catalog_path or work_dir(spark, "inspire-incremental"))
    before, after = split_by_fetch_time(inspire_pages(spark, root), cutoff)
    load_inspire(catalog, before)
    load_inspire(catalog, after)
    return C.inspire_papers(catalog.stored(C.INSPIRE))


def inspire_papers_table(spark: SparkSession, root: str) -> DataFrame:
    return C.inspire_papers(inspire_stored(spark, root))


def inspire_author_rows(spark: SparkSession, root: str) -> DataFrame:
    """First author then co-authors of each stored paper, names split."""
    return C.inspire_authors(inspire_stored(spark, root))


def inspire_reference_edges(spark: SparkSession, root: str) -> DataFrame:
    """One (id, ref_id) edge per $0 of every 999 field of each stored paper."""
    return C.inspire_references(inspire_stored(spark, root))


def inspire_dry_run_report(spark: SparkSession, root: str) -> DataFrame:
    """The load decision for every landed record, writing nothing."""
    return IN.dispositions(inspire_classified(spark, root))


def dateless_inspire_papers(spark: SparkSession, root: str) -> DataFrame:
    """Stored papers without any publication date ('' counts as a date)."""
    papers = inspire_stored(spark, root)
    return papers.where(F.col("publication_date").isNull()).select("id")


def stored_vs_latest_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Stored papers whose latest delivered version differs from the stored one."""
    return IN.changed_since_stored(inspire_classified(spark, root))


def subject_decisions_by_chain(spark: SparkSession, root: str) -> DataFrame:
    """Per harvest chain, the number of records given each load decision."""
    d = inspire_dry_run_report(spark, root)
    counts = [
        F.count(F.when(F.col("disposition") == name, 1)).alias(f"n_{name}")
        for name in (
            "added",
            "already_stored",
            "deleted",
            "malformed",
            "off_subject",
            "withdrawn",
            "no_author",
        )
    ]
    return d.groupBy("chain").agg(F.count(F.lit(1)).alias("n_records"), *counts)
