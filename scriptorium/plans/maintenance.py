"""Catalog maintenance jobs: deletes, refresh requests and snapshots."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import catalog as C
from ..operators import differences as D
from ..operators import feed as FD
from ..operators import maintenance as MT
from ..operators.loads import load_arxiv, load_inspire, split_by_fetch_time
from ..session import materialize, work_dir
from ..sources.snapshot import export_snapshot, import_snapshot
from ..sources.tables import read_table
from .common import arxiv_pages, inspire_pages


def _loaded_catalog(spark: SparkSession, root: str, arxiv: bool = False) -> C.Catalog:
    catalog = C.Catalog(spark, work_dir(spark, "catalog"))
    load_inspire(catalog, inspire_pages(spark, root))
    if arxiv:
        load_arxiv(catalog, arxiv_pages(spark, root))
    return catalog


def delete_papers(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    """Delete the papers named by 'delete' requests into a new snapshot and
    return its remaining reference edges (edges into deleted papers stay)."""
    catalog = _loaded_catalog(spark, root)
    ids = (
        read_table(spark, root, "catalog_requests")
        .where(F.col("action") == "delete")
        .select(F.col("paper_id").alias("id"))
    )
    target = C.Catalog(spark, target_path or work_dir(spark, "catalog-after-delete"))
    MT.delete_papers(catalog, ids, target)
    return C.inspire_references(target.stored(C.INSPIRE))


def catalog_request_outcomes(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    """Apply delete, refresh and forced refresh requests in request order using
    the landed single-record fetches; write the result as a new snapshot and
    report each request's outcome."""
    pages = inspire_pages(spark, root)
    catalog = _loaded_catalog(spark, root)
    requests = read_table(spark, root, "catalog_requests").select(
        "request_id", "requested_at", "action", "paper_id"
    )
    outcomes, final_rows = MT.request_outcomes(requests, MT.fetched_records(pages), catalog.stored(C.INSPIRE))
    target = C.Catalog(spark, target_path or work_dir(spark, "catalog-after-requests"))
    catalog.replace_into(C.INSPIRE, final_rows, target)
    return materialize(outcomes)


def inspire_feed_sync(spark: SparkSession, root: str, catalog_path: str | None = None, target_path: str | None = None) -> DataFrame:
    """Bring a catalog (a new one when no path is given) in line with all landed
    pages: the newest version of each paper replaces the stored one, and deleted or
    no longer accepted papers go.  Writes a new snapshot and returns its papers."""
    catalog = C.Catalog(spark, catalog_path or work_dir(spark, "no-catalog-yet"))
    target = C.Catalog(spark, target_path or work_dir(spark, "synchronised"))
    return C.inspire_papers(FD.sync_inspire(catalog, inspire_pages(spark, root), target).stored(C.INSPIRE))


def catalog_snapshot_diff(
    spark: SparkSession, root: str, cutoff: str = "2025-06-01T00:00:00Z", difference_path: str | None = None
) -> DataFrame:
    """What changed between a catalog loaded from the pages fetched before ``cutoff``
    and one synchronised with all pages.

    The difference is written with the full new papers and applied to the old
    snapshot; the job fails unless that gives the new one.
    """
    pages = inspire_pages(spark, root)
    old, new, updated = (C.Catalog(spark, work_dir(spark, f"{x}-snapshot")) for x in ("old", "new", "updated"))
    load_inspire(old, split_by_fetch_time(pages, cutoff)[0])
    FD.sync_inspire(old, pages, new)
    before, after = old.stored(C.INSPIRE), new.stored(C.INSPIRE)
    difference = D.write_difference(before, after, difference_path or work_dir(spark, "difference"))
    old.replace_into(C.INSPIRE, D.apply_difference(before, difference), updated)
    D.require_equal(updated.stored(C.INSPIRE), after)
    return difference.drop("paper")


_ROUNDTRIP = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("identical", T.BooleanType()),
    ]
)


def catalog_snapshot_roundtrip(spark: SparkSession, root: str, uri: str | None = None) -> DataFrame:
    """Export the five tables to a bzip2 snapshot, read it back with the fixed
    schemas and compare each table with its original as a multiset."""
    catalog = _loaded_catalog(spark, root, arxiv=True)
    tables = catalog.tables()
    uri = uri or posixpath.join(work_dir(spark, "snapshot"), "catalog")
    export_snapshot(tables, uri)
    back = import_snapshot(spark, uri)
    rows = []
    for name, original in tables.items():
        rows.append((name, *D.same_rows(original, back[name])))
    return spark.createDataFrame(rows, _ROUNDTRIP)
