"""arXiv catalog jobs."""

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog as C
from ..operators.loads import load_arxiv, split_by_fetch_time
from ..session import work_dir
from .common import arxiv_pages, arxiv_stored


def arxiv_catalog_load(spark: SparkSession, root: str, catalog_path: str | None = None) -> DataFrame:
    """Load every landed arXiv ListRecords page; return ``arxiv_papers``."""
    catalog = C.Catalog(spark, catalog_path or work_dir(spark, "arxiv-catalog"))
    load_arxiv(catalog, arxiv_pages(spark, root))
    return C.arxiv_papers(catalog.stored(C.ARXIV))


def arxiv_incremental_load(
    spark: SparkSession,
    root: str,
    cutoff: str = "2025-06-01T00:00:00Z",
    catalog_path: str | None = None,
) -> DataFrame:
    """Load pages fetched before ``cutoff``, then the rest onto the stored tables."""
    catalog = C.Catalog(spark, catalog_path or work_dir(spark, "arxiv-incremental"))
    before, after = split_by_fetch_time(arxiv_pages(spark, root), cutoff)
    load_arxiv(catalog, before)
    load_arxiv(catalog, after)
    return C.arxiv_papers(catalog.stored(C.ARXIV))


def arxiv_papers_table(spark: SparkSession, root: str) -> DataFrame:
    return C.arxiv_papers(arxiv_stored(spark, root))


def arxiv_author_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per author element of each stored arXiv paper."""
    return C.arxiv_authors(arxiv_stored(spark, root))
