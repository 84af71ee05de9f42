"""Jobs for searching the stored papers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..operators import search as S
from ..operators.lookup_tables import LookupTables
from ..session import materialize, work_dir
from .common import arxiv_stored, inspire_stored
from .lookups import arxiv_key
from .stats import citation_counts_of

QUERIES = ["black hole entropy", "Kähler moduli space", "conformal field theory at the boundary", "magnetic monopole"]


def _catalog(spark: SparkSession, root: str, path: str | None) -> C.Catalog:
    """The catalog at ``path``, or a new one loaded from every landed page."""
    catalog = C.Catalog(spark, path or work_dir(spark, "catalog"))
    if not path:
        catalog.append(C.INSPIRE, inspire_stored(spark, root))
        catalog.append(C.ARXIV, arxiv_stored(spark, root))
    return catalog


def search_documents(spark: SparkSession, root: str, catalog_path: str | None = None) -> DataFrame:
    """One document per stored paper for a search index, INSPIRE papers merged with
    their arXiv papers."""
    catalog = _catalog(spark, root, catalog_path)
    inspire = catalog.stored(C.INSPIRE)
    return S.merged_papers(inspire, catalog.stored(C.ARXIV), arxiv_key(F.col("arxiv_id")), citation_counts_of(inspire))


def publish_word_index(spark: SparkSession, root: str, catalog_path: str | None = None, path: str | None = None) -> LookupTables:
    """Write the word index of all stored papers, and the papers for their titles."""
    catalog = _catalog(spark, root, catalog_path)
    store = LookupTables(spark, path or work_dir(spark, "word-index")).publish(catalog, "inspire", "arxiv")
    papers = [catalog.stored(s).select(F.lit(s).alias("source"), "id", "title", "abstract") for s in (C.ARXIV, C.INSPIRE)]
    S.write_word_index(store, papers[0].unionByName(papers[1]))
    return store


def search_papers(spark: SparkSession, root: str, texts: list[str] = QUERIES, index: str | None = None) -> DataFrame:
    """The 20 stored papers that match each text best, answered from the word index at
    ``index``; without one, it is written first."""
    store = LookupTables(spark, index) if index else publish_word_index(spark, root)
    found = materialize(S.search(store, texts))
    titles = [
        store.find(s, found.where(F.col("source") == s).select("id")).select(F.lit(s).alias("source"), "id", "title")
        for s in (C.ARXIV, C.INSPIRE)
    ]
    return found.join(titles[0].unionByName(titles[1]), ["source", "id"]).select("query", "rank", "source", "id", "title", "score")
