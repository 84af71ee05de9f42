"""Lookups by paper, author, citation, date and title across both sources.

Lookups by a key read tables laid out for it.  They take the folder of published
tables as ``tables``; without one, the tables they need are published first from the
landed pages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import datestamp_day, normalize_title
from ..operators import catalog as C
from ..operators.corpus import mirror_manifest, text_citations
from ..operators.joins import skewed_join
from ..operators.lookup_tables import LookupTables
from ..session import materialize, work_dir
from ..sources.tables import read_table
from .common import arxiv_stored, inspire_stored


def publish_lookup_tables(spark: SparkSession, root: str, *only: str, path: str | None = None) -> LookupTables:
    """Lookup tables (all, or those named) of the papers that a load of every landed
    page stores."""
    catalog = C.Catalog(spark, work_dir(spark, "catalog"))
    if not only or {"inspire", "citations", "names"} & {*only}:
        catalog.append(C.INSPIRE, inspire_stored(spark, root))
    if not only or {"arxiv", "names"} & {*only}:
        catalog.append(C.ARXIV, arxiv_stored(spark, root))
    return LookupTables(spark, path or work_dir(spark, "lookup-tables")).publish(catalog, *only)


def _tables(spark: SparkSession, root: str, tables: str | None, *needed: str) -> LookupTables:
    return LookupTables(spark, tables) if tables else publish_lookup_tables(spark, root, *needed)


def requested_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``paper_id`` values of the catalog requests, exact text, as ``id``."""
    return read_table(spark, root, "catalog_requests").select(F.col("paper_id").alias("id")).distinct()


def lookup_papers(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Full stored INSPIRE rows for the requested ids (exact match)."""
    return C.inspire_papers(_tables(spark, root, tables, "inspire").find("inspire", requested_ids(spark, root)))


def arxiv_papers_named(papers: DataFrame, names: DataFrame) -> DataFrame:
    """Rows of the catalog table ``papers`` whose id, without its ``/``, is one
    of ``names(id)``.  File names drop the ``/`` of old-style ids."""
    wanted = names.select(F.col("id").alias("_name")).where(F.col("_name").isNotNull()).distinct()
    return papers.join(wanted, F.replace(papers["id"], F.lit("/"), F.lit("")) == F.col("_name"), "left_semi")


def lookup_arxiv_papers(spark: SparkSession, root: str) -> DataFrame:
    """Stored arXiv rows of the PDFs that the mirror holds."""
    papers = C.arxiv_papers(arxiv_stored(spark, root, materialize=True))
    return arxiv_papers_named(papers, mirror_manifest(read_table(spark, root, "mirror_listing")))


def arxiv_key(arxiv_id: Column) -> Column:
    """The arXiv id with one leading ``arXiv:`` removed (case-sensitive)."""
    return F.when(arxiv_id.startswith("arXiv:"), F.substring(arxiv_id, 7, 1 << 30)).otherwise(arxiv_id)


def links(inspire: DataFrame, arxiv: DataFrame) -> DataFrame:
    """Each INSPIRE paper with the stored arXiv paper it names, if any."""
    # papers that name none get a key of their own, which no arXiv id equals, so
    # that they do not all meet in one task
    own = F.concat(F.lit("\0"), "id")
    left = inspire.select("id", "arxiv_id", F.coalesce(arxiv_key(F.col("arxiv_id")), own).alias("k"))
    right = arxiv.select(
        F.col("id").alias("k"),
        F.col("id").alias("arxiv_paper_id"),
        F.col("title").alias("arxiv_title"),
        F.col("categories").alias("arxiv_categories"),
    )
    return left.join(right, "k", "left").select(
        "id", "arxiv_id", "arxiv_paper_id", "arxiv_title", "arxiv_categories"
    )


def link_inspire_arxiv(spark: SparkSession, root: str) -> DataFrame:
    """Pair each stored INSPIRE paper with the stored arXiv paper it names."""
    return links(inspire_stored(spark, root), arxiv_stored(spark, root))


def authors_of_papers(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Author rows of the requested papers from both sources."""
    store, ids = _tables(spark, root, tables, "inspire", "arxiv"), requested_ids(spark, root)
    ins = C.inspire_authors(store.find("inspire", ids)).select(
        F.lit("inspire").alias("source"),
        "paper_id",
        "first_name",
        "last_name",
        F.lit(None).cast("string").alias("affiliation"),
    )
    arx = C.arxiv_authors(store.find("arxiv", ids)).select(
        F.lit("arxiv").alias("source"), "paper_id", "first_name", "last_name", "affiliation"
    )
    return ins.unionByName(arx)


def papers_by_author(
    spark: SparkSession, root: str, last: str = "Vantorek", first: str | None = "Ilsa M.", tables: str | None = None
) -> DataFrame:
    """Stored papers of both sources with an author of that exact name."""
    rows = _tables(spark, root, tables, "names").find("names", [last])
    if first is not None:
        rows = rows.where(F.col("first_name") == F.lit(first))
    return rows.select("source", "id", "title").dropDuplicates(["source", "id"])


def references_of(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Outgoing edges of the requested papers with the cited paper's title and
    datestamp (NULL when the target is not stored)."""
    store = _tables(spark, root, tables, "inspire")
    edges = C.inspire_references(store.find("inspire", requested_ids(spark, root)))
    targets = store.find("inspire", edges.select("ref_id")).select(
        F.col("id").alias("ref_id"), F.col("title").alias("ref_title"), F.col("datestamp").alias("ref_datestamp")
    )
    return edges.join(targets, "ref_id", "left").select("id", "ref_id", "ref_title", "ref_datestamp")


def cited_by(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Incoming edges of the requested papers with the citing paper's metadata."""
    store = _tables(spark, root, tables, "citations")
    return store.find("citations", requested_ids(spark, root)).select("ref_id", "id", "title", "datestamp")


def fulltext_citations(spark: SparkSession, root: str) -> DataFrame:
    """Citations found in extracted texts, whether the cited paper is stored, and
    whether the reference lists of the linked INSPIRE papers have them."""
    found = materialize(text_citations(read_table(spark, root, "pdf_texts")))
    inspire, arxiv = inspire_stored(spark, root, materialize=True), arxiv_stored(spark, root, materialize=True)
    linked = links(inspire, arxiv).where(F.col("arxiv_paper_id").isNotNull())
    citing = linked.join(found.select(F.col("arxiv_id").alias("arxiv_paper_id")).distinct(), "arxiv_paper_id", "left_semi")
    edges = C.inspire_references(inspire).join(citing.select("id", F.col("arxiv_paper_id").alias("arxiv_id")), "id")
    targets = linked.select(F.col("id").alias("ref_id"), F.col("arxiv_paper_id").alias("cited_arxiv_id"))
    known = skewed_join(materialize(edges.select("arxiv_id", "ref_id").distinct()), targets, "ref_id", "inner")
    known = known.select("arxiv_id", "cited_arxiv_id").distinct().withColumn("known", F.lit(True))
    stored = arxiv.select(F.col("id").alias("cited_arxiv_id"), F.lit(True).alias("stored"))
    return found.join(stored, "cited_arxiv_id", "left").join(known, ["arxiv_id", "cited_arxiv_id"], "left").select(
        "arxiv_id", "cited_arxiv_id", F.coalesce("stored", F.lit(False)).alias("cited_stored"),
        F.coalesce("known", F.lit(False)).alias("in_references"),
    )


def in_day_range(datestamp: Column, start: str, until: str) -> Column:
    """The datestamp's day (before its first ``T``) lies in [start, until] as text."""
    day = datestamp_day(datestamp)
    return (day >= F.lit(start)) & (day <= F.lit(until))


def records_in_range(
    spark: SparkSession, root: str, start: str = "2025-03-01", until: str = "2025-05-31"
) -> DataFrame:
    """Stored papers whose datestamp day lies in [start, until], as text."""
    both = inspire_stored(spark, root).select(F.lit("inspire").alias("source"), "id", "datestamp").unionByName(
        arxiv_stored(spark, root).select(F.lit("arxiv").alias("source"), "id", "datestamp")
    )
    return both.where(in_day_range(F.col("datestamp"), start, until))


def unlinked_title_matches(spark: SparkSession, root: str) -> DataFrame:
    """INSPIRE papers without an arXiv id paired with arXiv papers whose
    normalized title is the same."""
    left = (
        inspire_stored(spark, root)
        .where(F.col("arxiv_id").isNull())
        .select(F.col("id").alias("inspire_id"), normalize_title(F.col("title")).alias("title_norm"))
    )
    right = arxiv_stored(spark, root).select(
        F.col("id").alias("arxiv_id"), normalize_title(F.col("title")).alias("title_norm")
    )
    nonempty = F.col("title_norm").isNotNull() & (F.col("title_norm") != "")
    return left.where(nonempty).join(right.where(nonempty), "title_norm").select(
        "inspire_id", "arxiv_id", "title_norm"
    )


def shared_dois(spark: SparkSession, root: str) -> DataFrame:
    """DOIs carried by two or more stored papers across both sources."""
    both = inspire_stored(spark, root).select("doi", F.lit(1).alias("i"), F.lit(0).alias("a")).unionByName(
        arxiv_stored(spark, root).select("doi", F.lit(0).alias("i"), F.lit(1).alias("a"))
    )
    g = both.where(F.col("doi").isNotNull() & (F.col("doi") != "")).groupBy("doi").agg(
        F.sum("i").cast("bigint").alias("n_inspire"), F.sum("a").cast("bigint").alias("n_arxiv")
    )
    return g.where(F.col("n_inspire") + F.col("n_arxiv") >= 2)


def primary_category(categories: Column) -> Column:
    """Text before the first space; the whole value without one; '' if empty."""
    return F.coalesce(F.substring_index(categories, " ", 1), F.lit(""))


def inspire_arxiv_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per arXiv primary category: papers, papers linked from INSPIRE, and
    the INSPIRE records pointing at them."""
    arxiv = arxiv_stored(spark, root, materialize=True)
    per_paper = (
        links(inspire_stored(spark, root), arxiv)
        .where(F.col("arxiv_paper_id").isNotNull())
        .groupBy(F.col("arxiv_paper_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("n_links"))
    )
    j = arxiv.select("id", primary_category(F.col("categories")).alias("primary_category")).join(
        per_paper, "id", "left"
    )
    return j.groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("n_papers"),
        F.count("n_links").alias("n_linked"),
        F.coalesce(F.sum("n_links"), F.lit(0)).cast("bigint").alias("n_inspire_records"),
    )
