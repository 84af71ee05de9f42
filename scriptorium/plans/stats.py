"""Counts and reports over the catalog tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import catalog as C
from ..operators.joins import skewed_join
from ..operators.pairs import pairs_in_arrays, pairs_within
from .common import arxiv_stored, inspire_stored


def _stored_ids(inspire: DataFrame, as_name: str = "ref_id") -> DataFrame:
    return inspire.select(F.col("id").alias(as_name), F.lit(True).alias("stored"))


def citation_counts_of(inspire: DataFrame) -> DataFrame:
    """Per cited id: all edges, distinct citing papers other than itself, and
    whether the cited paper is stored.

    Edges are first combined per (ref_id, id) so a heavily cited id reaches
    the final aggregate as one row per citing paper, then one per task.
    """
    edges = C.inspire_references(inspire).where(F.col("ref_id").isNotNull())
    pairs = edges.groupBy("ref_id", "id").agg(F.count(F.lit(1)).alias("n"))
    per_ref = pairs.groupBy("ref_id").agg(
        F.sum("n").alias("n_edges"),
        F.count(F.when(F.col("id") != F.col("ref_id"), 1)).alias("n_citing"),
    )
    j = per_ref.join(_stored_ids(inspire), "ref_id", "left")
    return j.select("ref_id", "n_edges", "n_citing", F.coalesce("stored", F.lit(False)).alias("stored"))


def citation_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each cited id is cited, and whether it is stored."""
    return citation_counts_of(inspire_stored(spark, root, materialize=True))


def papers_with_citations(inspire: DataFrame) -> DataFrame:
    """Every stored paper with its n_citing (0 when never cited)."""
    counts = citation_counts_of(inspire).select(F.col("ref_id").alias("id"), "n_citing")
    papers = inspire.select("id", "title").join(counts, "id", "left")
    return papers.select("id", "title", F.coalesce("n_citing", F.lit(0)).alias("n_citing"))


def top_cited_papers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most cited stored papers, ties broken by id."""
    top = papers_with_citations(inspire_stored(spark, root, materialize=True)).orderBy(
        F.col("n_citing").desc(), F.col("id").asc()
    ).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("n_citing").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "id", "title", "n_citing")


def reference_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per stored paper: edges, NULL targets, unknown targets, self citations
    and repeated targets."""
    inspire = inspire_stored(spark, root, materialize=True)
    edges = C.inspire_references(inspire)
    flagged = skewed_join(edges, _stored_ids(inspire), "ref_id", "left")
    per_target = flagged.groupBy("id", "ref_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("stored").alias("stored")
    )
    per_paper = per_target.groupBy("id").agg(
        F.sum("n").alias("n_edges"),
        F.sum(F.when(F.col("ref_id").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.sum(
            F.when(F.col("ref_id").isNotNull() & F.col("stored").isNull(), F.col("n")).otherwise(0)
        ).alias("n_unknown"),
        F.sum(F.when(F.col("ref_id") == F.col("id"), F.col("n")).otherwise(0)).alias("n_self"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_repeated"),
    )
    out = inspire.select("id").join(per_paper, "id", "left")
    cols = ["n_edges", "n_null", "n_unknown", "n_self", "n_repeated"]
    return out.select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def author_paper_counts(spark: SparkSession, root: str) -> DataFrame:
    """Papers and rows per exact author name."""
    a = C.inspire_authors(inspire_stored(spark, root))
    per_paper = a.groupBy("last_name", "first_name", "paper_id").agg(F.count(F.lit(1)).alias("n"))
    return per_paper.groupBy("last_name", "first_name").agg(
        F.count(F.lit(1)).alias("n_papers"), F.sum("n").alias("n_rows")
    )


def citation_summary_of(authors: DataFrame, papers: DataFrame) -> DataFrame:
    """Papers, citations, most cited paper and h-index per author name.

    ``papers(id, n_citing)``.  A name's papers are first counted per number of
    citations, so the ordered pass over a name that recurs on very many papers
    sees one row per distinct number.  With c(n) papers cited n times or more,
    the h-index is the greatest min(n, c(n)).
    """
    name = ["last_name", "first_name"]
    own = authors.select(*name, F.col("paper_id").alias("id")).distinct().join(papers.select("id", "n_citing"), "id")
    levels = own.groupBy(*name, "n_citing").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.partitionBy(*name).orderBy(F.col("n_citing").desc()))
    return levels.withColumn("h", F.least("n_citing", above)).groupBy(*name).agg(
        F.sum("n").alias("n_papers"),
        F.sum(F.col("n") * F.col("n_citing")).alias("n_citations"),
        F.max("n_citing").alias("max_citations"),
        F.max("h").alias("h_index"),
    )


def author_citation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Citation summary per exact author name over the stored papers."""
    inspire = inspire_stored(spark, root, materialize=True)
    return citation_summary_of(C.inspire_authors(inspire), papers_with_citations(inspire))


def related_papers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` stored papers most often cited together with each stored paper."""
    inspire = inspire_stored(spark, root, materialize=True)
    titles = inspire.select(F.col("id").alias("related_id"), F.col("title").alias("related_title"))
    cited = C.inspire_references(inspire).where(F.col("ref_id") != F.col("id")).join(
        inspire.select(F.col("id").alias("ref_id")), "ref_id", "left_semi"
    )
    counts = pairs_within(cited, "id", ["ref_id"]).groupBy("a_ref_id", "b_ref_id").agg(
        F.count(F.lit(1)).alias("n_together")
    )
    both = counts.select(
        F.explode(
            F.array(
                F.struct(F.col("a_ref_id").alias("id"), F.col("b_ref_id").alias("related_id")),
                F.struct(F.col("b_ref_id").alias("id"), F.col("a_ref_id").alias("related_id")),
            )
        ).alias("pair"),
        "n_together",
    ).select("pair.*", "n_together")
    order = Window.partitionBy("id").orderBy(F.col("n_together").desc(), "related_id")
    top = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(titles, "related_id").select("id", "rank", "related_id", "related_title", "n_together")


def coauthor_pairs_of(papers: DataFrame) -> DataFrame:
    """Unordered pairs of distinct names sharing a paper, weighted by papers.

    ``papers`` are stored papers, which hold their authors.  Pairs are formed from
    that array, and those of a collaboration paper with thousands of authors by
    many tasks, not one.
    """
    names = F.transform("authors", lambda a: F.struct(a["last_name"].alias("last"), a["first_name"].alias("first")))
    pairs = pairs_in_arrays(papers.select(names.alias("names")), "names")
    return pairs.groupBy(
        F.col("a.last").alias("a_last"),
        F.col("a.first").alias("a_first"),
        F.col("b.last").alias("b_last"),
        F.col("b.first").alias("b_first"),
    ).agg(F.count(F.lit(1)).alias("weight"))


def coauthor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Co-authorship edges between exact names with shared-paper counts."""
    return coauthor_pairs_of(inspire_stored(spark, root))


def papers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Stored papers per source and datestamp month (YYYY-MM)."""
    both = inspire_stored(spark, root).select(F.lit("inspire").alias("source"), "datestamp").unionByName(
        arxiv_stored(spark, root).select(F.lit("arxiv").alias("source"), "datestamp")
    )
    return both.groupBy("source", F.substring("datestamp", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("n_papers")
    )


def category_pairs(categories):
    """Ordered pairs (a < b) of the distinct white-space separated categories."""
    cats = F.array_sort(
        F.array_distinct(F.filter(F.split(categories, r"(?U)\s+"), lambda c: c != F.lit("")))
    )
    return F.flatten(
        F.transform(
            cats,
            lambda x, i: F.transform(
                F.filter(cats, lambda y, j: j > i), lambda y: F.struct(x.alias("cat_a"), y.alias("cat_b"))
            ),
        )
    )


def category_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many stored arXiv papers carry each pair of categories."""
    papers = arxiv_stored(spark, root)
    pairs = papers.select(F.explode(category_pairs(F.col("categories"))).alias("p"))
    return pairs.groupBy("p.cat_a", "p.cat_b").agg(F.count(F.lit(1)).alias("n_papers"))


def affiliation_paper_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored arXiv papers and author rows per exact affiliation text."""
    a = C.arxiv_authors(arxiv_stored(spark, root))
    a = a.where(F.col("affiliation").isNotNull() & (F.col("affiliation") != ""))
    per = a.groupBy("affiliation", "paper_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("affiliation").agg(
        F.count(F.lit(1)).alias("n_papers"), F.sum("n").alias("n_authors")
    )


_INTEGRITY = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_duplicate_ids", T.LongType()),
        T.StructField("n_orphans", T.LongType()),
        T.StructField("n_dangling", T.LongType()),
    ]
)


class CatalogIntegrityError(RuntimeError):
    """A papers table repeats an id or a child table has rows without a paper."""


def integrity_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts, duplicate ids, orphans and dangling references per table.

    Raises :class:`CatalogIntegrityError` when ids repeat or children are orphaned.
    """

    def paper_stats(name):
        t = tables[name]
        return t.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("d")).first()

    def orphans(child, key, papers):
        ids = tables[papers].select(F.col("id").alias(key)).distinct()
        return tables[child].join(ids, key, "left_anti").count()

    rows = []
    for name in ("arxiv_papers", "inspire_papers"):
        s = paper_stats(name)
        rows.append((name, s.n, s.n - s.d, 0, 0))
    rows.append(("arxiv_authors", tables["arxiv_authors"].count(), 0, orphans("arxiv_authors", "paper_id", "arxiv_papers"), 0))
    rows.append(("inspire_authors", tables["inspire_authors"].count(), 0, orphans("inspire_authors", "paper_id", "inspire_papers"), 0))
    refs = tables["inspire_references"]
    stored = tables["inspire_papers"].select(F.col("id").alias("ref_id")).distinct()
    dangling = refs.where(F.col("ref_id").isNull()).count() + refs.where(
        F.col("ref_id").isNotNull()
    ).join(stored, "ref_id", "left_anti").count()
    rows.append(("inspire_references", refs.count(), 0, orphans("inspire_references", "id", "inspire_papers"), dangling))
    bad = [r for r in rows if r[2] or r[3]]
    if bad:
        raise CatalogIntegrityError(f"catalog integrity violated: {bad}")
    return spark.createDataFrame(rows, _INTEGRITY)


def catalog_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Validate the five tables of a full load of the landed pages."""
    return integrity_report(
        spark,
        C.flat_tables(
            inspire_stored(spark, root, materialize=True), arxiv_stored(spark, root, materialize=True)
        ),
    )
