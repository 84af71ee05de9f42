"""Citation and co-authorship graph jobs over the stored INSPIRE papers."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_text
from ..operators import catalog as C
from ..operators import graph as G
from ..session import materialize
from .common import arxiv_stored, inspire_stored
from .lookups import arxiv_key, requested_ids


def _citation_graph(spark, root):
    inspire = inspire_stored(spark, root, materialize=True)
    nodes = inspire.select(F.col("id").alias("node"))
    stored = inspire.select(F.col("id").alias("ref_id"))
    edges = (
        C.inspire_references(inspire)
        .where(F.col("ref_id").isNotNull() & (F.col("ref_id") != F.col("id")))
        .join(stored, "ref_id", "left_semi")
        .select(F.col("id").alias("src"), F.col("ref_id").alias("dst"))
        .distinct()
    )
    return inspire, nodes, edges


def citation_pagerank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of stored papers over distinct citation edges between them."""
    _, nodes, edges = _citation_graph(spark, root)
    return G.pagerank(nodes, edges, damping).select(F.col("node").alias("id"), "rank")


def citation_components(spark: SparkSession, root: str) -> DataFrame:
    """Weakly connected components of the citation graph of stored papers."""
    _, nodes, edges = _citation_graph(spark, root)
    labels = G.connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("id"), F.col("label").alias("component"), "size"
    )


def unified_works(spark: SparkSession, root: str) -> DataFrame:
    """The work that each stored paper of both sources belongs to.

    Papers that share an arXiv id or a DOI, directly or through others, are one
    work, named by its smallest record.  Ids and DOIs are nodes of the graph, so a
    DOI on many papers adds one edge for each of them, not all pairs.
    """
    stored = [
        inspire_stored(spark, root).select(F.lit("inspire").alias("source"), "id", arxiv_key(F.col("arxiv_id")).alias("arxiv"), "doi"),
        arxiv_stored(spark, root).select(F.lit("arxiv").alias("source"), "id", F.col("id").alias("arxiv"), "doi"),
    ]
    papers = materialize(stored[0].unionByName(stored[1]).withColumn("node", F.concat("source", F.lit(":"), "id")))
    # the tilde sorts these nodes behind all records
    doi = F.translate(strip_text(F.col("doi")), string.ascii_uppercase, string.ascii_lowercase)
    keys = F.array(*(F.concat(F.lit(mark), F.nullif(key, F.lit(""))) for mark, key in (("~arxiv:", F.col("arxiv")), ("~doi:", doi))))
    links = papers.select(F.col("node").alias("src"), F.explode(F.array_compact(keys)).alias("dst"))
    nodes = papers.select("node").unionByName(links.select(F.col("dst").alias("node")))
    works = papers.join(G.connected_components(nodes, links), "node").select("source", "id", F.col("label").alias("work_id"))
    sizes = works.groupBy("work_id").agg(F.count(F.lit(1)).alias("n_records"))
    return works.join(sizes, "work_id").select("source", "id", "work_id", "n_records")


def _name_key():
    return F.to_json(F.struct("last_name", "first_name"))


def coauthor_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of names linked by shared papers, labelled by their smallest paper id.

    Components are found on the bipartite graph of names and papers, so a
    paper with thousands of authors adds one edge per author, not all pairs.
    """
    authors = C.inspire_authors(inspire_stored(spark, root, materialize=True))
    links = authors.select(
        F.concat(F.lit("1"), _name_key()).alias("src"), F.concat(F.lit("0"), F.col("paper_id")).alias("dst")
    ).distinct()
    nodes = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
    labels = G.connected_components(nodes, links)
    names = labels.where(F.col("node").startswith("1")).select(
        F.substring("node", 2, 1 << 30).alias("name"), F.substring("label", 2, 1 << 30).alias("component")
    )
    papers = labels.where(F.col("node").startswith("0")).groupBy(
        F.substring("label", 2, 1 << 30).alias("component")
    ).agg(F.count(F.lit(1)).alias("n_papers"))
    per = names.groupBy("component").agg(F.count(F.lit(1)).alias("n_names"))
    parsed = F.from_json("name", "last_name string, first_name string")
    return names.join(per, "component").join(papers, "component").select(
        parsed.getField("last_name").alias("last_name"),
        parsed.getField("first_name").alias("first_name"),
        "component",
        "n_names",
        "n_papers",
    )


def citing_closure(spark: SparkSession, root: str, max_hops: int = 3) -> DataFrame:
    """Stored papers citing a requested paper within ``max_hops`` steps."""
    inspire = inspire_stored(spark, root, materialize=True)
    edges = (
        C.inspire_references(inspire)
        .where(F.col("ref_id").isNotNull() & (F.col("ref_id") != F.col("id")))
        .select(F.col("id").alias("src"), F.col("ref_id").alias("dst"))
        .distinct()
    )
    targets = requested_ids(spark, root).select(F.col("id").alias("target"))
    reach = G.reverse_reach(targets, edges, max_hops)
    stored = inspire.select(F.col("id").alias("node"))
    return reach.join(stored, "node", "left_semi").where(F.col("node") != F.col("target")).select(
        "target", F.col("node").alias("id"), F.col("hops").cast("int").alias("hops")
    )


def coauthor_distance(spark: SparkSession, root: str, last: str = "Vantorek", first: str = "Ilsa M.") -> DataFrame:
    """Co-authorship distance of every name reachable from one given name."""
    authors = C.inspire_authors(inspire_stored(spark, root, materialize=True))
    memberships = authors.select(_name_key().alias("member"), F.col("paper_id").alias("grp"))
    source = authors.where((F.col("last_name") == last) & (F.col("first_name") == first)).select(
        _name_key().alias("member")
    ).distinct()
    d = G.bipartite_distances(source, memberships)
    parsed = F.from_json("member", "last_name string, first_name string")
    return d.select(
        parsed.getField("last_name").alias("last_name"),
        parsed.getField("first_name").alias("first_name"),
        F.col("distance").cast("int").alias("distance"),
    )
