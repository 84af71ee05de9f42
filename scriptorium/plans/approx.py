"""Approximate statistics with stated error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from .common import inspire_stored
from .stats import papers_with_citations

# Relative standard deviation of the distinct-count sketch: 1%, so the 5%
# bound of the report is five standard deviations wide.
DISTINCT_RSD = 0.01
# Rank accuracy of the percentile sketch: 1/10000 of the values.
PERCENTILE_ACCURACY = 10000


def approx_distinct_authors_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per publication year: estimated distinct author names and exact papers."""
    inspire = inspire_stored(spark, root, materialize=True)
    year = F.when(F.col("publication_date").rlike("^[0-9]{4}"), F.substring("publication_date", 1, 4))
    papers = inspire.select("id", year.alias("year"))
    names = C.inspire_authors(inspire).select(
        F.col("paper_id").alias("id"), F.xxhash64("last_name", "first_name").alias("h")
    )
    est = papers.join(names, "id").groupBy("year").agg(
        F.approx_count_distinct("h", DISTINCT_RSD).alias("n_names_est")
    )
    n = papers.groupBy("year").agg(F.count(F.lit(1)).alias("n_papers"))
    # NULL (no four-digit year) is a group of its own, so match years null-safely
    j = n.join(est.withColumnRenamed("year", "y"), n["year"].eqNullSafe(F.col("y")), "left")
    return j.select(
        "year", F.coalesce("n_names_est", F.lit(0)).cast("bigint").alias("n_names_est"), "n_papers"
    )


PERCENTILES = (0.5, 0.9, 0.99, 0.999)


def approx_citation_percentiles(spark: SparkSession, root: str, ps=PERCENTILES) -> DataFrame:
    """Approximate percentiles of n_citing over all stored papers."""
    vals = papers_with_citations(inspire_stored(spark, root, materialize=True))
    q = vals.agg(F.percentile_approx("n_citing", list(ps), PERCENTILE_ACCURACY).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1).alias("p"),
        F.col("value").cast("bigint").alias("value"),
    )


def approx_top_cited(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Cited ids holding more than ``share`` of all non-NULL citation edges.

    Counts are combined on the map side and are exact, which meets any
    approximation bound; only ids above the share are kept.
    """
    edges = C.inspire_references(inspire_stored(spark, root, materialize=True)).where(
        F.col("ref_id").isNotNull()
    )
    total = edges.count()
    counts = edges.groupBy("ref_id").agg(F.count(F.lit(1)).alias("n_edges_est"))
    return counts.where(F.col("n_edges_est") > F.lit(share * total))
