"""Search documents and a word index over the papers of both sources."""

import posixpath

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import word_tokens
from .lookup_tables import LookupTables

#: Where BM25 stops rewarding more occurrences, and how much it discounts long texts.
K1, B = 1.2, 0.75


def merged_papers(inspire: DataFrame, arxiv: DataFrame, key: Column, n_citing: DataFrame) -> DataFrame:
    """One document per paper: each INSPIRE paper with the arXiv paper that ``key``
    names, and each arXiv paper that none names.

    ``n_citing`` has the citing papers of each ``ref_id``.  Values of the arXiv paper
    stand in where the INSPIRE paper has none.
    """
    counts = n_citing.select(F.col("ref_id").alias("id"), "n_citing")
    # papers that name none get a key that no arXiv id equals
    left = inspire.join(counts, "id", "left").select(F.coalesce(key, F.concat(F.lit("\0"), "id")).alias("k"), F.struct("*").alias("i"))
    both = left.join(arxiv.select(F.col("id").alias("k"), F.struct("*").alias("a")), "k", "full")

    def either(name: str) -> Column:
        own, other = (F.nullif(F.col(f"{side}.{name}"), F.lit("")) for side in "ia")
        return F.coalesce(own, other).alias(name)

    authors = F.when(F.size("i.authors") > 0, F.transform("i.authors", _name)).otherwise(F.transform("a.authors", _name))
    none = F.array()
    cited = F.array_sort(F.array_distinct(F.filter("i.references", lambda r: r.isNotNull())))
    return both.select(
        F.col("i.id").alias("inspire_id"),
        F.col("a.id").alias("arxiv_id"),
        either("title"),
        either("abstract"),
        either("doi"),
        F.coalesce(authors, none).alias("authors"),
        F.coalesce(cited, none).alias("cited_ids"),
        F.coalesce("i.n_citing", F.lit(0)).cast("bigint").alias("n_citing"),
    )


def _name(author: Column) -> Column:
    return F.struct(author["last_name"].alias("last_name"), author["first_name"].alias("first_name"))


def write_word_index(store: LookupTables, papers: DataFrame) -> None:
    """Write the word index of ``papers`` (source, id, title, abstract): a row for each
    distinct word of a paper, and the totals that scores need."""
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit("")))
    words = papers.select("source", "id", word_tokens(text).alias("words")).withColumn("length", F.size("words"))
    totals = words.agg(F.count(F.lit(1)).alias("papers"), F.avg("length").alias("mean_length"))
    totals.coalesce(1).write.parquet(posixpath.join(store.path, "word_totals"))
    each = words.select("source", "id", "length", F.explode("words").alias("word"))
    store.write("words", each.groupBy("word", "source", "id", "length").agg(F.count(F.lit(1)).alias("occurrences")))


def search(store: LookupTables, queries: list[str], k: int = 20) -> DataFrame:
    """The ``k`` papers that match each query best by BM25, from a written index.

    Only the rows of the queries' words are read.  Scores that agree in nine decimals
    are ordered by source and id.
    """
    spark = store.spark
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(word_tokens(F.col("query")))).alias("word"))
    hits = store.find("words", [r[0] for r in asked.select("word").distinct().collect()])
    totals = spark.read.parquet(posixpath.join(store.path, "word_totals")).first()
    holding = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))  # a row for each word asked for
    weights = asked.join(holding, "word").select(
        "query", "word", F.log(1 + (totals.papers - F.col("holding") + 0.5) / (F.col("holding") + 0.5)).alias("weight")
    )
    f = F.col("occurrences")
    norm = f + K1 * (1 - B) + K1 * B * F.col("length") / F.lit(totals.mean_length)
    scores = hits.join(F.broadcast(weights), "word").groupBy("query", "source", "id").agg(
        F.sum(F.col("weight") * (K1 + 1) * f / norm).alias("score")
    )
    order = Window.partitionBy("query").orderBy(F.desc(F.round("score", 9)), "source", "id")
    return scores.where(F.col("score") > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
