"""What the feeds delivered over time: versions of papers and daily announcements.

Datestamps order the states of a paper, not the times at which pages arrived, since
harvests repeat and overlap.  Of several deliveries with one datestamp the latest
arrival counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import marc as M
from ..functions.text import text_or_empty
from . import arxiv as AX

CONTENT = ("title", "abstract", "doi")


def _deliveries(classified: DataFrame, source: str, content: Column) -> DataFrame:
    """A delete notice carries no record; its id is the end of its identifier."""
    notice = F.nullif(F.substring_index("identifier", ":", -1), F.lit(""))
    return classified.select(
        F.lit(source).alias("source"),
        F.when(F.col("is_deleted"), notice).otherwise(F.col("id")).alias("paper_id"),
        "datestamp",
        "ord",
        F.col("is_deleted").alias("deleted"),
        F.when(~F.col("is_deleted"), content).alias("content"),
    ).where(F.col("paper_id").isNotNull() & F.col("datestamp").isNotNull())


def inspire_deliveries(classified: DataFrame) -> DataFrame:
    head = F.col("parts.head")
    fields = [M.marc_first(head, tag, "a").alias(c) for c, tag in zip(CONTENT, ("245", "520", "024"))]
    return _deliveries(classified, "inspire", F.struct(*fields))


def arxiv_deliveries(classified: DataFrame) -> DataFrame:
    paper = AX.paper_row(F.col("meta"), F.col("identifier"), F.col("datestamp"))
    return _deliveries(classified, "arxiv", F.struct(*(paper[c].alias(c) for c in CONTENT)))


def versions(deliveries: DataFrame) -> DataFrame:
    """One row per version of a paper, with the datestamps from which and up to which
    it was current.  States that follow each other with equal content are one version."""
    key = ["source", "paper_id"]
    states = deliveries.groupBy(*key, "datestamp").agg(F.max_by(F.struct("deleted", "content"), "ord").alias("s"))
    order = Window.partitionBy(*key).orderBy("datestamp")  # the deliveries of one paper
    changed = states.withColumn("before", F.lag("s").over(order)).where(F.col("before").isNull() | ~F.col("s").eqNullSafe(F.col("before")))
    return changed.select(
        *key,
        F.row_number().over(order).alias("version"),
        F.col("datestamp").alias("valid_from"),
        F.lead("datestamp").over(order).alias("valid_to"),
        "s.deleted",
        *(F.col(f"s.content.{c}").alias(c) for c in CONTENT),
    )


def announcements(classified: DataFrame) -> DataFrame:
    """Per datestamp and arXiv category the papers that are new, cross-listed or
    replaced, from each day's own record."""
    meta = F.col("meta")
    named = F.filter(F.split(F.coalesce(text_or_empty(meta["categories"]), F.lit("")), r"\s+"), lambda c: c != "")
    record = F.struct(
        F.array_distinct(named).alias("categories"),
        (F.coalesce(F.get(meta["updated"], 0), F.lit("")) != "").alias("updated"),
        text_or_empty(meta["title"]).alias("title"),
    )
    rows = AX.accepted(classified).where(F.col("datestamp").isNotNull()).select("datestamp", "id", "ord", record.alias("r"))
    each = rows.groupBy("datestamp", "id").agg(F.max_by("r", "ord").alias("r"))
    listed = each.select("datestamp", "id", "r.updated", "r.title", F.posexplode("r.categories").alias("place", "category"))
    section = F.when(F.col("updated"), "replacement").when(F.col("place") == 0, "new").otherwise("cross-list")
    return listed.select("datestamp", "category", "id", section.alias("section"), "title")
