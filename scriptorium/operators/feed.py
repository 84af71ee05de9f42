"""Keeps the INSPIRE catalog in line with its feed.

Loads keep the first accepted version of a paper for good.  A synchronised
catalog holds the latest one instead: the latest arrival of an id decides, so a
corrected paper replaces the stored one, and a deleted or no longer accepted
paper goes, with its authors and references.

Beside the papers, a synchronised catalog records the arrival that decided about
each id, stored or not.  Pages may therefore be delivered again, late or in any
order: an arrival older than the recorded one changes nothing.
"""

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.landed import PAGE_KEY
from ..sources.tables import spread
from . import inspire as IN
from .catalog import INSPIRE, Catalog

DECISIONS = "decisions"


def latest_versions(classified: DataFrame) -> DataFrame:
    """``(id, ord, paper)`` of each id's latest arrival; ``paper`` is NULL when that
    is a delete notice or a record that the rules reject.

    A delete notice carries no record; its id is the end of its identifier.
    """
    notice = F.nullif(F.substring_index("identifier", ":", -1), F.lit(""))
    rows = classified.select(
        F.when(F.col("is_deleted"), notice).otherwise(F.col("id")).alias("id"),
        "ord",
        F.when(F.col("rejection").isNull(), IN.paper_row(F.col("parts"), F.col("datestamp"))).alias("paper"),
    ).where(F.col("id").isNotNull())
    latest = rows.groupBy("id").agg(F.max_by(F.struct("ord", "paper"), "ord").alias("r"))
    return latest.select("id", "r.ord", "r.paper")


def _decisions(catalog: Catalog, like: DataFrame) -> DataFrame:
    """The arrivals that decided so far; none for a catalog that was only loaded."""
    try:
        return catalog.spark.read.parquet(posixpath.join(catalog.path, DECISIONS))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.limit(0)


def sync_inspire(catalog: Catalog, pages: DataFrame, target: Catalog) -> Catalog:
    """Merge landed pages into the papers of ``catalog`` and write the result as the
    new snapshot ``target``; ``catalog`` stays as it is.

    References of other papers to removed ones stay.  Only ids that the pages decide
    about are joined; stored papers are read once and written once.
    """
    classified = IN.classify(IN.list_records(spread(pages, *PAGE_KEY)))
    arrived = materialize(latest_versions(classified))
    known = _decisions(catalog, arrived.select("id", "ord"))
    older = F.col("ord") <= F.col("known")
    newer = arrived.join(known.select("id", F.col("ord").alias("known")), "id", "left").where(
        F.col("known").isNull() | ~older
    ).drop("known")
    kept = catalog.stored(INSPIRE).join(newer.select("id"), "id", "left_anti")
    catalog.replace_into(INSPIRE, kept.unionByName(newer.where(F.col("paper").isNotNull()).select("paper.*")), target)
    decided = known.join(newer.select("id"), "id", "left_anti").unionByName(newer.select("id", "ord"))
    decided.write.mode("errorifexists").parquet(posixpath.join(target.path, DECISIONS))
    return target
