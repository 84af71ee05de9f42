"""The metadata catalog: one nested table per source, five flat views.

Stored rows carry their children inline (INSPIRE: ``authors`` and
``references``; arXiv: ``authors``), so a paper and its child rows are always
written by the same task into the same file, and removing a paper with its
children is one anti join.  Loads append only ids not yet stored; deletes and
refreshes write a new snapshot folder and leave the input untouched.
"""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

INSPIRE = "inspire"
ARXIV = "arxiv"

_STORED = {INSPIRE: schemas.INSPIRE_STORED, ARXIV: schemas.ARXIV_STORED}


def inspire_papers(stored: DataFrame) -> DataFrame:
    return stored.select(*schemas.INSPIRE_PAPERS.fieldNames())


def inspire_authors(stored: DataFrame) -> DataFrame:
    a = stored.select(F.explode("authors").alias("a"), F.col("id").alias("paper_id"))
    return a.select("a.first_name", "a.last_name", "paper_id")


def inspire_references(stored: DataFrame) -> DataFrame:
    return stored.select("id", F.explode("references").alias("ref_id"))


def arxiv_papers(stored: DataFrame) -> DataFrame:
    return stored.select(*schemas.ARXIV_PAPERS.fieldNames())


def arxiv_authors(stored: DataFrame) -> DataFrame:
    a = stored.select(F.explode("authors").alias("a"), F.col("id").alias("paper_id"))
    return a.select("a.first_name", "a.last_name", "a.affiliation", "paper_id")


def flat_tables(inspire: DataFrame, arxiv: DataFrame) -> dict[str, DataFrame]:
    """The five catalog tables, in the fixed all-string layout."""
    return {
        "arxiv_papers": arxiv_papers(arxiv),
        "arxiv_authors": arxiv_authors(arxiv),
        "inspire_papers": inspire_papers(inspire),
        "inspire_authors": inspire_authors(inspire),
        "inspire_references": inspire_references(inspire),
    }


def new_papers(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose id is not stored yet (stored papers are never updated)."""
    return candidates.join(stored.select("id"), "id", "left_anti")


@dataclass
class Catalog:
    """A catalog folder holding ``inspire/`` and ``arxiv/`` nested tables."""

    spark: SparkSession
    path: str

    def _dir(self, source: str) -> str:
        return posixpath.join(self.path, source)

    def stored(self, source: str) -> DataFrame:
        """The stored nested rows of ``source``; empty when nothing is stored."""
        path = self._dir(source)
        try:
            return self.spark.read.schema(_STORED[source]).parquet(path)
        except Exception as exc:  # a catalog that was never written is empty
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], _STORED[source])

    def append(self, source: str, rows: DataFrame) -> None:
        """Append nested rows; one write per batch keeps parents and children together."""
        rows.select(*_STORED[source].fieldNames()).write.mode("append").parquet(self._dir(source))

    def replace_into(self, source: str, rows: DataFrame, target: "Catalog") -> "Catalog":
        """Write ``rows`` as the ``source`` table of a new snapshot ``target``."""
        rows.select(*_STORED[source].fieldNames()).write.mode("errorifexists").parquet(
            target._dir(source)
        )
        return target

    def tables(self) -> dict[str, DataFrame]:
        return flat_tables(self.stored(INSPIRE), self.stored(ARXIV))
