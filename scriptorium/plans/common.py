"""Catalogs built from the landed pages of a tables folder."""

from pyspark.sql import DataFrame, SparkSession

from ..operators import arxiv as AX
from ..operators import inspire as IN
from ..session import materialize as _materialize
from ..sources.landed import PAGE_KEY
from ..sources.tables import read_table, spread


def inspire_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed INSPIRE responses, spread over the cluster for parsing."""
    return spread(read_table(spark, root, "inspire_pages"), *PAGE_KEY)


def arxiv_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed arXiv responses, spread over the cluster for parsing."""
    return spread(read_table(spark, root, "arxiv_pages"), *PAGE_KEY)


def inspire_classified(spark: SparkSession, root: str) -> DataFrame:
    return IN.classify(IN.list_records(inspire_pages(spark, root)))


def inspire_stored(spark: SparkSession, root: str, materialize: bool = False) -> DataFrame:
    """Nested INSPIRE catalog rows as a load of every landed page gives them.

    ``materialize`` writes them once to the checkpoint folder, for jobs that
    pass over the catalog several times; the pages are then parsed only once.
    """
    df = IN.first_accepted(inspire_classified(spark, root))
    return _materialize(df) if materialize else df


def arxiv_stored(spark: SparkSession, root: str, materialize: bool = False) -> DataFrame:
    """Nested arXiv catalog rows as a load of every landed page gives them."""
    df = AX.first_arrival(AX.classify(AX.list_records(arxiv_pages(spark, root))))
    return _materialize(df) if materialize else df
