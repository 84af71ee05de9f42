"""arXiv-format records: paper rows and author rows.

There is no subject filter here: the harvested set already selects the
papers.  Delete notices are skipped, records without a metadata id are set
aside, and each id keeps its earliest arrival.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import first_token, strip_text, text_or_empty
from ..sources import landed

_ORD = "ord"


def list_records(pages: DataFrame) -> DataFrame:
    """Records of the 200 ListRecords responses: chain, page_seq, fetched_at,
    pos, status, identifier, datestamp, meta (the ``arXiv`` element)."""
    parsed = landed.parsed_pages(landed.ok_list_pages(pages), schemas.ARXIV_PAGE)
    return record_columns(landed.list_records(parsed))


def record_columns(records: DataFrame, *keep: str) -> DataFrame:
    """The header and payload columns of parsed ``record`` elements."""
    return records.select(
        *landed.PAGE_KEY,
        *keep,
        "pos",
        F.col("record.header._status").alias("status"),
        F.col("record.header.identifier").alias("identifier"),
        F.col("record.header.datestamp").alias("datestamp"),
        F.col("record.metadata.arXiv").alias("meta"),
    )


def metadata_id(meta: Column) -> Column:
    """The metadata id text; NULL when the element is absent or empty."""
    return F.nullif(F.get(meta.getField("id"), 0), F.lit(""))


def classify(records: DataFrame) -> DataFrame:
    return records.select(
        "*",
        metadata_id(F.col("meta")).alias("id"),
        F.col("status").eqNullSafe("deleted").alias("is_deleted"),
        landed.arrival().alias(_ORD),
    )


def _author(a: Column) -> Column:
    return F.struct(
        text_or_empty(a.getField("forenames")).alias("first_name"),
        text_or_empty(a.getField("keyname")).alias("last_name"),
        text_or_empty(a.getField("affiliation")).alias("affiliation"),
    )


def paper_row(meta: Column, identifier: Column, datestamp: Column) -> Column:
    """The stored paper with its authors inline.

    Only ``abstract`` is stripped and ``doi`` keeps its first token; the other
    texts are verbatim, ``''`` when missing and NULL when present but empty.
    """
    authors_el = F.get(meta.getField("authors"), 0)
    abstract = F.coalesce(strip_text(F.get(meta.getField("abstract"), 0)), F.lit(""))
    doi = F.coalesce(first_token(F.get(meta.getField("doi"), 0)), F.lit(""))
    return F.struct(
        metadata_id(meta).alias("id"),
        identifier.alias("oai_id"),
        text_or_empty(meta.getField("title")).alias("title"),
        datestamp.alias("datestamp"),
        abstract.alias("abstract"),
        text_or_empty(meta.getField("categories")).alias("categories"),
        text_or_empty(meta.getField("created")).alias("created"),
        doi.alias("doi"),
        text_or_empty(meta.getField("comments")).alias("comments"),
        F.transform(
            F.coalesce(authors_el.getField("author"), F.array().cast(_AUTHOR_LIST)), _author
        ).alias("authors"),
    )


_AUTHOR_LIST = "array<struct<keyname:array<string>,forenames:array<string>,affiliation:array<string>>>"


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("is_deleted") & F.col("id").isNotNull())


def first_arrival(classified: DataFrame) -> DataFrame:
    """One nested paper row per metadata id, from its earliest arrival."""
    rows = accepted(classified).select(
        "id", _ORD, paper_row(F.col("meta"), F.col("identifier"), F.col("datestamp")).alias("paper")
    )
    return rows.groupBy("id").agg(F.min_by("paper", _ORD).alias("paper")).select("paper.*")
