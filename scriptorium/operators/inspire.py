"""INSPIRE MARCXML records: acceptance rules, load decisions and paper rows.

A record is accepted when it is not a delete notice, carries a MARC record with
control field 001, has a theory subject pair in one 650 field, is not titled
exactly ``withdrawn or canceled`` and has a 100 (first author) field.  The
catalog keeps, per id, the earliest accepted arrival; an earlier rejected
version never blocks a later accepted one, and a stored id is never updated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import marc as M
from ..functions.text import split_name
from ..session import materialize
from ..sources import landed

WITHDRAWN_TITLE = "withdrawn or canceled"

DISPOSITIONS = (
    "added",
    "already_stored",
    "deleted",
    "malformed",
    "off_subject",
    "withdrawn",
    "no_author",
)

_ORD = "ord"


def list_records(pages: DataFrame) -> DataFrame:
    """Records of the 200 ListRecords responses, one row per record element.

    Columns: chain, page_seq, fetched_at, pos, status, identifier, datestamp,
    marc.  Copies of a landed page yield identical rows.
    """
    parsed = landed.parsed_pages(landed.ok_list_pages(pages), schemas.INSPIRE_PAGE)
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
        F.col("record.metadata.record").alias("marc"),
    )


def single_records(pages: DataFrame) -> DataFrame:
    """First record of each 200 GetRecord response (a MARC ``collection``).

    Same columns as :func:`list_records`; header columns are NULL.
    """
    ok = pages.where(
        (F.col("http_status") == 200)
        & landed.is_record_request(F.col("request_url"))
        & (landed.root_element(F.col("xml")) == "collection")
    )
    parsed = landed.parsed_pages(ok, schemas.SINGLE)
    first = F.get(F.col("page.record"), 0)
    return parsed.where(F.col("page._corrupt_record").isNull() & first.isNotNull()).select(
        *landed.PAGE_KEY,
        F.lit(1).alias("pos"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("identifier"),
        F.lit(None).cast("string").alias("datestamp"),
        first.alias("marc"),
    )


def classify(records: DataFrame) -> DataFrame:
    """Add the id, the acceptance checks and the arrival order ``ord``.

    The MARC record is replaced by its split form ``parts`` (head, author and
    reference fields), so each rule scans only the part it needs.  The checks
    come out of a generator, so the filter on them that follows cannot be
    pushed below and copy the higher-order expressions into itself.
    """
    keys = [c for c in records.columns if c != "marc"]
    split = records.select(*keys, M.split_fields(F.col("marc")).alias("parts"))
    head, people = F.col("parts.head"), F.col("parts.people")
    title = M.marc_first(head, "245", "a")
    flagged = landed.computed(
        split,
        *[F.col(c) for c in split.columns],
        M.marc_first(head, "001").alias("id"),
        F.col("status").eqNullSafe("deleted").alias("is_deleted"),
        M.subject_matches(head).alias("on_subject"),
        title.eqNullSafe(WITHDRAWN_TITLE).alias("is_withdrawn"),
        M.has_field(people, "100").alias("has_author"),
        landed.arrival().alias(_ORD),
    )
    return flagged.withColumn(
        "rejection",
        F.when(F.col("is_deleted"), "deleted")
        .when(F.col("parts").isNull() | F.col("id").isNull(), "malformed")
        .when(~F.col("on_subject"), "off_subject")
        .when(F.col("is_withdrawn"), "withdrawn")
        .when(~F.col("has_author"), "no_author"),
    )


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("rejection").isNull())


def paper_row(parts: Column, datestamp: Column) -> Column:
    """The stored paper: its columns plus its authors and references.

    ``parts`` is the split record of :func:`scriptorium.functions.marc.split_fields`.
    """
    head, people, refs = parts.getField("head"), parts.getField("people"), parts.getField("refs")
    ref = M.arxiv_reference(head)
    return F.struct(
        M.marc_first(head, "001").alias("id"),
        ref.getField("arxiv_id").alias("arxiv_id"),
        ref.getField("arxiv_category").alias("arxiv_category"),
        M.marc_first(head, "245", "a").alias("title"),
        datestamp.alias("datestamp"),
        M.marc_first(head, "520", "a").alias("abstract"),
        M.publication_date(head).alias("publication_date"),
        M.marc_first(head, "024", "a").alias("doi"),
        F.transform(M.author_names(people), split_name).alias("authors"),
        M.marc_all(refs, "999", "0").alias("references"),
    )


def first_accepted(classified: DataFrame) -> DataFrame:
    """One nested paper row per id, from its earliest accepted arrival.

    The payload is projected to the stored columns before the shuffle on
    ``id``, and ``min_by`` keeps partial aggregation on the map side, so a
    page landed twice or an id delivered often costs one row per task.
    """
    rows = accepted(classified).select(
        "id", _ORD, paper_row(F.col("parts"), F.col("datestamp")).alias("paper")
    )
    best = rows.groupBy("id").agg(F.min_by("paper", _ORD).alias("paper"))
    return best.select("paper.*")


def changed_since_stored(classified: DataFrame) -> DataFrame:
    """Stored papers whose latest version has another title, abstract or list
    of references (in any order) than the version that a load stores.

    The latest version is the last arrival with a MARC record that is no delete
    notice, accepted or not.  Both versions come out of one aggregate.
    """
    head = F.col("parts.head")
    version = F.struct(
        M.marc_first(head, "245", "a").alias("title"),
        M.marc_first(head, "520", "a").alias("abstract"),
        F.array_sort(M.marc_all(F.col("parts.refs"), "999", "0")).alias("references"),
        "datestamp",
    )
    versions = classified.where(~F.col("is_deleted") & F.col("parts").isNotNull() & F.col("id").isNotNull()).select(
        "id", _ORD, F.when(F.col("rejection").isNull(), F.col(_ORD)).alias("accepted"), version.alias("version")
    )
    both = versions.groupBy("id").agg(
        F.min_by("version", "accepted").alias("old"), F.max_by("version", _ORD).alias("new"), F.min("accepted").alias("accepted")
    )
    parts = ("title", "abstract", "references")
    changed = [(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))).alias(f"{c}_changed") for c in parts]
    return (
        both.where(F.col("accepted").isNotNull())
        .select("id", *changed, F.col("old.datestamp").alias("stored_datestamp"), F.col("new.datestamp").alias("latest_datestamp"))
        .where(" or ".join(f"{c}_changed" for c in parts))
    )


def dispositions(classified: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """What a load would do with each record, without writing anything.

    One row per distinct record position; the first rule that applies wins:
    deleted, malformed, already_stored (an earlier arrival of the id was
    accepted, or the id is in ``stored_ids``), off_subject, withdrawn,
    no_author, added.  The checks of each record are staged, because they are
    used twice.
    """
    checks = classified.select(*landed.PAGE_KEY, "pos", "id", "rejection", _ORD)
    narrow = materialize(checks.dropDuplicates([*landed.PAGE_KEY, "pos"]))
    firsts = (
        accepted(narrow).groupBy("id").agg(F.min(_ORD).alias("first_ord"))
    )
    if stored_ids is not None:
        firsts = firsts.join(
            stored_ids.select("id").distinct().withColumn("stored", F.lit(True)), "id", "full"
        )
    else:
        firsts = firsts.withColumn("stored", F.lit(False))
    # Rows without an id are decided without the join, so that delete notices
    # and malformed records do not all land in the task of the NULL key.
    keyed = narrow.where(F.col("id").isNotNull()).join(firsts, "id", "left")
    unkeyed = narrow.where(F.col("id").isNull()).select(
        "*", F.lit(None).alias("first_ord"), F.lit(None).cast("boolean").alias("stored")
    )
    both = keyed.unionByName(unkeyed)
    earlier = F.coalesce(F.col("stored"), F.lit(False)) | F.coalesce(
        F.col("first_ord") < F.col(_ORD), F.lit(False)
    )
    rej = F.col("rejection")
    disposition = (
        F.when(rej.isin("deleted", "malformed"), rej)
        .when(earlier, "already_stored")
        .when(rej.isNotNull(), rej)
        .otherwise("added")
    )
    return both.select(*landed.PAGE_KEY, "pos", "id", disposition.alias("disposition"))
