"""Landed OAI-PMH responses: one row per HTTP response.

Columns: chain, page_seq, fetched_at, request_url, http_status, retry_after,
xml.  Rows equal in (chain, fetched_at, page_seq) are copies of one landed
response.  The raw XML is never shuffled: duplicates are removed on the narrow
rows derived from each page, after the parse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas

PAGE_KEY = ["chain", "page_seq", "fetched_at"]

# Name of the document element (1) and its local part (2), after an optional
# declaration and comments.
_ROOT = r"^\s*(?:<\?xml[^>]*\?>\s*)?(?:<!--(?s:.*?)-->\s*)*<((?:[A-Za-z_][\w.-]*:)?([A-Za-z_][\w.-]*))"
# Where markup-like text may stand that is none.
_ASIDE = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"
# Bytes at either end of a body that hold its first and last tag, as a rule.
_EDGE = 512


def root_element(xml: Column) -> Column:
    """Local name of the document element, ``''`` when there is none."""
    return F.regexp_extract(xml, _ROOT, 2)


def _ends_plainly(xml: Column) -> Column:
    """The body ends with the end tag of its document element, and no other end tag
    starts like it.

    Works on bytes: only the search for another end tag passes over the whole body,
    and nothing counts its characters.
    """
    raw = xml.cast("binary")
    tail = F.substring(raw, -_EDGE, _EDGE).cast("string")
    root = F.regexp_extract(F.substring(raw, 1, _EDGE).cast("string"), _ROOT, 1)
    last, end = (F.regexp_extract(tail, r"(</[^\s<>/]+)\s*>\s*\z", group) for group in (0, 1))
    before = F.substring(raw, F.lit(1), F.octet_length(xml) - F.octet_length(last))
    return (end == F.concat(F.lit("</"), root)) & ~F.contains(before, end.cast("binary"))


def ends_with_root(xml: Column) -> Column:
    """Only white space, comments and processing instructions follow the document
    element.  ``from_xml`` stops reading at its end tag, so it accepts anything
    behind it.  The element must not hold another one of its own name."""
    # nearly every response ends plainly, and the full check takes as long as parsing
    return _ends_plainly(xml) | _nothing_follows_root(xml)


def _nothing_follows_root(xml: Column) -> Column:
    """:func:`ends_with_root` for any body, by searching all of it."""
    body = F.when(xml.contains("<!"), F.regexp_replace(xml, _ASIDE, "")).otherwise(xml)
    end = F.concat(F.lit("</"), F.regexp_extract(xml, _ROOT, 1))
    before = F.call_function("substring_index", body, end, F.lit(1))
    rest = F.regexp_replace(F.substring(body, F.length(before) + 1, F.length(body)), r"(?s)<\?.*?\?>", "")
    return F.when(rest != "", rest.rlike(r"^</[^<>]*>\s*$")).otherwise(
        F.regexp_replace(body, r"(?s)<\?.*?\?>", "").rlike(r"^\s*<[^<]*/>\s*$")  # one empty element
    )


def is_list_request(url: Column) -> Column:
    return url.contains("verb=ListRecords")


def is_record_request(url: Column) -> Column:
    return url.contains("verb=GetRecord")


def parse(xml: Column, schema: str) -> Column:
    """``from_xml`` with the fixed options of this library.  A body that goes on
    after its document element is corrupt, like one that breaks off."""
    whole = F.when(xml.isNull() | ends_with_root(xml), xml).otherwise(F.lit("<"))
    return F.from_xml(whole, schema, schemas.XML_OPTIONS)


def parsed_pages(pages: DataFrame, schema: str, *keep: str) -> DataFrame:
    """Parse each page body once into column ``page``.

    The parse sits behind ``explode(array(...))`` so that filter pushdown does
    not duplicate the ``from_xml`` call in the optimized plan.
    """
    cols = [*PAGE_KEY, *keep]
    return pages.select(*cols, F.explode(F.array(parse(F.col("xml"), schema))).alias("page"))


def computed(df: DataFrame, *cols: Column) -> DataFrame:
    """``df.select(*cols)`` evaluated once per row.

    The columns come out of a generator, so a later filter on them cannot be
    pushed below it, which would copy costly expressions (XML parsing,
    higher-order functions over MARC fields) into the filter.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def ok_list_pages(pages: DataFrame) -> DataFrame:
    """HTTP 200 ListRecords responses (not yet checked for well-formedness)."""
    return pages.where((F.col("http_status") == 200) & is_list_request(F.col("request_url")))


def list_records(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per record element of well-formed ListRecords pages.

    Adds ``pos`` (1-based position in the page) and ``record``.
    """
    good = parsed.where(
        F.col("page._corrupt_record").isNull() & F.col("page.ListRecords").isNotNull()
    )
    return good.select(
        *PAGE_KEY,
        *keep,
        F.posexplode(F.col("page.ListRecords.record")).alias("pos0", "record"),
    ).select(*PAGE_KEY, *keep, (F.col("pos0") + 1).cast("int").alias("pos"), "record")


def arrival(c_fetched: str = "fetched_at") -> Column:
    """Arrival order of a record: (fetched_at, chain, page_seq, pos)."""
    return F.struct(
        F.col(c_fetched).alias("fetched_at"),
        F.col("chain").alias("chain"),
        F.col("page_seq").alias("page_seq"),
        F.col("pos").alias("pos"),
    )


# Saved responses named ``<chain>__<page_seq>.xml`` (any folder layout).
_FILE_NAME = r"^(.*)__([0-9]+)\.xml$"


def scan_files(spark, path: str, status: int = 200, request: str = "verb=ListRecords") -> DataFrame:
    """Landed-page rows from saved XML response files, one row per file.

    ``chain`` and ``page_seq`` come from the file name ``<chain>__<n>.xml``;
    ``fetched_at`` is the file's modification time.  The body is read whole
    (``wholetext``), never split into lines.  ``request`` is the request that
    the files answer; loads take rows of ``verb=ListRecords``.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("xml"),
        F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    return raw.select(
        F.regexp_extract("name", _FILE_NAME, 1).alias("chain"),
        F.regexp_extract("name", _FILE_NAME, 2).cast("bigint").alias("page_seq"),
        "fetched_at",
        F.lit(request).alias("request_url"),
        F.lit(status).alias("http_status"),
        F.lit(None).cast("string").alias("retry_after"),
        "xml",
    ).where(F.col("chain") != "")
