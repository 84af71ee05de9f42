"""Fixed schemas for landed responses and catalog tables.

Nothing is inferred.  Repeatable XML elements are arrays even where only the
first one is used, because a scalar field would keep the last occurrence.
"""

from pyspark.sql import types as T

# Options for every ``from_xml`` call: prefixed names (``marc:record``) match
# their local names and text keeps its surrounding white space.
XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

TEXT = "array<string>"

# Indicators are not read by any rule, so the schema leaves them out.
MARC = (
    "struct<controlfield:array<struct<_tag:string,_VALUE:string>>,"
    "datafield:array<struct<_tag:string,"
    "subfield:array<struct<_code:string,_VALUE:string>>>>>"
)

ARXIV = (
    f"struct<id:{TEXT},created:{TEXT},updated:{TEXT},title:{TEXT},categories:{TEXT},"
    f"comments:{TEXT},doi:{TEXT},abstract:{TEXT},"
    f"authors:array<struct<author:array<struct<keyname:{TEXT},forenames:{TEXT},affiliation:{TEXT}>>>>>"
)

HEADER = f"struct<_status:string,identifier:string,datestamp:string,setSpec:{TEXT}>"

TOKEN = "struct<_VALUE:string,_cursor:string,_completeListSize:string>"

ERROR = "array<struct<_code:string,_VALUE:string>>"


def list_page(metadata: str | None) -> str:
    """Schema of a ListRecords response; ``metadata`` is the payload struct."""
    meta = f",metadata:{metadata}" if metadata else ""
    record = f"struct<header:{HEADER}{meta}>"
    return (
        f"struct<error:{ERROR},"
        f"ListRecords:struct<record:array<{record}>,resumptionToken:{TOKEN}>,"
        "_corrupt_record:string>"
    )


INSPIRE_PAGE = list_page(f"struct<record:{MARC}>")
ARXIV_PAGE = list_page(f"struct<arXiv:{ARXIV}>")
# Headers only: enough for record counts, delete notices and tokens.
HEADER_PAGE = list_page(None)
# A headerless single-record document (a MARC ``collection``).
SINGLE = f"struct<record:array<{MARC}>,_corrupt_record:string>"

LANDED_PAGES = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("page_seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("retry_after", T.StringType()),
        T.StructField("xml", T.StringType()),
    ]
)


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


ARXIV_PAPERS = _strings(
    "id", "oai_id", "title", "datestamp", "abstract", "categories", "created", "doi", "comments"
)
ARXIV_AUTHORS = _strings("first_name", "last_name", "affiliation", "paper_id")
INSPIRE_PAPERS = _strings(
    "id", "arxiv_id", "arxiv_category", "title", "datestamp", "abstract", "publication_date", "doi"
)
INSPIRE_AUTHORS = _strings("first_name", "last_name", "paper_id")
INSPIRE_REFERENCES = _strings("id", "ref_id")

CATALOG_TABLES = {
    "arxiv_papers": ARXIV_PAPERS,
    "arxiv_authors": ARXIV_AUTHORS,
    "inspire_papers": INSPIRE_PAPERS,
    "inspire_authors": INSPIRE_AUTHORS,
    "inspire_references": INSPIRE_REFERENCES,
}

# Stored form: one nested row per paper, children inline, so that a paper and
# its authors and references are always written in the same file.
INSPIRE_STORED = T.StructType(
    list(INSPIRE_PAPERS.fields)
    + [
        T.StructField("authors", T.ArrayType(_strings("first_name", "last_name"))),
        T.StructField("references", T.ArrayType(T.StringType())),
    ]
)
ARXIV_STORED = T.StructType(
    list(ARXIV_PAPERS.fields)
    + [T.StructField("authors", T.ArrayType(_strings("first_name", "last_name", "affiliation")))]
)

# Narrow page schemas for jobs that need only headers, ids or status.  The
# parser still reads the whole document, so malformed bodies are detected.
_CONTROL = "array<struct<_tag:string,_VALUE:string>>"
INSPIRE_ID_PAGE = list_page(f"struct<record:struct<controlfield:{_CONTROL}>>")
ARXIV_ID_PAGE = list_page(f"struct<arXiv:struct<id:{TEXT}>>")
SINGLE_ID = f"struct<record:array<struct<controlfield:{_CONTROL}>>,_corrupt_record:string>"
STATUS_PAGE = (
    f"struct<error:{ERROR},"
    f"ListRecords:struct<record:array<struct<header:struct<_status:string>>>,resumptionToken:{TOKEN}>,"
    "_corrupt_record:string>"
)
