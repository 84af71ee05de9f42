"""Names of chunks, members and published objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Object URLs of the public mirror: everything through the last ``s3://`` of a
# listing line becomes this prefix.
PUBLIC_PREFIX = "https://s3.amazonaws.com/"

_CHUNK_KEY = r"arXiv_pdf_([0-9]+)_([0-9]+)\.tar$"


def basename(path: Column) -> Column:
    """Text after the last ``/`` (the whole text when there is none)."""
    return F.substring_index(path, "/", -1)


def strip_first_pdf(name: Column) -> Column:
    """``name`` with its first ``.pdf`` removed."""
    at = F.instr(name, ".pdf")
    return F.when(
        at > 0, F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 4, 1 << 30))
    ).otherwise(name)


def chunk_key(url: Column) -> Column:
    """``struct(group_id, part)``: the digit runs of ``arXiv_pdf_<g>_<p>.tar``
    ending the url, leading zeros kept; both NULL when it does not end so."""
    ok = url.rlike(_CHUNK_KEY)
    return F.struct(
        F.when(ok, F.regexp_extract(url, _CHUNK_KEY, 1)).alias("group_id"),
        F.when(ok, F.regexp_extract(url, _CHUNK_KEY, 2)).alias("part"),
    )


def public_url(line: Column) -> Column:
    return F.regexp_replace(line, r"^.*s3://", PUBLIC_PREFIX)


def quote_regex(text: str) -> str:
    """A regex matching ``text`` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
