"""Text rules shared by both metadata sources."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space at either end of a string (\z, not $, so a final line
# break is stripped as well).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def text_or_empty(elements: Column) -> Column:
    """Text of the first element of a repeatable XML element.

    ``''`` when the element is missing, NULL when it is present but empty.
    """
    first = F.get(elements, 0)
    return F.when(elements.isNull() | (F.size(elements) == 0), F.lit("")).otherwise(
        F.nullif(first, F.lit(""))
    )


def strip_text(s: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(s, _EDGE_SPACE, "")


def first_token(s: Column) -> Column:
    """First white-space separated token; ``''`` when there is none."""
    return F.regexp_extract(s, r"(?U)\S+", 0)


def datestamp_day(s: Column) -> Column:
    """The day of an OAI datestamp: everything before the first ``T``."""
    return F.substring_index(s, "T", 1)


def split_name(s: Column) -> Column:
    """Split ``'Last, First'`` into ``struct(first_name, last_name)``.

    The split is at the first comma when the text before it is non-empty; the
    first name stops at the first line break and both parts are stripped, so a
    suffix stays in the first name.  Otherwise the whole text is the last name
    and the first name is ``''``.
    """
    comma = F.instr(s, ",")
    has_split = comma > 1
    before = F.substring_index(s, ",", 1)
    after = F.substring(s, comma + 1, 1 << 30)
    first = F.when(has_split, strip_text(F.substring_index(after, "\n", 1))).otherwise(F.lit(""))
    last = F.when(has_split, strip_text(before)).otherwise(strip_text(s))
    return F.struct(first.alias("first_name"), last.alias("last_name"))


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (Arrow-batched; NULL stays NULL)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


def normalize_title(s: Column) -> Column:
    """NFKC, lower case, white-space runs collapsed to one space, trimmed."""
    collapsed = F.regexp_replace(F.lower(nfkc(s)), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | \z", "")


def word_tokens(s: Column) -> Column:
    """Maximal runs of letters or digits after NFKC and lower-casing."""
    return F.regexp_extract_all(F.lower(nfkc(s)), F.lit(r"[\p{L}\p{N}]+"), 0)
