"""MARC field access as higher-order column expressions.

A MARC record is ``struct<controlfield, datafield>`` with ordered, repeatable
fields and subfields.  A subfield that is present but empty has a NULL
``_VALUE``; these helpers report it as ``''`` and reserve NULL for absence.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUBFIELDS = "array<struct<_code:string,_VALUE:string>>"
_DATAFIELDS = "array<struct<_tag:string,subfield:array<struct<_code:string,_VALUE:string>>>>"

# The default subject rule: (source $2, term $a) pairs that mark a theory paper.
THEORY_SUBJECTS = (("INSPIRE", "Theory-HEP"), ("arXiv", "hep-th"))

# Publication date paths, highest priority first: (tag, code).
PUBLICATION_DATE_PATHS = (
    ("961", "x"),
    ("502", "d"),
    ("269", "c"),
    ("260", "c"),
    ("773", "d"),
    ("773", "y"),
)


def datafields(marc: Column) -> Column:
    """All data fields, an empty array when there are none."""
    return F.coalesce(marc.getField("datafield"), F.array().cast(_DATAFIELDS))


def _subfields(field: Column) -> Column:
    return F.coalesce(field.getField("subfield"), F.array().cast(_SUBFIELDS))


def fields_with_tag(marc: Column, tag: str) -> Column:
    return F.filter(datafields(marc), lambda d: d.getField("_tag") == F.lit(tag))


def _value(sub: Column) -> Column:
    return F.coalesce(sub.getField("_VALUE"), F.lit(""))


def field_first(field: Column, code: str) -> Column:
    """First ``$code`` of one field: NULL if absent, ``''`` if empty."""
    sub = F.get(F.filter(_subfields(field), lambda s: s.getField("_code") == F.lit(code)), 0)
    return F.when(sub.isNotNull(), _value(sub))


def marc_all(marc: Column, tag: str, code: str) -> Column:
    """Every ``$code`` of every ``tag`` field in document order; empty ones NULL."""
    per_field = F.transform(
        fields_with_tag(marc, tag),
        lambda d: F.transform(
            F.filter(_subfields(d), lambda s: s.getField("_code") == F.lit(code)),
            lambda s: F.nullif(s.getField("_VALUE"), F.lit("")),
        ),
    )
    return F.flatten(per_field)


def marc_first(marc: Column, tag: str, code: str | None = None) -> Column:
    """First matching subfield over all fields with ``tag``, ignoring indicators.

    Without ``code`` it reads the control field ``tag``.  NULL when missing,
    ``''`` when present but empty.
    """
    if code is None:
        cf = F.get(
            F.filter(marc.getField("controlfield"), lambda c: c.getField("_tag") == F.lit(tag)), 0
        )
        return F.when(cf.isNotNull(), F.coalesce(cf.getField("_VALUE"), F.lit("")))
    per_field = F.transform(
        fields_with_tag(marc, tag),
        lambda d: F.filter(_subfields(d), lambda s: s.getField("_code") == F.lit(code)),
    )
    sub = F.get(F.flatten(per_field), 0)
    return F.when(sub.isNotNull(), _value(sub))


def split_fields(marc: Column) -> Column:
    """``struct(head, people, refs)``: the record with only its non-author,
    non-reference fields, with only its 100/700 fields, and with only its
    999 fields.  Rules then scan the small array they need instead of every
    field of a paper with hundreds of authors and references."""
    cf = marc.getField("controlfield")

    def part(keep):
        return F.struct(cf.alias("controlfield"), F.filter(datafields(marc), keep).alias("datafield"))

    def tag(d: Column) -> Column:
        return d.getField("_tag")

    return F.when(
        marc.isNotNull(),
        F.struct(
            part(lambda d: ~tag(d).isin("100", "700", "999")).alias("head"),
            part(lambda d: tag(d).isin("100", "700")).alias("people"),
            part(lambda d: tag(d) == F.lit("999")).alias("refs"),
        ),
    )


def has_field(marc: Column, tag: str) -> Column:
    return F.exists(datafields(marc), lambda d: d.getField("_tag") == F.lit(tag))


def has_control_field(marc: Column, tag: str) -> Column:
    return F.coalesce(
        F.exists(marc.getField("controlfield"), lambda c: c.getField("_tag") == F.lit(tag)),
        F.lit(False),
    )


def subject_matches(marc: Column, pairs=THEORY_SUBJECTS) -> Column:
    """Some 650 field has (first $2, first $a) equal to one of ``pairs``.

    Case-sensitive, and both halves must come from the same field.
    """

    def accepted(d: Column) -> Column:
        src, term = field_first(d, "2"), field_first(d, "a")
        ok = F.lit(False)
        for s, t in pairs:
            ok = ok | ((src == F.lit(s)) & (term == F.lit(t)))
        return (d.getField("_tag") == F.lit("650")) & F.coalesce(ok, F.lit(False))

    return F.exists(datafields(marc), accepted)


def publication_date(marc: Column, paths=PUBLICATION_DATE_PATHS) -> Column:
    """First present subfield along ``paths``; an empty one counts as present."""
    return F.coalesce(*[marc_first(marc, tag, code) for tag, code in paths])


def arxiv_reference(marc: Column) -> Column:
    """``struct(arxiv_id, arxiv_category)`` from the first 037 field if its $9 is arXiv."""
    first037 = F.get(fields_with_tag(marc, "037"), 0)
    is_arxiv = F.coalesce(field_first(first037, "9") == F.lit("arXiv"), F.lit(False))
    return F.struct(
        F.when(is_arxiv, field_first(first037, "a")).alias("arxiv_id"),
        F.when(is_arxiv, field_first(first037, "c")).alias("arxiv_category"),
    )


def author_names(marc: Column) -> Column:
    """First $a of the first 100 field, then of every 700 field; fields without $a dropped."""
    first100 = F.slice(fields_with_tag(marc, "100"), 1, 1)
    fields = F.concat(first100, fields_with_tag(marc, "700"))
    names = F.transform(fields, lambda d: field_first(d, "a"))
    return F.filter(names, lambda n: n.isNotNull())
