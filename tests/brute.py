"""Independent single-process implementation of the catalog rules.

Parses landed pages with ``xml.etree`` row by row and applies the load rules
with plain Python, to check the Spark jobs on small tables.
"""

import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq


def local(tag):
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def kids(el, name):
    return [c for c in el if local(c.tag) == name]


def kid(el, name):
    k = kids(el, name)
    return k[0] if k else None


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct_pages(pages):
    seen, out = set(), []
    for p in pages:
        k = (p["chain"], p["page_seq"], p["fetched_at"])
        if k not in seen:
            seen.add(k)
            out.append(p)
    return out


def parse(xml):
    if xml is None or xml == "":
        return None
    try:
        return ET.fromstring(xml.encode("utf-8"))
    except ET.ParseError:
        return None


def list_records(pages, require_verb=True):
    """(ord, record element) for each record of each good ListRecords page."""
    out = []
    for p in distinct_pages(pages):
        if p["http_status"] != 200:
            continue
        if require_verb and "verb=ListRecords" not in p["request_url"]:
            continue
        doc = parse(p["xml"])
        if doc is None:
            continue
        lr = kid(doc, "ListRecords")
        if lr is None:
            continue
        for i, rec in enumerate(kids(lr, "record"), start=1):
            out.append(((p["fetched_at"], p["chain"], p["page_seq"], i), rec))
    out.sort(key=lambda t: t[0])
    return out


# --- INSPIRE -------------------------------------------------------------

def marc_of(rec):
    md = kid(rec, "metadata")
    return None if md is None else kid(md, "record")


def control(marc, tag):
    for c in kids(marc, "controlfield"):
        if c.get("tag") == tag:
            return c.text or ""
    return None


def fields(marc, tag):
    return [d for d in kids(marc, "datafield") if d.get("tag") == tag]


def sub_first(field, code):
    for s in kids(field, "subfield"):
        if s.get("code") == code:
            return s.text or ""
    return None


def marc_first(marc, tag, code):
    for f in fields(marc, tag):
        v = sub_first(f, code)
        if v is not None:
            return v
    return None


def strip(s):
    return re.sub(r"^\s+|\s+$", "", s)


def split_name(s):
    i = s.find(",")
    if i > 0:
        return (strip(s[i + 1:].split("\n")[0]), strip(s[:i]))
    return ("", strip(s))


def inspire_decision(rec):
    header = kid(rec, "header")
    if header is not None and header.get("status") == "deleted":
        return "deleted", None
    marc = marc_of(rec)
    if marc is None:
        return "malformed", None
    pid = control(marc, "001")
    if pid is None:
        return "malformed", None
    ok = any(
        (sub_first(f, "2"), sub_first(f, "a")) in (("INSPIRE", "Theory-HEP"), ("arXiv", "hep-th"))
        for f in fields(marc, "650")
    )
    if not ok:
        return "off_subject", pid
    if marc_first(marc, "245", "a") == "withdrawn or canceled":
        return "withdrawn", pid
    if not fields(marc, "100"):
        return "no_author", pid
    return "added", pid


def inspire_paper(rec):
    header = kid(rec, "header")
    marc = marc_of(rec)
    pid = control(marc, "001")
    f037 = fields(marc, "037")
    arx = f037[0] if f037 and sub_first(f037[0], "9") == "arXiv" else None
    date = None
    for tag, code in (("961", "x"), ("502", "d"), ("269", "c"), ("260", "c"), ("773", "d"), ("773", "y")):
        date = marc_first(marc, tag, code)
        if date is not None:
            break
    paper = (
        pid,
        sub_first(arx, "a") if arx is not None else None,
        sub_first(arx, "c") if arx is not None else None,
        marc_first(marc, "245", "a"),
        None if header is None else (kid(header, "datestamp").text if kid(header, "datestamp") is not None else None),
        marc_first(marc, "520", "a"),
        date,
        marc_first(marc, "024", "a"),
    )
    authors = []
    for f in fields(marc, "100")[:1] + fields(marc, "700"):
        a = sub_first(f, "a")
        if a is not None:
            authors.append(split_name(a) + (pid,))
    refs = []
    for f in fields(marc, "999"):
        for s in kids(f, "subfield"):
            if s.get("code") == "0":
                refs.append((pid, s.text if s.text else None))
    return paper, authors, refs


def inspire_catalog(root):
    stored = {}
    report = []
    for order, rec in list_records(rows(root, "inspire_pages")):
        d, pid = inspire_decision(rec)
        if d == "added" and pid in stored:
            d = "already_stored"
        if d not in ("deleted", "malformed") and pid in stored:
            d = "already_stored"
        report.append((order, pid, d))
        if d == "added":
            stored[pid] = inspire_paper(rec)
    papers = [v[0] for v in stored.values()]
    authors = [a for v in stored.values() for a in v[1]]
    refs = [r for v in stored.values() for r in v[2]]
    return papers, authors, refs, report


# --- arXiv ---------------------------------------------------------------

def text_or_empty(el, name):
    k = kid(el, name)
    if k is None:
        return ""
    return k.text if k.text else None


def arxiv_catalog(root):
    stored = {}
    for order, rec in list_records(rows(root, "arxiv_pages")):
        header = kid(rec, "header")
        if header.get("status") == "deleted":
            continue
        md = kid(rec, "metadata")
        meta = None if md is None else kid(md, "arXiv")
        if meta is None:
            continue
        idel = kid(meta, "id")
        pid = idel.text if idel is not None and idel.text else None
        if pid is None or pid in stored:
            continue
        abstract = kid(meta, "abstract")
        doi = kid(meta, "doi")
        dtoks = (doi.text or "").split() if doi is not None else []
        paper = (
            pid,
            kid(header, "identifier").text,
            text_or_empty(meta, "title"),
            kid(header, "datestamp").text,
            strip(abstract.text or "") if abstract is not None else "",
            text_or_empty(meta, "categories"),
            text_or_empty(meta, "created"),
            dtoks[0] if dtoks else "",
            text_or_empty(meta, "comments"),
        )
        authors = []
        auth = kid(meta, "authors")
        if auth is not None:
            for a in kids(auth, "author"):
                authors.append(
                    (text_or_empty(a, "forenames"), text_or_empty(a, "keyname"), text_or_empty(a, "affiliation"), pid)
                )
        stored[pid] = (paper, authors)
    return [v[0] for v in stored.values()], [a for v in stored.values() for a in v[1]]
