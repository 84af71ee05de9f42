"""Versions, announcements, harvest windows and works against plain Python."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from conftest import data_root

import brute
from scriptorium.plans import graph, harvest, lookups


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request):
    return data_root(request.param)


def deliveries(root):
    """(source, order, header fields, deleted, id, record) of every listed record."""
    for source in ("inspire", "arxiv"):
        for order, rec in brute.list_records(brute.rows(root, f"{source}_pages")):
            header = brute.kid(rec, "header")
            text = lambda n: getattr(brute.kid(header, n), "text", None)
            deleted = header.get("status") == "deleted"
            md = brute.kid(rec, "metadata")
            own = None if deleted or md is None else brute.kid(md, "record" if source == "inspire" else "arXiv")
            if deleted:
                pid = (text("identifier") or "").rsplit(":", 1)[-1] or None
            elif source == "inspire":
                pid = None if own is None else brute.control(own, "001")
            else:
                pid = None if own is None else getattr(brute.kid(own, "id"), "text", None)
            yield source, order, text("identifier"), text("datestamp"), deleted, pid, own


def content(source, own):
    if source == "inspire":
        return tuple(brute.marc_first(own, tag, "a") for tag in ("245", "520", "024"))
    abstract, doi = brute.kid(own, "abstract"), brute.kid(own, "doi")
    first = ((doi.text or "").split() if doi is not None else []) or [""]
    return brute.text_or_empty(own, "title"), brute.strip(abstract.text or "") if abstract is not None else "", first[0]


def test_catalog_history(spark, root):
    states = defaultdict(dict)
    for source, _, _, stamp, deleted, pid, own in deliveries(root):  # in order of arrival
        if pid and stamp is not None:
            states[source, pid][stamp] = (deleted, *((None,) * 3 if deleted else content(source, own)))
    want = []
    for key, own in states.items():
        rows = []
        for stamp in sorted(own, key=str.encode):
            if not rows or rows[-1][1] != own[stamp]:
                rows.append((stamp, own[stamp]))
        ends = [stamp for stamp, _ in rows[1:]] + [None]
        want += [(*key, k, stamp, end, *state) for k, ((stamp, state), end) in enumerate(zip(rows, ends), 1)]
    assert Counter(map(tuple, harvest.catalog_history(spark, root).collect())) == Counter(want)
    assert any(r[2] > 1 for r in want)


def test_announcements(spark, root):
    latest = {}
    for source, _, _, stamp, deleted, pid, own in deliveries(root):
        if source == "arxiv" and pid and stamp is not None and not deleted:
            latest[stamp, pid] = own
    want = []
    for (stamp, pid), own in latest.items():
        again = getattr(brute.kid(own, "updated"), "text", None)
        for k, category in enumerate(dict.fromkeys((brute.text_or_empty(own, "categories") or "").split())):
            section = "replacement" if again else "cross-list" if k else "new"
            want.append((stamp, category, pid, section, brute.text_or_empty(own, "title")))
    assert Counter(map(tuple, harvest.announcement_listing(spark, root).collect())) == Counter(want)


@pytest.mark.parametrize("n", [1, 20])
def test_balanced_windows(spark, root, n):
    latest = {}
    for source, _, identifier, stamp, *_ in deliveries(root):
        if identifier is not None:
            latest[source, identifier] = stamp
    got = defaultdict(list)
    for r in harvest.balanced_harvest_windows(spark, root, n).collect():
        got[r.source].append((r.from_date, r.until_date, r.n_records))
    for r in brute.rows(root, "harvest_sources"):
        first = date.fromisoformat(r["earliest_datestamp"][:10])
        stamps = [(s or "").split("T")[0] for (source, _), s in latest.items() if source == r["source"]]
        days = Counter(date.fromisoformat(s) for s in stamps if re.fullmatch(r"\d{4}-\d\d-\d\d", s) and date.fromisoformat(s) >= first)
        limit, begin, held, want = math.ceil(days.total() / n), first, 0, []
        for k in range((max(days) - first).days + 1):
            day = first + timedelta(k)
            if held and held + days[day] > limit:
                want.append((begin, day - timedelta(1), held))
                begin, held = day, 0
            held += days[day]
        assert sorted(got[r["source"]]) == [*want, (begin, max(days), held)]


def test_unified_works(spark, root):
    papers, arxiv = brute.inspire_catalog(root)[0], brute.arxiv_catalog(root)[0]
    keys = {("inspire", p[0]): [("a", re.sub("^arXiv:", "", p[1] or "")), ("d", brute.strip(p[7] or "").lower())] for p in papers}
    keys |= {("arxiv", p[0]): [("a", p[0]), ("d", brute.strip(p[7] or "").lower())] for p in arxiv}
    sharing, work = defaultdict(list), {}
    for record, own in keys.items():
        for key in own:
            if key[1]:
                sharing[key].append(record)
    for record in sorted(keys, key=lambda r: (r[0], r[1].encode())):
        todo = [record] if record not in work else []
        while todo:
            own = todo.pop()
            if own not in work:
                work[own] = ":".join(record)
                todo += [r for key in keys[own] for r in sharing[key]]
    sizes = Counter(work.values())
    assert Counter(map(tuple, graph.unified_works(spark, root).collect())) == Counter((*r, w, sizes[w]) for r, w in work.items())
    assert max(sizes.values()) > 1


def test_fulltext_citations(spark, root):
    papers, _, refs, _ = brute.inspire_catalog(root)
    stored = {p[0] for p in brute.arxiv_catalog(root)[0]}
    linked = {p[0]: re.sub("^arXiv:", "", p[1] or "") for p in papers}
    known = {(linked.get(a), linked.get(b)) for a, b in refs if linked.get(a) in stored and linked.get(b) in stored}
    form = r"(?:[0-9]{4}\.[0-9]{4,5}|[A-Za-z][A-Za-z.-]*/[0-9]{7})"
    want = set()
    for r in brute.rows(root, "pdf_texts"):
        own = re.sub(r"v[0-9]+$", "", r["path"].rsplit("/", 1)[-1].removesuffix(".pdf"))
        own = f"{own[:-7]}/{own[-7:]}" if own[:1].isalpha() else own
        if re.fullmatch(form, own):
            want |= {(own, x) for x in re.findall(rf"(?<![A-Za-z0-9_])arXiv:({form})(?![0-9])", r["text"] or "") if x != own}
    got = Counter(map(tuple, lookups.fulltext_citations(spark, root).collect()))
    assert want and got == Counter((a, b, b in stored, (a, b) in known) for a, b in want)
