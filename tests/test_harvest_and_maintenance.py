"""Harvest bookkeeping and catalog maintenance against plain-Python versions."""

import re
from collections import Counter, defaultdict

import pytest

import brute
from conftest import data_root
from scriptorium.plans import harvest as H
from scriptorium.plans import maintenance as MT


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request):
    return data_root(request.param)


def naive(t):
    return t.replace(tzinfo=None)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def parsed(root, table):
    for p in brute.distinct_pages(brute.rows(root, table)):
        yield p, (brute.parse(p["xml"]) if p["http_status"] == 200 else None)


def test_page_status_and_resume(spark, root):
    want, chains = Counter(), defaultdict(list)
    for source in ("inspire", "arxiv"):
        for p, doc in parsed(root, f"{source}_pages"):
            if p["http_status"] != 200 or "verb=ListRecords" not in p["request_url"]:
                continue
            ok = doc is not None
            lr = brute.kid(doc, "ListRecords") if ok else None
            tok = brute.kid(lr, "resumptionToken") if lr is not None else None
            err = brute.kid(doc, "error") if ok else None
            token = (tok.text or None) if tok is not None else None
            row = (source, p["chain"], p["page_seq"], naive(p["fetched_at"]), ok,
                   len(brute.kids(lr, "record")) if lr is not None else 0, token if ok else None,
                   tok.get("cursor") if tok is not None else None, tok.get("completeListSize") if tok is not None else None,
                   err.get("code") if err is not None else None, ok and token is None)
            want[row] += 1
            chains[(source, p["chain"])].append((p["page_seq"], p["fetched_at"], row, p["request_url"]))
    assert bag(H.page_status(spark, root)) == want
    exp = Counter()
    for (source, chain), pages in chains.items():
        last = max(pages, key=lambda t: (t[0], t[1]))[2]
        first_url = min(pages, key=lambda t: (t[0], t[1]))[3]
        ok, token, code = last[4], last[6], last[9]
        if code == "noRecordsMatch" or (ok and token is None and code is None):
            state = "finished"
        elif code == "badResumptionToken":
            state = "restart"
        elif code is not None:
            state = "error"
        elif not ok:
            state = "refetch"
        else:
            state = "resume"
        m = re.search(r"[?&]from=([^&]*)", first_url)
        exp[(source, chain, state, token if state == "resume" else None, m.group(1) if m and m.group(1) else None)] += 1
    assert bag(H.resume_points(spark, root)) == exp


def test_invalid_responses(spark, root):
    want = Counter()
    for source in ("inspire", "arxiv"):
        for p, doc in parsed(root, f"{source}_pages"):
            reason = None
            if p["http_status"] != 200:
                reason = f"http_{p['http_status']}"
            elif not p["xml"]:
                reason = "empty"
            elif doc is None:
                reason = "unparsable"
            elif brute.kid(doc, "error") is not None:
                reason = "oai_" + brute.kid(doc, "error").get("code")
            if reason:
                want[(source, p["chain"], p["page_seq"], naive(p["fetched_at"]), reason,
                      p["retry_after"] if p["http_status"] == 503 else None)] += 1
    assert bag(H.invalid_responses(spark, root)) == want


def test_explode_and_redeliveries(spark, root):
    want = Counter()
    for source in ("inspire", "arxiv"):
        for p, doc in parsed(root, f"{source}_pages"):
            if doc is None:
                continue
            if brute.local(doc.tag) == "collection":
                rec = brute.kid(doc, "record")
                if rec is not None:
                    want[(source, p["chain"], p["page_seq"], naive(p["fetched_at"]), 1, None, None, False,
                          brute.control(rec, "001"), "GetRecord")] += 1
                continue
            lr = brute.kid(doc, "ListRecords")
            if lr is None:
                continue
            for i, rec in enumerate(brute.kids(lr, "record"), start=1):
                h = brute.kid(rec, "header")
                ident = brute.kid(h, "identifier")
                ds = brute.kid(h, "datestamp")
                md = brute.kid(rec, "metadata")
                if source == "inspire":
                    marc = brute.kid(md, "record") if md is not None else None
                    pid = brute.control(marc, "001") if marc is not None else None
                else:
                    meta = brute.kid(md, "arXiv") if md is not None else None
                    idel = brute.kid(meta, "id") if meta is not None else None
                    pid = idel.text if idel is not None and idel.text else None
                want[(source, p["chain"], p["page_seq"], naive(p["fetched_at"]), i,
                      ident.text if ident is not None else None, ds.text if ds is not None else None,
                      h.get("status") == "deleted", pid, "ListRecords")] += 1
    assert bag(H.explode_records(spark, root)) == Counter({k[:-1]: v for k, v in want.items()})
    per = defaultdict(list)
    for k in want.elements():
        if k[-1] != "ListRecords":
            continue
        pid = k[5].rsplit(":", 1)[-1] if k[7] else k[8]
        if pid is not None:
            per[(k[0], pid)].append(k)
    exp = Counter()
    for (source, pid), ds in per.items():
        if len(ds) >= 2:
            stamps = [d[6] for d in ds if d[6] is not None]
            exp[(source, pid, len(ds), sum(d[7] for d in ds), min(stamps) if stamps else None, max(stamps) if stamps else None)] += 1
    assert bag(H.record_redeliveries(spark, root)) == exp


def test_start_dates(spark, root):
    papers = brute.inspire_catalog(root)[0]
    apapers = brute.arxiv_catalog(root)[0]
    latest = {"inspire": max((p[4] for p in papers if p[4]), default=None),
              "arxiv": max((p[3] for p in apapers if p[3]), default=None)}
    want = Counter()
    for s in brute.rows(root, "harvest_sources"):
        lt = latest[s["source"]]
        want[(s["source"], lt.split("T", 1)[0] if lt else s["earliest_datestamp"])] += 1
    assert bag(H.harvest_start_dates(spark, root)) == want


def test_request_outcomes_and_delete(spark, root, tmp_path):
    papers, _, refs, _ = brute.inspire_catalog(root)
    stored = {p[0] for p in papers}
    fetched = {}
    for p, doc in parsed(root, "inspire_pages"):
        if not p["chain"].startswith("inspire:record:") or doc is None or brute.local(doc.tag) != "collection":
            continue
        rec = brute.kid(doc, "record")
        if rec is None:
            continue
        rid = int(p["chain"].rsplit(":", 1)[-1])
        if rid not in fetched or fetched[rid][0] < p["fetched_at"]:
            fetched[rid] = (p["fetched_at"], rec)
    reqs = sorted(brute.rows(root, "catalog_requests"), key=lambda r: (r["requested_at"], r["request_id"]))
    want = Counter()
    for r in reqs:
        removed, outcome = False, None
        if r["action"] == "delete":
            outcome = "deleted" if r["paper_id"] in stored else "absent"
            stored.discard(r["paper_id"])
        else:
            f = fetched.get(r["request_id"])
            if f is None:
                outcome = "fetch_failed"
            else:
                if r["action"] == "force_refresh":
                    removed = r["paper_id"] in stored
                    stored.discard(r["paper_id"])
                rec = f[1]
                pid = brute.control(rec, "001")
                holder = as_list_record(rec)
                decision, _ = brute.inspire_decision(holder)
                if pid is None:
                    outcome = "rejected"
                elif pid in stored:
                    outcome = "already_stored"
                elif decision == "added":
                    outcome = "added"
                    stored.add(pid)
                else:
                    outcome = "rejected"
        want[(r["request_id"], r["action"], r["paper_id"], removed, outcome)] += 1
    assert bag(MT.catalog_request_outcomes(spark, root, target_path=str(tmp_path / "after"))) == want
    deleted = {r["paper_id"] for r in brute.rows(root, "catalog_requests") if r["action"] == "delete"}
    assert bag(MT.delete_papers(spark, root, target_path=str(tmp_path / "del"))) == Counter(e for e in refs if e[0] not in deleted)


def as_list_record(marc):
    """Wrap a bare MARC record as a list record without header."""
    import xml.etree.ElementTree as ET

    rec = ET.Element("record")
    md = ET.SubElement(rec, "metadata")
    md.append(marc)
    return rec


def test_snapshot_roundtrip(spark, root, tmp_path):
    rows = MT.catalog_snapshot_roundtrip(spark, root, uri=str(tmp_path / "snap")).collect()
    assert {r.table_name for r in rows} == {"arxiv_papers", "arxiv_authors", "inspire_papers", "inspire_authors", "inspire_references"}
    assert all(r.identical for r in rows)
    papers, authors, refs, _ = brute.inspire_catalog(root)
    counts = {r.table_name: r.row_count for r in rows}
    assert (counts["inspire_papers"], counts["inspire_authors"], counts["inspire_references"]) == (len(papers), len(authors), len(refs))
