"""Jobs derived from the catalog agree with plain-Python versions of their rules."""

import math
import re
import unicodedata
from collections import Counter, defaultdict, deque

import numpy as np
import pytest

import brute
from conftest import data_root
from scriptorium.plans import approx, corpus, graph, inspire, lookups, stats

SETS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=SETS)
def cat(request):
    root = data_root(request.param)
    papers, authors, refs, report = brute.inspire_catalog(root)
    apapers, aauthors = brute.arxiv_catalog(root)
    requests = brute.rows(root, "catalog_requests")
    return dict(root=root, papers=papers, authors=authors, refs=refs, report=report,
                apapers=apapers, aauthors=aauthors, ids={p[0] for p in papers},
                requested={r["paper_id"] for r in requests})


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_citation_counts(spark, cat):
    by = defaultdict(list)
    for i, r in cat["refs"]:
        if r is not None:
            by[r].append(i)
    want = Counter((r, len(c), len({i for i in c if i != r}), r in cat["ids"]) for r, c in by.items())
    assert bag(stats.citation_counts(spark, cat["root"])) == want


def n_citing(cat):
    by = defaultdict(set)
    for i, r in cat["refs"]:
        if r is not None and r != i:
            by[r].add(i)
    return {p[0]: len(by.get(p[0], ())) for p in cat["papers"]}


def test_top_cited(spark, cat):
    n = n_citing(cat)
    title = {p[0]: p[3] for p in cat["papers"]}
    order = sorted(n, key=lambda i: (-n[i], i.encode()))[:100]
    want = [(k + 1, i, title[i], n[i]) for k, i in enumerate(order)]
    got = [tuple(r) for r in stats.top_cited_papers(spark, cat["root"]).orderBy("rank").collect()]
    assert got == want


def test_author_citation_summary(spark, cat):
    n, papers = n_citing(cat), defaultdict(set)
    for first, last, paper in cat["authors"]:
        papers[(last, first)].add(paper)
    want = Counter()
    for name, own in papers.items():
        cites = sorted((n[p] for p in own), reverse=True)
        h = sum(c > k for k, c in enumerate(cites))
        want[(*name, len(own), sum(cites), cites[0], h)] += 1
    assert bag(stats.author_citation_summary(spark, cat["root"])) == want


def test_related_papers(spark, cat):
    title, cited, together = {p[0]: p[3] for p in cat["papers"]}, defaultdict(set), defaultdict(Counter)
    for i, r in cat["refs"]:
        if r in cat["ids"] and r != i:
            cited[i].add(r)
    for refs in cited.values():
        for a in refs:
            together[a].update(refs - {a})
    want = Counter()
    for a, others in together.items():
        for k, b in enumerate(sorted(others, key=lambda b: (-others[b], b.encode()))[:10]):
            want[(a, k + 1, b, title[b], others[b])] += 1
    assert bag(stats.related_papers(spark, cat["root"])) == want


def test_arxiv_papers_of_published_files(spark, cat):
    names = {r.id for r in corpus.mirror_pdf_manifest(spark, cat["root"]).collect()}
    want = Counter(tuple(p) for p in cat["apapers"] if p[0].replace("/", "") in names)
    assert bag(lookups.lookup_arxiv_papers(spark, cat["root"])) == want


def test_reference_quality(spark, cat):
    edges = defaultdict(list)
    for i, r in cat["refs"]:
        edges[i].append(r)
    want = Counter()
    for p in cat["papers"]:
        e = edges.get(p[0], [])
        want[(p[0], len(e), sum(r is None for r in e), sum(r is not None and r not in cat["ids"] for r in e),
              sum(r == p[0] for r in e), len(e) - len(set(e)))] += 1
    assert bag(stats.reference_quality(spark, cat["root"])) == want


def test_author_paper_counts(spark, cat):
    rows, papers = Counter(), defaultdict(set)
    for f, l, pid in cat["authors"]:
        rows[(l, f)] += 1
        papers[(l, f)].add(pid)
    want = Counter((l, f, len(papers[(l, f)]), n) for (l, f), n in rows.items())
    assert bag(stats.author_paper_counts(spark, cat["root"])) == want


def test_coauthor_pairs(spark, cat):
    names = defaultdict(set)
    for f, l, pid in cat["authors"]:
        names[pid].add((l, f))
    w = Counter()
    for ns in names.values():
        s = sorted(ns, key=lambda t: (t[0].encode(), t[1].encode()))
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                w[s[i] + s[j]] += 1
    want = Counter(k + (v,) for k, v in w.items())
    assert bag(stats.coauthor_pairs(spark, cat["root"])) == want


def test_papers_per_month(spark, cat):
    want = Counter()
    for src, ps, di in (("inspire", cat["papers"], 4), ("arxiv", cat["apapers"], 3)):
        for p in ps:
            want[(src, None if p[di] is None else p[di][:7])] += 1
    assert bag(stats.papers_per_month(spark, cat["root"])) == Counter(k + (v,) for k, v in want.items())


def test_category_pairs_and_affiliations(spark, cat):
    pairs = Counter()
    for p in cat["apapers"]:
        cs = sorted(set(t for t in re.split(r"\s+", p[5] or "") if t), key=str.encode)
        for i in range(len(cs)):
            for j in range(i + 1, len(cs)):
                pairs[(cs[i], cs[j])] += 1
    assert bag(stats.category_pair_counts(spark, cat["root"])) == Counter(k + (v,) for k, v in pairs.items())
    rows, papers = Counter(), defaultdict(set)
    for f, l, a, pid in cat["aauthors"]:
        if a:
            rows[a] += 1
            papers[a].add(pid)
    assert bag(stats.affiliation_paper_counts(spark, cat["root"])) == Counter((a, len(papers[a]), n) for a, n in rows.items())


def test_lookups(spark, cat):
    req = cat["requested"]
    assert bag(lookups.lookup_papers(spark, cat["root"])) == Counter(p for p in cat["papers"] if p[0] in req)
    arx = {p[0]: p for p in cat["apapers"]}
    want = Counter()
    for p in cat["papers"]:
        k = p[1][6:] if p[1] is not None and p[1].startswith("arXiv:") else p[1]
        a = arx.get(k)
        want[(p[0], p[1], a[0] if a else None, a[2] if a else None, a[5] if a else None)] += 1
    assert bag(lookups.link_inspire_arxiv(spark, cat["root"])) == want
    ins = {p[0]: p for p in cat["papers"]}
    want = Counter((i, r, ins[r][3] if r in ins else None, ins[r][4] if r in ins else None) for i, r in cat["refs"] if i in req)
    assert bag(lookups.references_of(spark, cat["root"])) == want
    want = Counter((r, i, ins[i][3], ins[i][4]) for i, r in cat["refs"] if r in req)
    assert bag(lookups.cited_by(spark, cat["root"])) == want
    want = Counter([("inspire", pid, f, l, None) for f, l, pid in cat["authors"] if pid in req]
                   + [("arxiv", pid, f, l, a) for f, l, a, pid in cat["aauthors"] if pid in req])
    assert bag(lookups.authors_of_papers(spark, cat["root"])) == want


def test_papers_by_author(spark, cat):
    last, first = "Vantorek", "Ilsa M."
    ids_i = {pid for f, l, pid in cat["authors"] if l == last and f == first}
    ids_a = {pid for f, l, a, pid in cat["aauthors"] if l == last and f == first}
    want = Counter([("inspire", p[0], p[3]) for p in cat["papers"] if p[0] in ids_i]
                   + [("arxiv", p[0], p[2]) for p in cat["apapers"] if p[0] in ids_a])
    assert bag(lookups.papers_by_author(spark, cat["root"], last, first)) == want
    ids_i = {pid for f, l, pid in cat["authors"] if l == last}
    got = bag(lookups.papers_by_author(spark, cat["root"], last, None))
    assert Counter(k for k in got if k[0] == "inspire") == Counter(("inspire", p[0], p[3]) for p in cat["papers"] if p[0] in ids_i)


def test_range_dois_coverage(spark, cat):
    def day(d):
        return d.split("T", 1)[0]

    want = Counter([("inspire", p[0], p[4]) for p in cat["papers"] if p[4] and "2025-03-01" <= day(p[4]) <= "2025-05-31"]
                   + [("arxiv", p[0], p[3]) for p in cat["apapers"] if p[3] and "2025-03-01" <= day(p[3]) <= "2025-05-31"])
    assert bag(lookups.records_in_range(spark, cat["root"])) == want
    ni, na = Counter(p[7] for p in cat["papers"] if p[7]), Counter(p[7] for p in cat["apapers"] if p[7])
    want = Counter((d, ni[d], na[d]) for d in set(ni) | set(na) if ni[d] + na[d] >= 2)
    assert bag(lookups.shared_dois(spark, cat["root"])) == want


def norm_title(t):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", t).lower()).strip()


def test_unlinked_title_matches(spark, cat):
    right = defaultdict(list)
    for p in cat["apapers"]:
        if p[2] is not None and norm_title(p[2]):
            right[norm_title(p[2])].append(p[0])
    want = Counter()
    for p in cat["papers"]:
        if p[1] is None and p[3] is not None and norm_title(p[3]):
            for a in right.get(norm_title(p[3]), []):
                want[(p[0], a, norm_title(p[3]))] += 1
    assert bag(lookups.unlinked_title_matches(spark, cat["root"])) == want


def test_dateless_and_decisions(spark, cat):
    assert bag(inspire.dateless_inspire_papers(spark, cat["root"])) == Counter((p[0],) for p in cat["papers"] if p[6] is None)
    per = defaultdict(Counter)
    for o, pid, d in cat["report"]:
        per[o[1]][d] += 1
    names = ["added", "already_stored", "deleted", "malformed", "off_subject", "withdrawn", "no_author"]
    want = Counter((c, sum(v.values()), *[v[n] for n in names]) for c, v in per.items())
    assert bag(inspire.subject_decisions_by_chain(spark, cat["root"])) == want


def citation_graph(cat):
    edges = {(i, r) for i, r in cat["refs"] if r is not None and r != i and r in cat["ids"]}
    return sorted(cat["ids"]), edges


def test_citation_components(spark, cat):
    nodes, edges = citation_graph(cat)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str.encode)] = min(ra, rb, key=str.encode)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    want = Counter()
    for members in groups.values():
        label = min(members, key=str.encode)
        for m in members:
            want[(m, label, len(members))] += 1
    assert bag(graph.citation_components(spark, cat["root"])) == want


def test_citation_pagerank(spark, cat):
    nodes, edges = citation_graph(cat)
    idx = {n: k for k, n in enumerate(nodes)}
    n, d = len(nodes), 0.85
    out = defaultdict(list)
    for a, b in edges:
        out[idx[a]].append(idx[b])
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[u] for u in range(n) if not out[u])
        new += d * dangling / n
        for u, vs in out.items():
            for v in vs:
                new[v] += d * r[u] / len(vs)
        done = np.abs(new - r).sum() < 1e-15
        r = new
        if done:
            break
    got = {row.id: row.rank for row in graph.citation_pagerank(spark, cat["root"]).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[k] - r[idx[k]]) for k in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_citing_closure(spark, cat):
    into = defaultdict(set)
    for i, r in cat["refs"]:
        if r is not None and r != i:
            into[r].add(i)
    want = Counter()
    for t in cat["requested"]:
        dist, q = {t: 0}, deque([t])
        while q:
            x = q.popleft()
            if dist[x] == 3:
                continue
            for y in into.get(x, ()):
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        for y, h in dist.items():
            if y != t and y in cat["ids"]:
                want[(t, y, h)] += 1
    assert bag(graph.citing_closure(spark, cat["root"])) == want


def coauthor_graph(cat):
    names = defaultdict(set)
    papers_of = defaultdict(set)
    for f, l, pid in cat["authors"]:
        names[pid].add((l, f))
        papers_of[(l, f)].add(pid)
    return names, papers_of


def test_coauthor_components_and_distance(spark, cat):
    names, papers_of = coauthor_graph(cat)
    comp = {}
    for start in papers_of:
        if start in comp:
            continue
        seen, q, ps = {start}, deque([start]), set()
        while q:
            x = q.popleft()
            for p in papers_of[x]:
                ps.add(p)
                for y in names[p]:
                    if y not in seen:
                        seen.add(y)
                        q.append(y)
        label = min(ps, key=str.encode)
        for x in seen:
            comp[x] = (label, len(seen), len(ps))
    want = Counter((l, f) + comp[(l, f)] for (l, f) in papers_of)
    assert bag(graph.coauthor_components(spark, cat["root"])) == want
    src = ("Vantorek", "Ilsa M.")
    dist = {}
    if src in papers_of:
        dist, q = {src: 0}, deque([src])
        while q:
            x = q.popleft()
            for p in papers_of[x]:
                for y in names[p]:
                    if y not in dist:
                        dist[y] = dist[x] + 1
                        q.append(y)
    assert bag(graph.coauthor_distance(spark, cat["root"])) == Counter((l, f, d) for (l, f), d in dist.items())


def test_approximations(spark, cat):
    n = sorted(n_citing(cat).values())
    for row in approx.approx_citation_percentiles(spark, cat["root"]).collect():
        target = math.ceil(row.p * len(n))
        ranks = [k + 1 for k, v in enumerate(n) if v == row.value]
        assert any(abs(k - target) <= 0.01 * len(n) for k in ranks)
    e = [r for i, r in cat["refs"] if r is not None]
    total, cnt = len(e), Counter(e)
    got = {r.ref_id: r.n_edges_est for r in approx.approx_top_cited(spark, cat["root"]).collect()}
    assert {r for r, c in cnt.items() if c > 0.001 * total} <= set(got)
    assert all(cnt[r] >= 0.0005 * total and abs(cnt[r] - v) <= 0.0005 * total for r, v in got.items())
    year_of = {}
    for p in cat["papers"]:
        d = p[6]
        year_of[p[0]] = d[:4] if d is not None and re.fullmatch(r"[0-9]{4}", d[:4] or "") else None
    names, papers = defaultdict(set), Counter(year_of.values())
    for f, l, pid in cat["authors"]:
        names[year_of[pid]].add((l, f))
    for r in approx.approx_distinct_authors_per_year(spark, cat["root"]).collect():
        assert r.n_papers == papers[r.year]
        assert abs(r.n_names_est - len(names[r.year])) <= 0.05 * len(names[r.year])


def shingle_set(text):
    toks = re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text).lower())
    return {" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)}
