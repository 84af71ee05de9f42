"""Search documents and ranked searches against plain Python."""

import math
import re
import unicodedata
from collections import Counter

import pytest
from conftest import data_root

import brute
from scriptorium.plans import search


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request):
    root = data_root(request.param)
    return root, brute.inspire_catalog(root)[:3], brute.arxiv_catalog(root)


def test_search_documents(spark, case):
    root, (papers, authors, refs), (arxiv, arxiv_authors) = case
    names, other_names, cited, citing = {}, {}, {}, {}
    for first, last, pid in authors:
        names.setdefault(pid, []).append((last, first))
    for first, last, _, pid in arxiv_authors:
        other_names.setdefault(pid, []).append((last, first))
    for pid, ref in refs:
        if ref is not None:
            cited.setdefault(pid, set()).add(ref)
            citing.setdefault(ref, set()).add(pid)
    by_id, linked, want = {p[0]: p for p in arxiv}, set(), {}
    for pid, arxiv_id, _, title, _, abstract, _, doi in papers:
        key = arxiv_id[6:] if (arxiv_id or "").startswith("arXiv:") else arxiv_id
        other = by_id.get(key)
        linked.add(key)
        want[pid, other and key] = (
            title or (other and other[2]) or None, abstract or (other and other[4]) or None, doi or (other and other[7]) or None,
            names.get(pid) or (other and other_names.get(key)) or [], sorted(cited.get(pid, ()), key=str.encode), len(citing.get(pid, set()) - {pid}),
        )
    for p in arxiv:
        if p[0] not in linked:
            want[None, p[0]] = (p[2] or None, p[4] or None, p[7] or None, other_names.get(p[0], []), [], 0)
    rows = search.search_documents(spark, root).collect()
    got = {(r[0], r[1]): (*r[2:5], [tuple(a) for a in r.authors], *r[6:]) for r in rows}
    assert len(rows) == len(want) and got == want


def test_searches_rank_like_a_scan(spark, case):
    root, (papers, _, _), (arxiv, _) = case
    split = lambda t: re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", t).lower())
    docs = {("inspire", p[0]): (p[3], p[5]) for p in papers} | {("arxiv", p[0]): (p[2], p[4]) for p in arxiv}
    words = {k: Counter(split(f"{t or ''} {a or ''}")) for k, (t, a) in docs.items()}
    mean = sum(x.total() for x in words.values()) / len(words)
    texts = ["black hole entropy", "Kähler moduli", "the THE the", "no-such-word-anywhere xqzzy"]
    want = []
    for text in texts:
        scores = Counter()
        for w in dict.fromkeys(split(text)):
            n = sum(w in own for own in words.values())
            for k, own in words.items():
                if w in own:
                    scores[k] += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * own[w] / (own[w] + 0.3 + 0.9 * own.total() / mean)
        top = sorted(scores, key=lambda k: (-round(scores[k], 9), k))[:20]
        want += [(text, rank, *k, docs[k][0], round(scores[k], 6)) for rank, k in enumerate(top, 1)]
    store = search.publish_word_index(spark, root)
    got = [(*r[:5], round(r.score, 6)) for r in search.search_papers(spark, root, texts, index=store.path).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and len(want) > 40
