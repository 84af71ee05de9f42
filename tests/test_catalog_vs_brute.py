"""The Spark loads agree row for row with a plain-Python parse of the pages."""

from collections import Counter

import pytest

import brute
from conftest import data_root
from scriptorium.plans import arxiv as A
from scriptorium.plans import inspire as P

SETS = ["sf0.001", "odd", "sf0.01"]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=SETS)
def case(request):
    root = data_root(request.param)
    return root, brute.inspire_catalog(root), brute.arxiv_catalog(root)


def test_inspire_papers(spark, case):
    root, (papers, _, _, _), _ = case
    assert bag(P.inspire_papers_table(spark, root)) == Counter(papers)


def test_inspire_authors(spark, case):
    root, (_, authors, _, _), _ = case
    assert bag(P.inspire_author_rows(spark, root)) == Counter(authors)


def test_inspire_references(spark, case):
    root, (_, _, refs, _), _ = case
    assert bag(P.inspire_reference_edges(spark, root)) == Counter(refs)


def test_dry_run(spark, case):
    root, (_, _, _, report), _ = case
    got = Counter(
        ((r.fetched_at, r.chain, r.page_seq, r.pos), r.id, r.disposition)
        for r in P.inspire_dry_run_report(spark, root).collect()
    )
    want = Counter(
        ((o[0].replace(tzinfo=None), o[1], o[2], o[3]), pid, d) for o, pid, d in report
    )
    assert got == want


def test_arxiv_papers(spark, case):
    root, _, (papers, _) = case
    assert bag(A.arxiv_papers_table(spark, root)) == Counter(papers)


def test_arxiv_authors(spark, case):
    root, _, (_, authors) = case
    assert bag(A.arxiv_author_rows(spark, root)) == Counter(authors)


def test_load_equals_view_and_is_idempotent(spark, case, tmp_path):
    root, (papers, _, _, _), _ = case
    path = str(tmp_path / "cat")
    first = bag(P.inspire_catalog_load(spark, root, catalog_path=path))
    again = bag(P.inspire_catalog_load(spark, root, catalog_path=path))
    assert first == Counter(papers) == again


def test_incremental_equals_full(spark, case, tmp_path):
    root, (papers, _, _, _), (apapers, _) = case
    for cutoff in ["2025-01-05T00:00:00Z", "2025-06-01T00:00:00Z"]:
        got = bag(P.inspire_incremental_load(spark, root, cutoff=cutoff, catalog_path=str(tmp_path / cutoff)))
        assert got == Counter(papers)
    got = bag(A.arxiv_incremental_load(spark, root, catalog_path=str(tmp_path / "ax")))
    assert got == Counter(apapers)
