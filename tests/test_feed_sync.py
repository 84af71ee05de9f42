"""Synchronised catalogs and differences against a plain-Python replay of the feed."""

from collections import Counter

import pytest
from conftest import data_root
from pages import AUTHOR, THEORY, inspire_page, marc_record, pages_df
from pyspark.sql import functions as F

import brute
from scriptorium.operators import catalog as C
from scriptorium.operators import differences as D
from scriptorium.operators import feed as FD
from scriptorium.plans import maintenance as M
from scriptorium.sources.tables import read_table


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def tables(catalog):
    stored = catalog.stored(C.INSPIRE)
    return bag(C.inspire_papers(stored)), bag(C.inspire_authors(stored)), bag(C.inspire_references(stored))


def replay(root, until=None):
    """The papers, authors and references after each arrival in turn."""
    state = {}
    for order, rec in brute.list_records(brute.rows(root, "inspire_pages")):
        decision, pid = brute.inspire_decision(rec)
        if decision == "deleted":
            pid = (brute.kid(brute.kid(rec, "header"), "identifier").text or "").rsplit(":", 1)[-1]
        if pid:
            state.pop(pid, None)
            if decision == "added":
                state[pid] = brute.inspire_paper(rec)
    papers, authors, refs = zip(*state.values())
    return Counter(papers), Counter(a for x in authors for a in x), Counter(r for x in refs for r in x)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_sync_equals_replay_however_pages_come(spark, tmp_path, sf):
    root = data_root(sf)
    want = replay(root)
    assert bag(M.inspire_feed_sync(spark, root, target_path=str(tmp_path / "once"))) == want[0]
    assert tables(C.Catalog(spark, str(tmp_path / "once"))) == want
    # later pages first, then the others, then all again
    pages = read_table(spark, root, "inspire_pages")
    late = F.col("fetched_at") >= F.lit("2025-06-01").cast("timestamp")
    state = C.Catalog(spark, str(tmp_path / "none"))
    for k, part in enumerate((pages.where(late), pages.where(~late), pages)):
        state = FD.sync_inspire(state, part, C.Catalog(spark, str(tmp_path / str(k))))
    assert tables(state) == want


def test_deletions_returns_and_rejections(spark, tmp_path):
    def version(rid, title, *fields):
        return marc_record(rid, [("245", [("a", title)]), *fields])

    gone = '<record><header status="deleted"><identifier>oai:x:%s</identifier></header></record>'
    steps = [  # made-up deliveries, and the titles stored after each
        ([version("1", "a", THEORY, AUTHOR), version("2", "b", THEORY, AUTHOR)], {"1": "a", "2": "b"}),
        ([version("1", "a2", THEORY, AUTHOR), version("2", "b2", AUTHOR)], {"1": "a2"}),
        ([gone % "1", gone % "7", gone % ""], {}),
        ([version("1", "a3", THEORY, AUTHOR), version("2", "b3", THEORY, AUTHOR)], {"1": "a3", "2": "b3"}),
        ([version("1", "withdrawn or canceled", THEORY, AUTHOR), gone % "2", version("2", "b4", THEORY, AUTHOR)], {"2": "b4"}),
    ]
    bodies = [inspire_page(*records) for records, _ in steps]
    state = C.Catalog(spark, str(tmp_path / "none"))
    for k, (_, want) in enumerate(steps):
        state = FD.sync_inspire(state, pages_df(spark, bodies[: k + 1]), C.Catalog(spark, str(tmp_path / str(k))))
        assert {r.id: r.title for r in state.stored(C.INSPIRE).collect()} == want


def test_difference_names_and_carries_what_changed(spark, tmp_path):
    def rows(*papers):
        made = [(i, None, None, title, None, abstract, None, None, [("A", x) for x in names], refs) for i, title, abstract, names, refs in papers]
        return spark.createDataFrame(made, C.schemas.INSPIRE_STORED)

    old = rows(("1", "t", None, "ab", ["5", "5", None]), ("2", "t", None, "a", []), ("3", "t", None, "a", []), ("4", "t", "", "a", None), ("6", None, "t", "", []))
    new = rows(("1", "t", None, "ba", ["5", None, "5"]), ("2", "t", "", "a", ["1"]), ("4", "t", "", "aa", []), ("5", "t", None, "a", []), ("6", "t", None, "", []))
    written = D.write_difference(old, new, str(tmp_path / "difference"))
    assert {r.id: tuple(r)[1:5] for r in written.collect()} == {
        "2": ("changed", True, False, True), "3": ("removed", None, None, None), "4": ("changed", False, True, False),
        "5": ("added", None, None, None), "6": ("changed", True, False, False),
    }
    D.require_equal(D.apply_difference(old, written), new)
    with pytest.raises(ValueError):
        D.require_equal(old, new)
    assert D.compare(new, new).count() == 0


def test_snapshot_difference_covers_every_changed_paper(spark, tmp_path):
    root = data_root("sf0.01")
    got = {r.id: r.change for r in M.catalog_snapshot_diff(spark, root).collect()}
    pages = [p for p in brute.rows(root, "inspire_pages") if str(p["fetched_at"]) < "2025-06-01"]
    old = {}
    for _, rec in brute.list_records(pages):
        decision, pid = brute.inspire_decision(rec)
        if decision == "added":
            old.setdefault(pid, brute.inspire_paper(rec))
    new = {p[0]: p for p in replay(root)[0]}
    assert {k for k, v in got.items() if v == "removed"} == old.keys() - new.keys()
    assert {k for k, v in got.items() if v == "added"} == new.keys() - old.keys()
    changed = {k for k, v in got.items() if v == "changed"}
    assert {k for k in old.keys() & new.keys() if old[k][0] != new[k]} <= changed <= old.keys() & new.keys()
