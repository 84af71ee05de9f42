"""PDF corpus operators on small made-up archives and on the given tables."""

import io
import os
import tarfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from scriptorium.operators import corpus as CO
from scriptorium.plans import arxiv as A
from scriptorium.plans import corpus as P
from scriptorium.sources import archives as AR
from scriptorium.sources import listing as LS
from scriptorium.sources.pdftext import literal_strings
from scriptorium.streaming import corpus as SC


def tar_bytes(members):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tf:
        for name, data in members:
            if data is None:
                info = tarfile.TarInfo(name)
                info.type = tarfile.DIRTYPE
                tf.addfile(info)
            else:
                info = tarfile.TarInfo(name)
                info.size = len(data)
                tf.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def archives_df(spark, chunks):
    rows = [(path, datetime(2025, 1, 1), len(data), data) for path, data in chunks]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content binary")


def test_unpack_keeps_pdf_members_and_reports_bad_chunks(spark):
    good = tar_bytes([("1601", None), ("1601/a.pdf", b"%PDF-1"), ("1601/manifest.txt", b"x"), ("1601/b.pdf.part", b"")])
    unpacked = AR.unpack(archives_df(spark, [("s3://b/pdf/arXiv_pdf_1601_001.tar", good), ("s3://b/pdf/bad.tar", b"not a tar")]))
    got = sorted((r.pos, r.member, r.length, r.content) for r in AR.members(unpacked).collect())
    assert got == [(2, "1601/a.pdf", 6, b"%PDF-1"), (4, "1601/b.pdf.part", 0, b"")]
    assert [r.chunk_url for r in AR.unreadable(unpacked).collect()] == ["s3://b/pdf/bad.tar"]


def test_route_by_name_and_catalog(spark):
    files = spark.createDataFrame(
        [("c", 1, "9901/hep-th9901001.pdf"), ("c", 2, "9901/hep-ph9901001.pdf"), ("c", 3, "9901/math-ph9901001.pdf"),
         ("c", 4, "1601/1601.00001.pdf"), ("c", 5, "1601/1601.00001v2.pdf")],
        "chunk_url string, pos int, member string",
    )
    ids = spark.createDataFrame([("1601.00001",)], "id string")
    got = {r.pos: (r.paper_id, r.in_category, r.action) for r in CO.route(files, ids).collect()}
    assert got == {1: (None, True, "upload"), 2: (None, False, "drop"), 3: (None, False, "drop"),
                   4: ("1601.00001", True, "upload"), 5: ("1601.00001v2", False, "drop")}
    math = {r.pos: r.in_category for r in CO.route(files, ids, "math").collect()}
    assert math[3] is False
    assert {r.action for r in CO.route(files, ids, save_locally=True).where("in_category").collect()} == {"keep"}


def test_stamp_classification(spark):
    # made-up extracted texts
    texts = spark.createDataFrame(
        [("a", "arXiv:1601.00001v1  [hep-th]  1 Jan 2016\nbody"),
         ("b", "title\narXiv:1601.00002v1  [gr-qc]  1 Jan 2016\nsee arXiv:hep-th/9901001"),
         ("c", "no stamp here"), ("d", None), ("e", "XarXiv:1 [hep-th]\n  arXiv:2 [hep-thx]\n"),
         ("f", "\tarXiv:hep-th/9901001v1\t2 Jan 1999")],
        "path string, text string",
    ).withColumn("extracted_at", F.current_timestamp())
    got = {r.path: (r.has_stamp, r.in_category) for r in CO.classify_by_stamp(texts).collect()}
    assert got == {"a": (True, True), "b": (True, False), "c": (False, False), "d": (False, False),
                   "e": (True, False), "f": (True, True)}


def test_listing_rules(spark):
    lines = spark.createDataFrame(
        [(datetime(2025, 3, 1), 0, "2017-03-01 10:00  500  s3://arxiv/pdf/arXiv_pdf_1601_001.tar"),
         (datetime(2025, 3, 1), 1, "                          DIR   s3://arxiv/pdf/"),
         (datetime(2025, 3, 1), 2, ""),
         (datetime(2025, 3, 1), 3, "2017-03-01 10:00  9  s3://b/pdfs/1601.00001.pdf")],
        "listed_at timestamp, line_no bigint, line string",
    )
    m = LS.chunk_manifest(lines).collect()
    assert [(r.chunk_url, r.chunk_file) for r in m] == [("s3://arxiv/pdf/arXiv_pdf_1601_001.tar", "arXiv_pdf_1601_001.tar")]
    man = CO.mirror_manifest(lines).collect()
    assert [(r.url, r.id) for r in man] == [("https://s3.amazonaws.com/b/pdfs/1601.00001.pdf", "1601.00001")]
    objs = LS.objects(lines, "x").collect()
    assert [(r.line_no, r.size) for r in objs] == [(0, 500), (3, 9)]
    kinds = {r.kind: r["count"] for r in LS.non_objects(lines, "x").collect()}
    assert kinds == {"dir": 1, "blank": 1}


def test_closed_months_follow_ledger_order(spark):
    ledger = spark.createDataFrame(
        [(1, "s3://b/arXiv_pdf_9912_001.tar"), (2, "s3://b/arXiv_pdf_9912_002.tar"),
         (3, "s3://b/arXiv_pdf_0001_001.tar"), (4, "s3://b/arXiv_pdf_0002_001.tar")],
        "seq bigint, chunk_url string",
    )
    assert {r.group_id for r in CO.closed_groups(ledger).collect()} == {"9912", "0001"}
    assert {r.group_id for r in CO.closed_groups(ledger, include_all=True).collect()} == {"9912", "0001", "0002"}
    bad = ledger.unionByName(spark.createDataFrame([(5, "s3://b/other.tar")], "seq bigint, chunk_url string"))
    with pytest.raises(ValueError):
        CO.closed_groups(bad)


def test_publish_latest_wins_and_retries(spark, tmp_path):
    a = tar_bytes([("1601/1601.00001.pdf", b"old")])
    b = tar_bytes([("1601/1601.00001.pdf", b"new"), ("1601/1601.00002.pdf", b"two")])
    archives = archives_df(spark, [("s3://b/arXiv_pdf_1601_001.tar", a), ("s3://b/arXiv_pdf_1601_002.tar", b)])
    members = AR.members(AR.list_members(archives))
    ids = spark.createDataFrame([("1601.00001",), ("1601.00002",)], "id string")
    dest = str(tmp_path / "out") + "/"
    receipts = CO.publish(archives, CO.upload_plan(CO.route(members, ids), dest)).collect()
    assert len(receipts) == 3 and all(r.ok and r.attempts == 1 for r in receipts)
    assert open(dest + "1601.00001.pdf", "rb").read() == b"new"
    assert open(dest + "1601.00002.pdf", "rb").read() == b"two"

    calls = {}

    def flaky(uri):
        calls[uri] = calls.get(uri, 0) + 1
        if calls[uri] < 3 or "00002" in uri:
            raise OSError("made-up write failure for the test")
        return open(uri, "wb")

    dest2 = str(tmp_path / "flaky") + "/"
    os.makedirs(dest2)
    out = {r.dest_path: (r.ok, r.attempts) for r in CO.publish(archives, CO.upload_plan(CO.route(members, ids), dest2), flaky).collect()}
    assert out[dest2 + "1601.00002.pdf"] == (False, 3)
    assert out[dest2 + "1601.00001.pdf"][0] is True


def test_archives_are_never_shuffled_to_their_decisions(spark, tmp_path, monkeypatch):
    url = "s3://b/pdf/arXiv_pdf_1601_{:03}.tar"
    archives = archives_df(spark, [(url.format(k), tar_bytes([(f"1601/{k}.{n}.pdf", f"{k} {n}".encode()) for n in range(5)])) for k in range(30)])
    files = spark.range(30).selectExpr(  # every second member, and one that no archive holds
        f"format_string('s3://b/pdf/arXiv_pdf_1601_%03d.tar', id) chunk_url", "explode(array(1, 3, 9)) pos",
        f"concat('{tmp_path}/', id, '-', pos) dest_path", "'1601' month")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        chosen = AR.Choices(files)
        for rows in (AR.write_members(archives, chosen), AR.read_chosen(archives, chosen, "month")):
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        receipts = AR.write_members(archives, chosen).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {(r.pos, r.ok) for r in receipts} == {(1, True), (3, True), (9, False)} and len(receipts) == 90
    assert open(tmp_path / "7-3").read() == "7 2"
    got = {(r.chunk_url, r.pos, r.month, bytes(r.content)) for r in AR.read_chosen(archives, chosen, "month").collect()}
    assert got == {(url.format(k), p, "1601", f"{k} {p - 1}".encode()) for k in range(30) for p in (1, 3)}


def test_bundle_roundtrip(spark, tmp_path):
    files = spark.createDataFrame(
        [("1601", "a.pdf", "c1", 1, b"A1"), ("1601", "a.pdf", "c2", 1, b"A2"), ("1601", "b.pdf", "c1", 2, b"B"),
         ("1602", "c.pdf", "c3", 1, b"C")],
        "group_id string, basename string, chunk_url string, pos int, content binary",
    )
    dest = str(tmp_path) + "/"
    got = {r.group_id: (r.path, r.n_files) for r in AR.write_bundles(files, dest).collect()}
    assert got["1601"][1] == 2 and got["1602"][1] == 1
    assert sorted(AR.read_bundle(got["1601"][0])) == [("1601/a.pdf", b"A2"), ("1601/b.pdf", b"B")]
    again = {r.group_id: r.n_files for r in AR.write_bundles(files, dest).collect()}
    assert again == {"1601": 2, "1602": 1}
    assert sorted(AR.read_bundle(got["1601"][0])) == [("1601/a.pdf", b"A2"), ("1601/b.pdf", b"B")]


def brute_members(root):
    import pyarrow.parquet as pq

    out = []
    for r in pq.read_table(f"{root}/pdf_archives.parquet").to_pylist():
        try:
            with tarfile.open(fileobj=io.BytesIO(r["content"]), mode="r:*") as tf:
                rows = [(r["path"], i, m.name, m.size, tf.extractfile(m).read())
                        for i, m in enumerate(tf.getmembers(), start=1) if m.isfile() and ".pdf" in m.name]
            out.extend(rows)
        except tarfile.TarError:
            pass
    return out


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_unpack_and_route_match_python(spark, sf):
    root = data_root(sf)
    want = brute_members(root)
    assert Counter(tuple(r) for r in P.unpack_archives(spark, root).collect()) == Counter(want)
    ids = {r.id for r in A.arxiv_papers_table(spark, root).select("id").collect()}
    exp = Counter()
    for cu, pos, member, _, _ in want:
        base = member.rsplit("/", 1)[-1]
        if base[:1].isascii() and base[:1].isalpha():
            ok = base.startswith("hep-th") and base[6:7].isdigit()
            pid = None
        else:
            pid = base.replace(".pdf", "", 1)
            ok = pid in ids
        exp[(cu, pos, member, pid, ok, "upload" if ok else "drop")] += 1
    assert Counter(tuple(r) for r in P.route_pdf_files(spark, root).collect()) == exp


def test_text_converter():
    pdf = b"%PDF-1.5\nBT (Title \\(x\\)) Tj ET\nBT (arXiv:1601.00001v1  [hep-th]) Tj ET\n"
    assert literal_strings(pdf) == "Title (x)\narXiv:1601.00001v1  [hep-th]"
    with pytest.raises(ValueError):
        literal_strings(b"")


def test_corpus_sync_records_once(spark, tmp_path):
    root = data_root("sf0.01")
    dest = str(tmp_path / "corpus")
    first = P.pdf_corpus_sync(spark, root, dest_root=dest).collect()
    pending = {r.chunk_url for r in P.pending_chunks(spark, root).collect()}
    present = {r.path for r in spark.read.parquet(f"{root}/pdf_archives.parquet").select("path").collect()}
    assert {r.chunk_url for r in first} == pending & present
    top = spark.read.parquet(f"{root}/chunk_ledger.parquet").agg(F.max("seq")).first()[0]
    assert sorted(r.seq for r in first) == list(range(top + 1, top + 1 + len(first)))
    again = P.pdf_corpus_sync(spark, root, dest_root=dest).collect()
    assert again == []


def test_archives_are_unpacked_once_to_route_their_files(spark):
    plan = P.route_pdf_files(spark, data_root("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_unknown_storage_is_refused_before_the_job(spark):
    with pytest.raises(ValueError, match="ftp"):
        P.publish_pdf_files(spark, data_root("sf0.001"), dest="ftp://host/pdfs/")
    for prefix in ("/data/pdfs/", "file:/data/", "s3a://bucket/pdfs/"):
        AR.check_prefix(prefix)


def test_stream_tries_a_missing_chunk_again(spark, tmp_path):
    """A chunk that arrives after its listing line is published with the next
    batch, and does not replace a file from a later place."""
    url = "s3://b/pdf/arXiv_pdf_1601_00{}.tar"
    late = tar_bytes([("1601/1601.00001.pdf", b"from the first chunk"), ("1601/1601.00002.pdf", b"two")])
    there = tar_bytes([("1601/1601.00001.pdf", b"from the second chunk")])
    ids = spark.createDataFrame([("1601.00001",), ("1601.00002",)], "id string")
    ledger = spark.createDataFrame([(4, url.format(9))], "seq bigint, chunk_url string")
    landing, dest = str(tmp_path / "landing"), str(tmp_path / "corpus")

    def run(line_no, chunks):
        line = f"2025-01-01 00:00  1  {url.format(line_no)}"
        spark.createDataFrame([(datetime(2025, 1, 1), line_no, line)], SC.LISTING_SCHEMA).write.mode("append").parquet(landing)
        SC.stream_pdf_corpus(
            spark, landing, ledger, archives_df(spark, chunks), ids, dest, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return {(r.chunk_url, r.n_uploaded) for r in CO.read_run_ledger(spark, dest).collect()}

    second = (url.format(2), there)
    assert run(1, [second]) == set()
    assert [r.problem for r in CO.read_problems(spark, dest).collect()] == ["missing"]
    assert run(2, [second]) == {(url.format(2), 1)}
    assert run(3, [second, (url.format(1), late)]) == {(url.format(2), 1), (url.format(1), 2)}
    assert open(f"{dest}/pdfs/1601.00001.pdf", "rb").read() == b"from the second chunk"
    assert open(f"{dest}/pdfs/1601.00002.pdf", "rb").read() == b"two"


def test_all_months_are_bundled(spark, tmp_path):
    root = data_root("sf0.01")
    closed = {r.group_id: r.n_files for r in P.bundle_months(spark, root, str(tmp_path / "closed") + "/").collect()}
    every = {r.group_id: r for r in P.bundle_all_months(spark, root, str(tmp_path / "all") + "/").collect()}
    assert closed.items() <= {g: r.n_files for g, r in every.items()}.items() and len(every) > len(closed)
    for month, row in every.items():
        names = [name for name, _ in AR.read_bundle(row.path)]
        assert len(names) == row.n_files and all(n.startswith(f"{month}/") and n.endswith(".pdf") for n in names)


def test_a_month_that_comes_up_again_is_bundled_anew(spark, tmp_path):
    url = "s3://b/pdf/arXiv_pdf_{}.tar"
    chunks = [("1601_001", "1601/a.pdf"), ("1602_001", "1602/b.pdf"), ("1601_002", "1601/c.pdf"), ("1603_001", "1603/d.pdf")]
    routed = spark.createDataFrame([(url.format(c), 1, m, True) for c, m in chunks], "chunk_url string, pos int, member string, in_category boolean")
    archives = archives_df(spark, [(url.format(c), tar_bytes([(m, m.encode())])) for c, m in chunks])
    mirror = spark.createDataFrame([], "line string")
    landing, state, dest = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "out") + "/"
    seen = []
    for lines in ([1, 2], [3], [4]):
        spark.createDataFrame([(n, url.format(chunks[n - 1][0])) for n in lines], SC.LEDGER_SCHEMA).write.mode("append").parquet(landing)
        SC.stream_month_bundles(spark, landing, routed, archives, mirror, dest, state, str(tmp_path / "checkpoint")).awaitTermination()
        seen.append({r.group_id: r.n_files for r in SC.read_receipts(spark, state).collect()})
    assert seen == [{"1601": 1}, {"1601": 2, "1602": 1}, {"1601": 2, "1602": 1}]
    assert sorted(AR.read_bundle(f"{dest}1601.tbz")) == [("1601/a.pdf", b"1601/a.pdf"), ("1601/c.pdf", b"1601/c.pdf")]
