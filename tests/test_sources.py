"""File-based sources: saved responses, storage prefixes, set filters."""

import os

from pages import AUTHOR, THEORY, inspire_page, marc_record
import pytest
from pyspark.sql import functions as F

from scriptorium import schemas
from scriptorium.operators import inspire as IN
from scriptorium.operators import graph
from scriptorium.operators.catalog import Catalog
from scriptorium.operators.responses import in_set
from scriptorium.sources import archives, fetch, landed
from scriptorium.sources.listing import list_files


def test_scan_saved_responses(spark, tmp_path):
    d = tmp_path / "landed"
    d.mkdir()
    (d / "w1__0.xml").write_text(inspire_page(marc_record("1", [THEORY, AUTHOR]), token="t1"))
    (d / "w1__1.xml").write_text(inspire_page(marc_record("2", [THEORY, AUTHOR])))
    (d / "notes.txt").write_text("not a response")
    pages = landed.scan_files(spark, str(d))
    assert sorted((r.chain, r.page_seq) for r in pages.collect()) == [("w1", 0), ("w1", 1)]
    got = IN.first_accepted(IN.classify(IN.list_records(pages)))
    assert sorted(r.id for r in got.collect()) == ["1", "2"]


def test_list_files_prunes_content(spark, tmp_path):
    for name, size in (("a.pdf", 3), ("b.pdf", 5), ("c.txt", 1)):
        (tmp_path / name).write_bytes(b"x" * size)
    df = list_files(spark, str(tmp_path), "*.pdf")
    assert sorted((os.path.basename(r.path), r.length) for r in df.collect()) == [("a.pdf", 3), ("b.pdf", 5)]
    assert "content" not in df._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[-1]


def test_set_filter(spark):
    df = spark.createDataFrame([(["physics:hep-th", "physics:hep-ph"],), (["math"],), (None,)], f"s {schemas.TEXT}")
    assert [r.ok for r in df.select(in_set(F.col("s"), "physics:hep-th").alias("ok")).collect()] == [True, False, False]


def test_throttled_requests_are_repeated_without_limit():
    answers = [fetch.Response(503, None, {"Retry-After": "1"})] * 25 + [fetch.Response(200, "<OAI-PMH/>")]
    waits = []
    rows = list(fetch.follow("c", "u?verb=ListRecords", "u", lambda url: answers.pop(0), waits.append))
    assert [r[4] for r in rows] == [503] * 25 + [200] and len(waits) == 25


def test_a_request_without_answer_is_landed():
    def broken(url):
        raise fetch.TransportError("made-up broken connection")

    rows = list(fetch.follow("c", "u?verb=ListRecords", "u", broken))
    assert [(r[0], r[3], r[4]) for r in rows] == [("c", "u?verb=ListRecords", fetch.NO_ANSWER)]


def test_unfinished_components_raise(spark):
    nodes = spark.range(40).select(F.col("id").cast("string").alias("node"))
    path = spark.range(39).select(F.col("id").cast("string").alias("src"), (F.col("id") + 1).cast("string").alias("dst"))
    with pytest.raises(RuntimeError, match="still changing"):
        graph.connected_components(nodes, path, max_iter=1)


def test_spark_names_of_s3_storage_are_writable():
    assert archives.storage_uri("s3a://bucket/a/s3a.pdf") == "s3://bucket/a/s3a.pdf"
