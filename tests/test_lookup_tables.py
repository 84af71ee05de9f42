"""Lookups on published tables read only what can hold the wanted keys."""

import re

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from scriptorium.operators import lookup_tables as LT
from scriptorium.plans import lookups


def scan(df):
    """The file scan of a plan without shuffles, after it has run."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.children().size():
        node = node.children().head()
    return node


def rows_read(df):
    return scan(df).metrics().apply("numOutputRows").value()


def papers(spark, n):
    none = F.lit(None).cast("string")
    return spark.range(n).select(  # made-up papers with even ids
        (F.col("id") * 2).cast("string").alias("id"), *(none.alias(c) for c in ("arxiv_id", "arxiv_category", "title", "datestamp")),
        F.sha2(F.col("id").cast("string"), 512).alias("abstract"), none.alias("publication_date"), none.alias("doi"),
        F.array(F.struct(F.lit("A").alias("first_name"), F.concat(F.lit("N"), F.col("id") % 50).alias("last_name"))).alias("authors"),
        F.when(F.col("id") % 3 > 0, F.array(F.lit("hot"), (F.col("id") + 1).cast("string"), none)).alias("references"),
    )


def test_a_lookup_skips_buckets_and_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(LT, "BUCKETS", 4)
    store, n = LT.LookupTables(spark, str(tmp_path)), 40_000
    store.write("inspire", papers(spark, n), row_group=100_000)
    found = store.find("inspire", ["20000"])
    assert found.count() == 1 and rows_read(found) < n / 8
    assert re.search(r"PartitionFilters: \[.*bucket", str(scan(found)))
    # an odd id lies between the smallest and the largest, so only the Bloom filters rule it out
    assert sum(rows_read(store.find("inspire", [str(k)])) for k in range(20001, 20021, 2)) < n / 8
    assert store.find("inspire", []).count() == 0
    empty = LT.LookupTables(spark, str(tmp_path / "empty"))
    empty.write("inspire", papers(spark, 0))
    assert empty.find("inspire", ["1"]).count() == 0


def test_keys_as_a_table_and_in_the_query_agree(spark, tmp_path, monkeypatch):
    rows = papers(spark, 900)
    store = LT.LookupTables(spark, str(tmp_path))
    store.write("citations", LT.citations(rows))
    wanted = spark.createDataFrame([(x,) for x in ["hot", "2", "5", "5", None, "no such id"]], "k string")
    few = sorted(map(tuple, store.find("citations", wanted).collect()), key=str)
    monkeypatch.setattr(LT, "LITERAL_KEYS", 2)
    many = store.find("citations", wanted)
    assert sorted(map(tuple, many.collect()), key=str) == few and len(few) == 600 + 2
    assert "bucket" in re.search(r"PartitionFilters: \[(.*?)\]", many._jdf.queryExecution().toString())[1]


@pytest.mark.parametrize("job", ["lookup_papers", "authors_of_papers", "papers_by_author", "references_of", "cited_by"])
def test_lookups_on_published_tables_parse_no_pages(spark, published, job):
    root = data_root("odd")
    found = getattr(lookups, job)(spark, root, tables=published)
    plan = found._jdf.queryExecution().toString()
    assert "from_xml" not in plan and "bucket#" in plan
    assert sorted(found.collect(), key=str) == sorted(getattr(lookups, job)(spark, root).collect(), key=str)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    return lookups.publish_lookup_tables(spark, data_root("odd"), path=str(tmp_path_factory.mktemp("tables"))).path
