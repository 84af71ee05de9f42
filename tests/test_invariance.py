"""Results do not depend on partitioning, input order or the session time zone."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from scriptorium.operators import catalog as C
from scriptorium.operators import inspire as IN
from scriptorium.plans import corpus
from scriptorium.sources.tables import read_table


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_catalog_ignores_partitioning_and_order(spark, parts):
    root = data_root("odd")
    pages = read_table(spark, root, "inspire_pages")
    base = IN.first_accepted(IN.classify(IN.list_records(pages)))
    shuffled = pages.orderBy(F.rand(seed=parts)).repartition(parts)
    other = IN.first_accepted(IN.classify(IN.list_records(shuffled)))
    for view in (C.inspire_papers, C.inspire_authors, C.inspire_references):
        assert bag(view(other)) == bag(view(base))
    d1 = bag(IN.dispositions(IN.classify(IN.list_records(pages))))
    d2 = bag(IN.dispositions(IN.classify(IN.list_records(shuffled))))
    assert d1 == d2


def test_listing_times_are_utc_whatever_the_session_zone(spark):
    root = data_root("sf0.01")
    utc = {(r.listing, r.listed_at, r.line_no): r.t for r in
           corpus.parse_storage_listing(spark, root).select("listing", "listed_at", "line_no", F.unix_seconds("modified").alias("t")).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = {(r.listing, r.listed_at, r.line_no): r.t for r in
              corpus.parse_storage_listing(spark, root).select("listing", "listed_at", "line_no", F.unix_seconds("modified").alias("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(utc.values()) == sorted(ny.values())
