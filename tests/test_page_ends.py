"""What may follow the document element of a landed response."""

import pytest
from pyspark.sql import functions as F

from scriptorium.sources import landed

# bodies made up for the test, and whether nothing but comments and the like follows
BODIES = {
    "<a><b/></a>": True,
    "<a><b/></a > \n": True,
    '<?xml version="1.0"?><!-- c --><m:a><b>ü</b></m:a>': True,
    "<a>" + "ü" * 700 + "</a>": True,
    "<!--" + "ü" * 700 + "--><a>ü</a>": True,
    "<a><!-- </a> --></a>": True,
    "<a><![CDATA[</a>]]></a>": True,
    "<a></a><!-- c -->": True,
    "<a></a><?pi x?>": True,
    "<a/>": True,
    "<a/>x": False,
    "<a></a>x": False,
    "<a></a></a>": False,
    "<a></a><b></b>": False,
    "<a>": False,
    "": False,
}


def test_text_after_the_document_element_is_found(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "xml string")
    found = rows.select("xml", landed.ends_with_root(F.col("xml"))).collect()
    assert {r[0]: r[1] for r in found} == BODIES


@pytest.mark.parametrize("body", ["<a><b/></a>", "<m:a>" + "<b>ü</b>" * 300 + "</m:a>\n"])
def test_ordinary_responses_need_no_full_search(spark, monkeypatch, body):
    def unneeded(xml):
        return F.raise_error(F.lit("searched the whole body")).cast("boolean")

    monkeypatch.setattr(landed, "_nothing_follows_root", unneeded)
    rows = spark.createDataFrame([(body,)], "xml string")
    assert rows.select(landed.ends_with_root(F.col("xml"))).first()[0]
