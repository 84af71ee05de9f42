"""Hand-written pages with the rows each operator must give."""

from collections import Counter

from brute import parse
from pages import AUTHOR, GET, THEORY, inspire_page, marc_record, pages_df
from pyspark.sql import functions as F

from scriptorium.operators import arxiv as AX
from scriptorium.operators import catalog as C
from scriptorium.operators import inspire as IN
from scriptorium.operators import responses as R

ARXIV_PAGE = """<OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/">
  <ListRecords>
    <record>
      <header><identifier>oai:arXiv.org:1601.00001</identifier><datestamp>2016-01-05</datestamp><setSpec>physics:hep-th</setSpec></header>
      <metadata><arXiv xmlns="http://arxiv.org/OAI/arXiv/">
        <id>1601.00001</id><created>2016-01-01</created>
        <authors>
          <author><keyname>Okafor</keyname><forenames>R.</forenames><affiliation>North Lab</affiliation><affiliation>South Lab</affiliation></author>
          <author><keyname>Example Collaboration</keyname></author>
        </authors>
        <title> Strings &amp; knots</title><categories>hep-th gr-qc</categories>
        <comments/><doi>10.0000/a 10.0000/a-erratum</doi>
        <abstract>  A short abstract.
</abstract>
      </arXiv></metadata>
    </record>
    <resumptionToken cursor="0" completeListSize="2">next-1</resumptionToken>
  </ListRecords>
</OAI-PMH>"""

INSPIRE_PAGE = """<OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/">
  <ListRecords>
    <record>
      <header><identifier>oai:inspirehep.net:11</identifier><datestamp>2017-01-01T08:30:00Z</datestamp></header>
      <metadata><m:record xmlns:m="http://www.loc.gov/MARC21/slim">
        <m:controlfield tag="001">11</m:controlfield>
        <m:datafield tag="024" ind1="7" ind2=" "><m:subfield code="2">DOI</m:subfield></m:datafield>
        <m:datafield tag="024" ind1="7" ind2=" "><m:subfield code="a">10.0000/b</m:subfield></m:datafield>
        <m:datafield tag="037"><m:subfield code="9">arXiv</m:subfield><m:subfield code="a">arXiv:1601.00001</m:subfield><m:subfield code="c">hep-th</m:subfield></m:datafield>
        <m:datafield tag="100"><m:subfield code="a">Lind, Sam T., Jr.</m:subfield></m:datafield>
        <m:datafield tag="245"><m:subfield code="a">Strings and knots</m:subfield></m:datafield>
        <m:datafield tag="260"><m:subfield code="c">2016-06-01</m:subfield></m:datafield>
        <m:datafield tag="269"><m:subfield code="c">2016-01</m:subfield></m:datafield>
        <m:datafield tag="520"><m:subfield code="a"/></m:datafield>
        <m:datafield tag="650"><m:subfield code="2">INSPIRE</m:subfield><m:subfield code="a">Theory-HEP</m:subfield></m:datafield>
        <m:datafield tag="700"><m:subfield code="a">Mononym</m:subfield></m:datafield>
        <m:datafield tag="700"><m:subfield code="u">North Lab</m:subfield></m:datafield>
        <m:datafield tag="999"><m:subfield code="0">7</m:subfield><m:subfield code="0">7</m:subfield></m:datafield>
        <m:datafield tag="999"><m:subfield code="0"/></m:datafield>
        <m:datafield tag="999"><m:subfield code="s">Unresolved citation</m:subfield></m:datafield>
      </m:record></metadata>
    </record>
    <record><header status="deleted"><identifier>oai:inspirehep.net:12</identifier><datestamp>2017-01-02T00:00:00Z</datestamp></header></record>
    <resumptionToken cursor="0"/>
  </ListRecords>
</OAI-PMH>"""

SINGLE = """<collection xmlns="http://www.loc.gov/MARC21/slim">
  <record>
    <controlfield tag="001">13</controlfield>
    <datafield tag="100"><subfield code="u">North Lab</subfield></datafield>
    <datafield tag="650"><subfield code="2">arXiv</subfield><subfield code="a">hep-th</subfield></datafield>
  </record>
</collection>"""

ERROR = """<OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/">
  <error code="badResumptionToken">expired</error>
</OAI-PMH>"""


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_arxiv_page(spark):
    pages = pages_df(spark, [ARXIV_PAGE])
    stored = AX.first_arrival(AX.classify(AX.list_records(pages)))
    assert rows(C.arxiv_papers(stored)) == Counter(
        [("1601.00001", "oai:arXiv.org:1601.00001", " Strings & knots", "2016-01-05", "A short abstract.",
          "hep-th gr-qc", "2016-01-01", "10.0000/a", None)]
    )
    assert rows(C.arxiv_authors(stored)) == Counter(
        [("R.", "Okafor", "North Lab", "1601.00001"), ("", "Example Collaboration", "", "1601.00001")]
    )
    st = R.page_status(pages, "arxiv").first()
    assert (st.token, st.is_last, st.n_records, st.cursor, st.list_size) == ("next-1", False, 1, "0", "2")


def test_inspire_page(spark):
    pages = pages_df(spark, [INSPIRE_PAGE])
    classified = IN.classify(IN.list_records(pages))
    stored = IN.first_accepted(classified)
    assert rows(C.inspire_papers(stored)) == Counter(
        [("11", "arXiv:1601.00001", "hep-th", "Strings and knots", "2017-01-01T08:30:00Z", "", "2016-01", "10.0000/b")]
    )
    assert rows(C.inspire_authors(stored)) == Counter([("Sam T., Jr.", "Lind", "11"), ("", "Mononym", "11")])
    assert rows(C.inspire_references(stored)) == Counter([("11", "7"), ("11", "7"), ("11", None)])
    d = {r.pos: r.disposition for r in IN.dispositions(classified).collect()}
    assert d == {1: "added", 2: "deleted"}
    st = R.page_status(pages, "inspire").first()
    assert st.is_last and st.token is None and st.n_records == 2


def test_single_record(spark):
    pages = pages_df(spark, [SINGLE], chain="inspire:record:1", url=GET)
    stored = IN.first_accepted(IN.classify(IN.single_records(pages)))
    assert rows(C.inspire_papers(stored)) == Counter([("13", None, None, None, None, None, None, None)])
    assert C.inspire_authors(stored).count() == 0
    assert stored.where(F.col("publication_date").isNull()).count() == 1
    ex = R.explode_inspire(pages).collect()
    assert [(r.pos, r.identifier, r.paper_id) for r in ex] == [(1, None, "13")]


def test_error_page(spark):
    pages = pages_df(spark, [ERROR])
    assert IN.list_records(pages).count() == 0
    st = R.page_status(pages, "inspire", with_url=True)
    assert st.first().error_code == "badResumptionToken"
    assert R.resume_points(st).first().state == "restart"
    bad = R.invalid_responses(pages, "inspire").first()
    assert bad.reason == "oai_badResumptionToken"


def _decisions(spark, *records):
    pages = pages_df(spark, [inspire_page(*records)])
    return [r.disposition for r in IN.dispositions(IN.classify(IN.list_records(pages))).orderBy("pos").collect()]


def test_subject_pairs_must_share_a_field(spark):
    crossed = marc_record("1", [("650", [("2", "INSPIRE"), ("a", "hep-th")]), ("650", [("2", "arXiv"), ("a", "Theory-HEP")]), AUTHOR])
    assert _decisions(spark, crossed) == ["off_subject"]


def test_withdrawn_is_case_sensitive(spark):
    upper = marc_record("1", [THEORY, AUTHOR, ("245", [("a", "Withdrawn or canceled")])])
    exact = marc_record("2", [THEORY, AUTHOR, ("245", [("a", "withdrawn or canceled")])])
    assert _decisions(spark, upper, exact) == ["added", "withdrawn"]


def test_co_authors_alone_are_not_enough(spark):
    rec = marc_record("1", [THEORY, ("700", [("a", "Lind, Sam")])])
    assert _decisions(spark, rec) == ["no_author"]


def test_first_accepted_arrival_wins(spark):
    off = marc_record("5", [AUTHOR, ("245", [("a", "first")])])
    ok1 = marc_record("5", [THEORY, AUTHOR, ("245", [("a", "second")])])
    ok2 = marc_record("5", [THEORY, AUTHOR, ("245", [("a", "third")])])
    pages = pages_df(spark, [inspire_page(off, ok1, ok2)])
    classified = IN.classify(IN.list_records(pages))
    assert [r.disposition for r in IN.dispositions(classified).orderBy("pos").collect()] == [
        "off_subject", "added", "already_stored"]
    assert IN.first_accepted(classified).first().title == "second"


def test_missing_001_is_malformed(spark):
    rec = marc_record("1", [THEORY, AUTHOR], control=False)
    assert _decisions(spark, rec) == ["malformed"]


def test_name_splitting(spark):
    rec = marc_record("1", [THEORY, ("100", [("a", ", Sam")]), ("700", [("a", "Lind,")]), ("700", [("a", "  Lind ,  Sam\nextra")])])
    pages = pages_df(spark, [inspire_page(rec)])
    a = C.inspire_authors(IN.first_accepted(IN.classify(IN.list_records(pages))))
    assert rows(a) == Counter([("", ", Sam", "1"), ("", "Lind", "1"), ("Sam", "Lind", "1")])


def test_empty_date_subfield_counts_as_a_date(spark):
    rec = marc_record("1", [THEORY, AUTHOR, ("961", [("x", None)]), ("773", [("y", "1999")])])
    pages = pages_df(spark, [inspire_page(rec)])
    assert IN.first_accepted(IN.classify(IN.list_records(pages))).first().publication_date == ""


def test_only_the_first_037_counts(spark):
    rec = marc_record("1", [THEORY, AUTHOR, ("037", [("a", "REPORT-1")]), ("037", [("9", "arXiv"), ("a", "1601.00001")])])
    pages = pages_df(spark, [inspire_page(rec)])
    p = IN.first_accepted(IN.classify(IN.list_records(pages))).first()
    assert (p.arxiv_id, p.arxiv_category) == (None, None)


def test_truncated_page_is_set_aside(spark):
    good = inspire_page(marc_record("1", [THEORY, AUTHOR]))
    pages = pages_df(spark, [good[: len(good) // 2]])
    assert IN.list_records(pages).count() == 0
    assert R.invalid_responses(pages, "inspire").first().reason == "unparsable"
    st = R.page_status(pages, "inspire").first()
    assert (st.parse_ok, st.n_records, st.is_last) == (False, 0, False)


def test_parse_appears_once_in_the_plan(spark):
    pages = pages_df(spark, [INSPIRE_PAGE])
    stored = IN.first_accepted(IN.classify(IN.list_records(pages)))
    plan = stored.where(F.col("publication_date").isNull())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml(") == 1
