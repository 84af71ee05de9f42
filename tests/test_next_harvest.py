"""Planning of the next harvest, on hand-written chains and on day sets."""

from datetime import date, datetime, timedelta

from pages import pages_df
from pyspark.sql import functions as F

from scriptorium.operators import responses as R

BASE = "https://oai.example/oai2?verb=ListRecords"
SOURCES = [("inspire", "https://oai.example/oai2", "INSPIRE:HEP", "marcxml", "2000-01-01"),
           ("arxiv", "https://oai.other.example/oai2", "physics:hep-th", "arXiv", "2007-05-23")]
SOURCE_DDL = "source string, base_url string, set_spec string, metadata_prefix string, earliest_datestamp string"


def page(token="", error=None):
    if error:
        return f'<OAI-PMH><error code="{error}"/></OAI-PMH>'
    return f"<OAI-PMH><ListRecords><record/><resumptionToken>{token}</resumptionToken></ListRecords></OAI-PMH>"


def landed(spark, rows):
    start = datetime(2025, 1, 10)
    return pages_df(spark, [
        (chain, seq, start + timedelta(minutes=k), BASE + query, status, None, body)
        for k, (chain, seq, query, status, body) in enumerate(rows)
    ])


def test_each_state_of_a_chain_gives_its_request(spark):
    pages = landed(spark, [
        ("done", 0, "&from=2024-01-01", 200, page()),
        ("none", 0, "&from=2024-01-01", 200, page(error="noRecordsMatch")),
        ("open", 0, "&from=2024-01-02", 200, page("a|b")),
        ("expired", 0, "&from=2024-01-03T00%3A00%3A00Z&until=2024-02-01", 200, page("c")),
        ("expired", 1, "&resumptionToken=c", 200, page(error="badResumptionToken")),
        ("broken", 0, "&from=2024-01-04", 200, page("d+e")),
        ("broken", 1, "&resumptionToken=d+e%7Cf", 200, "<OAI-PMH><cut off"),  # made-up broken response
        ("failed", 0, "&from=2024-01-05&until=2024-01-06", 200, page(error="badArgument")),
        ("busy", 0, "&from=2024-01-07", 503, None),
        ("undated", 0, "&set=x", 500, None),
    ])
    sources = spark.createDataFrame(SOURCES, SOURCE_DDL)
    starts = spark.createDataFrame([("inspire", "2024-12-01"), ("arxiv", "2024-12-02")], "source string, start_date string")
    ends = R.chain_ends(R.page_status(pages, "inspire", with_url=True))
    out = R.next_requests(ends, R.unanswered_chains(pages, "inspire"), sources, starts)
    got = {r.chain or r.source: (r.from_date, r.until_date, r.token, r.first_seq) for r in out.collect()}
    assert got == {
        "open": (None, None, "a|b", 1),
        "expired": ("2024-01-03T00:00:00Z", "2024-02-01", None, 2),
        "broken": (None, None, "d+e|f", 1),
        "failed": ("2024-01-05", "2024-01-06", None, 0),
        "busy": ("2024-01-07", None, None, 0),
        "undated": ("2024-12-01", None, None, 0),
        "arxiv": ("2024-12-02", None, None, 0),
    }


def test_uncovered_days_match_a_set_of_days(spark):
    windows = [  # from, until, day of the fetch
        ("2020-01-03", None, "2020-01-06"), ("2020-01-05", "2020-01-08", "2020-02-01"), ("2020-01-20", None, "2020-01-20"),
        ("2020-01-12", "2020-01-12", "2020-03-01"), ("no date", None, "2020-03-01"), (None, None, "2020-03-01"),
        ("2020-01-30", None, "2020-03-01"),
    ]
    rows = []
    for k, (start, until, fetched) in enumerate(windows):
        url = BASE + (f"&from={start}" if start else "") + (f"&until={until}" if until else "")
        rows.append(("inspire", f"c{k}", "finished", None, 0, url, url, datetime.fromisoformat(fetched)))
    rows.append(("inspire", "open", "resume", "t", 0, BASE + "&from=2020-01-01", BASE + "&from=2020-01-01", datetime(2020, 3, 1)))
    ends = spark.createDataFrame(rows, "source string, chain string, state string, token string, last_seq bigint, "
                                       "last_url string, first_url string, first_fetch timestamp")
    sources = spark.createDataFrame(SOURCES, SOURCE_DDL).withColumn("earliest_datestamp", F.lit("2020-01-01T00:00:00Z"))

    covered = set()
    for start, until, fetched in windows:
        if start and start != "no date":
            last = min(date.fromisoformat(fetched) - timedelta(1), date.fromisoformat(until or "9999-01-01"))
            day = date.fromisoformat(start)
            while day <= last:
                covered.add(day)
                day += timedelta(1)
    span = [date(2020, 1, 1) + timedelta(k) for k in range(35)]
    out = R.uncovered_days(ends, sources, "2020-02-04").collect()
    got = [r for r in out if r.source == "inspire"]
    days = [r.from_date + timedelta(k) for r in got for k in range(r.n_days)]
    assert sorted(days) == [d for d in span if d not in covered]
    assert all((r.until_date - r.from_date).days + 1 == r.n_days for r in got)
    assert not {r.until_date + timedelta(1) for r in got} & {r.from_date for r in got}
    assert [(r.from_date, r.n_days) for r in out if r.source == "arxiv"] == [(date(2020, 1, 1), 35)]


def test_sets_list_the_latest_state(spark):
    def record(rid, day, *sets, status=""):
        specs = "".join(f"<setSpec>{s}</setSpec>" for s in sets)
        return f"<record><header{status}><identifier>oai:x:{rid}</identifier><datestamp>{day}</datestamp>{specs}</header></record>"

    def listing(*records):
        return "<OAI-PMH><ListRecords>" + "".join(records) + "</ListRecords></OAI-PMH>"

    pages = landed(spark, [
        ("c", 0, "", 200, listing(record(1, "d1", "a"), record(2, "d1", "a:b"), record(3, "d1", "ab"), record(4, "d1", "a", "c"))),
        ("c", 1, "", 200, listing(record(1, "d2", "c"), record(4, "d2", "a", "c", status=' status="deleted"'))),
    ])
    got = {(r.set_spec, r.identifier, r.datestamp, r.deleted) for r in R.latest_by_set(R.explode_arxiv(pages), ["a", "c"]).collect()}
    assert got == {("a", "oai:x:2", "d1", False), ("a", "oai:x:4", "d2", True), ("c", "oai:x:1", "d2", False), ("c", "oai:x:4", "d2", True)}


def test_responses_without_a_list_are_set_aside(spark):
    pages = landed(spark, [("c", 0, "", 200, "<OAI-PMH/>"), ("c", 1, "", 200, page()), ("c", 2, "", 200, "")])
    got = {r.page_seq: r.reason for r in R.invalid_responses(pages, "inspire", verb="ListRecords").collect()}
    assert got == {0: "other", 2: "empty"}
