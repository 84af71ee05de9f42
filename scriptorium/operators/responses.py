"""Response-level views of landed pages: status, quarantine, record headers.

All of them parse each body once with a narrow schema and deduplicate the
small derived rows, never the raw XML.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import marc as M
from ..sources import landed

RESPONSE_KEY = ["source", "chain", "page_seq", "fetched_at"]


def _with_source(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn("source", F.lit(source))


def _error_code(page: Column) -> Column:
    return F.get(page.getField("error"), 0).getField("_code")


def page_status(pages: DataFrame, source: str, with_url: bool = False) -> DataFrame:
    """Per 200 ListRecords response: parse_ok, n_records, token, cursor,
    list_size, error_code and is_last (parsable and no token).

    ``with_url`` keeps ``request_url`` for :func:`resume_points`.
    """
    ok = landed.ok_list_pages(pages)
    parsed = landed.parsed_pages(ok, schemas.STATUS_PAGE, "xml", "request_url")
    page = F.col("page")
    parse_ok = F.col("xml").isNotNull() & page.getField("_corrupt_record").isNull()
    lr = page.getField("ListRecords")
    tok = lr.getField("resumptionToken")
    token = F.nullif(tok.getField("_VALUE"), F.lit(""))
    n_records = F.when(parse_ok, F.coalesce(F.size(lr.getField("record")), F.lit(0))).otherwise(0)
    out = parsed.select(
        F.lit(source).alias("source"),
        *landed.PAGE_KEY,
        parse_ok.alias("parse_ok"),
        F.greatest(n_records, F.lit(0)).cast("int").alias("n_records"),
        F.when(parse_ok, token).alias("token"),
        F.when(parse_ok, tok.getField("_cursor")).alias("cursor"),
        F.when(parse_ok, tok.getField("_completeListSize")).alias("list_size"),
        F.when(parse_ok, _error_code(page)).alias("error_code"),
        (parse_ok & token.isNull()).alias("is_last"),
        *(["request_url"] if with_url else []),
    )
    return out.dropDuplicates(RESPONSE_KEY)


def unusable(blank: Column, lists: bool) -> Column:
    """Why a response with columns http_status and ``page`` (its parsed body) has no
    usable payload; NULL when it has one.  ``lists``: a record list is expected."""
    code = _error_code(F.col("page"))
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .when(blank, "empty")
        .when(F.col("page._corrupt_record").isNotNull(), "unparsable")
        .when(code.isNotNull(), F.concat(F.lit("oai_"), code))
    )
    return reason.when(F.col("page.ListRecords").isNull(), "other") if lists else reason


def invalid_responses(pages: DataFrame, source: str, verb: str | None = None) -> DataFrame:
    """Responses without a usable payload, with the first reason that applies:
    ``http_<status>``, ``empty``, ``unparsable`` or ``oai_<code>``.

    ``verb`` restricts the check to requests of that OAI verb.  For
    ``ListRecords``, a well-formed body that holds neither a list nor an error
    has the reason ``other``.
    """
    if verb:
        pages = pages.where(F.col("request_url").contains(f"verb={verb}"))
    lists = verb == "ListRecords"
    schema = schemas.STATUS_PAGE if lists else f"struct<error:{schemas.ERROR},_corrupt_record:string>"
    parsed = pages.select(
        *landed.PAGE_KEY,
        "http_status",
        "retry_after",
        "xml",
        F.explode(
            F.array(F.when(F.col("http_status") == 200, landed.parse(F.col("xml"), schema)))
        ).alias("page"),
    )
    reason = unusable(F.col("xml").isNull() | (F.col("xml") == ""), lists)
    out = parsed.select(
        F.lit(source).alias("source"),
        *landed.PAGE_KEY,
        reason.alias("reason"),
        F.when(F.col("http_status") == 503, F.col("retry_after")).alias("retry_after"),
    ).where(F.col("reason").isNotNull())
    return out.dropDuplicates(RESPONSE_KEY)


def _header_rows(recs: DataFrame, paper_id: Column, source: str) -> DataFrame:
    return recs.select(
        F.lit(source).alias("source"),
        *landed.PAGE_KEY,
        "pos",
        F.col("record.header.identifier").alias("identifier"),
        F.col("record.header.datestamp").alias("datestamp"),
        F.col("record.header._status").eqNullSafe("deleted").alias("deleted"),
        paper_id.alias("paper_id"),
        F.lit("ListRecords").alias("verb"),
        F.col("record.header.setSpec").alias("set_specs"),
    )


def explode_inspire(pages: DataFrame) -> DataFrame:
    """Record headers of INSPIRE list pages and first records of GetRecord bodies."""
    ok = pages.where(F.col("http_status") == 200)
    lists = landed.list_records(landed.parsed_pages(ok, schemas.INSPIRE_ID_PAGE))
    rows = _header_rows(lists, M.marc_first(F.col("record.metadata.record"), "001"), "inspire")
    single = landed.parsed_pages(
        ok.where(landed.root_element(F.col("xml")) == "collection"), schemas.SINGLE_ID
    )
    first = F.get(F.col("page.record"), 0)
    singles = single.where(F.col("page._corrupt_record").isNull() & first.isNotNull()).select(
        F.lit("inspire").alias("source"),
        *landed.PAGE_KEY,
        F.lit(1).alias("pos"),
        F.lit(None).cast("string").alias("identifier"),
        F.lit(None).cast("string").alias("datestamp"),
        F.lit(False).alias("deleted"),
        M.marc_first(first, "001").alias("paper_id"),
        F.lit("GetRecord").alias("verb"),
        F.lit(None).cast("array<string>").alias("set_specs"),
    )
    return rows.unionByName(singles)


def explode_arxiv(pages: DataFrame) -> DataFrame:
    ok = pages.where(F.col("http_status") == 200)
    lists = landed.list_records(landed.parsed_pages(ok, schemas.ARXIV_ID_PAGE))
    pid = F.nullif(F.get(F.col("record.metadata.arXiv.id"), 0), F.lit(""))
    return _header_rows(lists, pid, "arxiv")


def distinct_records(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates([*RESPONSE_KEY, "pos"])


def record_redeliveries(rows: DataFrame) -> DataFrame:
    """Ids delivered two or more times by ListRecords pages.

    A delete notice carries no payload; its id is the identifier text after
    the last ``:``.
    """
    lists = distinct_records(rows.where(F.col("verb") == "ListRecords"))
    pid = F.when(F.col("deleted"), F.substring_index("identifier", ":", -1)).otherwise(
        F.col("paper_id")
    )
    d = lists.select("source", pid.alias("paper_id"), "deleted", "datestamp").where(
        F.col("paper_id").isNotNull()
    )
    g = d.groupBy("source", "paper_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count(F.when(F.col("deleted"), 1)).alias("n_deleted"),
        F.min("datestamp").alias("first_datestamp"),
        F.max("datestamp").alias("last_datestamp"),
    )
    return g.where(F.col("n_deliveries") >= 2)


def chain_ends(status: DataFrame) -> DataFrame:
    """Where each chain stands, from its last page (greatest page_seq, then
    latest fetch): finished, restart (expired token), error, refetch
    (unparsable) or resume (with the token to send).

    ``status`` is :func:`page_status` with urls.  Besides the state come
    ``last_seq``, the urls of the first and last page, and ``first_fetch``, the
    earliest fetch.  One aggregate per chain with map-side partial results, so a
    chain holding a large share of all pages is not sorted in one task.
    """
    order = F.struct("page_seq", "fetched_at")
    last_page = F.struct("parse_ok", "token", "error_code", "page_seq", "request_url")
    g = status.groupBy("source", "chain").agg(
        F.max_by(last_page, order).alias("last"),
        F.min_by("request_url", order).alias("first_url"),
        F.min("fetched_at").alias("first_fetch"),
    )
    code = F.col("last.error_code")
    state = (
        F.when(code == "noRecordsMatch", "finished")
        .when(code == "badResumptionToken", "restart")
        .when(code.isNotNull(), "error")
        .when(~F.col("last.parse_ok"), "refetch")
        .when(F.col("last.token").isNull(), "finished")
        .otherwise("resume")
    )
    return g.select(
        "source",
        "chain",
        state.alias("state"),
        F.when(state == "resume", F.col("last.token")).alias("token"),
        F.col("last.page_seq").alias("last_seq"),
        F.col("last.request_url").alias("last_url"),
        "first_url",
        "first_fetch",
    )


def url_value(url: Column, name: str) -> Column:
    """Raw value of query parameter ``name``; NULL when absent or empty."""
    return F.nullif(F.regexp_extract(url, f"[?&]{name}=([^&]*)", 1), F.lit(""))


def _decoded(value: Column) -> Column:
    """``value`` without percent codes; a plus sign stays one, and a value with
    broken codes stays as it is."""
    return F.coalesce(F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))), value)


def resume_points(status: DataFrame) -> DataFrame:
    """State of each chain, the token to resume with, and the start of its window."""
    return chain_ends(status).select(
        "source", "chain", "state", "token", url_value(F.col("first_url"), "from").alias("window_from")
    )


def unanswered_chains(pages: DataFrame, source: str) -> DataFrame:
    """Chains whose list requests never got status 200, with their latest request."""
    g = pages.where(landed.is_list_request(F.col("request_url"))).groupBy("chain").agg(
        F.max(F.col("http_status") == 200).alias("answered"),
        F.max_by(F.struct("page_seq", "request_url"), F.struct("fetched_at", "page_seq")).alias("last"),
    )
    return g.where(~F.col("answered")).select(
        F.lit(source).alias("source"), "chain", F.col("last.page_seq").alias("last_seq"),
        F.col("last.request_url").alias("last_url"),
    )


def next_requests(ends: DataFrame, unanswered: DataFrame, sources: DataFrame, starts: DataFrame) -> DataFrame:
    """Requests that continue the harvest, as windows for the page fetcher.

    Each unfinished chain of ``ends`` (:func:`chain_ends`) goes on with its
    saved token, or from its window's start when the token has expired.  A page
    that failed, and the latest request of an ``unanswered`` chain, is asked for
    again.  A source with nothing to continue begins a new window (no chain) at
    its date in ``starts``, and so does a request with neither token nor date.
    """
    resume, restart = F.col("state") == "resume", F.col("state") == "restart"
    request = F.when(restart, F.col("first_url")).otherwise(F.col("last_url"))
    open_chains = ends.where(F.col("state") != "finished").select(
        "source",
        "chain",
        F.when(resume, F.col("token")).when(~restart, _decoded(url_value(F.col("last_url"), "resumptionToken"))).alias("token"),
        F.when(~resume, request).alias("request"),
        (F.col("last_seq") + F.when(resume | restart, 1).otherwise(0)).alias("first_seq"),
    )
    retried = unanswered.select(
        "source",
        "chain",
        _decoded(url_value(F.col("last_url"), "resumptionToken")).alias("token"),
        F.col("last_url").alias("request"),
        F.col("last_seq").alias("first_seq"),
    )
    going_on = open_chains.unionByName(retried)
    # sources are a handful of configured endpoints
    settings = F.broadcast(sources.join(starts, "source"))
    rows = settings.join(going_on, "source", "left")
    dated = F.col("token").isNull()
    start = _decoded(url_value(F.col("request"), "from"))
    return rows.select(
        "source",
        "chain",
        "base_url",
        "set_spec",
        "metadata_prefix",
        F.when(dated, F.coalesce(start, F.col("start_date"))).alias("from_date"),
        F.when(dated & start.isNotNull(), _decoded(url_value(F.col("request"), "until"))).alias("until_date"),
        "token",
        F.coalesce("first_seq", F.lit(0)).cast("bigint").alias("first_seq"),
    )


def _day(text: Column) -> Column:
    """The date that a datestamp begins with; NULL when it is none."""
    day = F.substring_index(text, "T", 1)
    return F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date"))


def uncovered_days(ends: DataFrame, sources: DataFrame, today: str) -> DataFrame:
    """Runs of datestamp days that no finished chain covers, per source, between
    its earliest datestamp and ``today``.

    A finished chain covers its window up to the day before its first fetch, as
    the day of the fetch was not over.  Windows are first merged per starting
    day, so the ordered pass sees at most one row per calendar day.
    """
    last_day = F.date_from_unix_date(F.floor(F.unix_seconds("first_fetch") / 86400).cast("int") - 1)
    windows = ends.where(F.col("state") == "finished").select(
        "source",
        _day(_decoded(url_value(F.col("first_url"), "from"))).alias("first"),
        F.least(last_day, _day(_decoded(url_value(F.col("first_url"), "until")))).alias("last"),
    )
    merged = windows.where(F.col("first") <= F.col("last")).groupBy("source", "first").agg(F.max("last").alias("last"))
    end = F.date_add(F.lit(today).cast("date"), 1)
    # a window that begins after today closes the last run
    closing = sources.select("source", end.alias("first"), end.alias("last"))
    before = Window.partitionBy("source").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    spans = merged.unionByName(closing).withColumn("covered", F.max("last").over(before))
    earliest = sources.select("source", _day(F.col("earliest_datestamp")).alias("earliest"))
    gaps = spans.join(F.broadcast(earliest), "source").select(
        "source",
        F.greatest("earliest", F.date_add("covered", 1)).alias("from_date"),
        F.least(F.date_sub("first", 1), F.lit(today).cast("date")).alias("until_date"),
    )
    return gaps.where(F.col("from_date") <= F.col("until_date")).withColumn(
        "n_days", (F.datediff("until_date", "from_date") + 1).cast("bigint")
    )


def in_set(set_specs: Column, set_spec: str | Column) -> Column:
    """A record header lists ``set_spec``, or a subset of it, among its setSpec values."""
    wanted = F.lit(set_spec) if isinstance(set_spec, str) else set_spec
    inside = F.exists(set_specs, lambda s: (s == wanted) | s.startswith(F.concat(wanted, F.lit(":"))))
    return F.coalesce(inside, F.lit(False))


def latest_by_set(rows: DataFrame, sets: list[str]) -> DataFrame:
    """Listed records of each OAI set in their latest delivered state, deletions
    included.  A record that has left a set is not listed there."""
    state = F.struct("datestamp", "deleted", "paper_id", "set_specs")
    latest = rows.where((F.col("verb") == "ListRecords") & F.col("identifier").isNotNull()).groupBy(
        "source", "identifier"
    ).agg(F.max_by(state, F.struct("fetched_at", "chain", "page_seq", "pos")).alias("r"))
    each = latest.select("source", "identifier", "r.*", F.explode(F.array(*map(F.lit, sets))).alias("set_spec"))
    return each.where(in_set(F.col("set_specs"), F.col("set_spec"))).select(
        "set_spec", "source", "identifier", "datestamp", "deleted", "paper_id"
    )


def balanced_windows(rows: DataFrame, sources: DataFrame, windows: int) -> DataFrame:
    """Cut the datestamps of each source into date windows of about equally many
    records: ``source``, ``from_date``, ``until_date`` (both inclusive) and ``n_records``.

    A record counts once, on the day of its latest delivery.  From the earliest
    datestamp on, a window takes day after day and ends before the day that would lift
    it over its share.  So each day is in one window, and only a single day can
    exceed the share.
    """
    latest = rows.where((F.col("verb") == "ListRecords") & F.col("identifier").isNotNull()).groupBy(
        "source", "identifier"
    ).agg(F.max_by("datestamp", F.struct("fetched_at", "chain", "page_seq", "pos")).alias("datestamp"))
    earliest = F.broadcast(sources.select("source", _day(F.col("earliest_datestamp")).alias("earliest")))
    days = latest.select("source", _day(F.col("datestamp")).alias("day")).join(earliest, "source").where("day >= earliest")
    # at most one row per calendar day is gathered for each source
    counts = days.groupBy("source", "earliest", "day").agg(F.count(F.lit(1)).alias("n"))
    each = counts.groupBy("source", "earliest").agg(
        F.array_sort(F.collect_list(F.struct("day", "n"))).alias("days"), F.ceil(F.sum("n") / windows).alias("share")
    )
    window = "struct<from_date:date,until_date:date,n_records:bigint>"
    start = F.struct(
        F.col("earliest").alias("begin"), F.lit(0).cast("bigint").alias("held"), F.array().cast(f"array<{window}>").alias("done")
    )

    def closed(state: Column, until: Column) -> Column:
        own = F.struct(state["begin"].alias("from_date"), until.alias("until_date"), state["held"].alias("n_records"))
        return F.concat(state["done"], F.array(own))

    def take(state: Column, day: Column) -> Column:
        over = (state["held"] > 0) & (state["held"] + day["n"] > F.col("share"))
        return F.struct(
            F.when(over, day["day"]).otherwise(state["begin"]).alias("begin"),
            F.when(over, day["n"]).otherwise(state["held"] + day["n"]).alias("held"),
            F.when(over, closed(state, F.date_sub(day["day"], 1))).otherwise(state["done"]).alias("done"),
        )

    last = F.element_at("days", -1)["day"]
    return each.select("source", F.inline(F.aggregate("days", start, take, lambda s: closed(s, last))))
