"""Harvest OAI-PMH responses into landed-page rows.

Fetching only lands raw responses; every later step replays from them.  A
window (one row) is one token chain and is followed serially inside one task,
as the protocol requires; parallelism comes from many windows.  HTTP 503 is
retried after its ``Retry-After`` seconds (30 when absent or unreadable); any
other non-200 status ends the chain.
"""

import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_RETRY_AFTER = 30
LANDED_DDL = (
    "chain string, page_seq bigint, fetched_at timestamp, request_url string, "
    "http_status int, retry_after string, xml string"
)

_LANDED = pa.schema(
    [
        ("chain", pa.string()),
        ("page_seq", pa.int64()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("request_url", pa.string()),
        ("http_status", pa.int32()),
        ("retry_after", pa.string()),
        ("xml", pa.string()),
    ]
)

_TOKEN = re.compile(r"<(?:\w+:)?resumptionToken\b[^>]*?(?:/>|>([^<]*)</(?:\w+:)?resumptionToken>)")


@dataclass
class Response:
    status: int
    body: str | None
    headers: dict = field(default_factory=dict)
    #: Address and time of the answer, where they differ from those of the request.
    url: str | None = None
    at: datetime | None = None


Transport = Callable[[str], Response]


#: Status of a landed row whose request got no answer from the server.
NO_ANSWER = 0


class TransportError(RuntimeError):
    """No response at all, as after a connection failure."""


def urllib_transport(timeout: float = 120.0) -> Transport:
    """A plain HTTP transport."""

    def get(url: str) -> Response:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as r:
                return Response(r.status, r.read().decode("utf-8", "replace"), dict(r.headers))
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", "replace") if e.fp else None
            return Response(e.code, body, dict(e.headers or {}))
        except OSError as e:
            raise TransportError(str(e)) from e

    return get


def resumption_token(body: str | None) -> str | None:
    """The resumptionToken text of a ListRecords page; None when absent or empty."""
    if not body:
        return None
    m = _TOKEN.search(body)
    return (m.group(1) or None) if m else None


def list_url(base: str, prefix: str, set_spec: str | None, start: str | None, until: str | None) -> str:
    q = f"{base}?verb=ListRecords&metadataPrefix={prefix}"
    if set_spec:
        q += f"&set={set_spec}"
    if start:
        q += f"&from={start}"
    if until:
        q += f"&until={until}"
    return q


def token_url(base: str, token: str) -> str:
    return f"{base}?verb=ListRecords&resumptionToken={urllib.parse.quote(token, safe='')}"


def record_url(base: str, prefix: str, identifier: str) -> str:
    return f"{base}?verb=GetRecord&metadataPrefix={prefix}&identifier={identifier}"


def retry_after(headers: dict) -> tuple[str | None, float]:
    """The ``Retry-After`` header as sent, and the seconds to wait."""
    raw = None
    for k, v in headers.items():
        if k.lower() == "retry-after":
            raw = v
    try:
        wait = float(raw) if raw not in (None, "") else DEFAULT_RETRY_AFTER
    except ValueError:
        wait = DEFAULT_RETRY_AFTER
    return raw, wait


def follow(chain: str, url: str, base: str, get: Transport, sleep=time.sleep,
           max_retries: int | None = None, single: bool = False, first_seq: int = 0) -> Iterator[tuple]:
    """Landed rows of one chain, starting at ``url``.

    A throttled request (503) is repeated until it succeeds, or ``max_retries``
    times when given; the chain then ends with the landed 503.  A request
    without any answer ends the chain with a row of status 0, so reports show
    it and the next harvest repeats it.
    """
    seq, retries = first_seq, 0
    while url:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        try:
            r = get(url)
        except TransportError:
            yield (chain, seq, now, url, NO_ANSWER, None, None)
            return
        raw, wait = retry_after(r.headers) if r.status == 503 else (None, 0)
        yield (chain, seq, now, url, r.status, raw, r.body)
        if r.status == 503:
            retries += 1
            if max_retries is not None and retries > max_retries:
                return
            sleep(wait)
            continue
        retries = 0
        if r.status != 200 or single:
            return
        token = resumption_token(r.body)
        if not token:
            return
        seq += 1
        url = token_url(base, token)


def _batch(page: tuple) -> pa.RecordBatch:
    """One landed row; its naive time is UTC."""
    return pa.record_batch([pa.array([v], f.type) for v, f in zip(page, _LANDED)], schema=_LANDED)


def fetch_pages(windows: DataFrame, transport_factory: Callable[[], Transport], sleep=time.sleep,
                parallelism: int | None = None, max_retries: int | None = None) -> DataFrame:
    """Land the pages of each window row.

    ``windows``: chain, base_url, metadata_prefix, set_spec, from_date,
    until_date (NULL for open), token (NULL to start from the dates), first_seq.
    ``transport_factory`` builds the transport inside each task.  At most
    ``parallelism`` tasks fetch at once, to respect the server's throttling.
    """
    cols = ["chain", "base_url", "metadata_prefix", "set_spec", "from_date", "until_date", "token", "first_seq"]
    w = windows.select(*cols)
    if parallelism:
        w = w.repartition(parallelism)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = transport_factory()
        for batch in batches:
            for r in batch.to_pylist():
                start = (
                    token_url(r["base_url"], r["token"])
                    if r["token"]
                    else list_url(r["base_url"], r["metadata_prefix"], r["set_spec"], r["from_date"], r["until_date"])
                )
                # each page leaves the task's memory as soon as it has arrived
                for page in follow(r["chain"], start, r["base_url"], get, sleep, max_retries, first_seq=r["first_seq"] or 0):
                    yield _batch(page)

    return w.mapInArrow(run, LANDED_DDL)


def fetch_records(requests: DataFrame, transport_factory: Callable[[], Transport], sleep=time.sleep,
                  parallelism: int | None = None, max_retries: int | None = None) -> DataFrame:
    """Land one GetRecord response per request row (chain, base_url,
    metadata_prefix, identifier)."""
    w = requests.select("chain", "base_url", "metadata_prefix", "identifier")
    if parallelism:
        w = w.repartition(parallelism)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = transport_factory()
        for batch in batches:
            for r in batch.to_pylist():
                url = record_url(r["base_url"], r["metadata_prefix"], r["identifier"])
                for page in follow(r["chain"], url, r["base_url"], get, sleep, max_retries, single=True):
                    yield _batch(page)

    return w.mapInArrow(run, LANDED_DDL)


def windows_from(sources: DataFrame, starts: DataFrame) -> DataFrame:
    """Windows for ``starts(source, chain, from_date, until_date)`` with the
    endpoint settings of ``harvest_sources``."""
    s = sources.select("source", "base_url", "metadata_prefix", "set_spec")
    return starts.join(s, "source").select(
        "chain", "base_url", "metadata_prefix", "set_spec", "from_date", "until_date",
        F.lit(None).cast("string").alias("token"), F.lit(0).cast("bigint").alias("first_seq"),
    )
