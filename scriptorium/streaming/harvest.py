"""Harvest as a stream whose position is each window's resumption token.

A folder of positions feeds the stream: one row names the next request of one
harvest window.  Each micro-batch follows the waiting windows in parallel for a
turn of limited time, lands the pages, and only then saves the token each window
has reached as its new position, which the next micro-batch picks up.  After a
stop every window goes on with its saved token.  A batch that broke off is
fetched again, at most one turn; of two landings of one page the later one counts.

Under ``state`` lie ``positions`` and ``pages/batch=<n>/source=<source>``.  The
latter hold landed responses, so :func:`..ingest.stream_catalog` can load
``<state>/pages/*/source=inspire`` while the harvest still runs.
"""

import hashlib
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import count
from xml.parsers import expat

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import fetch as FE

WINDOW = ["source", "chain", "start_seq"]
POSITION_DDL = (
    "source string, chain string, start_seq bigint, page_no int, base_url string, url string, "
    "used array<string>, saved_at timestamp, stalled boolean"
)
PAGE_DDL = (
    f"{FE.LANDED_DDL}, source string, start_seq bigint, page_no int, token string, "
    "base_url string, next_url string, used array<string>, stalled boolean"
)
_PAGE_COLUMNS = [c.split()[0] for c in PAGE_DDL.split(", ")]


def page_token(body: str | None) -> tuple[bool, str | None]:
    """Whether ``body`` is well-formed XML, and the resumption token of its record
    list (None without a list, or when the token is blank)."""
    path, token = [], []
    parser = expat.ParserCreate("utf-8")

    def text(data: str) -> None:
        if path[1:] == ["ListRecords", "resumptionToken"]:
            token.append(data)

    parser.StartElementHandler = lambda name, _: path.append(name.rpartition(":")[2])
    parser.EndElementHandler = lambda _: path.pop()
    parser.CharacterDataHandler = text
    try:
        parser.Parse((body or "").encode(), True)
    except expat.ExpatError:
        return False, None
    found = "".join(token)
    return True, found if found.strip() else None


def usable_answer(url: str, get: FE.Transport, sleep=time.sleep, tries: int | None = None):
    """The first answer with status 200 and a well-formed body, and its token.

    Other answers repeat the request, after ``Retry-After`` where the server
    asks for it, ``tries`` times at most when given.  None when no usable answer
    comes or the server cannot be reached.
    """
    done = 0
    while tries is None or done < tries:
        try:
            answer = get(url)
        except FE.TransportError:
            return None
        if answer.status == 200:
            good, token = page_token(answer.body)
            if good:
                return answer, token
        done += 1
        sleep(FE.retry_after(answer.headers)[1])
    return None


def _window_pages(r, get: FE.Transport, sleep, tries: int | None, end: float) -> Iterator[tuple]:
    """Pages of the window that waits with request ``r``: all up to the end of its
    list, or those begun before the time ``end``, but at least one.

    The last field tells whether the page's token was asked for in vain.
    """
    url, used, page = r.url, list(r.used), None
    for page_no in count(r.page_no):
        try:
            found = usable_answer(url, get, sleep, tries)
        except Exception:
            if page is None:
                raise
            yield *page, False  # lands what has arrived; the next batch asks again
            return
        if page:
            yield *page, found is None
        if found is None:
            return
        answer, token = found
        follow = None
        if token:
            mark = hashlib.blake2b(token.encode(), digest_size=12).hexdigest()
            if mark not in used:  # a server that repeats a token would never end
                used = [*used, mark]
                follow = FE.token_url(r.base_url, token)
        page = (
            r.chain, r.start_seq + page_no - 1, answer.at or datetime.now(timezone.utc), answer.url or url,
            answer.status, None, answer.body, r.source, r.start_seq, page_no, token, r.base_url, follow, used,
        )
        if follow is None or time.monotonic() >= end:
            yield *page, False
            return
        url = follow


def _land(transport_factory: Callable[[], FE.Transport], sleep, tries: int | None, turn: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get, end = transport_factory(), time.monotonic() + turn
        for waiting in frames:
            for r in waiting.itertuples(index=False):
                for page in _window_pages(r, get, sleep, tries, end):
                    yield pd.DataFrame([page], columns=_PAGE_COLUMNS)

    return run


def _positions(state: str) -> str:
    return f"{state.rstrip('/')}/positions"


def _saved(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Rows written under ``path`` so far; none before the first write."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def add_windows(windows: DataFrame, state: str) -> None:
    """Queue harvest windows: source, chain, start_seq, base_url and the ``url`` of
    the first request.  Windows queued before are left alone, so the call can be
    repeated on every start."""
    path = _positions(state)
    known = _saved(windows.sparkSession, path, POSITION_DDL).select(*WINDOW)
    first = windows.dropDuplicates(WINDOW).join(known, WINDOW, "left_anti")
    first.select(
        *WINDOW, F.lit(1).alias("page_no"), "base_url", "url",
        F.array().cast("array<string>").alias("used"), F.current_timestamp().alias("saved_at"), F.lit(False).alias("stalled"),
    ).write.mode("append").parquet(path)


def retry_stalled(spark: SparkSession, state: str) -> None:
    """Queue again the requests that never got a usable answer.  Call it while the
    stream is stopped, since requests under way have no page yet either."""
    path = _positions(state)
    stalled = _saved(spark, path, POSITION_DDL).join(landed_pages(spark, state), [*WINDOW, "page_no"], "left_anti")
    again = _latest(stalled, "saved_at").withColumns({"saved_at": F.current_timestamp(), "stalled": F.lit(False)})
    again.write.mode("append").parquet(path)


def _latest(rows: DataFrame, time_column: str) -> DataFrame:
    """One row per requested page, the latest."""
    rest = [c for c in rows.columns if c not in (*WINDOW, "page_no")]
    best = rows.groupBy(*WINDOW, "page_no").agg(F.max_by(F.struct(*rest), time_column).alias("r"))
    return best.select(*WINDOW, "page_no", "r.*")


def stream_harvest(
    spark: SparkSession,
    state: str,
    checkpoint: str,
    transport_factory: Callable[[], FE.Transport],
    parallelism: int | None = None,
    tries: int | None = 10,
    sleep=time.sleep,
    interval: str = "0 seconds",
    turn: float = 30,
) -> StreamingQuery:
    """Harvest all queued windows, page by page, until each list ends.

    At most ``parallelism`` requests run at once (default: one per core).  Positions
    are saved after each ``turn`` (seconds), in which a window moves at least one
    page on; longer turns mean fewer batches and more to repeat after a crash.  The
    stream then waits for further windows; ``processAllAvailable()`` returns when
    every chain has ended.
    """
    tasks = parallelism or spark.sparkContext.defaultParallelism

    def batch(waiting: DataFrame, batch_id: int) -> None:
        path = f"{state.rstrip('/')}/pages/batch={batch_id}"
        requests = _latest(waiting, "saved_at").where("stalled is not true").repartition(tasks)
        pages = requests.mapInPandas(_land(transport_factory, sleep, tries, turn), PAGE_DDL)
        pages.write.mode("append").partitionBy("source").parquet(path)
        landed = _saved(waiting.sparkSession, path, PAGE_DDL).drop("xml")
        rest = [c for c in landed.columns if c not in WINDOW]
        reached = landed.groupBy(*WINDOW).agg(F.max_by(F.struct(*rest), F.struct("page_no", "fetched_at")).alias("r"))
        following = reached.select(*WINDOW, "r.*").where("next_url is not null")
        if following.isEmpty():  # an empty file would start another batch
            return
        following.select(
            *WINDOW, (F.col("page_no") + 1).alias("page_no"), "base_url", F.col("next_url").alias("url"),
            "used", F.current_timestamp().alias("saved_at"), "stalled",
        ).coalesce(1).write.mode("append").parquet(_positions(state))

    queue = spark.readStream.schema(POSITION_DDL).parquet(_positions(state))
    writer = queue.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=interval).queryName("harvest").start()


def landed_pages(spark: SparkSession, state: str) -> DataFrame:
    """One row per harvested page, without its body: the window, page_no (from 1),
    request_url, fetched_at and token."""
    pages = _saved(spark, f"{state.rstrip('/')}/pages", PAGE_DDL)
    return _latest(pages.select(*WINDOW, "page_no", "request_url", "fetched_at", "token"), "fetched_at")
