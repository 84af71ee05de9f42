"""The streamed harvest, against a made-up service that logs its requests."""

import pathlib
import urllib.parse

import pytest

from scriptorium.sources import fetch as FE
from scriptorium.streaming import harvest as SH

WINDOWS = "source string, chain string, start_seq bigint, base_url string, url string"


def made_up_service(folder, pages, broken_at=None):
    """Lists of ``pages[name]`` pages.  While the file ``down`` exists, requests for
    page ``broken_at`` fail in a way the client does not expect."""
    log, down = folder / "requests", folder / "down"

    def make():
        def get(url):
            name, _, query = url.partition("?")
            token = urllib.parse.unquote(query.partition("resumptionToken=")[2])
            n = int(token.split("|")[1]) if token else 1
            if down.exists() and n == broken_at:
                raise RuntimeError("made-up crash")
            with open(log, "a") as f:
                f.write(f"{name} {n}\n")
            if n > pages[name]:
                return FE.Response(500, None)
            following = f"t&amp;|{n + 1}" if n != pages[name] else ""
            if name == "loop":
                following = f"t|{n % 2 + 1}"
            return FE.Response(200, f"<OAI-PMH><ListRecords><resumptionToken>{following}</resumptionToken></ListRecords></OAI-PMH>")

        return get

    return make, lambda: sorted(log.read_text().split("\n")[:-1])


def run(spark, state, make, **options):
    stream = SH.stream_harvest(spark, state, f"{state}/checkpoint", make, sleep=lambda s: None, **options)
    try:
        stream.processAllAvailable()
    finally:
        stream.stop()


def seen(spark, state):
    return sorted((r.chain, r.page_no) for r in SH.landed_pages(spark, state).collect())


def test_goes_on_with_the_next_page_after_a_stop(spark, tmp_path):
    state = str(tmp_path / "state")
    make, requests = made_up_service(tmp_path, {"a": 4, "b": 1}, broken_at=3)
    windows = spark.createDataFrame([("inspire", "a", 0, "a", "a"), ("arxiv", "b", 0, "b", "b")] * 2, WINDOWS)
    SH.add_windows(windows, state)
    pathlib.Path(tmp_path / "down").touch()
    with pytest.raises(Exception, match="made-up crash"):
        run(spark, state, make)
    assert seen(spark, state) == [("a", 1), ("a", 2), ("b", 1)]
    (tmp_path / "down").unlink()
    SH.add_windows(windows, state)  # known windows do not start again
    run(spark, state, make)
    assert seen(spark, state) == [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 1)]
    assert requests() == ["a 1", "a 2", "a 3", "a 4", "b 1"]
    loadable = spark.read.parquet(f"{state}/pages/*/source=inspire")
    assert sorted(r.page_seq for r in loadable.collect()) == [0, 1, 2, 3]


def test_repeated_tokens_end_a_harvest_and_stalled_requests_can_be_retried(spark, tmp_path):
    state = str(tmp_path / "state")
    make, requests = made_up_service(tmp_path, {"loop": 9, "gone": 0})
    SH.add_windows(spark.createDataFrame([("s", "loop", 0, "loop", "loop"), ("s", "gone", 0, "gone", "gone")], WINDOWS), state)
    run(spark, state, make, tries=2)
    # t|2 leads to page 2, whose t|1 leads to page 1, whose t|2 has been used
    assert seen(spark, state) == [("loop", 1), ("loop", 2), ("loop", 3)]
    assert requests().count("gone 1") == 2
    make, _ = made_up_service(tmp_path, {"loop": 9, "gone": 1})
    SH.retry_stalled(spark, state)
    run(spark, state, make)
    assert seen(spark, state) == [("gone", 1), ("loop", 1), ("loop", 2), ("loop", 3)]


@pytest.mark.parametrize("body, expected", [
    (None, (False, None)),
    ("", (False, None)),
    ("<a><b></a>", (False, None)),
    ("<a/>text", (False, None)),
    ("<a><error code='x'/></a>", (True, None)),
    ("<a><resumptionToken>t</resumptionToken></a>", (True, None)),
    ("<o:a><o:ListRecords><o:resumptionToken>x&lt;<![CDATA[&]]></o:resumptionToken></o:ListRecords></o:a>", (True, "x<&")),
    ("<a><ListRecords><resumptionToken> \n</resumptionToken></ListRecords></a><!-- end -->", (True, None)),
])
def test_page_token(body, expected):
    assert SH.page_token(body) == expected


def test_a_turn_lands_many_pages_and_asks_in_vain_only_once(spark, tmp_path):
    state = str(tmp_path / "state")
    make, _ = made_up_service(tmp_path, {"long": 12, "cut": 12})

    refused = tmp_path / "refused"

    def refuses_page_4():
        get = make()

        def answer(url):
            if not (url.startswith("cut") and url.endswith("%7C4")):
                return get(url)
            with open(refused, "a") as f:
                f.write("x")
            return FE.Response(500, None)

        return answer

    SH.add_windows(spark.createDataFrame([("s", n, 0, n, n) for n in ("long", "cut")], WINDOWS), state)
    run(spark, state, refuses_page_4, tries=3)
    assert seen(spark, state) == [("cut", k) for k in (1, 2, 3)] + [("long", k) for k in range(1, 13)]
    assert refused.read_text() == "xxx"
    assert len(list((tmp_path / "state/pages").glob("batch=*/source=s"))) == 1
    SH.retry_stalled(spark, state)
    run(spark, state, make)
    assert seen(spark, state) == [(n, k) for n in ("cut", "long") for k in range(1, 13)]


def test_a_turn_without_time_moves_every_window_one_page_on(spark, tmp_path):
    state = str(tmp_path / "state")
    make, _ = made_up_service(tmp_path, {"a": 3, "b": 2})
    SH.add_windows(spark.createDataFrame([("s", n, 0, n, n) for n in "ab"], WINDOWS), state)
    run(spark, state, make, turn=0)
    assert seen(spark, state) == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2)]
    assert len(list((tmp_path / "state/pages").glob("batch=*/source=s"))) == 3
