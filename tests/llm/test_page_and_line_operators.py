"""Fill-in-the-middle, page text and resampling against brute force.

All texts and pages here are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from test_text_operators import ODD, prose, table

from scriptorium.llm import middle, resample, webtext

LINE = re.compile(r"[^\n]*\n|[^\n]+")


def draws(seed, id, k):
    return int(hashlib.sha256(f"{seed}:{'' if id is None else id}".encode()).hexdigest()[8 * k : 8 * k + 8], 16)


@pytest.mark.parametrize("changed,suffix_first,remembered", [(100, 50, 64 << 20), (60, 0, 100)])
def test_middles_match_brute_force(spark, monkeypatch, changed, suffix_first, remembered):
    monkeypatch.setattr(middle, "REMEMBERED", remembered)
    rng = random.Random(11)
    shared = "\n".join(prose(rng, 30) for _ in range(60))  # a passage that many texts hold
    texts = [*ODD, "\n", "\n\n\n", "a\nb", "a\nb\n", "has <S> inside", "<", "x\n<P", "S>\n<", "\r\n \x0b\n" * 9, "é\n" * 3000]
    texts += [f"{prose(rng, k)}\n{shared}\n\n{prose(rng, 9)}" for k in range(40)] + ["word " * 50_000]
    docs = table(spark, texts).withColumn("middle", F.lit("old")).union(
        table(spark, ["one\ntwo"]).withColumn("doc_id", F.lit(None).cast("bigint")).withColumn("middle", F.lit("")))
    rows = middle.fill_in_middle(docs, changed=changed, suffix_first=suffix_first).select("*", middle.restore().alias("back")).collect()
    assert len(rows) == len(texts) + 1 and {r.shard for r in rows} == {"x"}
    forms = set()
    for r in rows:
        text = "one\ntwo" if r.doc_id is None else texts[r.doc_id] or ""
        lines = LINE.findall(text)
        n = len(lines)
        a, b = sorted(draws(7, r.doc_id, k) % (n + 1) for k in (0, 1))
        prefix, inside, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        if not text or any(m in text for m in middle.MARKERS) or draws(7, r.doc_id, 2) % 100 >= changed:
            want = (text, "plain", n, None, None)
        elif draws(7, r.doc_id, 3) % 100 < suffix_first:
            want = (f"<S>{suffix}<P>{prefix}<M>{inside}", "spm", n, len(prefix), len(inside))
        else:
            want = (f"<P>{prefix}<S>{suffix}<M>{inside}", "psm", n, len(prefix), len(inside))
        assert tuple(r.middle) == want and r.back == text
        forms.add(r.middle.form)
    assert forms == ({"plain", "psm", "spm"} if suffix_first else {"plain", "psm"})
    assert middle.fill_in_middle(docs.where("false")).count() == 0


def test_equal_passages_share_chunks():
    import numpy as np

    rng = random.Random(12)
    passage = "\n".join(prose(rng, 40) for _ in range(100)).encode()
    found = []
    for before in (b"", b"something else, "):
        data = np.frombuffer(before + passage, np.uint8)
        ends = [0, *middle.chunk_ends(data, np.array([0, len(data)]))]
        found.append({data[a:b].tobytes() for a, b in zip(ends, ends[1:])})
    assert len(found[0]) > 20 and len(found[0] - found[1]) <= 1


def test_markers_that_overlap_are_refused(spark):
    with pytest.raises(ValueError):
        middle.fill_in_middle(table(spark, ["a"]), markers=("aba", "<S>", "<M>"))


LONG = "Some words, more words, and yet more words follow here in a sentence of fair length."
PAGES = {
    # made-up pages, each with its article
    f"<body><nav><p>{LONG}</p></nav><div class='ad'>Buy, buy, buy</div><article><h1>T &amp;amp; U</h1><p><b>One\n  two<br><p>Three&nbsp;four.</article>"
    f"<footer>{LONG}</footer>": "T &amp; U\nOne two\nThree four.",
    f"<div id=header><a href=/>Home</a></div><ul class=menu><li><a>A</a><li><a>B</a></ul><div id=x><h1>Head</h1><div><p>{LONG}</p><p>{LONG}</p>"
    f"<h2>Sub</h2><p>Short</p><ul><li>first<li>second</ul></div><div class='sideBar side-bar sidebar'><p>{LONG}</div></div>"
    f"<div id=comments><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><div>2020 Somebody</div>":
        f"Head\n{LONG}\n{LONG}\nSub\nShort\nfirst\nsecond",
    f"<main><header><h1>T</h1></header><section><p>{LONG}</section><section><p>End.</section><section class=cookie-notice>{LONG}</section></main>":
        f"T\n{LONG}\nEnd.",
    f"<table><tr><td><a>m1</a> <a>m2</a><td>{LONG}</table>": LONG,
    f"<div><p>{LONG}<form><p>Name, age, town, street, and more, and more</form><p style='display: none'>no</p><p>a<script>'<p>'</script>b</div>": f"{LONG}\nab",
    "<article><p>cut off in the <b>mid": "cut off in the mid",
    "<!-- <p>x</p> --><nav>x</nav>": "",
    "<div>" * 3000 + "deep, down" + "</div></p></x>" * 3000: "deep, down",
    "just text": "just text", "": "", "   ": "",
}


def test_main_text_of_pages(spark):
    rows = spark.createDataFrame([*enumerate(PAGES), (99, None)], "page_id bigint, html string")
    got = {r.page_id: r.text for r in rows.select("page_id", webtext.extract_text().alias("text")).collect()}
    assert got == {**dict(enumerate(PAGES.values())), 99: ""}


@pytest.mark.parametrize("ngram,part", [(1, 1 << 20), (3, 40)])
def test_resampling_matches_brute_force(spark, monkeypatch, ngram, part):
    monkeypatch.setattr(resample, "PART", part)
    rng = random.Random(13)
    target = [prose(rng, 50), "", None, "ONE two, three"]
    texts = [*ODD, *(prose(rng, rng.randint(1, 60)).replace(" ", rng.choice([" ", ", ", "\n"])) for _ in range(150)), target[0], target[0]]
    docs = table(spark, texts).withColumn("score", F.lit("old"))
    got = {r[0]: tuple(r)[1:] for r in resample.resample(
        docs, spark.createDataFrame([(x,) for x in target], "text string"), share=20, ngram=ngram, buckets=500).collect()}

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, ngram + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % 500 for x in runs]

    own = [features(x) for x in texts]
    s, t = ([b for _, bs in rows for b in bs] for rows in (own, [features(x) for x in target]))
    gain = [math.floor(1000 * math.log((t.count(b) + 1) * (len(s) + 500) / ((s.count(b) + 1) * (len(t) + 500)))) for b in range(500)]
    want = {}
    for k, (_, bs) in enumerate(own):
        weight = sum(gain[b] for b in bs) // len(bs) if bs else 0
        want[k] = [len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((draws(2024, k, 0) + 0.5) / 2**32))), None]
    open_ = sorted((k for k, (n, _) in enumerate(own) if n >= 20), key=lambda k: (-want[k][2], k))
    for rank, k in enumerate(open_[: len(open_) * 20 // 100]):
        want[k][3] = rank + 1
    assert got == {k: tuple(v) for k, v in want.items()}
    none = docs.where("false")
    assert resample.resample(none, none).count() == 0
