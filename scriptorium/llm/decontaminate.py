"""Finds benchmark passages in training documents and removes them.

Every window of ten consecutive words of a benchmark item (an item of fewer
words is one window) goes into a hash set that is broadcast.  Documents are
scanned where they lie: word windows are hashed for whole column blocks, and
each window whose hash is in the set is compared word by word.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .textbytes import WordFinder, letters_and_digits, text_blocks

WINDOW = 10
#: Most windows in one broadcast set.  A larger benchmark is scanned for in
#: several passes, each with a set of this size.
SET_WINDOWS = 250_000

OVERLAP = (
    "n_words bigint, runs array<struct<first: int, last: int, start: int, stop: int>>, items array<string>"
)
_OVERLAP = pa.struct([
    ("n_words", pa.int64()),
    ("runs", pa.list_(pa.struct([(k, pa.int32()) for k in ("first", "last", "start", "stop")]))),
    ("items", pa.list_(pa.string())),
])


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """``(words, items)``: each distinct window, its words joined by spaces,
    with the ids (as text) of the items that hold it."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, items = [], []
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = re.findall(rb"[0-9a-z\x80-\xff]+", (body or "").encode().lower())
                for k in range(max(len(own) - window, 0) + 1 if own else 0):
                    words.append(b" ".join(own[k : k + window]))
                    items.append(name)
            yield pa.record_batch([pa.array(words, pa.binary()), pa.array(items, pa.string())], ["words", "item"])

    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    return rows.mapInArrow(split, "words binary, item string").groupBy("words").agg(
        F.collect_set("item").alias("items")
    )


def _scanner(windows: dict[bytes, list[str]], shared):
    """The scan of a text column for the broadcast set ``shared``; ``windows``
    gives the word counts to look for."""
    sizes = sorted({w.count(b" ") + 1 for w in windows})

    @F.arrow_udf(OVERLAP)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        known = shared.value
        finder = WordFinder(letters_and_digits())
        hashes = {}
        for size in sizes:
            own = [w for w in known if w.count(b" ") + 1 == size]
            ends = np.cumsum([len(w) for w in own])
            body = np.frombuffer(b"".join(own), np.uint8)
            hashes[size] = np.sort(finder.find(np.concatenate([[0], ends]), body).ngrams(size)[1])
        found = []
        for row, offsets, data in text_blocks(texts):
            words = finder.find(offsets, data)
            covered = np.zeros(len(words.starts) + 1, np.int32)
            items: dict[int, set[str]] = {}
            for size, wanted in hashes.items():
                at, seen = words.ngrams(size)
                slot = np.searchsorted(wanted, seen)
                slot[slot == len(wanted)] = 0
                hits = at[wanted[slot] == seen]
                rows = np.searchsorted(words.first, hits, "right") - 1
                for k, r in zip(hits.tolist(), rows.tolist(), strict=True):
                    text = b" ".join(
                        data[a:b].tobytes() for a, b in zip(words.starts[k : k + size], words.ends[k : k + size], strict=True)
                    ).lower()
                    if text in known:
                        covered[k] += 1
                        covered[k + size] -= 1
                        items.setdefault(r, set()).update(known[text])
            for r, n in enumerate(words.counts().tolist()):
                before = earlier[row + r].as_py() if earlier.null_count < len(earlier) else None
                if r not in items and not (before and before["runs"]):
                    found.append({"n_words": n, "runs": [], "items": sorted(before["items"]) if before else []})
                    continue
                first = words.first[r]
                hit = np.zeros(n + 2, np.int8)
                hit[1:-1] = np.cumsum(covered[first : first + n]) > 0
                for run in before["runs"] if before else ():
                    hit[run["first"] + 1 : run["last"] + 1] = 1
                edges = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
                runs = [
                    {"first": a, "last": b, "start": words.starts[first + a] - offsets[r], "stop": words.ends[first + b - 1] - offsets[r]}
                    for a, b in edges.tolist()
                ]
                own = items.get(r, set()) | set(before["items"] if before else ())
                found.append({"n_words": n, "runs": runs, "items": sorted(own)})
        return pa.array(found, _OVERLAP)

    return scan


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "overlap",
                  item: str = "item_id", item_text: str = "text", window: int = WINDOW,
                  set_windows: int = SET_WINDOWS) -> DataFrame:
    """Add a column ``into`` with what each document shares with the benchmark.

    Its fields: ``n_words``; ``runs``, the maximal runs of words covered by
    windows (word positions ``first`` to ``last``, UTF-8 byte positions
    ``start`` to ``stop``, ends excluded); and ``items``, the sorted ids of the
    items found.  Words are runs of ASCII letters, digits and non-ASCII
    characters, compared without ASCII case.

    A null or empty text has no words and no runs.  An item without words is
    never found; one without an id counts for ``runs`` but not for ``items``.
    A column that already has the name ``into`` is replaced.
    """
    spark = docs.sparkSession
    windows = materialize(benchmark_windows(benchmark, item, item_text, window))
    passes = max(1, -(-windows.count() // set_windows))
    part = F.pmod(F.xxhash64("words"), F.lit(passes))
    earlier = F.lit(None).cast(f"struct<{OVERLAP.replace(' bigint', ': bigint').replace(' array', ': array')}>")
    for k in range(passes):
        known = {bytes(r.words): r.items for r in windows.where(part == k).toLocalIterator()}
        scan = _scanner(known, spark.sparkContext.broadcast(known))
        docs = docs.withColumn(into, scan(F.col(text), earlier))
        earlier = F.col(into)
        if k + 1 < passes:  # else all sets would be in memory at once
            docs = materialize(docs)
    return docs


def words_hit(overlap: str = "overlap") -> Column:
    """Number of words of a document that lie inside benchmark windows."""
    return F.aggregate(f"{overlap}.runs", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"])


def remove_runs(text: str = "text", overlap: str = "overlap") -> Column:
    """The text without the runs found in it; a text without runs is unchanged."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for k, own in enumerate(runs.to_pylist()):
            if own:
                body, kept, at = out[k].encode(), [], 0
                for run in own:
                    kept.append(body[at : run["start"]])
                    at = run["stop"]
                out[k] = b"".join([*kept, body[at:]]).decode()
        return pa.array(out, pa.string())

    return cut(F.col(text), F.col(f"{overlap}.runs"))
