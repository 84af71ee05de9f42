"""Probability of texts under two models of the corpus.

The context-tree model (Willems, Shtarkov and Tjalkens, 1995) predicts a text
byte by byte, each byte as eight binary decisions.  For every context of up to
``DEPTH`` preceding bytes, a Krichevsky-Trofimov estimate predicts the next
decision; the estimates of all depths are mixed by how well each depth explains
the training texts.  The other model is a smoothed count of single words.

ASCII letters are compared without case in both.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, work_dir
from .textbytes import WordFinder, WordTable, mix, not_white, text_blocks
from .worker import shared

DEPTH = 6
#: Most runs of ``DEPTH`` + 1 bytes, and most words, in one broadcast.
RUNS, FREQUENT = 2_000_000, 500_000
#: Groups that contexts are dealt to by their last two bytes.
GROUPS = 1009
#: Distinct keys that a task counts before it passes the counts on.
TALLY = 4_000_000

_GRAM, _WORD, _OTHER = 0, 1, 2


def _grams(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``DEPTH`` before it as one integer, and where texts
    start.  0xFF, which UTF-8 never uses, ends a text and precedes the next."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    row = np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    padded = np.full(len(data) + DEPTH * len(offsets), 255, np.uint64)
    padded[np.arange(len(data)) + DEPTH * row] = lower[data]
    grams = padded[DEPTH:].copy()
    for k in range(1, DEPTH + 1):
        grams |= padded[DEPTH - k : -k] << np.uint64(8 * k)
    return grams, offsets + DEPTH * np.arange(len(offsets))


def _real(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """False for the padding between texts, but for one end mark each."""
    real = np.ones(len(grams), bool)
    for k in range(1, DEPTH):
        real[starts[1:] - k] = False
    return real


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def corpus_counts(docs: DataFrame, text: str, train: str) -> DataFrame:
    """``(kind, key, n)``: how often the texts where ``train`` is true hold each
    word (by its hash) and each run of ``DEPTH`` + 1 bytes, and how often the
    other texts hold each run."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WordFinder(not_white())
        held: dict[int, list] = {_GRAM: [], _WORD: [], _OTHER: []}
        sizes = dict.fromkeys(held, 0)

        def merged(kind: int, least: int) -> Iterator[pa.RecordBatch]:
            if sizes[kind] > least:
                keys, n = _counted(*(np.concatenate(x) for x in zip(*held[kind], strict=True)))
                held[kind], sizes[kind] = [(keys, n)], len(keys)
                if len(keys) > least // 2:
                    held[kind], sizes[kind] = [], 0
                    kinds = pa.array(np.full(len(keys), kind, np.int32))
                    yield pa.record_batch([kinds, pa.array(keys.view(np.int64)), pa.array(n)], ["kind", "key", "n"])

        for batch in batches:
            for train in (True, False):
                texts = batch.column(0).filter(batch.column(1) if train else pc.invert(batch.column(1)))
                for _, offsets, data in text_blocks(texts):
                    grams, starts = _grams(offsets, data)
                    found = {_GRAM if train else _OTHER: grams[_real(grams, starts)]}
                    if train:
                        found[_WORD] = finder.find(offsets, data).hashes
                    for kind, keys in found.items():
                        held[kind].append(_counted(keys))
                        sizes[kind] += len(held[kind][-1][0])
                        yield from merged(kind, TALLY)
        for kind in held:
            yield from merged(kind, 0)

    rows = docs.select(text, train).mapInArrow(count, "kind int, key bigint, n bigint")
    # tasks have counted already, so rows meet before they are added up
    return rows.repartition("kind", "key").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x > 0, by Stirling's series from x + 6 on."""
    shift = sum(np.log(x + k) for k in range(6))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _mixed(counts: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight of a node's own estimate against its subtree's, and ln of the
    mixture, given ln of the product over its children."""
    own = _log_kt(counts[:, 0], counts[:, 1])
    return 1 / (1 + np.exp(np.clip(below - own, -60, 60))), np.logaddexp(own, below) - np.log(2)


def _decisions(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight decisions on the last byte: the decisions before
    it (a number from 1 to 255), and its outcome."""
    last = grams & np.uint64(255)
    for k in range(8):
        yield np.uint64(1 << k) | last >> np.uint64(8 - k), last >> np.uint64(7 - k) & np.uint64(1)


def _odds(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 1] + 0.5) / (counts.sum(axis=1) + 1)


def _subtree(table: pa.Table) -> pa.Table:
    """Predictions from contexts of two bytes and more, for all contexts that end
    in certain two bytes.

    Has a row for each run of bytes: how often all texts hold it (``n``), and the
    probabilities of its eight decisions, NaN where training texts lack the last
    two bytes of the context.  Further rows, without ``n``, hold what the nodes of
    these contexts add to those of one byte.

    Runs that only other texts hold have nodes without counts, which leave the
    mixture as it is.
    """
    grams, place = np.unique(table["key"].to_numpy().view(np.uint64), return_inverse=True)
    n = table["n"].to_numpy()
    trained = np.bincount(place, n * (table["kind"].to_numpy() == _GRAM), len(grams))
    steps = list(_decisions(grams))
    # a node's key is its context, then the decisions before it
    nodes, leaf = np.unique(np.concatenate([grams & ~np.uint64(255) | path for path, _ in steps]), return_inverse=True)
    ones = np.bincount(leaf, np.concatenate([trained * outcome for _, outcome in steps]), len(nodes))
    counts = np.stack([np.bincount(leaf, np.tile(trained, 8), len(nodes)) - ones, ones], axis=1)
    mixture, one, at = _log_kt(counts[:, 0], counts[:, 1]), _odds(counts), np.arange(len(nodes))
    for depth in range(DEPTH - 1, 0, -1):
        seen = counts.any(axis=1)[at]
        nodes, up = np.unique(nodes & np.uint64((1 << 8 * depth + 8) - 1), return_inverse=True)
        counts = np.stack([np.bincount(up, c, len(nodes)) for c in counts.T], axis=1)
        below = np.bincount(up, mixture, len(nodes))
        if depth == 1:
            one[~seen] = np.nan
            break
        weight, mixture = _mixed(counts, below)
        at, odds = up[at], _odds(counts)
        # a context never seen says nothing against its parent
        one = np.where(seen, weight[at] * odds[at] + (1 - weight[at]) * one, odds[at])
    one = one[leaf].reshape(8, -1)
    odds = np.stack([np.where(outcome == 1, p, 1 - p) for p, (_, outcome) in zip(one, steps, strict=True)], axis=1)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, odds.size + 1, 8, np.int32)), pa.array(odds.ravel(), pa.float32()))
    none, names = pa.nulls(len(grams), pa.float64()), ["key", "n", "odds", "zeros", "ones", "below"]
    total = pa.array(np.bincount(place, n, len(grams)).astype(np.int64))
    runs = pa.table([pa.array(grams.view(np.int64)), total, lists, none, none, none], names)
    top = [pa.array(nodes.view(np.int64)), pa.nulls(len(nodes), pa.int64()), pa.nulls(len(nodes), lists.type)]
    return pa.concat_tables([runs, pa.table([*top, *(pa.array(x) for x in (*counts.T, below))], names)])


def _top(nodes: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Odds, weights and whether training texts have them, of the nodes without
    context and of those with one byte."""
    at = nodes["key"].to_numpy()
    counts, below = np.zeros((1 << 16, 2)), np.zeros(1 << 16)
    counts[at] = np.column_stack([nodes["zeros"].to_numpy(), nodes["ones"].to_numpy()])
    below[at] = nodes["below"].to_numpy()
    weight, mixture = _mixed(counts, below)
    root = counts.reshape(256, 256, 2).sum(axis=0)
    first, _ = _mixed(root, mixture.reshape(256, 256).sum(axis=0))
    return [(_odds(root), first, root.any(axis=1)), (_odds(counts), weight, counts.any(axis=1))]


def _predict(grams: np.ndarray, odds: np.ndarray, top: list) -> np.ndarray:
    """log10 probability of the last byte of each gram after the others, given
    the probabilities of its decisions from contexts of two bytes and more."""
    total = np.zeros(len(grams))
    for k, (path, outcome) in enumerate(_decisions(grams)):
        p, seen = odds[:, k].astype(float), ~np.isnan(odds[:, k])
        for node, (own, weight, known) in ((grams & np.uint64(0xFF00) | path, top[1]), (path, top[0])):
            node = node.astype(int)
            here = np.where(outcome == 1, own[node], 1 - own[node])
            p = np.where(seen, weight[node] * here + (1 - weight[node]) * p, here)
            seen = known[node]
        total += np.log10(p)
    return total


def _run_scores(counts: DataFrame) -> DataFrame:
    """``(key, n, log)`` of every run of ``DEPTH`` + 1 bytes: how often the texts
    hold it, and the log10 probability of its last byte after the others."""
    grams = counts.where(F.col("kind") != _WORD)
    group = F.expr(f"(shiftright(key, 8) & 65535) % {GROUPS}")
    parts = materialize(grams.groupBy(group.alias("part")).applyInArrow(
        _subtree, "key bigint, n bigint, odds array<float>, zeros double, ones double, below double"
    ))
    sums = [F.sum(c).alias(c) for c in ("zeros", "ones", "below")]
    top = counts.sparkSession.sparkContext.broadcast(_top(parts.where("n is null").groupBy("key").agg(*sums).toArrow()))

    @F.arrow_udf("double")
    def finish(keys: pa.Array, odds: pa.Array) -> pa.Array:
        return pa.array(_predict(keys.to_numpy().view(np.uint64), odds.flatten().to_numpy().reshape(-1, 8), top.value))

    return parts.where("n is not null").select("key", "n", finish("key", "odds").alias("log"))


def _frequent(rows: DataFrame, value: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent keys, at most so many, with their values."""
    rest, least = most, None
    for level in rows.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        if level["count"] > rest:
            break
        rest, least = rest - level["count"], level.n
    if not least:
        return np.zeros(0, np.uint64), np.zeros(0)
    often = rows.where(F.col("n") >= least).select("key", value).toArrow()
    return often["key"].to_numpy().view(np.uint64), often[value].to_numpy()


def score_texts(docs: DataFrame, train: str, text: str = "text") -> DataFrame:
    """Score every text by models of the texts where column ``train`` is true.

    Adds ``tree_score`` and ``word_score`` (log10 probabilities), ``n_bytes``,
    ``n_words`` and ``n_known`` (both with one end mark per text; known ones
    occur in training texts) and ``train_words``.  A word that occurs c times
    among N in training, V of them distinct, counts (c + 0.1) / (N + 0.1 (V + 1)).
    Columns of these names are replaced.  A null text counts as empty, and a
    null ``train`` as false.

    Frequent words and runs of bytes are looked up in broadcast tables; the rest
    are joined with their counts or scores as rows.
    """
    spark = docs.sparkSession
    new = ["tree_score", "word_score", "n_bytes", "n_words", "n_known", "train_words"]
    row = F.struct(*(c for c in docs.columns if c not in new and c != text))
    docs = docs.select(row.alias("row"), F.coalesce(text, F.lit("")).alias("text"),
                       F.coalesce(F.col(train), F.lit(False)).alias("train"))
    counts = materialize(corpus_counts(docs, "text", "train"))
    words = counts.where(F.col("kind") == _WORD)
    ends = docs.where("train").count()
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    total, distinct = size.n + ends, size.v + (ends > 0)
    below = np.log10(total + 0.1 * (distinct + 1))

    frequent = spark.sparkContext.broadcast(_frequent(words.withColumn("log", F.log10(F.col("n") + 0.1) - float(below)), "log", FREQUENT))
    runs = _run_scores(counts)
    known_runs = spark.sparkContext.broadcast(_frequent(runs.withColumn("log", F.col("log").cast("float")), "log", RUNS))

    name = f"words {work_dir(spark, 'words')}"

    @F.arrow_udf("n_words bigint, known bigint, score double, rare array<bigint>")
    def look_up(texts: pa.Array) -> pa.Array:
        finder, parts = WordFinder(not_white()), []
        table, logs = shared(name, lambda: _table(*frequent.value))
        for _, offsets, data in text_blocks(texts):
            found = finder.find(offsets, data)
            at = table.find(found.hashes)
            sums = np.concatenate([[0.0], np.cumsum(logs[at], dtype=float)])[found.first]
            rare = np.concatenate([[0], np.cumsum(at < 0)])[found.first]
            lists = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(found.hashes[at < 0].view(np.int64)))
            number = found.counts()
            parts.append(pa.StructArray.from_arrays(
                [pa.array(number), pa.array(number - np.diff(rare)), pa.array(np.diff(sums)), lists],
                ["n_words", "known", "score", "rare"],
            ))
        return pa.concat_arrays(parts)

    @F.arrow_udf("score double, rare array<bigint>")
    def look_up_runs(texts: pa.Array) -> pa.Array:
        (table, logs), parts = shared(f"{name} runs", lambda: _table(*known_runs.value, mixed=True)), []
        for _, offsets, data in text_blocks(texts):
            grams, starts = _grams(offsets, data)
            real = _real(grams, starts)
            grams, first = grams[real], offsets + np.arange(len(offsets))
            at = table.find(mix(grams))
            sums = np.concatenate([[0.0], np.cumsum(logs[at], dtype=float)])[first]
            rare = np.concatenate([[0], np.cumsum(at < 0)])[first]
            lists = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(grams[at < 0].view(np.int64)))
            parts.append(pa.StructArray.from_arrays([pa.array(np.diff(sums)), lists], ["score", "rare"]))
        return pa.concat_arrays(parts)

    scored = materialize(docs.select(
        "row", look_up("text").alias("words"), look_up_runs("text").alias("runs"),
        F.length(F.col("text").cast("binary")).cast("bigint").alias("n_bytes"), F.monotonically_increasing_id().alias("at"),
    ))
    rare = scored.select("at", F.explode("words.rare").alias("key")).join(words.select("key", "n"), "key", "left")
    rare = rare.groupBy("at").agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1) - float(below)).alias("score")
    )
    rare_runs = scored.select("at", F.explode("runs.rare").alias("key")).join(runs.select("key", "log"), "key")
    rare_runs = rare_runs.groupBy("at").agg(F.sum("log").alias("tree"))
    end = float(np.log10(ends + 0.1) - below)
    return scored.join(rare.select("at", F.struct("known", "score").alias("rare")), "at", "left").join(rare_runs, "at", "left").select(
        "row.*",
        (F.col("runs.score") + F.coalesce("tree", F.lit(0.0))).alias("tree_score"),
        (F.col("words.score") + F.coalesce("rare.score", F.lit(0.0)) + end).alias("word_score"),
        "n_bytes",
        (F.col("words.n_words") + 1).alias("n_words"),
        (F.col("words.known") + F.coalesce("rare.known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_words"),
    )


def _table(keys: np.ndarray, values: np.ndarray, mixed: bool = False) -> tuple[WordTable, np.ndarray]:
    """Finds keys, or their mixed bits, and the values in the same order with a 0
    behind them for keys not found."""
    table = WordTable(max(len(keys), 1))
    table.add(mix(keys) if mixed else keys)
    return table, np.append(values, values.dtype.type(0))
