"""Token id files, compressed with a grammar and readable at any position.

Documents are encoded in id order and cut into blocks.  In each block the
Re-Pair method (Larsson and Moffat, 2000) replaces frequent pairs of
neighbouring symbols by new symbols, again and again.  A block is one row of a
Parquet dataset, written by Spark so that retried tasks leave no partial file:

========== =================================================================
part, seq  place of the block: range partition, and number within it
before     ids in the same partition before this block
docs       id and token count of each document, in order
rules      the pair that each new symbol stands for, as unsigned integers
lengths    number of ids that each new symbol expands to, as uint32
body       the symbols of the block, as unsigned integers
========== =================================================================

Symbols are little-endian, of two bytes when the vocabulary leaves room for new
symbols below 65,536 and of four otherwise; ``first_new`` is the first new one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import encoder

#: Ids in a block; the last document of a block may run over.
BLOCK_IDS = 1 << 20
#: A pair is replaced when a round finds it this often, and rounds go on while
#: each shortens the block by at least this share.
LEAST_PAIRS, LEAST_GAIN = 16, 0.02


def _widths(first_new: int) -> tuple[type, type, int]:
    """Types of symbols and of pairs, and the number of new symbols there is room for."""
    if first_new <= 60_000:
        return np.uint16, np.uint32, 65_536 - first_new
    return np.uint32, np.uint64, 1 << 20


def replace_pairs(ids: np.ndarray, first_new: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(body, rules, lengths)`` of the grammar for ``ids``.

    A round replaces many pairs at once: taken by falling count, a pair joins
    when no symbol would then both begin and end a replaced pair, so their
    occurrences cannot overlap.
    """
    symbol, pair, room = _widths(first_new)
    bits = pair(8 * np.dtype(symbol).itemsize)
    body, rules = ids.astype(symbol), []
    while len(body) > 1 and len(rules) < room:
        joined = body[:-1].astype(pair) << bits | body[1:]
        ordered = np.sort(joined)
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
        counts = np.diff(edges)
        often = np.flatnonzero(counts >= LEAST_PAIRS)
        often = often[np.argsort(-counts[often], kind="stable")][: room - len(rules)]
        side, chosen = {}, []
        for key in ordered[edges[often]].tolist():
            a, b = key >> int(bits), key & (1 << int(bits)) - 1
            if a != b and side.get(a, 0) == 0 and side.get(b, 1) == 1:
                side[a], side[b] = 0, 1
                chosen.append(key)
        if not chosen:
            break
        top = first_new + room
        begins, stops = np.zeros(top, bool), np.zeros(top, bool)
        keys = np.sort(np.array(chosen, pair))
        begins[keys >> bits] = True
        stops[keys & pair((1 << int(bits)) - 1)] = True
        at = np.flatnonzero(begins[body[:-1]] & stops[body[1:]])
        slot = np.minimum(np.searchsorted(keys, joined[at]), len(keys) - 1)
        hit = keys[slot] == joined[at]
        at, slot = at[hit], slot[hit]
        body[at] = (first_new + len(rules) + slot).astype(symbol)
        rules += [(k >> int(bits), k & (1 << int(bits)) - 1) for k in keys.tolist()]
        before, body = len(body), np.delete(body, at + 1)
        if len(at) < LEAST_GAIN * before:
            break
    lengths: list[int] = []
    for a, b in rules:
        lengths.append(sum(lengths[x - first_new] if x >= first_new else 1 for x in (a, b)))
    return body, np.array(rules, symbol).reshape(-1, 2), np.array(lengths, np.uint32)


def expand(body: np.ndarray, rules: np.ndarray, first_new: int) -> np.ndarray:
    """The ids that ``body`` stands for."""
    grown: list[list[int]] = []
    for a, b in rules.tolist():
        grown.append(
            (grown[a - first_new] if a >= first_new else [a]) + (grown[b - first_new] if b >= first_new else [b])
        )
    sizes = np.array([1, *map(len, grown)], np.int64)
    table = np.array([0, *(i for x in grown for i in x)], np.uint32)
    new = np.maximum(body.astype(np.int64) - first_new + 1, 0)
    ends = np.cumsum(sizes[new])
    starts = np.cumsum(sizes) - sizes
    out = table[np.repeat(starts[new] - ends + sizes[new], sizes[new]) + np.arange(ends[-1] if len(ends) else 0)]
    plain = new == 0
    out[ends[plain] - 1] = body[plain]
    return out


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, text: str = "text", id: str = "doc_id") -> None:
    """Encode every text, add the id ``end`` after each, and write the files to
    the new folder ``path`` in ascending order of the documents' ids.

    A null text counts as empty.  Rows without an id come first, and rows that
    share an id stay side by side.  Other columns are not written.
    """
    kind = docs.schema[id].dataType.simpleString()
    schema = (
        f"part int, seq int, before bigint, n_ids bigint, docs array<struct<id: {kind}, n_tokens: int>>, "
        "first_new int, rules binary, lengths binary, body binary"
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer, special=True)
        first_new = max(tokens.tokenizer.get_vocab_size(), end + 1)
        part, seq, before = TaskContext.get().partitionId(), 0, 0
        names, sizes, held, count = [], [], [], 0

        def block() -> pa.RecordBatch:
            body, rules, lengths = replace_pairs(np.concatenate(held), first_new)
            packed = pa.StructArray.from_arrays(
                [pa.concat_arrays(names), pa.array(np.concatenate(sizes), pa.int32())], ["id", "n_tokens"]
            )
            values = [part, seq, before, count]
            columns = [pa.array([x], t) for x, t in zip(values, (pa.int32(), pa.int32(), pa.int64(), pa.int64()), strict=True)]
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(packed)], pa.int32()), packed))
            columns.append(pa.array([first_new], pa.int32()))
            columns += [pa.array([x.tobytes()], pa.binary()) for x in (rules, lengths, body)]
            return pa.record_batch(
                columns, ["part", "seq", "before", "n_ids", "docs", "first_new", "rules", "lengths", "body"]
            )

        for batch in batches:
            for row, bounds, ids in tokens.blocks(batch.column(1)):
                names.append(batch.column(0).slice(row, len(bounds) - 1))
                sizes.append(np.diff(bounds) + 1)
                held.append(np.insert(ids, bounds[1:], end))
                count += len(held[-1])
                if count >= BLOCK_IDS:
                    yield block()
                    seq, before = seq + 1, before + count
                    names, sizes, held, count = [], [], [], 0
        if held:
            yield block()

    ordered = docs.select(id, text).repartitionByRange(id).sortWithinPartitions(id, text)
    ordered.mapInArrow(encode, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: ``id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    files = spark.read.parquet(path)
    kind = files.schema["docs"].dataType.elementType["id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                first_new = batch.column("first_new")[k].as_py()
                symbol = _widths(first_new)[0]
                rules, body = (np.frombuffer(batch.column(x)[k].as_py(), symbol) for x in ("rules", "body"))
                ids = expand(body, rules.reshape(-1, 2), first_new)
                docs = batch.column("docs")[k].values
                sizes = docs.field("n_tokens").to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                data = pa.Array.from_buffers(
                    pa.binary(), len(sizes),
                    [None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32)), pa.py_buffer(ids)],
                )
                start = pa.array(batch.column("start")[k].as_py() + ends - sizes, pa.int64())
                yield pa.record_batch(
                    [docs.field("id"), start, pa.array(sizes), data], ["id", "start", "n_tokens", "ids"]
                )

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    blocks = files.join(F.broadcast(parts), "part").select(
        "docs", "first_new", "rules", "body", (F.col("base") + F.col("before")).alias("start")
    )
    return blocks.mapInArrow(decode, f"id {kind}, start bigint, n_tokens bigint, ids binary")


def read_range(spark: SparkSession, path: str, part: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one partition of the files.  Only symbols
    that reach into the range are expanded, found by their lengths."""
    blocks = spark.read.parquet(path).where(
        (F.col("part") == part) & (F.col("before") < stop) & (F.col("before") + F.col("n_ids") > start)
    )
    out = [np.zeros(0, np.uint32)]
    for row in blocks.orderBy("seq").toLocalIterator():
        symbol = _widths(row.first_new)[0]
        body, rules = np.frombuffer(row.body, symbol), np.frombuffer(row.rules, symbol).reshape(-1, 2)
        sizes = np.concatenate([[1], np.frombuffer(row.lengths, np.uint32)]).astype(np.int64)
        ends = np.cumsum(sizes[np.maximum(body.astype(np.int64) - row.first_new + 1, 0)])
        low, high = max(start - row.before, 0), min(stop - row.before, row.n_ids)
        a, b = np.searchsorted(ends, low, "right"), np.searchsorted(ends, high, "left") + 1
        base = ends[a - 1] if a else 0
        out.append(expand(body[a:b], rules, row.first_new)[low - base : high - base])
    return np.concatenate(out)
