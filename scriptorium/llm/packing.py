"""Packs documents into as few fixed-length token sequences as it can.

Texts are cut into pieces that fit a sequence, and a grouping genetic algorithm
(Falkenauer, 1996) packs the pieces.  A population of packings evolves on each
island, which is one partition of the pieces.  A child takes whole well-filled
sequences from one parent, drops the other parent's sequences that hold the
same pieces, and puts the displaced pieces where they fit best.  Between
epochs, full sequences are settled.  The pieces of the others are dealt anew to
fewer islands, and the length patterns of each island's best sequences migrate
with them.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructType

from ..session import materialize
from .tokens import encoder

#: Pieces on an island, packings in its population, and children it tries.
ISLAND, POPULATION, CHILDREN = 20_000, 4, 24
#: Length patterns that an island sends on.
ELITE = 16


def token_pieces(text: str, tokenizer: str, end: int, width: int) -> Column:
    """The ids of a text followed by ``end``, cut into pieces of ``width`` ids of
    which the first may be shorter: an array of ``start``, ``length`` and ``ids``
    (little-endian uint32).  A null text counts as empty."""

    @F.arrow_udf("array<struct<start: bigint, length: int, ids: binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        owners, starts, lengths, ids = [np.zeros(1, np.int64)], [], [], []
        for _, bounds, own in encoder(tokenizer, special=True).blocks(texts):
            own = np.insert(own, bounds[1:], end)
            sizes = np.diff(bounds) + 1
            number = -(-sizes // width)
            row_end = np.repeat(np.cumsum(sizes), number)
            last = np.repeat(np.cumsum(number), number) - np.arange(number.sum()) - 1
            stop = row_end - last * width
            start = np.maximum(stop - width, row_end - np.repeat(sizes, number))
            owners.append(number)
            starts.append(start - row_end + np.repeat(sizes, number))
            lengths.append(stop - start)
            ids.append(own)
        size = np.concatenate([np.zeros(0, np.int64), *lengths])
        body = pa.Array.from_buffers(
            pa.binary(), len(size),
            [None, pa.py_buffer((4 * np.concatenate([[0], np.cumsum(size)])).astype(np.int32)),
             pa.py_buffer(np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.uint32))],
        )
        start = pa.array(np.concatenate([np.zeros(0, np.int64), *starts]), pa.int64())
        pieces = pa.StructArray.from_arrays([start, pa.array(size, pa.int32()), body], ["start", "length", "ids"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(owners)), pa.int32()), pieces)

    return cut(F.col(text))


class Packing:
    """Groups of items, with the room left in each."""

    def __init__(self, width: int):
        self.width, self.groups, self.room = width, [], []

    def add(self, group: list[int], room: int) -> None:
        self.groups.append(group)
        self.room.append(room)

    def best_fit(self, items: list[int], sizes: list[int]) -> None:
        """Put items, in the order given, where the least room stays."""
        by_room: dict[int, list[int]] = {}
        open_ = 0  # bit r is set while some group has room r
        for k, room in enumerate(self.room):
            by_room.setdefault(room, []).append(k)
            open_ |= 1 << room
        for item in items:
            size = sizes[item]
            fits = open_ >> size
            if fits:
                room = size + (fits & -fits).bit_length() - 1
                k = by_room[room].pop()
                if not by_room[room]:
                    open_ ^= 1 << room
                self.groups[k].append(item)
            else:
                room, k = self.width, len(self.groups)
                self.add([item], 0)
            self.room[k] = room - size
            by_room.setdefault(room - size, []).append(k)
            open_ |= 1 << (room - size)

    def cost(self) -> tuple[int, float]:
        """Fewest groups first; among those, the most uneven filling."""
        return len(self.groups), -sum((self.width - r) ** 2 for r in self.room)


def crossed(base: Packing, donor: Packing, sizes: list[int], rng: np.random.Generator) -> Packing:
    """A child with some of the donor's well-filled groups, and as large a share of
    those of ``base`` that hold none of the same items.  All other items go where they
    fit best.  How many groups live on is drawn anew for each child.

    Groups are well filled as long as the room in them, fullest first, adds up to no
    more than the fewest groups would leave."""
    spare = -sum(sizes) % base.width
    child, taken = Packing(base.width), set()
    share = rng.random() ** 2
    for parent in (donor, base):
        order = np.argsort(parent.room, kind="stable")
        full = order[: int(np.searchsorted(np.cumsum(np.array(parent.room)[order]), spare, "right"))]
        for k in rng.permutation(full)[: math.ceil(len(full) * share)].tolist():
            if taken.isdisjoint(parent.groups[k]):
                child.add(list(parent.groups[k]), parent.room[k])
                spare -= parent.room[k]
                taken.update(parent.groups[k])
    child.best_fit(sorted((i for i in range(len(sizes)) if i not in taken), key=lambda i: -sizes[i]), sizes)
    return child


def evolve(sizes: list[int], width: int, patterns: list[list[int]], rng: np.random.Generator) -> Packing:
    """The best packing that crossover finds; it ends early at the lower bound.

    The first packings take items in random order, so that good groups are many and
    various; one of them begins with sequences that did well elsewhere."""
    least = -(-sum(sizes) // width)
    population = []
    for k in range(POPULATION):
        packing, items = Packing(width), rng.permutation(len(sizes)).tolist()
        if k == 0 and patterns:  # the same lengths, made of own items
            stock: dict[int, list[int]] = {}
            for i in items:
                stock.setdefault(sizes[i], []).append(i)
            for pattern in patterns:
                while all(len(stock.get(s, ())) >= pattern.count(s) for s in set(pattern)):
                    packing.add([stock[s].pop() for s in pattern], width - sum(pattern))
            left = {i for own in stock.values() for i in own}
            items = [i for i in items if i in left]
        packing.best_fit(items, sizes)
        population.append(packing)
    for _ in range(CHILDREN if len(sizes) > 1 else 0):
        a, b = rng.choice(POPULATION, 2, replace=False)
        child = crossed(population[a], population[b], sizes, rng)
        worst = max(range(POPULATION), key=lambda k: population[k].cost())
        if child.cost() < population[worst].cost():
            population[worst] = child
        if len(child.groups) <= least:
            return child
    return min(population, key=Packing.cost)


def pack(pieces: DataFrame, width: int, length: str = "length", island: int = ISLAND, epochs: int = 4,
         seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    No sequence holds more than ``width`` tokens, and the pieces of a sequence
    lie side by side from 0.  ``length`` must be from 0 to ``width``.  All
    columns travel with the pieces; ``sequence_id`` and ``offset`` are replaced
    if they exist.  An epoch needs one pass over the pieces still open, a few
    for each island of the epoch before.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    plain = pieces.select(*columns)
    state = StructType(list(plain.schema)).add("sequence_id", LongType()).add("offset", IntegerType())
    state = state.add("settled_", BooleanType()).add("pattern_", ArrayType(IntegerType()))
    for field in state:
        field.nullable = True

    def run(epoch: int, last: bool):
        def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = list(batches)
            if not held:
                return
            table = pa.Table.from_batches(held)
            patterns = [x for x in table["pattern_"].to_pylist() if x]
            table = table.filter(pc.is_null(table["pattern_"]))
            sizes = table[length].to_pylist()
            task = TaskContext.get().partitionId()
            best = evolve(sizes, width, patterns, np.random.default_rng([seed, epoch, task]))
            sequence, offset, done = (np.zeros(len(sizes), t) for t in (np.int64, np.int32, bool))
            base = (epoch << 56) + (task << 28)
            for k, (group, room) in enumerate(zip(best.groups, best.room, strict=True)):
                at = 0
                for i in group:
                    sequence[i], offset[i], done[i] = base + k, at, last or room <= width // 256
                    at += sizes[i]
            out = table.select(columns).append_column("sequence_id", pa.array(sequence))
            out = out.append_column("offset", pa.array(offset)).append_column("settled_", pa.array(done))
            out = out.append_column("pattern_", pa.nulls(len(sizes), pa.list_(pa.int32())))
            yield from out.combine_chunks().to_batches()
            if not last:
                top = np.argsort(best.room, kind="stable")[:ELITE].tolist()
                elite = [[sizes[i] for i in best.groups[k]] for k in top]
                yield pa.record_batch(
                    [pa.nulls(len(elite), f.type) for f in out.schema][:-1] + [pa.array(elite, pa.list_(pa.int32()))],
                    out.schema.names,
                )

        return settle

    open_ = plain.withColumn("pattern_", F.lit(None).cast("array<int>"))
    done = []
    count = plain.count()
    for epoch in range(epochs):
        islands = -(-count // island) or 1
        last = islands == 1 or epoch == epochs - 1
        packed = materialize(open_.repartition(islands).mapInArrow(run(epoch, last), state))
        done.append(packed.where("settled_"))
        if last:
            break
        open_ = packed.where("not settled_ or pattern_ is not null").select(*columns, "pattern_")
        count = packed.where("not settled_").count()
        if not count:
            break
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.drop("settled_", "pattern_")
