"""Groups texts whose sets of word shingles are nearly equal.

The join is exact.  It finds every pair of texts with a Jaccard similarity at or
above the threshold, and links are followed across pairs:

1. A text cannot have a partner when too many of its shingles occur in no other
   text.  A fixed part of the hash space shows this for most texts, so only that
   part is shuffled.
2. The sets that remain are ordered by rising frequency.  Two similar sets share
   a shingle near their start (prefix filtering), which splits the sets into
   clusters that cannot be linked to each other.
3. Each cluster is stored as a prefix tree of its ordered sets.  A set walks the
   tree once: sets with the same beginning share the overlap counted so far, and
   a subtree is left as soon as the lengths that remain cannot reach the
   threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .textbytes import WordFinder, not_white, text_blocks

WORDS = 5
#: Similarity as a fraction of whole numbers.
NUMERATOR, DENOMINATOR = 4, 5
#: Part of the hash space that step 1 looks at, and shingles it wants of a text.
REGION, REGION_SHINGLES = 0.25, 100
#: Most ids of remaining texts that are broadcast to fetch them.
BROADCAST_IDS = 1_000_000
#: Sets in one tree.  A larger cluster is joined block by block.
BLOCK = 2_000
#: Depths at which trees branch.
CUTS = [0, 8, 24, 56, 120, 248, 1 << 40]


def _shingles(finder: WordFinder, offsets: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text of a block."""
    words = finder.find(offsets, data)
    at, hashes = words.ngrams(WORDS)
    bounds = np.searchsorted(at, words.first)
    out = []
    for r, n in enumerate(words.counts().tolist()):
        if n >= WORDS:
            own = np.sort(hashes[bounds[r] : bounds[r + 1]])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:  # fewer words are one shingle, whose hash tells their number
            total = np.full(min(n, 1), n, np.uint64)
            for h in words.hashes[words.first[r] : words.first[r + 1]]:
                total = (total ^ h) * np.uint64(0xD6E8FEB86659FD93)
            out.append(total)
    return out


def _reach(n: np.ndarray) -> np.ndarray:
    """Shingles of a text of ``n`` take part in step 1 below this hash."""
    return np.minimum(np.maximum(REGION, REGION_SHINGLES / np.maximum(n, 1)), 1) * float(1 << 63)


def _summaries(docs: DataFrame) -> DataFrame:
    """One row per text with its set's size and fingerprint, and one row per
    shingle in the region.  ``owner`` is null where a shingle is only a witness:
    when it repeats within the block, or lies beyond what its text is judged by."""
    schema = "token bigint, owner bigint, n bigint, print_a bigint, print_b bigint, judged int, shared int"

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WordFinder(not_white())
        for batch in batches:
            ids = batch.column(0)
            for row, offsets, data in text_blocks(batch.column(1)):
                sets = _shingles(finder, offsets, data)
                n = np.array([len(s) for s in sets])
                prints = np.array([(s.sum(), np.bitwise_xor.reduce(s * (s >> np.uint64(32)))) for s in sets], np.uint64)
                tokens, owner = np.concatenate(sets) >> np.uint64(1), np.repeat(np.arange(len(sets)), n)
                kept = tokens < _reach(n)[owner]
                tokens, owner = tokens[kept], owner[kept]
                judged = tokens < _reach(n * DENOMINATOR / NUMERATOR)[owner]
                order = np.argsort(tokens)
                tokens, owner, judged = tokens[order], owner[order], judged[order]
                first = np.concatenate([np.ones(min(len(tokens), 1), bool), tokens[1:] != tokens[:-1]])
                alone = first & np.append(first[1:], True)[: len(first)]
                sums = [np.bincount(owner[x], minlength=len(sets)) for x in (judged, judged & ~alone)]
                own = ids.slice(row, len(sets))
                yield pa.record_batch(
                    [pa.nulls(len(sets), pa.int64()), own, pa.array(n, pa.int64()),
                     pa.array(prints[:, 0].view(np.int64)), pa.array(prints[:, 1].view(np.int64)),
                     *(pa.array(x, pa.int32()) for x in sums)],
                    [x.split()[0] for x in schema.split(", ")],
                )
                tokens, owner, known = tokens[first], own.take(pa.array(owner[first])), (alone & judged)[first]
                yield pa.record_batch(
                    [pa.array(tokens.view(np.int64)), pc.if_else(pa.array(known), owner, None),
                     *(pa.nulls(len(tokens), t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                    [x.split()[0] for x in schema.split(", ")],
                )

    return docs.mapInArrow(summarise, schema)


def _ordered_sets(docs: DataFrame) -> DataFrame:
    """``(id, n, shared)``: shingles found in several texts, rare ones first.
    Texts with too few of them are left out."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WordFinder(not_white())
        for batch in batches:
            ids = batch.column(0)
            for row, offsets, data in text_blocks(batch.column(1)):
                sets = _shingles(finder, offsets, data)
                n = np.array([len(s) for s in sets])
                own = ids.take(pa.array(np.repeat(np.arange(row, row + len(sets)), n)))
                columns = [np.repeat(n, n), np.concatenate(sets).view(np.int64)]
                yield pa.record_batch([own, *(pa.array(x, pa.int64()) for x in columns)], ["id", "n", "token"])

    tokens = materialize(docs.mapInArrow(split, "id bigint, n bigint, token bigint"))
    common = tokens.groupBy("token").count().where("count > 1")
    # the power of two of the frequency leads, then the hash: one order for all
    rank = F.shiftleft(F.floor(F.log2("count")).cast("bigint"), 57) + F.shiftrightunsigned("token", 7)
    ordered = tokens.join(common, "token").select("id", "n", rank.alias("rank"))
    return ordered.groupBy("id", "n").agg(F.sort_array(F.collect_list("rank")).alias("shared")).where(
        F.size("shared") * DENOMINATOR >= F.col("n") * NUMERATOR
    )


class PrefixTree:
    """Ordered sets as a tree whose edges hold the ranks between two cuts."""

    def __init__(self, sets: list[np.ndarray], totals: np.ndarray):
        order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u8").tobytes())
        self.order, self.totals = np.array(order), totals[order]
        sets = [sets[k] for k in order]
        lengths = np.array([len(s) for s in sets])
        same = np.zeros(len(sets), np.int64)
        for k in range(1, len(sets)):
            m = min(lengths[k - 1], lengths[k])
            differ = np.flatnonzero(sets[k - 1][:m] != sets[k][:m])
            same[k] = differ[0] if len(differ) else m
        self.levels, above = [], np.zeros(len(sets), np.int64)
        for low, high in zip(CUTS, CUTS[1:], strict=False):
            # a leaf has a node of its own at every level below its end
            new = (same < high) | (lengths < high)
            new[0] = True
            start = np.flatnonzero(new)
            edges = [sets[k][low:high] for k in start]
            self.levels.append({
                "ranks": np.concatenate(edges), "size": np.array([len(e) for e in edges]), "parent": above[start],
                "rest": np.maximum.reduceat(np.maximum(lengths - high, 0), start),
                "least": np.minimum.reduceat(self.totals, start),
            })
            above = np.cumsum(new) - 1
            if (lengths <= high).all():
                break
        self.leaf = above

    def partners(self, ranks: np.ndarray, total: int) -> np.ndarray:
        """Numbers of the stored sets similar to this one."""
        alive, overlap = None, np.zeros(1, np.int64)
        for level in self.levels:
            ends = np.cumsum(level["size"])
            nodes = np.arange(len(ends)) if alive is None else np.flatnonzero(alive[level["parent"]])
            size = level["size"][nodes]
            stop = np.cumsum(size)
            own = level["ranks"][np.repeat(ends[nodes] - stop, size) + np.arange(stop[-1] if len(stop) else 0)]
            slot = np.minimum(np.searchsorted(ranks, own), len(ranks) - 1)
            hits = np.concatenate([[0], np.cumsum(ranks[slot] == own)])
            found = np.zeros(len(ends), np.int64)
            found[nodes] = hits[stop] - hits[stop - size] + (overlap[level["parent"][nodes]] if alive is not None else 0)
            most = found + np.minimum(level["rest"], len(ranks) - found)
            reach = most * (NUMERATOR + DENOMINATOR) >= NUMERATOR * (total + level["least"])
            within = np.zeros(len(ends), bool)
            within[nodes] = reach[nodes]
            alive, overlap = within, found
        common = overlap[self.leaf]
        similar = alive[self.leaf] & (common * DENOMINATOR >= NUMERATOR * (total + self.totals - common))
        return self.order[similar]


def _join_trees(keys: tuple, table: pa.Table) -> pa.Table:
    """Links that join the texts of one block, or of two, into groups."""
    ids, totals = table["id"].to_numpy(), table["n"].to_numpy()
    known = table["known"].to_numpy()
    sets = [np.asarray(s.values, np.int64) for s in table["shared"].combine_chunks()] if len(ids) else []
    _, group = np.unique(known, return_inverse=True)
    members = {g: np.flatnonzero(group == g).tolist() for g in range(group.max() + 1)} if len(ids) else {}
    tree, links = PrefixTree(sets, totals), []
    for k in range(len(ids)):
        if len(members) == 1:
            break
        for other in tree.partners(sets[k], totals[k]).tolist():
            a, b = group[k], group[other]
            if a != b:
                links.append((ids[k], ids[other]))
                a, b = (a, b) if len(members[a]) >= len(members[b]) else (b, a)
                group[members[b]] = a
                members[a] += members.pop(b)
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})


def connected(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links(src, dst)``: the smallest node
    that it is connected to.  Each round a node takes the smallest label among
    its neighbours, then the label of that label; rounds go on until none changes."""
    both = materialize(links.union(links.select("dst", "src")).distinct())
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("label"))
    while True:
        labels = materialize(labels.select("node", "label"))
        near = both.join(labels, both["dst"] == labels["node"]).groupBy("src").agg(F.min("label").alias("near"))
        own = labels.join(near, labels["node"] == near["src"]).select("node", F.col("label").alias("old"), F.least("label", "near").alias("up"))
        jump = labels.select(F.col("node").alias("up"), "label")
        labels = materialize(own.join(jump, "up").select("node", "old", F.least("up", "label").alias("label")))
        if not labels.where("old != label").limit(1).count():
            return labels.select("node", "label")


def _links(sets: DataFrame) -> DataFrame:
    """Links between sets with which every group of similar sets hangs together."""
    # prefix filter: of n ordered shingles, one of the first n - 4n/5 + 1 is shared;
    # those found in one text only come first and were left out
    needed = F.ceil(F.col("n") * NUMERATOR / DENOMINATOR)
    prefix = F.slice("shared", 1, (F.size("shared") - needed + 1).cast("int"))
    keys = sets.select("id", F.explode(prefix).alias("key"))
    first = keys.groupBy("key").agg(F.min("id").alias("src"), F.max("id").alias("last")).where("src < last")
    edges = materialize(keys.join(first, "key").where("id > src").select("src", F.col("id").alias("dst")).distinct())
    clusters = connected(edges)
    sizes = clusters.groupBy("label").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = materialize(
        sets.join(clusters, sets["id"] == clusters["node"]).join(sizes, "label").select(
            "label", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), "id", "n", "shared"
        )
    )
    schema = "src bigint, dst bigint"
    # the cluster's first text stands in every block, so that one large group of
    # near copies is whole after this step
    lead = placed.where("id = label and blocks > 1").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    every = placed.where("blocks = 1 or id != label").unionByName(lead).withColumn("known", F.col("id"))
    links = materialize(every.groupBy("label", "block").applyInArrow(_join_trees, schema))
    large = placed.where("blocks > 1")
    if not large.limit(1).count():
        return links
    found = connected(links).withColumnRenamed("label", "known")
    large = large.join(found, large["id"] == found["node"], "left").drop("node")
    large = large.withColumn("known", F.coalesce("known", "id"))
    open_ = large.groupBy("label").agg(F.min("known").alias("a"), F.max("known").alias("b")).where("a < b")
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    pairs = large.join(open_.select("label"), "label").withColumn("other", other).where("block != other").select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    return materialize(links.unionByName(pairs.groupBy("label", "low", "high").applyInArrow(_join_trees, schema)))


def similar_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every document.

    Words are separated by ASCII white space and compared without ASCII case.  A
    text's set holds its distinct shingles of five words, or all its words as one
    shingle when there are fewer.  Texts whose sets have a Jaccard similarity of
    at least 0.8 are linked; ``component_id`` is the smallest id that links reach.

    A null text, or one without words, has no shingles and is linked to nothing.
    Ids are integers.  Rows that share an id count as one text each and get the
    same component; a row without an id is linked to nothing and has none.
    """
    texts = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    rows = materialize(_summaries(texts))
    sets = rows.where("token is null").drop("token").withColumnRenamed("owner", "id")
    seen = rows.where("token is not null").groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.collect_list("owner").alias("owners")
    )
    more = seen.where("n > 1").select(F.explode("owners").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("more"))
    same = ["n", "print_a", "print_b"]
    full = sets.where("id is not null and n > 0")
    classes = materialize(full.groupBy(*same).agg(F.min("id").alias("first")))
    # a shingle shared only within its class of equal sets still counts as shared
    # here; the frequencies of the next step, over one text per class, settle it
    open_ = full.join(more, "id", "left").where(
        (F.col("judged") - F.col("shared") - F.coalesce("more", F.lit(0))) * DENOMINATOR
        <= F.col("n") * (DENOMINATOR - NUMERATOR)
    )
    chosen = open_.join(classes, same).where("id = first").select("id").distinct()
    chosen = materialize(chosen)
    few = chosen.count() <= BROADCAST_IDS  # else both sides are shuffled
    texts = texts.join(F.broadcast(chosen) if few else chosen, "id").dropDuplicates(["id"])
    ordered = materialize(_ordered_sets(texts))
    links = _links(ordered)
    groups = connected(links)
    classes = classes.join(groups, classes["first"] == groups["node"], "left").select(
        *same, F.coalesce("label", "first").alias("component_id")
    )
    linked = sets.join(classes, same, "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )
    return linked
