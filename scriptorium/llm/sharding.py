"""Deals documents into shards that all hold the same mixture of sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import running_total


def interleave(docs: DataFrame, shards: int, source: str = "source", id: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard.

    Within each source, rows are ranked in an order drawn from ``seed``.  All
    rows are then sorted by rank divided by the source's size, which spreads
    every source evenly over the whole order, and the order is cut into equal
    runs.  Shards differ by one row at most, in total and (up to rounding at
    both ends of a run) for every source.

    Rows without a source form a source of their own.  Repeated rows and rows
    without an id are kept as rows; columns named ``shard`` or ``slot`` are
    replaced.  All columns travel with the rows, so select those that the
    shards need.  Ranks come from range partitioning; no source is ever
    gathered in one task.
    """
    row = F.struct("*")
    keyed = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col(id), row).alias("draw"),
        F.col(id).alias("id"),
        row.alias("row"),
    )
    ranked = running_total(keyed, ["stratum", "draw", "id"], "rank")
    sizes = ranked.groupBy("stratum").agg(F.min("rank").alias("base"), F.count(F.lit(1)).alias("size"))
    share = (F.col("rank") - F.col("base") + 0.5) / F.col("size")
    mixed = ranked.join(sizes, "stratum").select("row", "stratum", "draw", "id", share.alias("share"))
    dealt = running_total(mixed, ["share", "stratum", "draw", "id"], "place")
    total = dealt.count()
    shard = F.floor(F.col("place") * shards / F.lit(max(total, 1)))
    start = F.ceil(F.col("shard") * F.lit(total) / shards)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return dealt.withColumn("shard", shard.cast("int")).select(
        *kept, "shard", (F.col("place") - start).cast("bigint").alias("slot")
    )
