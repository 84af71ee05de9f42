"""Storage listings as printed by the listing tool: ``date time size url``.

Chunk manifests take the greedy ``s3:.*tar`` match of any line; object rows
need the strict layout and everything else is counted apart.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import basename

_OBJECT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2})\s+([0-9]+)\s+(s3://\S*)\z"
_CHUNK = r"s3:.*tar"


def chunk_manifest(listing: DataFrame) -> DataFrame:
    """Distinct chunk urls named in a listing: chunk_url, chunk_file,
    first_seen (listed_at of the first position), manifest_pos (its line_no)
    and n_listings (lines naming it)."""
    m = listing.select(
        F.regexp_extract("line", _CHUNK, 0).alias("chunk_url"), "listed_at", "line_no"
    ).where(F.col("chunk_url") != "")
    g = m.groupBy("chunk_url").agg(
        F.min(F.struct("listed_at", "line_no")).alias("first"), F.count(F.lit(1)).alias("n_listings")
    )
    return g.select(
        "chunk_url",
        basename(F.col("chunk_url")).alias("chunk_file"),
        F.col("first.listed_at").alias("first_seen"),
        F.col("first.line_no").alias("manifest_pos"),
        "n_listings",
    )


def pending_chunks(manifest: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Manifest rows whose url is not recorded in the ledger (exact text)."""
    if ledger is None:
        return manifest
    return manifest.join(ledger.select("chunk_url"), "chunk_url", "left_anti")


def is_object(line):
    return line.rlike(_OBJECT)


def objects(listing: DataFrame, name: str) -> DataFrame:
    """Object lines as (listing, listed_at, line_no, modified, size, path)."""
    o = listing.where(is_object(F.col("line")))
    # the listing prints UTC; an explicit offset keeps the session time zone out of it
    stamp = F.concat_ws(
        " ", F.regexp_extract("line", _OBJECT, 1), F.regexp_extract("line", _OBJECT, 2), F.lit("+00:00")
    )
    return o.select(
        F.lit(name).alias("listing"),
        "listed_at",
        "line_no",
        F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm XXX")).alias("modified"),
        F.regexp_extract("line", _OBJECT, 3).try_cast("bigint").alias("size"),
        F.regexp_extract("line", _OBJECT, 4).alias("path"),
    )


def non_objects(listing: DataFrame, name: str) -> DataFrame:
    """Counts of lines that are not objects, by kind (dir, blank, other)."""
    rest = listing.where(~is_object(F.col("line")))
    kind = (
        F.when(F.trim("line") == "", "blank")
        .when(F.col("line").rlike(r"^\s*DIR\s"), "dir")
        .otherwise("other")
    )
    return rest.groupBy(F.lit(name).alias("listing"), kind.alias("kind")).count()


def storage_usage(objs: DataFrame) -> DataFrame:
    """Objects and bytes per folder prefix, plus a NULL-prefix total row."""
    prefix = F.regexp_extract("path", r"^(.*/)", 1)
    g = objs.select(prefix.alias("prefix"), "size").rollup("prefix").agg(
        F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    return g


def list_files(spark, uri: str, glob: str = "*") -> DataFrame:
    """A storage prefix as a table of (path, length, modificationTime).

    The file source lists and prunes the ``content`` column, so no object is
    read; ``glob`` filters file names.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(uri)
        .select("path", "length", "modificationTime")
    )
