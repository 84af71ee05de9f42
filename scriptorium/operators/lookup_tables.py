"""Copies of the catalog laid out for reading by key.

Each table is dealt to ``BUCKETS`` folders by a hash of its key and sorted by the
key within them.  A lookup opens only the folders of the wanted keys.  There it
skips row groups by their smallest and largest key, and by a Bloom filter that tells
which keys a row group cannot hold.

``inspire`` and ``arxiv`` hold whole papers by id, authors and references inside.
``citations`` holds the same reference edges the other way round: the papers that
cite an id.  ``names`` holds papers by the last name of each author, and ``words`` by
the words of their texts.

Rows are dealt out by ranges of (bucket, key, paper), so a key with many rows, such
as a classic paper that everyone cites, is written by several tasks.
"""

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from . import catalog as C

BUCKETS = 64
#: Most keys that are written into the query itself; more are joined.
LITERAL_KEYS = 1000

KEYS = {"inspire": "id", "arxiv": "id", "citations": "ref_id", "names": "last_name", "words": "word"}


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


SCHEMAS = {
    "inspire": schemas.INSPIRE_STORED,
    "arxiv": schemas.ARXIV_STORED,
    "citations": _text("ref_id", "id", "title", "datestamp"),
    "names": _text("last_name", "first_name", "source", "id", "title"),
    "words": _text("word", "source", "id").add("length", T.IntegerType()).add("occurrences", T.LongType()),
}


def bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def citations(inspire: DataFrame) -> DataFrame:
    """Reference edges with the citing paper's title and datestamp."""
    return inspire.select(F.explode("references").alias("ref_id"), "id", "title", "datestamp").where(F.col("ref_id").isNotNull())


def names(inspire: DataFrame, arxiv: DataFrame) -> DataFrame:
    """The papers of both sources by author name; a name repeated on a paper counts once."""
    both = [
        stored.select(F.lit(source).alias("source"), "id", "title", F.explode("authors").alias("a")).select(
            "a.last_name", "a.first_name", "source", "id", "title")
        for source, stored in (("inspire", inspire), ("arxiv", arxiv))
    ]
    rows = both[0].unionByName(both[1]).where(F.col("last_name").isNotNull())
    return rows.dropDuplicates(["last_name", "first_name", "source", "id"])


@dataclass
class LookupTables:
    """A folder of lookup tables."""

    spark: SparkSession
    path: str

    def write(self, name: str, rows: DataFrame, row_group: int | None = None) -> None:
        """Write one table; ``row_group`` is the size of its row groups in bytes."""
        key = KEYS[name]
        order = ["bucket", key, *(["id"] if key != "id" else [])]
        dealt = rows.withColumn("bucket", bucket(F.col(key))).repartitionByRange(*order).sortWithinPartitions(*order)
        writer = dealt.write.partitionBy("bucket").mode("errorifexists")
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
        if row_group:
            writer = writer.option("parquet.block.size", row_group)
        writer.parquet(posixpath.join(self.path, name))

    def publish(self, catalog: C.Catalog, *only: str) -> "LookupTables":
        """Write the tables of papers, or those named, from a catalog."""
        inspire, arxiv = catalog.stored(C.INSPIRE), catalog.stored(C.ARXIV)
        tables = {"inspire": inspire, "arxiv": arxiv, "citations": citations(inspire), "names": names(inspire, arxiv)}
        for name in only or tables:
            self.write(name, tables[name])
        return self

    def find(self, name: str, keys: DataFrame | list[str]) -> DataFrame:
        """Rows whose key is one of ``keys``, a list or the first column of a table.

        Up to ``LITERAL_KEYS`` keys become part of the query.  More stay a table:
        only the numbers of their buckets are fetched, and the rows in those
        buckets are joined with them.
        """
        key = KEYS[name]
        schema = T.StructType([*SCHEMAS[name], T.StructField("bucket", T.IntegerType())])
        table = self.spark.read.schema(schema).parquet(posixpath.join(self.path, name))
        wanted = keys
        if isinstance(keys, DataFrame):
            wanted = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
            few = [r[0] for r in wanted.limit(LITERAL_KEYS + 1).collect()]
            if len(few) > LITERAL_KEYS:
                buckets = [r[0] for r in wanted.select(bucket(F.col(key))).distinct().collect()]
                return table.where(F.col("bucket").isin(buckets)).drop("bucket").join(wanted, key, "left_semi")
            wanted = few
        buckets = [bucket(F.lit(k)) for k in wanted]  # computed while the query is planned
        return table.where(F.col("bucket").isin(buckets) & F.col(key).isin(wanted)).drop("bucket")
