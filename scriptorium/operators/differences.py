"""Differences between two states of a catalog table, and how to apply them.

A paper is compared by fingerprints of its columns, its authors and its
references, so only ids and fingerprints meet in the join of both states.  A
written difference holds the full new papers, which is all that a copy of the old
state needs to become the new one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

CHILDREN = ("authors", "references")


def _fingerprint(value: Column) -> Column:
    """Digest of a struct or array.  As JSON names its fields and leaves NULL ones
    out, values that differ only in where a NULL stands differ here too."""
    return F.sha2(F.to_json(value), 256)


def fingerprints(stored: DataFrame) -> DataFrame:
    """``id`` with the digests ``paper_``, ``authors_`` and ``references_``.  The order
    of authors and references does not count, but how often each occurs does."""
    children = [c for c in CHILDREN if c in stored.columns]
    own = F.struct(*(c for c in stored.columns if c not in children))
    lists = [_fingerprint(F.array_sort(F.coalesce(c, F.array()))).alias(f"{c}_") for c in children]
    return stored.select("id", _fingerprint(own).alias("paper_"), *lists)


def compare(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per id that differs between two states: ``change`` (added, changed or
    removed) and, for changed papers, which parts differ."""
    before, after = fingerprints(old), fingerprints(new)
    parts = [c for c in before.columns if c != "id"]
    both = before.select("id", F.struct(*parts).alias("b")).join(after.select("id", F.struct(*parts).alias("a")), "id", "full")
    change = F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "removed").otherwise("changed")
    flags = [F.when(change == "changed", F.col(f"a.{p}") != F.col(f"b.{p}")).alias(f"{p}changed") for p in parts]
    return both.where(~F.col("a").eqNullSafe(F.col("b"))).select("id", change.alias("change"), *flags)


def write_difference(old: DataFrame, new: DataFrame, path: str) -> DataFrame:
    """Write :func:`compare` with the whole new papers as ``paper`` (NULL for removed
    ones) to a new folder, and return it read back."""
    changes = materialize(compare(old, new))
    papers = new.select("id", F.struct(*new.columns).alias("paper"))
    wanted = papers.join(changes.where("change != 'removed'").select("id"), "id", "left_semi")
    changes.join(wanted, "id", "left").write.mode("errorifexists").parquet(path)
    return old.sparkSession.read.parquet(path)


def apply_difference(old: DataFrame, difference: DataFrame) -> DataFrame:
    """The new state, from the old one and a written difference."""
    kept = old.join(difference.select("id"), "id", "left_anti")
    return kept.unionByName(difference.where(F.col("paper").isNotNull()).select("paper.*"))


def require_equal(state: DataFrame, expected: DataFrame) -> None:
    """Raise an error that names some ids if two states differ."""
    rows = compare(state, expected).select("id", "change").take(5)
    if rows:
        raise ValueError(f"the states differ, for instance in {[(r.id, r.change) for r in rows]}")


def same_rows(table: DataFrame, other: DataFrame) -> tuple[int, bool]:
    """The number of rows of ``table``, and whether ``other`` holds the same rows, each
    as often.  Both are read once."""
    both = table.withColumn("n_", F.lit(1)).unionByName(other.withColumn("n_", F.lit(-1)))
    rows = both.groupBy(*table.columns).agg(F.count_if(F.col("n_") > 0).alias("own"), F.sum("n_").alias("surplus"))
    total = rows.agg(F.coalesce(F.sum("own"), F.lit(0)).alias("n"), F.count_if(F.col("surplus") != 0).alias("differ")).first()
    return total.n, total.differ == 0
