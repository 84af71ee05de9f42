"""Deletes and refreshes of stored INSPIRE papers.

Every change writes a new snapshot and leaves its input untouched.  Requests
are applied in (requested_at, request_id) order: each one is turned into
events on the ids it touches, and the stored/not-stored state of an id before
each event is the effect of the latest earlier event that changed it, a
window over that id's own events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import inspire as IN
from .catalog import INSPIRE, Catalog


def delete_papers(catalog: Catalog, ids: DataFrame, target: Catalog) -> Catalog:
    """Remove papers whose id is in ``ids`` (exact text) with their authors and
    outgoing references; references pointing at them stay.  Written as the
    INSPIRE table of ``target``."""
    kept = catalog.stored(INSPIRE).join(ids.select("id").distinct(), "id", "left_anti")
    return catalog.replace_into(INSPIRE, kept, target)


def fetched_records(pages: DataFrame) -> DataFrame:
    """Per request id, the record of its single-record fetch: the latest 200
    response of chain ``inspire:record:<request_id>`` that holds a MARC record.

    Columns: request_id, accepted, rid (001 text) and paper (stored row with a
    NULL datestamp)."""
    recs = IN.classify(IN.single_records(pages.where(F.col("chain").startswith("inspire:record:"))))
    rid = F.substring_index("chain", ":", -1).try_cast("bigint")
    latest = recs.groupBy(rid.alias("request_id")).agg(F.max_by(F.struct("*"), "fetched_at").alias("r"))
    r = F.col("r")
    return latest.select(
        "request_id",
        r.getField("rejection").isNull().alias("accepted"),
        r.getField("id").alias("rid"),
        IN.paper_row(r.getField("parts"), F.lit(None).cast("string")).alias("paper"),
    )


def request_outcomes(requests: DataFrame, fetched: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcome of each request and the stored rows after all of them.

    Returns ``(outcomes, final_rows)``; ``final_rows`` holds the nested INSPIRE
    rows of the updated catalog.
    """
    order = F.struct("requested_at", "request_id", "step")
    req = requests.join(fetched, "request_id", "left")
    is_refresh = F.col("action").isin("refresh", "force_refresh")
    fetch_ok = F.col("paper").isNotNull()
    # events: (key, step, kind) — a request touches at most two ids
    deletes = req.where(F.col("action") == "delete").select(
        "request_id", "requested_at", F.lit(0).alias("step"), F.col("paper_id").alias("key"),
        F.lit("delete").alias("kind"), F.lit(None).cast("boolean").alias("accepted"),
        F.lit(None).alias("paper"),
    )
    removes = req.where((F.col("action") == "force_refresh") & fetch_ok).select(
        "request_id", "requested_at", F.lit(0).alias("step"), F.col("paper_id").alias("key"),
        F.lit("remove").alias("kind"), F.lit(None).cast("boolean").alias("accepted"),
        F.lit(None).alias("paper"),
    )
    adds = req.where(is_refresh & fetch_ok & F.col("rid").isNotNull()).select(
        "request_id", "requested_at", F.lit(1).alias("step"), F.col("rid").alias("key"),
        F.lit("add").alias("kind"), "accepted", "paper",
    )
    paper_type = adds.schema["paper"].dataType
    deletes = deletes.withColumn("paper", F.col("paper").cast(paper_type))
    removes = removes.withColumn("paper", F.col("paper").cast(paper_type))
    events = deletes.unionByName(removes).unionByName(adds)

    initially = stored.select(F.col("id").alias("key"), F.lit(True).alias("initial"))
    ev = events.join(initially, "key", "left")
    effect = (
        F.when(F.col("kind").isin("delete", "remove"), F.lit(False))
        .when((F.col("kind") == "add") & F.col("accepted"), F.lit(True))
    )
    w = Window.partitionBy("key").orderBy(order)
    before = F.last(effect, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumn("effect", effect).withColumn(
        "prev", F.coalesce(before, F.col("initial"), F.lit(False))
    )
    kind, prev = F.col("kind"), F.col("prev")
    ev_outcome = (
        F.when(kind == "delete", F.when(prev, "deleted").otherwise("absent"))
        .when(kind == "add", F.when(prev, "already_stored").when(F.col("accepted"), "added").otherwise("rejected"))
    )
    per_event = ev.select("request_id", "kind", "prev", ev_outcome.alias("outcome"))
    agg = per_event.groupBy("request_id").agg(
        F.max(F.when(F.col("kind") == "remove", F.col("prev"))).alias("removed"),
        F.max(F.when(F.col("kind") != "remove", F.col("outcome"))).alias("event_outcome"),
    )
    out = requests.join(fetched, "request_id", "left").join(agg, "request_id", "left")
    refresh = F.col("action").isin("refresh", "force_refresh")
    outcome = (
        F.when(F.col("action") == "delete", F.col("event_outcome"))
        .when(refresh & ~F.coalesce(fetch_ok, F.lit(False)), "fetch_failed")
        .when(refresh & F.col("rid").isNull(), "rejected")
        .otherwise(F.col("event_outcome"))
    )
    outcomes = out.select(
        "request_id",
        "action",
        "paper_id",
        F.coalesce(F.when(F.col("action") == "force_refresh", F.col("removed")), F.lit(False)).alias("removed_old"),
        outcome.alias("outcome"),
    )

    # Final rows: ids whose last effect is False leave; an id set True after
    # its last removal takes the first accepted add that followed it.
    changed = ev.where(F.col("effect").isNotNull())
    last = changed.groupBy("key").agg(F.max_by("effect", order).alias("final"))
    added = (
        ev.where((F.col("kind") == "add") & F.col("accepted") & ~F.col("prev"))
        .groupBy("key")
        .agg(F.max_by("paper", order).alias("paper"))
    )
    removed_keys = last.where(~F.col("final")).select(F.col("key").alias("id"))
    new_keys = last.where(F.col("final")).join(added, "key").select("paper.*")
    # a stored id that was removed and added again takes its new row
    replaced = new_keys.select("id")
    kept = stored.join(removed_keys, "id", "left_anti").join(replaced, "id", "left_anti")
    final_rows = kept.unionByName(new_keys.select(*stored.columns))
    return outcomes, final_rows
