"""Listing and ledger jobs agree with their reference SQL run in DuckDB."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from conftest import data_root
from scriptorium.plans import corpus

TABLES = ["source_listing", "mirror_listing", "chunk_ledger", "pdf_texts"]
CASES = [
    (corpus.chunk_manifest, corpus.CHUNK_MANIFEST_SQL),
    (corpus.pending_chunks, corpus.PENDING_CHUNKS_SQL),
    (corpus.mirror_pdf_manifest, corpus.MIRROR_PDF_MANIFEST_SQL),
    (corpus.parse_storage_listing, corpus.PARSE_STORAGE_LISTING_SQL),
    (corpus.storage_usage, corpus.STORAGE_USAGE_SQL),
    (corpus.ledger_chunk_keys, corpus.LEDGER_CHUNK_KEYS_SQL),
    (corpus.closed_months, corpus.CLOSED_MONTHS_SQL),
    (corpus.category_ledger_progress, corpus.CATEGORY_LEDGER_PROGRESS_SQL),
    (corpus.classify_by_stamp, corpus.CLASSIFY_BY_STAMP_SQL),
]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return Counter(tuple(norm(v) for v in r) for r in con.sql(sql).fetchall())


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    got = Counter(tuple(norm(v) for v in r) for r in job(spark, root).collect())
    assert got == duck(root, sql)
