"""PDF corpus jobs: listings, archives, routing, publishing and bundles."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import chunk_key
from ..operators import corpus as CO
from ..session import materialize, work_dir
from ..sources import archives as AR
from ..sources import listing as LS
from ..sources.pdftext import extract_text
from ..sources.tables import read_table
from .common import arxiv_stored


def _table(spark, root, name):
    return read_table(spark, root, name)


def chunk_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Distinct chunk urls named in the source bucket listing."""
    m = LS.chunk_manifest(_table(spark, root, "source_listing"))
    return m.select("chunk_url", "chunk_file", "first_seen", "n_listings")


def pending_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Listed chunks not yet recorded in the ledger."""
    m = LS.chunk_manifest(_table(spark, root, "source_listing"))
    p = LS.pending_chunks(m, _table(spark, root, "chunk_ledger"))
    return p.select("chunk_url", "chunk_file", "manifest_pos")


def _members(spark, root, with_content=True):
    archives = _table(spark, root, "pdf_archives")
    return AR.members(AR.unpack(archives) if with_content else AR.list_members(archives))


def unpack_archives(spark: SparkSession, root: str) -> DataFrame:
    """Members of every tar chunk whose name contains '.pdf', with their bytes."""
    return _members(spark, root)


def unreadable_archives(spark: SparkSession, root: str) -> DataFrame:
    """Chunks that are not readable tar archives, with the error."""
    return AR.unreadable(AR.list_members(_table(spark, root, "pdf_archives")))


def _routed(spark, root, category="hep-th", save_locally=False, ids=None):
    ids = ids if ids is not None else arxiv_stored(spark, root).select("id")
    return CO.route(_members(spark, root, with_content=False), ids, category, save_locally)


def route_pdf_files(spark: SparkSession, root: str, category: str = "hep-th", save_locally: bool = False) -> DataFrame:
    """For each unpacked file: its paper id, whether it is in the category, and
    whether to upload (or keep) or drop it.  Source objects are never deleted."""
    r = _routed(spark, root, category, save_locally)
    return r.select("chunk_url", "pos", "member", "paper_id", "in_category", "action")


def publish_pdf_files(spark: SparkSession, root: str, dest: str | None = None, opener=None) -> DataFrame:
    """Write the files routed for upload under ``dest`` by basename; receipts."""
    dest = dest or posixpath.join(work_dir(spark, "published"), "pdfs") + "/"
    AR.check_prefix(dest)
    plan = CO.upload_plan(_routed(spark, root), dest)
    receipts = CO.publish(_table(spark, root, "pdf_archives"), plan, opener)
    return receipts.select("chunk_url", "pos", "dest_path", "bytes", "ok", "attempts")


def classify_by_stamp(spark: SparkSession, root: str, category: str = "hep-th") -> DataFrame:
    """Category decided from the first arXiv stamp line of extracted text."""
    texts = _table(spark, root, "pdf_texts").dropDuplicates(["path", "extracted_at"])
    return CO.classify_by_stamp(texts, category)


def extract_pdf_text(spark: SparkSession, root: str) -> DataFrame:
    """Text of every unpacked PDF through the built-in literal-string
    converter, with failures isolated per file, and the stamp decision."""
    t = extract_text(_members(spark, root))
    decided = CO.classify_by_stamp(
        t.select(F.concat_ws("#", "chunk_url", "pos").alias("path"), F.lit(None).cast("timestamp").alias("extracted_at"), "text")
    )
    # a member name can occur in several chunks, so rows meet on chunk and position
    decided = decided.select("path", "has_stamp", "in_category")
    return t.withColumn("path", F.concat_ws("#", "chunk_url", "pos")).join(decided, "path").select(
        "chunk_url", "pos", "member", "text", "error", "has_stamp", "in_category"
    ).dropDuplicates(["chunk_url", "pos"])


def mirror_pdf_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each published PDF of the mirror listing with its public URL and id."""
    return CO.mirror_manifest(_table(spark, root, "mirror_listing"))


def parse_storage_listing(spark: SparkSession, root: str) -> DataFrame:
    """Object lines of both listings as (path, size, modified) rows."""
    return LS.objects(_table(spark, root, "source_listing"), "source").unionByName(
        LS.objects(_table(spark, root, "mirror_listing"), "mirror")
    )


def storage_listing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Counts of listing lines that are not objects, by listing and kind."""
    return LS.non_objects(_table(spark, root, "source_listing"), "source").unionByName(
        LS.non_objects(_table(spark, root, "mirror_listing"), "mirror")
    )


def storage_usage(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per folder of the mirror bucket, with a grand total."""
    return LS.storage_usage(LS.objects(_table(spark, root, "mirror_listing"), "mirror"))


def ledger_chunk_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger line with its month group, part and repeat count."""
    ledger = _table(spark, root, "chunk_ledger")
    times = ledger.groupBy("chunk_url").agg(F.count(F.lit(1)).alias("times_recorded"))
    k = chunk_key(F.col("chunk_url"))
    return ledger.join(times, "chunk_url").select(
        "seq",
        "chunk_url",
        k.getField("group_id").alias("group_id"),
        k.getField("part").alias("part"),
        k.getField("group_id").isNotNull().alias("valid"),
        "times_recorded",
    )


def closed_months(spark: SparkSession, root: str, include_all: bool = False) -> DataFrame:
    """Months closed in ledger order."""
    return CO.closed_groups(_table(spark, root, "chunk_ledger"), include_all)


def _months_to_bundle(spark, root, include_all=False):
    ledger = _table(spark, root, "chunk_ledger")
    staged = materialize(CO.staged_files(_routed(spark, root), ledger))
    closed = CO.closed_groups(ledger, include_all)
    return CO.months_to_bundle(closed, staged, CO.bundled_months(_table(spark, root, "mirror_listing"))), staged


def months_to_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Closed months with staged in-category PDFs and no bundle yet."""
    return _months_to_bundle(spark, root)[0]


def bundle_months(
    spark: SparkSession, root: str, dest: str | None = None, include_all: bool = False
) -> DataFrame:
    """Pack each month to bundle into ``dest + month + '.tbz'``; report bundles.
    ``include_all`` takes the last month too, which may still be open."""
    dest = dest or posixpath.join(work_dir(spark, "bundles"), "")
    AR.check_prefix(dest)
    months, staged = _months_to_bundle(spark, root, include_all)
    return materialize(CO.bundle(_table(spark, root, "pdf_archives"), staged, months, dest))


def bundle_all_months(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The final bundling run: every recorded month, the last one included."""
    return bundle_months(spark, root, dest, include_all=True)


def category_ledger_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per month of the source listing: chunks listed, recorded and bundled."""
    return CO.month_progress(
        LS.chunk_manifest(_table(spark, root, "source_listing")),
        _table(spark, root, "chunk_ledger"),
        CO.bundled_months(_table(spark, root, "mirror_listing")),
    )


def corpus_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per stored arXiv paper: PDF in the chunks, in the mirror, staged text."""
    arxiv = arxiv_stored(spark, root, materialize=True)
    return CO.coverage(
        arxiv,
        _routed(spark, root, ids=arxiv.select("id")),
        CO.mirror_manifest(_table(spark, root, "mirror_listing")),
        _table(spark, root, "pdf_texts"),
    )


def pdf_corpus_sync(spark: SparkSession, root: str, dest_root: str | None = None) -> DataFrame:
    """One corpus run: publish the hep-th PDFs of every pending chunk, then
    record each chunk in the ledger kept beside the published files."""
    dest_root = dest_root or work_dir(spark, "corpus")
    manifest = LS.chunk_manifest(_table(spark, root, "source_listing"))
    ledger = _table(spark, root, "chunk_ledger").select("seq", "chunk_url").unionByName(
        CO.read_run_ledger(spark, dest_root).select("seq", "chunk_url")
    )
    ids = arxiv_stored(spark, root).select("id")
    appended, _problems = CO.sync(manifest, ledger, _table(spark, root, "pdf_archives"), ids, dest_root)
    return appended


# Reference SQL (DuckDB dialect, input tables as views under their names)
# stating what the listing and ledger jobs return, for tests.

CHUNK_MANIFEST_SQL = r"""
WITH m AS (
  SELECT regexp_extract(line, 's3:.*tar', 0) AS chunk_url, listed_at, line_no FROM source_listing
), r AS (
  SELECT chunk_url, listed_at,
         row_number() OVER (PARTITION BY chunk_url ORDER BY listed_at, line_no) AS rn,
         count(*) OVER (PARTITION BY chunk_url) AS n_listings
  FROM m WHERE chunk_url <> ''
)
SELECT chunk_url, regexp_extract(chunk_url, '[^/]*$', 0) AS chunk_file, listed_at AS first_seen, n_listings
FROM r WHERE rn = 1
"""

PENDING_CHUNKS_SQL = r"""
WITH m AS (
  SELECT regexp_extract(line, 's3:.*tar', 0) AS chunk_url, listed_at, line_no,
         row_number() OVER (PARTITION BY regexp_extract(line, 's3:.*tar', 0) ORDER BY listed_at, line_no) AS rn
  FROM source_listing
)
SELECT chunk_url, regexp_extract(chunk_url, '[^/]*$', 0) AS chunk_file, line_no AS manifest_pos
FROM m
WHERE chunk_url <> '' AND rn = 1
  AND chunk_url NOT IN (SELECT chunk_url FROM chunk_ledger)
"""

MIRROR_PDF_MANIFEST_SQL = r"""
SELECT listed_at, line_no, line,
       regexp_replace(line, '^.*s3://', 'https://s3.amazonaws.com/') AS url,
       CASE WHEN strpos(line, 'pdfs/') > 0 THEN
         left(regexp_extract(line, '.*pdfs/(.*)$', 1), length(regexp_extract(line, '.*pdfs/(.*)$', 1)) - 4)
       END AS id
FROM mirror_listing
WHERE ends_with(line, '.pdf')
"""

_OBJECT_LINES_SQL = r"""
SELECT '{name}' AS listing, listed_at, line_no,
       strptime(regexp_extract(line, '{pattern}', 1) || ' ' || regexp_extract(line, '{pattern}', 2), '%Y-%m-%d %H:%M') AS modified,
       CAST(regexp_extract(line, '{pattern}', 3) AS BIGINT) AS size,
       regexp_extract(line, '{pattern}', 4) AS path
FROM {name}_listing
WHERE regexp_matches(line, '{pattern}')
"""
_OBJECT_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2})\s+([0-9]+)\s+(s3://\S*)$"

PARSE_STORAGE_LISTING_SQL = (
    _OBJECT_LINES_SQL.format(name="source", pattern=_OBJECT_PATTERN)
    + " UNION ALL "
    + _OBJECT_LINES_SQL.format(name="mirror", pattern=_OBJECT_PATTERN)
)

STORAGE_USAGE_SQL = (
    "WITH o AS ("
    + _OBJECT_LINES_SQL.format(name="mirror", pattern=_OBJECT_PATTERN)
    + r""")
SELECT regexp_extract(path, '^(.*/)', 1) AS prefix, count(*) AS n_files, CAST(sum(size) AS BIGINT) AS n_bytes
FROM o GROUP BY ROLLUP (regexp_extract(path, '^(.*/)', 1))
"""
)

LEDGER_CHUNK_KEYS_SQL = r"""
SELECT seq, chunk_url,
       CASE WHEN regexp_matches(chunk_url, 'arXiv_pdf_([0-9]+)_([0-9]+)\.tar$')
            THEN regexp_extract(chunk_url, 'arXiv_pdf_([0-9]+)_([0-9]+)\.tar$', 1) END AS group_id,
       CASE WHEN regexp_matches(chunk_url, 'arXiv_pdf_([0-9]+)_([0-9]+)\.tar$')
            THEN regexp_extract(chunk_url, 'arXiv_pdf_([0-9]+)_([0-9]+)\.tar$', 2) END AS part,
       regexp_matches(chunk_url, 'arXiv_pdf_([0-9]+)_([0-9]+)\.tar$') AS valid,
       count(*) OVER (PARTITION BY chunk_url) AS times_recorded
FROM chunk_ledger
"""

CLOSED_MONTHS_SQL = r"""
WITH k AS (
  SELECT seq, regexp_extract(chunk_url, 'arXiv_pdf_([0-9]+)_([0-9]+)\.tar$', 1) AS g FROM chunk_ledger
), n AS (
  SELECT g, lead(g) OVER (ORDER BY seq) AS nxt FROM k
)
SELECT DISTINCT g AS group_id FROM n WHERE nxt IS NOT NULL AND nxt <> g
"""

CATEGORY_LEDGER_PROGRESS_SQL = r"""
WITH c AS (
  SELECT DISTINCT regexp_extract(line, 's3:.*tar', 0) AS url FROM source_listing WHERE regexp_matches(line, 's3:.*tar')
), m AS (
  SELECT nullif(regexp_extract(url, 'arXiv_pdf_([0-9]+)_([0-9]+)\.tar$', 1), '') AS group_id,
         url IN (SELECT chunk_url FROM chunk_ledger) AS recorded
  FROM c
)
SELECT group_id, count(*) AS n_listed, count(*) FILTER (recorded) AS n_recorded,
       CASE WHEN group_id IN (SELECT regexp_extract(line, 'bundles/([0-9]{4})\.tbz$', 1) FROM mirror_listing)
            THEN count(*) FILTER (recorded) ELSE 0 END AS n_bundled
FROM m GROUP BY group_id
"""

CLASSIFY_BY_STAMP_SQL = r"""
WITH t AS (SELECT DISTINCT path, extracted_at, text FROM pdf_texts),
s AS (
  SELECT path, extracted_at,
         list_filter(string_split(text, chr(10)), lambda x: regexp_matches(x, '(^|[^A-Za-z0-9_])arXiv:'))[1] AS stamp
  FROM t
)
SELECT path, extracted_at, stamp IS NOT NULL AS has_stamp,
       coalesce(regexp_matches(stamp, '(^|[^A-Za-z0-9_])hep-th([^A-Za-z0-9_]|$)'), false) AS in_category
FROM s
"""
