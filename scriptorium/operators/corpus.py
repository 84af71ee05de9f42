"""The PDF corpus: route unpacked files, publish them, close and bundle months.

File routing works on narrow member rows (names and ids); bytes move only
where they must be written.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.paths import basename, chunk_key, public_url, quote_regex, strip_first_pdf
from ..session import materialize
from ..sources import archives as AR

DEFAULT_CATEGORY = "hep-th"


def route(files: DataFrame, catalog_ids: DataFrame, category: str = DEFAULT_CATEGORY,
          save_locally: bool = False) -> DataFrame:
    """Decide each unpacked file: paper_id, in_category and action.

    Old-style names (starting with an ASCII letter) are in the category when
    they start with the category followed by a digit.  Other names give a
    paper id (the name without its first ``.pdf``) that is in the category
    when the catalog holds exactly that id.  ``action`` is ``upload`` (or
    ``keep`` when saving locally) for files in the category, else ``drop``.
    Extra columns of ``files`` (such as content) are carried along.
    """
    base = basename(F.col("member"))
    old_style = base.rlike(r"^[A-Za-z]")
    # every file takes part in the join under its own name, so the files are
    # unpacked once and old-style ones do not meet under one NULL key
    ids = catalog_ids.select(F.col("id").alias("_name")).distinct().withColumn("_known", F.lit(True))
    named = files.withColumn("_name", strip_first_pdf(base)).join(ids, "_name", "left")
    by_name = base.rlike("^" + quote_regex(category) + "[0-9]")
    keep = "keep" if save_locally else "upload"
    return (
        named.withColumn("paper_id", F.when(~old_style, F.col("_name")))
        .withColumn("in_category", F.when(old_style, by_name).otherwise(F.coalesce("_known", F.lit(False))))
        .withColumn("action", F.when(F.col("in_category"), keep).otherwise("drop"))
        .drop("_name", "_known")
    )


def upload_plan(routed: DataFrame, dest: str) -> DataFrame:
    """Narrow rows of the files to publish: chunk_url, pos, member, dest_path
    and ``last`` (the file latest in (chunk_url, pos) order for its path)."""
    up = routed.where(F.col("action") == "upload").select(
        "chunk_url", "pos", "member", F.concat(F.lit(dest), basename(F.col("member"))).alias("dest_path")
    )
    latest = up.groupBy("dest_path").agg(F.max(F.struct("chunk_url", "pos")).alias("_l"))
    j = up.join(latest, "dest_path")
    return j.select(
        "chunk_url", "pos", "member", "dest_path",
        (F.struct("chunk_url", "pos") == F.col("_l")).alias("last"),
    )


def publish(archives: DataFrame, plan: DataFrame, opener=None) -> DataFrame:
    """Write the planned files of ``archives(path, content)``; one receipt each.

    The task that scans an archive looks up its decisions and writes the files, so
    neither archives nor members are shuffled or staged.  Files that a later one
    supersedes, if any, are written in a first job and the latest of each path in a
    second one, so the latest is what stays.
    """

    def write(files: DataFrame) -> DataFrame:
        return materialize(AR.write_members(archives, AR.Choices(files.select("chunk_url", "pos", "dest_path")), opener))

    plan = materialize(plan.select("chunk_url", "pos", "dest_path", "last"))
    superseded = plan.where(~F.col("last"))
    earlier = None if superseded.isEmpty() else write(superseded)
    latest = write(plan.where(F.col("last")))
    return earlier.unionByName(latest) if earlier else latest


def bundle(archives: DataFrame, staged: DataFrame, months: DataFrame, dest: str, replace: bool = False) -> DataFrame:
    """Pack the staged ``.pdf`` files of ``months`` into one bundle per month.

    Only archives that hold such files are unpacked, and only these files are
    shuffled to the task that writes their month."""
    files = staged.where(F.col("member").endswith(".pdf")).join(months, "group_id", "left_semi")
    chosen = AR.Choices(files.select("chunk_url", "pos", "group_id", basename(F.col("member")).alias("basename")))
    return AR.write_bundles(AR.read_chosen(archives, chosen, "group_id", "basename"), dest, replace)


def closed_groups(ledger: DataFrame, include_all: bool = False) -> DataFrame:
    """Months closed in ledger order: a line followed by a line of another
    month closes its month; the last line's month stays open unless
    ``include_all``.  Fails on a url that does not name a chunk.

    The ledger has one row per archive, so one ordered window over it is small.
    """
    keyed = ledger.select("seq", chunk_key(F.col("chunk_url")).getField("group_id").alias("group_id"), "chunk_url")
    bad = keyed.where(F.col("group_id").isNull()).limit(1).collect()
    if bad:
        raise ValueError(f"ledger line does not name a chunk: {bad[0].chunk_url!r}")
    nxt = F.lead("group_id").over(Window.orderBy("seq"))
    t = keyed.withColumn("next", nxt)
    cond = (F.col("next").isNotNull() & (F.col("next") != F.col("group_id")))
    if include_all:
        cond = cond | F.col("next").isNull()
    return t.where(cond).select("group_id").distinct()


def staged_files(routed: DataFrame, ledger: DataFrame) -> DataFrame:
    """In-category files of recorded chunks, with their month (text of the
    member before the first ``/``)."""
    return routed.where(F.col("in_category")).join(
        ledger.select("chunk_url").distinct(), "chunk_url", "left_semi"
    ).withColumn("group_id", F.substring_index("member", "/", 1))


def bundled_months(mirror_listing: DataFrame) -> DataFrame:
    m = F.regexp_extract("line", r"bundles/([0-9]{4})\.tbz$", 1)
    return mirror_listing.select(m.alias("group_id")).where(F.col("group_id") != "").distinct()


def months_to_bundle(closed: DataFrame, staged: DataFrame, bundled: DataFrame) -> DataFrame:
    """Closed months with a staged ``.pdf`` and no bundle yet."""
    has_pdf = staged.where(F.col("member").endswith(".pdf")).select("group_id").distinct()
    return closed.join(has_pdf, "group_id", "left_semi").join(bundled, "group_id", "left_anti")


def month_progress(manifest: DataFrame, ledger: DataFrame, bundled: DataFrame) -> DataFrame:
    """Per month of the listed chunks: how many are listed, recorded in the
    ledger, and in a bundle.  Urls that name no month share the NULL month."""
    recorded = ledger.select("chunk_url", F.lit(1).alias("recorded")).distinct()
    chunks = manifest.select("chunk_url").distinct().join(recorded, "chunk_url", "left")
    months = chunks.groupBy(chunk_key(F.col("chunk_url")).getField("group_id").alias("group_id")).agg(
        F.count(F.lit(1)).alias("n_listed"), F.count("recorded").alias("n_recorded")
    )
    done = bundled.select("group_id", F.lit(True).alias("bundled"))
    return months.join(done, "group_id", "left").select(
        "group_id", "n_listed", "n_recorded",
        F.when(F.col("bundled"), F.col("n_recorded")).otherwise(0).alias("n_bundled"),
    )


def mirror_manifest(mirror_listing: DataFrame) -> DataFrame:
    """Published PDFs of the mirror listing: listed_at, line_no, line, url, id."""
    pdf = mirror_listing.where(F.col("line").endswith(".pdf"))
    after = F.substring_index("line", "pdfs/", -1)
    pid = F.when(F.col("line").contains("pdfs/"), F.substring(after, F.lit(1), F.length(after) - 4))
    return pdf.select("listed_at", "line_no", "line", public_url(F.col("line")).alias("url"), pid.alias("id"))


_WORD = "A-Za-z0-9_"


def classify_by_stamp(texts: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Category from extracted text: the first line holding ``arXiv:`` (not
    preceded by a word character) decides; it must contain the category with
    no word character on either side.  No such line (or NULL text) is false."""
    stamp_re = f"(?<![{_WORD}])arXiv:"
    cat_re = f"(?<![{_WORD}]){quote_regex(category)}(?![{_WORD}])"
    lines = F.split(F.col("text"), "\n", -1)
    stamp = F.get(F.filter(lines, lambda ln: ln.rlike(stamp_re)), 0)
    return texts.select(
        "path",
        "extracted_at",
        F.coalesce(stamp.isNotNull(), F.lit(False)).alias("has_stamp"),
        F.coalesce(stamp.rlike(cat_re), F.lit(False)).alias("in_category"),
    )


_ARXIV_ID = r"[0-9]{4}\.[0-9]{4,5}|[A-Za-z][A-Za-z.-]*/[0-9]{7}"


def text_citations(texts: DataFrame) -> DataFrame:
    """Distinct pairs (arxiv_id, cited_arxiv_id) of papers and the arXiv ids that their
    extracted texts name.  Files not named by an id are skipped, and so is a paper's
    own id."""
    name = F.regexp_extract("path", r"([^/]*)\.pdf$", 1)
    # old ids lose their slash in file names
    own = F.regexp_replace(F.regexp_replace(name, "v[0-9]+$", ""), "^([A-Za-z].*)([0-9]{7})$", "$1/$2")
    named = F.regexp_extract_all("text", F.lit(f"(?<![{_WORD}])arXiv:({_ARXIV_ID})(?![0-9])"), F.lit(1))
    pairs = texts.select(own.alias("arxiv_id"), F.explode(F.array_distinct(named)).alias("cited_arxiv_id"))
    return pairs.where(F.col("arxiv_id").rlike(f"^(?:{_ARXIV_ID})$") & (F.col("arxiv_id") != F.col("cited_arxiv_id"))).distinct()


def coverage(papers: DataFrame, routed: DataFrame, manifest: DataFrame, texts: DataFrame) -> DataFrame:
    """Per stored arXiv paper: a PDF in the source chunks, in the mirror, and
    staged extracted text (versioned names do not count)."""
    flat = F.regexp_replace(F.col("id"), "/", "")
    ids = papers.select("id", flat.alias("flat"))
    in_chunks = routed.select(basename(F.col("member")).alias("file")).distinct()
    in_mirror = manifest.where(F.col("id").isNotNull()).select(F.col("id").alias("flat")).distinct()
    text_file = F.regexp_extract("path", r"/([^/]*)$", 1)
    has_text = texts.where(F.col("text").isNotNull()).select(text_file.alias("file")).distinct()

    def flag(df, left_key, right, right_key, name):
        r = right.select(F.col(right_key).alias("_k")).withColumn(name, F.lit(True))
        return df.join(r, df[left_key] == r["_k"], "left").drop("_k")

    j = ids.withColumn("file", F.concat("flat", F.lit(".pdf")))
    j = flag(j, "file", in_chunks, "file", "in_chunks")
    j = flag(j, "flat", in_mirror, "flat", "in_mirror")
    j = flag(j, "file", has_text, "file", "has_text")
    return j.select(
        "id",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_chunks", "in_mirror", "has_text")],
    )


LEDGER_DIR = "ledger"
PDF_DIR = "pdfs"
PUBLISHED_DIR = "published"
PROBLEM_DIR = "problems"


def read_run_ledger(spark, dest_root: str) -> DataFrame:
    """Ledger rows this corpus run appended beside its published files."""
    return _beside(spark, dest_root, LEDGER_DIR, "seq bigint, chunk_url string, n_pdf_members bigint, n_uploaded bigint")


def read_problems(spark, dest_root: str) -> DataFrame:
    """Chunks that runs could not record, with the reason and the time."""
    return _beside(spark, dest_root, PROBLEM_DIR, "chunk_url string, problem string, reported_at timestamp")


def _beside(spark, dest_root: str, name: str, schema: str) -> DataFrame:
    path = f"{dest_root.rstrip('/')}/{name}"
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # nothing recorded yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def sync(manifest: DataFrame, ledger: DataFrame, archives: DataFrame, catalog_ids: DataFrame,
         dest_root: str, category: str = DEFAULT_CATEGORY, opener=None) -> tuple[DataFrame, DataFrame]:
    """One corpus run over the manifest's pending chunks.

    Publishes the in-category PDFs of each pending chunk under
    ``dest_root/pdfs/`` and only then appends one ledger row per chunk whose
    files were all written to ``dest_root/ledger``.  Missing or unreadable
    chunks and chunks with a failed write are not recorded; a rerun redoes
    exactly those.  They are reported in ``dest_root/problems``.  A file never
    replaces one that an earlier run published from a later place in
    (chunk_url, pos) order.  Returns ``(appended, problems)``.
    """
    spark = manifest.sparkSession
    base, dest = dest_root.rstrip("/"), f"{dest_root.rstrip('/')}/{PDF_DIR}/"
    AR.check_prefix(dest)
    pending = manifest.join(ledger.select("chunk_url").distinct(), "chunk_url", "left_anti")
    todo = archives.join(pending.select(F.col("chunk_url").alias("path")), "path", "left_semi")
    listed = materialize(AR.list_members(todo))
    routed = route(AR.members(listed), catalog_ids, category)
    plan = upload_plan(routed, dest)
    standing = _beside(spark, dest_root, PUBLISHED_DIR, "chunk_url string, pos int, dest_path string").groupBy(
        "dest_path"
    ).agg(F.max(F.struct("chunk_url", "pos")).alias("standing"))
    newer = F.col("standing").isNull() | (F.struct("chunk_url", "pos") >= F.col("standing"))
    receipts = publish(todo, plan.join(standing, "dest_path", "left").where(newer), opener)
    receipts.where("ok").select("chunk_url", "pos", "dest_path").write.mode("append").parquet(f"{base}/{PUBLISHED_DIR}")

    per_chunk = (
        listed.groupBy("chunk_url")
        .agg(
            F.count("member").alias("n_pdf_members"),
            F.max(F.col("error").isNotNull()).alias("unreadable"),
        )
    )
    uploads = plan.groupBy("chunk_url").agg(F.count(F.lit(1)).alias("n_uploaded"))
    writes = receipts.groupBy("chunk_url").agg(F.min("ok").alias("all_ok"))
    status = (
        pending.select("chunk_url", "manifest_pos")
        .join(todo.select(F.col("path").alias("chunk_url")).withColumn("present", F.lit(True)), "chunk_url", "left")
        .join(per_chunk, "chunk_url", "left")
        .join(uploads, "chunk_url", "left")
        .join(writes, "chunk_url", "left")
    )
    ok = (
        F.coalesce("present", F.lit(False))
        & ~F.coalesce("unreadable", F.lit(False))
        & F.coalesce("all_ok", F.lit(True))
    )
    status = materialize(status.withColumn("recorded", ok))
    top = ledger.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("top")).first()["top"]
    # One row per recorded chunk reaches this window.
    order = Window.orderBy("manifest_pos", "chunk_url")
    appended = status.where("recorded").select(
        (F.lit(top) + F.row_number().over(order)).cast("bigint").alias("seq"),
        "chunk_url",
        F.coalesce("n_pdf_members", F.lit(0)).cast("bigint").alias("n_pdf_members"),
        F.coalesce("n_uploaded", F.lit(0)).cast("bigint").alias("n_uploaded"),
    )
    appended.write.mode("append").parquet(f"{base}/{LEDGER_DIR}")
    problems = status.where(~F.col("recorded")).select(
        "chunk_url",
        F.when(~F.coalesce("present", F.lit(False)), "missing")
        .when(F.coalesce("unreadable", F.lit(False)), "unreadable")
        .otherwise("write_failed")
        .alias("problem"),
    )
    problems.withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(f"{base}/{PROBLEM_DIR}")
    recorded = read_run_ledger(spark, dest_root).join(
        status.where("recorded").select("chunk_url"), "chunk_url", "left_semi"
    ).select("seq", "chunk_url", "n_pdf_members", "n_uploaded")
    return recorded, problems
